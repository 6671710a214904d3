"""Polling health reports: fetch outcomes, outages, fallbacks and missing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    struct,
    when,
)

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.ranges import is_plausible
from skyledger.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    minute_interval,
    parse_minute,
)
from skyledger.operators.events import located_events
from skyledger.operators.readings import (
    filter_valid_readings,
    is_complete,
    deduplicate_by_id,
    with_time_utc,
)
from skyledger.operators.responses import classify_responses
from skyledger.operators.sequences import merge_runs, with_running_extreme
from skyledger.scratch import materialise
from skyledger.sources.provider import polling_period

# Fetch times after this (late 2096) are invalid. This caps the number of distinct dates at 46,297.
MAX_FETCH_EPOCH = 4e9

_BLOCK_SECONDS = 600
_FETCH_IDS_PER_BLOCK = 2**16


def compute_daily_fetch_health(responses: DataFrame) -> DataFrame:
    """Compute fetch outcome counts and exact latency percentiles by site and UTC date.

    Percentiles come from a per-millisecond histogram, so no single task has to process every fetch
    of a high-volume site.
    """
    failure_conditions = {
        f"{kind}_failures": f"failure = '{kind}'"
        for kind in ("network", "http", "body")
    }
    count_conditions = {
        "fetches": "true",
        **failure_conditions,
        "succeeded": "succeeded",
    }
    histogram = (
        classify_responses(responses)
        .groupBy(
            "site_id", col("fetched_at").cast("date").alias("date_utc"), "elapsed_ms"
        )
        .agg(
            count("elapsed_ms").alias("timed"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    cumulative_window = Window.partitionBy("site_id", "date_utc").orderBy("elapsed_ms")
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "rank": F.sum("timed").over(cumulative_window),
        "ranks": F.sum("timed").over(day_window),
    }
    return (
        histogram.withColumns(rank_cols)
        .groupBy("site_id", "date_utc")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(
                expr(
                    f"min(elapsed_ms) FILTER (WHERE 100 * rank >= {p} * ranks) AS p{p}_ms"
                )
                for p in (50, 95)
            ),
        )
    )


def detect_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find each site's runs of consecutive failed fetches and their recovery times."""
    # A run consists of zero or more failures plus the successful fetch that ends them.
    fetches = classify_responses(responses).selectExpr(
        "site_id",
        "struct(fetched_at, fetch_id) AS first",
        "if(succeeded, 0L, 1L) AS failures",
        "if(succeeded, NULL, fetched_at) AS ended_at",
        "if(succeeded, fetched_at, NULL) AS recovered_at",
    )
    runs = merge_runs(
        fetches,
        keys=["site_id"],
        start="first",
        blocks=[
            # A burst of fetches with the same timestamp can only be partitioned by id.
            expr(
                f"struct(first.fetched_at, first.fetch_id div {_FETCH_IDS_PER_BLOCK})"
            ),
            floor(epoch_seconds(col("first.fetched_at")) / _BLOCK_SECONDS),
        ],
        continues=expr("previous.recovered_at IS NULL"),
        measures={"ended_at": F.max, "failures": F.sum, "recovered_at": F.max},
        keep=col("failures") >= min_failures,
    )
    return runs.selectExpr(
        "site_id",
        "first.fetch_id AS first_fetch_id",
        "first.fetched_at AS started_at",
        "ended_at",
        "failures",
        "recovered_at",
    )


def get_fallback_readings(
    responses: DataFrame, max_age_minutes: int = 120
) -> DataFrame:
    """Match each failed fetch to the site's latest plausible reading within ``max_age_minutes``.

    This as-of join forward-fills the latest valid reading over each site's distinct fetch times,
    so the cost stays linear even when many failures and candidates are close together.
    """
    is_valid = col("time_utc").isNotNull() & is_plausible()
    candidate = struct("fetched_at", "fetch_id", "time_utc", "temperature", "windspeed")
    fetches = (
        with_time_utc(classify_responses(responses))
        .withColumn("good", when(is_valid, candidate))
        .where("good IS NOT NULL OR NOT succeeded")
    )
    fetches = materialise(
        fetches.select("fetch_id", "site_id", "fetched_at", "good"), "fetches"
    )
    latest_readings = with_running_extreme(
        fetches.groupBy("site_id", "fetched_at").agg(F.max("good").alias("fallback")),
        keys=["site_id"],
        position="fetched_at",
        block=floor(epoch_seconds(col("fetched_at")) / _BLOCK_SECONDS),
        value="fallback",
    )
    fallbacks = latest_readings.where(
        expr("fetched_at - fallback.fetched_at") <= minute_interval(max_age_minutes)
    )
    return (
        fetches.where("good IS NULL")
        .join(fallbacks, ["site_id", "fetched_at"], "left")
        .selectExpr(
            "fetch_id",
            "site_id",
            "fetched_at",
            "fallback.fetch_id AS fallback_fetch_id",
            "fallback.time_utc",
            "fallback.temperature",
            "fallback.windspeed",
        )
    )


def find_unpublished_readings(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Find readings, by location and time, that were fetched but never published in usable form."""
    join_keys = ["lat", "lon", "time_utc"]
    fetched = (
        filter_valid_readings(
            classify_responses(responses.where(has_valid_coordinates()))
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("fetches"), F.min("fetch_id").alias("first_fetch_id"))
    )
    return fetched.join(
        located_events(records).select(*join_keys).distinct(), join_keys, "left_anti"
    )


def compute_daily_completeness(archive: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each site's expected polls with its archived events for every date with fetches.

    Sites with no events get zero-filled rows from a date spine bounded by ``MAX_FETCH_EPOCH``.
    """
    date = expr(f"date_from_unix_date(int(floor(fetched_epoch) div {SECONDS_PER_DAY}))")
    dated_events = archive.where(
        col("fetched_epoch").between(0, MAX_FETCH_EPOCH)
    ).withColumns(
        {
            "date_utc": date,
            "time_utc": when(is_complete(), parse_minute(col("time_text"))),
        }
    )
    actual_counts = (
        deduplicate_by_id(dated_events, "site_id", "date_utc", "time_utc")
        .groupBy("site_id", "date_utc")
        .agg(
            count("*").alias("events"),
            count("time_utc").alias("accepted"),
            count_distinct("time_utc").alias("distinct_times"),
        )
    )
    date_spine = (
        dated_events.select("date_utc")
        .distinct()
        .agg(collect_list("date_utc"))
        .scalar()
    )
    expected_counts = sites.withColumn("calendar", date_spine).select(
        "site_id",
        explode("calendar").alias("date_utc"),
        floor(SECONDS_PER_DAY / polling_period()).alias("expected_polls"),
    )
    return expected_counts.join(actual_counts, ["site_id", "date_utc"], "left").fillna(
        0
    )


def summarise_duplicate_polls(archive: DataFrame, sites: DataFrame) -> DataFrame:
    """Summarise each site's share of duplicate polls and the corrections they picked up.

    ``corrected`` counts readings whose values changed between polls. Polling no faster than
    ``provider_seconds``, the provider's shortest update interval, would miss these corrections.
    """
    valid_readings = filter_valid_readings(archive.where("site_id IS NOT NULL"))
    group_keys = ("site_id", "time_utc")
    polls = deduplicate_by_id(
        valid_readings, *group_keys, "temperature", "windspeed", "interval_seconds"
    )
    reading_stats = polls.groupBy(*group_keys).agg(
        count("*").alias("polls"),
        expr(
            "min(temperature) < max(temperature) OR min(windspeed) < max(windspeed) AS changed"
        ),
        expr("min(interval_seconds) FILTER (WHERE interval_seconds > 0) AS step"),
    )
    site_stats = reading_stats.groupBy("site_id").agg(
        F.sum("polls").alias("polls"),
        count("*").alias("readings"),
        count_if("changed").alias("corrected"),
        (1 - count("*") / F.sum("polls")).alias("repeat_share"),
        F.min("step").alias("provider_seconds"),
    )
    polling_periods = sites.select("site_id", polling_period().alias("poll_seconds"))
    return site_stats.join(polling_periods, "site_id", "left")
