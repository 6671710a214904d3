"""Data quality checks for the raw topic, including data the summary job drops or would drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from skyledger.functions.json_text import (
    distinct_members,
    member_name,
    member_scalar,
    member_type,
    mask_json_values,
)
from skyledger.functions.ranges import VALID_RANGES, in_range, is_finite, is_plausible
from skyledger.functions.times import (
    epoch_minutes,
    floor_time,
    parse_minute,
    since_epoch,
)
from skyledger.operators.events import (
    ADDRESS_COLUMNS,
    ARRIVAL_ORDER,
    accepted_events,
    decode_events,
    located_events,
    validate_events,
)
from skyledger.operators.plan_shaping import with_costly_column
from skyledger.operators.readings import filter_valid_coords
from skyledger.operators.sequences import (
    BLOCK_MINUTES,
    with_previous,
    with_running_extreme,
)
from skyledger.operators.windows import DEFAULT_RULES
from skyledger.schemas import READING
from skyledger.scratch import materialise

LATENESS_THRESHOLDS = (0, 5, 15, 60, 360, 1440)

_OFFSETS_PER_BLOCK = 2**16


def find_range_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and out-of-range field. NaN is a violation; null is not."""
    checks = (
        struct(
            lit(name).alias("field_name"),
            when(~in_range(name), col(name).cast("double")).alias("field_value"),
        )
        for name in VALID_RANGES
    )
    events = decode_events(records, tuple(VALID_RANGES))
    return events.select(*ADDRESS_COLUMNS, inline(array(*checks))).where(
        "field_value IS NOT NULL"
    )


def count_hourly_rejections(records: DataFrame) -> DataFrame:
    """Count records, payload bytes and validation outcomes per partition and hour of send time."""
    reasons = ("malformed", "missing_field", "bad_time")
    is_accepted = col("reject_reason").isNull()
    return (
        validate_events(records)
        .withColumn("hour_utc", floor_time(col("record_ts"), "1 hour"))
        .groupBy("record_partition", "hour_utc")
        .agg(
            count("*").alias("records"),
            expr("sum(coalesce(octet_length(record_value), 0)) AS payload_bytes"),
            *(
                count_if(col("reject_reason") == reason).alias(reason)
                for reason in reasons
            ),
            count_if(is_accepted).alias("accepted"),
            count_if(is_accepted & ~is_plausible()).alias("implausible"),
        )
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """List each top-level JSON member name and type on the topic, and whether it is in the schema.

    Payloads are pre-aggregated by layout, so only the few distinct layouts are parsed.
    """
    member = col("member")
    agg_exprs = (
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        records.selectExpr(
            "*", "1 AS records", "record_ts AS first_seen", "record_ts AS last_seen"
        )
        .groupBy(mask_json_values("record_value").alias("layout"))
        .agg(*agg_exprs)
        .withColumn("member", explode(distinct_members("layout")))
        .groupBy(
            member_name(member).alias("member_name"),
            member_type(member).alias("json_type"),
        )
        .agg(*agg_exprs)
        .withColumn("in_schema", col("member_name").isin(READING.names))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each partition."""
    gap_ends = with_previous(
        records.select(*ARRIVAL_ORDER),
        keys=["record_partition"],
        position="record_offset",
        block_size=_OFFSETS_PER_BLOCK,
        carried=["record_ts"],
        keep=expr("record_offset > previous.record_offset + 1"),
    )
    return gap_ends.selectExpr(
        "record_partition",
        "previous.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - 1 - previous.record_offset AS missing_records",
        "previous.record_ts AS ts_before",
        "record_ts AS ts_after",
    )


def compute_lateness_profile(
    records: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
    window_minutes: int = DEFAULT_RULES.window_minutes,
) -> DataFrame:
    """Count late readings and affected windows for each allowed-lateness threshold, in minutes.

    A reading is late if an earlier arrival has an event time more than the threshold ahead of its
    own. Each distinct event time therefore has one deadline per threshold: the first such arrival.
    Deadlines are computed from one row per minute, which avoids sorting the whole topic.
    """
    valid_events = accepted_events(records).where("time_utc <= record_ts")
    minute = epoch_minutes(col("time_utc")).alias("minute")
    readings = materialise(
        valid_events.select(minute, struct(*ARRIVAL_ORDER).alias("arrival")), "arrivals"
    )
    # Materialise the deadlines so Spark knows their size and broadcasts them if they are small.
    deadlines = materialise(
        _compute_arrival_deadlines(readings, thresholds), "deadlines"
    )

    window_counts = (
        readings.join(deadlines, "minute")
        .groupBy(floor(col("minute") / window_minutes))
        .agg(
            count("*").alias("readings"),
            *(
                expr(f"count_if(arrival > deadline_{n}) AS late_{n}")
                for n in thresholds
            ),
        )
    )
    threshold_stats = (
        struct(
            lit(n).alias("allowed_minutes"),
            expr("coalesce(sum(readings), 0) AS readings"),
            expr(f"coalesce(sum(late_{n}), 0) AS late_readings"),
            expr(f"count_if(late_{n} > 0) AS windows_affected"),
        )
        for n in thresholds
    )
    return window_counts.agg(array(*threshold_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def _compute_arrival_deadlines(
    readings: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    # Each minute emits its first arrival, plus one probe row per threshold to look up the earliest
    # arrival among event times >= minute + threshold + 1. Positions are negated so that the running
    # minimum covers later event times.
    row_exprs = ["(-minute AS position, CAST(NULL AS INT) AS choice, first AS arrival)"]
    row_exprs += [
        f"(-minute - {n} - 1 AS position, {n} AS choice, NULL AS arrival)"
        for n in thresholds
    ]
    first_arrivals = readings.groupBy("minute").agg(F.min("arrival").alias("first"))
    running_minima = with_running_extreme(
        first_arrivals.selectExpr("minute", f"inline(array({', '.join(row_exprs)}))"),
        keys=[],
        position="position",
        block=expr(f"position div {BLOCK_MINUTES}"),
        value="arrival",
        largest=False,
    )
    return running_minima.groupBy("minute").agg(
        *(
            expr(f"min(arrival) FILTER (WHERE choice = {n}) AS deadline_{n}")
            for n in thresholds
        )
    )


def find_heavy_hitter_locations(
    records: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return counts for locations with at least ``min_share`` of records with valid coordinates."""
    counts = (
        filter_valid_coords(decode_events(records, ["location"]))
        .groupBy("lat", "lon")
        .count()
    )
    counts = materialise(counts, "location-counts")
    return counts.select(
        "lat",
        "lon",
        col("count").alias("approx_records"),
        counts.agg(F.sum("count")).scalar().alias("total_records"),
    ).where(col("approx_records") / col("total_records") >= min_share)


def recover_rejected_readings(records: DataFrame) -> DataFrame:
    """Recover plausible readings from rejected records using lenient parsing.

    Parsing tolerates uppercase letters and underscores in member names, quoted numbers, and
    timestamps with padding, seconds, a ``Z`` suffix or an alternative separator.
    """

    def extract_field(name: str) -> Column:
        def matches_name(member: Column) -> Column:
            return translate(lower(member_name(member)), "_", "") == name

        values = array_compact(
            transform(F.filter("members", matches_name), member_scalar)
        )
        # Multiple spellings of the same member are ambiguous, so require exactly one match.
        return when(size(values) == 1, trim(values[0]))

    def extract_number(name: str) -> Column:
        return regexp_extract(extract_field(name), r"\A-?[\d.eE+-]+\z", 0).try_cast(
            "double"
        )

    time_pattern = r"\A(.{10})[Tt ](.{5})(?::[0-5]\d)?Z?\z"
    reading = struct(
        parse_minute(
            regexp_replace(extract_field("time"), time_pattern, "$1T$2")
        ).alias("time_utc"),
        *(extract_number(name).alias(name) for name in ("temperature", "windspeed")),
    )
    return (
        validate_events(records)
        .where("reject_reason != 'malformed'")
        .transform(with_costly_column, "members", distinct_members("record_value"))
        .transform(with_costly_column, "reading", reading)
        .select(*ADDRESS_COLUMNS, "reject_reason", "reading.*")
        .where(col("time_utc").isNotNull() & is_plausible())
    )


def compute_hourly_latency(records: DataFrame) -> DataFrame:
    """Compute reading age at fetch time and fetch-to-send delay per hour of send time.

    This distinguishes stale provider data from producer backlog, which both cause late readings.
    """

    def to_epoch_seconds(col_name: str) -> Column:
        return since_epoch(col(col_name)).cast("decimal(20,6)").cast("double")

    fetched_at = col("fetched_epoch")
    delays = {
        "age": fetched_at - to_epoch_seconds("time_utc"),
        "wait": to_epoch_seconds("record_ts") - fetched_at,
    }
    return (
        accepted_events(records, "timestamp")
        .where(is_finite(fetched_at))
        .withColumn("hour_utc", floor_time(col("record_ts"), "1 hour"))
        .withColumns(delays)
        .groupBy("hour_utc")
        .agg(
            count("*").alias("readings"),
            avg("age").alias("avg_age_seconds"),
            F.max("age").alias("max_age_seconds"),
            avg("wait").alias("avg_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def find_unknown_locations(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return locations that have readings but no registered site. Per-site jobs skip these.

    ``swapped_site_id`` is the site that would match if latitude and longitude were swapped.
    """
    observed = (
        located_events(records)
        .groupBy("lat", "lon")
        .agg(
            count("*").alias("readings"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    registered = sites.groupBy("lat", "lon").agg(
        F.min("site_id").alias("swapped_site_id")
    )
    swapped = registered.selectExpr("lon AS lat", "lat AS lon", "swapped_site_id")
    return observed.join(registered, ["lat", "lon"], "left_anti").join(
        swapped, ["lat", "lon"], "left"
    )
