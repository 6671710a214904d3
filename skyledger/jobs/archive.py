"""Batch jobs for archive quality control and retention."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from skyledger.analytics.series import (
    detect_flatline_runs,
    detect_spikes,
    with_run_length,
)
from skyledger.functions.ranges import is_plausible
from skyledger.functions.times import SECONDS_PER_DAY
from skyledger.operators.readings import is_complete, with_time_utc
from skyledger.operators.windows import (
    DEFAULT_RULES,
    SummaryRules,
    merge_measures,
    measure_aggregates,
)
from skyledger.schemas import READING_ARCHIVE
from skyledger.scratch import materialise, materialise_split
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import BatchKey

_SITE_TIME_KEY = ["site_id", "time_utc"]
_SITE_DATE_KEY = ["site_id", "local_date"]
# Cap the fetch day partition at late 2096. Later fetch times are invalid.
_MAX_FETCH_DAY = 46_296


def with_verdict(archive: DataFrame) -> DataFrame:
    """Deduplicate readings by ID and add ``time_utc`` and the first matching ``verdict``.

    In order, the verdicts are ``missing_field``, ``bad_time``, ``out_of_range``, ``no_site``,
    ``repeat`` (a lower ID with the same site and time passed the preceding checks), ``spike``,
    ``frozen`` (continues a flatline run) and ``clean``. Spikes and flatlines are both detected on
    the full set of observations, before any are removed.
    """
    validation_error = (
        when(~is_complete(), "missing_field")
        .when(col("time_utc").isNull(), "bad_time")
        .when(~is_plausible(), "out_of_range")
        .when(col("site_id").isNull(), "no_site")
    )
    observations = (
        with_time_utc(archive).where(validation_error.isNull()).groupBy(*_SITE_TIME_KEY)
    )
    first_values = (
        min_by(name, "reading_id").alias(name) for name in ("temperature", "windspeed")
    )
    observations = observations.agg(
        F.min("reading_id").alias("reading_id"), *first_values
    )
    observations = materialise(observations, "observed")

    flagged = detect_spikes(observations, keep_others=True)
    findings = with_run_length(
        flagged, detect_flatline_runs(observations), block=col("block")
    )
    anomaly = when(col("is_spike"), "spike").when(
        col("run_length").isNotNull(), "frozen"
    )
    findings = findings.select(
        "reading_id", anomaly.otherwise("clean").alias("finding")
    )
    readings = archive.dropDuplicates(["reading_id"]).join(
        findings, "reading_id", "left"
    )
    verdict = coalesce(validation_error, "finding", lit("repeat"))
    return with_time_utc(readings).withColumn("verdict", verdict).drop("finding")


def run_quality_control(
    archive: DataFrame,
    clean_table: SnapshotTable,
    quarantine_table: SnapshotTable,
    rules: SummaryRules = DEFAULT_RULES,
) -> None:
    """Overwrite the clean table with labelled clean readings and the quarantine with the rest."""
    is_clean = col("verdict") == "clean"
    clean_df, rejected_df = materialise_split(
        with_verdict(archive), is_clean, "verdicts"
    )
    clean_df = rules.with_labels(clean_df).withColumn("local_time", rules.local_time())
    clean_table.replace_all(clean_df.drop("time_utc", "verdict"))
    quarantine_table.replace_all(rejected_df.drop("time_utc"))


def archive_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Return an archive table partitioned by ``fetch_day``, so expiry rewrites at most one day."""
    return SnapshotTable(spark, path, "fetch_day", ["reading_id"])


def expired_summary_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of :func:`summarise_site_days` rollups that replace expired readings."""
    return SnapshotTable(spark, path, "local_date", ["site_id"])


def load_store(archive: DataFrame, store: SnapshotTable) -> None:
    """Overwrite an :func:`archive_store` with a copy of the archive."""
    clamped_epoch = least(
        greatest("fetched_epoch", lit(0)), lit(_MAX_FETCH_DAY * SECONDS_PER_DAY)
    )
    day = when(col("fetched_epoch").isNotNull(), floor(clamped_epoch / SECONDS_PER_DAY))
    store.replace_all(
        archive.select(*READING_ARCHIVE.names, day.cast("int").alias("fetch_day"))
    )


def expire_readings(
    store: SnapshotTable,
    summaries: SnapshotTable,
    cutoff: datetime,
    rules: SummaryRules = DEFAULT_RULES,
) -> list[str]:
    """Roll up readings fetched before a UTC ``cutoff`` and remove them from the store.

    Both tables record the sequence number and cutoff of their last expiry. The summaries are
    committed first, so if they are ahead, a retry only updates the store and never double-counts.

    Expired files written by this ``store`` instance are deleted. Those from earlier writers are no
    longer referenced by the store, and their directories are returned for the caller to delete.
    """
    summaries.create_if_absent(summarise_site_days(store.read(), rules).schema)
    last_expiry = summaries.last_batch()
    if last_expiry:
        _drop_expired(store, last_expiry)
    expiry = BatchKey(
        last_expiry.run_id + 1 if last_expiry else 0, _epoch_micros(cutoff)
    )
    summaries.merge(
        summarise_site_days(store.read().where(_is_expired(expiry)), rules),
        _merge_daily_summaries,
        expiry,
    )
    _drop_expired(store, expiry)
    return store.purge()


def summarise_site_days(
    archive: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Count all readings and aggregate the plausible ones by site and local date.

    Groups with a null site or date are included.
    """
    readings = archive.select(
        "reading_id", "site_id", "time_text", "temperature", "windspeed"
    )
    readings = with_time_utc(readings.distinct())
    is_valid = col("time_utc").isNotNull() & is_plausible()
    masked_columns = {
        name: when(is_valid, col(name)) for name in ("temperature", "windspeed")
    }
    event_count, *other_aggs = measure_aggregates("events")
    return (
        readings.withColumns(masked_columns)
        .groupBy("site_id", rules.local_time().cast("date").alias("local_date"))
        .agg(event_count, count("temperature").alias("plausible"), *other_aggs)
    )


def _epoch_micros(time: datetime) -> int:
    return round(time.replace(tzinfo=UTC).timestamp() * 1e6)


def _is_expired(expiry: BatchKey) -> Column:
    return col("fetched_epoch") < expiry.batch_id / 1e6


def _merge_daily_summaries(stored: DataFrame, more: DataFrame) -> DataFrame:
    grouped = stored.unionByName(more).groupBy(*_SITE_DATE_KEY)
    return grouped.agg(F.sum("events").alias("events"), *merge_measures("plausible"))


def _drop_expired(store: SnapshotTable, expiry: BatchKey) -> None:
    affected_days = (
        store.read().where(_is_expired(expiry)).select("fetch_day").distinct()
    )
    store.merge(
        affected_days,
        lambda stored, _: stored.where(~_is_expired(expiry).eqNullSafe(True)),
        expiry,
    )
