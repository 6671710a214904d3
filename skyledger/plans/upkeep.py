"""Maintenance queries that build, repair and audit the stored summaries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.analytics import summary_health
from skyledger.functions.times import time_literal
from skyledger.jobs import archive, upkeep
from skyledger.plans.workspace import (
    new_run,
    new_snapshot_table,
    new_table,
    open_recorded_topic,
)
from skyledger.schemas import DATED_SUMMARIES, WINDOW_SUMMARIES
from skyledger.scratch import scratch_path
from skyledger.sources.datasets import load
from skyledger.streaming.runs import TRIGGER_SECONDS
from skyledger.streaming.summaries import summarise_topic

SECOND_LOAD_FROM = datetime(2025, 10, 20)
EXPIRY_CUTOFFS = (datetime(2025, 10, 24), datetime(2025, 10, 27))


def aggregate_table_load(
    spark: SparkSession, data_dir: str, recent_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the summaries into a new table in two batches, old then recent, and read it back."""
    summaries_df = load(spark, data_dir, "stream_aggregates")
    table = new_table(spark)
    is_old = (col("window_start") < time_literal(recent_from)).eqNullSafe(True)
    upkeep.load_summaries(summaries_df.where(is_old), table)
    upkeep.load_summaries(summaries_df.where(~is_old), table)
    return table.read(WINDOW_SUMMARIES)


def migrate_aggregate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy nine-column table, stream into it and return its current windows."""
    table = new_table(spark)
    upkeep.load_summaries(load(spark, data_dir, "stream_aggregates"), table)
    table.add_batch_key()
    log = summarise_topic(open_recorded_topic(spark, data_dir), table, new_run(spark))
    return log.current_with_status()


def quality_control_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return the clean and quarantined readings with their verdicts."""
    clean_table = new_snapshot_table(spark)
    quarantine_table = new_snapshot_table(spark)
    archive.run_quality_control(
        load(spark, data_dir, "reading_archive"), clean_table, quarantine_table
    )
    output_cols = ("reading_id", "site_id", "time_text", "temperature", "windspeed")
    clean_df = clean_table.read().select(*output_cols, lit("clean").alias("verdict"))
    return clean_df.union(quarantine_table.read().select(*output_cols, "verdict"))


def expire_archive(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = EXPIRY_CUTOFFS
) -> DataFrame:
    """Apply retention to a copy of the archive and summarise expired and retained data by day."""
    store = archive.archive_store(spark, scratch_path(spark, "store"))
    summary_table = archive.expired_summary_table(spark, scratch_path(spark, "expired"))
    archive.load_store(load(spark, data_dir, "reading_archive"), store)
    for cutoff in cutoffs:
        archive.expire_readings(store, summary_table, cutoff)
    retained_df = archive.summarise_site_days(store.read()).selectExpr(
        "'kept' AS tier", "*"
    )
    return (
        summary_table.read()
        .selectExpr("'expired' AS tier", "*")
        .unionByName(retained_df)
    )


def backfill_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-minute summaries from the archive, partitioned by local date."""
    table = new_table(spark)
    upkeep.backfill_windows(load(spark, data_dir, "reading_archive"), table)
    return table.read(DATED_SUMMARIES).select(*DATED_SUMMARIES.names)


def compact_current_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the site log to one row per site and window."""
    table = upkeep.site_window_table(spark, scratch_path(spark, "site-windows"))
    upkeep.compact_log(load(spark, data_dir, "site_window_log"), table)
    return table.read().drop("local_date")


def repair_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the aggregate table with each window covered by the archive recomputed."""
    stored_df = load(spark, data_dir, "stream_aggregates")
    table = new_snapshot_table(spark)
    upkeep.repair_windows(stored_df, load(spark, data_dir, "reading_archive"), table)
    return table.read()


def merge_topic_into_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and corrected readings into the archive's observations."""
    table = upkeep.observation_table(spark, scratch_path(spark, "observations"))
    upkeep.load_observations(load(spark, data_dir, "reading_archive"), table)
    records_df = load(spark, data_dir, "topic_records")
    upkeep.merge_readings(records_df, load(spark, data_dir, "poll_sites"), table)
    return table.read().drop("date_utc")


def aggregate_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the aggregate table's revisions, duplicates and invalid rows per day."""
    return summary_health.audit_by_date(load(spark, data_dir, "stream_aggregates"))


def missing_window_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that have no summary in the aggregate table."""
    return summary_health.find_missing_windows(
        load(spark, data_dir, "stream_aggregates")
    )


def reconcile_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archive window as matching, mismatched or missing in the aggregate table."""
    stored_df = load(spark, data_dir, "stream_aggregates")
    return summary_health.reconcile_with_archive(
        stored_df, load(spark, data_dir, "reading_archive")
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each site's summaries changed after they were first published."""
    return summary_health.compute_revision_drift(
        load(spark, data_dir, "site_window_log")
    )


def majority_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's most frequent labels with those of its first reading."""
    return summary_health.compute_majority_labels(
        load(spark, data_dir, "topic_records")
    )


def revision_log_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the revisions that the streaming job writes at its default trigger interval."""
    records_df = load(spark, data_dir, "topic_records")
    return summary_health.simulate_revision_log(records_df, TRIGGER_SECONDS)
