"""Data quality and monitoring queries for the raw topic and API polling."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import fetch_health, topic_health
from skyledger.sources.datasets import load


def range_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event fields that fail their range checks."""
    return topic_health.find_range_violations(load(spark, data_dir, "topic_records"))


def hourly_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic throughput and rejected records per partition and hour."""
    return topic_health.count_hourly_rejections(load(spark, data_dir, "topic_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and types observed in producer payloads to detect schema drift."""
    return topic_health.detect_schema_drift(load(spark, data_dir, "topic_records"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets that the stream reader skips."""
    return topic_health.find_offset_gaps(load(spark, data_dir, "topic_records"))


def lateness_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss, in readings and windows, at each allowed lateness threshold."""
    return topic_health.compute_lateness_profile(load(spark, data_dir, "topic_records"))


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations that account for at least 1% of the topic's volume."""
    return topic_health.find_heavy_hitter_locations(
        load(spark, data_dir, "topic_records")
    )


def salvage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that can be recovered from rejected records."""
    return topic_health.recover_rejected_readings(
        load(spark, data_dir, "topic_records")
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly reading-to-fetch and fetch-to-publish latency."""
    return topic_health.compute_hourly_latency(load(spark, data_dir, "topic_records"))


def unregistered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that send readings but match no registered site."""
    records_df = load(spark, data_dir, "topic_records")
    return topic_health.find_unknown_locations(
        records_df, load(spark, data_dir, "poll_sites")
    )


def fetch_health_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily fetch outcomes and response times per site."""
    return fetch_health.compute_daily_fetch_health(
        load(spark, data_dir, "api_responses")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of three or more consecutive failed fetches per site."""
    return fetch_health.detect_outages(load(spark, data_dir, "api_responses"))


def failed_fetch_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed fetch to the site's latest valid reading in the previous two hours."""
    return fetch_health.get_fallback_readings(load(spark, data_dir, "api_responses"))


def unpublished_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were fetched but have no valid record in the topic."""
    responses_df = load(spark, data_dir, "api_responses")
    records_df = load(spark, data_dir, "topic_records")
    return fetch_health.find_unpublished_readings(responses_df, records_df)


def site_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected polls with archived readings per site and day."""
    archive_df = load(spark, data_dir, "reading_archive")
    sites_df = load(spark, data_dir, "poll_sites")
    return fetch_health.compute_daily_completeness(archive_df, sites_df)


def polling_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's polls that return a duplicate reading, to help tune its polling period."""
    archive_df = load(spark, data_dir, "reading_archive")
    sites_df = load(spark, data_dir, "poll_sites")
    return fetch_health.summarise_duplicate_polls(archive_df, sites_df)
