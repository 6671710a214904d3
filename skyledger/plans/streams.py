"""Queries that run each streaming job until it has consumed the whole recorded topic."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.functions.times import time_literal
from skyledger.plans.workspace import (
    create_site_source,
    new_output,
    new_run,
    new_snapshot_table,
    new_table,
    new_topic,
    create_ordered_topic,
    open_recorded_topic,
)
from skyledger.scratch import scratch_path
from skyledger.sources.datasets import load
from skyledger.streaming import (
    alerts,
    archiver,
    dedup,
    recovery,
    routing,
    summaries,
    upserts,
)
from skyledger.streaming.chain import run_pipeline
from skyledger.streaming.runs import open_run

RESTART_AT = datetime(2025, 11, 4)


def stream_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return the latest revision of each five-minute window."""
    topic = open_recorded_topic(spark, data_dir)
    return summaries.summarise_topic(topic, new_table(spark), new_run(spark)).current()


def stream_fan_out_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one aggregation to the table and console sinks and return the contents of both."""
    topic = open_recorded_topic(spark, data_dir)
    console_view = new_snapshot_table(spark)
    log = summaries.summarise_topic(
        topic, new_table(spark), new_run(spark), view=console_view
    )
    return _union_with_tag("sink", table=log.current(), console=console_view.read())


def stream_restart_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate restarts from a checkpoint and report the output of each launch.

    The job processes the records sent before ``restart_at``, resumes with the remaining records,
    and then resumes with no new data.
    """
    records_df = load(spark, data_dir, "topic_records")
    is_before_restart = col("record_ts") < time_literal(restart_at)
    launch_inputs = [
        records_df.where(is_before_restart),
        records_df.where(~is_before_restart),
        None,
    ]
    checkpoint = scratch_path(spark, "checkpoint")
    return recovery.simulate_restarts(
        launch_inputs, new_topic(spark), new_table(spark), checkpoint
    )


def stream_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from empty state into a copy of the stored table and report each window."""
    table = new_table(spark)
    table.append(load(spark, data_dir, "stream_aggregates"))
    table.add_batch_key()
    run = open_run(spark, scratch_path(spark, "checkpoint"), reset=True, drain=True)
    log = summaries.summarise_topic(open_recorded_topic(spark, data_dir), table, run)
    return recovery.build_replay_report(log, run.run_id)


def responses_to_served_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on recorded responses and return the served history."""
    responses_df = load(spark, data_dir, "api_responses")
    checkpoint = scratch_path(spark, "checkpoint")
    return run_pipeline(responses_df, new_topic(spark), new_table(spark), checkpoint)


def stream_inspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each payload with its partition and offset, using an independent consumer."""
    topic = open_recorded_topic(spark, data_dir)
    return routing.write_payloads(topic, new_output(spark), new_run(spark))


def stream_route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each record and return its destination and rejection reason, if any."""
    processed_df, rejected_df = routing.route_events(
        open_recorded_topic(spark, data_dir),
        new_output(spark),
        new_output(spark),
        new_run(spark),
    )
    routed_df = _union_with_tag(
        "destination", processed=processed_df, dead_letter=rejected_df
    )
    return routed_df.select(
        "record_partition", "record_offset", "destination", "reject_reason"
    )


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new archive rows for the topic's events, with IDs continuing from the last reading."""
    topic = create_ordered_topic(spark, data_dir)
    read_sites = create_site_source(spark, data_dir)
    first_id = archiver.next_reading_id(load(spark, data_dir, "reading_archive"))
    archived_df = archiver.archive_events(
        topic, read_sites, new_output(spark), new_run(spark), first_id
    )
    return archived_df.selectExpr("* EXCEPT (coords)", "coords.*")


def stream_location_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final five-minute summaries per location."""
    topic = open_recorded_topic(spark, data_dir)
    return summaries.summarise_locations(
        topic, new_table(spark), new_run(spark)
    ).current()


def stream_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final summaries per location over one-hour windows sliding every 15 minutes."""
    topic = open_recorded_topic(spark, data_dir)
    return summaries.summarise_sliding(
        topic, new_table(spark), new_run(spark)
    ).current()


def stream_approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and approximate distinct location count per hour."""
    topic = open_recorded_topic(spark, data_dir)
    return summaries.count_active_locations(
        topic, new_table(spark), new_run(spark)
    ).current()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows finalised with one hour of allowed lateness."""
    topic = create_ordered_topic(spark, data_dir)
    return summaries.write_closed_windows(topic, new_output(spark), new_run(spark))


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by location and reading time, keeping the first record."""
    topic = create_ordered_topic(spark, data_dir)
    return dedup.write_distinct_readings(topic, new_output(spark), new_run(spark))


def stream_dedup_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute summaries of deduplicated readings."""
    table = dedup.totals_table(spark, scratch_path(spark, "totals"))
    return dedup.summarise_distinct_readings(
        create_ordered_topic(spark, data_dir), table, new_run(spark)
    )


def stream_upsert_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the per-site table with the site log's latest rows, then upsert the topic into it."""
    table = upserts.live_site_windows(spark, scratch_path(spark, "site-windows"))
    upserts.seed_site_windows(load(spark, data_dir, "site_window_log"), table)
    read_sites = create_site_source(spark, data_dir)
    upserts.upsert_site_windows(
        open_recorded_topic(spark, data_dir), read_sites, table, new_run(spark)
    )
    return upserts.read_site_windows(table)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conditions at each location."""
    table = upserts.conditions_table(spark, scratch_path(spark, "conditions"))
    upserts.track_current_conditions(
        open_recorded_topic(spark, data_dir), table, new_run(spark)
    )
    return upserts.read_current_conditions(table)


def stream_high_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-wind episodes per location."""
    table = alerts.episode_table(spark, scratch_path(spark, "episodes"))
    return alerts.track_wind_episodes(
        open_recorded_topic(spark, data_dir), table, new_run(spark)
    )


def stream_silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of inactivity longer than two hours per location."""
    topic = create_ordered_topic(spark, data_dir)
    last_seen_table = alerts.last_heard_table(spark, scratch_path(spark, "last-heard"))
    return alerts.monitor_silences(
        topic, last_seen_table, new_output(spark), new_run(spark)
    )


def _union_with_tag(tag_col: str, **dfs_by_tag: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
