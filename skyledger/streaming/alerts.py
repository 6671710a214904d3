"""Streaming jobs that monitor each location for high wind and silences (gaps in reporting).

Both pre-aggregate each micro-batch to a few time spans per location and hour before sorting, so
high-volume locations do not cause skew. Only rows changed by the micro-batch are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from skyledger.functions.labels import WIND_LIMITS
from skyledger.functions.ranges import is_plausible
from skyledger.functions.times import minute_interval
from skyledger.operators.events import ARRIVAL_ORDER, located_events
from skyledger.schemas import LAST_SEEN, SILENCES, WIND_SPANS
from skyledger.scratch import persisted
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.order import advance_high_watermark, sent_micros
from skyledger.streaming.runs import Sink, StreamRun

EPISODE_GAP_MINUTES = 60
SILENCE_MINUTES = 120

_LOCATION_KEYS = ("lat", "lon")


def episode_table(
    spark: SparkSession, path: str, gap_minutes: int = EPISODE_GAP_MINUTES
) -> KeyedTable:
    """Open the episode table. Episodes split at midnight so a late reading affects only its date."""
    keys = [*_LOCATION_KEYS, "date_utc"]

    def merge_episodes(existing: DataFrame, new_spans: DataFrame) -> DataFrame:
        return _merge_spans(existing.unionByName(new_spans), keys, gap_minutes)

    return KeyedTable.at(
        spark, path, WIND_SPANS, [*keys, "started_utc"], "date_utc", merge_episodes
    )


def track_wind_episodes(
    topic: Topic,
    table: KeyedTable,
    run: StreamRun,
    min_windspeed: float = WIND_LIMITS[-1],
    gap_minutes: int = EPISODE_GAP_MINUTES,
) -> DataFrame:
    """Upsert each micro-batch's high-wind spans into an :func:`episode_table` with the same gap.

    An event-time gap of more than ``gap_minutes`` starts a new episode, and an arbitrarily late
    reading can merge two episodes. Spark's session windows cannot do this without rewriting every
    session on each trigger. Returns the current episodes.
    """
    high_wind = located_events(topic.read_stream()).where(
        is_plausible() & (col("windspeed") >= min_windspeed)
    )
    high_wind = high_wind.selectExpr(
        *_LOCATION_KEYS, "time_utc", "windspeed", "date(time_utc) AS date_utc"
    )

    def write_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        time_window = F.window("time_utc", f"{gap_minutes} minutes")
        spans = batch_df.groupBy(*_LOCATION_KEYS, "date_utc", time_window).agg(
            F.min("time_utc").alias("started_utc"),
            F.max("time_utc").alias("ended_utc"),
            count("*").alias("readings"),
            F.max("windspeed").alias("max_windspeed"),
        )
        table.upsert(spans, batch)

    table.begin_run(run.run_id)
    run.execute({"episodes": Sink(high_wind, "append", write_batch)})
    return read_wind_episodes(table, gap_minutes)


def read_wind_episodes(
    table: KeyedTable, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Read an :func:`episode_table`, merging episodes that were split at midnight."""
    return _merge_spans(table.read(), list(_LOCATION_KEYS), gap_minutes)


def last_heard_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table where :func:`monitor_silences` stores each location's last-seen time."""
    return KeyedTable.at(spark, path, LAST_SEEN, _LOCATION_KEYS)


def monitor_silences(
    topic: Topic,
    last_seen: KeyedTable,
    alerts: BatchOutput,
    run: StreamRun,
    timeout_minutes: int = SILENCE_MINUTES,
) -> DataFrame:
    """Write an alert when a location is silent for longer than the timeout, and when it resumes.

    Silence is measured against the send time of the latest valid reading from any location, so
    alerts fire without input from the silent location and replays are deterministic. An
    out-of-order micro-batch fails the job. Returns all silences so far, with a null ``resumed_at``
    for ongoing ones.
    """
    arrivals = located_events(topic.read_stream()).select(
        *_LOCATION_KEYS, *ARRIVAL_ORDER
    )

    def is_overdue(watermark_micros: int | None) -> Column:
        return (
            lit(watermark_micros) - sent_micros("last_heard")
            > timeout_minutes * 60_000_000
        )

    def write_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        spans = batch_df.groupBy(
            *_LOCATION_KEYS, F.window("record_ts", f"{timeout_minutes} minutes")
        ).agg(
            F.min("record_ts").alias("first_heard"),
            F.max("record_ts").alias("last_heard"),
        )
        timeline = last_seen.read().unionByName(
            spans.drop("window"), allowMissingColumns=True
        )
        latest = timeline.groupBy(*_LOCATION_KEYS).agg(
            F.max("last_heard").alias("last_heard"),
            expr("count(first_heard) > 0 AS in_batch"),
        )
        with persisted(batch_df):
            prev_watermark, watermark = advance_high_watermark(batch_df, run, batch)
            started = latest.where(
                is_overdue(watermark) & (col("in_batch") | ~is_overdue(prev_watermark))
            )
            ended = _find_ended_silences(timeline, minute_interval(timeout_minutes))
            # Write alerts first, so a crash before the upsert replays from the same state.
            alerts.write(
                ended.unionByName(started.drop("in_batch"), allowMissingColumns=True),
                batch,
            )
            last_seen.upsert(latest.where("in_batch"), batch)

    last_seen.begin_run(run.run_id)
    run.execute({"silences": Sink(arrivals, "append", write_batch)})
    silences = alerts.read(SILENCES, run.run_id)
    return silences.groupBy(*_LOCATION_KEYS, "last_heard").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def _max_previous_end(keys: list[str], start_col: str, end_col: str) -> Column:
    """Return the maximum ``end_col`` over the preceding spans with the same key."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    return F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _merge_spans(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    gap = col("started_utc") - _max_previous_end(keys, "started_utc", "ended_utc")
    window = Window.partitionBy(*keys).orderBy("started_utc", "ended_utc")
    return (
        spans.withColumn("after_gap", gap > minute_interval(gap_minutes))
        .withColumn("episode", count_if("after_gap").over(window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("started_utc").alias("started_utc"),
            F.max("ended_utc").alias("ended_utc"),
            F.sum("readings").alias("readings"),
            F.max("max_windspeed").alias("max_windspeed"),
        )
        .drop("episode")
    )


def _find_ended_silences(timeline: DataFrame, timeout: Column) -> DataFrame:
    previous_end = _max_previous_end(list(_LOCATION_KEYS), "first_heard", "last_heard")
    return (
        timeline.withColumn("heard_before", previous_end)
        .where(col("first_heard") - col("heard_before") > timeout)
        .selectExpr(
            *_LOCATION_KEYS, "heard_before AS last_heard", "first_heard AS resumed_at"
        )
    )
