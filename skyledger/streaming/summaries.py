"""Streaming aggregations of readings over event-time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from skyledger.functions.ranges import is_plausible
from skyledger.functions.times import (
    SECONDS_PER_DAY,
    from_epoch,
    epoch_seconds,
    floor_time,
    minute_interval,
    to_local,
)
from skyledger.operators.events import LABEL_FIELDS, accepted_events, located_events
from skyledger.operators.revisions import RevisionLog
from skyledger.operators.windows import (
    WINDOW_BOUNDS,
    DEFAULT_RULES,
    MEASURES,
    SummaryRules,
    measure_aggregates,
    summarise_windows,
)
from skyledger.scratch import persisted
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import AppendTable, BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.order import DroppedRowsMonitor
from skyledger.streaming.runs import Sink, StreamRun, print_rows

PREVIEW_ROWS = 20
ALLOWED_LATENESS_MINUTES = 60
# 2^14 HyperLogLog registers take 16 kB per hourly sketch and give a standard error of 0.8%.
LOCATION_SKETCH_BITS = 14

# Spark's watermark starts at 1970 and drops older rows, so shift event times 2,000 years ahead.
# Leap years repeat every 400 years, so query progress still shows the actual month, day and time.
_WATERMARK_LEAD_SECONDS = 5 * 146_097 * SECONDS_PER_DAY


def pooled_summaries(
    records: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise all accepted readings per window, from a streaming or batch DataFrame."""
    return summarise_windows(accepted_events(records, *LABEL_FIELDS), rules=rules)


def summarise_topic(
    topic: Topic,
    table: AppendTable,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
    with_counts: bool = False,
    preview: bool = False,
    console: bool = False,
    view: SnapshotTable | None = None,
) -> RevisionLog:
    """Run the main job, appending a revision to ``table`` for each window a micro-batch updates.

    Args:
        with_counts: also store each revision's ``readings`` count.
        preview: print each batch's id and first rows before it is written.
        console: also print the complete result after each batch.
        view: also materialise the complete result in this table so it can be queried.
    """
    summaries = pooled_summaries(topic.read_stream(), rules)
    if not with_counts:
        summaries = summaries.drop("readings")
    log = RevisionLog(table, summaries.schema, WINDOW_BOUNDS)
    log.create_if_absent()

    def append_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        # Late readings update a window in nearly every state partition. Repartition by date (a few
        # hundred windows each) to avoid one file or database connection per partition and trigger.
        log.append(batch_df.repartition(col("window_start").cast("date")), batch)

    def show_and_append(batch_df: DataFrame, batch: BatchKey) -> None:
        with persisted(batch_df):
            print(f"Batch {batch.batch_id}")
            batch_df.show(PREVIEW_ROWS, truncate=False)
            append_batch(batch_df, batch)

    sinks = {
        "table": Sink(summaries, "update", show_and_append if preview else append_batch)
    }
    if console:
        sinks["console"] = Sink(summaries, "complete", _print_newest_first)
    if view is not None:
        view.create_if_absent(summaries.schema)
        sinks["view"] = Sink(summaries, "complete", view.replace_all)
    run.execute(sinks)
    return log


def summarise_locations(
    topic: Topic,
    table: AppendTable,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
) -> RevisionLog:
    """Write summary revisions per location, unlike the main job, which pools all locations."""
    readings = located_events(topic.read_stream(), *LABEL_FIELDS)
    summaries = summarise_windows(readings, ["lat", "lon"], rules=rules)
    return _log_revisions(summaries, ["window_start", "lat", "lon"], table, run)


def summarise_sliding(
    topic: Topic,
    table: AppendTable,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
    length_minutes: int = 60,
    step_minutes: int = 15,
) -> RevisionLog:
    """Write sliding-window summaries of each location's plausible readings to a revision log."""
    window = F.window(
        rules.local_time(), f"{length_minutes} minutes", f"{step_minutes} minutes"
    )
    summaries = (
        located_events(topic.read_stream())
        .where(is_plausible())
        .withColumn("window_start", window["start"])
        .groupBy("lat", "lon", "window_start")
        .agg(*measure_aggregates())
        .withColumn("window_end", col("window_start") + minute_interval(length_minutes))
        .select("lat", "lon", *WINDOW_BOUNDS, "readings", *MEASURES)
    )
    return _log_revisions(summaries, ["window_start", "lat", "lon"], table, run)


def count_active_locations(
    topic: Topic, table: AppendTable, run: StreamRun
) -> RevisionLog:
    """Write hourly reading counts and distinct location estimates from a fixed-size HLL sketch."""
    sketch = hll_sketch_agg(xxhash64("lat", "lon"), LOCATION_SKETCH_BITS)
    hourly_counts = (
        located_events(topic.read_stream())
        .withColumn("hour_utc", floor_time(col("time_utc"), "1 hour"))
        .groupBy("hour_utc")
        .agg(
            count("*").alias("readings"),
            hll_sketch_estimate(sketch).alias("approx_locations"),
        )
    )
    return _log_revisions(hourly_counts, ["hour_utc"], table, run)


def write_closed_windows(
    topic: Topic,
    output: BatchOutput,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    per_location: bool = False,
) -> DataFrame:
    """Write each window once, when the watermark passes it, and evict its state.

    Only readings sent within the allowed lateness after their event time are included. This stops
    a future-dated reading from closing every window early and makes the result independent of
    micro-batch boundaries. The job fails if batches are so far out of order that a reading's window
    has already closed. Returns the windows closed so far, pooled unless ``per_location`` is set.
    """
    readings = (located_events if per_location else accepted_events)(
        topic.read_stream()
    )
    keys = ["lat", "lon"] if per_location else []
    delay = col("record_ts") - col("time_utc")
    shifted_time = timestamp_seconds(
        epoch_seconds(col("time_utc")) + _WATERMARK_LEAD_SECONDS
    )

    def get_local_bound(bound: str) -> Column:
        seconds = unix_seconds(f"window.{bound}") - _WATERMARK_LEAD_SECONDS
        return to_local(from_epoch(seconds, "SECOND"), rules.zone).alias(
            f"window_{bound}"
        )

    closed_windows = (
        readings.where(
            (delay >= minute_interval(0)) & (delay < minute_interval(lateness_minutes))
        )
        .select(*keys, shifted_time.alias("instant"), "temperature", "windspeed")
        .withWatermark("instant", f"{lateness_minutes} minutes")
        .groupBy(F.window("instant", rules.duration), *keys)
        .agg(*measure_aggregates())
        .select(
            *keys,
            get_local_bound("start"),
            get_local_bound("end"),
            "readings",
            *MEASURES,
        )
    )
    run.execute(
        {"closed": Sink(closed_windows, "append", output.write, DroppedRowsMonitor())}
    )
    return output.read(closed_windows.schema, run.run_id)


def _print_newest_first(summaries: DataFrame, batch: BatchKey) -> None:
    with persisted(summaries):
        print_rows(summaries.orderBy(desc("window_start")), batch)


def _log_revisions(
    df: DataFrame, keys: Sequence[str], table: AppendTable, run: StreamRun
) -> RevisionLog:
    log = RevisionLog(table, df.schema, keys)
    log.create_if_absent()
    run.execute({"table": Sink(df, "update", log.append)})
    return log
