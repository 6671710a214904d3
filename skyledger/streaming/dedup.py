"""Streaming deduplication of readings that were polled or sent more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    raise_error,
    struct,
    when,
)

from skyledger.functions.ranges import is_plausible
from skyledger.jobs.upkeep import with_local_date
from skyledger.operators.events import ADDRESS_COLUMNS, ARRIVAL_ORDER, located_events
from skyledger.operators.windows import (
    WINDOW_BOUNDS,
    DEFAULT_RULES,
    SummaryRules,
    merge_measures,
    measure_aggregates,
)
from skyledger.schemas import DISTINCT_TOTALS
from skyledger.scratch import persisted
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.order import OUT_OF_ORDER_MESSAGE
from skyledger.streaming.runs import Sink, StreamRun


def deduplicate_readings(
    readings: DataFrame, run: StreamRun, *value_cols: str
) -> DataFrame:
    """Return an update-mode stream that emits the first record per location and event time once.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and shuffle all of a
    key's duplicates to one task. An aggregation keeps the earliest arrival and combines duplicates
    before the shuffle. It also tracks the first and last micro-batch containing each key, and a
    key is new only while these match. Batch timestamps are checkpointed, so retries are
    deterministic. The job fails if a later micro-batch has a record that should have been first.
    """
    is_in_order = expr(
        f"""first.batch_time = passed.batch_time
        OR passed.record_ts - first.record_ts < INTERVAL {run.disorder_seconds:d} SECONDS"""
    )
    order_error = raise_error(OUT_OF_ORDER_MESSAGE)
    return (
        readings.withColumn("batch_time", current_timestamp())
        .groupBy("time_utc", "lat", "lon")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "batch_time", *value_cols)).alias("first"),
            F.min(struct("batch_time", "record_ts")).alias("passed"),
            F.max("batch_time").alias("last_seen"),
        )
        .where(
            when(is_in_order, expr("passed.batch_time = last_seen")).otherwise(
                order_error
            )
        )
        .select(
            "lat",
            "lon",
            "time_utc",
            *(f"first.{name}" for name in (*ADDRESS_COLUMNS, *value_cols)),
        )
    )


def write_distinct_readings(
    topic: Topic, output: BatchOutput, run: StreamRun
) -> DataFrame:
    """Append deduplicated readings to ``output`` and return the rows written so far."""
    readings = located_events(topic.read_stream(), "weathercode")
    deduplicated = deduplicate_readings(
        readings, run, "temperature", "windspeed", "weathercode"
    )
    run.execute({"readings": Sink(deduplicated, "update", output.write)})
    return output.read(deduplicated.schema, run.run_id)


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of :func:`summarise_distinct_readings`, partitioned by local date."""
    return KeyedTable.at(
        spark, path, DISTINCT_TOTALS, ["local_date", *WINDOW_BOUNDS], "local_date"
    )


def summarise_distinct_readings(
    topic: Topic, table: KeyedTable, run: StreamRun, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Maintain pooled summaries of deduplicated readings, so polling frequency does not bias them.

    Spark cannot chain two aggregations in update mode. Instead, each micro-batch merges its new
    plausible readings with the stored totals of the affected windows and upserts only those
    windows, exactly once. Returns the current summaries.
    """
    readings = located_events(topic.read_stream()).where(is_plausible())
    deduplicated = deduplicate_readings(readings, run, "temperature", "windspeed")

    def write_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        windowed = with_local_date(
            rules.with_window_end(rules.with_window_start(batch_df))
        )
        with persisted(
            windowed.groupBy(*table.keys).agg(*measure_aggregates())
        ) as batch_totals:
            dates = [
                date
                for (date,) in batch_totals.select("local_date").distinct().collect()
            ]
            existing = table.read().where(col("local_date").isin(dates))
            combined = existing.join(batch_totals, table.keys, "left_semi").unionByName(
                batch_totals
            )
            table.upsert(combined.groupBy(*table.keys).agg(*merge_measures()), batch)

    table.begin_run(run.run_id)
    run.execute({"totals": Sink(deduplicated, "update", write_batch)})
    return table.read().drop("local_date")
