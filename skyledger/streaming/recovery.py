"""Demonstrate how the summary job recovers after a restart or a checkpoint reset."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, struct, when

from skyledger.operators.revisions import RevisionLog, newest_rows
from skyledger.operators.windows import WINDOW_BOUNDS
from skyledger.sources.tables import AppendTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.runs import open_run
from skyledger.streaming.summaries import summarise_topic


def simulate_restarts(
    input_batches: Sequence[DataFrame | None],
    topic: FolderTopic,
    table: AppendTable,
    checkpoint: str,
) -> DataFrame:
    """Start and stop the summary job once per batch of topic records, reusing one checkpoint.

    A ``None`` entry runs the job with no new input. Returns the latest revision of each window
    written by each launch, identified by ``run_number``.
    """
    outputs, last_batch_id = [], -1
    for run_number, records in enumerate(input_batches, start=1):
        if records is not None:
            topic.append_records(records)
        run = open_run(topic.spark, checkpoint, drain=True)
        log = summarise_topic(topic, table, run, with_counts=True)
        revisions = log.read().where(col("run_id") == run.run_id)
        first_batch_id = last_batch_id + 1
        last_batch_id = revisions.agg(expr("coalesce(max(batch_id), -1)")).first()[0]
        new_revisions = revisions.where(
            col("batch_id").between(first_batch_id, last_batch_id)
        )
        outputs.append(new_revisions.select(lit(run_number).alias("run_number"), "*"))
    latest = newest_rows(
        reduce(DataFrame.union, outputs), ["run_number", *WINDOW_BOUNDS], ["batch_id"]
    )
    return latest.drop("run_id", "batch_id")


def build_replay_report(log: RevisionLog, run_id: int) -> DataFrame:
    """Return each window's row count from earlier runs and its latest revision from ``run_id``."""
    value_cols = [name for name in log.schema.names if name not in WINDOW_BOUNDS]
    is_replayed = col("run_id").eqNullSafe(run_id)
    return (
        log.read()
        .dropna(subset=WINDOW_BOUNDS)
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            count_if(~is_replayed).alias("earlier_rows"),
            bool_or(is_replayed).alias("replayed"),
            F.max(when(is_replayed, struct("batch_id", *value_cols))).alias("newest"),
        )
        .select(
            *WINDOW_BOUNDS,
            "earlier_rows",
            "replayed",
            *(f"newest.{name}" for name in value_cols),
        )
    )
