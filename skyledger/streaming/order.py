"""Ordering checks for jobs that require micro-batches to follow arrival order.

Limiting the micro-batch size can make a topic's partitions advance unevenly. These jobs then
fail rather than drop readings or raise false alerts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import since_epoch
from skyledger.operators.events import ADDRESS_COLUMNS
from skyledger.sources.tables import BatchKey
from skyledger.streaming.runs import StreamRun

OUT_OF_ORDER_MESSAGE = (
    "micro-batches are out of arrival order; replay a copy made by sort-topic"
)


def sent_micros(timestamp_col: str = "record_ts") -> Column:
    """Convert a send timestamp to microseconds since the epoch."""
    return (since_epoch(col(timestamp_col)).cast("decimal(20,6)") * 1_000_000).cast(
        "long"
    )


def advance_high_watermark(
    batch_df: DataFrame, run: StreamRun, batch: BatchKey
) -> list[int | None]:
    """Validate that a micro-batch follows all earlier ones and record the new high watermark.

    Call this before writing any of the batch's output. Returns the maximum :func:`sent_micros`
    before and after the batch; each is None if no record had been seen by then.
    """
    arrivals = batch_df.select(array(sent_micros(), *ADDRESS_COLUMNS).alias("arrival"))
    first, last = arrivals.agg(F.min("arrival"), F.max("arrival")).first()
    previous = run.noted("arrival", batch.batch_id - 1)
    if (
        first
        and previous
        and [first[0] + run.disorder_seconds * 1_000_000, *first[1:]] < previous
    ):
        raise RuntimeError(OUT_OF_ORDER_MESSAGE)
    current = run.note(
        "arrival", batch.batch_id, max(filter(None, (previous, last)), default=None)
    )
    return [watermark and watermark[0] for watermark in (previous, current)]


class DroppedRowsMonitor:
    """A query monitor that fails the job if the watermark has dropped any rows."""

    def __init__(self) -> None:
        self._checked_until = None

    def __call__(self, query: StreamingQuery) -> None:
        latest = query.lastProgress
        if latest and latest.timestamp != self._checked_until:
            self._checked_until = latest.timestamp
            for progress in query.recentProgress:
                if any(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ):
                    raise RuntimeError(
                        f"{OUT_OF_ORDER_MESSAGE} (batch {progress.batchId} lost readings)"
                    )
