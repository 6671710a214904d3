"""Log one line of progress metrics per micro-batch for external monitoring."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)

# Listener events are asynchronous, so a query's final events arrive shortly after it terminates.
_LAST_EVENT_SECONDS = 10


def batch_metrics(progress: StreamingQueryProgress) -> dict:
    """Return a micro-batch's input row count, duration, state size and consumer lag.

    ``offsets_behind`` is the maximum lag across Kafka partitions, or null for other sources.
    """
    lags = [source.metrics.get("maxOffsetsBehindLatest") for source in progress.sources]
    return {
        "query": progress.name,
        "batch_id": progress.batchId,
        "records": progress.numInputRows,
        "seconds": progress.batchDuration / 1000,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "offsets_behind": max((int(lag) for lag in lags if lag), default=None),
    }


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log every streaming query's start and termination, and its :func:`batch_metrics` as JSON."""
    listener = _ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.all_ended.wait(_LAST_EVENT_SECONDS)
        spark.streams.removeListener(listener)


class _ProgressLogger(StreamingQueryListener):
    def __init__(self) -> None:
        self._running: set[UUID] = set()
        self.all_ended = Event()
        self.all_ended.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._running.add(event.runId)
        self.all_ended.clear()
        logger.info("query %s started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        logger.info("%s", json.dumps(batch_metrics(event.progress)))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error("query %s failed: %s", event.id, event.exception)
        else:
            logger.info("query %s stopped", event.id)
        self._running.discard(event.runId)
        if not self._running:
            self.all_ended.set()
