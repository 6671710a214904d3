"""Start, resume and supervise streaming queries."""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.filesystem import SharedPath
from skyledger.sources.tables import BatchKey, get_run_folder, list_run_ids

TRIGGER_SECONDS = 20

_SUPERVISION_SECONDS = 1


@dataclass(frozen=True)
class Sink:
    """One output of a job. ``monitor`` is called with the running query and may raise to stop it."""

    rows: DataFrame
    mode: str
    write: Callable[[DataFrame, BatchKey], None]
    monitor: Callable[[StreamingQuery], None] | None = None


@dataclass(frozen=True)
class StreamRun:
    """One pass over a topic from its earliest offsets, across any number of restarts.

    With ``drain``, a job processes all available data and returns. Otherwise it runs a micro-batch
    every ``trigger_seconds`` until one of its queries stops. Jobs that depend on arrival order fail
    if a record was sent more than ``disorder_seconds`` before a record in an earlier micro-batch.
    """

    run_id: int
    checkpoint: SharedPath
    drain: bool = False
    trigger_seconds: float = TRIGGER_SECONDS
    disorder_seconds: int = 0

    def execute(self, sinks: Mapping[str, Sink]) -> None:
        """Run all sinks concurrently, each with a checkpoint directory named after it.

        If one fails, the others are stopped and its error is raised.
        """
        queries: list[StreamingQuery] = []
        try:
            for name, sink in sinks.items():
                queries.append(self._start(name, sink))
            self._supervise(queries, list(sinks.values()))
        finally:
            for query in queries:
                query.stop()

    def note(self, name: str, batch_id: int, value: Any) -> Any:
        """Checkpoint and return a small metadata value for a batch. Retries get the original value."""
        if not (file := self._note_file(name, batch_id)).exists():
            file.write_text(json.dumps(value))
        return self.noted(name, batch_id)

    def noted(self, name: str, batch_id: int) -> Any:
        """Return the value that :meth:`note` stored for a micro-batch, or None."""
        file = self._note_file(name, batch_id)
        return json.loads(file.read_text()) if file.exists() else None

    def _note_file(self, name: str, batch_id: int) -> SharedPath:
        return self.checkpoint / "notes" / name / f"{batch_id}.json"

    def _start(self, name: str, sink: Sink) -> StreamingQuery:
        checkpoint = self.checkpoint / name
        writer = sink.rows.writeStream.queryName(checkpoint.uri).outputMode(sink.mode)
        writer = writer.foreachBatch(
            self._batch_handler(sink.write, checkpoint.exists())
        )
        return (
            self._triggered(writer).option("checkpointLocation", checkpoint.uri).start()
        )

    def _triggered(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.trigger_seconds * 1000)} milliseconds"
        )

    def _batch_handler(
        self, write_batch: Callable[[DataFrame, BatchKey], None], may_be_retry: bool
    ) -> Callable[[DataFrame, int], None]:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_retry
            write_batch(batch_df, BatchKey(self.run_id, batch_id))
            if may_be_retry:
                # Outputs skip batches they have already written, but Spark only commits a batch's
                # state once every row has been computed, so force evaluation with a no-op write.
                batch_df.write.format("noop").mode("append").save()
                may_be_retry = False

        return handle_batch

    def _supervise(self, queries: list[StreamingQuery], sinks: list[Sink]) -> None:
        running = queries
        while running and (self.drain or len(running) == len(queries)):
            running = [
                q for q in running if not q.awaitTermination(_SUPERVISION_SECONDS)
            ]
            for query, sink in zip(queries, sinks, strict=True):
                if sink.monitor:
                    sink.monitor(query)


def print_rows(rows: DataFrame, batch: BatchKey) -> None:
    """Print every row to the console as a line of JSON, fetching one partition at a time."""
    print(f"Batch {batch.batch_id}")
    lines = rows.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in lines.toLocalIterator():
        print(line)


def new_run_id(after: int = 0) -> int:
    """Generate a run id from the current time in milliseconds, always greater than ``after``."""
    return max(time.time_ns() // 1_000_000, after + 1)


def open_run(
    spark: SparkSession,
    checkpoint: str,
    reset: bool = False,
    drain: bool = False,
    trigger_seconds: float = TRIGGER_SECONDS,
    disorder_seconds: int = 0,
) -> StreamRun:
    """Resume the latest run under ``checkpoint``, or start one if none exists or on ``reset``.

    A reset deletes nothing. The new run gets empty state and a higher run id, even if earlier
    checkpoints were lost, so its rows supersede those of earlier runs although batch ids restart.
    """
    root = SharedPath(spark, checkpoint)
    run_id = max(list_run_ids(root), default=0)
    if reset or not run_id:
        run_id = new_run_id(after=run_id)
    folder = get_run_folder(root, run_id)
    folder.make_folder()
    return StreamRun(run_id, folder, drain, trigger_seconds, disorder_seconds)
