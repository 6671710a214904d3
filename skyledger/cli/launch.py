"""Build the Spark session, sources and sinks from parsed command-line arguments."""

import argparse
from collections.abc import Callable
from contextlib import ExitStack
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.options import INPUT_TABLES
from skyledger.jobs.serving import to_json_records
from skyledger.operators.windows import SummaryRules
from skyledger.session import build_session
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import (
    AppendTable,
    BatchOutput,
    ParquetTable,
    ServingTable,
    open_table,
)
from skyledger.sources.topics import Topic, open_topic
from skyledger.streaming.progress import logged_progress
from skyledger.streaming.runs import StreamRun, open_run

Table = TypeVar("Table")


class JobContext(ExitStack):
    """Context for a single command execution. Resources are opened lazily."""

    def __init__(self, args: argparse.Namespace) -> None:
        super().__init__()
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"skyledger {self.args.command}", dict(self.args.conf))

    @property
    def topic(self) -> Topic:
        return open_topic(self.spark, self.args.topic, dict(self.args.topic_option))

    @property
    def table(self) -> AppendTable:
        args = self.args
        return open_table(self.spark, args.table, args.db_table, dict(args.db_option))

    @property
    def served(self) -> ServingTable:
        """The ``--table`` table opened for reading, which may also be a snapshot table."""
        if isinstance(self.table, ParquetTable):
            snapshot_table = SnapshotTable(self.spark, self.args.table)
            if snapshot_table.exists():
                return snapshot_table
        return self.table

    @cached_property
    def run(self) -> StreamRun:
        """The run under ``--checkpoint``. Its progress is logged until the launch ends."""
        self.enter_context(logged_progress(self.spark))
        args = self.args
        timing_args = (
            args.drain,
            args.trigger_seconds,
            getattr(args, "disorder_seconds", 0),
        )
        return open_run(self.spark, args.checkpoint, args.reset, *timing_args)

    @property
    def rules(self) -> SummaryRules:
        return SummaryRules(self.args.zone, self.args.window_minutes)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name][0]).parquet(
            getattr(self.args, name)
        )

    def read_sites(self) -> DataFrame:
        return self.read("sites")

    def output(self, name: str = "output") -> BatchOutput:
        return BatchOutput(self.spark, getattr(self.args, name))

    def target(
        self, table_factory: Callable[[SparkSession, str], Table] = SnapshotTable
    ) -> Table:
        return table_factory(self.spark, self.args.target)

    def deliver(self, result: DataFrame) -> None:
        """Write the result to ``--output`` as Parquet if set, otherwise show its first rows."""
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)


def print_records(df: DataFrame) -> None:
    """Collect a small result to the driver and print it as a JSON array."""
    print(f"[{','.join(row.record for row in to_json_records(df).collect())}]")
