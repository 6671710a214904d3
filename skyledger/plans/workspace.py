"""Scratch outputs for the named queries, and streaming sources backed by a data directory."""

from functools import partial

from pyspark.sql import SparkSession

from skyledger.scratch import scratch_path
from skyledger.sources.datasets import SiteSource, dataset_path, load
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import BatchOutput, ParquetTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.runs import StreamRun, open_run

# Sized for a few task waves: amortises trigger overhead while keeping retries cheap.
BATCH_BYTES_PER_CORE = 512 * 2**20


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open ``topic_records`` in place as a topic, with micro-batches sized to the cluster."""
    return _rate_limited_topic(spark, dataset_path(data_dir, "topic_records"))


def create_ordered_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Copy ``topic_records`` into a new topic whose micro-batches follow arrival order.

    The source files are unordered, so the copy is range-partitioned into files by arrival order.
    """
    topic = new_topic(spark)
    topic.append_records(load(spark, data_dir, "topic_records"))
    return topic


def create_site_source(spark: SparkSession, data_dir: str) -> SiteSource:
    """Return a callable that loads ``poll_sites`` for a streaming query."""
    return partial(load, spark, data_dir, "poll_sites")


def new_run(spark: SparkSession) -> StreamRun:
    """Create a run with empty state that stops after processing all available data."""
    return open_run(spark, scratch_path(spark, "checkpoint"), drain=True)


def new_topic(spark: SparkSession) -> FolderTopic:
    """Return an empty topic in scratch storage."""
    return _rate_limited_topic(spark, scratch_path(spark, "topic"))


def new_table(spark: SparkSession) -> ParquetTable:
    """Return a handle to an append-only scratch table that does not exist yet."""
    return ParquetTable(spark, scratch_path(spark, "table"))


def new_output(spark: SparkSession) -> BatchOutput:
    """Return an empty exactly-once sink in scratch storage."""
    return BatchOutput(spark, scratch_path(spark, "output"))


def new_snapshot_table(spark: SparkSession) -> SnapshotTable:
    """Return a handle to an unpartitioned snapshot table that does not exist yet."""
    return SnapshotTable(spark, scratch_path(spark, "snapshots"))


def _rate_limited_topic(spark: SparkSession, path: str) -> FolderTopic:
    max_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return FolderTopic(spark, path, {"maxBytesPerTrigger": str(max_bytes)})
