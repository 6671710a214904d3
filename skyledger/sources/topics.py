"""The raw event topic, backed by Kafka or by a directory of Parquet files that emulates it.

Both return rows with the ``schemas.TOPIC_RECORDS`` schema and publish a binary ``value`` column
without message keys.
"""

import json
import re
import time
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    spark_partition_id,
)

from skyledger.functions.times import from_instant
from skyledger.operators.events import ARRIVAL_ORDER
from skyledger.operators.numbering import row_index_in_partition
from skyledger.schemas import TOPIC_RECORDS
from skyledger.sources.filesystem import OwnedFolders, SharedPath

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A log of keyless messages, identified by partition and offset."""

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def read_stream(self) -> DataFrame:
        """Stream records from the earliest offsets, skipping any that are no longer available."""

    def publish(self, messages: DataFrame) -> None:
        """Append the ``value`` of every row as one message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def read_stream(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("value").write.save(
            format="kafka", mode="append", **self.write_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Concurrent publishers are not supported.

    Streams read the files in write order. ``options`` are passed to the file source, e.g.
    ``maxFilesPerTrigger``. Every write saves each partition's next offset to a numbered file
    under ``_offsets``, so the next write does not need to scan the topic.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.spark.read.schema(TOPIC_RECORDS).parquet(self.path)

    def read_stream(self) -> DataFrame:
        path = SharedPath(self.spark, self.path)
        # The file source rejects a path to a single file but accepts a glob matching only that file.
        source = re.sub(r"[^/]+$", r"{\g<0>}", path.uri) if path.is_file() else path.uri
        options = {"ignoreMissingFiles": "true", **self.options}
        return (
            self.spark.readStream.schema(TOPIC_RECORDS)
            .options(**options)
            .parquet(source)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append each Spark partition to one topic partition, continuing from its last offset."""
        version, end_offsets = self._ends()
        first_offsets = from_json(lit(json.dumps(end_offsets)), "map<string,long>")
        first_offset = coalesce(
            first_offsets[spark_partition_id().cast("string")], lit(0)
        )
        records = messages.select(
            (first_offset + row_index_in_partition()).alias("record_offset"),
            spark_partition_id().cast("long").alias("record_partition"),
            from_instant(current_timestamp()).alias("record_ts"),
            lit(0).alias("record_ts_type"),
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            lit(None).cast("binary").alias("record_key"),
            col("value").alias("record_value"),
        )
        self._append(records, version, end_offsets)

    def append_records(self, records: DataFrame) -> None:
        """Append records from another topic, preserving their partitions, offsets and timestamps.

        Files are range-partitioned by arrival order, so micro-batches of any size follow that order.
        """
        self._append(records.repartitionByRange(*ARRIVAL_ORDER), *self._ends())

    def _append(
        self, records: DataFrame, version: int, end_offsets: dict[str, int]
    ) -> None:
        """Reserve offsets, then publish the files. A crash may skip offsets but never reuses them."""
        folder = SharedPath(self.spark, self.path)
        staging = OwnedFolders()
        staged = staging.new(folder, "_staged-")
        records.write.parquet(staged.uri)
        files = [name for name in staged.names() if name.startswith("part-")]
        files.sort(key=lambda name: (len(name), name))
        staged_df = self.spark.read.schema(TOPIC_RECORDS).parquet(
            *((staged / f).uri for f in files)
        )
        reserved = {
            p: max(end, end_offsets.get(p, end))
            for p, end in _next_offsets(staged_df).items()
        }
        self._offsets_file(version).write_text(json.dumps(end_offsets | reserved))
        # The file source orders files by modification time.
        for mtime_ms, name in enumerate(files, start=time.time_ns() // 1_000_000):
            (staged / name).set_modified(mtime_ms)
            (staged / name).publish_as(folder / name)
        staging.release()

    def _ends(self) -> tuple[int, dict[str, int]]:
        """Return the next offsets file version and each partition's next offset."""
        version = bisect_left(
            range(2**31), True, key=lambda n: not self._offsets_file(n).exists()
        )
        if version:
            return version, json.loads(self._offsets_file(version - 1).read_text())
        topic_exists = SharedPath(self.spark, self.path).exists()
        return 0, _next_offsets(self.read()) if topic_exists else {}

    def _offsets_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, self.path) / "_offsets" / f"{version}.json"


def _next_offsets(records: DataFrame) -> dict[str, int]:
    """Return the next offset for each topic partition."""
    max_offsets = records.groupBy(col("record_partition").cast("string")).agg(
        F.max("record_offset")
    )
    return {
        partition: min(offset + 1, 2**63 - 1)
        for partition, offset in max_offsets.collect()
    }


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``schemas.TOPIC_RECORDS``."""
    return records.select(
        col("offset").alias("record_offset"),
        col("partition").cast("long").alias("record_partition"),
        from_instant(col("timestamp")).alias("record_ts"),
        col("timestampType").alias("record_ts_type"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, or any other URI as a folder."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri, options or {})
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {uri!r}")
    return KafkaTopic(spark, servers, name, options or {})
