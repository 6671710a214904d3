"""Append-only tables backed by JDBC or Parquet."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import count, takewhile
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first, lit
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.sources.filesystem import OwnedFolders, SharedPath

AGGREGATE_TABLE_NAME = "stream_aggregates"

_RUN_PREFIX = "run_id="


class BatchKey(NamedTuple):
    """Identifies a micro-batch. Batch IDs restart on each run, so keys sort by run, then batch."""

    run_id: int
    batch_id: int


def with_batch_key(schema: StructType) -> StructType:
    """Return ``schema`` with the :class:`BatchKey` columns appended."""
    return StructType(
        [*schema, *(StructField(name, LongType()) for name in BatchKey._fields)]
    )


def has_batch_key(columns: Sequence[str]) -> bool:
    """Return whether ``columns`` includes all :class:`BatchKey` columns."""
    return {*BatchKey._fields} <= {*columns}


def get_run_folder(root: SharedPath, run_id: int) -> SharedPath:
    """Return a run's checkpoint or output directory under ``root``."""
    return root / f"{_RUN_PREFIX}{run_id}"


def list_run_ids(root: SharedPath) -> list[int]:
    """List the IDs of runs with a :func:`get_run_folder` directory under ``root``, oldest first."""
    names = (name for name in root.names() if name.startswith(_RUN_PREFIX))
    return sorted(int(name.removeprefix(_RUN_PREFIX)) for name in names)


class ServingTable(Protocol):
    """A table that serves read requests."""

    def read(self, schema: StructType) -> DataFrame:
        """Read the table's current contents. Columns missing from a stored row are null."""

    def top(self, schema: StructType, column: str, limit: int) -> DataFrame:
        """Return the :func:`top_rows` of the table's current contents."""


class AppendTable(ServingTable, Protocol):
    """An append-only table with no key. Rows are never merged, updated or deleted."""

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""

    def append(self, df: DataFrame) -> None:
        """Append all rows of ``df``."""

    def columns(self) -> list[str]:
        """Return the table's column names."""

    def add_batch_key(self) -> None:
        """Add any missing :class:`BatchKey` columns without rewriting existing rows."""


@dataclass(frozen=True)
class ParquetTable:
    """A plain directory of Parquet files that supports one writer at a time."""

    spark: SparkSession
    path: str

    def create_if_absent(self, schema: StructType) -> None:
        if SharedPath(self.spark, self.path).is_empty():
            self.append(empty_frame(self.spark, schema))
            if has_batch_key(schema.names):
                self._column_list.write_text(json.dumps(schema.names))

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def columns(self) -> list[str]:
        if self._column_list.exists():
            return json.loads(self._column_list.read_text())
        return self.spark.read.parquet(self.path).columns

    def add_batch_key(self) -> None:
        """Add the batch key columns to the metadata only, since older files read them as null."""
        if not self._column_list.exists():
            columns = dict.fromkeys([*self.columns(), *BatchKey._fields])
            self._column_list.write_text(json.dumps(list(columns)))

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Write ``df`` partitioned by ``partition_by``, overwriting only the matching partitions.

        Replaced partitions are moved under ``_replaced``, which readers ignore. If the job fails
        midway, rerunning it completes the overwrite.
        """
        table_dir = SharedPath(self.spark, self.path)
        temp_dirs = OwnedFolders()
        staging_dir = temp_dirs.new(table_dir, "_staged-")
        df.write.partitionBy(partition_by).parquet(staging_dir.uri)
        backup_dir = (table_dir / "_replaced").fresh_child("")
        for name in staging_dir.names():
            if name.startswith(f"{partition_by}="):
                if (table_dir / name).exists():
                    (table_dir / name).publish_as(backup_dir / name)
                (staging_dir / name).publish_as(table_dir / name)
        temp_dirs.release()

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def top(self, schema: StructType, column: str, limit: int) -> DataFrame:
        return top_rows(self.read(schema), column, limit)

    @property
    def _column_list(self) -> SharedPath:
        return SharedPath(self.spark, self.path) / "_columns.json"


@dataclass(frozen=True)
class JdbcTable:
    """An append-only database table.

    ``options`` are passed to Spark's JDBC source, e.g. ``user``, ``password``, or
    ``partitionColumn`` and its bounds to read a large table in parallel.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = AGGREGATE_TABLE_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_absent(self, schema: StructType) -> None:
        self._write(empty_frame(self.spark, schema), "ignore")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def columns(self) -> list[str]:
        return self._scan(self.name).columns

    def add_batch_key(self) -> None:
        for column in BatchKey._fields:
            if column not in self.columns():
                self._execute(f'ALTER TABLE {self.name} ADD COLUMN "{column}" BIGINT')

    def read(self, schema: StructType) -> DataFrame:
        return self._scan(self.name).to(schema.toNullable())

    def top(self, schema: StructType, column: str, limit: int) -> DataFrame:
        """Push the top-N query down to the database so Spark does not fetch the whole table."""
        top_df = self._scan(
            f'(SELECT * FROM {self.name} ORDER BY "{column}" DESC NULLS FIRST'
            f" FETCH FIRST {limit:d} ROWS ONLY) picked"
        )
        return top_rows(top_df.to(schema.toNullable()), column, limit)

    def _scan(self, relation: str) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", **self.options}
        return self.spark.read.jdbc(self.url, relation, properties=properties)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self.url, self.name, mode, dict(self.options))

    def _execute(self, statement: str) -> None:
        """Execute a SQL statement using Spark's JDBC connection factory."""
        sql = self.spark._jvm.org.apache.spark.sql
        settings = {**self.options, "url": self.url, "dbtable": self.name}
        settings = self.spark._jvm.PythonUtils.toScalaMap(settings)
        options = sql.execution.datasources.jdbc.JDBCOptions(settings)
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.createStatement().executeUpdate(statement)


@dataclass(frozen=True)
class BatchOutput:
    """An exactly-once sink that writes each micro-batch to ``run_id=R/batch_id=N/``."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch: BatchKey) -> None:
        """Write the batch atomically, skipping it if an earlier attempt already succeeded."""
        target_dir = self._batch_folder(batch)
        if not target_dir.exists():
            staging_dir = SharedPath(self.spark, self.path).fresh_child("_staged-")
            df.write.parquet(staging_dir.uri)
            staging_dir.publish_as(target_dir)

    def read(self, schema: StructType, run_id: int) -> DataFrame:
        """Read all rows written so far by the given run."""
        run_dir = self._run_folder(run_id)
        if not run_dir.exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(run_dir.uri).drop("batch_id")

    def read_batches(
        self, schema: StructType, batches: Sequence[BatchKey]
    ) -> DataFrame:
        """Read the given committed micro-batches, with ``run_id`` and ``batch_id`` columns."""
        reader = self.spark.read.schema(with_batch_key(schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*(self._batch_folder(batch).uri for batch in batches))

    def batches_after(self, batch: BatchKey | None) -> list[BatchKey]:
        """List the keys of committed micro-batches after ``batch``, oldest first.

        Batch IDs are contiguous within a run, so there is no need to list older batches.
        """
        last = batch or BatchKey(0, -1)
        batches = []
        for run_id in list_run_ids(SharedPath(self.spark, self.path)):
            if run_id >= last.run_id:
                start_id = last.batch_id + 1 if run_id == last.run_id else 0
                candidates = (
                    BatchKey(run_id, batch_id) for batch_id in count(start_id)
                )
                batches += takewhile(
                    lambda key: self._batch_folder(key).exists(), candidates
                )
        return batches

    def batches_before(self, batch: BatchKey) -> Iterator[BatchKey]:
        """Yield the keys of committed micro-batches before ``batch``, newest first."""
        earlier = (
            BatchKey(batch.run_id, batch_id)
            for batch_id in reversed(range(batch.batch_id))
        )
        yield from takewhile(lambda key: self._batch_folder(key).exists(), earlier)
        for run_id in reversed(list_run_ids(SharedPath(self.spark, self.path))):
            if run_id < batch.run_id:
                ids = (
                    int(name.partition("=")[2])
                    for name in self._run_folder(run_id).names()
                )
                yield from (
                    BatchKey(run_id, batch_id) for batch_id in sorted(ids, reverse=True)
                )

    def _batch_folder(self, batch: BatchKey) -> SharedPath:
        return self._run_folder(batch.run_id) / f"batch_id={batch.batch_id}"

    def _run_folder(self, run_id: int) -> SharedPath:
        return get_run_folder(SharedPath(self.spark, self.path), run_id)


def top_rows(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows ordered by ``column`` descending, nulls first."""
    return df.orderBy(desc_nulls_first(column)).limit(limit)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    )
    return spark.range(1).select(*columns).where(lit(False))


def open_table(
    spark: SparkSession,
    location: str,
    name: str = AGGREGATE_TABLE_NAME,
    options: Mapping[str, str] | None = None,
) -> AppendTable:
    """Open the table ``name`` if ``location`` is a ``jdbc:`` URL, otherwise a Parquet directory."""
    if location.startswith("jdbc:"):
        return JdbcTable(spark, location, name, options or {})
    return ParquetTable(spark, location)
