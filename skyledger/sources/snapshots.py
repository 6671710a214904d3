"""A Parquet table with atomic, copy-on-write updates.

An in-place overwrite loses rows if the job fails midway, and cannot read from its own target.
Instead, each write goes to a new directory and becomes visible once a small, numbered commit file
maps the written partitions to that directory:

    data/write=<id>/local_date=2025-11-03/part-*.parquet
    _commits/0000000007.json
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.scratch import persisted
from skyledger.sources.filesystem import OwnedFolders, SharedPath
from skyledger.sources.tables import BatchKey, empty_frame, top_rows

# Number of commits a reader can lag behind before its data files may be deleted.
RETAINED_COMMITS = 100

_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A merge function: takes existing rows and their changes, and returns the replacement rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: StructType
    homes: dict[str, str]
    last_batch: BatchKey | None

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "_Commit":
        data = json.loads(text)
        batch = data["last_batch"] and BatchKey(*data["last_batch"])
        return cls(
            data["number"], StructType.fromJson(data["schema"]), data["homes"], batch
        )


class SnapshotTable:
    """A single-writer table with atomic commits.

    ``partition_by`` names a date or integer column. Rows are range-partitioned by that column and
    then ``cluster_by``, so a large partition is written by many tasks and a small one by one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._data = SharedPath(spark, path) / "data"
        self._commits = SharedPath(spark, path) / "_commits"
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._recent: deque[_Commit] = deque(maxlen=RETAINED_COMMITS)
        self._written = OwnedFolders()

    def exists(self) -> bool:
        return self._latest() is not None

    def last_batch(self) -> BatchKey | None:
        """Return the key of the latest committed micro-batch, if any."""
        return self._current().last_batch

    def has_applied(self, batch: BatchKey) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._commit(_Commit(0, schema, {}, None))

    def begin_run(self, schema: StructType, run_id: int) -> None:
        """Prepare the table for writes from a streaming run.

        A new run replays its topic, so it starts from an empty snapshot to avoid double counting.
        """
        self.create_if_absent(schema)
        current = self._current()
        if not current.last_batch or current.last_batch.run_id != run_id:
            self._commit(_Commit(current.number + 1, schema, {}, BatchKey(run_id, -1)))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot, selecting the columns in ``schema`` if given.

        Filtering on the partition column enables partition pruning.
        """
        current = self._current()
        return self._scan(current, current.homes).select(
            *(schema or current.schema).names
        )

    def read_merged(self, changes_df: DataFrame, combine: Combine) -> DataFrame:
        """Return the table as it would be after :meth:`merge`, without writing anything."""
        current = self._current()
        affected = self._partitions_of(changes_df)
        unchanged_df = self._scan(current, current.homes.keys() - affected)
        return unchanged_df.unionByName(
            combine(self._scan(current, affected), changes_df)
        )

    def top(self, schema: StructType, column: str, limit: int) -> DataFrame:
        return top_rows(self.read(schema), column, limit)

    def replace_all(self, df: DataFrame, batch: BatchKey | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.create_if_absent(df.schema)
        base = self._current()
        self._write(base, df, base.homes, batch)

    def merge(
        self, changes_df: DataFrame, combine: Combine, batch: BatchKey | None = None
    ) -> None:
        """Rewrite only the affected partitions as ``combine(existing_df, changes_df)``.

        An already applied ``batch`` is skipped, so ``combine`` does not need to be idempotent.
        """
        if batch and self.has_applied(batch):
            return
        base = self._current()
        with persisted(changes_df):
            affected = self._partitions_of(changes_df)
            if affected:
                self._write(
                    base,
                    combine(self._scan(base, affected), changes_df),
                    affected,
                    batch,
                )

    def purge(self) -> list[str]:
        """Delete this writer's stale partitions and return the URIs of those from other writers."""
        locations = self._current().homes
        skipped_uris = []
        for dir_name in self._data.names():
            folder = self._data / dir_name
            for name in folder.names():
                stale = (
                    name.startswith(f"{self._partition_by}=")
                    and locations.get(name) != dir_name
                )
                if stale and not self._written.release_child(folder, name):
                    skipped_uris.append((folder / name).uri)
        return skipped_uris

    def _partitions_of(self, df: DataFrame) -> set[str]:
        if self._partition_by is None:
            return {_UNPARTITIONED} if df.count() else set()
        values = df.select(col(self._partition_by).cast("string")).distinct().collect()
        return {
            f"{self._partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def _scan(self, commit: _Commit, partitions: Collection[str]) -> DataFrame:
        paths = [
            (self._data / dir_name / partition).uri
            for partition, dir_name in commit.homes.items()
            if partition in partitions
        ]
        if not paths:
            return empty_frame(self._spark, commit.schema)
        reader = self._spark.read.schema(commit.schema).option(
            "basePath", self._data.uri
        )
        return reader.parquet(*paths).select(*commit.schema.names)

    def _write(
        self,
        base: _Commit,
        df: DataFrame,
        replaced: Collection[str],
        batch: BatchKey | None,
    ) -> None:
        """Commit the successor of ``base``, which fails if another writer has done so first."""
        folder = self._written.new(self._data, "write=w")
        if self._partition_by is None:
            df.write.parquet(folder.uri)
            written = [_UNPARTITIONED]
        else:
            repartitioned_df = df.repartitionByRange(
                self._partition_by, *self._cluster_by
            )
            repartitioned_df.write.partitionBy(self._partition_by).parquet(folder.uri)
            written = [
                name for name in folder.names() if name.startswith(self._partition_by)
            ]
        retained = {
            name: dir_name
            for name, dir_name in base.homes.items()
            if name not in replaced
        }
        locations = retained | dict.fromkeys(written, folder.uri.rpartition("/")[2])
        self._commit(
            _Commit(base.number + 1, df.schema, locations, batch or base.last_batch)
        )

    def _commit(self, commit: _Commit) -> None:
        self._commit_file(commit.number).write_text(commit.to_json())
        self._recent.append(commit)
        live_dirs = {
            dir_name for recent in self._recent for dir_name in recent.homes.values()
        }
        self._written.release(
            keep=frozenset((self._data / dir_name).uri for dir_name in live_dirs)
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:010d}.json"

    def _latest(self) -> _Commit | None:
        if self._recent:
            version = self._recent[-1].number + 1
        else:
            names = (name for name in self._commits.names() if name.endswith(".json"))
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while (commit_file := self._commit_file(version)).exists():
            self._recent.append(_Commit.from_json(commit_file.read_text()))
            version += 1
        return self._recent[-1] if self._recent else None

    def _current(self) -> _Commit:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(
                f"no table has been committed in {self._commits.uri}"
            )
        return latest
