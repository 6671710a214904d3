"""A merge-on-read keyed table whose upsert cost is proportional to the micro-batch size.

Readings can arrive days late, so merging every micro-batch into the stored files would rewrite
hundreds of rows per changed row. Instead, each batch is appended to a change log that is merged
with the snapshot at read time and periodically compacted into it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from skyledger.operators.revisions import newest_rows
from skyledger.sources.snapshots import Combine, SnapshotTable
from skyledger.sources.tables import BatchKey, BatchOutput

# 30 minutes of micro-batches at the default trigger interval.
COMPACTION_BATCHES = 90


@dataclass(frozen=True)
class KeyedTable:
    """A table unique on ``keys``, which must be non-null and determine the snapshot partition.

    An upsert sets the columns in ``change_schema``. Other snapshot columns keep their existing
    values and are null in inserted rows. The default is last-write-wins; pass ``combine`` to
    customise how existing rows are merged with any number of changes.
    """

    snapshot: SnapshotTable
    changes: BatchOutput
    change_schema: StructType
    keys: Sequence[str]
    combine: Combine | None = None
    fold_batches: int = COMPACTION_BATCHES

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
        combine: Combine | None = None,
    ) -> Self:
        """Open the table whose snapshot and change log are both stored under ``path``."""
        snapshot = SnapshotTable(spark, path, partition_by, keys)
        return cls(
            snapshot, BatchOutput(spark, f"{path}/changes"), schema, keys, combine
        )

    def begin_run(self, run_id: int) -> None:
        """Reset the table unless this run is resuming, since a new run replays its whole topic."""
        self.snapshot.begin_run(self.change_schema, run_id)

    def upsert(self, df: DataFrame, batch: BatchKey) -> None:
        """Upsert ``df``, which must have one row per key. Already applied batches are skipped."""
        self.changes.write(df.select(*self.change_schema.names), batch)
        if (batch.batch_id + 1) % self.fold_batches == 0:
            self.fold()

    def read(self) -> DataFrame:
        """Read the table with all upserts applied, joining only partitions with pending changes."""
        pending = self._pending()
        if not pending:
            return self.snapshot.read()
        return self.snapshot.read_merged(self._newest_changes(pending), self._apply)

    def fold(self) -> None:
        """Compact pending changes into the snapshot. The result of :meth:`read` is unaffected."""
        if pending := self._pending():
            self.snapshot.merge(self._newest_changes(pending), self._apply, pending[-1])

    def _pending(self) -> list[BatchKey]:
        return self.changes.batches_after(self.snapshot.last_batch())

    def _newest_changes(self, batches: Sequence[BatchKey]) -> DataFrame:
        changes_df = self.changes.read_batches(self.change_schema, batches)
        if len(batches) > 1 and not self.combine:
            changes_df = newest_rows(changes_df, self.keys, BatchKey._fields)
        return changes_df.drop(*BatchKey._fields)

    def _apply(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(existing_df, changes_df)
        value_cols = [name for name in changes_df.columns if name not in self.keys]
        new_values_df = changes_df.select(*self.keys, struct(*value_cols).alias("_new"))
        updates = {
            name: expr(f"if(_new IS NULL, {name}, _new.{name})") for name in value_cols
        }
        joined_df = existing_df.join(new_values_df, list(self.keys), "full")
        return joined_df.withColumns(updates).select(*existing_df.columns)
