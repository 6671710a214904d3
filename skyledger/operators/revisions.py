"""Append-only revision logs with one row per revision of a key, and their latest-state views."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count_if,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from skyledger.sources.tables import (
    AppendTable,
    BatchKey,
    has_batch_key,
    with_batch_key,
)

SITE_WINDOW_KEYS = ("site_id", "window_start")


def newest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, as determined by the ``order`` columns.

    Uses an aggregate instead of a ranking window so that partial aggregation reduces skewed keys
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_row = F.max(struct(*order, *value_cols)).alias("_newest")
    grouped_df = df.groupBy(*keys).agg(latest_row, *extra_aggregates)
    extra_cols = grouped_df.columns[len(keys) + 1 :]
    return grouped_df.select("*", "_newest.*").select(*df.columns, *extra_cols)


@dataclass(frozen=True)
class RevisionLog:
    """An append-only table of the rows changed by each micro-batch of a stream.

    Each row includes its batch key (run ID and batch ID). A retried batch appends duplicate
    revisions, which leaves the current view unchanged.
    """

    table: AppendTable
    schema: StructType
    keys: Sequence[str]

    def create_if_absent(self) -> None:
        """Create the table if it does not exist, and validate that it has the batch key columns."""
        self.table.create_if_absent(with_batch_key(self.schema))
        self._require_batch_key()

    def append(self, df: DataFrame, batch_key: BatchKey) -> None:
        batch_cols = {
            name: lit(value).cast("long") for name, value in batch_key._asdict().items()
        }
        self.table.append(df.withColumns(batch_cols))

    def read(self) -> DataFrame:
        """Every stored row. Those that another writer left have no run or batch id."""
        return self.table.read(with_batch_key(self.schema))

    def current(self) -> DataFrame:
        """Return the latest revision of each key.

        Evaluating the result fails if a key has conflicting rows and none has a batch key, since
        their order is unknown. :meth:`current_with_status` flags such keys instead.
        """
        self._require_batch_key()
        batch_cols = BatchKey._fields
        value_cols = self._values()
        legacy_min = F.min(when(col("run_id").isNull(), struct(*value_cols))).alias(
            "_lowest"
        )
        latest_df = newest_rows(self.read(), self.keys, batch_cols, legacy_min)
        is_unambiguous = col("run_id").isNotNull() | (
            col("_lowest") == struct(*value_cols)
        )
        message = concat(
            lit("revisions of unknown order at "), to_json(struct(*self.keys))
        )
        return latest_df.where(assert_true(is_unambiguous, message).isNull()).drop(
            *batch_cols, "_lowest"
        )

    def current_with_status(self) -> DataFrame:
        """Return one row per key with its status, allowing for legacy rows without a batch key.

        ``old_rows`` counts the key's legacy rows and ``old_versions`` counts the distinct ones.
        ``status`` is ``streamed`` if the key has a revision with a batch key, in which case the
        latest is returned. Otherwise it is ``settled`` if all legacy rows are identical, or
        ``ambiguous``, with null values, if they conflict.
        """
        self._require_batch_key()
        versions_df = (
            self.read().groupBy(*self.keys, *BatchKey._fields, *self._values()).count()
        )
        is_legacy = col("run_id").isNull()
        latest_df = newest_rows(
            versions_df,
            self.keys,
            BatchKey._fields,
            F.sum(when(is_legacy, col("count")).otherwise(0)).alias("old_rows"),
            count_if(is_legacy).alias("old_versions"),
        )
        is_ambiguous = is_legacy & (col("old_versions") > 1)
        status = (
            when(is_ambiguous, "ambiguous")
            .when(is_legacy, "settled")
            .otherwise("streamed")
        )
        value_cols = (
            when(~is_ambiguous, col(name)).alias(name) for name in self._values()
        )
        return latest_df.select(
            *self.keys, status.alias("status"), "old_rows", "old_versions", *value_cols
        )

    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _require_batch_key(self) -> None:
        if not has_batch_key(self.table.columns()):
            raise ValueError(
                "the table cannot tell the order of its revisions; upgrade it first"
            )
