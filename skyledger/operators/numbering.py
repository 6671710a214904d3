"""Assign consecutive row numbers in a total order without a single-partition sort."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_POSITION_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % 2**_POSITION_BITS


def with_sparse_rank(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a rank that increases in ``order_by`` order, with gaps between range partitions."""
    return df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())


def make_rank_consecutive(ranked: DataFrame, name: str, first: int) -> DataFrame:
    """Renumber a :func:`with_sparse_rank` column consecutively, starting at ``first``.

    ``ranked`` is read twice and must be materialised or cached to keep its partitioning stable.
    """
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    # Collects one row per range partition, so at most the number of shuffle partitions.
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=first
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<long>")[partition_id]
    return ranked.withColumn(name, offset + col(name) % 2**_POSITION_BITS)
