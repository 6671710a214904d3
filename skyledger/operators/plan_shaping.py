"""Variants of ``withColumn`` and ``join`` that produce more efficient query plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, xxhash64


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating ``value`` in downstream filters.

    Catalyst inlines an expression into every predicate that it pushes below the projection.
    Passing the value through a generator blocks that predicate pushdown.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def join_skewed(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, to an aggregate grouped by the same keys.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for the
    join, but the aggregate is already partitioned by the join keys. Repartitioning that smaller
    side forces the shuffle and re-enables skew join handling.
    """
    return rows.join(aggregated.repartition(xxhash64(*keys)), list(keys), how)
