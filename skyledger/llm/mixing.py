"""Resample sources to target weights, where a document may belong to several sources.

Document sizes are summed by membership pattern (the set of sources a document belongs to), and
:mod:`~skyledger.llm.flow` allocates each pattern's words to its sources. A pattern's documents then
get cumulative offsets in a seeded order that repeats every epoch, and each source samples the
documents whose midpoint falls within its offset range.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.flow import Pattern, allocate_capped_shares, solve_min_cost_flow
from skyledger.llm.frames import exclusive_running_sum
from skyledger.scratch import materialise

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

_SOURCE_RANGE_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_PLAN_TYPE = pa.struct(
    {
        "pattern": pa.list_(pa.string()),
        "pattern_size": pa.int64(),
        "stretches": pa.list_(_SOURCE_RANGE_TYPE),
    }
)

# Each pattern is sorted in 2**12 separate buckets to spread large patterns across many tasks.
_BUCKET_BITS = 12


def plan_mix(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many times to sample each row for each of its ``sources``, an array of names.

    ``budget`` times the total size is split across sources by ``weights``: either a mapping, in
    which missing sources have zero weight, or a function that builds one from the sorted names
    (nulls last). Each target is capped at ``max_copies`` times its source's size. Each pattern
    meets its allocation to within one document; overlapping sources fall short of their targets
    when they compete for the same copies.

    Returns one row per input row, including duplicates: the row as ``document``, its ``size``, its
    total ``copies`` and their breakdown in ``shares`` (``source``, ``source_size``, ``target`` and
    ``copies`` per source). Null is a valid source name. Rows with no sources or no size are never
    sampled. Sampling is deterministic, keyed on ``seed`` and ``doc_id``.

    The flow is solved on the driver with one row per pattern, so more than ``max_patterns``
    patterns raises ``ValueError``.
    """
    rows = documents.select(
        struct("*").alias("document"),
        array_sort(array_distinct(coalesce(sources, array()))).alias("pattern"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    ).withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    buckets = rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
    buckets = materialise(buckets, "mix-buckets")
    pattern_sizes = (
        buckets.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(pattern_sizes) > max_patterns:
        raise ValueError(
            f"the sources overlap in more than max_patterns={max_patterns} ways"
        )

    pattern_sizes = {
        tuple(pattern): pattern_size for pattern, pattern_size in pattern_sizes
    }
    # Use Arrow, since a list of rows would start a pool of Python workers on every executor.
    plan = pa.array(
        _build_plan_rows(pattern_sizes, weights, budget, max_copies), _PLAN_TYPE
    )
    plan = documents.sparkSession.createDataFrame(pa.Table.from_struct_array(plan))
    bucket_starts = buckets.withColumn(
        "start", exclusive_running_sum("size", ["pattern"], ["bucket"])
    ).drop("size")
    offset_in_bucket = exclusive_running_sum(
        "size", ["pattern", "bucket"], ["draw", "size"]
    )
    with_offsets = rows.join(bucket_starts.join(plan, "pattern"), ["pattern", "bucket"])
    with_offsets = with_offsets.withColumn(
        "middle", col("start") + offset_in_bucket + expr("size DIV 2")
    )

    def count_copies_before(offset: Column) -> Column:
        numerator = offset - col("middle") + col("pattern_size") - 1
        return call_function("div", numerator, col("pattern_size"))

    def compute_share(source_range: Column) -> Column:
        copies = count_copies_before(source_range["stop"]) - count_copies_before(
            source_range["start"]
        )
        copies = when(col("size") > 0, copies).otherwise(0)
        return source_range.withField("copies", copies).dropFields("start", "stop")

    with_shares = with_offsets.select(
        "document", "size", transform("stretches", compute_share).alias("shares")
    )
    return with_shares.withColumn(
        "copies", expr("aggregate(shares.copies, 0L, (a, b) -> a + b)")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the documents in a :func:`plan_mix` result, each repeated ``copies`` times."""
    return plan.select(inline(array_repeat("document", col("copies").cast("int"))))


def _build_plan_rows(
    pattern_sizes: Mapping[Pattern, int],
    weights: Weights,
    budget: float,
    max_copies: int,
) -> list:
    """Build one :data:`_PLAN_TYPE` row per pattern, with an offset range for each of its sources."""
    source_names = {source for pattern in pattern_sizes for source in pattern}
    source_sizes = dict.fromkeys(
        sorted(source_names, key=lambda name: (name is None, name)), 0
    )
    for pattern, size in pattern_sizes.items():
        for source in pattern:
            source_sizes[source] += size
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(budget) * sum(pattern_sizes.values()),
        {source: weights.get(source, 0) for source in source_sizes},
        {source: Fraction(max_copies * size) for source, size in source_sizes.items()},
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(pattern_sizes, quotas, max_copies)

    def build_source_ranges(allocations: Mapping[str | None, int]) -> list[tuple]:
        bounds = pairwise(accumulate(allocations.values(), initial=0))
        return [
            (source, source_sizes[source], float(targets[source]), *source_range)
            for source, source_range in zip(allocations, bounds, strict=True)
        ]

    return [
        (list(pattern), size, build_source_ranges(flow[pattern]))
        for pattern, size in pattern_sizes.items()
    ]
