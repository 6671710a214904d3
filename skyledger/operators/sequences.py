"""Skew-resistant operations on the ordered rows of each key.

A plain ``Window.partitionBy(key)`` sorts all rows of a hot key in a single task. These operators
split each key's ordered rows into blocks, process the blocks in parallel, and exchange only
boundary data between them. Results do not depend on the block size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.times import MINUTES_PER_DAY, epoch_minutes

# A site has at most one observation per minute, so this also bounds the row count of a block.
BLOCK_MINUTES = 2 * MINUTES_PER_DAY


def partition_by_time_block(
    observations_df: DataFrame, before: int = 0, after: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Split observations into overlapping time blocks for window functions with a bounded range.

    Rows near a block boundary are replicated into the adjacent block. The returned window is
    ordered by the new ``minute`` column. For each row flagged ``own``, its partition contains all
    rows of that site from ``before`` minutes earlier to ``after`` minutes later. Filter on ``own``
    afterwards to drop the replicas.
    """

    def get_block_id(offset: int) -> Column:
        return expr(f"floor((minute + {offset}) / {BLOCK_MINUTES})")

    replicated_df = (
        observations_df.withColumn("minute", epoch_minutes(col("time_utc")))
        .withColumn(
            "block", explode(sequence(get_block_id(-after), get_block_id(before)))
        )
        .withColumn("own", col("block") == get_block_id(0))
    )
    return replicated_df, Window.partitionBy("site_id", "block").orderBy("minute")


def with_later_observation(
    observations_df: DataFrame, lead_minutes: int, *columns: str
) -> DataFrame:
    """Add a ``later`` struct of ``columns`` from the same site exactly ``lead_minutes`` later.

    Observations without a match are dropped.
    """
    replicated_df, window = partition_by_time_block(observations_df, after=lead_minutes)
    later_row = first(struct(*columns)).over(
        window.rangeBetween(lead_minutes, lead_minutes)
    )
    matched_df = replicated_df.withColumn("later", later_row).where(
        "own AND later IS NOT NULL"
    )
    return matched_df.select(*observations_df.columns, "later")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_size: int,
    carried: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``position`` and ``carried`` from the key's preceding row.

    ``position`` is an integer column that is unique within a key and may have gaps of any size.
    Only rows that satisfy ``keep`` are returned. The filter is first applied within each block,
    so a selective predicate keeps the second shuffle small.
    """
    keep = lit(True) if keep is None else keep
    lagged = lag(struct(position, *carried))
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    # The first and last rows of a key's blocks share a partition; others stay partitioned by block.
    boundary_window = Window.partitionBy(*keys, when(~col("_edge"), col("_block")))
    return (
        df.withColumn("_block", expr(f"{position} div {block_size:d}"))
        .withColumns(
            {
                "previous": lagged.over(block_window),
                "_next": lead(position).over(block_window),
            }
        )
        .withColumn("_edge", expr("previous IS NULL OR _next IS NULL"))
        .where(col("_edge") | keep)
        .withColumn(
            "previous",
            coalesce("previous", lagged.over(boundary_window.orderBy(position))),
        )
        .where(keep)
        .select(*df.columns, "previous")
    )


def with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block: Column,
    value: str,
    largest: bool = True,
) -> DataFrame:
    """Replace ``value`` with its running maximum or minimum per key, ordered by ``position``.

    ``block`` must be non-decreasing in ``position``. ``df`` is evaluated twice, so it should be
    cheap to compute.
    """
    agg_fn, combine_fn = (F.max, greatest) if largest else (F.min, least)
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    blocked_df = df.withColumn("_block", block)
    prefix_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_fn(value).alias(value))
        .select(*keys, "_block", agg_fn(value).over(prefix_window).alias("_carried"))
    )
    return (
        blocked_df.withColumn(value, agg_fn(value).over(block_window))
        .join(prefix_df, [*keys, "_block"])
        .withColumn(value, combine_fn(value, "_carried"))
        .select(*df.columns)
    )


def merge_runs(
    segments_df: DataFrame,
    keys: Sequence[str],
    start: str,
    blocks: Sequence[Column],
    continues: Column,
    measures: Mapping[str, Callable[[str], Column]],
    keep: Column | None = None,
) -> DataFrame:
    """Merge each key's consecutive segments into maximal runs of any length (gaps and islands).

    A segment represents a run of one or more rows. Its ``start`` column is unique within the key
    and orders the segments. ``measures`` maps each measure column to the aggregate that merges it.
    ``continues`` tests whether a segment extends the preceding one, whose measures are available
    in the ``previous`` struct.

    ``blocks`` are expressions over ``start`` that define nested ranges, from finest to coarsest.
    Runs are merged in the finest blocks first, after which only a block's first and last runs can
    be extended. Runs that do not satisfy ``keep`` are dropped as soon as they are complete.
    """
    keep = lit(True) if keep is None else keep
    is_open = expr("_open_before OR _open_after")
    group_cols = (*keys, "_block", "_settled")
    window = Window.partitionBy(*group_cols).orderBy(start)
    extends_previous = expr("previous._open_after AND _open_before") & continues
    neighbour_cols = {
        "previous": lag(struct(*measures, "_open_after")).over(window),
        "_last": lead(start).over(window).isNull(),
    }
    run_number = count_if(~extends_previous.eqNullSafe(True)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_exprs = [
        F.min(start).alias(start),
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
        expr("any(_open_before AND previous IS NULL) AS _open_before"),
        expr("any(_open_after AND _last) AS _open_after"),
    ]

    runs_df = segments_df.withColumns(
        {"_open_before": lit(True), "_open_after": lit(True)}
    )
    for block in (*blocks, lit(0)):
        runs_df = (
            runs_df.where(is_open | keep)
            # Put each completed run in its own group to avoid skew on hot keys.
            .withColumns({"_block": block, "_settled": when(~is_open, col(start))})
            .withColumns(neighbour_cols)
            .withColumn("_run", run_number)
            .groupBy(*group_cols, "_run")
            .agg(*agg_exprs)
        )
    return runs_df.where(keep).select(*keys, start, *measures)
