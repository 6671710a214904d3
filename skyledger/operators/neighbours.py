"""Compute the exact median temperature of each site's neighbours without self-joining readings."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from skyledger.operators.proximity import AXES, Tiling, tile_sites, is_near_box
from skyledger.scratch import materialise

NEIGHBOUR_RADIUS_KM = 30

_RANKS_SCHEMA = """position_id long, time_utc timestamp_ntz, neighbours long,
            middle_0 double, middle_1 double, middle_2 double"""
# Number of (position, count row) pairs evaluated in one step.
_PAIRS_PER_STEP = 2**18
# Target number of count rows per sort task. Each row takes about 100 bytes in the sort.
_TASK_ROWS = 500_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_neighbour_medians(
    readings: DataFrame, sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute the count and median of same-time readings at other sites within ``radius_km``.

    ``readings`` must have one ``temperature`` per ``site_id`` and ``time_utc``. Returns the
    readings that have at least one neighbour, with ``neighbours`` and ``neighbour_median``.

    Each temperature is replicated once to every tile in range, then matched locally to that tile's
    positions. Spark sorts the temperatures, with the partition count scaled to the row count, and
    the middle values are selected once all rows for a tile and timestamp have streamed in.
    """
    tiling = tile_sites(sites, radius_km)
    tiled = readings.select("site_id", "time_utc", "temperature").join(
        tiling.sites, "site_id"
    )
    tiled = materialise(tiled, "placed").withColumn("day", col("time_utc").cast("date"))

    tile_counts = materialise(tiled.groupBy("tile", "day").count(), "tile-days")
    tile_days = tile_counts.drop("count")
    # Header rows hold a tile's positions. Their null timestamp sorts them before its readings.
    headers = tile_days.join(tiling.tiles.select("tile", "positions"), "tile")
    ranks = (
        deliveries(tiled, tiling, tile_days)
        .unionByName(headers, allowMissingColumns=True)
        .repartition(_estimate_sort_partitions(tile_counts, tiling), "tile", "day")
        .drop("day")
        .sortWithinPartitions("tile", "time_utc", "temperature")
        # Arrow's writer takes quadratic time over a long run of null arrays.
        .withColumn("positions", coalesce("positions", array()))
        .mapInArrow(partial(_compute_middle_ranks, tiling.reach), _RANKS_SCHEMA)
    )

    # Exclude the site's own value: ranks at or above it take the value of the next rank.
    lower, upper = (
        f"if(middle_{n} < temperature, middle_{n}, middle_{n + 1})" for n in (0, 1)
    )
    median = (
        f"if(neighbours % 2 = 1, {lower}, ({lower} + {upper}) / 2) AS neighbour_median"
    )
    return tiled.join(ranks, ["position_id", "time_utc"]).selectExpr(
        "site_id", "time_utc", "temperature", "neighbours", median
    )


def deliveries(
    tiled_readings: DataFrame, tiling: Tiling, tile_days: DataFrame
) -> DataFrame:
    """Return the ``count`` of each temperature in range of each listed ``tile`` and ``day``.

    Coordinates are omitted when two tiles are fully in range of each other, so a dense cluster
    aggregates to one row per distinct temperature.
    """
    keys = ("day", "time_utc", "temperature")
    source = tiled_readings.withColumnRenamed("tile", "other")
    tile_pairs = tiling.contacts.join(tile_days, "tile")
    full = (
        source.groupBy("other", *keys)
        .count()
        .join(tile_pairs.where("whole"), ["other", "day"])
    )
    boundary_pairs = tile_pairs.where("NOT whole").join(
        tiling.tiles.select("tile", "box"), "tile"
    )
    boundary = (
        source.groupBy("other", *keys, *AXES)
        .count()
        .join(boundary_pairs, ["other", "day"])
    )
    counts = boundary.where(is_near_box(tiling.reach)).unionByName(
        full, allowMissingColumns=True
    )
    return counts.select("tile", *keys, *AXES, "count")


def _estimate_sort_partitions(tile_counts: DataFrame, tiling: Tiling) -> int:
    """Estimate the partitions needed to sort each tile's rows once replicated to its neighbours.

    Spark would size partitions by compressed shuffle bytes, a fraction of the sort's memory use.
    """
    replicated = tile_counts.withColumnRenamed("tile", "other").join(
        tiling.contacts, "other"
    )
    num_rows = replicated.agg(F.sum("count")).first()[0] or 0
    return max(
        num_rows // _TASK_ROWS + 1,
        tile_counts.sparkSession.sparkContext.defaultParallelism,
    )


def _compute_middle_ranks(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the three middle values needed for a leave-one-out median, per position and time."""

    def split_by_tile() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_starts = np.flatnonzero(np.diff(batch["tile"].to_numpy(), prepend=-1))
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*tile_starts, len(batch)])
            )

    for _, tile_batches in groupby(
        split_by_tile(), lambda batch: batch["tile"][0].as_py()
    ):
        yield from _compute_tile_ranks(reach, tile_batches)


def _compute_tile_ranks(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    positions = first_batch["positions"][0].values
    position_ids = positions.field("position_id").to_numpy()
    points = np.column_stack([positions.field(axis) for axis in AXES])
    for counts in _align_to_time_boundaries(chain([first_batch], batches)):
        for chunk, neighbour_mask in _iter_neighbour_masks(points, counts, reach):
            yield _to_rank_batch(
                position_ids[chunk], _compute_rank_stats(counts, neighbour_mask)
            )


def _align_to_time_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a tile's count rows so that no timestamp is split across tables."""
    buffer, last_time = [], None
    for batch in batches:
        counts = batch.drop_columns("positions").slice(batch["time_utc"].null_count)
        if not len(counts):
            continue
        times = counts["time_utc"].to_numpy()
        split_index = times.searchsorted(last_time, "right") if buffer else len(times)
        buffer.append(counts[:split_index])
        if split_index < len(times):
            yield pa.Table.from_batches(buffer)
            buffer = [counts[split_index:]]
        last_time = times[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_neighbour_masks(
    points: np.ndarray, counts: pa.Table, reach: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``points``, each with a mask of the count rows in range of each point.

    Rows without coordinates match every point.
    """
    others = np.column_stack([counts[axis].to_numpy() for axis in AXES]) - points[0]
    points = points - points[0]
    # A single matrix product gives all squared distances minus the squared radius.
    sq_norms, other_sq_norms = (
        np.square(coords).sum(axis=1) for coords in (points, others)
    )
    left = np.column_stack([points, sq_norms - reach**2, np.ones(len(points))])
    right = np.column_stack([-2 * others, np.ones(len(others)), other_sq_norms])
    right[np.isnan(other_sq_norms)] = 0
    chunk_size = max(_PAIRS_PER_STEP // len(counts), 1)
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, left[chunk] @ right.T <= 0


def _rank_stats_dtype(num_positions: int) -> np.dtype:
    """Return the structured dtype for one timestamp's rank statistics.

    For each position, it holds the number of temperatures in range and the three middle values.
    """
    return np.dtype(
        [
            ("time_utc", "datetime64[us]"),
            ("size", np.int64, (num_positions,)),
            ("middle", np.float64, (num_positions, 3)),
        ]
    )


def _compute_rank_stats(counts: pa.Table, neighbour_mask: np.ndarray) -> np.ndarray:
    """Compute rank statistics for each timestamp in the sorted ``counts``."""
    times = counts["time_utc"].to_numpy()
    weights = counts["count"].to_numpy()
    last_indices = np.flatnonzero(np.append(times[1:] != times[:-1], True))
    # The cumulative sum spans all positions, so one searchsorted call finds all their ranks.
    cumulative_counts = (neighbour_mask * weights).cumsum()
    ends = cumulative_counts.reshape(neighbour_mask.shape)[:, last_indices, None]
    sizes = np.diff(ends.ravel(), prepend=0).reshape(ends.shape)
    ranks = np.clip(sizes // 2 + np.arange(3), 1, sizes)
    row_indices = cumulative_counts.searchsorted(ends - sizes + ranks) % len(counts)

    stats = np.empty(len(last_indices), _rank_stats_dtype(len(neighbour_mask)))
    stats["time_utc"] = times[last_indices]
    stats["size"] = sizes[:, :, 0].T
    stats["middle"] = counts["temperature"].to_numpy()[row_indices].swapaxes(0, 1)
    return stats


def _to_rank_batch(position_ids: np.ndarray, stats: np.ndarray) -> pa.RecordBatch:
    time_indices, position_indices = np.nonzero(stats["size"] > 1)
    return pa.record_batch(
        {
            "position_id": position_ids[position_indices],
            "time_utc": stats["time_utc"][time_indices],
            "neighbours": stats["size"][time_indices, position_indices] - 1,
            **{
                f"middle_{n}": stats["middle"][time_indices, position_indices, n]
                for n in range(3)
            },
        }
    )
