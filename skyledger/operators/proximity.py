"""Spatial index for radius searches around each site, without enumerating site pairs.

Sites are grouped into *tiles*: the distinct positions in one cubic grid cell, split further where a
cell is dense. Only pairs of neighbouring tiles are stored. A position is then compared with a whole
tile at a time, and the comparison is skipped when the tiles' bounding boxes determine the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, floor, inline, struct

from skyledger.functions.geo import cartesian_km, chord_km, has_valid_coordinates
from skyledger.operators.numbering import with_sparse_rank
from skyledger.scratch import materialise

AXES = "xyz"
TILE_POSITIONS = 1024

# Positions within a cell are ordered by successively finer grids to keep its tiles compact.
_ORDERED_LEVELS = 8


@dataclass(frozen=True)
class Tiling:
    """Sites with valid coordinates grouped into tiles, and the tile pairs within ``reach``.

    Attributes:
        reach: the search radius as a chord length, in Earth-centred ``x``, ``y``, ``z`` space.
        sites: ``site_id``, and the ``position_id``, ``tile`` and coordinates of its position.
        tiles: ``tile``, its bounding ``box``, its number of ``sites`` and its ``positions``, each
            with ``position_id``, coordinates and ``sites``.
        contacts: pairs of ``tile`` and ``other`` whose bounding boxes are in range, including
            self-pairs. ``whole`` is true if all their positions are in range of each other.
    """

    reach: float
    sites: DataFrame
    tiles: DataFrame
    contacts: DataFrame


def tile_sites(sites: DataFrame, radius_km: float, cube_share: float = 1.0) -> Tiling:
    """Group the sites with valid coordinates into tiles for a great-circle search radius.

    ``cube_share`` is the grid cell width as a fraction of the radius.
    """
    reach = chord_km(radius_km)
    sites = sites.where(has_valid_coordinates()).select("site_id", "lat", "lon")
    points = sites.groupBy("lat", "lon").agg(count("*").alias("sites"))
    points = points.withColumns(cartesian_km(col("lat"), col("lon")))
    cells = [
        struct(*(floor(col(axis) * 2**level / (reach * cube_share)) for axis in AXES))
        for level in range(_ORDERED_LEVELS)
    ]
    points = with_sparse_rank(points, "position_id", *cells, "lat", "lon")
    bounds = (
        f"{agg}({axis}) AS {agg}_{axis}" for axis in AXES for agg in ("min", "max")
    )
    tiles = points.groupBy(cells[0], expr(f"position_id div {TILE_POSITIONS}")).agg(
        F.min("position_id").alias("tile"),
        expr(f"struct({', '.join(bounds)}) AS box"),
        F.sum("sites").alias("sites"),
        collect_list(struct("position_id", *AXES, "sites", "lat", "lon")).alias(
            "positions"
        ),
    )
    tiles = materialise(tiles.select("tile", "box", "sites", "positions"), "tiles")

    tiled = sites.join(tiles.select("tile", inline("positions")), ["lat", "lon"])
    tiled = materialise(tiled.select("site_id", "position_id", "tile", *AXES), "sites")
    return Tiling(
        reach,
        tiled,
        tiles,
        materialise(_find_neighbour_tiles(tiles, reach), "contacts"),
    )


def within_distance_sql(reach: float, delta_template: str) -> str:
    """Build a SQL predicate that checks whether a vector's length is at most ``reach``.

    ``delta_template`` is the SQL for one vector component, with an ``{axis}`` placeholder.
    """
    deltas = (delta_template.format(axis=axis) for axis in AXES)
    return (
        f"{' + '.join(f'({delta}) * ({delta})' for delta in deltas)} <= {reach**2!r}D"
    )


def is_near_box(reach: float) -> Column:
    """Return whether a row's position is within ``reach`` of the bounding box in ``box``."""
    return expr(
        within_distance_sql(
            reach, "greatest(box.min_{axis} - {axis}, {axis} - box.max_{axis}, 0D)"
        )
    )


def _find_neighbour_tiles(tiles: DataFrame, reach: float) -> DataFrame:
    """Find the tile pairs within ``reach`` by joining on coarse grid cells.

    Each tile is exploded to the cells its bounding box overlaps. On one side of the join, the box
    is first padded by ``reach``.
    """

    def explode_to_cells(alias: str, margin: float) -> DataFrame:
        df = tiles.selectExpr(f"struct(tile, box.*) AS {alias}")
        for axis in AXES:
            low, high = (
                f"{alias}.min_{axis} - {margin!r}D",
                f"{alias}.max_{axis} + {margin!r}D",
            )
            cell_range = ", ".join(
                f"floor(({bound}) / {2 * reach!r}D)" for bound in (low, high)
            )
            df = df.selectExpr("*", f"explode(sequence({cell_range})) AS {axis}")
        return df

    min_delta = "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0D)"
    max_delta = "greatest(a.max_{axis} - b.min_{axis}, b.max_{axis} - a.min_{axis})"
    return (
        explode_to_cells("a", reach)
        .join(explode_to_cells("b", 0.0), list(AXES))
        .where(within_distance_sql(reach, min_delta))
        .selectExpr(
            "a.tile",
            "b.tile AS other",
            f"{within_distance_sql(reach, max_delta)} AS whole",
        )
        .distinct()
    )
