"""Spatial analytics: gridding, neighbour comparison, site networks and rain systems."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    radians,
    sequence,
    shiftright,
    when,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, has_valid_coordinates
from skyledger.functions.labels import is_wet
from skyledger.functions.ranges import exceeds_limit
from skyledger.functions.times import from_epoch, epoch_minutes, floor_time
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    compute_neighbour_medians,
)
from skyledger.operators.plan_shaping import join_skewed
from skyledger.operators.proximity import tile_sites, is_near_box, within_distance_sql
from skyledger.operators.windows import merge_measures, measure_aggregates
from skyledger.scratch import materialise

# Quarter-degree grid dimensions: cells per degree and total longitude columns.
_CELLS_PER_DEGREE = 4
_GRID_COLUMNS = 360 * _CELLS_PER_DEGREE
# A cube whose side is this fraction of the hop distance has a diagonal of just under one hop.
_TILE_TO_HOP_RATIO = 0.577


def compute_hourly_grid(observations: DataFrame) -> DataFrame:
    """Aggregate observations by one-degree cell and UTC hour, weighting sites equally."""
    cell_keys = ("cell_lat", "cell_lon", "hour_utc")
    return (
        observations.where(has_valid_coordinates())
        .selectExpr("*", "int(floor(lat)) AS cell_lat", "int(floor(lon)) AS cell_lon")
        .withColumn("hour_utc", floor_time(col("time_utc"), "1 hour"))
        .groupBy(*cell_keys, "site_id")
        .agg(*measure_aggregates())
        .withColumn("sites", lit(1))
        .groupBy(*cell_keys)
        .agg(*merge_measures("sites"))
    )


def interpolate_temperatures(
    observations: DataFrame, sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Interpolate daily mean temperature onto the quarter-degree grid by inverse squared distance.

    Each site is exploded into the few grid points within ``radius_km``. This avoids a spatial
    search and keeps the cost per site independent of site density.
    """
    daily = observations.groupBy(
        "site_id", col("time_utc").cast("date").alias("date_utc")
    ).agg(avg("temperature").alias("temperature"))
    return (
        daily.join(
            _grid_points_in_radius(sites.where(has_valid_coordinates()), radius_km),
            "site_id",
        )
        .withColumn("weight", expr("pow(greatest(distance, 1D), -2)"))
        .groupBy("lat_index", "lon_index", "date_utc")
        .agg(
            count("*").alias("sites"),
            expr("sum(weight * temperature) / sum(weight) AS temperature"),
        )
    )


def compare_with_neighbours(
    observations: DataFrame,
    sites: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 2,
    max_deviation: float = 5,
) -> DataFrame:
    """Compare each on-the-hour temperature with the median of the neighbouring sites."""
    return (
        compute_neighbour_medians(
            observations.where("minute(time_utc) = 0"), sites, radius_km
        )
        .where(col("neighbours") >= min_neighbours)
        .withColumn(
            "suspect",
            exceeds_limit(expr("abs(temperature - neighbour_median)"), max_deviation),
        )
    )


def find_site_networks(sites: DataFrame, hop_km: float = 15) -> DataFrame:
    """Group sites with valid coordinates into networks linked by hops of at most ``hop_km``.

    Tiles are small enough that all sites in a tile are linked. Connected components therefore run
    on tiles, with one edge per linked pair, and each site's link count is summed across tiles.
    """
    tiling = tile_sites(sites, hop_km, cube_share=_TILE_TO_HOP_RATIO)
    other_tiles = tiling.tiles.selectExpr(
        "tile AS other", "box", "sites AS all_sites", "positions"
    )
    is_linked = within_distance_sql(tiling.reach, "{axis} - there.{axis}")
    linked_count_sql = (
        f"aggregate(positions, 0L, (n, there) -> if({is_linked}, n + there.sites, n))"
    )
    tile_links = (
        tiling.tiles.select("tile", inline("positions"))
        .join(tiling.contacts.join(other_tiles, "other"), "tile")
        .where(is_near_box(tiling.reach))
        .selectExpr(
            "position_id",
            "tile",
            "other",
            f"if(whole, all_sites, {linked_count_sql}) AS sites",
        )
    )
    tile_links = materialise(tile_links, "reached")

    edges = (
        tile_links.where("sites > 0")
        .selectExpr("tile AS src", "other AS dst")
        .distinct()
    )
    components = materialise(connected_components(edges), "networks")
    members = tiling.sites.join(components.withColumnRenamed("node", "tile"), "tile")
    networks = members.groupBy("component").agg(
        F.min("site_id").alias("network_id"), count("*").alias("network_size")
    )
    link_counts = tile_links.groupBy("position_id").agg(expr("sum(sites) - 1 AS links"))
    enriched = join_skewed(
        join_skewed(members, networks, ["component"]), link_counts, ["position_id"]
    )
    return enriched.select("site_id", "network_id", "network_size", "links")


def detect_rain_systems(observations: DataFrame) -> DataFrame:
    """Group wet cells (a quarter degree by one hour) adjacent in space and time into systems."""
    cell_id = _pack_cell_id(
        floor(epoch_minutes(col("time_utc")) / 60),
        floor(col("lat") * _CELLS_PER_DEGREE),
        floor(col("lon") * _CELLS_PER_DEGREE),
    )
    wet_readings = observations.where(
        has_valid_coordinates() & is_wet(col("weathercode"))
    )
    wet_readings = materialise(
        wet_readings.select(cell_id.alias("node"), "site_id", "windspeed"), "wet"
    )

    cells = wet_readings.select("node").distinct()
    # Adjacency is symmetric, so 13 of the 26 offsets suffice. The zero offset keeps isolated cells.
    offsets = [
        str(offset) for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
    ]
    hour, lat_index, lon_index = _unpack_cell_id("node")
    neighbour_id = _pack_cell_id(
        hour + col("h"), lat_index + col("i"), lon_index + col("j")
    )
    edges = (
        cells.selectExpr("node", f"inline(array({', '.join(offsets)})) AS (h, i, j)")
        .select(col("node").alias("src"), neighbour_id.alias("dst"))
        .join(cells.withColumnRenamed("node", "dst"), "dst")
    )

    systems = (
        wet_readings.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            count_distinct("node").alias("boxes"),
            count_distinct("site_id").alias("sites"),
            F.max("windspeed").alias("max_windspeed"),
        )
    )
    first_hour, first_lat_index, first_lon_index = _unpack_cell_id("first")
    return systems.select(
        from_epoch(first_hour, "HOUR").alias("first_hour_utc"),
        first_lat_index.cast("int").alias("lat_index"),
        first_lon_index.cast("int").alias("lon_index"),
        from_epoch(_unpack_cell_id("last")[0], "HOUR").alias("last_hour_utc"),
        "boxes",
        "sites",
        "max_windspeed",
    )


def _wrap_lon_index(lon_index: Column) -> Column:
    return pmod(lon_index + _GRID_COLUMNS // 2, lit(_GRID_COLUMNS)) - _GRID_COLUMNS // 2


def _pack_cell_id(hour: Column, lat_index: Column, lon_index: Column) -> Column:
    """Pack a cell's indexes into one integer that sorts by hour, then latitude, then longitude.

    Each spatial index uses twelve bits, so neighbour offsets past the poles map to unused ids.
    """
    return (
        hour * 2**24 + (lat_index + 2**11) * 2**12 + _wrap_lon_index(lon_index) + 2**11
    )


def _unpack_cell_id(col_name: str) -> tuple[Column, Column, Column]:
    lat_index, lon_index = (
        expr(f"pmod(shiftright({col_name}, {bits}), 4096) - 2048") for bits in (12, 0)
    )
    return shiftright(col_name, 24), lat_index, lon_index


def _grid_points_in_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    lat, lon = col("lat"), col("lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = degrees(asin(math.sin(angular_radius) / cos(radians(lat))))

    def index_range(centre: Column, delta: Column | float) -> Column:
        return sequence(
            floor((centre - delta) * _CELLS_PER_DEGREE),
            ceil((centre + delta) * _CELLS_PER_DEGREE),
        )

    # A circle that reaches or nearly reaches a pole spans every longitude.
    lon_indexes = when(
        F.abs(lat) + lat_delta < 89.999, index_range(lon, lon_delta)
    ).otherwise(sequence(lit(1), lit(_GRID_COLUMNS)))
    distance = distance_km(
        lat,
        lon,
        col("lat_index") / _CELLS_PER_DEGREE,
        col("lon_index") / _CELLS_PER_DEGREE,
    )
    return (
        sites.withColumn("lat_index", explode(index_range(lat, lat_delta)))
        .where(F.abs("lat_index") < 90 * _CELLS_PER_DEGREE)
        .withColumn("lon_index", explode(lon_indexes))
        .select(
            "site_id",
            col("lat_index").cast("int"),
            _wrap_lon_index(col("lon_index")).cast("int").alias("lon_index"),
            distance.alias("distance"),
        )
        .where(col("distance") <= radius_km)
    )
