"""Score sensor faults that pass the range checks, using each site's history and neighbours."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    sin,
    sqrt,
    var_pop,
)

from skyledger.analytics.climate import PERCENTILE_ACCURACY
from skyledger.analytics.series import detect_flatline_runs, with_run_length
from skyledger.analytics.site_models import fit_daily_cycles
from skyledger.functions.geo import cartesian_km, has_valid_coordinates
from skyledger.functions.times import day_angle, floor_time
from skyledger.operators.neighbours import NEIGHBOUR_RADIUS_KM
from skyledger.operators.plan_shaping import join_skewed
from skyledger.scratch import materialise

# Pseudo-count for each site's prior, which assumes a one-degree deviation and a single repeat.
_PRIOR_OBSERVATIONS = 24
# Converts a median absolute deviation (MAD) to a standard deviation, assuming Gaussian noise.
_MAD_SCALE_FACTOR = 1.4826
# Number of decimal places in reported temperatures.
_DECIMALS = 1


def compute_fault_scores(
    observations: DataFrame, sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Score each row of ``readings.observations`` on a scale comparable to a z-score.

    * ``history_score``: deviation from ``normal_temperature``, the site's own daily cycle.
    * ``neighbour_score``: deviation from the neighbour mean, adjusted for the site's mean offset.
    * ``bias_score``: that offset, relative to the deviations from neighbours across all sites.
    * ``stillness_score``: improbability of the full flatline run that the observation continues.

    A weather front raises only the first score, while a spike raises the first two. ``fault_score``
    is therefore the minimum of those two, or the bias or stillness score if higher. For sites with
    no neighbours, ``neighbour_score`` and ``bias_score`` are null.
    """
    readings = observations.select("site_id", "time_utc", "temperature", "windspeed")
    readings = materialise(readings, "observed")
    readings_with_hour = readings.withColumn(
        "hour", floor_time(col("time_utc"), "1 hour")
    )
    neighbour_means = _compute_neighbour_means(readings_with_hour, sites, radius_km)
    features = _with_normal_temperature(readings_with_hour).join(
        neighbour_means, ["site_id", "hour"], "left"
    )
    features = with_run_length(
        features, detect_flatline_runs(readings, 2, 0)
    ).selectExpr(
        "site_id",
        "time_utc",
        "temperature",
        "coalesce(run_length - 1, 0) AS repeats",
        "normal_temperature",
        "neighbour_mean",
    )
    return _with_fault_scores(materialise(features, "compared"))


def _compute_neighbour_means(
    readings_with_hour: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """For each site and hour, average the mean temperatures of the neighbouring sites.

    Sites are bucketed into a 3D grid. A site's neighbours are the other sites in the surrounding
    3x3x3 cells, which extend ``radius_km`` from the centre of its own cell. Each cell is aggregated
    once per hour, so the cost is linear in the number of readings regardless of site density.
    """
    axes = cartesian_km(col("lat"), col("lon"))
    cell_indices = (
        floor(value * 1.5 / radius_km).alias(axis) for axis, value in axes.items()
    )
    site_means = readings_with_hour.groupBy("site_id", "hour").agg(
        avg("temperature").alias("own")
    )
    site_means = site_means.join(
        sites.where(has_valid_coordinates()).select("site_id", *cell_indices), "site_id"
    )
    site_means = materialise(site_means, "placed")

    occupied_cells = site_means.select(*axes).distinct()
    offsets = ", ".join(map(str, product((-1, 0, 1), repeat=3)))
    neighbour_cells = occupied_cells.selectExpr(
        "struct(x, y, z) AS cell", f"inline(array({offsets})) AS (i, j, k)"
    )
    neighbour_cells = neighbour_cells.selectExpr(
        "cell", "cell.x + i AS x", "cell.y + j AS y", "cell.z + k AS z"
    )
    cell_totals = site_means.groupBy(*axes, "hour").agg(
        F.sum("own").alias("total"), F.count("*").alias("sites")
    )
    neighbourhoods = cell_totals.join(neighbour_cells, list(axes)).groupBy(
        "cell.x", "cell.y", "cell.z", "hour"
    )
    neighbourhoods = neighbourhoods.agg(
        F.sum("total").alias("total"), F.sum("sites").alias("sites")
    )
    return join_skewed(site_means, neighbourhoods, [*axes, "hour"]).selectExpr(
        "site_id", "hour", "try_divide(total - own, sites - 1) AS neighbour_mean"
    )


def _with_normal_temperature(observations: DataFrame) -> DataFrame:
    """Add the temperature predicted by the site's daily cycle, falling back to the site mean."""
    angle = day_angle(col("time_utc"))
    diurnal_term = col("cos_weight") * cos(angle) + col("sin_weight") * sin(angle)
    normal_temperature = (col("base_level") + diurnal_term).alias("normal_temperature")
    cycles = fit_daily_cycles(observations, flat_otherwise=True)
    return join_skewed(observations, cycles, ["site_id"]).select(
        *observations.columns, normal_temperature
    )


def _with_fault_scores(features: DataFrame) -> DataFrame:
    def smoothed_stddev(difference: Column) -> Column:
        count = F.count(difference)
        sum_of_squares = coalesce(var_pop(difference), lit(0.0)) * count
        return sqrt(
            (sum_of_squares + _PRIOR_OBSERVATIONS) / (count + _PRIOR_OBSERVATIONS)
        )

    residual = expr("temperature - normal_temperature")
    neighbour_diff = expr("temperature - neighbour_mean")
    # Count each run once so that a long flatline does not inflate the baseline repeat rate.
    run_count = expr("coalesce(sum(try_divide(1, repeats)), 0)")
    site_baselines = features.groupBy("site_id").agg(
        smoothed_stddev(residual).alias("usual_miss"),
        smoothed_stddev(neighbour_diff).alias("usual_gap"),
        avg(neighbour_diff).alias("offset"),
        ((run_count + 1) / (F.count("*") + _PRIOR_OBSERVATIONS)).alias("repeat_rate"),
    )
    # Use the median so that biased sites do not inflate the scale they are scored against.
    median_abs_diff = percentile_approx(F.abs(neighbour_diff), 0.5, PERCENTILE_ACCURACY)
    median_abs_diff = greatest(median_abs_diff, lit(10**-_DECIMALS))
    scores = {
        "history_score": F.abs(residual) / col("usual_miss"),
        "neighbour_score": F.abs(neighbour_diff - col("offset")) / col("usual_gap"),
        "bias_score": F.abs("offset")
        / features.agg(median_abs_diff * _MAD_SCALE_FACTOR).scalar(),
        "stillness_score": expr("sqrt(2 * repeats * ln(1 / repeat_rate))"),
    }
    fault_score_expr = (
        "greatest(least(history_score, neighbour_score), bias_score, stillness_score)"
    )
    scored = join_skewed(features, site_baselines, ["site_id"]).withColumns(scores)
    return scored.selectExpr(
        *features.columns, *scores, f"{fault_score_expr} AS fault_score"
    )
