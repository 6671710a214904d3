"""Per-site baseline models. Every public function takes ``readings.observations``."""

import math
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    cos,
    covar_pop,
    expr,
    lit,
    sin,
    stddev_pop,
    struct,
    when,
)

from skyledger.functions.times import day_angle
from skyledger.scratch import materialise

_CLIMATE_FEATURES = ("avg_temperature", "temperature_spread", "avg_windspeed")
# Features that agree to this many decimals differ by floating-point noise only.
_FEATURE_DECIMALS = 10


def fit_daily_cycles(
    observations: DataFrame, min_hours: int = 12, flat_otherwise: bool = False
) -> DataFrame:
    """Fit an intercept and one daily harmonic to each site's temperatures by least squares.

    Sites with fewer than ``min_hours`` distinct hours of the day are dropped, or get a mean-only
    model if ``flat_otherwise`` is set. The fit is solved from centred moments, which are computed
    for all sites in a single aggregation.
    """
    angle = day_angle(col("time_utc"))
    terms = {"c": cos(angle), "s": sin(angle), "t": col("temperature")}
    distinct_hours = expr("bit_count(bit_or(shiftleft(1, hour(time_utc))))")
    moments = (
        observations.withColumns(terms)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("observations"),
            (distinct_hours >= min_hours).alias("has_wave"),
            *(avg(name).alias(name) for name in terms),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "ct", "st", "tt")
            ),
        )
        .where(col("has_wave") | flat_otherwise)
    )
    return moments.selectExpr(
        "*",
        "if(has_wave, (ct * ss - st * cs) / (cc * ss - cs * cs), 0) AS cos_weight",
        "if(has_wave, (st * cc - ct * cs) / (cc * ss - cs * cs), 0) AS sin_weight",
    ).selectExpr(
        "site_id",
        "observations",
        "t - cos_weight * c - sin_weight * s AS base_level",
        "cos_weight",
        "sin_weight",
        "sqrt(greatest(tt - cos_weight * ct - sin_weight * st, 0D)) AS rmse",
    )


def cluster_sites_by_climate(
    observations: DataFrame, num_clusters: int = 4, min_observations: int = 24
) -> DataFrame:
    """Cluster sites with enough observations using k-means on standardised climate features.

    The features are mean temperature, temperature standard deviation and mean wind speed.
    Clusters are numbered from 0 in the order of their lowest site id.
    """
    profiles = (
        observations.groupBy("site_id")
        .agg(
            F.count("*").alias("observations"),
            avg("temperature").alias("avg_temperature"),
            stddev_pop("temperature").alias("temperature_spread"),
            avg("windspeed").alias("avg_windspeed"),
        )
        .where(col("observations") >= min_observations)
    )
    profiles = materialise(profiles.drop("observations"), "climates")
    points = profiles.withColumn("point", _standardise_features(profiles))
    num_clusters = min(num_clusters, points.select("point").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))

    points = points.withColumn("features", array_to_vector(col("point")))
    predictions = KMeans(k=num_clusters, seed=0, tol=1e-3).fit(points).transform(points)
    bound_aggs = [
        F.min("site_id").alias("site"),
        F.min("point").alias("a"),
        F.max("point").alias("b"),
    ]
    for new_cluster_id in count(num_clusters):
        clusters = (
            predictions.groupBy("prediction").agg(*bound_aggs).orderBy("site").collect()
        )
        if len(clusters) == num_clusters:
            break
        # Poor initialisation left a cluster empty. Split the widest cluster in two to replace it.
        widest = max(clusters, key=lambda row: math.dist(row.a, row.b))
        should_reassign = (col("prediction") == widest.prediction) & (
            _squared_distance(widest.b) < _squared_distance(widest.a)
        )
        predictions = predictions.withColumn(
            "prediction",
            when(should_reassign, new_cluster_id).otherwise(col("prediction")),
        )
    ordered_labels = lit([row.prediction for row in clusters])
    cluster_id = array_position(ordered_labels, col("prediction")).cast("int") - 1
    return predictions.select(*profiles.columns, cluster_id.alias("cluster_id"))


def _squared_distance(other: list[float]) -> Column:
    """Return the squared Euclidean distance between the ``point`` column and ``other``."""
    return sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(other))


def _standardise_features(profiles: DataFrame) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    features = [F.round(name, _FEATURE_DECIMALS) for name in _CLIMATE_FEATURES]
    moments = profiles.agg(
        *(struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                features, moments, strict=True
            )
        )
    )
