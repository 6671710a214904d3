"""Short-range forecast models, fitted on and applied to ``readings.observations``.

Each model is trained in one aggregation over all sites and has at most about a hundred parameters,
so prediction is a column expression. Neither needs per-site history, so both work for new sites.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, radians, when

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.labels import WET_CODES, is_wet
from skyledger.functions.times import day_angle
from skyledger.operators.sequences import with_later_observation

TEMPERATURE_AHEAD_MINUTES = 180
RAIN_AHEAD_MINUTES = 60

# Solar position drives the daily cycle. Wet weather lowers the temperature and damps that cycle.
_FEATURE_EXPRS = {
    "sun_cos": "cos(sun)",
    "sun_sin": "sin(sun)",
    "wetness": "wet",
    "wet_sun_cos": "cos(sun) * wet",
    "wet_sun_sin": "sin(sun) * wet",
}
# Keeps the regression solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
# Pseudo-count for smoothing each weather code's rate towards its group's rate.
_PRIOR_EXAMPLES = 10
# Sentinel for weather codes that are missing or outside the WMO range of 0 to 99.
_OTHER_CODE = 100


@dataclass(frozen=True)
class TemperatureModel:
    """Linear model of temperature change over ``ahead_minutes``, from sun position and wetness."""

    ahead_minutes: int
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        observations: DataFrame,
        sites: DataFrame,
        ahead_minutes: int = TEMPERATURE_AHEAD_MINUTES,
    ) -> Self:
        """Fit a ridge regression via the normal equations. With no data it predicts no change."""
        examples = with_later_observation(observations, ahead_minutes, "temperature")
        terms = (*_FEATURE_EXPRS, "(later.temperature - temperature)")
        moment_exprs = (
            f"coalesce(avg({a} * {b}), 0)" for a in _FEATURE_EXPRS for b in terms
        )
        moments = _with_features(examples, sites).selectExpr(*moment_exprs).first()
        moments = np.reshape(moments, (len(_FEATURE_EXPRS), len(terms)))
        weights = np.linalg.solve(
            moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURE_EXPRS)),
            moments[:, -1],
        )
        return cls(ahead_minutes, weights.tolist())

    def predict(self, observations: DataFrame, sites: DataFrame) -> DataFrame:
        """Add ``predicted_temperature``, which is always finite."""
        contributions = (
            col(name) * weight
            for name, weight in zip(_FEATURE_EXPRS, self.weights, strict=True)
        )
        prediction = sum(contributions, col("temperature")).alias(
            "predicted_temperature"
        )
        return _with_features(observations, sites).select(
            *observations.columns, prediction
        )


@dataclass(frozen=True)
class RainModel:
    """Probability of rain or drizzle ``ahead_minutes`` from now, given the current weather code."""

    ahead_minutes: int
    chances: Sequence[float]

    @classmethod
    def fit(
        cls, observations: DataFrame, ahead_minutes: int = RAIN_AHEAD_MINUTES
    ) -> Self:
        """Estimate how often each weather code is followed by wet weather.

        Rates for rare codes are smoothed towards the pooled rate of all wet or all dry codes.
        Unseen codes fall back to that pooled rate.
        """
        counts = (
            with_later_observation(observations, ahead_minutes, "weathercode")
            .groupBy(_normalise_weather_code().alias("code"))
            .agg(
                count("*").alias("seen"),
                count_if(is_wet(col("later.weathercode"))).alias("wet"),
            )
            .collect()
        )

        def estimate_probability(code: int) -> float:
            group_counts = [
                row for row in counts if (row.code in WET_CODES) == (code in WET_CODES)
            ]
            code_counts = [row for row in group_counts if row.code == code]
            return _smoothed_probability(
                code_counts,
                _smoothed_probability(group_counts, 0.5, weight=1),
                _PRIOR_EXAMPLES,
            )

        return cls(
            ahead_minutes,
            [estimate_probability(code) for code in range(_OTHER_CODE + 1)],
        )

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``wet_probability``, which is never null."""
        probabilities = F.expr(
            f"array({', '.join(f'{probability!r}D' for probability in self.chances)})"
        )
        return observations.withColumn(
            "wet_probability", probabilities[_normalise_weather_code()]
        )


def _with_features(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Add model features. Sun position uses the site's longitude, falling back to the reading's."""
    site_longitudes = sites.where(has_valid_coordinates()).selectExpr(
        "site_id", "lon AS site_lon"
    )
    longitude = coalesce("site_lon", when(has_valid_coordinates(), col("lon")))
    return (
        observations.join(site_longitudes, "site_id", "left")
        .withColumn("sun", day_angle(col("time_utc")) + radians(longitude))
        .withColumn("wet", is_wet(col("weathercode")).cast("double"))
        .selectExpr(
            "*",
            *(
                f"coalesce({expr}, 0) AS {name}"
                for name, expr in _FEATURE_EXPRS.items()
            ),
        )
    )


def _normalise_weather_code() -> Column:
    code = col("weathercode")
    return when(code.between(0, _OTHER_CODE), code).otherwise(_OTHER_CODE)


def _smoothed_probability(counts: list[Row], prior: float, weight: float) -> float:
    wet_count = sum(row.wet for row in counts)
    total_count = sum(row.seen for row in counts)
    return (wet_count + weight * prior) / (total_count + weight)
