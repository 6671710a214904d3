"""Generate forecasts and backtest the models on held-out days.

A backtest splits the archive at the cut-off before any other processing to prevent data leakage,
and returns each forecast alongside the actual outcome.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, try_divide

from skyledger.analytics.forecast_models import RainModel, TemperatureModel
from skyledger.functions.labels import is_wet
from skyledger.functions.times import epoch_seconds, parse_minute
from skyledger.operators import readings
from skyledger.operators.revisions import newest_rows
from skyledger.operators.sequences import with_later_observation
from skyledger.scratch import materialise

_MODEL_INPUTS = ("site_id", "time_utc", "temperature", "weathercode", "lat", "lon")


class TrainTestSplit(NamedTuple):
    """Training observations before a cut-off, and test observations at or after it."""

    past: DataFrame
    future: DataFrame


def split_at_cutoff(archive: DataFrame, cutoff: datetime) -> TrainTestSplit:
    """Split the archive into training and test observations at ``cutoff``.

    Valid timestamps sort lexicographically, so the scan for each set can skip the other's files.
    """
    is_train = col("time_text") < cutoff.isoformat().removesuffix(":00")
    return TrainTestSplit(
        *(
            readings.observations(archive.where(predicate))
            for predicate in (is_train, ~is_train)
        )
    )


def backtest_models(
    archive: DataFrame, sites: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score both models with :func:`compute_daily_skill`, reading the train and test sets once."""
    datasets = (df.select(*_MODEL_INPUTS) for df in split_at_cutoff(archive, cutoff))
    split = TrainTestSplit(*(materialise(df, "observations") for df in datasets))
    return compute_daily_skill(
        backtest_temperature_model(split, sites), backtest_rain_model(split)
    )


def generate_latest_forecasts(archive: DataFrame, sites: DataFrame) -> DataFrame:
    """Train on the full archive and forecast from each site's latest observation.

    Readings timestamped after their fetch time are excluded, as they would mask the true latest.
    """
    is_future_dated = epoch_seconds(parse_minute(col("time_text"))) > col(
        "fetched_epoch"
    )
    valid_observations = readings.observations(
        archive.where(~is_future_dated.eqNullSafe(True))
    )
    observations = materialise(
        valid_observations.select(*_MODEL_INPUTS), "observations"
    )
    latest_observations = newest_rows(observations, ["site_id"], ["time_utc"])
    temperature_forecasts = TemperatureModel.fit(observations, sites).predict(
        latest_observations, sites
    )
    return (
        RainModel.fit(observations)
        .predict(temperature_forecasts)
        .selectExpr(
            "site_id",
            "time_utc AS issued_utc",
            "temperature AS current_temperature",
            "predicted_temperature",
            "wet_probability",
        )
    )


def backtest_temperature_model(split: TrainTestSplit, sites: DataFrame) -> DataFrame:
    """Backtest the temperature model."""
    train, test = split
    model = TemperatureModel.fit(train, sites)
    examples = with_later_observation(test, model.ahead_minutes, "temperature")
    return model.predict(examples, sites).selectExpr(
        "site_id",
        "time_utc AS issued_utc",
        "temperature AS current_temperature",
        "later.temperature AS actual_temperature",
        "predicted_temperature",
    )


def backtest_rain_model(split: TrainTestSplit) -> DataFrame:
    """Backtest the rain model."""
    train, test = split
    model = RainModel.fit(train)
    examples = with_later_observation(test, model.ahead_minutes, "weathercode")
    return model.predict(examples).select(
        "site_id",
        col("time_utc").alias("issued_utc"),
        is_wet(col("later.weathercode")).alias("actual_wet"),
        "wet_probability",
    )


def compute_daily_skill(
    temperature_backtest: DataFrame, rain_backtest: DataFrame
) -> DataFrame:
    """Score both backtests by UTC issue date to show when a model needs retraining.

    Temperature uses mean absolute error against a persistence (no change) baseline. Rain uses the
    Brier score against the day's best constant probability. ``skill`` is the relative reduction in
    error from the baseline, and is null if the baseline error is zero.
    """
    date = col("issued_utc").cast("date").alias("date_utc")

    def evaluate(
        model_name: str, backtest: DataFrame, error_expr: str, baseline_error_expr: str
    ) -> DataFrame:
        return backtest.groupBy(lit(model_name).alias("forecast"), date).agg(
            count("*").alias("examples"),
            expr(error_expr).alias("error"),
            expr(baseline_error_expr).alias("baseline_error"),
        )

    temperature_metrics = evaluate(
        "temperature",
        temperature_backtest,
        "avg(abs(predicted_temperature - actual_temperature))",
        "avg(abs(current_temperature - actual_temperature))",
    )
    rain_metrics = evaluate(
        "rain",
        rain_backtest,
        "avg(pow(wet_probability - int(actual_wet), 2))",
        "avg(int(actual_wet)) * (1 - avg(int(actual_wet)))",
    )
    return temperature_metrics.union(rain_metrics).withColumn(
        "skill", 1 - try_divide("error", "baseline_error")
    )
