"""Weather reports and models built from the reading archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import climate, faults, forecasts, series, site_models, spatial
from skyledger.operators.readings import observations
from skyledger.sources.datasets import load

FORECAST_CUTOFF = datetime(2025, 10, 30)


def relabel_with_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categories in the user-supplied weather code table with the built-in ones."""
    archive_df = load(spark, data_dir, "reading_archive")
    return climate.compare_category_mappings(
        archive_df, load(spark, data_dir, "weather_codes")
    )


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily weather summary in its local time zone."""
    return climate.compute_daily_summaries(
        _load_observations(spark, data_dir), _load_sites(spark, data_dir)
    )


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily and monthly rollups per site."""
    return climate.compute_rollups(_load_observations(spark, data_dir))


def condition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over wind level, day/night and weather category, with all subtotals."""
    return climate.build_label_cube(_load_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind distribution by direction and level."""
    return climate.compute_wind_roses(_load_observations(spark, data_dir))


def daily_extreme_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and windiest sites per day."""
    return climate.rank_daily_extremes(
        _load_observations(spark, data_dir), _load_sites(spark, data_dir)
    )


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily temperature and wind speed percentiles per weather category."""
    return climate.compute_daily_percentiles(_load_observations(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour transition probabilities between weather categories."""
    return climate.compute_transition_probabilities(_load_observations(spark, data_dir))


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's runs of consecutive observations with the same weather category."""
    return series.detect_weather_spells(_load_observations(spark, data_dir))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatline periods in which a site's reported values did not change."""
    return series.detect_flatline_runs(_load_observations(spark, data_dir))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's observations to 15-minute intervals and fill short gaps."""
    return series.resample(_load_observations(spark, data_dir))


def rolling_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics for each observation."""
    return series.compute_rolling_statistics(_load_observations(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated temperature spikes relative to the previous and next readings."""
    return series.detect_spikes(_load_observations(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each temperature against its site's baseline for that hour of the day."""
    return series.compute_anomaly_scores(_load_observations(spark, data_dir))


def grid_cell_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by hour and one-degree grid cell."""
    return spatial.compute_hourly_grid(_load_observations(spark, data_dir))


def interpolate_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the sites' daily mean temperatures onto a quarter-degree grid."""
    return spatial.interpolate_temperatures(
        _load_observations(spark, data_dir), _load_sites(spark, data_dir)
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hourly temperature with the median of the sites within 30 km."""
    return spatial.compare_with_neighbours(
        _load_observations(spark, data_dir), _load_sites(spark, data_dir)
    )


def site_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sites, linking those at most 15 km apart."""
    return spatial.find_site_networks(_load_sites(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clusters of precipitation that are connected in space and time."""
    return spatial.detect_rain_systems(_load_observations(spark, data_dir))


def site_daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's mean temperature and daily cycle."""
    return site_models.fit_daily_cycles(_load_observations(spark, data_dir))


def cluster_site_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites into four climate types."""
    return site_models.cluster_sites_by_climate(_load_observations(spark, data_dir))


def learned_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score for each temperature from its site's history and neighbouring sites."""
    return faults.compute_fault_scores(
        _load_observations(spark, data_dir), _load_sites(spark, data_dir)
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Backtest three-hour temperature forecasts from ``cutoff`` on, training on earlier data."""
    split = forecasts.split_at_cutoff(load(spark, data_dir, "reading_archive"), cutoff)
    return forecasts.backtest_temperature_model(split, _load_sites(spark, data_dir))


def forecast_rain(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Backtest one-hour rain probability forecasts from ``cutoff`` on, training on earlier data."""
    split = forecasts.split_at_cutoff(load(spark, data_dir, "reading_archive"), cutoff)
    return forecasts.backtest_rain_model(split)


def forecast_skill_by_day(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Compute both models' daily forecast skill against a naive baseline from ``cutoff`` on."""
    archive_df = load(spark, data_dir, "reading_archive")
    return forecasts.backtest_models(archive_df, _load_sites(spark, data_dir), cutoff)


def issue_site_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature and rain probability from each site's latest reading.

    The forecast horizon is three hours for temperature and one hour for rain.
    """
    archive_df = load(spark, data_dir, "reading_archive")
    return forecasts.generate_latest_forecasts(archive_df, _load_sites(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(load(spark, data_dir, "reading_archive"))


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "poll_sites")
