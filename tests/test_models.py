"""Tests for the models: holdout accuracy, look-ahead leakage, and degenerate input."""

import math
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.analytics import forecasts, site_models
from skyledger.analytics.faults import compute_fault_scores
from skyledger.functions.times import time_literal
from skyledger.operators.readings import observations
from skyledger.plans import weather
from skyledger.sources.datasets import load
from tests.building import START, at, make_archive_rows, time_text
from tests.comparing import assert_same_rows

CUTOFF = weather.FORECAST_CUTOFF


@pytest.fixture
def observed(spark, sample_dir):
    return observations(load(spark, sample_dir, "reading_archive"))


@pytest.fixture
def hourly(table_of):
    """Return a factory that builds observations from ``{(site_id, hour): temperature}``."""

    def make_observations(temperatures):
        readings = [
            {
                "site_id": site_id,
                "time_text": time_text(at(60 * hour)),
                "temperature": temperature,
            }
            for (site_id, hour), temperature in temperatures.items()
        ]
        return observations(table_of("reading_archive", make_archive_rows(readings)))

    return make_observations


def split(observations_df, cutoff):
    is_before_cutoff = col("time_utc") < time_literal(cutoff)
    return forecasts.TrainTestSplit(
        observations_df.where(is_before_cutoff),
        observations_df.where(~is_before_cutoff),
    )


def get_forecast_pairs_from_cutoff(observations_df, horizon_hours):
    rows_by_key = {
        (row.site_id, row.time_utc): row for row in observations_df.collect()
    }
    horizon = timedelta(hours=horizon_hours)
    return [
        (row, rows_by_key[site_id, time + horizon])
        for (site_id, time), row in rows_by_key.items()
        if time >= CUTOFF and (site_id, time + horizon) in rows_by_key
    ]


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir, observed):
    result_df = weather.forecast_temperature(spark, sample_dir)
    pairs = get_forecast_pairs_from_cutoff(observed, 3)
    expected = [(a.site_id, a.time_utc, a.temperature, b.temperature) for a, b in pairs]
    assert_same_rows(result_df.drop("predicted_temperature"), expected)
    current, actual, predicted = np.array([row[2:] for row in result_df.collect()]).T
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(current - actual).mean()


def test_rain_forecast_beats_best_constant_baseline(spark, sample_dir, observed):
    result_df = weather.forecast_rain(spark, sample_dir)
    wet_codes = (51, 53, 55, 61, 63, 65)
    pairs = get_forecast_pairs_from_cutoff(observed, 1)
    expected = [(a.site_id, a.time_utc, b.weathercode in wet_codes) for a, b in pairs]
    assert_same_rows(result_df.drop("wet_probability"), expected)
    actual, probability = np.array(
        [row[2:] for row in result_df.collect()], dtype=float
    ).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.square(probability - actual).mean() <= 0.65 * actual.var()


def test_forecasts_do_not_leak_future_data(spark, sample_dir, observed):
    sites_df = load(spark, sample_dir, "poll_sites")
    is_after_cutoff = col("time_utc") > time_literal(CUTOFF)
    value_columns = ("temperature", "weathercode")
    perturbed_df = observed.withColumns(
        {name: when(is_after_cutoff, 55).otherwise(col(name)) for name in value_columns}
    )

    def collect_forecasts_at_cutoff(observations_df):
        backtest_dfs = [
            forecasts.backtest_temperature_model(
                split(observations_df, CUTOFF), sites_df
            ),
            forecasts.backtest_rain_model(split(observations_df, CUTOFF)),
        ]
        cutoff_dfs = [
            df.where(col("issued_utc") == time_literal(CUTOFF)) for df in backtest_dfs
        ]
        return [(row.site_id, row[-1]) for df in cutoff_dfs for row in df.collect()]

    expected = collect_forecasts_at_cutoff(observed)
    assert expected
    assert_same_rows(collect_forecasts_at_cutoff(perturbed_df), expected)


def test_forecasts_fall_back_to_defaults_without_training_data(hourly, table_of):
    observations_df = hourly({(1, 0): 10.0, (1, 1): 12.0, (1, 3): 15.0})
    temperature_df = forecasts.backtest_temperature_model(
        split(observations_df, START), table_of("poll_sites", [])
    )
    assert_same_rows(temperature_df, [(1, START, 10.0, 15.0, 10.0)])
    assert_same_rows(
        forecasts.backtest_rain_model(split(observations_df, START)),
        [(1, START, False, 0.5)],
    )


@pytest.mark.parametrize("warming", [0, 1])
def test_temperature_forecast_is_finite_with_degenerate_training_data(
    hourly, table_of, warming
):
    observations_df = hourly({(1, hour): 10.0 + warming * hour for hour in range(10)})
    result_df = forecasts.backtest_temperature_model(
        split(observations_df, at(6 * 60)), table_of("poll_sites", [])
    )
    assert [
        math.isfinite(row.predicted_temperature) for row in result_df.collect()
    ] == [True]


def test_forecasts_are_issued_from_latest_valid_reading(table_of):
    def diurnal_temperature(hour, lon):
        return 20 + 5 * math.sin(math.tau * hour / 24 + math.radians(lon))

    def reading(site_id, hour, lon, **overrides):
        fields = {
            "temperature": diurnal_temperature(hour, lon),
            "coords": {"lat": 0.0, "lon": lon},
        }
        return {
            "site_id": site_id,
            "time_text": time_text(at(60 * hour)),
            **fields,
            **overrides,
        }

    readings = [
        *(reading(1, hour, 0.0, weathercode=0) for hour in range(100)),
        *(reading(2, hour, 90.0, weathercode=61) for hour in range(80)),
        reading(2, 9000, 90.0, fetched_epoch=1.0),
        # Site 3 is new, is missing from poll_sites, and has a weather code unseen in training.
        reading(3, 5, -120.0, weathercode=55),
    ]
    sites_df = table_of("poll_sites", [{"site_id": 1, "lat": 0.0, "lon": 0.0}])
    forecasts_df = forecasts.generate_latest_forecasts(
        table_of("reading_archive", make_archive_rows(readings)), sites_df
    )
    expected = [(99, 0.0, 0), (79, 90.0, 1), (5, -120.0, 1)]
    for row, (hour, lon, wet_probability) in zip(
        sorted(forecasts_df.collect()), expected, strict=True
    ):
        assert row.issued_utc == at(60 * hour)
        assert row.predicted_temperature == pytest.approx(
            diurnal_temperature(hour + 3, lon), abs=0.05
        )
        assert row.wet_probability == pytest.approx(wet_probability, abs=0.01)


def test_daily_skill_is_measured_against_naive_baseline(spark):
    temperature_df = spark.createDataFrame(
        [
            (at(0), 10.0, 14.0, 13.0),
            (at(60), 10.0, 8.0, 8.5),
            (at(1440), 5.0, 5.0, 6.0),
        ],
        "issued_utc timestamp_ntz, current_temperature double, actual_temperature double,"
        " predicted_temperature double",
    )
    rain_df = spark.createDataFrame(
        [(at(0), True, 0.75), (at(60), False, 0.25)],
        "issued_utc timestamp_ntz, actual_wet boolean, wet_probability double",
    )
    expected = [
        ("temperature", at(0).date(), 2, 0.75, 3.0, 0.75),
        ("temperature", at(1440).date(), 1, 1.0, 0.0, None),
        ("rain", at(0).date(), 2, 0.0625, 0.25, 0.75),
    ]
    assert_same_rows(forecasts.compute_daily_skill(temperature_df, rain_df), expected)


@pytest.mark.parametrize(
    "query",
    [
        weather.forecast_temperature,
        weather.forecast_rain,
        weather.issue_site_forecasts,
        weather.learned_fault_scores,
    ],
)
def test_models_return_finite_values_for_edge_cases(spark, edge_dir, query):
    values = [row[-1] for row in query(spark, edge_dir).collect()]
    assert values and all(map(math.isfinite, values))


def test_clusters_are_compact_and_numbered_by_min_site_id(spark, sample_dir, observed):
    rows = sorted(weather.cluster_site_climates(spark, sample_dir).collect())
    expected = [
        (
            site_id,
            site.temperature.mean(),
            site.temperature.std(ddof=0),
            site.windspeed.mean(),
        )
        for site_id, site in observed.toPandas().groupby("site_id")
        if len(site) >= 24
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    features, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert (nearest_labels == labels).mean() >= 0.95
    assert (
        np.square(features - centroids[labels]).sum() <= 0.7 * np.square(features).sum()
    )


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([0.1, 0.1, 0.1], [0, 0, 0]),
        ([30.1, 10.7, 30.1, 10.7, 30.1], [0, 1, 0, 1, 0]),
        ([50, 0.001, 0.002, 0.003, 0.001], [0, 1, 2, 3, 1]),
    ],
)
def test_cluster_count_matches_distinct_climates(hourly, levels, expected):
    observations_df = hourly(
        {(n, hour): level for n, level in enumerate(levels) for hour in range(24 + n)}
    )
    assert [
        row[-1]
        for row in sorted(
            site_models.cluster_sites_by_climate(observations_df).collect()
        )
    ] == expected


def test_fault_scores_rank_injected_faults_highest(hourly, table_of):
    rng = random.Random(4)
    temperatures = {
        (site_id, hour): 20 + 5 * math.sin(math.tau * hour / 24) + rng.gauss(0, 0.3)
        for site_id, hour in product(range(13), range(240))
    }
    cold_front_keys = set(product(range(12), range(100, 106)))
    spike_keys = {(1, 50), (12, 70)}
    biased_keys = {(2, hour) for hour in range(240)}
    for keys, offset in ((cold_front_keys, -8), (spike_keys, 7), (biased_keys, 7)):
        for key in keys:
            temperatures[key] += offset
    stuck_keys = {(3, hour) for hour in range(151, 160)}
    temperatures.update({(3, hour): temperatures[3, 150] for hour in range(150, 160)})
    is_stuck = (col("site_id") == 3) & (col("temperature") == temperatures[3, 150])
    synthetic_windspeed = F.abs(F.hash("site_id", "time_utc") % 1000) / 100
    observations_df = hourly(temperatures).withColumn(
        "windspeed", when(is_stuck, 3).otherwise(synthetic_windspeed)
    )
    # Site 12 is missing from poll_sites, so it is scored against its own history only.
    sites_df = table_of(
        "poll_sites", [{"site_id": n, "lat": n / 100, "lon": 0.0} for n in range(12)]
    )

    rows = compute_fault_scores(observations_df, sites_df).collect()
    scores = {
        (r.site_id, (r.time_utc - START) // timedelta(hours=1)): r.fault_score
        for r in rows
    }
    fault_keys = spike_keys | biased_keys | stuck_keys
    assert len(rows) == len(scores) == len(temperatures)
    assert [row.repeats for row in rows if row.repeats] == [9] * 9
    assert min(map(scores.get, fault_keys)) > max(
        map(scores.get, scores.keys() - fault_keys)
    )
