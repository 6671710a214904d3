"""Tests comparing sketch-based estimates with exact results computed in pandas."""

from datetime import timedelta

import pytest

from skyledger.operators.events import decode_events, located_events
from skyledger.operators.readings import filter_valid_coords, observations
from skyledger.operators.windows import DEFAULT_RULES
from skyledger.plans.feed_health import approx_heavy_locations
from skyledger.plans.streams import stream_approx_active_locations
from skyledger.plans.weather import approx_daily_percentiles
from skyledger.sources.datasets import load
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.runs import open_run
from skyledger.streaming.summaries import count_active_locations
from tests.building import record


@pytest.fixture(params=["edge_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    observations_df = observations(load(spark, data_dir, "reading_archive"))
    df = DEFAULT_RULES.with_labels(observations_df).withColumn(
        "local", DEFAULT_RULES.local_time()
    )
    df = df.toPandas()
    groups = df.groupby([df["local"].dt.date, "weather_category"])
    estimates = approx_daily_percentiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.local_date, row.weather_category))
        count = row.observations
        assert len(group) == count
        for column, estimate in list(row.asDict().items())[3:]:
            metric, percentile = column.split("_p")
            quantile = int(percentile) / 100
            assert (group[metric] < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (group[metric] <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_finds_all_heavy_hitter_locations(spark, data_dir):
    events_df = filter_valid_coords(
        decode_events(load(spark, data_dir, "topic_records"), ["location"])
    )
    exact_counts = events_df.select("lat", "lon").toPandas().value_counts()
    total = exact_counts.sum()
    estimates = {
        (row.lat, row.lon): row
        for row in approx_heavy_locations(spark, data_dir).collect()
    }
    assert (
        set(exact_counts[exact_counts >= 0.01 * total].index) <= set(estimates) != set()
    )
    for location, row in estimates.items():
        assert exact_counts[location] >= 0.005 * total and row.total_records == total
        assert abs(row.approx_records - exact_counts[location]) <= 0.005 * total


def test_hourly_active_location_estimates_are_within_tolerance(spark, data_dir):
    events_df = located_events(load(spark, data_dir, "topic_records"))
    pdf = events_df.select("time_utc", "lat", "lon").toPandas()
    hourly_estimates = stream_approx_active_locations(spark, data_dir).collect()
    assert sum(row.readings for row in hourly_estimates) == len(pdf)
    for row in hourly_estimates:
        hour_pdf = pdf[
            pdf["time_utc"].between(row.hour_utc, row.hour_utc + timedelta(minutes=59))
        ]
        exact_count = len(hour_pdf.drop_duplicates(["lat", "lon"]))
        assert row.readings == len(hour_pdf)
        assert row.approx_locations == pytest.approx(exact_count, rel=0.05, abs=2)


def test_location_sketch_merges_overlapping_batches_across_a_restart(
    spark, tmp_path, table_of
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for ids in (range(30_000), range(20_000, 50_000)):
        records = [record(n, 0, location={"lat": n / 1000, "lon": 0.0}) for n in ids]
        topic.append_records(table_of("topic_records", records))
        run = open_run(spark, str(tmp_path / "checkpoint"), drain=True)
        log = count_active_locations(
            topic, ParquetTable(spark, str(tmp_path / "table")), run
        )
    (hourly_estimate,) = log.current().collect()
    assert hourly_estimate.readings == 60_000
    assert hourly_estimate.approx_locations == pytest.approx(50_000, rel=0.05)
