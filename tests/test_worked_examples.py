"""Tests for report queries using small synthetic inputs and hand-calculated expected results."""

import json
from datetime import UTC, datetime

import pytest

from skyledger.plans.catalog import named_queries
from skyledger.sources.datasets import SCHEMAS
from tests.building import (
    at,
    local_time_at,
    make_archive_rows,
    record,
    time_text,
    write_table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name in SCHEMAS:
            write_table(tmp_path, table_name, tables.get(table_name, []))
        return named_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_reading(minute, temperature=20.0, windspeed=3.0, **overrides):
    values = {"temperature": temperature, "windspeed": windspeed}
    return {"time_text": time_text(at(minute)), **values, **overrides}


def make_fetches(*outcomes):
    """Build API responses for site 1 from (minute, temperature) pairs; None marks a failure."""

    def make_fetch(fetch_id, minute, temperature):
        weather = {"time": time_text(at(0)), "temperature": temperature, "windspeed": 3}
        return {
            "fetch_id": fetch_id,
            "site_id": 1,
            "fetched_at": at(minute),
            "http_status": 503 if temperature is None else 200,
            "response_body": json.dumps({"current_weather": weather}),
        }

    return [make_fetch(fetch_id, *outcome) for fetch_id, outcome in enumerate(outcomes)]


def test_salvage_dead_letters(run):
    records = [
        record(0, 0),
        record(1, 0, temperature="21.5"),
        record(2, 0, time=" 2026-04-18 10:05:59Z"),
        record(3, 0, windspeed=None, Wind_Speed=7),
        record(4, 0, windspeed=None, Wind_Speed=7, WINDSPEED=8),
        record(5, 0, temperature="61"),
    ]
    expected = [
        (0, 1, "missing_field", at(0), 21.5, 3.0),
        (0, 2, "bad_time", at(5), 20.0, 3.0),
        (0, 3, "missing_field", at(0), 20.0, 7.0),
    ]
    assert_same_rows(run("salvage_dead_letters", topic_records=records), expected)


def test_delivery_delays(run):
    def make_record(offset, fetch_minute, sent_minute):
        return record(
            offset,
            0,
            sent_minute,
            timestamp=at(fetch_minute).replace(tzinfo=UTC).timestamp(),
        )

    records = [
        make_record(0, 1, 2),
        make_record(1, 3, 59),
        make_record(2, 60, 60),
        record(3, 0),
    ]
    expected = [
        (at(0), 2, 120.0, 180.0, 1710.0, 3360.0),
        (at(60), 1, 3600.0, 3600.0, 0.0, 0.0),
    ]
    assert_same_rows(run("delivery_delays", topic_records=records), expected)


def test_unregistered_locations(run):
    locations = [(1.0, 2.0), (2.0, 1.0), (2.0, 1.0), (5.0, 5.0), (91.0, 0.0)]
    records = [
        record(n, n, location={"lat": lat, "lon": lon})
        for n, (lat, lon) in enumerate(locations)
    ]
    sites = [{"site_id": site_id, "lat": 1.0, "lon": 2.0} for site_id in (8, 7)]
    expected = [(2.0, 1.0, 2, at(1), at(2), 7), (5.0, 5.0, 1, at(3), at(3), None)]
    assert_same_rows(
        run("unregistered_locations", topic_records=records, poll_sites=sites), expected
    )


def test_polling_redundancy(run):
    readings = [
        make_reading(0, interval_seconds=900),
        make_reading(0),
        make_reading(15),
        make_reading(15, 21.0),
    ]
    result = run(
        "polling_redundancy",
        reading_archive=make_archive_rows(readings) * 2,
        poll_sites=[{"site_id": 1}],
    )
    assert_same_rows(result, [(1, 4, 2, 1, 0.5, 900, 60)])


def test_wind_rose(run):
    winds = [
        (360, 2),
        (348.75, 4),
        (11.25, 5),
        (348.7, 15),
        (361, 9),
        (90, 0),
        (None, 9),
    ]
    readings = [
        make_reading(n, windspeed=speed, winddirection=angle)
        for n, (angle, speed) in enumerate(winds)
    ]
    expected = [
        (1, 0, "low", 2, 0.5, 3.0),
        (1, 1, "medium", 1, 0.25, 5.0),
        (1, 15, "high", 1, 0.25, 15.0),
    ]
    assert_same_rows(
        run("wind_rose", reading_archive=make_archive_rows(readings)), expected
    )


def test_condition_cube(run):
    readings = [
        make_reading(0, 10.0, 1.0),
        make_reading(1, 20.0, 2.0),
        make_reading(0, 60.0, 15.0, site_id=2),
    ]
    metrics_by_wind_level = {
        "low": (2, 1, 15.0, 1.5, 20.0, 2.0),
        "high": (1, 1, 60.0, 15.0, 60.0, 15.0),
        "all": (3, 2, 30.0, 6.0, 60.0, 15.0),
    }
    expected = [
        (wind_level, daylight, category, *metrics)
        for wind_level, metrics in metrics_by_wind_level.items()
        for daylight in ("night", "all")
        for category in ("unknown", "all")
    ]
    assert_same_rows(
        run("condition_cube", reading_archive=make_archive_rows(readings)), expected
    )


def test_period_rollups(run):
    # Minute 420 is local midnight.
    readings = [
        make_reading(360, 10.0),
        make_reading(419, 20.0),
        make_reading(420, 60.0),
    ]
    expected = [
        ("hour", datetime(2026, 4, 18, 23), 2, 15.0),
        ("hour", datetime(2026, 4, 19), 1, 60.0),
        ("day", datetime(2026, 4, 18), 2, 15.0),
        ("day", datetime(2026, 4, 19), 1, 60.0),
        ("month", datetime(2026, 4, 1), 3, 30.0),
    ]
    result = run("period_rollups", reading_archive=make_archive_rows(readings))
    assert_same_rows(result.select(result.columns[1:5]), expected)


def test_resample_quarter_hours(run):
    # The first gap is exactly the 180-minute interpolation limit; the second is one minute over.
    readings = [
        make_reading(5, 1.0),
        make_reading(185, 37.0),
        make_reading(366, 0.0),
        make_reading(375, 9.0),
    ]
    interpolated = [(at(15 * step), 3.0 * step, True) for step in range(1, 13)]
    result = run("resample_quarter_hours", reading_archive=make_archive_rows(readings))
    assert_same_rows(
        result.drop("site_id", "windspeed"), [*interpolated, (at(375), 9.0, False)]
    )


def test_failed_fetch_fallback(run):
    responses = make_fetches(
        (0, None), (1, 10), (1, 11), (60, 99), (121, None), (121.1, None)
    )
    result = run("failed_fetch_fallback", api_responses=responses)
    expected = [(0, None, None), (4, 2, 11.0), (5, None, None)]
    assert_same_rows(
        result.select("fetch_id", "fallback_fetch_id", "temperature"), expected
    )


def test_fetch_outages(run):
    minutes = [0, 1, 2, 3, 3, 500, 500, 600, 601, 602]
    temperatures = [None, None, 20, None, None, None, 20, None, None, None]
    result = run(
        "fetch_outages",
        api_responses=make_fetches(*zip(minutes, temperatures, strict=True)),
    )
    assert_same_rows(
        result, [(1, 3, at(3), at(500), 3, at(500)), (1, 7, at(600), at(602), 3, None)]
    )


def test_fetch_health_by_site(run):
    responses = make_fetches((0, 20), (1, None), (2, 20), (3, 20), (4, 20))
    overrides = [
        {"elapsed_ms": 40},
        {"elapsed_ms": 10},
        {"elapsed_ms": 30, "fetch_error": "timeout"},
        {"elapsed_ms": 20, "response_body": "<html>"},
        {"http_status": 600},
    ]
    responses = [
        response | fields for response, fields in zip(responses, overrides, strict=True)
    ]
    result = run("fetch_health_by_site", api_responses=responses)
    assert_same_rows(result, [(1, at(0).date(), 5, 1, 1, 1, 2, 20, 40)])


def test_revision_log_rebuild(run):
    sent_and_temperature = [(0, 10), (19 / 60, 20), (20 / 60, 60)]
    records = [
        record(n, 0, sent, temperature=t)
        for n, (sent, t) in enumerate(sent_and_temperature)
    ]
    result = run("revision_log_rebuild", topic_records=records)
    expected = [(local_time_at(0), 15.0, 20.0), (local_time_at(0), 30.0, 60.0)]
    assert_same_rows(
        result.select("window_start", "avg_temperature", "max_temperature"), expected
    )


def test_quality_control_archive(run):
    cases = [
        (make_reading(0, None, site_id=None), "missing_field"),
        (make_reading(0, 99.0, time_text="2026-04-18t10:00"), "bad_time"),
        (make_reading(0, 60.5, site_id=None), "out_of_range"),
        (make_reading(0, site_id=None), "no_site"),
        (make_reading(0), "clean"),
        (make_reading(0, 30.0), "repeat"),
        *((make_reading(minute), "frozen") for minute in (20, 40, 60)),
        (make_reading(120, 25.5), "spike"),
        (make_reading(180), "clean"),
        (make_reading(181, 25.0), "clean"),
        (make_reading(182), "clean"),
    ]
    result = run(
        "quality_control_archive",
        reading_archive=make_archive_rows([row for row, _ in cases]) * 2,
    )
    assert_same_rows(
        result.select("reading_id", "verdict"), enumerate(v for _, v in cases)
    )
