"""Boundary tests for the time, label and distance column expressions."""

import math
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import geo, labels, times


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_parse_minute_requires_exact_format_and_valid_date(apply):
    valid = ["2026-04-18T10:00", "2024-02-29T23:59", "2026-03-08T02:30"]
    invalid = [
        *[
            "2026-04-18T10:00:30",
            "2026-04-18 10:00",
            "2026-04-18t10:00",
            "2026-04-18T10:00Z",
        ],
        *["2026-02-30T10:00", "2026-4-8T10:00", "2026-04-18T24:00", "2026-04-18T10:60"],
        *[
            " 2026-04-18T10:00",
            "2026-04-18T10:00\n",
            "0000-01-01T00:00",
            "２026-04-18T10:00",
            None,
        ],
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert apply(times.parse_minute, "string", valid + invalid) == expected


@pytest.mark.parametrize(
    "zone", ["Asia/Ho_Chi_Minh", "Europe/Berlin", "America/Sao_Paulo", "UTC"]
)
def test_to_local_handles_historical_offset_changes(apply, zone):
    starts = [
        datetime(1975, 6, 12),
        datetime(2019, 2, 16, 12),
        datetime(2026, 3, 28, 12),
    ]
    utc_times = [
        start + timedelta(minutes=30 * n) for start in starts for n in range(60)
    ]
    local_times = (
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for ts in utc_times
    )
    expected = [ts.replace(tzinfo=None) for ts in local_times]
    assert (
        apply(lambda ts: times.to_local(ts, zone), "timestamp_ntz", utc_times)
        == expected
    )


def test_zone_or_default_accepts_only_exact_iana_names(apply):
    invalid = [
        "europe/berlin",
        " UTC",
        "+02:00",
        "PST",
        "SystemV/EST5",
        "Asia/Nowhere",
        "",
        None,
    ]
    zones = apply(times.zone_or_default, "string", ["Europe/Berlin", "EST", *invalid])
    assert zones == ["Europe/Berlin", "EST", *[times.LOCAL_ZONE] * len(invalid)]


def test_conversion_succeeds_for_all_available_timezones(apply):
    def convert(zone):
        return times.to_local(
            times.time_literal(datetime(2026, 1, 1)), times.zone_or_default(zone)
        )

    assert None not in apply(convert, "string", sorted(available_timezones()))


def test_wind_level(apply):
    speeds = [-1.0, 4.99, 5.0, 14.99, 15.0, math.nan]
    expected = ["low", "low", "medium", "medium", "high", "high"]
    assert apply(labels.wind_level, "double", speeds) == expected


def test_day_night(apply):
    assert apply(labels.day_night, "int", [1, 0, 2, None]) == [
        "day",
        "night",
        "night",
        "night",
    ]


def test_weather_category(apply):
    codes = [0, 1, 2, 3, 45, 48, 51, 53, 55, 61, 63, 65, -1, 4, 71, 95, None]
    expected = ["clear", *["cloudy"] * 3, *["fog"] * 2, *["drizzle"] * 3, *["rain"] * 3]
    assert apply(labels.weather_category, "int", codes) == [*expected, *["unknown"] * 5]


def test_distance_wraps_around_antimeridian(apply):
    def distance_from_antimeridian(lon):
        return geo.distance_km(lit(0.0), lit(180.0), lit(0.0), lon)

    km_per_degree = math.tau * 6371 / 360
    distances = apply(
        distance_from_antimeridian, "double", [-180.0, -179.0, 179.0, 0.0]
    )
    assert distances == pytest.approx(
        [0, km_per_degree, km_per_degree, 180 * km_per_degree], abs=1e-9
    )
