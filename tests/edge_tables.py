"""A small synthetic dataset dense in edge cases, including deliberately corrupted payloads.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Locations
include both poles and both sides of the antimeridian. Timestamps cover a DST transition in the test
session's time zone, the Unix epoch, and the cut-offs of the named queries.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import time_text, write_table

NAN, INF = math.nan, math.inf

_LOCATIONS = [
    *[(10.0, 20.0)] * 3,
    *[(10.05, 20.05), (10.1, 20.1), (10.2, 20.1), (10.3, 20.3)],
    *[(0.0, 0.0), (-0.0, -0.0), (-0.2, 0.1), (0.1, -0.1)],
    *[(-16.5, 179.95), (-16.5, -179.95), (-16.55, 180.0), (-16.55, -180.0)],
    *[
        (90.0, 0.0),
        (89.9, 10.0),
        (89.9, -170.0),
        (89.72, 45.0),
        (-90.0, 77.0),
        (-89.95, -100.0),
    ],
    *[(95.0, 20.0), (10.0, 200.0), (NAN, 20.0), (10.0, INF)],
]
_START_TIMES = [
    datetime(1969, 12, 31, 20),
    datetime(2025, 3, 8, 18),
    datetime(2025, 3, 9, 0),
    datetime(2025, 10, 29, 20),
    datetime(2025, 11, 2, 3),
    datetime(2025, 11, 3, 21),
]
_TIME_ZONES = [
    "America/New_York",
    "Asia/Kathmandu",
    "UTC",
    "europe/berlin",
    " UTC",
    "+02:00",
    "",
    None,
]
_STEPS = [0, 0, 1, 4, 5, 15, 15, 15, 30, 45, 59, 60, 60, 60, 61, 120, 121, 180, 181]
_FIELD_VALUES = {
    "interval": [900, 60, None],
    "temperature": [20.0] * 9
    + [20.1, 25.1, 25.2, 14.9, -80.0, 60.0, 0.0, 60.1, NAN, INF, None],
    "windspeed": [15.0] * 9 + [0.0, 4.99, 5.0, 14.99, 40.0, 200.0, -0.1, NAN, None],
    "winddirection": [0.0, 11.24, 11.25, 180.0, 348.75, 360.0, 361.0, -1.0, NAN, None],
    "is_day": [0, 1, 1, 2, None],
    "weathercode": [61] * 5 + [0, 2, 45, 53, 4, 82, 81, -1, None],
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "7",
    "[{}]",
    "{}",
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
]
_EDGE_CASE_FIELDS = [
    '"temperature": "21.5"',
    '"temperature": "NaN"',
    '"windspeed": 7',
    '"weathercode": 1.0',
    '"weathercode": 2147483648',
    '"is_day": true',
    '"time": 17',
    '"Time": "x"',
    '"windspeed": null, "Wind_Speed": " 4.5"',
    '"location": "nowhere"',
    '"location": {"lon": 2e1, "lat": 10, "lat": "x"}',
    '"location": {"lon": 2e1, "lat": 10}',
    '"timestamp": [1, {"a": null}]',
    '"\\u0074emperature": 3',
    '"n\\"ote~": "\\\\ \\"5~\\" }"',
]


def write_edge_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "poll_sites": _make_sites(rng),
        "weather_codes": _make_weather_codes(),
        "reading_archive": _make_archive(rng),
        "topic_records": _make_topic_records(rng),
        "api_responses": _make_responses(rng),
        "stream_aggregates": _make_summaries(rng),
        "site_window_log": _make_site_log(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def _generate_site_times(rng, num_steps):
    """Yield ``num_steps`` tuples of ``(site_id, location, time)`` per site and start time."""
    for site_id, location in enumerate([*_LOCATIONS, (10.0, 20.0)], start=1):
        for time in _START_TIMES:
            for _ in range(num_steps):
                yield site_id, location, time
                time += timedelta(minutes=rng.choice(_STEPS))
                if rng.random() < 0.4:
                    time = time.replace(minute=0)


def _to_epoch_seconds(time):
    return (time - datetime(1970, 1, 1)).total_seconds()


def _make_reading(rng, time):
    text = time_text(time)
    invalid_times = [
        None,
        "",
        f"{text}:00",
        f"{text}\n",
        text.lower(),
        "2025-02-30T10:00",
    ]
    return {
        "time": (
            text
            if rng.random() < 0.95
            else rng.choice([*invalid_times, "2025-03-09T24:00"])
        ),
        **{name: rng.choice(values) for name, values in _FIELD_VALUES.items()},
    }


def _fuzz_payload(rng, fields):
    payload = json.dumps(fields)
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice(_MALFORMED_PAYLOADS)
    if random_value < 0.06:
        return payload[: rng.randrange(len(payload))]
    if random_value < 0.2:
        return f" {payload[:-1]}, {rng.choice(_EDGE_CASE_FIELDS)}}}\r\n"
    return payload


def _make_sites(rng):
    return [
        {
            "site_id": site_id,
            "site_name": rng.choice([" Quay ", "Mast", None]),
            "lat": lat,
            "lon": lon,
            "poll_seconds": rng.choice([None, 0, -5, 7, 900, 100_000]),
            "time_zone": _TIME_ZONES[site_id % len(_TIME_ZONES)],
        }
        for site_id, (lat, lon) in enumerate(_LOCATIONS, start=1)
    ] + [{"site_id": 99, "lat": 45.0, "lon": 45.0}]


def _make_weather_codes():
    categories = {
        0: "fair",
        4: None,
        61: "unknown",
        81: "showers",
        82: "Showers",
        2**40: "far",
    }
    return [
        {"weathercode": code, "category": name} for code, name in categories.items()
    ]


def _make_archive(rng):
    rows = []
    for site_id, (lat, lon), time in _generate_site_times(rng, 22):
        reading = _make_reading(rng, time)
        epoch = _to_epoch_seconds(time)
        rows.append(
            {
                **reading,
                "site_id": site_id if rng.random() < 0.97 else None,
                "time_text": reading["time"],
                "interval_seconds": reading["interval"],
                "fetched_epoch": rng.choice(
                    [epoch] * 9 + [epoch - 1e-6, 0.0, 4e9, 5e9, NAN, None]
                ),
                "coords": rng.choice(
                    [{"lat": lat, "lon": lon}] * 9 + [{"lat": lat}, {}, None]
                ),
            }
        )
    for row, reading_id in zip(
        rows, rng.sample(range(-50, 10**6), len(rows)), strict=True
    ):
        row["reading_id"] = reading_id
    return rows + rng.choices(rows, k=200)


def _make_topic_records(rng):
    rows, offsets = [], {0: 0, 1: 65_000, 7: 2**40}
    delays = [
        0,
        0,
        0,
        0,
        0.000001,
        19.999999,
        20,
        3599.999999,
        3600,
        7200.0005,
        -60,
        90_000,
    ]
    for _, (lat, lon), time in _generate_site_times(rng, 12):
        metadata = {
            "timestamp": rng.choice(
                [
                    _to_epoch_seconds(time) + 0.25,
                    _to_epoch_seconds(time) + 60,
                    NAN,
                    None,
                ]
            ),
            "location": rng.choice(
                [{"lat": lat, "lon": lon}] * 30 + [{"lat": lon, "lon": lat}]
            ),
        }
        payload = _fuzz_payload(rng, {**_make_reading(rng, time), **metadata})
        value = payload.encode() if payload is not None else None
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 30 + [2, 65_536, 200_000])
        rows.append(
            {
                "record_partition": partition,
                "record_offset": offsets[partition],
                "record_ts": time + timedelta(seconds=rng.choice(delays)),
                "record_ts_type": 0,
                "topic": "raw",
                "record_value": value if rng.random() < 0.99 else b'{"note": "\xff"}',
            }
        )
    return rows


def _make_responses(rng):
    rows = []
    for site_id, (lat, lon), time in _generate_site_times(rng, 8):
        reading = rng.choice(
            [_fuzz_payload(rng, _make_reading(rng, time))] * 9 + ['"{}"', "null", "{}"]
        )
        body = f'{{"lat": 1, "current_weather": {reading}}}'
        duplicate_key_body = f'{{"current_weather": {reading}, "current_weather": 3}}'
        rows.append(
            {
                "site_id": site_id,
                "lat": lat,
                "lon": lon,
                "fetched_at": time + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
                "elapsed_ms": rng.choice([None, None, 0, 5, 5, 80, 10_000]),
                "http_status": rng.choice([200] * 9 + [None, 399, 400, 599, 600]),
                "fetch_error": rng.choice([None] * 12 + ["", "timeout"]),
                "response_body": rng.choice(
                    [body] * 20 + [duplicate_key_body, "{}", "<html>", None]
                ),
            }
        )
    for row, fetch_id in zip(rows, rng.sample(range(10**6), len(rows)), strict=True):
        row["fetch_id"] = fetch_id
    return rows


def _make_summary(rng):
    start = rng.choice(_START_TIMES) + timedelta(minutes=5 * rng.randrange(40))
    aggregates = {
        f"{agg}_{name}": rng.choice(_FIELD_VALUES[name])
        for agg in ("avg", "max")
        for name in ("temperature", "windspeed")
    }
    return {
        "window_start": start,
        "window_end": start + timedelta(minutes=rng.choice([5] * 9 + [10])),
        **aggregates,
        "wind_level": rng.choice(["low"] * 9 + ["Low", None]),
        "day_night": rng.choice(["day"] * 9 + ["night ", None]),
        "weather_category": rng.choice(["fog", "unknown", "rain", "snow"]),
    }


def _make_summaries(rng):
    rows = [_make_summary(rng) for _ in range(300)]
    for row in rng.sample(rows, 30):
        bound = rng.choice(["window_start", "window_end"])
        misaligned = [
            row[bound] + timedelta(seconds=seconds) for seconds in (0.5, 60, -0.000001)
        ]
        row[bound] = rng.choice([None, *misaligned])
    return rows + rng.choices(rows, k=40)


def _make_site_log(rng):
    revisions = {}
    for _ in range(900):
        row = {"site_id": rng.choice([1, 2, 500]), "batch_id": rng.randrange(40_000)}
        row.update(_make_summary(rng))
        revisions[row["site_id"], row["batch_id"], row["window_start"]] = row
    rows = list(revisions.values())
    return rows + rng.choices(rows, k=60)
