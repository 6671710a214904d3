"""Test payload decoding against Python's JSON parser, using synthetic and corrupted payloads."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from skyledger.analytics.topic_health import find_range_violations, detect_schema_drift
from skyledger.operators.events import decode_events
from skyledger.operators.responses import responses_to_events
from skyledger.schemas import EVENT
from tests.building import START
from tests.comparing import assert_same_rows

VALID_PAYLOAD = (
    '{"time": "2026-04-18T10:00", "interval": 900, "temperature": 30.5, "windspeed": 10.2,'
    ' "winddirection": 120, "is_day": 1, "weathercode": 2}'
)
FIELDS = ["time_text", "interval_seconds", "temperature", "windspeed", "winddirection"]
SCALARS = [
    *[
        "0",
        "-7",
        "1.50",
        "1e2",
        "-1E-2",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
    ],
    *[
        "1762128000.5",
        "1" * 30,
        "NaN",
        "Infinity",
        "-Infinity",
        "true",
        "false",
        "null",
    ],
    *[
        '""',
        '"21.5"',
        '"7"',
        '"NaN"',
        '"-Infinity"',
        '"nan"',
        '"+INF"',
        '"NaN "',
        '"7~"',
        '"~"',
    ],
    *['"a\\"b"', '"\\\\"', '"\\u0022 x"', '"}, 5]"', '"đ🌬"', '"{\\"lat\\": 1}"'],
]


class JsonNumber(str):
    """A JSON number stored as its original text."""


def parse_json_object(payload):
    try:
        value = json.loads(
            payload.decode(),
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=JsonNumber,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_integer(value):
    return isinstance(value, JsonNumber) and value.lstrip("-").isdigit()


def as_int(value):
    return int(value) if is_integer(value) and -(2**31) <= int(value) < 2**31 else None


def as_double(value):
    is_double = isinstance(value, JsonNumber) or value in (
        "NaN",
        "Infinity",
        "-Infinity",
    )
    return float(value) if is_double else None


def json_type(value):
    if isinstance(value, JsonNumber):
        return "integer" if is_integer(value) else "float"
    names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return names[type(value)]


def random_payload(rng):
    def random_object(names, depth):
        fields = (
            f'"{name}": {random_value(name, depth)}' for name in rng.choices(names, k=4)
        )
        return "{" + rng.choice([",", " , "]).join(fields) + "}"

    def random_value(name, depth):
        if (
            name != "time"
            and depth
            and rng.random() < (0.8 if name == "location" else 0.1)
        ):
            nested = random_object(["lat", "lon", "x"], depth - 1)
            return rng.choice([nested, nested, nested, f"[1, {nested}]"])
        return rng.choice(SCALARS)

    text = random_object(
        ["time", "interval", "temperature", "Temperature", "location", "flaw"], 2
    )
    return maybe_corrupt_payload(rng, text)


def collector_payload(rng):
    """Generate an event in the collector format, with occasional edge-case values."""
    typical_values = {
        "time": ['"2026-04-18T10:00"', '"null"', '"a,b"', "null"],
        "interval": ["900", "0", "-999999999", "null"],
        "temperature": [
            "21.5",
            "-0.25",
            "7",
            "1.7609E9",
            "0.30000000000000004",
            "null",
        ],
    }
    invalid_numbers = ["01", "1.", ".5", "-", "+1", "1.2.3", "1.0E", "１"]

    def random_value(field):
        return rng.choice(
            typical_values[field] if rng.random() < 0.97 else SCALARS + invalid_numbers
        )

    colon, comma = rng.choice([(":", ","), (": ", ", ")])
    field_by_type = {"string": "time", "int": "interval", "double": "temperature"}

    def random_json(dtype):
        if dtype.simpleString() in field_by_type:
            return random_value(field_by_type[dtype.simpleString()])
        return (
            "{"
            + comma.join(f'"{f.name}"{colon}{random_json(f.dataType)}' for f in dtype)
            + "}"
        )

    return maybe_corrupt_payload(rng, random_json(EVENT))


def maybe_corrupt_payload(rng, text):
    payload = bytearray(text.encode())
    if rng.random() < 0.5:
        offset = rng.randrange(len(payload) + 1)
        replacement = rng.choices(b"{}[]\",:\\ \n0-+.e'x\xff", k=rng.randrange(3))
        payload[offset : offset + rng.choice([0, 1, 999])] = replacement
    return bytes(payload)


@pytest.fixture
def records_of(table_of):
    def build(payloads):
        rows = [
            {
                "record_partition": 0,
                "record_offset": n,
                "record_ts": START,
                "record_value": payload,
            }
            for n, payload in enumerate(payloads)
        ]
        return table_of("topic_records", rows)

    return build


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(1)
    return [
        build(rng)
        for build in (random_payload, collector_payload)
        for _ in range(20_000)
    ]


def test_valid_event_is_fully_decoded_and_passes_range_checks(records_of):
    records = records_of([VALID_PAYLOAD.encode()])
    row = (
        decode_events(records)
        .select("malformed", *FIELDS, "is_day", "weathercode")
        .first()
    )
    assert tuple(row) == (False, "2026-04-18T10:00", 900, 30.5, 10.2, 120.0, 1, 2)
    assert find_range_violations(records).isEmpty()


def test_drop_malformed_keeps_incomplete_payloads(records_of):
    records = records_of([b"invalid-json", b'{"temperature": 30}', b"{}", None])
    events = decode_events(records, drop_malformed=True).select(
        "record_offset", *FIELDS
    )
    assert_same_rows(events, [(1, None, None, 30.0, None, None), (2, *[None] * 5)])
    assert decode_events(records).count() == 4


def test_decoding_matches_python_parser(records_of, payloads):
    def get_expected_row(payload):
        event = parse_json_object(payload)
        get = (event or {}).get
        time = json.dumps(get("time")) if isinstance(get("time"), bool) else get("time")
        location = get("location") if isinstance(get("location"), dict) else {}
        numbers = (get("temperature"), location.get("lat"), location.get("lon"))
        return event is None, time, as_int(get("interval")), *map(as_double, numbers)

    events = decode_events(records_of(payloads), EVENT.names)
    assert_same_rows(
        events.select("record_offset", "malformed", *FIELDS[:3], "coords.*"),
        [(n, *get_expected_row(payload)) for n, payload in enumerate(payloads)],
    )


def test_schema_drift_matches_python_parser(records_of, payloads):
    fields = (
        field
        for payload in payloads
        for field in (parse_json_object(payload) or {}).items()
    )
    counts = Counter((name, json_type(value)) for name, value in fields)
    drift = detect_schema_drift(records_of(payloads)).select(
        "member_name", "json_type", "records"
    )
    assert_same_rows(drift, [(*key, count) for key, count in counts.items()])


def test_published_events_preserve_source_fields(table_of, payloads):
    bodies = [
        b'{"current_weather": %s}' % payload
        for payload in payloads
        if payload.isascii()
    ]
    rows = [
        {
            "lat": n,
            "lon": 0.5,
            "fetched_at": START,
            "http_status": 200,
            "response_body": body,
        }
        for n, body in enumerate(bodies)
    ]
    messages = responses_to_events(table_of("api_responses", rows))
    published = [parse_json_object(row.value) for row in messages.collect()]
    assert {float(event.pop("timestamp")) for event in published} == {1776506400.0}

    readings = {
        n: (parse_json_object(body) or {}).get("current_weather")
        for n, body in enumerate(bodies)
    }
    assert {
        float(event.pop("location")["lat"]): typed(event) for event in published
    } == {
        n: typed(
            {name: reading[name] for name in reading.keys() - {"timestamp", "location"}}
        )
        for n, reading in readings.items()
        if isinstance(reading, dict)
    }


def typed(value):
    if isinstance(value, dict):
        return {name: typed(field_value) for name, field_value in value.items()}
    return (
        list(map(typed, value))
        if isinstance(value, list)
        else (json_type(value), value)
    )


@pytest.mark.parametrize(
    "member",
    [
        '"note": "%s"' % ('a\\"' * 1_000_000),
        '"outlook": [%s1]' % ("1.5, " * 300_000),
        '"%s": 1' % ("n" * 400_000),
        '"digits": %s' % ("7" * 5_000),
        '"deep": %s1%s' % ("[" * 5_000, "]" * 5_000),
        '"time": "%s"' % ("t" * 21_000_000),
    ],
    ids=["string", "array", "name", "number", "nesting", "time"],
)
def test_decodes_payloads_with_very_large_fields(records_of, member):
    texts = [
        f'{{{member}, "temperature": 3{suffix}'
        for suffix in ("}", ', "is_day": "x"}', "")
    ]
    events = decode_events(records_of([text.encode() for text in texts]))
    assert_same_rows(
        events.select("record_offset", "temperature"), [(0, 3.0), (1, 3.0), (2, None)]
    )


@pytest.mark.parametrize("members", [["time"], ["temperature"], EVENT.names])
def test_malformed_flag_is_independent_of_selected_fields(
    records_of, table_of, members
):
    suffixes = ['],"x":[1', '],"closed":true} junk', ",{}", '],"values":[{}', "]}"]
    malformed = [VALID_PAYLOAD + suffix for suffix in suffixes]
    malformed += [
        f'{{"temperature": {number}}}'
        for number in ("+INF", "-INF", "+Infinity", "INF")
    ]
    events = decode_events(records_of([text.encode() for text in malformed]), members)
    assert_same_rows(events.select("malformed"), [(True,)] * len(malformed))

    bodies = [f'{{"current_weather": {VALID_PAYLOAD}}}{suffix}' for suffix in suffixes]
    responses = table_of(
        "api_responses", [{"http_status": 200, "response_body": b} for b in bodies]
    )
    assert responses_to_events(responses).isEmpty()


def test_long_field_names_are_not_truncated(records_of, table_of):
    reading = {
        "é" * 30_000: 1,
        'a"🌬' * 20_480: {"b" * 60_000: "c" * 60_000},
        "temperature": 3,
    }
    drift = detect_schema_drift(records_of([json.dumps(reading).encode()]))
    assert {row.member_name for row in drift.collect()} == reading.keys()

    body = json.dumps({"current_weather": reading}, ensure_ascii=False)
    responses = table_of("api_responses", [{"http_status": 200, "response_body": body}])
    assert (
        json.loads(responses_to_events(responses).first().value).items()
        >= reading.items()
    )


def test_filters_do_not_duplicate_json_parsing(records_of):
    def count_json_parses(df):
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("JsonToStructs")

    events = decode_events(records_of([]))
    assert (
        count_json_parses(events.where(expr("temperature > 0 AND windspeed > 0")))
        == count_json_parses(events)
        > 0
    )
