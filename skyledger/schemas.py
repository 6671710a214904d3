"""Explicit schemas for the JSON payloads and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


LOCATION = _struct(lat=DoubleType(), lon=DoubleType())

# A provider reading for one location and minute.
READING = _struct(
    time=StringType(),
    interval=IntegerType(),
    temperature=DoubleType(),
    windspeed=DoubleType(),
    winddirection=DoubleType(),
    is_day=IntegerType(),
    weathercode=IntegerType(),
)

# A reading as published to the raw topic, with the request timestamp and location.
EVENT = _struct(*READING, timestamp=DoubleType(), location=LOCATION)

# The subset of the response body used by the fetch reports.
RESPONSE_BODY = _struct(
    current_weather=_struct(
        READING["time"], READING["temperature"], READING["windspeed"]
    )
)

TOPIC_RECORDS = _struct(
    record_offset=LongType(),
    record_partition=LongType(),
    record_ts=TimestampNTZType(),
    record_ts_type=IntegerType(),
    topic=StringType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
)

# The columns that a transport appends to each request row.
FETCH_RESULT = _struct(
    fetched_at=TimestampNTZType(),
    elapsed_ms=IntegerType(),
    http_status=IntegerType(),
    fetch_error=StringType(),
    response_body=StringType(),
)

API_RESPONSES = _struct(
    *_struct(fetch_id=LongType(), site_id=LongType()), *LOCATION, *FETCH_RESULT
)

READING_ARCHIVE = _struct(
    reading_id=LongType(),
    site_id=LongType(),
    time_text=StringType(),
    interval_seconds=IntegerType(),
    temperature=DoubleType(),
    windspeed=DoubleType(),
    winddirection=DoubleType(),
    is_day=IntegerType(),
    weathercode=IntegerType(),
    fetched_epoch=DoubleType(),
    coords=LOCATION,
)

# The aggregate table. Window bounds are in local wall-clock time.
WINDOW_SUMMARIES = _struct(
    window_start=TimestampNTZType(),
    window_end=TimestampNTZType(),
    avg_temperature=DoubleType(),
    avg_windspeed=DoubleType(),
    max_temperature=DoubleType(),
    max_windspeed=DoubleType(),
    wind_level=StringType(),
    day_night=StringType(),
    weather_category=StringType(),
)

DATED_SUMMARIES = _struct(*_struct(local_date=DateType()), *WINDOW_SUMMARIES)

SITE_WINDOW_LOG = _struct(
    *_struct(site_id=LongType(), batch_id=LongType()), *WINDOW_SUMMARIES
)

# The per-site table maintained by the stream: the upserted columns, then the full schema.
SITE_WINDOW_CHANGES = _struct(
    *_struct(local_date=DateType(), site_id=LongType()),
    *WINDOW_SUMMARIES,
    streamed=BooleanType(),
)
LIVE_SITE_WINDOWS = _struct(*SITE_WINDOW_CHANGES, seeded=BooleanType())

# A client-facing summary, with window bounds as ISO 8601 strings.
RESULT_RECORD = _struct(
    window_start=StringType(),
    window_end=StringType(),
    avg_temperature=DoubleType(),
    avg_windspeed=DoubleType(),
)

# Aggregates for a pooled window, computed over deduplicated readings.
DISTINCT_TOTALS = _struct(
    *DATED_SUMMARIES[:3], *_struct(readings=LongType()), *DATED_SUMMARIES[3:7]
)

# The latest reading per location, with the time, partition and offset used for ordering.
CONDITIONS = _struct(
    *LOCATION,
    *_struct(time_utc=TimestampNTZType(), local_time=TimestampNTZType()),
    *TOPIC_RECORDS[:3],
    *READING[2:5],
    *WINDOW_SUMMARIES[6:],
)

WIND_SPANS = _struct(
    *LOCATION,
    date_utc=DateType(),
    started_utc=TimestampNTZType(),
    ended_utc=TimestampNTZType(),
    readings=LongType(),
    max_windspeed=DoubleType(),
)

LAST_SEEN = _struct(*LOCATION, last_heard=TimestampNTZType())

SILENCES = _struct(
    *LOCATION, last_heard=TimestampNTZType(), resumed_at=TimestampNTZType()
)

POLL_SITES = _struct(
    site_id=LongType(),
    site_name=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    poll_seconds=IntegerType(),
    time_zone=StringType(),
)

WEATHER_CODES = _struct(weathercode=LongType(), category=StringType())
