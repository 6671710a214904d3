"""Convert between topic records and typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StructType

from skyledger.functions.json_text import read_object
from skyledger.operators.plan_shaping import with_costly_column
from skyledger.operators.readings import (
    filter_valid_readings,
    is_complete,
    filter_valid_coords,
    with_time_utc,
)
from skyledger.schemas import EVENT, READING

ADDRESS_COLUMNS = ("record_partition", "record_offset")
# A total order on records, independent of how the consuming job is partitioned.
ARRIVAL_ORDER = ("record_ts", *ADDRESS_COLUMNS)

REQUIRED_FIELDS = ("time", "temperature", "windspeed")
LABEL_FIELDS = ("is_day", "weathercode")

# Event fields that map to a different column name.
_COLUMN_NAMES = {
    "time": "time_text",
    "interval": "interval_seconds",
    "timestamp": "fetched_epoch",
    "location": "coords",
}


def column_name(member: str) -> str:
    """Return the column name for an event field, as used here and in the archive."""
    return _COLUMN_NAMES.get(member, member)


def decode_events(
    records: DataFrame,
    members: Sequence[str] = tuple(READING.names),
    drop_malformed: bool = False,
) -> DataFrame:
    """Parse each payload, adding ``malformed`` and a typed column for each field in ``members``.

    Malformed payloads yield all-null fields and are kept unless ``drop_malformed`` is set. Objects
    that are only missing fields are never dropped. Fields that are not requested are skipped
    without being converted.
    """
    schema = StructType([field for field in EVENT if field.name in members])
    decoded = with_costly_column(records, "event", read_object("record_value", schema))
    if drop_malformed:
        decoded = decoded.where("event IS NOT NULL")
    fields = (f"event.`{member}` AS {column_name(member)}" for member in members)
    return decoded.selectExpr("* EXCEPT (event)", "event IS NULL AS malformed", *fields)


def encode_events(readings: DataFrame) -> DataFrame:
    """Serialise each reading to a UTF-8 JSON ``value`` with all event fields, including nulls."""
    event = struct(*(col(column_name(member)).alias(member) for member in EVENT.names))
    event_json = to_json(event, {"ignoreNullFields": "false"})
    return readings.select(event_json.cast("binary").alias("value"))


def validate_events(records: DataFrame, *extra_members: str) -> DataFrame:
    """Decode each record and add ``time_utc`` and ``reject_reason`` (null for accepted records)."""
    reject_reason = (
        when(col("malformed"), "malformed")
        .when(~is_complete(), "missing_field")
        .when(col("time_utc").isNull(), "bad_time")
    )
    events = decode_events(records, (*REQUIRED_FIELDS, *extra_members))
    return with_time_utc(events).withColumn("reject_reason", reject_reason)


def accepted_events(records: DataFrame, *extra_members: str) -> DataFrame:
    """Return the decoded records that have a temperature, a wind speed and a valid time."""
    return filter_valid_readings(
        decode_events(records, (*REQUIRED_FIELDS, *extra_members))
    )


def located_events(records: DataFrame, *extra_members: str) -> DataFrame:
    """Return the accepted records with valid coordinates, adding ``lat`` and ``lon``."""
    return filter_valid_coords(accepted_events(records, "location", *extra_members))


def extract_raw_payloads(records: DataFrame) -> DataFrame:
    """Return each record's partition, offset, size and raw payload (null if not valid UTF-8)."""
    return records.selectExpr(
        *ADDRESS_COLUMNS,
        "try_validate_utf8(CAST(record_value AS STRING)) AS payload",
        "CAST(octet_length(record_value) AS BIGINT) AS payload_bytes",
    )
