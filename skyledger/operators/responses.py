"""Convert the provider's logged responses to readings and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, when

from skyledger.functions.json_text import member_object, read_object
from skyledger.functions.times import since_epoch
from skyledger.operators.plan_shaping import with_costly_column
from skyledger.schemas import RESPONSE_BODY


def _transport_failure() -> Column:
    return when(expr("fetch_error IS NOT NULL OR http_status IS NULL"), "network").when(
        expr("http_status BETWEEN 400 AND 599"), "http"
    )


def _extract_reading_json() -> Column:
    """Extract the reading as JSON: an empty object if missing, or null if the body is invalid."""
    return member_object("response_body", "current_weather")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each fetch's outcome and, if it succeeded, its time, temperature and wind speed.

    ``failure`` is ``network``, ``http``, ``body`` or null, and ``succeeded`` is never null.
    """
    reading = read_object("response_body", RESPONSE_BODY)["current_weather"]
    transport_ok = _transport_failure().isNull()
    # Only the few bodies that yielded no reading need the second, slower parse.
    invalid_body = col("reading").isNull() & _extract_reading_json().isNull()
    return (
        responses.transform(with_costly_column, "reading", when(transport_ok, reading))
        .transform(
            with_costly_column,
            "failure",
            _transport_failure().when(invalid_body, "body"),
        )
        .selectExpr(
            "* EXCEPT (reading)",
            "failure IS NULL AS succeeded",
            "reading.time AS time_text",
            "reading.temperature",
            "reading.windspeed",
        )
    )


def responses_to_events(responses: DataFrame) -> DataFrame:
    """Serialise each successful fetch's reading, fetch time and location to a UTF-8 JSON ``value``.

    The reading is passed through without validation, including null, mistyped and unknown fields.
    The fetch metadata is appended last, so it overrides fields with the same name.
    """
    fetch_metadata = struct(
        since_epoch(col("fetched_at")).cast("decimal(20,6)").alias("timestamp"),
        struct("lat", "lon").alias("location"),
    )
    return (
        responses.where(_transport_failure().isNull())
        .transform(with_costly_column, "reading", _extract_reading_json())
        .where("reading IS NOT NULL")
        .withColumn("stamp", to_json(fetch_metadata, {"ignoreNullFields": "false"}))
        .selectExpr("""CAST(if(reading = '{}', stamp,
                       concat(left(reading, length(reading) - 1), ',', substr(stamp, 2)))
                    AS BINARY) AS value""")
    )
