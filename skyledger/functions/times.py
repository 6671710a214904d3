"""Time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values through the
session time zone, which shifts them around DST and other offset transitions. The functions here are
independent of the session time zone.
"""

import math
import zoneinfo
from datetime import datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    minute,
    split,
    timestamp_add,
    unix_micros,
    when,
    window,
)

LOCAL_ZONE = "Asia/Ho_Chi_Minh"
MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MINUTE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
# IANA names that Spark resolves even though they are missing from the JVM's available zone IDs.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def parse_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm`` strictly; return null for other formats or invalid dates."""
    return when(text.rlike(_MINUTE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def minute_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def time_literal(time: datetime) -> Column:
    """Convert a naive ``datetime`` to an NTZ literal; ``lit`` would apply the system time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def to_local(time_utc: Column, zone: Column | str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    converted = convert_timezone(lit("UTC"), lit(zone), time_utc)
    if isinstance(zone, str) and (final_offset := _final_offset(zone)):
        # Spark looks up both zones for every row, which is ten times slower than adding an offset.
        transition_epoch, offset_seconds = final_offset
        shifted = time_utc + expr(f"INTERVAL {offset_seconds} SECONDS")
        return when(
            time_utc >= from_epoch(lit(transition_epoch), "SECOND"), shifted
        ).otherwise(converted)
    return converted


def floor_time(time: Column, duration: str) -> Column:
    """Round a timestamp down to a multiple of ``duration``.

    This uses a time window, so it can appear only once per ``select`` and drops rows with a null
    timestamp.
    """
    return window(time, duration)["start"]


def since_epoch(time: Column) -> Column:
    """Return the interval since 1970-01-01 00:00. Casting it to a number gives seconds."""
    return time - expr(_EPOCH)


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the epoch."""
    return since_epoch(time).cast("long")


def epoch_minutes(time: Column) -> Column:
    """Return whole minutes since the epoch."""
    return floor(epoch_seconds(time) / 60)


def from_epoch(count: Column, unit: str) -> Column:
    """Return the timestamp ``count`` units (e.g. ``MINUTE``) after the epoch."""
    return timestamp_add(unit, count, expr(_EPOCH))


def day_angle(time: Column) -> Column:
    """Encode the time of day as an angle in radians from midnight, at minute precision."""
    return (hour(time) * 60 + minute(time)) * (math.tau / MINUTES_PER_DAY)


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` value to ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch(unix_micros(instant), "MICROSECOND")


def zone_or_default(zone: Column, default: str = LOCAL_ZONE) -> Column:
    """Return ``zone`` if it exactly matches a supported IANA name, otherwise ``default``."""
    supported_zones = split(lit(" ".join(_supported_zone_names())), " ")
    return when(array_contains(supported_zones, zone), zone).otherwise(default)


def _jvm_zone_id_class():
    return getattr(SparkSession.active()._jvm, "java.time.ZoneId")


@cache
def _final_offset(zone: str) -> tuple[int, int] | None:
    """Return the epoch time of a zone's final transition and its resulting offset, in seconds.

    Return None if the zone has no transitions or has recurring ones.
    """
    rules = _jvm_zone_id_class().of(zone, _jvm_zone_id_class().SHORT_IDS).getRules()
    transitions = rules.getTransitions()
    if transitions.isEmpty() or not rules.getTransitionRules().isEmpty():
        return None
    last_transition = transitions.get(transitions.size() - 1)
    return (
        last_transition.toEpochSecond(),
        last_transition.getOffsetAfter().getTotalSeconds(),
    )


@cache
def _supported_zone_names() -> list[str]:
    """Return the IANA zone names this JVM supports; any other name would fail the query."""
    jvm_zones = (
        _jvm_zone_id_class().getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    return sorted({*jvm_zones, *_UNLISTED_ZONES} & zoneinfo.available_timezones())
