"""Physical range checks used to flag readings. The summary job does not enforce them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Inclusive (min, max) bounds for each reading field.
VALID_RANGES = {
    "temperature": (-80, 60),
    "windspeed": (0, 200),
    "winddirection": (0, 360),
    "is_day": (0, 1),
    "weathercode": (0, 2**31 - 1),
}


def in_range(field: str, column: str | None = None) -> Column:
    """Check ``column``, which defaults to ``field``, against the field's valid range.

    NaN is always out of range, and null input returns null.
    """
    return col(column or field).between(*VALID_RANGES[field])


def is_plausible() -> Column:
    """Return whether a row's ``temperature`` and ``windspeed`` are both in range."""
    return in_range("temperature") & in_range("windspeed")


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def exceeds_limit(difference: Column, limit: float) -> Column:
    """Return whether ``difference`` exceeds ``limit`` by more than floating-point error."""
    # Rounding uses BigDecimal, so apply the cheaper comparison first to skip it where possible.
    return (difference > limit - 1e-6) & (F.round(difference, 6) > limit)
