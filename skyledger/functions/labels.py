"""Wind, daylight and weather labels for readings. Labels are never null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

LABELS = ("wind_level", "day_night", "weather_category")

# Wind speed thresholds in km/h for the medium and high levels.
WIND_LIMITS = (5.0, 15.0)

# WMO weather interpretation codes for each category.
CATEGORY_CODES: Mapping[str, Sequence[int]] = {
    "clear": (0,),
    "cloudy": (1, 2, 3),
    "fog": (45, 48),
    "drizzle": (51, 53, 55),
    "rain": (61, 63, 65),
}
UNKNOWN = "unknown"
WET_CODES = (*CATEGORY_CODES["drizzle"], *CATEGORY_CODES["rain"])


def label_values(
    codes: Mapping[str, Sequence[int]] = CATEGORY_CODES,
) -> dict[str, set[str]]:
    """Return the allowed values for each label in ``LABELS``."""
    return {
        "wind_level": {"low", "medium", "high"},
        "day_night": {"day", "night"},
        "weather_category": {*codes, UNKNOWN},
    }


def wind_level(windspeed: Column, limits: tuple[float, float] = WIND_LIMITS) -> Column:
    """Return ``low``, ``medium`` or ``high``. Lower bounds are inclusive; NaN is ``high``."""
    medium, high = limits
    return (
        when(windspeed < medium, "low")
        .when(windspeed < high, "medium")
        .otherwise("high")
    )


def day_night(is_day: Column) -> Column:
    """Return ``day`` if the flag is 1, otherwise ``night``."""
    return when(is_day == 1, "day").otherwise("night")


def weather_category(
    code: Column, codes: Mapping[str, Sequence[int]] = CATEGORY_CODES
) -> Column:
    """Return the first category containing ``code``, or ``unknown``."""
    matches = (when(code.isin(*values), category) for category, values in codes.items())
    return coalesce(*matches, lit(UNKNOWN))


def is_wet(code: Column) -> Column:
    """Return whether the code indicates drizzle or rain. A null code is treated as dry."""
    return code.isin(*WET_CODES).eqNullSafe(True)
