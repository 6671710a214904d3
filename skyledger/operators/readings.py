"""Validate and deduplicate readings from any source that uses the archive's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.ranges import is_plausible
from skyledger.functions.times import parse_minute
from skyledger.operators.plan_shaping import join_skewed, with_costly_column

_OBSERVATION_COLUMNS = (
    "temperature",
    "windspeed",
    "winddirection",
    "is_day",
    "weathercode",
    "lat",
    "lon",
)


def is_complete() -> Column:
    """Return whether the three fields required by every summary are non-null."""
    return expr(
        "time_text IS NOT NULL AND temperature IS NOT NULL AND windspeed IS NOT NULL"
    )


def with_time_utc(df: DataFrame) -> DataFrame:
    """Add ``time_utc``, which is null where ``time_text`` is not a valid time."""
    return with_costly_column(df, "time_utc", parse_minute(col("time_text")))


def filter_valid_readings(df: DataFrame) -> DataFrame:
    """Keep complete readings with a valid time, adding ``time_utc``. NaNs and outliers are kept."""
    return with_time_utc(df.where(is_complete())).where("time_utc IS NOT NULL")


def filter_valid_coords(df: DataFrame) -> DataFrame:
    """Keep rows with valid ``coords``, adding ``lat`` and ``lon`` columns."""
    # Adding zero normalises -0.0 to 0.0, so that equal locations hash and print identically.
    flattened = df.selectExpr("*", "coords.lat + 0D AS lat", "coords.lon + 0D AS lon")
    return flattened.where(has_valid_coordinates())


def with_site_id(
    df: DataFrame, sites: DataFrame, keep_unowned: bool = False
) -> DataFrame:
    """Replace ``lat`` and ``lon`` with the lowest ``site_id`` registered at those coordinates."""
    site_lookup = sites.groupBy("lat", "lon").agg(F.min("site_id").alias("site_id"))
    joined = join_skewed(
        df, site_lookup, ["lat", "lon"], "left" if keep_unowned else "inner"
    )
    return joined.select("site_id", *df.columns).drop("lat", "lon")


def deduplicate_by_id(archive: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id`` and ``columns``, dropping duplicates caused by retried loads."""
    return archive.select("reading_id", *columns).distinct()


def observations(archive: DataFrame) -> DataFrame:
    """Return the first plausible reading received for each ``site_id`` and ``time_utc``.

    Partial aggregation deduplicates repeated polls before the shuffle, and the result has at most
    one row per site per minute. Each column uses a separate numeric ``min_by``, which allows hash
    aggregation and lets Catalyst prune the columns that a report does not use.
    """
    valid = filter_valid_readings(
        archive.where(col("site_id").isNotNull() & is_plausible())
    )
    return (
        valid.select("*", "coords.lat", "coords.lon")
        .groupBy("site_id", "time_utc")
        .agg(
            *(
                expr(f"min_by({name}, reading_id) AS {name}")
                for name in _OBSERVATION_COLUMNS
            )
        )
    )
