"""Input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

SCHEMAS = {
    "api_responses": schemas.API_RESPONSES,
    "poll_sites": schemas.POLL_SITES,
    "reading_archive": schemas.READING_ARCHIVE,
    "site_window_log": schemas.SITE_WINDOW_LOG,
    "stream_aggregates": schemas.WINDOW_SUMMARIES,
    "topic_records": schemas.TOPIC_RECORDS,
    "weather_codes": schemas.WEATHER_CODES,
}

# Loads the current sites. A DataFrame caches its initial file listing, so a stream calls this
# on every micro-batch to pick up new and updated sites.
SiteSource = Callable[[], DataFrame]


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
