"""Serve client queries from the stored summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    from_json,
    inline,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions.ranges import is_finite
from skyledger.operators.revisions import SITE_WINDOW_KEYS, newest_rows
from skyledger.schemas import RESULT_RECORD, WINDOW_SUMMARIES
from skyledger.sources.tables import ServingTable, top_rows

LATEST_ROWS = 10
HISTORY_ROWS = 50

# Clients receive the window bounds and means. Maxima and labels are stored but not served.
SERVING_SCHEMA = StructType([WINDOW_SUMMARIES[name] for name in RESULT_RECORD.names])

_MEAN_COLUMNS = ("avg_temperature", "avg_windspeed")


def get_latest_rows(table: ServingTable, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the top rows by ``window_end`` descending. Each revision counts towards ``limit``."""
    return table.top(SERVING_SCHEMA, "window_end", limit)


def get_history_rows(table: ServingTable, limit: int = HISTORY_ROWS) -> DataFrame:
    """Return the top rows by ``window_start`` descending. Each revision counts towards ``limit``."""
    return table.top(SERVING_SCHEMA, "window_start", limit)


def get_latest_windows(windows: DataFrame, limit: int = HISTORY_ROWS) -> DataFrame:
    """Return the latest windows by start time from a current view with one row per window."""
    return top_rows(windows.select(*SERVING_SCHEMA.names), "window_start", limit)


def get_latest_site_windows_from_log(
    log: DataFrame, sites: DataFrame, limit: int = LATEST_ROWS
) -> DataFrame:
    """Apply :func:`get_latest_site_windows` to each window's latest revision in a per-site log."""
    revisions = log.select("site_id", "batch_id", *SERVING_SCHEMA.names)
    return get_latest_site_windows(
        newest_rows(revisions, SITE_WINDOW_KEYS, ["batch_id"]), sites, limit
    )


def get_latest_site_windows(
    windows: DataFrame, sites: DataFrame, limit: int = LATEST_ROWS
) -> DataFrame:
    """Return each site's latest windows from a current view, ranked by ``recency``.

    Spark keeps at most ``limit`` rows per site in each partition before shuffling for the ranking.
    """
    recency_spec = Window.partitionBy("site_id").orderBy(desc("window_start"))
    return (
        windows.withColumn("recency", row_number().over(recency_spec))
        .where(col("recency") <= limit)
        .join(sites.select("site_id", "site_name"), "site_id", "left")
        .select("site_id", "site_name", "recency", *SERVING_SCHEMA.names)
    )


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise each row losslessly to a JSON ``record``, keeping order. NaN becomes ``"NaN"``."""
    bounds = (
        expr(f"replace(CAST({name} AS STRING), ' ', 'T') AS {name}")
        for name in ("window_start", "window_end")
    )
    record = to_json(struct(*bounds, *_MEAN_COLUMNS), {"ignoreNullFields": "false"})
    return df.select(record.alias("record"))


def from_json_records(records: DataFrame) -> DataFrame:
    """Deserialise records produced by :func:`to_json_records`."""
    parsed_df = records.select(inline(array(from_json("record", RESULT_RECORD))))
    return parsed_df.select(
        *(col(field.name).cast(field.dataType) for field in SERVING_SCHEMA)
    )


def export_records(summaries: DataFrame, path: str) -> None:
    """Write all rows to a new directory as strict JSON Lines, truncating window bounds to seconds.

    Strict JSON does not support NaN or infinity, so those values are written as null.
    """
    finite_means = {
        name: when(is_finite(col(name)), col(name)) for name in _MEAN_COLUMNS
    }
    writer = summaries.select(*SERVING_SCHEMA.names).withColumns(finite_means).write
    writer.options(
        ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss"
    ).json(path)
