"""Queries that serve and export results to clients."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import serving
from skyledger.schemas import RESULT_RECORD
from skyledger.scratch import scratch_path
from skyledger.sources.datasets import dataset_path, load
from skyledger.sources.tables import ParquetTable


def serve_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows by window end, round-tripped through the client JSON format."""
    table = ParquetTable(spark, dataset_path(data_dir, "stream_aggregates"))
    return serving.from_json_records(
        serving.to_json_records(serving.get_latest_rows(table))
    )


def serve_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest rows by window start, round-tripped through the client JSON format."""
    table = ParquetTable(spark, dataset_path(data_dir, "stream_aggregates"))
    return serving.from_json_records(
        serving.to_json_records(serving.get_history_rows(table))
    )


def serve_site_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each site's ten most recent windows."""
    log_df = load(spark, data_dir, "site_window_log")
    sites_df = load(spark, data_dir, "poll_sites")
    return serving.get_latest_site_windows_from_log(log_df, sites_df)


def export_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the aggregate table as JSON Lines and read it back."""
    path = scratch_path(spark, "export")
    serving.export_records(load(spark, data_dir, "stream_aggregates"), path)
    return spark.read.schema(RESULT_RECORD).json(path)
