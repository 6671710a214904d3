"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than kept on executors, so jobs tolerate executor
loss. A session without a checkpoint directory falls back to its warehouse, which is also shared.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.sources.filesystem import OwnedFolders, SharedPath

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_folders = OwnedFolders()
_local_default: str | None = None


def set_local_default(path: str) -> None:
    """Set the scratch directory for local-mode sessions that have no checkpoint directory."""
    global _local_default
    _local_default = path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or (sc.master.partition("[")[0] == "local" and _local_default)
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return _folders.new(
        SharedPath(spark, _shared_root(spark)), f"skyledger-{label}-"
    ).uri


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_split(
    rows: DataFrame, cond: Column, label: str
) -> tuple[DataFrame, DataFrame]:
    """Materialise ``rows`` in one pass and return the rows matching ``cond`` and the rest."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    flagged_df = rows.withColumn("split_side", cond.eqNullSafe(True).cast("int"))
    # A task skips the pre-write sort while its number of open files stays below this limit.
    original_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        flagged_df.write.partitionBy("split_side").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_limit)
    stored_df = spark.read.schema(flagged_df.schema).parquet(path)
    matched, rest = (
        stored_df.where(f"split_side = {flag}").drop("split_side") for flag in (1, 0)
    )
    return matched, rest


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_scratch() -> None:
    """Delete this process's scratch directories, invalidating DataFrames that read from them."""
    _folders.release()
