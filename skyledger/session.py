"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # State that is never evicted would outgrow the heap, so store it on executor disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming queries clone the session; sharing its class loader lets them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
