"""Recommended Spark configuration. These settings affect performance and memory use, not results."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let AQE split join partitions that are skewed by a hot subject or competition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings are small but expensive to process, so even a small batch is worth parallelizing across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.openCostInBytes": "512k",
    # Late data is always accepted, so streaming state is never evicted and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # No session adds its own classes, and per-session class loaders slow down compiling and loading generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A job has more stages than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "scaletrend") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller sets the master and resource sizing."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
