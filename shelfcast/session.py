"""Spark sessions for the command line and for local use."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB to keep streaming state for the full product catalog on disk instead of on the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SINGLE_MACHINE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark's defaults would leave most cores idle on inputs of a few megabytes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On local disk, listing years of daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def create_cluster_session(app_name: str = "shelfcast") -> SparkSession:
    """Get or create a session that takes its master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=COMMON_SETTINGS | CLUSTER_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session; ``settings`` override the library defaults."""
    spark_conf = {
        **COMMON_SETTINGS,
        **SINGLE_MACHINE_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shelfcast")
        .config(map=spark_conf)
        .getOrCreate()
    )
