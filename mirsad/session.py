"""Spark session settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single ingestion batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming queries never evict keys, so their state must be kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "mirsad", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; the master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return allow_repeated_json_keys(builder.getOrCreate())


def local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    return build_session(
        settings={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing local directories on the driver is faster than launching a parallel listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
        }
    )


def allow_repeated_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document.

    This is the only setting that affects query results, so the table readers apply it to every session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark
