"""Spark session configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only to keys that are not already set on the session.
DEFAULT_SETTINGS = {
    # Split skewed join partitions aggressively, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Let adaptive query execution also resize the partitions of cached DataFrames.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is reused by only a few steps, too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM does not JIT-compile larger methods, making wide projections several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Legacy INT96 timestamps have no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode tasks are cheap and tables small, so use smaller partitions to keep all cores busy.
SINGLE_PROCESS_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4MB",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Every job and report calls this first.

    The time zone is always set to UTC, because stored timestamps are timezone-naive and represent
    UTC. All other settings are tuning defaults and never override values set by the user.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        defaults |= SINGLE_PROCESS_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "lakeloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when using ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording the call site of every column expression makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A streaming job reuses the same few hundred generated classes in every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Without this, a long-running job would accumulate checkpoint files from every batch.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
