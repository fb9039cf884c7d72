"""Spark session settings that limit off-heap memory usage when processing long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Each setting is applied only if it is not already set on the session.
TEXT_SPARK_CONF = {
    # The default allows 64 MB per batch, buffered in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
    # Text makes up nearly all of a row group, so there are no scattered ranges to read in parallel.
    # Each vectored I/O thread would retain a native buffer the size of an entire column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
    # After a few short rows, the writer could skip the page size check for thousands of long rows.
    "parquet.page.size.row.check.max": "100",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
