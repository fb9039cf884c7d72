"""Read record streams and serialize rows for publishing to a stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakeloom.functions.encodings import to_string_valued_json, to_base64
from lakeloom.session import configure
from lakeloom.sources.datasets import Dataset, parse_schema
from lakeloom.sources.filesystem import Location, escape_glob

# A path to watch for new files, or any streaming DataFrame, such as one read from Kafka.
StreamSource = str | DataFrame

# Session config key that caps the micro-batch size when processing a backlog of files.
MAX_BATCH_BYTES_KEY = "spark.lakeloom.maxBytesPerBatch"


def open_stream(
    spark: SparkSession,
    source: StreamSource,
    dataset: Dataset,
    in_any_order: bool = False,
) -> DataFrame:
    """Open a stream with the dataset's schema. By default all pending Parquet files form one batch.

    Files may cover overlapping ranges of records, so :data:`MAX_BATCH_BYTES_KEY` applies only to
    order-independent jobs, which set ``in_any_order``. Jobs that rely on a watermark or sequence
    numbers must not set it.
    """
    if isinstance(source, DataFrame):
        configure(spark)
        return source.to(parse_schema(dataset.schema))
    reader = _file_reader(spark).schema(dataset.schema)
    if in_any_order and (max_batch_bytes := spark.conf.get(MAX_BATCH_BYTES_KEY, None)):
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return dataset.spread(reader.parquet(_to_glob_pattern(spark, source)), source)


def open_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream text lines as ``payload``, with the file's modification time as ``arrived_at``."""
    lines = (
        _file_reader(spark)
        .option("recursiveFileLookup", True)
        .text(_to_glob_pattern(spark, source))
    )
    arrival_time = F.col("_metadata.file_modification_time")
    return lines.select(
        arrival_time.alias("arrived_at"), F.col("value").alias("payload")
    )


def to_records(
    df: DataFrame, key_col: str, formats: Mapping[str, Column] | None = None
) -> DataFrame:
    """Serialize rows to a ``partition_key``, a JSON ``payload`` and its base64 form, ``data``.

    All JSON values are strings. ``formats`` provides expressions for columns that need more than a
    plain cast.
    """
    values = {name: F.col(name) for name in df.columns} | dict(formats or {})
    return df.select(
        F.col(key_col).cast("string").alias("partition_key"),
        to_string_valued_json(values).alias("payload"),
    ).withColumn("data", to_base64(F.col("payload")))


def _file_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark silently skips files whose modification time is more than a week old.
    return configure(spark).readStream.option("maxFileAge", "36500d")


def _to_glob_pattern(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories or globs."""
    is_file = Location(spark, source).is_file()
    return f"{escape_glob(source[:-1])}[{source[-1]}]" if is_file else source
