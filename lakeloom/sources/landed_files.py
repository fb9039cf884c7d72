"""List the files in a landing directory as a DataFrame and scan them incrementally."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.plans.metrics import observe_metrics
from lakeloom.sources.datasets import empty_table
from lakeloom.sources.filesystem import Location, escape_glob, list_input_files

# The columns that identify a file version. A modified file with the same name counts as new.
FILE_METADATA_SCHEMA = "file_path string, length bigint, modified_at timestamp"

_LISTING_SCHEMA = "uri string, length bigint, modified_at timestamp"


@dataclass(frozen=True)
class LandedFiles:
    """A point-in-time file listing, held in a DataFrame rather than collected into Python.

    ``listing`` has each file's ``uri`` and the :data:`FILE_METADATA_SCHEMA` columns, with paths
    relative to ``folder``. Spark reports no modification time for an empty file.
    """

    folder: Location
    pattern: str
    listing: DataFrame
    count: int
    oldest_micros: int | None

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str = "*",
        done: DataFrame | None = None,
    ) -> LandedFiles:
        """List files recursively without opening them, excluding the processed ones in ``done``."""
        root = Location(spark, folder)
        listing_df = empty_table(spark, _LISTING_SCHEMA)
        if root.exists():
            scan_df = _load(spark.read.format("binaryFile"), root, pattern)
            listing_df = (
                scan_df.select(_source_file_metadata().alias("file"))
                .select("file.*")
                .unionByName(list_input_files(scan_df), allowMissingColumns=True)
            )
        files_df = listing_df.groupBy(
            _relative_path(root, F.col("uri")).alias("file_path")
        ).agg(
            F.zeroifnull(F.max("length")).alias("length"),
            F.max("modified_at").alias("modified_at"),
            F.max_by("uri", "length").alias("uri"),
        )
        if done is not None:
            join_conditions = [
                files_df[name].eqNullSafe(done[name]) for name in done.columns
            ]
            files_df = files_df.join(done, join_conditions, "left_anti")
        return cls._of(root, pattern, files_df)

    def has_content(self) -> bool:
        """Return whether any file is non-empty."""
        return self.oldest_micros is not None

    def latest(self) -> LandedFiles:
        """Return the most recently modified non-empty file, breaking ties by descending path."""
        latest_df = self.listing.orderBy(
            F.desc("modified_at"), F.desc("file_path")
        ).limit(1)
        return self._of(self.folder, self.pattern, latest_df)

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Load the files with ``reader``, adding ``file`` and ``block`` metadata columns.

        Files older than the oldest listed file are pruned. Other unlisted files may still be read;
        use :meth:`restrict` to drop their rows.
        """
        min_modified_at = F.timestamp_micros(F.lit(self.oldest_micros))
        is_recent = F.col("_metadata.file_modification_time") >= min_modified_at
        df = _load(reader, self.folder, self.pattern).where(is_recent)
        block_start = F.col("_metadata.file_block_start").alias("block")
        return df.select("*", _source_file_metadata().alias("file"), block_start)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``file`` is in the listing and unmodified, and add ``file_path``."""
        file_key = F.struct("uri", "length", "modified_at").alias("file")
        return lookup_join(df, self.listing.select(file_key, "file_path"), ["file"])

    @classmethod
    def _of(cls, folder: Location, pattern: str, files_df: DataFrame) -> LandedFiles:
        oldest_micros = F.min(F.unix_micros("modified_at"))
        files_df, metrics = observe_metrics(
            files_df, count=F.count("*"), oldest=oldest_micros
        )
        return cls(
            folder,
            pattern,
            materialize_lookup(files_df),
            metrics.get["count"],
            metrics.get["oldest"],
        )


def _load(reader: DataFrameReader, folder: Location, pattern: str) -> DataFrame:
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(escape_glob(folder.path))


def _source_file_metadata() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def _relative_path(folder: Location, uri: Column) -> Column:
    encoded_path = F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(absolute_path, F.lit(len(folder.absolute_path()) + 2))
