"""Path operations for any file system Spark supports. Only this module uses Hadoop's file API."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# The marker file Spark creates after a successful write, and the writer option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# The directory where a streaming file sink logs its committed output files.
STREAM_METADATA_DIR = "_spark_metadata"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files the scan skips."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Location:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._to_path(child.path)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory contains Spark's ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._unchecked().open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def write_text(self, text: str) -> None:
        with closing(self._unchecked().create(self._path, True)) as stream:
            stream.write(text.encode())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath().rstrip("/")

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Iterate over the names of direct children that match a glob, in descending order.

        Names are fetched lazily from the JVM, so getting the latest is cheap in a large directory.
        """
        statuses = (
            self._fs.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return (status.getPath().getName() for status in reversed(statuses))

    def row_group_sizes(self) -> Iterator[int]:
        """Yield the uncompressed size in bytes of each row group in this Parquet file or directory.

        Only the footers are read, lazily and one file at a time.
        """
        parquet_reader = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        statuses = self._fs.listStatusIterator(self._path) if self.exists() else None
        while statuses and statuses.hasNext():
            status = statuses.next()
            if (
                status.isFile()
                and status.getLen()
                and status.getPath().getName()[0] not in "_."
            ):
                for row_group in parquet_reader.readFooter(
                    self._fs.getConf(), status
                ).getBlocks():
                    yield row_group.getTotalByteSize()

    def rename(self, name: str) -> None:
        """Rename to ``name``, relative to the parent directory. The target must not exist."""
        target = self._to_path(self._path.getParent(), name)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"{self.path} could not be renamed to {name}.")

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def _unchecked(self):
        """Return the file system, bypassing local checksum files that a crash could leave stale."""
        is_local = self._fs.getUri().getScheme() == "file"
        return self._fs.getLocal(self._fs.getConf()).getRaw() if is_local else self._fs
