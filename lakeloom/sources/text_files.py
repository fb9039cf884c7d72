"""Read landed text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.plans.lineage import materialize
from lakeloom.sources.landed_files import LandedFiles

LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, modified_at timestamp"
)


def read_lines(files: LandedFiles) -> DataFrame:
    """Read the files' lines as :data:`LINES_SCHEMA`. An empty file yields one row with null text.

    Large files are split into blocks that are read in parallel. A line's number is its position
    within its block plus the line count of the preceding blocks.
    """
    empty_file_rows = files.listing.where(F.col("length") == 0).selectExpr(
        "file_path", "1L AS line_no", "string(NULL) AS line_text", "modified_at"
    )
    if not files.has_content():
        return empty_file_rows
    # The IDs depend on how blocks are assigned to tasks, so materialize them to keep them stable.
    raw_lines = files.scan(files.folder.spark.read.format("text"))
    lines = materialize(raw_lines.withColumn("id", F.monotonically_increasing_id()))
    by_block = lines.groupBy("file", "block")
    block_stats = by_block.agg(F.count("*").alias("size"), F.max("id").alias("last"))
    offset = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "last"
    )
    block_offsets = materialize_lookup(
        files.restrict(block_stats.select("file", "block", offset.alias("shift")))
    )
    numbered_lines = lookup_join(lines, block_offsets, ["file", "block"]).selectExpr(
        "file_path", "id + shift AS line_no", "value AS line_text", "file.modified_at"
    )
    return numbered_lines.unionByName(empty_file_rows)
