"""Convert legacy ARC crawls to WARC, deduplicating payloads.

The first pass collects a few metadata fields per record and finds duplicate payloads. The second
pass writes the records. Payloads are shuffled only if the revisit lookup table is too large to
broadcast, in which case the shuffle key is the record id, never a shared digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm import warc
from lakeloom.llm.arc import DESCRIPTION_SCHEME, read_arc
from lakeloom.llm.archive_files import write_files
from lakeloom.operators.joins import lookup_join, materialize_lookup
from lakeloom.plans.lineage import materialize


def convert_arc(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    prefer: Column | None = None,
) -> DataFrame:
    """Convert ARC files (a unique ``path`` and its ``content``) to WARC in a new directory.

    A file description becomes a ``warcinfo`` record, an HTTP or DNS response a ``response``, and
    anything else a ``resource``. Record ids are derived from the file path, offset and header line.
    Among HTTP responses with identical payloads of at least ``min_revisit_bytes``, one retains the
    payload and the others become ``revisit`` records that refer to it. The retained record has the
    highest ``prefer`` value, an expression over the columns of :func:`read_arc`, or by default the
    earliest date. Nulls rank lowest, and ties are broken by the highest record id.

    Payloads are never truncated, and duplicate records are each converted. Null files, empty files
    and empty input produce no records. Other columns are ignored. Returns the ``path``, ``offset``,
    ``header`` and ``problem`` of the corrupt records that were skipped.
    """
    prefer = -F.unix_seconds("date") if prefer is None else prefer
    records = read_arc(files).withColumns(
        {
            "record_id": warc.record_id(F.concat_ws(" ", "path", "offset", "header")),
            "uri": F.replace("url", F.lit(" "), F.lit("%20")),
            "digest": F.sha1("payload"),
        }
    )
    is_valid = F.isnull("problem")
    is_candidate = F.isnotnull("http_headers") & (
        F.length("payload") >= min_revisit_bytes
    )
    metadata = materialize(
        records.where(is_candidate | ~is_valid).select(
            "digest",
            F.struct(prefer.alias("preference"), "record_id", "uri", "date").alias(
                "capture"
            ),
            F.when(~is_valid, F.struct("path", "offset", "header", "problem")).alias(
                "damage"
            ),
        )
    )
    revisits = materialize_lookup(_find_revisits(metadata.where(F.isnull("damage"))))
    converted = lookup_join(records.where(is_valid), revisits, ["record_id"], "left")
    write_files(_to_warc_records(converted), output_dir, ".warc.gz")
    return metadata.where(F.isnotnull("damage")).select("damage.*")


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each duplicate capture and the ``original`` it refers to."""
    groups = captures.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("n")
    )
    return (
        lookup_join(captures, groups.where(F.col("n") > 1), ["digest"])
        .where(F.col("capture.record_id") != F.col("original.record_id"))
        .select(
            "capture.record_id",
            F.col("original").dropFields("preference").alias("original"),
        )
        .distinct()
    )


def _to_warc_records(records: DataFrame) -> DataFrame:
    is_description = F.col("url").startswith(DESCRIPTION_SCHEME)
    is_http = F.isnotnull("http_headers")
    is_revisit = F.isnotnull("original")
    record_type = (
        F.when(is_description, "warcinfo")
        .when(is_revisit, "revisit")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        F.when(is_http, "application/http; msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    full_block = F.concat(F.coalesce("http_headers", F.lit(b"")), "payload")
    block = F.when(is_revisit, F.col("http_headers")).otherwise(full_block)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc.format_date(F.col("date")),
        "WARC-Target-URI": F.when(~is_description, F.col("uri")),
        "WARC-IP-Address": F.when(
            ~is_description, F.nullif("ip_address", F.lit("0.0.0.0"))
        ),
        "WARC-Profile": F.when(is_revisit, warc.IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": warc.format_date(F.col("original.date")),
        "WARC-Payload-Digest": F.when(
            ~is_description, warc.format_sha1_digest(F.col("digest"))
        ),
        "WARC-Block-Digest": warc.format_sha1_digest(F.col("block_digest")),
        # Preserve ARC fields that have no WARC equivalent, such as the version 2 checksum.
        "ARC-Header-Line": F.col("header"),
        "Content-Type": content_type,
    }
    blocks = records.withColumn("block", block).withColumn(
        "block_digest", F.sha1("block")
    )
    return blocks.select(warc.serialize_record(fields, F.col("block")).alias("record"))
