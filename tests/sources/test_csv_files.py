import os
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from lakeloom.errors import InvalidInput, MissingColumns
from lakeloom.sources.csv_files import load_csv, write_csv
from lakeloom.sources.imports import run_import_job
from lakeloom.sources.landed_csv import read_csv_by_name
from lakeloom.sources.landed_files import LandedFiles
from tests.events import recorded
from tests.support import at, collect_rows, settings, table, collect_values, write_text

TEXT_FRAGMENTS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "語",
]
EDGE_CASE_TEXTS = [None, "NULL", "None", "\\N", "x" * 50_000]
EDGE_CASE_TEXTS += sorted(
    {"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)}
)


def read_folder(spark, folder, schema=None, multiline=True, **options):
    return read_csv_by_name(
        LandedFiles.below(spark, folder, "*.csv"), schema, multiline, **options
    )


def by_name(spark, folder, schema=None, **options):
    result = read_folder(spark, folder, schema, **options)
    assert collect_rows(result.rejected) == []
    return result.rows


@pytest.mark.parametrize("read", [load_csv, by_name])
@pytest.mark.parametrize("without", ["?", "\n"], ids=["any text", "no line feeds"])
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, read, without):
    schema = "first string, second string"
    texts = [text for text in EDGE_CASE_TEXTS if without not in (text or "")]
    df = table(spark, schema, *((text, text) for text in texts))
    write_csv(df, str(tmp_path))
    assert collect_rows(read(spark, str(tmp_path), schema)) == collect_rows(df)


@pytest.mark.parametrize("quote_all", [False, True])
def test_typed_values_are_loaded_by_position(spark, tmp_path, quote_all):
    schema_suffix = "bigint, b double, c decimal(10,7), d boolean, e date, f timestamp"
    temporal_values = date(1200, 1, 2), at("2024-06-01 01:02:03.000004")
    full_row = -(2**63), 1e-12, Decimal("0.0000001"), False, *temporal_values
    write_csv(
        table(spark, f"a {schema_suffix}", full_row, ()), str(tmp_path), quote_all
    )
    loaded_df = load_csv(spark, str(tmp_path), f"renamed {schema_suffix}")
    assert loaded_df.columns[0] == "renamed"
    assert collect_rows(loaded_df) == [(None,) * 6, full_row]


def test_load_fails_on_type_mismatch(spark, tmp_path):
    write_text(tmp_path / "a.csv", "id", "1", "one")
    with pytest.raises(Exception, match="not a valid bigint: one"):
        load_csv(spark, str(tmp_path), "id bigint").collect()


def test_files_with_different_headers_are_aligned_by_name(spark, tmp_path):
    write_text(tmp_path / "a [1]+50%.csv", "id,name", "1,one")
    write_text(tmp_path / "deeper/b.csv", '"name",extra,id,id', '"two', 'lines",x,2,9')
    write_text(tmp_path / "windows.csv", "\ufeffid,name\r", "3,three\r")
    write_text(tmp_path / "windows too.csv", "name,id\r", '"fo', 'ur",4\r')
    write_text(tmp_path / "notes.txt", "id,name", "5,ignored")
    df = by_name(spark, str(tmp_path), "id int, name string")
    assert collect_rows(df) == [
        (1, "one"),
        (2, "two\nlines"),
        (3, "three"),
        (4, "fo\nur"),
    ]


def test_large_file_is_scanned_once_and_split_across_tasks(spark, tmp_path):
    lines = ["name,id", *(f'"a,{"b" * 4000}",{n}' for n in range(3000))]
    write_text(tmp_path / "retired.csv", *lines)
    os.utime(tmp_path / "retired.csv", (1000, 1000))
    processed_files = LandedFiles.below(spark, str(tmp_path)).listing
    write_text(tmp_path / "large.csv", *lines)
    write_text(tmp_path / "reordered.csv", "id,name", "3000,c")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3MB"}), recorded(
        spark
    ) as events:
        result = read_csv_by_name(
            LandedFiles.below(spark, str(tmp_path), done=processed_files), "id int"
        )
        assert collect_values(result.rows, "id") == list(range(3001))
    file_size = (tmp_path / "large.csv").stat().st_size
    assert file_size <= sum(events.bytes_read_per_task()) < 1.15 * file_size
    assert max(events.bytes_read_per_task()) < file_size / 3


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_records_are_rejected_with_file_and_reason(
    spark, tmp_path, multiline
):
    write_text(
        tmp_path / "a.csv",
        "id,name",
        "1,one",
        "1.0,float",
        "short",
        "",
        "2,long,er",
        ",id",
    )
    write_text(tmp_path / "b.csv", "", "name,id", "three,3", "name,id")
    result = read_folder(spark, str(tmp_path), "id int, name string", multiline)
    assert collect_rows(result.rows) == [(None, "id"), (1, "one"), (3, "three")]
    assert collect_rows(result.rejected) == [
        ("a.csv", "1.0,float", "id is no int"),
        ("a.csv", "2,long,er", "not 2 fields"),
        ("a.csv", "short", "not 2 fields"),
        ("b.csv", "name,id", "id is no int"),
    ]


def test_missing_columns_are_reported_per_file(spark, tmp_path):
    write_text(tmp_path / "good.csv", "id,name")
    write_text(tmp_path / "misspelt.csv", "ID,name", "1,one")
    write_text(tmp_path / "empty.csv")
    with pytest.raises(MissingColumns) as exc_info:
        by_name(spark, str(tmp_path), "id int, name string", refuse_empty=True)
    assert exc_info.value.by_file == {
        "empty.csv": ["id", "name"],
        "misspelt.csv": ["id"],
    }


def test_raises_when_no_csv_files_are_found(spark, tmp_path):
    with pytest.raises(InvalidInput, match="no CSV file"):
        by_name(spark, str(tmp_path / "absent"), "id int")


def test_schema_inference_keeps_all_columns_and_infers_types(spark, tmp_path):
    write_text(tmp_path / "a.csv", "id,net.price", "1,2")
    write_text(
        tmp_path / "b.csv", "net.price,id,seen at", "2.5,2,2024-06-01 10:00:00 UTC"
    )
    df = by_name(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("net.price", "double"),
        ("seen at", "timestamp"),
    ]
    assert collect_rows(df) == [(1, 2.0, None), (2, 2.5, at("2024-06-01 10:00:00"))]


def test_import_loads_all_files_or_only_the_latest(spark, tmp_path):
    for name, row_id, mtime in (("new", 1, 2000), ("old", 2, 1000)):
        write_text(tmp_path / f"in/{name}.csv", "id", str(row_id))
        os.utime(tmp_path / f"in/{name}.csv", (mtime, mtime))
    for latest, expected in ((False, [(1,), (2,)]), (True, [(1,)])):
        run_import_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", "imported", latest=latest
        )
        assert collect_rows(spark.sql("SELECT id FROM imported")) == expected
