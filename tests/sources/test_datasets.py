import os

import pytest
from pyspark import SparkContext

from lakeloom.plans.inspection import get_plan_text
from lakeloom.sources.datasets import Dataset, empty_table
from tests.support import write_rows

PAYLOADS = Dataset("payloads", "id int, payload binary", spread_by="id")


@pytest.mark.parametrize(
    ("files", "file_bytes", "is_spread"),
    [(1, 2**22, True), (1, 100, False), (4, 2**22, False)],
)
def test_repartitions_only_large_tables_with_few_row_groups(
    spark, tmp_path, monkeypatch, files, file_bytes, is_spread
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    for file_index in range(files):
        row = file_index, os.urandom(file_bytes)
        write_rows(
            tmp_path / f"payloads.parquet/{file_index}.parquet", PAYLOADS.schema, [row]
        )
    df = PAYLOADS.read(spark, str(tmp_path))
    assert ("Exchange" in get_plan_text(df)) == is_spread
    assert df.count() == files


def test_join_with_empty_table_is_optimized_away(spark):
    unmatched_df = spark.range(3).join(
        empty_table(spark, "id bigint, name string"), "id", "left_anti"
    )
    assert "Join" not in get_plan_text(unmatched_df)
