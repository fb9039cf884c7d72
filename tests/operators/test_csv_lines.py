import pytest
from pyspark.sql import functions as F

from lakeloom.operators.csv_lines import CsvLines, infer_schemas
from lakeloom.operators.validation import FieldType
from lakeloom.plans.inspection import get_plan_text
from tests.support import LARGE_TABLE_CONF, make_lines_df, collect_rows, settings


@pytest.mark.parametrize(
    "tuning", [{}, LARGE_TABLE_CONF], ids=["few files", "very many files"]
)
def test_parses_each_file_with_its_own_header(spark, tuning):
    files = {
        "plain": ["a,b", "1,2", "", "3", "4,,surplus"],
        "reordered": ['"b",x,a,a', '" 5,",y,6,7'],
        "misspelt": ["A, b", "8,9"],
        "headless": ["", "10,11"],
        "empty": [None],
    }
    with settings(spark, tuning):
        records_df = CsvLines.of(make_lines_df(spark, files)).records(["a", "b"])
        assert ("Exchange hashpartitioning" in get_plan_text(records_df)) == bool(
            tuning
        )
        assert collect_rows(records_df, "file_path", "line_no", "a", "b") == [
            ("headless", 2, None, None),
            ("misspelt", 2, None, None),
            ("plain", 2, "1", "2"),
            ("plain", 4, "3", None),
            ("plain", 5, "4", None),
            ("reordered", 2, "6", " 5,"),
        ]


def test_rejects_file_with_invalid_field_or_missing_column(spark):
    files = {
        "good": ["price,name,id,extra", "1.5,x,1,?", ",,-2,", ""],
        "header only": ["id,name,price"],
        "blank integer": ["id,name,price", "1,x,1", ",x,1"],
        "two bad": ["price,name,id", "1e3,x,2.0"],
        "lacking": ["price", "free"],
        "empty": [None],
    }
    field_types = {
        "price": FieldType.NUMBER,
        "name": FieldType.TEXT,
        "id": FieldType.INTEGER,
    }
    csv_lines = CsvLines.of(make_lines_df(spark, files))
    validation_df = csv_lines.check(field_types, F.lit(list(field_types)))
    assert collect_rows(validation_df.drop("modified_at")) == [
        ("blank integer", True, 2, ["id", "name", "price"], [], ["id"], False),
        ("empty", False, 0, None, ["id", "name", "price"], [], False),
        ("good", True, 2, ["price", "name", "id", "extra"], [], [], True),
        ("header only", True, 0, ["id", "name", "price"], [], [], True),
        ("lacking", True, 1, ["price"], ["id", "name"], ["price"], False),
        ("two bad", True, 1, ["price", "name", "id"], [], ["id", "price"], False),
    ]
    valid_df = csv_lines.records(["id"], among=validation_df.where("admitted"))
    assert collect_rows(valid_df, "file_path", "id") == [("good", "-2"), ("good", "1")]


def test_infers_types_per_file_from_all_non_empty_fields(spark):
    files = {
        "one": [
            "n,x,flag,at,mix,void",
            "1,1,TRUE,2024-06-01T10:00:00Z,1,",
            ",0.5,false,,true",
        ],
        "two": ["n,at", f"{2**63},2024-06-31 10:00:00"],
        "three": ["n"],
        "empty": [None],
    }
    assert collect_rows(infer_schemas(make_lines_df(spark, files))) == [
        ("one", 1, "n", "bigint", 1),
        ("one", 2, "x", "double", 0),
        ("one", 3, "flag", "boolean", 0),
        ("one", 4, "at", "timestamp", 1),
        ("one", 5, "mix", "string", 0),
        ("one", 6, "void", "string", 2),
        ("three", 1, "n", "string", 0),
        ("two", 1, "n", "double", 0),
        ("two", 2, "at", "string", 0),
    ]
