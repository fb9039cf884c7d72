from lakeloom.operators.validation import (
    FieldType,
    cast_or_reject,
    check_rules,
    check_unique,
    integer_text,
    max_bytes,
    not_null,
)
from tests.support import collect_rows, table


def test_rejected_row_reports_first_invalid_column_and_keeps_successful_casts(spark):
    raw_df = table(
        spark, "id string, price string", ("1", "2.5"), ("x", "3"), ("2", "n/a"), ()
    )
    validated_df = cast_or_reject(
        raw_df, {"id": FieldType.INTEGER, "price": FieldType.NUMBER}
    )
    assert collect_rows(validated_df) == [
        (None, None, "id"),
        (None, 3.0, "id"),
        (1, 2.5, None),
        (2, None, "price"),
    ]


def test_every_rule_is_reported_and_lengths_are_in_bytes(spark):
    df = table(spark, "text string", ("12",), ("éé",), ("",), (None,))
    rules = [
        not_null("text"),
        max_bytes("text", 3),
        max_bytes("text", 4),
        integer_text("text"),
    ]
    assert collect_rows(check_rules(df, rules)) == [
        ("text", "integer", 4, 1),
        ("text", "max_bytes", 4, 0),
        ("text", "max_bytes", 4, 1),
        ("text", "not_null", 4, 1),
    ]


def test_check_unique_counts_duplicates_and_ignores_keys_with_nulls(spark):
    df = table(spark, "a int, b int", *[(1, 1)] * 3, (1, 2), *[(1, None)] * 2)
    assert collect_rows(check_unique(df, ["a", "b"])) == [("a,b", "unique", 6, 2)]


def test_checks_report_zero_counts_for_empty_input(spark):
    df = table(spark, "a int")
    report_df = check_rules(df, [not_null("a")]).union(check_unique(df, ["a"]))
    assert collect_rows(report_df) == [("a", "not_null", 0, 0), ("a", "unique", 0, 0)]
