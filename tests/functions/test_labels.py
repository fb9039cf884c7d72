from lakeloom.functions.labels import bucketize, classify
from tests.support import apply_column_function


def test_classify_uses_first_matching_rule_and_is_case_sensitive(spark):
    rules = {"fruit": ("Apple", "Pear"), "tree": ("Oak", "Pear")}
    expected = {
        "Oak and Pear": "fruit",
        "an Oak": "tree",
        "apple": "other",
        None: "other",
    }
    assert (
        apply_column_function(
            spark, lambda text: classify(text, rules, "other"), expected
        )
        == expected
    )


def test_bucketize_excludes_lower_bound_and_includes_upper_bound(spark):
    buckets = {"low": (0, 10), "high": (10, 20)}
    expected = {
        0: None,
        1: "low",
        10: "low",
        11: "high",
        20: "high",
        21: None,
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda value: bucketize(value, buckets), expected, "int"
        )
        == expected
    )
