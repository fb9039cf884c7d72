"""Label values using substring rules or numeric buckets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Later conditions are not evaluated."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings`` (case-sensitive)."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def classify(text: Column, rules: Mapping[str, Sequence[str]], default: str) -> Column:
    """Return the first label in ``rules`` with a substring found in ``text``, else ``default``."""
    conditions = {
        label: contains_any(text, substrings) for label, substrings in rules.items()
    }
    return F.coalesce(first_matching_label(conditions), F.lit(default))


def bucketize(value: Column, buckets: Mapping[str, tuple[float, float]]) -> Column:
    """Return the label of the ``(lower, upper]`` bucket containing ``value``, or null if none."""
    return first_matching_label(
        {
            label: (value > lower) & (value <= upper)
            for label, (lower, upper) in buckets.items()
        }
    )
