import base64
import csv
import io
import json
from itertools import product

from lakeloom.functions.encodings import (
    to_string_valued_json,
    to_quoted_csv_line,
    split_csv,
    to_base64,
)
from tests.support import apply_column_function


def to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_split_csv_round_trips_special_characters_across_quoting_modes(spark):
    edge_cases = ["", "a", " a ", ",", '"', '""', 'a"b', '",', "\\", "é,ü"]
    expected = {
        to_csv_line(fields, quoting): list(fields)
        for fields in product(edge_cases, repeat=3)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    assert apply_column_function(spark, split_csv, expected) == expected


def test_split_csv_handles_unclosed_quotes_and_very_long_fields(spark):
    expected = {
        'a,"b,c': ["a", "b,c"],
        '"' + 'x"",' * 100_000 + '",y': ['x",' * 100_000, "y"],
        "": [""],
        None: None,
    }
    assert apply_column_function(spark, split_csv, expected) == expected


def test_quoted_csv_line_escapes_only_double_quotes(spark):
    expected = {' a"\\\n': '" a""\\\n"," a""\\\n"\n', None: '"",""\n'}
    assert (
        apply_column_function(
            spark, lambda text: to_quoted_csv_line([text, text]), expected
        )
        == expected
    )


def test_base64_is_padded_and_has_no_line_breaks(spark):
    expected = {
        text: base64.b64encode(text.encode()).decode() for text in ("", "a", "ä" * 500)
    }
    assert apply_column_function(spark, to_base64, expected) == expected


def test_string_valued_json_serializes_null_as_empty_string(spark):
    serialized = apply_column_function(
        spark, lambda text: to_string_valued_json({"k": text}), ['"\\\né', None]
    )
    assert json.loads(serialized['"\\\né']) == {"k": '"\\\né'}
    assert serialized[None] == '{"k":""}'
