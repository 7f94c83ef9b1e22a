"""Tests for column expressions against hand-computed cases and Python's own behaviour.

The document numbers and malformed records are synthetic.
"""

import csv
import io
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from furrow.functions import cells
from furrow.functions.casts import strict_cast, stringify
from furrow.functions.csv_text import parse_csv_record
from furrow.functions.patterns import to_java_pattern, to_java_replacement
from furrow.functions.serials import SPREADSHEET_EPOCH, serial_to_timestamp
from furrow.session import create_local_df
from tests.support import brute_force as model
from tests.support.tables import collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"cell {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def assert_cases(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_trim_whitespace_matches_python_strip(spark):
    padded = [f"{chr(code)} a b{chr(code)}" for code in range(1, 0x3100)]
    assert evaluate_expression(spark, cells.trim_whitespace("cell"), padded) == [
        text.strip() for text in padded
    ]


@few_examples
@given(
    st.lists(
        st.none() | st.text("0019.eE+-, \n\N{NO-BREAK SPACE}", max_size=11),
        min_size=100,
    )
)
def test_number_and_document_parsing_match_reference(spark, texts):
    assert evaluate_expression(spark, cells.number("cell"), texts) == list(
        map(model.number, texts)
    )
    documents = evaluate_expression(spark, cells.clean_document("cell"), texts)
    assert documents == list(map(model.clean_document, texts))


def test_number_parses_only_valid_formats(spark):
    invalid_numbers = [
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        ".5",
        "5.",
        "1d",
        "0x10",
        "1\n2",
        "",
        None,
    ]
    cases = {
        " +1.5e2\n": 150.0,
        "-007": -7.0,
        "1e308": 1e308,
        **dict.fromkeys(invalid_numbers),
    }
    assert_cases(spark, cells.number("cell"), cases)


def test_clean_documents(spark):
    cases = {
        "1.234.567": "1234567",
        " 123456.0": "123456",
        "12345.0": None,
        "123456.00": "12345600",
    }
    assert_cases(
        spark, cells.clean_document("cell"), cases | {"1.23E9": None, "1" * 11: None}
    )


def test_normalize_key_preserves_precision(spark):
    unchanged = [
        "007",
        "+7",
        "1.5",
        "1.234.567",
        "NA",
        "1e18",
        "1e-1",
        "1e99999999999",
        "",
        None,
    ]
    cases = {
        " 123.0": "123",
        "3.001234567E9": "3001234567",
        "-1200e-2": "-12",
        "+0012.50e1": "125",
        "-0.0": "0",
        "0e99999999999": "0",
        "9.99999999999999999e17": "999999999999999999",
        "1.0000000000000000000000000000000000000000001": "1.0000000000000000000000000000000000000000001",
    }
    assert_cases(
        spark, cells.normalize_key("cell"), cases | {text: text for text in unchanged}
    )


def test_literal_escapes_quotes_and_variable_references(spark):
    texts = ["plain", "it's", "a\\b", "${spark.master}", "line\nbreak", "Peña 🌽", ""]
    assert list(spark.range(1).selectExpr(*map(cells.literal, texts)).first()) == texts


def test_serial_to_timestamp(spark):
    cases = {
        43466.75: datetime(2019, 1, 3, 18),
        0.5: datetime(1900, 1, 1, 12),
        -0.25: datetime(1899, 12, 31, 18),
        0.9999999999999: datetime(1900, 1, 2),
        0.999999999: datetime(1900, 1, 1, 23, 59, 59),
        -328718.0: datetime(1000, 1, 1),
        2958463.5: datetime(9999, 12, 31, 12),
        **dict.fromkeys([-328718.5, 2958464.0, 1e300, None]),
    }
    assert_cases(spark, serial_to_timestamp(F.col("cell")), cases, "double")
    spreadsheet_timestamp = serial_to_timestamp(F.col("cell"), SPREADSHEET_EPOCH)
    assert_cases(
        spark, spreadsheet_timestamp, {43466.75: datetime(2019, 1, 1, 18)}, "double"
    )


def test_serial_to_timestamp_matches_python_for_every_second_of_day(spark):
    serials = [
        round(day + second / 86_400, digits)
        for day in (45_000, -45_000)
        for second in range(86_400)
        for digits in range(6, 13)
    ]
    expected = [
        (datetime(1900, 1, 1) + timedelta(days)).replace(microsecond=0)
        for days in serials
    ]
    assert (
        evaluate_expression(
            spark, serial_to_timestamp(F.col("cell")), serials, "double"
        )
        == expected
    )


@pytest.mark.parametrize(
    "target, fits, misfits",
    [
        (IntegerType(), {"+12": 12, "-007": -7}, ["1.0", " 1", "2147483648", "1\n"]),
        (LongType(), {"2147483648": 2**31}, ["9223372036854775808", "1e3"]),
        (DoubleType(), {" 1e3": 1000.0}, ["NaN", "1,5"]),
        (BooleanType(), {"0": False, "1": True}, ["yes", "true", " 1"]),
        (
            TimestampNTZType(),
            {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
            [
                "2023-03-12",
                "2023-02-30 00:00:00",
                "2023-03-12T02:30:00",
                "2023-03-12 24:00:00",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_valid_values(spark, target, fits, misfits):
    assert_cases(
        spark, strict_cast("cell", target), fits | dict.fromkeys([*misfits, None])
    )


def test_stringify_omits_fraction_for_whole_doubles(spark):
    cases = {3001234567.0: "3001234567", 1.5: "1.5", 1e300: "1.0E300", None: None}
    assert_cases(spark, stringify("cell", DoubleType()), cases, "double")


TEXTS = [
    *[
        "Peña",
        "Pen\N{COMBINING TILDE}a",
        "a_b 12",
        "\N{ARABIC-INDIC DIGIT ONE}½",
        "x\x1fy",
        "[a]&&b",
    ],
    *[
        "a{b}",
        "aab",
        "ab\n",
        "a\rb",
        "ÉCOLE",
        "$5 \\",
        "abab",
        "a-b]",
        "a\vb",
        "🌽",
        "",
    ],
]


@pytest.mark.parametrize(
    "pattern, template",
    [
        (r"^\w+$", "word"),
        (r"[^\W\d_]", "L"),
        (r"\d|\s", r"<\g<0>>"),
        (r"\b", "|"),
        (r"(?P<first_part>ab)(?P=first_part)", r"\g<first_part>0"),
        (r"(a)(x)?", r"\2\g<1>1$\\\n"),
        (r"[]a[&-]+", "_"),
        (r"a{,2}b|{b}", "!"),
        (r"b$|a\Z|a.b", "#"),
        (r"(?i)école(?#a comment)", "school"),
        (r"\v|\N{EAR OF MAIZE}|\141|[\0-\037]", "~"),
    ],
)
def test_translated_regex_matches_python_re(spark, pattern, template):
    replaced = F.regexp_replace(
        "cell", to_java_pattern(pattern), to_java_replacement(template, pattern)
    )
    assert evaluate_expression(spark, replaced, TEXTS) == [
        re.sub(pattern, template, text) for text in TEXTS
    ]


@pytest.mark.parametrize("pattern", ["(", "(a)(?(1)b|c)", r"(?a)\w"])
def test_rejects_invalid_or_unsupported_regex(pattern):
    with pytest.raises(re.error):
        to_java_pattern(pattern)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\né', max_size=5), min_size=1, max_size=4),
        min_size=40,
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_record(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = evaluate_expression(
        spark, parse_csv_record("cell"), list(map(to_csv_record, records))
    )
    assert parsed == [[value or None for value in values] for values in records]


def test_csv_parser_handles_malformed_quotes_and_long_fields(spark):
    long_field = 'ab""' * 200_000
    cases = {
        f'x,"{long_field}"': ["x", 'ab"' * 200_000],
        **dict.fromkeys(['a"b', '"a"b', '"a,b']),
    }
    assert_cases(spark, parse_csv_record("cell"), cases)
