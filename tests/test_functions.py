"""Validate column expressions against pure Python reference implementations."""

import csv
import itertools
import re
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from tillbook.functions import csv_lines
from tillbook.functions.labels import clean_label, raw_label, unique_key
from tillbook.functions.numbers import divide_to_cents, parse_amount, parse_integer
from tillbook.sources.documents import folder_name

ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def evaluate(spark, expression, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def reference_parse_amount(text):
    text = text.strip(ASCII_WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    amount = round_to_cents(Fraction(text))
    return amount if abs(amount) < 10**16 else None


def reference_parse_units(text):
    text = text.strip(ASCII_WHITESPACE)
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_reference(spark, ansi):
    boundary_values = [
        "9999999999999999.994",
        "9999999999999999.995",
        "2147483647",
        "2147483648",
        "-2147483648",
    ]
    precision_cases = [
        "0" * 60 + "7",
        "0.004" + "9" * 60,
        "1" + "0" * 45 + "e-44",
        "-0.005",
        "1e+15",
        "1e16",
    ]
    nonstandard_formats = [
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1_0",
        "12,50",
        "٣",
        "１",
        "\x001",
        "1\x7f",
        "\x1c1",
        "1\xa0",
        "\x0b1\n",
    ]
    texts = (
        enumerate_strings("05+-.e ", 5)
        + boundary_values
        + precision_cases
        + nonstandard_formats
    )
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert dict(zip(texts, evaluate(spark, parse_amount, texts))) == {
            text: reference_parse_amount(text) for text in texts
        }
        assert dict(zip(texts, evaluate(spark, parse_integer, texts))) == {
            text: reference_parse_units(text) for text in texts
        }
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_amount_handles_extreme_exponents(spark):
    texts = ["1e-999999999", "0e999999999999", "1e2147483647", None]
    assert evaluate(spark, parse_amount, texts) == [0, 0, None, None]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**20), 10**20), st.integers(1, 10**12)), min_size=30
    )
)
def test_division_rounds_exactly_to_cents(spark, pairs):
    pairs = [*pairs, (1, 2), (-1, 2), (49_999_999, 100_000_000)]
    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    df = spark.createDataFrame(rows, "money decimal(38,2), divisor bigint")
    actual = [
        row[0]
        for row in df.select(divide_to_cents(col("money"), col("divisor"))).collect()
    ]
    assert actual == [
        round_to_cents(Fraction(cents, 100 * divisor)) for cents, divisor in pairs
    ]


def test_label_normalization(spark):
    texts = [" épée ", "\ta", "  ", "", None]
    assert evaluate(spark, clean_label, texts) == ["ÉPÉE", "\tA", None, None, None]
    assert evaluate(spark, raw_label, texts) == [" épée ", "\ta", "  ", None, None]


def test_unique_key_pads_year_and_fills_nulls_with_unknown(spark):
    keys = evaluate(
        spark,
        lambda year: unique_key(year, lit("WEB"), lit(None)),
        [2005, 1999, None],
        pa.int32(),
    )
    assert keys == ["RY05_WEB_UNKNOWN", "RY99_WEB_UNKNOWN", "UNKNOWN_WEB_UNKNOWN"]


def test_folder_names_are_short_portable_and_distinct(spark):
    values = [
        "a/b",
        "a=b",
        "A/B",
        "..",
        "",
        "none",
        None,
        "é" * 500,
        "x" * 500 + "1",
        "x" * 500 + "2",
    ]
    names = evaluate(spark, folder_name, values)
    assert len({name.lower() for name in names}) == len(values)
    assert all(re.fullmatch(r"[\w-]{1,140}", name, re.ASCII) for name in names)


def reference_parse_fields(line):
    """Return the CSV fields if some valid quoting of them reproduces the line exactly, otherwise None."""
    fields = next(csv.reader([line]), None) or [""]
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set(',"') else [field]),
        ]
        for field in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_parses_only_well_formed_csv_lines(spark):
    lines = enumerate_strings('a,"', 7)
    actual = evaluate(spark, csv_lines.fields, lines)
    assert dict(zip(lines, actual)) == {
        line: reference_parse_fields(line) for line in lines
    }


def test_parses_long_csv_lines_without_truncation(spark):
    line = '"' + 'a""' * 100_000 + '"' + ',"b"' * 50_000
    assert evaluate(
        spark, lambda text: size(csv_lines.fields(csv_lines.header_line(text))), [line]
    ) == [50_001]
