"""Column expressions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from registry_engine.functions import (
    code_label,
    expected_check_digits,
    formatted_id,
    full_id,
    has_text,
    has_visible_char,
    label_code,
    name_matches,
    parse_capital,
    parse_registry_date,
    phone,
)


def one(spark, expr, *values, schema=None):
    cols = schema or ", ".join(f"c{i} string" for i in range(len(values)))
    return spark.createDataFrame([tuple(values)], cols).select(expr.alias("v")).first()["v"]


def test_full_and_formatted_id(spark):
    cid = full_id("c0", "c1", "c2")
    assert one(spark, cid, "123", "1", "5") == "00000123000105"
    assert one(spark, formatted_id(cid), "123", "1", "5") == "00.000.123/0001-05"
    assert one(spark, cid, "123", None, "5") is None
    assert one(spark, formatted_id(cid), None, "1", "5") is None


def test_formatted_id_without_punctuation_is_full_id(spark):
    df = spark.createDataFrame([("12345678", "0001", "95"), ("1", "2", "3")], "a string, b string, c string")
    cid = full_id("a", "b", "c")
    rows = df.select(cid.alias("i"), F.regexp_replace(formatted_id(cid), r"[./-]", "").alias("j")).collect()
    assert all(r.i == r.j for r in rows)


def test_phone(spark):
    assert one(spark, phone("c0", "c1"), None, "30000000") is None
    assert one(spark, phone("c0", "c1"), "11", "  ") == "11   "
    assert one(spark, phone("c0", "c1"), "11", "30000000") == "11 30000000"


def test_contact_presence(spark):
    # A tab is content for the lead filter but not a visible character for the metric.
    assert one(spark, has_text("c0"), "\t") is True
    assert one(spark, has_visible_char("c0"), "\t") is False
    assert one(spark, has_text("c0"), "   ") is False
    assert one(spark, has_text("c0"), None) is False
    assert one(spark, has_visible_char("c0"), None) is False
    assert one(spark, has_visible_char("c0"), "   ") is False
    assert one(spark, has_visible_char("c0"), " a ") is True
    assert one(spark, has_visible_char(phone("c0", "c1")), "11", "  ") is True


@pytest.mark.parametrize("raw,expected", [
    ("20200115", dt.date(2020, 1, 15)),
    ("2020-01-15", dt.date(2020, 1, 15)),
    ("  20200115 ", dt.date(2020, 1, 15)),
    (" 2020-01-15", dt.date(2020, 1, 15)),
    ("", None), ("0", None), ("00000000", None), ("20010230", None), ("2005", None),
    ("2020115", None), ("2020/01/15", None), (None, None), ("20200115\n", None),
])
def test_parse_registry_date(spark, raw, expected):
    assert one(spark, parse_registry_date("c0"), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("1000,50", 1000.5), ("1500.5", 1500.5), (" 15000,00 ", 15000.0), ("0", 0.0),
    ("n/d", None), ("1.000,50", None), ("", None), (None, None), ("1,2,3", None), ("-5", None),
])
def test_parse_capital(spark, raw, expected):
    assert one(spark, parse_capital("c0"), raw) == expected


def test_name_matching(spark):
    assert one(spark, name_matches("c0", "d'água"), "D'ÁGUA COMÉRCIO") is True
    assert one(spark, name_matches("c0", "d'agua"), "D'ÁGUA COMÉRCIO") is False
    # '_' and '%' in a term are wildcards.
    assert one(spark, name_matches("c0", "a_b"), "AXB LTDA") is True
    assert one(spark, name_matches("c0", "100%"), "100X") is True
    assert one(spark, name_matches("c0", "x"), None) is None
    # A backslash is a literal character.
    assert one(spark, name_matches("c0", "fim\\"), "FIM\\") is True
    # Composed accent only: a decomposed e + combining accent does not match.
    assert one(spark, name_matches("c0", "caf\u00e9"), "CAFE\u0301 X") is False
    assert one(spark, name_matches("c0", "caf\u00e9"), "CAF\u00c9 X") is True


def test_labels(spark):
    assert one(spark, code_label("c0", "c1"), "0111301", "Atividade - 0") == "0111301 - Atividade - 0"
    assert one(spark, code_label("c0", "c1"), "0111301", None) is None
    assert one(spark, label_code("c0"), "0111301 - Atividade - 0") == "0111301"


@pytest.mark.parametrize("basico,ordem,expected", [
    ("11222333", "0001", "81"),
    ("00000000", "0001", "91"),
    ("1122233", "0001", None),
    ("1122233X", "0001", None),
    ("11222333", "001", None),
])
def test_check_digits(spark, basico, ordem, expected):
    assert one(spark, expected_check_digits("c0", "c1"), basico, ordem) == expected


@pytest.mark.parametrize("raw,expected", [
    ("1000,50", None), ("1500.5", 1500.5), (" 15000 ", 15000.0), ("n/d", None), ("1.000,50", None),
])
def test_parse_capital_plain_cast(spark, raw, expected):
    assert one(spark, parse_capital("c0", decimal_comma=False), raw) == expected
