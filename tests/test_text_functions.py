"""Column helpers on small hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapfeed.functions import text as t


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_cr_removes_one_final_cr_only(spark):
    assert _one(spark, t.strip_cr("v"), "a,b\r") == "a,b"
    assert _one(spark, t.strip_cr("v"), "a\r\r") == "a\r"
    assert _one(spark, t.strip_cr("v"), "a\rb") == "a\rb"
    assert _one(spark, t.strip_cr("v"), "\r") == ""


def test_split_literal_keeps_empty_pieces_and_matches_literally(spark):
    assert _one(spark, t.split_literal("v", "||"), "a||b||") == ["a", "b", ""]
    assert _one(spark, t.split_literal("v", "|"), "a|b") == ["a", "b"]
    assert _one(spark, t.split_literal("v", "."), "a.b") == ["a", "b"]
    assert _one(spark, t.split_literal("v", ","), "") == [""]
    assert _one(spark, t.split_literal("v", "\t"), "x\t\ty") == ["x", "", "y"]


def test_split_literal_with_delimiter_column(spark):
    df = spark.createDataFrame([("a||b", "||"), ("a|b", "|"), ("", ",")], "v string, d string")
    got = [r[0] for r in df.select(t.split_literal("v", F.col("d"))).collect()]
    assert got == [["a", "b"], ["a", "b"], [""]]


def test_parse_integer_is_strict(spark):
    cases = {"41": 41, "-7": -7, "007": 7, " 41": None, "41.0": None, "twenty": None, "": None,
             "2147483648": None, "+5": None, None: None}
    for raw, want in cases.items():
        assert _one(spark, t.parse_integer("v", "int"), raw) == want, raw
    assert _one(spark, t.parse_integer("v", "bigint"), "2147483648") == 2147483648


def test_parse_decimal_and_missing(spark):
    assert _one(spark, t.parse_decimal("v"), "-7.11") == Decimal("-7.110000")
    assert _one(spark, t.parse_decimal("v"), "12,50") is None
    assert _one(spark, t.parse_decimal("v"), "N/A") is None
    for raw in [None, "", "   ", "\\N"]:
        assert _one(spark, t.is_missing("v"), raw) is True, raw
    assert _one(spark, t.is_missing("v"), " x ") is False


def test_dates_must_be_real_days(spark):
    assert _one(spark, t.parse_date8("v"), "20250131") == dt.date(2025, 1, 31)
    assert _one(spark, t.parse_date8("v"), "20250231") is None
    assert _one(spark, t.parse_date8("v"), "2025-01-") is None
    assert _one(spark, t.date_at("v", 2), "H,20240131") == dt.date(2024, 1, 31)
    assert _one(spark, t.date_at("v", 3), "H||20240131") == dt.date(2024, 1, 31)
    assert _one(spark, t.date_at("v", 2), "H,2024") is None


def test_versions_order_as_numbers(spark):
    df = spark.createDataFrame([("999",), ("1700000000000",), ("946684800000",)], "v string")
    top = df.orderBy(t.version_number("v").desc()).first()[0]
    assert top == "1700000000000"
