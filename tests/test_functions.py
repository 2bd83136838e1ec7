"""Column expressions: tokens, dates, numbers and path globs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eraweave.functions import (
    date_reason,
    glob_to_like,
    reading_value,
    split_keep_leading_empty,
    split_whitespace,
    strip_bom,
    utc_day,
    valid_date,
)


def _one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_split_whitespace_ignores_separators_and_indentation(spark):
    tok = split_whitespace(F.col("v"))
    assert _one(spark, tok, "1900\t01  02 1001.5  ") == ["1900", "01", "02", "1001.5"]
    assert _one(spark, tok, " 1900 1 5\r") == ["1900", "1", "5"]
    assert _one(spark, tok, "") == []
    assert _one(spark, tok, "   \t ") == []


def test_leading_empty_token_for_indented_lines(spark):
    tok = split_keep_leading_empty(F.col("v"))
    assert _one(spark, tok, " 1771 01 01 -7.4") == ["", "1771", "01", "01", "-7.4"]
    assert _one(spark, tok, "* 1771 01 01 -7.4") == ["*", "1771", "01", "01", "-7.4"]


def test_byte_order_mark_is_dropped(spark):
    assert _one(spark, strip_bom(F.col("v")), "﻿1900 1 2") == "1900 1 2"
    assert _one(spark, strip_bom(F.col("v")), "1900 1 2") == "1900 1 2"


def test_valid_date_cases(spark):
    rows = [
        ("1900", "1", "2", dt.date(1900, 1, 2)),
        ("1900", "01", "02", dt.date(1900, 1, 2)),
        ("2000", "2", "29", dt.date(2000, 2, 29)),
        ("1900", "2", "29", None),
        ("1900", "4", "31", None),
        ("1900", "13", "1", None),
        ("1900", "0", "1", None),
        ("year", "month", "day", None),
        ("1900", "1", "-1", None),
        ("1900", "1.0", "1", None),
        ("99999999999", "1", "1", None),
        ("1756", "1", "1", dt.date(1756, 1, 1)),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "y STRING, m STRING, d STRING")
    got = df.select(valid_date(F.col("y"), F.col("m"), F.col("d")).alias("out")).collect()
    assert [r["out"] for r in got] == [r[3] for r in rows]


def test_date_reason(spark):
    df = spark.createDataFrame([("1900", "2", "30"), ("19x0", "1", "1"), ("1900", "1", "1")], "y STRING, m STRING, d STRING")
    got = [r[0] for r in df.select(date_reason(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == ["impossible_date", "not_numeric", None]


def test_reading_value(spark):
    cases = {
        "1001.5": 1001.5,
        "-7,4": -7.4,
        "+3.0": 3.0,
        "12": 12.0,
        "NaN": None,
        "-999": None,
        "-99.9": None,
        "9999.9": None,
        "?": None,
        "x": None,
        "--": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v STRING")
    got = dict(df.select("v", reading_value(F.col("v")).alias("out")).collect())
    assert got == cases


def test_glob_to_like_escapes_wildcards():
    assert glob_to_like("a_b*c%d") == "a\\_b%c\\%d"


def test_glob_matching_is_literal_for_underscore(spark):
    like = glob_to_like("archive/*_d*.txt")
    df = spark.createDataFrame([("archive/x_d1.txt",), ("archive/xad1.txt",)], "p STRING")
    got = [r[0] for r in df.where(F.col("p").like(like)).collect()]
    assert got == ["archive/x_d1.txt"]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2017, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    assert _one(spark, utc_day(F.col("v")), ts, "v TIMESTAMP") == dt.date(2017, 3, 1)
