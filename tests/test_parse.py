"""Parsing lines into era records, on small made-up archives."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from eraweave.operators.layouts import build_dataset, collect_layouts, parse_declaration
from eraweave.operators.parse import parse_records, read_layout

# A made-up layout table with the shape of the real one.
LAYOUTS = [
    ("p_old", "pressure", "arc/station=*/old/*_d*.txt", "year StringType,month StringType,day StringType,pressure_morn StringType,temp_morn StringType", 1756, 1858, "NaN"),
    ("p_new", "pressure", "arc/station=*/new/*_d*.txt", "year StringType,month StringType,day StringType,pressure_morn StringType,temp_morn StringType,pressure_reduced_morn StringType", 1859, None, "NaN"),
    ("t_fill", "temperature", "arc/station=*/temp/*_d*.txt", "filler StringType,year StringType,month StringType,day StringType,temperature_morn StringType", 1756, None, "NaN"),
]
LAYOUT_SCHEMA = "layout STRING, dataset STRING, path_glob STRING, declared_schema STRING, first_year INT, last_year INT, missing_marker STRING"
LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING, station STRING, received_at TIMESTAMP"
T0 = dt.datetime(2017, 1, 1, 12, 0)


def _dataset(spark, name):
    layouts = spark.createDataFrame(LAYOUTS, LAYOUT_SCHEMA)
    return build_dataset(name, collect_layouts(layouts))


def _lines(spark, rows):
    return spark.createDataFrame([(p, n, line, "s1", T0) for p, n, line in rows], LINE_SCHEMA)


def test_declaration_parsing_flags_bad_entries():
    assert parse_declaration("a StringType,b StringType") == [("a", "STRING", True), ("b", "STRING", True)]
    assert parse_declaration("a StringType, b StringType")[1][2] is False
    assert parse_declaration("a IntType")[0] == ("a", None, False)


def test_dataset_columns_come_from_widest_layout(spark):
    ds = _dataset(spark, "pressure")
    assert ds.columns == ("year", "month", "day", "pressure_morn", "temp_morn", "pressure_reduced_morn")


def test_records_pad_missing_columns_and_keep_tokens(spark):
    ds = _dataset(spark, "pressure")
    lines = _lines(
        spark,
        [
            ("arc/station=s1/old/a_d1.txt", 1, "1800 1 2 750.1 3.5"),
            ("arc/station=s1/old/a_d1.txt", 2, "1800\t01  03 750,2 NaN  "),
            ("arc/station=s1/old/a_d1.txt", 3, " 1800 1 4 750.3 1.0 surplus"),
            ("arc/station=s1/old/a_d1.txt", 4, "﻿1800 2 30 750.4 1.0\r"),
            ("arc/station=s1/old/a_d1.txt", 5, "1800 1 6 750.5"),
            ("arc/station=s1/new/a_d2.txt", 1, "1860 1 1 751 2 750"),
            ("arc/station=s1/notes/readme.md", 1, "free text that matches no layout"),
        ],
    )
    recs = {(r.file_path[-8:], r.line_no): r for r in parse_records(lines, ds).collect()}
    assert len(recs) == 6
    r1 = recs[("a_d1.txt", 1)]
    assert (r1.pressure_morn, r1.temp_morn, r1.pressure_reduced_morn, r1.obs_date) == ("750.1", "3.5", "NaN", dt.date(1800, 1, 2))
    r2 = recs[("a_d1.txt", 2)]
    assert (r2.month, r2.pressure_morn, r2.temp_morn, r2.obs_date) == ("01", "750,2", "NaN", dt.date(1800, 1, 3))
    assert recs[("a_d1.txt", 3)].obs_date == dt.date(1800, 1, 4)
    r4 = recs[("a_d1.txt", 4)]
    assert (r4.year, r4.obs_date, r4.short) == ("1800", None, False)
    assert recs[("a_d1.txt", 5)].short is True
    r6 = recs[("a_d2.txt", 1)]
    assert (r6.layout, r6.pressure_reduced_morn) == ("p_new", "750")


def test_filler_rule(spark):
    ds = _dataset(spark, "temperature")
    lines = _lines(
        spark,
        [
            ("arc/station=s1/temp/a_d1.txt", 1, " 1771 01 01 -7.4"),
            ("arc/station=s1/temp/a_d1.txt", 2, "* 1771 01 02 -7.1"),
            ("arc/station=s1/temp/a_d1.txt", 3, "1771 01 03 -7.0"),
            ("arc/station=s1/temp/a_d1.txt", 4, "\t1771 01 04 -6.0"),
            ("arc/station=s1/temp/a_d1.txt", 5, ""),
        ],
    )
    recs = {r.line_no: r for r in parse_records(lines, ds).collect()}
    assert (recs[1].year, recs[1].temperature_morn, recs[1].short) == ("1771", "-7.4", False)
    assert (recs[2].year, recs[2].temperature_morn, recs[2].short) == ("1771", "-7.1", False)
    assert recs[3].short is True
    assert recs[4].obs_date == dt.date(1771, 1, 4)
    assert recs[5].short is True
    assert "filler" not in parse_records(lines, ds).columns


def test_era_reader_fails_naming_layout_file_and_line(spark):
    ds = _dataset(spark, "pressure")
    lines = _lines(spark, [("arc/station=s1/old/a_d1.txt", 1, "1800 1 2 750.1 3.5"), ("arc/station=s1/old/a_d1.txt", 7, "1800 1")])
    with pytest.raises(Exception) as err:
        read_layout(lines, ds, "p_old").count()
    text = str(err.value)
    assert "p_old" in text and "a_d1.txt" in text and "line 7" in text


def test_era_reader_ignores_other_layouts(spark):
    ds = _dataset(spark, "pressure")
    lines = _lines(spark, [("arc/station=s1/old/a_d1.txt", 1, "1800 1 2 750.1 3.5"), ("arc/station=s1/new/a_d2.txt", 1, "1860 1")])
    rows = read_layout(lines, ds, "p_old").collect()
    assert [(r.line_no, r.pressure_reduced_morn) for r in rows] == [(1, "NaN")]


def test_separator_width_does_not_change_rows(spark):
    ds = _dataset(spark, "pressure")
    a = _lines(spark, [("arc/station=s1/old/a_d1.txt", 1, "1800 1 2 750.1 3.5")])
    b = _lines(spark, [("arc/station=s1/old/a_d1.txt", 1, "  1800\t\t1    2 750.1\t3.5   ")])
    cols = list(ds.columns) + ["obs_date"]
    assert parse_records(a, ds).select(cols).collect() == parse_records(b, ds).select(cols).collect()


def test_parse_is_one_map_only_stage(spark):
    ds = _dataset(spark, "pressure")
    lines = _lines(spark, [("arc/station=s1/old/a_d1.txt", 1, "1800 1 2 750.1 3.5")])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        parse_records(lines, ds).where(~F.col("short") & F.col("obs_date").isNotNull()).explain()
    plan = out.getvalue()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
