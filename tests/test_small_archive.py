"""Whole jobs on a small made-up archive written by the test itself."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eraweave.plans import building_blocks, catalog_jobs, daily, loads, quality

LAYOUT_SCHEMA = "layout STRING, dataset STRING, path_glob STRING, declared_schema STRING, first_year INT, last_year INT, missing_marker STRING"
LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING, station STRING, received_at TIMESTAMP"
MANIFEST_SCHEMA = "file_path STRING, station_id BIGINT, dataset STRING, delivery_id BIGINT, received_at TIMESTAMP, declared_rows BIGINT, encoding STRING"
T0 = dt.datetime(2017, 5, 1, 8, 0)

# Made-up layouts, stations and lines in the shape of a real archive.
LAYOUTS = [
    ("p_old", "pressure", "archive/station=*/air_pressure/*_old_d*.txt", "year StringType,month StringType,day StringType,pressure_morn StringType,temp_morn StringType", 1756, 1858, "NaN"),
    ("p_new", "pressure", "archive/station=*/air_pressure_general/*_d*.txt", "year StringType,month StringType,day StringType,pressure_morn StringType", 1862, None, "NaN"),
    ("t_old", "temperature", "archive/station=*/temperature/*_old_d*.txt", "filler StringType,year StringType,month StringType,day StringType,temperature_morn StringType", 1756, 1858, "NaN"),
    ("t_new", "temperature", "archive/station=*/temperature_general/*_d*.txt", "year StringType,month StringType,day StringType,temperature_morn StringType,temperature_mean StringType", 1961, None, "NaN"),
]
P_OLD = "archive/station=s1/air_pressure/s1_old_d1.txt"
P_NEW = "archive/station=s1/air_pressure_general/s1_1900_d2.txt"
T_OLD = "archive/station=s1/temperature/s1_old_d3.txt"
T_NEW = "archive/station=s1/temperature_general/s1_1990_d4.txt"
NOTES = "archive/station=s1/air_pressure/s1_d5.readme.md"


def _write(spark, root, pressure, temperature, manifest=()):
    spark.createDataFrame(LAYOUTS, LAYOUT_SCHEMA).write.parquet(os.path.join(root, "layouts.parquet"))
    spark.createDataFrame([(p, n, line, "s1", T0) for p, n, line in pressure], LINE_SCHEMA).write.parquet(os.path.join(root, "pressure_lines.parquet"))
    spark.createDataFrame([(p, n, line, "s1", T0) for p, n, line in temperature], LINE_SCHEMA).write.parquet(os.path.join(root, "temperature_lines.parquet"))
    spark.createDataFrame(list(manifest), MANIFEST_SCHEMA).write.parquet(os.path.join(root, "archive_files.parquet"))
    return root


CLEAN_PRESSURE = [
    (P_OLD, 1, "1800 1 2 750.1 3.5"),
    (P_OLD, 2, "1800\t01  03 750,2 NaN  "),
    (P_NEW, 1, "﻿1900 2 29 1001.5"),
    (P_NEW, 2, "1900 3 1 -999 extra"),
    (NOTES, 1, "free text"),
]
CLEAN_TEMPERATURE = [
    (T_OLD, 1, " 1771 01 01 -7.4"),
    (T_OLD, 2, "* 1771 01 02 -7.1"),
    (T_NEW, 1, "1990 6 1 12.0 13,5\r"),
]


def test_strict_loads_succeed_on_a_clean_archive(spark, scratch):
    root = _write(spark, os.path.join(scratch, "clean"), CLEAN_PRESSURE, CLEAN_TEMPERATURE)
    audit = {r.dataset: r for r in loads.load_all(spark, root).collect()}
    assert audit["pressure"].status == "ok" and audit["pressure"].input_rows == 4 and audit["pressure"].counts_match
    assert audit["temperature"].status == "ok" and audit["temperature"].table_rows == 3
    stored = {(r.file_path, r.line_no): r for r in loads.load_pressure(spark, root).collect()}
    assert stored[(P_NEW, 1)].obs_date is None and stored[(P_NEW, 1)].year == "1900"
    assert stored[(P_NEW, 1)].temp_morn == "NaN"
    assert stored[(P_OLD, 2)].obs_date == dt.date(1800, 1, 3)


def test_one_failing_dataset_does_not_stop_the_other(spark, scratch):
    broken = CLEAN_PRESSURE + [(P_OLD, 3, "1800 1 4")]
    root = _write(spark, os.path.join(scratch, "broken"), broken, CLEAN_TEMPERATURE)
    audit = {r.dataset: r for r in loads.load_all(spark, root).collect()}
    assert audit["pressure"].status == "failed"
    assert "p_old" in audit["pressure"].error and P_OLD in audit["pressure"].error and "line 3" in audit["pressure"].error
    assert audit["temperature"].status == "ok" and audit["temperature"].counts_match


def test_reports_on_the_small_archive(spark, scratch):
    manifest = [
        (P_OLD, 1, "pressure", 10, T0, 2, "utf-8"),
        (P_OLD, 1, "pressure", 10, T0, 2, "utf-8"),
        ("archive/station=s1/air_pressure/s1_old_d9.txt", 1, "pressure", 11, T0, None, None),
        (P_NEW, 1, "pressure", 12, T0, 5, "latin-1"),
    ]
    broken = CLEAN_PRESSURE + [(P_OLD, 3, "1800 1 4"), (P_OLD, 4, ""), (P_OLD, 5, "# a comment line"), (P_OLD, 6, "1800 2 30 1 2"), (P_OLD, 7, "18x0 1 1 1 2")]
    root = _write(spark, os.path.join(scratch, "reports"), broken, CLEAN_TEMPERATURE, manifest)

    issues = {r.file_path: (r.announced, r.landed, r.issue) for r in quality.manifest_reconciliation(spark, root).collect()}
    assert issues[P_OLD] == (2, True, "repeated")
    assert issues["archive/station=s1/air_pressure/s1_old_d9.txt"] == (1, False, "missing")
    assert issues[P_NEW] == (1, True, "ok")
    assert issues[NOTES] == (0, True, "unannounced")

    report = {r.file_path: r for r in quality.line_quality_report(spark, root).collect()}
    old = report[P_OLD]
    assert (old.total_lines, old.ok, old.short, old.blank, old.comment, old.bad_date) == (7, 2, 1, 1, 1, 2)
    assert report[P_NEW].surplus == 1 and report[P_NEW].bom_lines == 1 and report[P_NEW].bad_date == 1
    assert NOTES not in report

    declared = {r.file_path: r for r in quality.declared_rows_check(spark, root).collect()}
    assert (declared[P_OLD].declared_rows, declared[P_OLD].parsed_rows, declared[P_OLD].matches) == (2, 2, True)
    assert (declared[P_NEW].parsed_rows, declared[P_NEW].difference) == (1, -4)

    unmatched = catalog_jobs.unmatched_files_with_quarantine(spark, root).collect()
    assert [(r.file_path, r.dataset, r.line_count) for r in unmatched] == [(NOTES, "pressure", 1)]

    counts = {(r.layout, r.column_name): r for r in quality.missing_value_counts(spark, root).collect()}
    assert set(counts) == {("p_old", "pressure_morn"), ("p_old", "temp_morn"), ("p_new", "pressure_morn"), ("t_old", "temperature_morn"), ("t_new", "temperature_morn"), ("t_new", "temperature_mean")}
    assert (counts[("p_old", "temp_morn")].nan_tokens, counts[("p_old", "temp_morn")].numeric) == (1, 3)
    assert counts[("p_new", "pressure_morn")].sentinel_tokens == 1

    invalid = {r.line_no: r.reason for r in quality.invalid_date_rows(spark, root).where(F.col("file_path") == P_OLD).collect()}
    assert invalid == {6: "impossible_date", 7: "not_numeric"}

    schemas = building_blocks.parse_declared_schemas(spark, root).where(F.col("layout") == "t_old").orderBy("position").collect()
    assert [(r.position, r.field, r.spark_type, r.valid) for r in schemas][:2] == [(1, "filler", "STRING", True), (2, "year", "STRING", True)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_report_on_dates_reads_each_date_once(spark, scratch):
    root = _write(spark, os.path.join(scratch, "dates"), [*CLEAN_PRESSURE, (P_OLD, 3, "1900 1 4 750.1 3.5")], CLEAN_TEMPERATURE)
    report = quality.era_year_mismatch(spark, root)
    assert [(r.file_path, r.line_no, r.first_year, r.last_year) for r in report.collect()] == [(P_OLD, 3, 1756, 1858)]
    assert _plan(report).count("regexp_replace(") == 2  # one for each dataset


def test_repeated_days_are_counted_in_one_pass(spark, scratch):
    again = "archive/station=s1/air_pressure_general/s1_1900_d6.txt"
    days = [(P_NEW, 1, "1900 2 3 1001.5"), (P_NEW, 2, "1900 2 3 1001.6"), (P_NEW, 3, "1900 2 4 1000.0"), (P_NEW, 4, "1900 2 4 1000.0"), (again, 1, "1900 2 3 1001.5")]
    root = _write(spark, os.path.join(scratch, "repeated"), days, CLEAN_TEMPERATURE)
    within, between = quality.duplicate_dates_within_file(spark, root), quality.duplicate_station_dates(spark, root)
    assert sorted((r.obs_date.day, r.occurrences, r.line_numbers, r.conflicting) for r in within.collect()) == [(3, 2, [1, 2], True), (4, 2, [3, 4], False)]
    assert [(r.obs_date.day, r.file_count, r.row_count, r.versions) for r in between.collect()] == [(3, 2, 3, 2)]
    assert "Expand" not in _plan(between)
    assert _shuffles(quality.duplicate_dates_within_file(spark, root)) == 1


def test_the_latest_day_is_found_without_merging_all_others(spark, scratch):
    later = "archive/station=s1/air_pressure_general/s1_1900_d7.txt"
    days = [(P_NEW, 1, "1900 2 3 1001.5"), (P_NEW, 2, "1900 2 4 1009.9"), (later, 1, "1900 2 4 1000.0"), (later, 2, "1900 2 4 1000.1"), (later, 3, "1900 2 2 999.9")]
    root = _write(spark, os.path.join(scratch, "latest"), days, CLEAN_TEMPERATURE)
    latest = daily.latest_observation_per_station(spark, root)
    found = {r.dataset: r for r in latest.collect()}
    assert found["pressure"].obs_date == dt.date(1900, 2, 4) and found["pressure"].readings == ["1000.1", "NaN"]
    assert _plan(latest).count("Aggregate [") == 2  # one for each dataset


def test_catalog_counts(spark, scratch):
    root = _write(spark, os.path.join(scratch, "catalog"), CLEAN_PRESSURE, CLEAN_TEMPERATURE)
    rows = {r.dataset: r for r in catalog_jobs.sql_catalog_queries(spark, root).collect()}
    assert rows["pressure"].table_rows == 4 and rows["temperature"].table_rows == 3
    assert spark.sql(f"SELECT count(*) FROM {rows['pressure'].table_name}").first()[0] == 4
    assert spark.catalog.tableExists(rows["temperature"].table_name)


@pytest.mark.parametrize("declaration,valid", [("a StringType,b StringType", [True, True]), ("a StringType, b StringType", [True, False]), ("a IntType", [False])])
def test_declaration_validity(spark, declaration, valid):
    from eraweave.operators.layouts import parse_declared_schemas

    df = spark.createDataFrame([("x", declaration)], "layout STRING, declared_schema STRING")
    assert [r.valid for r in parse_declared_schemas(df).orderBy("position").collect()] == valid
