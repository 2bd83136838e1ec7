"""Stored tables survive failed and repeated jobs; streams and text files lose nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eraweave.functions.dates import valid_date
from eraweave.plans import daily
from eraweave.sources.catalog import write_table
from eraweave.sources.text import read_text_files
from eraweave.streaming import ingest


def test_a_failed_overwrite_keeps_the_old_rows(spark, scratch):
    location = os.path.join(scratch, "kept")
    write_table(spark.range(3), "kept_rows", location)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        write_table(broken, "kept_rows", location, mode="overwrite")
    assert spark.table("kept_rows").count() == 3
    write_table(spark.table("kept_rows").where("id > 0"), "kept_rows", location, mode="overwrite")
    assert sorted(r.id for r in spark.table("kept_rows").collect()) == [1, 2]


def test_merging_the_same_lines_again_changes_nothing(spark, sf001, scratch):
    where = {"table": "again_daily", "location": os.path.join(scratch, "again")}
    first = sorted(map(str, daily.upsert_latest_temperature(spark, sf001, **where).collect()))
    rejects = sorted(map(str, spark.table("again_daily_rejects").collect()))
    assert sorted(map(str, daily.upsert_latest_temperature(spark, sf001, **where).collect())) == first
    assert sorted(map(str, spark.table("again_daily_rejects").collect())) == rejects
    assert rejects


def test_arrival_counts_keep_late_and_recent_lines(spark, scratch):
    now = dt.datetime.now().replace(microsecond=0)
    rows = [(f"f{k}", 1, "x", "s", now - dt.timedelta(days=40 * k)) for k in range(12)]
    for name in ("pressure", "temperature"):
        for k, row in enumerate(rows if name == "pressure" else rows[:1]):
            frame = spark.createDataFrame([row], ingest.LINES_SCHEMA).coalesce(1)
            frame.write.mode("append").parquet(os.path.join(scratch, f"{name}_lines.parquet"))
    out = os.path.join(scratch, "out")
    for _ in range(2):
        got = ingest.stream_daily_arrival_counts(spark, scratch, out=out, max_files_per_trigger=4)
        assert {r.dataset: r.n for r in got.groupBy("dataset").agg(F.sum("lines").alias("n")).collect()} == {"pressure": 12, "temperature": 1}
        assert spark.read.parquet(f"{out}/closed_days").agg(F.sum("lines")).first()[0] == 11


def test_text_files_below_a_folder_with_a_blank(spark, scratch):
    root = os.path.join(scratch, "my archive+1")
    spark.createDataFrame([("a",), ("b",)], "value string").coalesce(1).write.text(f"{root}/station=s1/air")
    got = read_text_files(spark, root, "station=*/air/*.txt").collect()
    assert [(r.line_no, r.line, r.station) for r in got] == [(1, "a", "s1"), (2, "b", "s1")]
    assert got[0].file_path.startswith("station=s1/air/part-")


def test_long_zero_padding_is_a_date(spark):
    row = spark.range(1).select(valid_date(F.lit("0001900"), F.lit("01"), F.lit("0000000000005")).alias("d")).first()
    assert row.d == dt.date(1900, 1, 5)
