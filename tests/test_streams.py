"""Streaming jobs: final results equal the batch jobs, restarts add nothing."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from eraweave.functions import reading_value, utc_day
from eraweave.plans import loads, series
from eraweave.streaming import ingest
from tests.helpers import sorted_records


def test_stream_ingest_equals_tolerant_load_and_restarts_exactly(spark, sf001, scratch):
    out = os.path.join(scratch, "ingest")
    first = ingest.stream_ingest(spark, sf001, "pressure", out=out)
    expected = loads.load_pressure_with_rejects(spark, sf001)
    assert sorted(first.collect()) == sorted(expected.collect())
    # A restart from the checkpoint finds nothing new and repeats nothing.
    ingest.start_ingest(spark, sf001, "pressure", out)
    again = ingest.ingested_rows(spark, sf001, "pressure", out)
    assert again.count() == expected.count()
    rejects = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejects + expected.count() == series.records(spark, sf001, "pressure").count()


def test_stream_temperature_ingest(spark, sf001, scratch):
    got = ingest.stream_ingest_temperature_lines(spark, sf001, out=os.path.join(scratch, "t"))
    expected = loads.load_temperature_with_rejects(spark, sf001)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_arrival_counts_equal_batch_counts(spark, sf001, scratch):
    got = ingest.stream_daily_arrival_counts(spark, sf001, out=os.path.join(scratch, "arr")).toPandas()
    frames = []
    for name in ("pressure", "temperature"):
        lines = spark.read.parquet(os.path.join(sf001, f"{name}_lines.parquet"))
        frames.append(
            lines.groupBy(utc_day(F.col("received_at")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files"))
            .withColumn("dataset", F.lit(name))
            .toPandas()
        )
    ref = pd.concat(frames)
    keys = ["dataset", "arrival_day", "lines", "files"]
    assert sorted_records(got, keys) == sorted_records(ref, keys)


def test_running_extremes_equal_batch_extremes(spark, sf001, scratch):
    got = ingest.stream_station_running_extremes(spark, sf001, out=os.path.join(scratch, "ext")).toPandas()
    recs = series.accepted(spark, sf001, "temperature").select(
        "station", "obs_date", reading_value(F.col("temperature_max")).alias("tmax"), reading_value(F.col("temperature_min")).alias("tmin")
    ).toPandas()
    rows = []
    for station, g in recs.groupby("station"):
        hi, lo = g[g["tmax"].notna()], g[g["tmin"].notna()]
        if hi.empty and lo.empty:
            continue
        row = [station, None, None, None, None]
        if not hi.empty:
            top = hi[hi["tmax"] == hi["tmax"].max()]
            row[1], row[2] = top["tmax"].iloc[0], top["obs_date"].dropna().min() if top["obs_date"].notna().any() else None
        if not lo.empty:
            low = lo[lo["tmin"] == lo["tmin"].min()]
            row[3], row[4] = low["tmin"].iloc[0], low["obs_date"].dropna().min() if low["obs_date"].notna().any() else None
        rows.append(row)
    ref = pd.DataFrame(rows, columns=["station", "highest_max", "highest_date", "lowest_min", "lowest_date"])
    keys = list(ref.columns)
    assert sorted_records(got, keys) == sorted_records(ref, keys)


def test_late_files_are_reported(spark, scratch):
    import datetime as dt

    # A made-up archive whose line table is a folder that grows by files.
    root = os.path.join(scratch, "late_archive")
    schema = "file_path STRING, line_no BIGINT, line STRING, station STRING, received_at TIMESTAMP"
    t_new = dt.datetime(2018, 3, 20, 12, 0)
    t_old = dt.datetime(2018, 3, 1, 12, 0)
    first = [("archive/station=s1/air_pressure_general/a_d1.txt", 1, "1900 1 1 1000.0 1000.0 1000.0", "s1", t_new)]
    late = [("archive/station=s1/air_pressure_general/b_d2.txt", 1, "1900 1 2 1000.0 1000.0 1000.0", "s1", t_old)]
    for name in ("pressure", "temperature"):
        spark.createDataFrame(first if name == "pressure" else [], schema).write.parquet(os.path.join(root, f"{name}_lines.parquet"))
    out = os.path.join(scratch, "late_report")
    assert ingest.stream_late_file_report(spark, root, out=out, delay="2 days").count() == 0
    spark.createDataFrame(late, schema).write.mode("append").parquet(os.path.join(root, "pressure_lines.parquet"))
    report = ingest.stream_late_file_report(spark, root, out=out, delay="2 days").collect()
    assert [(r.dataset, r.file_path, str(r.arrival_day), r.late_lines) for r in report] == [
        ("pressure", "archive/station=s1/air_pressure_general/b_d2.txt", "2018-03-01", 1)
    ]
