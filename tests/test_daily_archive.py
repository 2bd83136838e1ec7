"""The nightly update: one run or many, stopped or not, and deliveries taken back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eraweave.functions import utc_day
from eraweave.plans import daily_archive, series
from eraweave.plans.daily_archive import DailyArchive, apply_deliveries, withdraw_deliveries
from tests.helpers import duck, sorted_records
from tests.test_small_archive import LAYOUT_SCHEMA, LAYOUTS, LINE_SCHEMA, NOTES, P_NEW, P_OLD

DATASETS = ("pressure", "temperature")


def _rows(df) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _daily(archive, ds):
    return _rows(archive.daily(ds))


@pytest.fixture(scope="module")
def whole(spark, sf001, tmp_path_factory):
    archive = DailyArchive(spark, str(tmp_path_factory.mktemp("whole")))
    assert apply_deliveries(spark, sf001, archive) > 0
    return archive


def test_one_run_gives_the_merged_series_and_the_log(spark, sf001, whole):
    log = whole.log().toPandas()
    expected = duck(sf001).sql(daily_archive.NIGHTLY_ARCHIVE_UPDATE_SQL).df()
    assert sorted_records(log, list(expected.columns)) == sorted_records(expected, list(expected.columns))
    for name in DATASETS:
        merged = series.merged(spark, sf001, name)
        assert _daily(whole, series.dataset(spark, sf001, name)) == _rows(merged)
        assert log[log.dataset == name].new_days.sum() == merged.count()
        quarantine = whole.quarantine(series.dataset(spark, sf001, name))
        mine = log[log.dataset == name]
        assert quarantine.count() == mine.rejected.sum() + mine.unmatched.sum() > 0
    assert apply_deliveries(spark, sf001, whole) == 0
    assert whole.log().count() == len(log)


def test_many_runs_and_a_stop_give_the_same(spark, sf001, whole, scratch, monkeypatch):
    archive = DailyArchive(spark, scratch)
    days = [r[0] for r in whole.log().select("arrival_day").distinct().orderBy("arrival_day").collect()]
    apply_deliveries(spark, sf001, archive, until=days[len(days) // 3])
    with monkeypatch.context() as broken:

        def stop(*_):
            raise KeyboardInterrupt

        broken.setattr(DailyArchive, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_deliveries(spark, sf001, archive, until=days[len(days) // 2])
    apply_deliveries(spark, sf001, archive, until=days[len(days) // 2])
    apply_deliveries(spark, sf001, archive)
    assert _rows(archive.log()) == _rows(whole.log())
    for name in DATASETS:
        ds = series.dataset(spark, sf001, name)
        assert _daily(archive, ds) == _daily(whole, ds)
        assert _rows(archive.quarantine(ds)) == _rows(whole.quarantine(ds))


def test_withdrawn_files_leave_the_tables_for_good(spark, sf001, scratch):
    archive = DailyArchive(spark, scratch)
    datasets = [series.dataset(spark, sf001, name) for name in DATASETS]
    half = dt.date(2017, 6, 1)
    apply_deliveries(spark, sf001, archive, until=half)
    before = {ds.name: {(r.station, r.obs_date): r for r in archive.daily(ds).collect()} for ds in datasets}
    gone = F.col("file_path").rlike("7[.]txt$")
    files = [archive.daily(ds).where(gone).select(F.lit(ds.name).alias("dataset"), "file_path").distinct() for ds in datasets]
    changes = withdraw_deliveries(archive, datasets, files[0].union(files[1])).collect()
    for ds in datasets:
        lines = spark.read.parquet(os.path.join(sf001, f"{ds.name}_lines.parquet")).where(~gone)
        left = daily_archive.latest_per_day(
            daily_archive.parse_records(lines.where(utc_day(F.col("received_at")) < F.lit(half)), ds).where("NOT short"), list(ds.reading_columns), ["layout"]
        )
        assert _daily(archive, ds) == _rows(left)
        after = {(r.station, r.obs_date): r for r in left.collect()}
        told = {(r.station, r.obs_date): r for r in changes if r.dataset == ds.name}
        assert told.keys() == {k for k, r in before[ds.name].items() if r.file_path.endswith("7.txt")} != set()
        for key, r in told.items():
            now = [after[key][c] for c in ds.reading_columns] if key in after else None
            assert r.new_readings == now and r.old_readings == [before[ds.name][key][c] for c in ds.reading_columns]
            assert r.outcome == ("removed" if now is None else "unchanged" if now == r.old_readings else "restored")
    assert withdraw_deliveries(archive, datasets, files[0].union(files[1])).count() == 0
    apply_deliveries(spark, sf001, archive)
    assert archive.daily(datasets[0]).join(files[0], "file_path", "left_semi").count() == 0


def test_log_of_made_up_deliveries(spark, scratch):
    # Made-up lines: a revision on the second day, then the same again, a short line and notes.
    day = [dt.datetime(2017, 5, k, 23, 30) for k in (1, 2, 3)]
    pressure = [
        (P_OLD, 1, "1800 1 2 750.1 3.5", "s1", day[0]), (P_OLD, 2, "1800 1 3 750.2 3.5", "s1", day[0]), (P_OLD, 3, "1800 1", "s1", day[0]),
        (P_NEW, 1, "1800 1 2 750.9", "s1", day[1]), (P_NEW, 2, "1800 2 30 1.0", "s1", day[1]), (NOTES, 1, "free text", "s1", day[1]),
        (P_NEW + "x_d3.txt", 1, "1800 1 2 750.9", "s1", day[2]),
    ]
    for name, rows, schema in (("layouts", LAYOUTS, LAYOUT_SCHEMA), ("pressure_lines", pressure, LINE_SCHEMA), ("temperature_lines", [], LINE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    archive = DailyArchive(spark, os.path.join(scratch, "stored"))
    assert apply_deliveries(spark, scratch, archive) == 3
    found = [tuple(r)[2:] for r in archive.log().orderBy("arrival_day").collect()]
    assert found == [(1, 3, 0, 1, 0, 2, 0, 0), (2, 3, 1, 0, 1, 0, 1, 0), (1, 1, 0, 0, 0, 0, 0, 1)]


def test_rows_travel_once_to_their_station_day(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(1900, 1, 1), None, (1,)), ("a", dt.date(1900, 1, 1), dt.date(2020, 1, 1), (3,)),
         ("a", dt.date(1900, 1, 1), dt.date(2020, 1, 1), (2,)), ("a", dt.date(1900, 1, 1), dt.date(2020, 1, 2), (0,))],
        "station STRING, obs_date DATE, arrival_day DATE, row STRUCT<line_no: INT>",
    )
    held = daily_archive.held_after_arrivals(rows)
    assert held._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = held.orderBy(F.asc_nulls_first("arrival_day")).select("held.line_no", "before.line_no").collect()
    assert [tuple(r) for r in found] == [(1, None), (3, 1), (3, 3)]
