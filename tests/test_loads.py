"""Loads, the catalog sink and the merged daily series against brute-force references."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eraweave.operators.parse import ShortLineError, output_columns
from eraweave.plans import catalog_jobs, daily, loads, series
from eraweave.sources.catalog import TableExistsError, read_table, write_table
from eraweave.sources.tables import read_lines
from tests.helpers import reference_merged, reference_rows, sorted_records

PRESSURE_COLS = [
    "station", "file_path", "line_no", "year", "month", "day", "pressure_morn", "temp_morn",
    "pressure_reduced_morn", "pressure_noon", "temp_noon", "pressure_reduced_noon", "pressure_even",
    "temp_even", "pressure_reduced_even", "obs_date",
]


@pytest.mark.parametrize("dataset", ["pressure", "temperature"])
def test_tolerant_load_matches_reference_sql(spark, sf01, dataset):
    got = loads.load_tolerant(spark, sf01, dataset)
    stored = read_table(spark, got.table, output_columns(series.dataset(spark, sf01, dataset))).toPandas()
    expected = reference_rows(sf01, dataset)
    assert list(stored.columns) == list(expected.columns)
    keys = list(expected.columns)
    assert sorted_records(stored, keys) == sorted_records(expected, keys)
    assert got.counts_match and got.input_rows == len(expected)
    # Law: stored rows plus rejects equal the matched lines.
    rejects = spark.table(got.reject_table).count()
    assert rejects == got.rejected_rows
    matched = series.records(spark, sf01, dataset).count()
    assert got.input_rows + rejects == matched


def test_strict_load_fails_on_short_line_and_writes_nothing(spark, sf001, scratch):
    location = os.path.join(scratch, "strict")
    with pytest.raises(ShortLineError) as err:
        loads.load_strict(spark, sf001, "pressure", table="strict_pressure", location=location)
    message = str(err.value)
    assert "layout pressure_" in message and "file archive/" in message and "line " in message
    assert not spark.catalog.tableExists("strict_pressure")


def test_load_all_reports_each_dataset(spark, sf001):
    audit = {r.dataset: r for r in loads.load_all(spark, sf001).collect()}
    assert set(audit) == {"pressure", "temperature"}
    for row in audit.values():
        # Both datasets of the test archive hold short lines, so both loads fail and are reported.
        assert row.status == "failed" and row.error and row.input_rows is None and row.counts_match is None


def test_sink_refuses_existing_table_and_overwrites_on_request(spark, scratch):
    df = spark.range(3).withColumn("v", F.lit("x"))
    location = os.path.join(scratch, "t")
    write_table(df, "sink_once", location)
    with pytest.raises(TableExistsError):
        write_table(df, "sink_once", location)
    write_table(df, "sink_once", location, mode="overwrite")
    assert spark.table("sink_once").count() == 3


def test_reconcile_flags_extra_stored_row(spark, scratch):
    df = spark.range(5)
    write_table(df, "reconciled", os.path.join(scratch, "r"))
    spark.range(1).write.mode("append").saveAsTable("reconciled")
    row = loads.reconcile(spark, 5, "reconciled").first()
    assert (row.input_rows, row.table_rows, row.counts_match) == (5, 6, False)


def test_partitioned_table_round_trip(spark, sf001, scratch):
    got = catalog_jobs.write_partitioned_pressure_table(spark, sf001, table="by_year", location=os.path.join(scratch, "by_year"))
    plain = loads.load_pressure_with_rejects(spark, sf001)
    assert got.dtypes == plain.dtypes
    assert sorted(got.collect()) == sorted(plain.collect())
    with pytest.raises(TableExistsError):
        catalog_jobs.write_partitioned_pressure_table(spark, sf001, table="by_year", location=os.path.join(scratch, "by_year"))
    again = catalog_jobs.write_partitioned_pressure_table(
        spark, sf001, table="by_year", location=os.path.join(scratch, "by_year"), mode="overwrite"
    )
    assert again.count() == plain.count()


@pytest.mark.parametrize("dataset", ["pressure", "temperature"])
def test_merged_series_matches_brute_force(spark, sf01, dataset):
    ds = series.dataset(spark, sf01, dataset)
    got = series.merged(spark, sf01, dataset).toPandas()
    expected = reference_merged(sf01, dataset)
    keys = ["station", "obs_date", "file_path", "line_no", *ds.reading_columns]
    assert sorted_records(got, keys) == sorted_records(expected, keys)


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    table, location = "merge_twice", os.path.join(scratch, "merge")
    first = daily.upsert_latest_pressure(spark, sf001, table=table, location=location)
    first_rows = sorted(first.collect())
    second = daily.upsert_latest_pressure(spark, sf001, table=table, location=location)
    assert sorted(second.collect()) == first_rows
    # Merging the files in two halves, in either order, gives the same table.
    lines = read_lines(spark, sf001, "pressure")
    ds = series.dataset(spark, sf001, "pressure")
    from eraweave.operators.merge import latest_per_day, merge_into
    from eraweave.operators.parse import parse_records

    recs = parse_records(lines, ds).where(~F.col("short"))
    early = recs.where(F.col("file_path") < "archive/station=stn1000010")
    late = recs.where(F.col("file_path") >= "archive/station=stn1000010")
    values = list(ds.reading_columns)
    a = merge_into(latest_per_day(late, values, ["layout"]), early, values, ["layout"])
    b = merge_into(latest_per_day(early, values, ["layout"]), late, values, ["layout"])
    cols = ["station", "obs_date", *values, "file_path", "line_no"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect()) == first_rows


def test_incremental_load_survives_a_stop(spark, sf001, scratch):
    ds = series.dataset(spark, sf001, "pressure")
    store = catalog_jobs.IncrementalStore(spark, os.path.join(scratch, "inc"))
    lines = read_lines(spark, sf001, "pressure")
    # A run that stopped after writing rows but before its commit marker.
    crashed = "crashed"
    recs = series.accepted(spark, sf001, "pressure")
    recs.select(*output_columns(ds)).write.parquet(store.path("rows", crashed))
    recs.select("file_path").distinct().write.parquet(store.path("files", crashed))
    assert store.rows(ds).count() == 0
    loaded = 0
    for _ in range(100):
        n = catalog_jobs.incremental_run(lines, ds, store, files_per_run=7)
        if n == 0:
            break
        loaded += n
    expected = loads.load_pressure_with_rejects(spark, sf001)
    got = store.rows(ds)
    assert got.count() == expected.count()
    assert sorted(got.collect()) == sorted(expected.collect())
    assert catalog_jobs.incremental_run(lines, ds, store) == 0


def test_folders_kept_open_leave_room_for_one_more(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with loads.open_files(spark, 2):
        # With two, a task would sort all rows that follow its first short line.
        assert int(spark.conf.get(setting)) == 3
    assert spark.conf.get(setting) == before


def test_partitioned_load_keeps_all_folders_of_a_task_open(spark, sf001, scratch, monkeypatch):
    opened = []
    monkeypatch.setattr(loads, "open_files", lambda spark, files, keep=loads.open_files: opened.append(files) or keep(spark, files))
    got = catalog_jobs.write_partitioned_pressure_table(spark, sf001, table="open_years", location=os.path.join(scratch, "open_years"))
    # With fewer, a task would sort its rows by folder, in memory that grows with them.
    assert opened[0] > got.select("year").distinct().count()
