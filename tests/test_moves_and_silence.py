"""Station moves, as-of lookups and alerts for silent stations."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from eraweave.operators.as_of import join_as_of
from eraweave.plans import long_term
from eraweave.plans.partner_moves import segment, station_moves
from eraweave.streaming import silence
from tests.test_small_archive import LAYOUT_SCHEMA, LAYOUTS, LINE_SCHEMA, P_NEW, T_NEW


def test_planted_moves_are_found_at_the_right_station_and_day(spark):
    # Made-up stations that share their weather; each has a level and a yearly cycle of its own.
    draw = np.random.default_rng(8)
    days = np.arange(3650)
    weather = 8 * np.sin(2 * np.pi * days / 365.25) + np.convolve(draw.normal(0, 2, len(days) + 9), np.ones(10) / 4, "valid")
    moves = {2: [(900, 1.2), (2400, -0.8)], 5: [(1500, -2.0)], 6: [(1600, 0.75)]}
    frames = []
    for station in range(1, 8):
        own = draw.uniform(-4, 4) + draw.uniform(0, 0.8) * np.cos(2 * np.pi * days / 365.25)
        value = weather + own + draw.normal(0, 0.8, len(days))
        for day, shift in moves.get(station, []):
            value[day:] += shift
        value[draw.random(len(days)) < 0.03] = np.nan
        frames.append(pd.DataFrame({"station_id": station, "obs_date": pd.Timestamp("2001-01-01") + pd.to_timedelta(days, "D"), "mean_temp": value.round(1)}))
    table = spark.createDataFrame(pd.concat(frames)).select(
        F.col("station_id").cast("long"), F.col("obs_date").cast("date"), F.when(~F.isnan("mean_temp"), F.col("mean_temp")).alias("mean_temp")
    )
    found = {(r.station_id, (r.moved_on - dt.date(2001, 1, 1)).days): r["shift"] for r in station_moves(table).collect()}
    planted = [(s, day, shift) for s, steps in moves.items() for day, shift in steps]
    assert len(found) == len(planted)
    for station, day, shift in planted:
        near = [v for (s, d), v in found.items() if s == station and abs(d - day) <= 30]
        assert len(near) == 1 and abs(near[0] - shift) < 0.3
    raised = table.withColumn("mean_temp", F.col("mean_temp") + F.when(F.col("station_id") == 5, 7.0).otherwise(0.0))
    again = {(r.station_id, (r.moved_on - dt.date(2001, 1, 1)).days) for r in station_moves(raised).collect()}
    assert again == set(found)
    assert station_moves(table.where("station_id < 3")).count() == 0
    assert station_moves(table.limit(0)).count() == 0


def test_segments_equal_trying_all_cuts():
    draw = np.random.default_rng(1)
    for _ in range(30):
        value, weight = draw.integers(0, 4, 9).astype(float), draw.integers(1, 4, 9).astype(float)

        def total(cuts, value=value, weight=weight):
            parts = [slice(a, b) for a, b in itertools.pairwise([0, *cuts, 9])]
            means = [np.average(value[p], weights=weight[p]) for p in parts]
            return sum((weight[p] * (value[p] - m) ** 2).sum() for p, m in zip(parts, means, strict=True)) + 2.5 * len(cuts)

        best = min(total(c) for n in range(9) for c in itertools.combinations(range(1, 9), n))
        assert abs(total(segment(value, weight, 2.5)) - best) < 1e-9


def test_as_of_join_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    versions = [(k, int(t), f"v{k}-{t}") for k in ("a", "b", None) for t in draw.choice(40, 12, replace=False)]
    requests = [(k, t, i) for i, (k, t) in enumerate(itertools.product(("a", "b", "c", None), range(-1, 41)))]
    found = join_as_of(
        spark.createDataFrame(requests, "k string, asked int, id int"), spark.createDataFrame(versions, "k string, since int, value string"), ["k"], "asked", "since"
    )
    expected = []
    for k, t, i in requests:
        own = [v for v in versions if v[0] == k]
        held = max((v[1:] for v in own if v[1] <= t), default=None)
        expected.append((i, held and held[1], len(own)))
    assert sorted((r.id, r.found and r.found.value, r.versions) for r in found.collect()) == expected


def test_archive_values_at_the_time_of_each_pressure_reading(spark, scratch):
    # Made-up deliveries: temperatures arrive before, with, between and after pressures of the same day, or never.
    at = [dt.datetime(2017, 1, k) for k in range(1, 8)]
    pressure = [(P_NEW, k, f"1990 6 {day} 100{k}.0", "s1", at[k]) for k, day in enumerate((1, 1, 2, 3, 1, 4))]
    temperature = [(T_NEW, k, f"1990 6 {day} {k}.0 1.0", "s1", at[k]) for k, day in ((1, 1), (3, 1), (2, 2), (6, 3))]
    spark.createDataFrame(LAYOUTS, LAYOUT_SCHEMA).write.parquet(f"{scratch}/layouts.parquet")
    for name, rows in (("pressure_lines", pressure), ("temperature_lines", temperature)):
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    found = long_term.archive_values_as_of(spark, scratch)
    assert sorted((r.obs_date.day, r.asked_at.day, r.readings and r.readings[0], r.status) for r in found.collect()) == [
        (1, 1, None, "later"), (1, 2, "1.0", "held"), (1, 5, "3.0", "held"), (2, 3, "2.0", "held"), (3, 4, None, "later"), (4, 6, None, "never"),
    ]
    con = duckdb.connect()
    for name in ("layouts", "pressure_lines", "temperature_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    expected = con.sql(long_term.ARCHIVE_VALUES_AS_OF_SQL).df()
    keys = ["station", "obs_date", "asked_at", "valid_from", "file_path", "status"]
    assert sorted_times(found.toPandas(), keys) == sorted_times(expected, keys)


def test_alerts_are_the_same_in_one_batch_or_many_and_after_a_restart(spark, scratch):
    # Made-up arrivals; files bring them out of order, some exactly 90 days apart.
    draw = np.random.default_rng(4)
    t0 = dt.datetime(2017, 1, 1, 12)
    arrivals = [(f"s{k % 6}", t0 + dt.timedelta(days=int(d))) for k, d in enumerate(draw.integers(0, 900, 60))]
    arrivals += [("s9", t0), ("s9", t0 + dt.timedelta(days=90)), ("s9", t0 + dt.timedelta(days=180, seconds=1)), (None, t0)]
    rows = [("f", k, "", station, at) for k, (station, at) in enumerate(arrivals)]
    for name, own in (("pressure", rows[::2]), ("temperature", rows[1::2])):
        for part in range(4):
            piece = spark.createDataFrame(own[part::4], LINE_SCHEMA).coalesce(1)
            piece.write.mode("append").parquet(os.path.join(scratch, f"{name}_lines.parquet"))
    expected = duck_alerts(scratch)
    keys = list(expected.columns)
    once = silence.silent_station_alerts(spark, scratch, out=os.path.join(scratch, "once")).toPandas()
    many = silence.silent_station_alerts(spark, scratch, out=os.path.join(scratch, "many"), max_files_per_trigger=1).toPandas()
    assert len(expected) > 5 and sorted_times(once, keys) == sorted_times(many, keys) == sorted_times(expected, keys)
    # More lines land after the stop: one ends a silence, one falls into another.
    late = [("f", 99, "", "s9", t0 + dt.timedelta(days=140)), ("f", 99, "", "s1", t0 + dt.timedelta(days=1200))]
    spark.createDataFrame(late, LINE_SCHEMA).write.mode("append").parquet(os.path.join(scratch, "pressure_lines.parquet"))
    again = silence.silent_station_alerts(spark, scratch, out=os.path.join(scratch, "many")).toPandas()
    assert sorted_times(again, keys) == sorted_times(duck_alerts(scratch), keys) != sorted_times(expected, keys)


def duck_alerts(root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("pressure_lines", "temperature_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    return con.sql(silence.SILENT_STATION_ALERTS_SQL).df()


def sorted_times(pdf: pd.DataFrame, keys: list[str]) -> list[tuple]:
    def told(value) -> str:
        if pd.isna(value):
            return ""
        return str(pd.Timestamp(value).tz_localize(None)) if isinstance(value, dt.date) else str(value)

    return sorted(tuple(told(v) for v in row) for row in pdf[keys].itertuples(index=False))
