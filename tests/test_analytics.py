"""Climate and quality reports against pandas brute force on the same inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from eraweave.plans import climate, daily, quality, series
from tests.helpers import duck, sorted_records


@pytest.fixture(scope="module")
def typed_t(spark, sf01):
    pdf = daily.typed_temperature(spark, sf01).toPandas()
    pdf["obs_date"] = pd.to_datetime(pdf["obs_date"])
    m, n, e, mean = (pdf[c] for c in ("temperature_morn", "temperature_noon", "temperature_even", "temperature_mean"))
    three = m.notna() & n.notna() & e.notna()
    pdf["daily_mean"] = np.where(mean.notna(), mean, np.where(three, (m + n + e) / 3.0, np.nan))
    return pdf


def _frame(df) -> pd.DataFrame:
    pdf = df.toPandas()
    for c in pdf.columns:
        if c.endswith("date") or c in ("spell_start", "spell_end", "gap_start", "gap_end"):
            pdf[c] = pd.to_datetime(pdf[c])
    return pdf


def _runs(dates: pd.Series) -> list[list[pd.Timestamp]]:
    runs, current = [], []
    for d in sorted(dates):
        if current and (d - current[-1]).days == 1:
            current.append(d)
        else:
            if current:
                runs.append(current)
            current = [d]
    if current:
        runs.append(current)
    return runs


def test_daily_mean_rule(spark, sf01, typed_t):
    got = _frame(daily.daily_mean_temperature(spark, sf01))
    merged = got.merge(typed_t[["station", "obs_date", "daily_mean"]], on=["station", "obs_date"], suffixes=("", "_ref"))
    assert len(merged) == len(typed_t) == len(got)
    assert np.allclose(merged["daily_mean"].fillna(-1e9), merged["daily_mean_ref"].fillna(-1e9))
    assert set(got["source"]) <= {"stated", "three_readings", "none"}


def test_climatology(spark, sf01, typed_t):
    got = _frame(climate.monthly_temperature_climatology(spark, sf01))
    d = typed_t[typed_t["daily_mean"].notna()].copy()
    d["month"] = d["obs_date"].dt.month
    d["year"] = d["obs_date"].dt.year
    ref = d.groupby(["station", "month"]).agg(
        days=("daily_mean", "size"), mean_temp=("daily_mean", "mean"), stddev_temp=("daily_mean", "std"),
        min_temp=("daily_mean", "min"), max_temp=("daily_mean", "max"), years=("year", "nunique"),
    ).reset_index()
    keys = ["station", "month", "days", "mean_temp", "stddev_temp", "min_temp", "max_temp", "years"]
    assert sorted_records(got, keys) == sorted_records(ref, keys)


def test_missing_day_gaps(spark, sf01):
    got = _frame(quality.missing_day_gaps(spark, sf01))
    frames = []
    for name in ("pressure", "temperature"):
        recs = series.accepted(spark, sf01, name).where("obs_date IS NOT NULL").select("station", "obs_date").distinct().toPandas()
        recs["obs_date"] = pd.to_datetime(recs["obs_date"])
        for station, g in recs.groupby("station"):
            days = sorted(g["obs_date"])
            for a, b in zip(days, days[1:]):
                if (b - a).days > 1:
                    frames.append((name, station, a + pd.Timedelta(days=1), b - pd.Timedelta(days=1), (b - a).days - 1))
    ref = pd.DataFrame(frames, columns=["dataset", "station", "gap_start", "gap_end", "gap_days"])
    keys = list(ref.columns)
    assert sorted_records(got, keys) == sorted_records(ref, keys)


def test_warm_and_cold_spells(spark, sf01, typed_t):
    got_warm = _frame(climate.warm_spells(spark, sf01))
    got_cold = _frame(climate.cold_spells(spark, sf01))
    warm, cold = [], []
    for station, g in typed_t.groupby("station"):
        hot = g[g["temperature_max"] >= 25].set_index("obs_date")["temperature_max"]
        for run in _runs(hot.index.to_series()):
            if len(run) >= 3:
                warm.append((station, run[0], run[-1], len(run), hot.loc[run].max()))
        icy = g[g["daily_mean"] < -10].set_index("obs_date")["daily_mean"]
        for run in _runs(icy.index.to_series()):
            if len(run) >= 5:
                cold.append((station, run[0], run[-1], len(run), icy.loc[run].min()))
    ref_warm = pd.DataFrame(warm, columns=["station", "spell_start", "spell_end", "days", "peak"])
    ref_cold = pd.DataFrame(cold, columns=["station", "spell_start", "spell_end", "days", "lowest"])
    assert sorted_records(got_warm, list(ref_warm.columns)) == sorted_records(ref_warm, list(ref_warm.columns))
    assert sorted_records(got_cold, list(ref_cold.columns)) == sorted_records(ref_cold, list(ref_cold.columns))


def test_neighbour_day_reports(spark, sf01, typed_t):
    d = typed_t[typed_t["daily_mean"].notna()].set_index(["station", "obs_date"])["daily_mean"]
    lookup = d.to_dict()
    one = pd.Timedelta(days=1)
    spikes, fills = [], []
    for (station, day), v in lookup.items():
        p, n = lookup.get((station, day - one)), lookup.get((station, day + one))
        if p is not None and n is not None and abs(v - p) > 15 and abs(v - n) > 15:
            spikes.append((station, day, v, p, n))
        nxt = lookup.get((station, day + 2 * one))
        if nxt is not None and (station, day + one) not in lookup:
            fills.append((station, day + one, (v + nxt) / 2.0, True))
    got_spikes = _frame(climate.day_to_day_spikes(spark, sf01))
    got_fills = _frame(climate.fill_single_day_gaps(spark, sf01))
    ref_spikes = pd.DataFrame(spikes, columns=["station", "obs_date", "daily_mean", "previous_mean", "next_mean"])
    ref_fills = pd.DataFrame(fills, columns=["station", "obs_date", "daily_mean", "filled"])
    assert sorted_records(got_spikes, list(ref_spikes.columns)) == sorted_records(ref_spikes, list(ref_spikes.columns))
    assert sorted_records(got_fills, list(ref_fills.columns)) == sorted_records(ref_fills, list(ref_fills.columns))


def test_rankings_and_records(spark, sf01, typed_t):
    v = typed_t.assign(value=typed_t["temperature_max"].fillna(typed_t["daily_mean"]))
    v = v[v["value"].notna()].copy()
    v["rank"] = v.groupby("station")["value"].rank(method="min", ascending=False).astype(int)
    ref_top = v[v["rank"] <= 10][["station", "obs_date", "value", "rank"]]
    got_top = _frame(climate.top10_warmest_days(spark, sf01))
    assert sorted_records(got_top, list(ref_top.columns)) == sorted_records(ref_top, list(ref_top.columns))

    recs = []
    for station, g in typed_t[typed_t["temperature_max"].notna()].sort_values("obs_date").groupby("station"):
        best = None
        for day, tmax in zip(g["obs_date"], g["temperature_max"]):
            if best is None or tmax > best:
                recs.append((station, day, tmax, best))
            best = tmax if best is None else max(best, tmax)
    ref_rec = pd.DataFrame(recs, columns=["station", "obs_date", "temperature_max", "previous_record"])
    got_rec = _frame(climate.record_setting_days(spark, sf01))
    assert sorted_records(got_rec, list(ref_rec.columns)) == sorted_records(ref_rec, list(ref_rec.columns))


def test_rolling_mean(spark, sf01, typed_t):
    got = _frame(climate.rolling_30_day_mean_temperature(spark, sf01)).set_index(["station", "obs_date"])
    sample = typed_t.sample(n=min(300, len(typed_t)), random_state=1)
    for station, day in zip(sample["station"], sample["obs_date"]):
        g = typed_t[(typed_t["station"] == station) & (typed_t["obs_date"] > day - pd.Timedelta(days=30)) & (typed_t["obs_date"] <= day)]
        vals = g["daily_mean"].dropna()
        row = got.loc[(station, day)]
        assert row["days_used"] == len(vals)
        if len(vals):
            assert math.isclose(row["rolling_mean"], vals.mean(), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert pd.isna(row["rolling_mean"])


def test_percentiles_within_rank_tolerance(spark, sf01, typed_t):
    got = _frame(climate.approx_monthly_temperature_percentiles(spark, sf01))
    d = typed_t[typed_t["daily_mean"].notna()].copy()
    d["month"] = d["obs_date"].dt.month
    groups = {k: np.sort(g["daily_mean"].to_numpy()) for k, g in d.groupby(["station", "month"])}
    for row in got.itertuples(index=False):
        values = groups[(row.station, row.month)]
        assert row.days == len(values)
        tol = max(1, math.floor(0.01 * len(values)))
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            assert lo - tol <= target <= hi + tol


def test_approx_distinct_within_five_percent(spark, sf01):
    got = daily.approx_distinct_station_days(spark, sf01).toPandas()
    exact = quality.accepted_both(spark, sf01).where("obs_date IS NOT NULL").groupBy("dataset", "station").agg(
        {"obs_date": "count"}
    ).toPandas()
    con = duck(sf01)
    assert len(got) == len(exact)
    frames = []
    for name in ("pressure", "temperature"):
        frames.append(series.accepted(spark, sf01, name).where("obs_date IS NOT NULL").select("station", "obs_date").toPandas().assign(dataset=name))
    allrows = pd.concat(frames)
    ref = allrows.groupby(["dataset", "station"]).agg(days=("obs_date", "nunique"), rows=("obs_date", "size")).reset_index()
    m = got.merge(ref, on=["dataset", "station"])
    assert (m["rows_x"] == m["rows_y"]).all()
    assert (np.abs(m["distinct_days"] - m["days"]) <= 0.05 * m["days"]).all()
    con.close()


def test_sample_is_reproducible_and_sized(spark, sf01):
    a = quality.sample_records_for_review(spark, sf01, seed=11).toPandas()
    b = quality.sample_records_for_review(spark, sf01, seed=11).toPandas()
    assert sorted_records(a, list(a.columns)) == sorted_records(b, list(b.columns))
    assert not a.duplicated(["file_path", "line_no"]).any()
    sizes = quality.accepted_both(spark, sf01).groupBy("layout").count().toPandas().set_index("layout")["count"]
    for layout, n in sizes.items():
        k = (a["layout"] == layout).sum()
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 1


def test_line_quality_classes_sum_to_total(spark, sf01):
    got = quality.line_quality_report(spark, sf01).toPandas()
    classes = ["ok", "blank", "comment", "short", "surplus", "bad_date"]
    assert (got[classes].sum(axis=1) == got["total_lines"]).all()
    matched = sum(series.records(spark, sf01, n).count() for n in ("pressure", "temperature"))
    assert got["total_lines"].sum() == matched


def test_manifest_reconciliation_against_sql(spark, sf01):
    got = quality.manifest_reconciliation(spark, sf01).toPandas()
    ref = duck(sf01).sql(quality.MANIFEST_RECONCILIATION_SQL).df()
    keys = ["file_path", "announced", "landed", "issue"]
    assert sorted_records(got, keys) == sorted_records(ref, keys)
