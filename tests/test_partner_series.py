"""Wrong dates, filled gaps and spatial patterns of the partner's daily means, on made-up stations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from eraweave.plans.long_gaps import fill_gaps
from eraweave.plans.patterns import patterns_of
from eraweave.plans.shifted import shifted_years

SCHEMA = "station_id long, obs_date date, mean_temp double"
FIRST = dt.date(2001, 1, 1)


def _network(stations: int, days: int) -> pd.DataFrame:
    """Shared weather, a level for each station and noise."""
    rng = np.random.default_rng(5)
    weather = 8 - 9 * np.cos(2 * np.pi * np.arange(days) / 365.25) + np.convolve(rng.normal(0, 2, days + 4), np.ones(5) / 2, "valid")
    frames = []
    for s in range(stations):
        values = np.round(weather + s + rng.normal(0, 0.4, days), 1)
        frames.append(pd.DataFrame({"station_id": s + 1, "obs_date": [FIRST + dt.timedelta(days=d) for d in range(days)], "mean_temp": values}))
    return pd.concat(frames, ignore_index=True)


def _rows(spark, pdf: pd.DataFrame):
    rows = [(int(s), d, None if pd.isna(v) else float(v)) for s, d, v in pdf.itertuples(index=False)]
    # Rows without a station, date or value say nothing.
    return spark.createDataFrame([*rows, (None, FIRST, 3.0), (1, None, 4.0), (99, FIRST, None)], SCHEMA)


def _expected_shifts(pdf: pd.DataFrame) -> dict:
    """Every lag of every station year, compared day by day."""
    change = {}
    held = {(s, d): v for s, d, v in pdf.itertuples(index=False) if not pd.isna(v)}
    for (s, d), v in held.items():
        if (s, d - dt.timedelta(days=1)) in held:
            change[s, d] = v - held[s, d - dt.timedelta(days=1)]
    stations, found = sorted({s for s, _ in held}), {}
    for s, year in {(s, d.year) for s, d in change}:
        best = None
        for lag in (0, -1, 1, -2, 2, -3, 3):
            pairs = []
            for (t, d), x in change.items():
                if t == s and d.year == year:
                    others = [change[o, d - dt.timedelta(days=lag)] for o in stations if o != s and (o, d - dt.timedelta(days=lag)) in change]
                    if others:
                        pairs.append((x, np.mean(others)))
            if len(pairs) >= 100:
                r = np.corrcoef(np.array(pairs).T)[0, 1]
                if best is None or r > best[1] + 1e-12:
                    best = (lag, r, len(pairs))
        if best and best[0]:
            found[s, year] = best
    return found


def test_a_year_dated_late_or_early_is_found(spark):
    pdf = _network(5, 800)
    year = pd.to_datetime(pdf.obs_date).dt.year
    late, early = (pdf.station_id == 2) & (year == 2001), (pdf.station_id == 4) & (year == 2002)
    pdf.loc[late, "obs_date"] += dt.timedelta(days=1)
    pdf.loc[early, "obs_date"] -= dt.timedelta(days=2)
    pdf = pdf.drop_duplicates(["station_id", "obs_date"])
    pdf = pdf[(np.arange(len(pdf)) % 37 != 0)]
    found = {(r.station_id, r.year): (r.lag, r.correlation, r.days) for r in shifted_years(_rows(spark, pdf)).collect()}
    assert found[2, 2001][0] == 1 and found[4, 2002][0] == -2
    expected = _expected_shifts(pdf)
    assert found.keys() == expected.keys()
    for key, (lag, r, days) in expected.items():
        assert found[key] == (lag, pytest.approx(r), days)
    warmer = pdf.assign(mean_temp=pdf.mean_temp + 7 * (pdf.station_id == 2))
    assert {(r.station_id, r.year, r.lag) for r in shifted_years(_rows(spark, warmer)).collect()} == {(*k, v[0]) for k, v in expected.items()}


def test_gaps_are_filled_from_other_stations(spark):
    pdf = _network(4, 900)
    day = np.tile(np.arange(900), 4)
    # Station 3 moved after 400 days; stations 1 and 3 lack whole months, and nobody measured on day 50.
    pdf.loc[(pdf.station_id == 3) & (day >= 400), "mean_temp"] += 1.5
    gap = ((pdf.station_id == 1) & (day < 120)) | ((pdf.station_id == 3) & (day >= 600) & (day < 700))
    shown = pdf.assign(mean_temp=pdf.mean_temp.mask(gap | (day == 50)))
    found = fill_gaps(_rows(spark, shown)).toPandas()
    assert not found.duplicated(["station_id", "obs_date"]).any() and found.estimate.notna().all()
    hidden = pdf[gap & (day != 50)].merge(found, on=["station_id", "obs_date"])
    assert len(hidden) == len(found) == gap.sum() - 1
    assert (hidden.estimate - hidden.mean_temp).abs().mean() < 0.6


def test_held_out_months_of_the_partner_are_filled_better_than_by_normals(spark, sf01):
    means = spark.read.parquet(f"{sf01}/partner_means.parquet").toPandas()
    means["month"] = pd.to_datetime(means.obs_date).dt.month
    months = means.groupby(["station_id", pd.to_datetime(means.obs_date).dt.to_period("M")]).ngroup()
    hide = np.isin(months, np.random.default_rng(3).permutation(months.max() + 1)[: months.max() // 10])
    rest = means[~hide]
    found = fill_gaps(_rows(spark, rest[["station_id", "obs_date", "mean_temp"]])).toPandas()
    normal = rest.groupby(["station_id", "month"]).mean_temp.mean().rename("normal").reset_index()
    held = means[hide].dropna().merge(found, on=["station_id", "obs_date"]).merge(normal, on=["station_id", "month"])
    assert len(held) > 500
    assert (held.estimate - held.mean_temp).abs().mean() <= 0.5 * (held.normal - held.mean_temp).abs().mean()


def test_patterns_equal_a_dense_decomposition(spark):
    pdf = _network(6, 1200)
    pdf = pdf[(pdf.station_id != 5) | (np.arange(len(pdf)) % 1200 > 500)]
    found = patterns_of(_rows(spark, pdf)).toPandas()
    at = pd.to_datetime(pdf.obs_date)
    monthly = pdf.assign(ym=at.dt.to_period("M"), month=at.dt.month)
    value = monthly.groupby(["station_id", "ym", "month"]).mean_temp.mean().reset_index()
    value = value.merge(monthly.groupby(["station_id", "month"]).mean_temp.mean().rename("normal").reset_index())
    matrix = value.assign(x=value.mean_temp - value.normal).pivot(index="ym", columns="station_id", values="x").fillna(0).to_numpy()
    _, strength, vectors = np.linalg.svd(matrix, full_matrices=False)
    assert sorted(found.pattern.unique()) == [1, 2, 3]
    for n, rows in found.sort_values("station_id").groupby("pattern"):
        expected = vectors[n - 1] * np.sign(vectors[n - 1][np.abs(vectors[n - 1]).argmax()])
        assert rows.weight.to_numpy() == pytest.approx(expected, abs=1e-8)
        assert rows["share"].iloc[0] == pytest.approx(strength[n - 1] ** 2 / (strength**2).sum())


def test_two_equal_stations_share_one_pattern_and_no_rows_give_none(spark):
    pdf = _network(1, 800)
    both = pd.concat([pdf, pdf.assign(station_id=2)])
    assert [(r.pattern, round(r.weight, 6), round(r.share, 6)) for r in patterns_of(_rows(spark, both)).collect()] == [(1, 0.707107, 1.0)] * 2
    nothing = spark.createDataFrame([], SCHEMA)
    assert patterns_of(nothing).count() == fill_gaps(nothing).count() == shifted_years(nothing).count() == 0
