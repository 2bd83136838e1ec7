"""Percentiles from stored summaries against exact ranks, on made-up pressures."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from eraweave.plans.summaries import QUANTILES, percentiles, renew_summaries, stored_summaries

SCHEMA = "station string, obs_date date, pressure_hpa double"


def _series(seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for station, first, days, level in (("a", 1860, 7000, 1010), ("b", 1865, 3000, 985), ("c", 1869, 30, 1030)):
        start = dt.date(first, 1, 1)
        rows += [(station, start + dt.timedelta(days=d), round(float(p), 1)) for d, p in enumerate(rng.normal(level, 9, days))]
    return [*rows, ("a", dt.date(1900, 1, 1), None)]


def _check(rows: list[tuple], found) -> None:
    decades: dict[int, list[float]] = {}
    for _, day, pressure in rows:
        if pressure is not None:
            decades.setdefault(day.year // 10 * 10, []).append(pressure)
    assert {r.decade: r.days for r in found} == {k: len(v) for k, v in decades.items()}
    for row in found:
        values = np.sort(decades[row.decade])
        for name, q in QUANTILES.items():
            low, high = np.searchsorted(values, row[name], "left") + 1, np.searchsorted(values, row[name], "right")
            wanted, allowed = math.ceil(round(q * len(values), 9)), max(1, 0.005 * len(values))
            assert low <= high and low - allowed <= wanted <= high + allowed


def test_only_changed_series_are_summarised_again(spark, scratch):
    folder, rows = f"{scratch}/summaries", _series()
    assert renew_summaries(spark.createDataFrame(rows, SCHEMA), folder) == 5
    summaries = stored_summaries(spark, folder)
    assert max(2 * len(r.held) for r in summaries.collect()) <= 990
    _check(rows, percentiles(summaries).collect())
    assert renew_summaries(spark.createDataFrame(rows[::-1], SCHEMA), folder) == 0
    # A revised reading of station a in the 1860s; station c is withdrawn.
    changed = [(s, d, 700.0 if (s, d) == ("a", dt.date(1861, 5, 5)) else p) for s, d, p in rows if s != "c"]
    assert renew_summaries(spark.createDataFrame(changed, SCHEMA), folder) == 1 + len({d.year // 10 for s, d, _ in rows if s == "c"})
    _check(changed, percentiles(stored_summaries(spark, folder)).collect())


def test_no_series_gives_no_percentiles(spark, scratch):
    assert renew_summaries(spark.createDataFrame([], SCHEMA), f"{scratch}/none") == 0
    assert percentiles(stored_summaries(spark, f"{scratch}/none")).count() == 0
