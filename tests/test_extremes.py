"""Return levels against a known distribution and made-up stations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from eraweave.plans.extremes import fitted_levels, levels_of


@pytest.mark.parametrize("k", [-0.15, 0.0, 0.2])
def test_levels_of_a_known_distribution_are_recovered(k):
    # Evenly spread quantiles stand for a very long record.
    def level(y):
        return 30 + 2 * (-np.log(y) if k == 0 else (1 - y**k) / k)

    p = (np.arange(20_000) + 0.5) / 20_000
    assert fitted_levels(level(-np.log(p))) == pytest.approx([level(-np.log(1 - 1 / t)) for t in (10, 50, 100)], abs=0.1)


def test_only_full_years_count(spark):
    # Made-up readings: one station with ten full years, one with nine, one whose years are all alike.
    rows = []
    for station, years in (("a", 11), ("b", 9), ("c", 10)):
        for year in range(years):
            days = 299 if station == "a" and year == 10 else 300
            high = 25.0 if station == "c" else 20.0 + year % 7
            rows += [(station, dt.date(1900 + year, 1, 1) + dt.timedelta(days=d), high - d % 5, None if station == "a" else -high) for d in range(days)]
    table = spark.createDataFrame(rows, "station string, obs_date date, temperature_max double, temperature_min double")
    found = {(r.station, r.kind, r.return_period): (r.years, r.level) for r in levels_of(table).collect()}
    assert {k[:2] for k in found} == {("a", "hot"), ("c", "hot"), ("c", "cold")} and len(found) == 9
    assert found["a", "hot", 50] == (10, pytest.approx(fitted_levels(np.array([20.0 + y % 7 for y in range(10)]))[1]))
    assert found["c", "hot", 100] == (10, 25.0) and found["c", "cold", 10] == (10, -25.0)
