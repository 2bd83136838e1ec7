"""Misfiled files against comparing every file with every station."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from eraweave.plans.misfiled import misfiled_files


def test_equals_comparing_all_files_with_all_stations(spark):
    # Made-up files: each repeats a stretch of its true station's readings, and some are filed elsewhere.
    draw = np.random.default_rng(6)
    truth = {(s, lay): draw.integers(0, 60, (150, 2)).astype(float) for s in range(5) for lay in "ab"}
    rows = []
    for f in range(60):
        true, lay, start, length = int(draw.integers(5)), "ab"[int(draw.integers(2))], int(draw.integers(100)), int(draw.integers(15, 60))
        filed = int(draw.integers(5)) if f % 4 == 0 else true
        for day in range(start, min(start + length, 150)):
            numbers = truth[true, lay][day] + (draw.random() < 0.2)
            rows.append((lay, f"s{filed}", f"file{f}", dt.date(1900, 1, 1) + dt.timedelta(days=day), [float(x) for x in numbers]))
    days = spark.createDataFrame(rows, "layout string, station string, file_path string, obs_date date, numbers array<double>")

    held, home = defaultdict(list), {}
    for lay, station, path, day, numbers in rows:
        held[lay, station, day].append((path, numbers))
        home[path] = station
    common, equal = defaultdict(int), defaultdict(int)
    for lay, _, path, day, numbers in rows:
        for station in {s for _, s, _, _, _ in rows}:
            others = [n for p, n in held.get((lay, station, day), []) if p != path]
            common[path, station] += bool(others)
            equal[path, station] += numbers in others
    fits = {k for k, n in common.items() if n >= 20 and 2 * equal[k] > n}
    expected = {(p, home[p], s, common[p, s], equal[p, s], common[p, home[p]]) for p, s in fits if (p, home[p]) not in fits}
    found = misfiled_files(days)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 3
    assert misfiled_files(days.limit(0)).count() == 0
