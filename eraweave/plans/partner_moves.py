"""Unrecorded station moves in daily mean temperatures.

A station's values are the weather that all stations share, plus the station's own
level and yearly cycle, plus noise.  A move changes the level for good.  Weather and
levels are estimated in turn: the weather of a day is the median over the stations
of what their levels leave over, and a station's levels come from a segmentation
of what the weather leaves over.  A station that moves is outvoted by the others in the
median, so the step shows in its own series and not in theirs.

Every step takes the whole table once.  A station's series and the list of days are
bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize
from eraweave.sources.tables import read_archive_table

#: Smallest step reported, in degrees: moves of 0.7 and more, less what their estimates scatter.
LEAST_SHIFT = 0.55
#: What a further level must explain, in squared degrees summed over days.
LEVEL_COST = 30.0
#: Stations that must report on a day before its weather is known apart from their levels.
LEAST_STATIONS = 3
ROUNDS = 5
BIN_DAYS = 10
#: How far from its first estimate the day of a move is searched.
SEARCH_DAYS = 90


def _cycle(day: np.ndarray) -> np.ndarray:
    turn = 2 * np.pi * day[:, None] / 365.2425
    return np.hstack([np.cos(turn), np.sin(turn), np.cos(2 * turn), np.sin(2 * turn)])


def segment(value: np.ndarray, weight: np.ndarray, cost: float) -> list[int]:
    """Where new levels begin in a series, by dynamic programming over all ways to cut it.

    Minimises the weighted squared deviations from each stretch's mean plus
    ``cost`` for every cut.
    """
    w = np.concatenate(([0.0], np.cumsum(weight)))
    s = np.concatenate(([0.0], np.cumsum(weight * value)))
    best = np.zeros(len(value) + 1)
    begins = np.zeros(len(value) + 1, int)
    for end in range(1, len(value) + 1):
        # Squared values add up to the same for every way to cut, so only means count.
        total = best[:end] - (s[end] - s[:end]) ** 2 / (w[end] - w[:end]) + cost
        begins[end] = int(total.argmin())
        best[end] = total[begins[end]]
    cuts, end = [], len(value)
    while end:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1][1:]


def _fit(day: np.ndarray, value: np.ndarray, cuts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares levels between the cuts, and the yearly cycle that they share."""
    level = np.zeros((len(day), len(cuts) + 1))
    level[np.arange(len(day)), np.searchsorted(cuts, np.arange(len(day)), side="right")] = 1
    found = np.linalg.lstsq(np.hstack([level, _cycle(day)]), value, rcond=None)[0]
    return found[: len(cuts) + 1], _cycle(day) @ found[len(cuts) + 1 :]


def _sharpen(day: np.ndarray, rest: np.ndarray, cuts: list[int], levels: np.ndarray) -> list[int]:
    """Move each cut to the day that separates its two levels best."""
    out = []
    for k, cut in enumerate(cuts):
        low = max(np.searchsorted(day, day[cut] - SEARCH_DAYS), out[-1] + 1 if out else 1)
        high = min(np.searchsorted(day, day[cut] + SEARCH_DAYS), (cuts[k + 1] if k + 1 < len(cuts) else len(day)) - 1)
        if low >= high:
            out.append(cut)
            continue
        # Each day before the cut that lies nearer to the old level speaks for a later cut.
        gain = np.cumsum((rest[low:high] - levels[k + 1]) ** 2 - (rest[low:high] - levels[k]) ** 2)
        out.append(low + int(np.concatenate(([0.0], gain)).argmax()))
    return out


def find_levels(day: np.ndarray, value: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Cuts, levels and yearly cycle of one station's values without weather, by ascending day."""
    cuts: list[int] = []
    levels, cycle = _fit(day, value, cuts)
    bins, first, count = np.unique(day // BIN_DAYS, return_index=True, return_counts=True)
    for _ in range(3):
        rest = value - cycle
        cuts = [int(first[c]) for c in segment(np.add.reduceat(rest, first) / count, count.astype(float), LEVEL_COST)]
        levels, cycle = _fit(day, value, cuts)
        while cuts and np.abs(np.diff(levels)).min() < LEAST_SHIFT:
            cuts.pop(int(np.abs(np.diff(levels)).argmin()))
            levels, cycle = _fit(day, value, cuts)
        cuts = _sharpen(day, value - cycle, cuts, levels)
        levels, cycle = _fit(day, value, cuts)
    return cuts, levels, cycle


def _model(pdf: pd.DataFrame) -> pd.DataFrame:
    """A station's values with what its levels and yearly cycle leave over, and the steps between levels."""
    pdf = pdf.sort_values("day", ignore_index=True)
    known = pdf["weather"].notna().to_numpy()
    own, shift = np.full(len(pdf), pdf["value"].mean()), np.full(len(pdf), np.nan)
    if known.sum() > 8:
        day = pdf["day"].to_numpy(float)
        cuts, levels, _ = find_levels(day[known], (pdf["value"] - pdf["weather"]).to_numpy()[known])
        at = np.flatnonzero(known)[cuts]
        shift[at] = np.diff(levels)
        # The cycle is taken for all days, also those whose weather isn't known.
        rest = (pdf["value"] - pdf["weather"]).to_numpy()[known] - levels[np.searchsorted(cuts, np.arange(known.sum()), side="right")]
        cycle = np.linalg.lstsq(_cycle(day[known]), rest, rcond=None)[0]
        own = levels[np.searchsorted(at, np.arange(len(pdf)), side="right")] + _cycle(day) @ cycle
    return pd.DataFrame({"station_id": pdf["station_id"], "day": pdf["day"], "value": pdf["value"], "own": own, "shift": shift})


def station_moves(means: DataFrame) -> DataFrame:
    """When stations moved, and by how many degrees: ``station_id``, ``moved_on``, ``shift``.

    ``means`` holds ``station_id``, ``obs_date`` and ``mean_temp``.  Days without a value, and
    days on which fewer than three stations report, take no part; of
    repeated days the average counts.
    """
    values = means.where("station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp IS NOT NULL")
    values = values.groupBy("station_id", F.unix_date("obs_date").alias("day")).agg(F.avg("mean_temp").alias("value"))
    schema = "station_id BIGINT, day INT, value DOUBLE, own DOUBLE, shift DOUBLE"
    average = values.groupBy("station_id").agg(F.avg("value").alias("own"))
    modelled = materialize(values.join(average, "station_id"), "partner_values")
    for _ in range(ROUNDS):
        weather = modelled.groupBy("day").agg(F.median(F.col("value") - F.col("own")).alias("weather"), F.count("*").alias("stations"))
        weather = weather.where(F.col("stations") >= LEAST_STATIONS).select("day", "weather")
        # One row for each day of the calendar.
        known = modelled.select("station_id", "day", "value").join(F.broadcast(weather), "day", "left")
        modelled = materialize(known.groupBy("station_id").applyInPandas(_model, schema), "partner_levels")
    return modelled.where("shift IS NOT NULL AND NOT isnan(shift)").select(
        "station_id", F.date_from_unix_date("day").alias("moved_on"), "shift"
    )


def partner_station_moves(spark: SparkSession, root: str) -> DataFrame:
    """Unrecorded moves of the partner institute's stations."""
    return station_moves(read_archive_table(spark, root, "partner_means"))
