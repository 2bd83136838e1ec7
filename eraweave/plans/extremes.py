"""How extreme it gets at a station once in so many years, for building and safety rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.plans import series

RETURN_PERIODS = (10, 50, 100)
#: Days that a year and years that a station must have.
LEAST_DAYS, LEAST_YEARS = 300, 10
_EULER = 0.5772156649015329


def fitted_levels(extremes: np.ndarray, periods: tuple[int, ...] = RETURN_PERIODS) -> list[float]:
    """The levels reached once in each period, from a generalised extreme-value distribution fitted by L-moments."""
    x = np.sort(extremes)
    n, i = len(x), np.arange(len(x))
    b0, b1, b2 = x.mean(), (i * x).sum() / n / (n - 1), (i * (i - 1) * x).sum() / n / (n - 1) / (n - 2)
    l1, l2, l3 = b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0
    if x[0] == x[-1]:
        return [float(x[0])] * len(periods)
    c = 2 / (3 + l3 / l2) - math.log(2) / math.log(3)
    k = 7.8590 * c + 2.9554 * c * c
    rare = [-math.log(1 - 1 / t) for t in periods]
    if abs(k) < 1e-9:
        a = l2 / math.log(2)
        return [l1 - _EULER * a - a * math.log(y) for y in rare]
    g = math.gamma(1 + k)
    a = l2 * k / ((1 - 2**-k) * g)
    return [l1 - a * (1 - g) / k + a * (1 - y**k) / k for y in rare]


def _levels(pdf: pd.DataFrame) -> pd.DataFrame:
    sign = -1.0 if pdf["kind"].iloc[0] == "cold" else 1.0
    levels = [sign * v for v in fitted_levels(pdf["extreme"].to_numpy())]
    return pd.DataFrame(
        {"station": pdf["station"].iloc[0], "kind": pdf["kind"].iloc[0], "return_period": RETURN_PERIODS, "years": len(pdf), "level": levels}
    )


def levels_of(typed_temperature: DataFrame) -> DataFrame:
    """Hot and cold levels of every station with at least ten years of 300 readings or more."""
    by_year = typed_temperature.groupBy("station", F.year("obs_date").alias("year"))
    frames = [
        by_year.agg(F.max(value).alias("extreme"), F.count(value).alias("days")).withColumn("kind", F.lit(kind))
        for kind, value in (("hot", F.col("temperature_max")), ("cold", -F.col("temperature_min")))
    ]
    yearly = frames[0].union(frames[1]).where(F.col("days") >= LEAST_DAYS)
    enough = yearly.groupBy("station", "kind").agg(F.count("*").alias("held")).where(F.col("held") >= LEAST_YEARS)
    # A station has one value for each year of the calendar.
    return yearly.join(enough.select("station", "kind"), ["station", "kind"], "left_semi").groupBy("station", "kind").applyInPandas(
        _levels, "station STRING, kind STRING, return_period INT, years BIGINT, level DOUBLE"
    )


def return_levels(spark: SparkSession, root: str) -> DataFrame:
    """How hot and how cold it gets at each station once in 10, 50 and 100 years."""
    return levels_of(series.typed_temperature(spark, root))
