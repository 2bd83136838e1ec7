"""Numeric views of the merged daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraweave.functions import reading_value

TEMPERATURE_READINGS = (
    "temperature_morn",
    "temperature_noon",
    "temperature_even",
    "temperature_min",
    "temperature_max",
    "temperature_mean",
)
PRESSURE_READINGS = (
    "pressure_morn",
    "temp_morn",
    "pressure_reduced_morn",
    "pressure_noon",
    "temp_noon",
    "pressure_reduced_noon",
    "pressure_even",
    "temp_even",
    "pressure_reduced_even",
)
SLOTS = ("morn", "noon", "even")


def typed_series(merged: DataFrame, readings: tuple[str, ...]) -> DataFrame:
    """Readings as DOUBLE: markers, sentinels and junk become NULL."""
    return merged.select(
        "station", "obs_date", "layout", *[reading_value(F.col(c)).alias(c) for c in readings]
    )


def with_daily_mean(typed_temperature: DataFrame) -> DataFrame:
    """Add ``daily_mean`` and its ``source``.

    The stated mean wins; otherwise the average of the three fixed-hour
    readings when all are present; otherwise NULL.
    """
    m, n, e = (F.col(c) for c in ("temperature_morn", "temperature_noon", "temperature_even"))
    stated = F.col("temperature_mean").isNotNull()
    three = m.isNotNull() & n.isNotNull() & e.isNotNull()
    return typed_temperature.withColumns(
        {
            "daily_mean": F.when(stated, F.col("temperature_mean")).when(three, (m + n + e) / 3.0),
            "source": F.when(stated, F.lit("stated")).when(three, F.lit("three_readings")).otherwise(F.lit("none")),
        }
    )


def daily_mean(typed_temperature: DataFrame) -> DataFrame:
    """One daily mean per station day: station, obs_date, daily_mean, source."""
    return with_daily_mean(typed_temperature).select("station", "obs_date", "daily_mean", "source")
