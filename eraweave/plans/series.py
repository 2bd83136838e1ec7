"""The daily series every analysis starts from.

``records``   one parsed record per matched line (short lines flagged)
``accepted``  records of lines with enough tokens, as the tolerant loads keep
``merged``    one row per station day, the latest delivery winning
``typed``     the merged series with numeric readings
``daily``     one daily mean temperature per station day

All of these are lazy DataFrames over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.operators.layouts import Dataset, dataset_from_table
from eraweave.operators.merge import latest_per_day
from eraweave.operators.parse import parse_records
from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS, daily_mean, typed_series
from eraweave.sources.tables import read_layouts, read_lines


#: Session settings, one per dataset, that name the stored daily tables which reports shall read.
STORED_DAILY = "eraweave.daily."

_LAYOUT_CACHE: dict[tuple[str, str, str], Dataset] = {}


def dataset(spark: SparkSession, root: str, name: str) -> Dataset:
    """The dataset's layouts, read once per application and archive root.

    The layout table is configuration; re-reading it for every query would
    add a Spark job to each plan for nothing.
    """
    key = (spark.sparkContext.applicationId, root, name)
    if key not in _LAYOUT_CACHE:
        _LAYOUT_CACHE[key] = dataset_from_table(read_layouts(spark, root), name)
    return _LAYOUT_CACHE[key]


def records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every matched line parsed, short lines included and flagged."""
    return parse_records(read_lines(spark, root, name), dataset(spark, root, name))


def accepted(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Records of matched lines that hold all their layout's fields."""
    return records(spark, root, name).where(~F.col("short"))


def merged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One row per station day: the latest delivered record, verbatim tokens.

    Carries layout and received_at of the winning line besides the output
    columns.  Where the session setting ``eraweave.daily.<name>`` names a stored
    daily table (as the upserts write it), the series is read from there and no
    archive line is parsed.
    """
    stored = spark.conf.get(STORED_DAILY + name, None)
    if stored:
        return spark.table(stored)
    ds = dataset(spark, root, name)
    return latest_per_day(accepted(spark, root, name), list(ds.reading_columns), keep=["layout"])


def deliveries(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every delivered record of a station day, or the merged series where a stored daily table holds it."""
    stored = spark.conf.get(STORED_DAILY + name, None)
    return spark.table(stored) if stored else accepted(spark, root, name)


def typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    readings = PRESSURE_READINGS if name == "pressure" else TEMPERATURE_READINGS
    return typed_series(merged(spark, root, name), readings)


def typed_temperature(spark: SparkSession, root: str) -> DataFrame:
    return typed(spark, root, "temperature")


def typed_pressure(spark: SparkSession, root: str) -> DataFrame:
    return typed(spark, root, "pressure")


def daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature per station day (NULL where it cannot be taken)."""
    return daily_mean(typed_temperature(spark, root))


def daily_with_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean rows with a non-NULL mean."""
    return daily(spark, root).where(F.col("daily_mean").isNotNull())
