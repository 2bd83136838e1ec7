"""Files stored under the wrong station, recognised by readings that another station's files share.

Readings of one day that agree to the last digit are rare between stations, so
they serve as an index: every day of a file looks up who else has just these
readings.  Only stations that agree on more than a handful of days are compared
further, and no file is ever held against all stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.functions import reading_value
from eraweave.operators.layouts import Dataset
from eraweave.operators.parse import parse_records
from eraweave.plans import series
from eraweave.sources.catalog import materialize
from eraweave.sources.tables import DATASETS, read_lines

#: Days that a file and a station must share before they are compared.
LEAST_DAYS = 20


def file_days(lines: DataFrame, ds: Dataset) -> DataFrame:
    """Each file's dated days whose readings are all numbers: layout, station, file_path, obs_date, numbers."""
    numbers = F.lit(None).cast("array<double>")
    for lay in ds.layouts:
        own = [reading_value(F.col(c)) for c in ds.reading_columns if lay.position(c) is not None]
        numbers = F.when(F.col("layout") == lay.name, F.array(*own)).otherwise(numbers)
    found = parse_records(lines, ds).where("NOT short AND obs_date IS NOT NULL").select(
        "layout", "station", "file_path", "obs_date", "line_no", numbers.alias("numbers")
    )
    whole = found.where(~F.exists("numbers", lambda x: x.isNull()))
    return whole.groupBy("layout", "station", "file_path", "obs_date").agg(F.max_by("numbers", "line_no").alias("numbers"))


def misfiled_files(days: DataFrame) -> DataFrame:
    """Files that do not fit their own station but another one, from rows as :func:`file_days` gives them.

    A file fits a station if other files of its layout there have at least 20 of its
    days, and over half of these with the same numbers.  One row for each
    station that fits, with ``own_days``, the days shared with the file's own station.
    """
    days = materialize(days, "file_days")
    files = [F.min("file_path").alias("first"), F.max("file_path").alias("last")]
    another = (F.col("first") != F.col("file_path")) | (F.col("last") != F.col("file_path"))

    def shared(rows: DataFrame, on: list[str]) -> DataFrame:
        """Rows joined with the stations where another file has the same ``on``."""
        held = days.groupBy(*on, F.col("station").alias("fits_station")).agg(*files)
        return rows.join(held, [*on, *(c for c in ("fits_station",) if c in rows.columns)]).where(another)

    equal = (
        shared(days.select("layout", "file_path", "obs_date", "numbers"), ["layout", "obs_date", "numbers"])
        .groupBy("file_path", "fits_station")
        .agg(F.count("*").alias("equal_days"))
    )
    equal = materialize(equal.where(F.col("equal_days") > LEAST_DAYS // 2), "equal_days")
    own = days.select("file_path", F.col("station").alias("filed_under")).distinct()
    other = equal.join(own, "file_path").where("fits_station != filed_under")
    # Files that resemble another station are also compared with their own.
    pairs = other.select("file_path", "fits_station").union(other.select("file_path", "filed_under")).distinct()
    common = (
        shared(days.select("layout", "file_path", "obs_date").join(pairs, "file_path"), ["layout", "obs_date"])
        .groupBy("file_path", "fits_station")
        .agg(F.count("*").alias("common_days"))
    )
    fitting = common.join(equal, ["file_path", "fits_station"], "left").join(own, "file_path").withColumn(
        "fits", (F.col("common_days") >= LEAST_DAYS) & (2 * F.coalesce("equal_days", F.lit(0)) > F.col("common_days"))
    )
    at_home = fitting.where("fits_station = filed_under").select("file_path", F.col("common_days").alias("own_days"), F.col("fits").alias("at_home"))
    return (
        fitting.where("fits AND fits_station != filed_under")
        .join(at_home, "file_path", "left")
        .where("at_home IS NULL OR NOT at_home")
        .select("file_path", "filed_under", "fits_station", "common_days", "equal_days", F.coalesce("own_days", F.lit(0)).alias("own_days"))
    )


def misfiled_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Misfiled files of both datasets."""
    frames = [file_days(read_lines(spark, root, name), series.dataset(spark, root, name)) for name in DATASETS]
    return misfiled_files(reduce(DataFrame.union, frames))
