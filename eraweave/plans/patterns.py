"""The few spatial patterns behind most of the month-to-month temperature variation.

The patterns are the right singular vectors of a matrix of monthly anomalies with a
row per month and a column per station.  The calendar bounds the months but
nothing bounds the stations, so the matrix's products are summed month by month on
the executors, and only that small square matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize
from eraweave.sources.tables import read_archive_table

PATTERNS = 3
#: Squared singular values below this part of the greatest are rounding errors of 0.
LEAST_PART = 1e-12
#: Stations whose products are summed at once.
_STATIONS = 1000


def monthly_anomalies(means: DataFrame) -> DataFrame:
    """Each station's monthly average less that of all its values in the same calendar month."""
    sums = (
        means.where("station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp IS NOT NULL")
        .groupBy("station_id", (F.year("obs_date") * 12 + F.month("obs_date") - 1).alias("month"))
        .agg(F.sum("mean_temp").alias("total"), F.count("*").alias("days"))
    )
    normals = sums.groupBy("station_id", (F.col("month") % 12).alias("of_year")).agg(
        (F.sum("total") / F.sum("days")).alias("normal")
    )
    joined = sums.withColumn("of_year", F.col("month") % 12).join(normals, ["station_id", "of_year"])
    return joined.select("station_id", "month", (F.col("total") / F.col("days") - F.col("normal")).alias("anomaly"))


def _month_products(months: np.ndarray):
    """Sums of products between months over a partition's stations, as rows of (i, j, product) with i <= j."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(months), len(months)))
        for batch in batches:
            for at in range(0, len(batch), _STATIONS):
                part = batch.column(0).slice(at, _STATIONS)
                station = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                month, anomaly = (c.to_numpy() for c in part.flatten().flatten())
                dense = np.zeros((len(part), len(months)))
                dense[station, np.searchsorted(months, month)] = anomaly
                total += dense.T @ dense
        i, j = np.nonzero(np.triu(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])

    return run


def patterns_of(means: DataFrame, patterns: int = PATTERNS) -> DataFrame:
    """The strongest patterns: ``pattern`` (from 1), ``station_id``, ``weight`` and the pattern's ``share``.

    ``means`` holds ``station_id``, ``obs_date`` and ``mean_temp``; rows without one of them take no part.
    A month without values of a station counts as an anomaly of 0.  Squared
    weights of a pattern add up to 1, and its greatest weight is positive.
    There are fewer patterns where fewer explain anything.
    """
    spark = means.sparkSession
    anomalies = materialize(monthly_anomalies(means), "anomalies")
    months = np.array(sorted(r.month for r in anomalies.select("month").distinct().collect()), dtype=np.int64)
    products = (
        anomalies.groupBy("station_id")
        .agg(F.collect_list(F.struct("month", "anomaly")).alias("held"))
        .select("held")
        .mapInArrow(_month_products(months), "i long, j long, product double")
        .groupBy("i", "j")
        .agg(F.sum("product").alias("product"))
    )
    square = np.zeros((len(months), len(months)))
    for row in products.toLocalIterator():
        square[row.i, row.j] = square[row.j, row.i] = row["product"]
    explained, vectors = np.linalg.eigh(square)
    strongest = [k for k in np.argsort(-explained, kind="stable")[:patterns] if explained[k] > LEAST_PART * explained.max()]
    rows = [
        (n, int(month), float(vectors[at, k]), float(explained[k] / np.trace(square)))
        for n, k in enumerate(strongest, 1)
        for at, month in enumerate(months)
    ]
    in_time = spark.createDataFrame(rows, "pattern int, month int, strength double, share double")
    # At most three rows for each month of the calendar.
    weights = (
        anomalies.join(F.broadcast(in_time), "month")
        .groupBy("pattern", "share", "station_id")
        .agg(F.sum(F.col("anomaly") * F.col("strength")).alias("weight"))
    )
    weights = materialize(weights, "pattern_weights")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    scale = weights.groupBy("pattern").agg(length.alias("length"))
    weights = weights.join(F.broadcast(scale), "pattern").withColumn("weight", F.col("weight") / F.col("length"))
    # Sizes that differ by rounding errors only are equal.
    greatest = F.max_by(F.signum("weight"), F.struct(F.round(F.abs("weight"), 9), -F.col("station_id")))
    signs = weights.groupBy("pattern").agg(greatest.alias("sign"))
    return weights.join(F.broadcast(signs), "pattern").select(
        "pattern", "station_id", (F.col("weight") * F.col("sign")).alias("weight"), "share"
    )


def weather_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The three strongest patterns of monthly temperature anomalies over the partner's stations."""
    return patterns_of(read_archive_table(spark, root, "partner_means"))
