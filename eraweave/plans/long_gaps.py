"""Daily mean temperatures over gaps of any length, from what other stations measured.

Stations and days are factorised: a station's value is its own level plus its
response to a few numbers that describe the day.  Both sides are fitted in turn by
least squares.  Each fit needs only sums of products per station or per day, which
Spark adds up before any row is shuffled, so busy days and long series are no burden.
Stations that moved changed their level, so values from about the same time correct it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize
from eraweave.sources.tables import read_archive_table

#: Numbers that describe a day: one for stations of one region, more for networks across several climates.
FACTORS = 1
ROUNDS = 6
#: A station's level is corrected by what its values within so many days leave over,
#: as if further days of no deviation had been seen.
NEARBY_DAYS, CALM_DAYS = 180, 5
#: How strongly factors are drawn to 0 where few values speak for them.
STATION_RIDGE, DAY_RIDGE = 1.0, 0.1


def _solve(size: int, ridge: list[float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(size)
        for batch in batches:
            sums = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], 1)
            left = np.zeros((len(batch), size, size))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
            found = np.linalg.solve(left + np.diag(ridge), sums[:, len(upper[0]) :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["key", "fit"])

    return run


def least_squares(rows: DataFrame, key: str, x: list[Column], y: Column, ridge: list[float]) -> DataFrame:
    """(``key``, ``fit``): for every key the coefficients that best explain ``y`` by ``x``."""
    products = [F.sum(x[i] * x[j]) for i, j in zip(*np.triu_indices(len(x)), strict=True)]
    sums = rows.groupBy(F.col(key).cast("long").alias("key")).agg(
        *[c.alias(f"s{k}") for k, c in enumerate([*products, *[F.sum(v * y) for v in x]])]
    )
    return sums.mapInArrow(_solve(len(x), ridge), "key long, fit array<double>")


def fill_gaps(means: DataFrame, factors: int = FACTORS) -> DataFrame:
    """Estimates for all days on which a station has no value but another one has: ``station_id``, ``obs_date``, ``estimate``.

    ``means`` holds ``station_id``, ``obs_date`` and ``mean_temp``; rows without one of them take no part, and of
    repeated days the average counts.  Stations without any value get no estimates.
    """
    values = means.where("station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp IS NOT NULL")
    values = values.groupBy("station_id", F.unix_date("obs_date").alias("day")).agg(F.avg("mean_temp").alias("value"))
    values = materialize(values, "station_values")

    # A station starts with its average as level; its first responses only have to differ between stations.
    spread = [(F.pmod(F.xxhash64("station_id", F.lit(k)), F.lit(1000)) / 1000 - 0.5) * 0.2 for k in range(1, factors)]
    stations = values.groupBy("station_id").agg(F.avg("value").alias("level"))
    stations = stations.select(F.col("station_id").alias("key"), F.array("level", F.lit(1.0), *spread).alias("fit"))
    for _ in range(ROUNDS):
        held = values.join(stations.select(F.col("key").alias("station_id"), "fit"), "station_id")
        response = [F.get("fit", k) for k in range(1, factors + 1)]
        days = least_squares(held, "day", response, F.col("value") - F.get("fit", 0), [DAY_RIDGE] * factors)
        days = materialize(days, "day_factors")
        # One row for each day of the calendar.
        held = values.join(F.broadcast(days.select(F.col("key").cast("int").alias("day"), "fit")), "day")
        shown = [F.lit(1.0), *[F.get("fit", k) for k in range(factors)]]
        stations = materialize(
            least_squares(held, "station_id", shown, F.col("value"), [1e-9, *[STATION_RIDGE] * factors]), "station_factors"
        )

    span = values.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    every_day = F.explode(F.sequence(F.lit(span.first or 0), F.lit(span.last or 0)))
    parts = [F.get("own", k + 1) * F.get("fit", k) for k in range(factors)]
    fitted = (
        stations.select(F.col("key").alias("station_id"), F.col("fit").alias("own"), every_day.alias("day"))
        .join(F.broadcast(days.select(F.col("key").cast("int").alias("day"), "fit")), "day")
        .select("station_id", "day", (F.get("own", 0) + sum(parts[1:], parts[0])).alias("fitted"))
        .join(values, ["station_id", "day"], "left")
    )
    # A station's days are bounded by the calendar.
    nearby = Window.partitionBy("station_id").orderBy("day").rangeBetween(-NEARBY_DAYS, NEARBY_DAYS)
    left_over = F.col("value") - F.col("fitted")
    correction = F.coalesce(F.sum(left_over).over(nearby), F.lit(0.0)) / (F.count(left_over).over(nearby) + CALM_DAYS)
    return (
        fitted.withColumn("estimate", F.col("fitted") + correction)
        .where("value IS NULL")
        .select("station_id", F.date_from_unix_date("day").alias("obs_date"), "estimate")
    )


def fill_long_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperatures of the partner's stations where they have none."""
    return fill_gaps(read_archive_table(spark, root, "partner_means"))
