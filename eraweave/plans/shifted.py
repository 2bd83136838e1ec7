"""Station years whose values are dated some days early or late, a common copying error.

Neighbouring stations warm up and cool down on the same days.  A year of a station
whose day-to-day changes fit the others' changes best at another lag than 0 was
dated wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How many days a value may be dated early or late, and the days that a comparison needs.
MOST_DAYS_OFF = 3
LEAST_DAYS = 100


def shifted_years(means: DataFrame) -> DataFrame:
    """Station years dated wrongly: ``station_id``, ``year``, ``lag`` (positive: dated late), ``correlation``, ``days``.

    ``means`` holds ``station_id``, ``obs_date`` and ``mean_temp``.  A day counts where the day
    before has a value as well; of repeated days the average counts, and rows
    without a station, date or value take no part.  Between equal correlations
    the lag nearest 0 wins, then the smaller.
    """
    lags = range(-MOST_DAYS_OFF, MOST_DAYS_OFF + 1)
    values = means.where("station_id IS NOT NULL AND obs_date IS NOT NULL AND mean_temp IS NOT NULL")
    values = values.groupBy("station_id", F.unix_date("obs_date").alias("day")).agg(F.avg("mean_temp").alias("value"))

    # A station's days are bounded by the calendar.
    by_day = Window.partitionBy("station_id").orderBy("day")

    def on(column: str, days_before: int):
        return F.max(column).over(by_day.rangeBetween(-days_before, -days_before))

    changes = values.select("station_id", "day", (F.col("value") - on("value", 1)).alias("x")).where("x IS NOT NULL")
    network = changes.groupBy("day").agg(F.sum("x").alias("total"), F.count("*").alias("stations"))
    # One row for each day of the calendar, with the network's changes at every lag beside it.
    beside = (
        network.withColumn("lag", F.explode(F.array(*map(F.lit, lags))))
        .groupBy((F.col("day") + F.col("lag")).alias("day"))
        .agg(*[F.max(F.when(F.col("lag") == k, F.struct("total", "stations"))).alias(f"network{k}") for k in lags])
    )
    own = changes.select("*", *[on("x", k).alias(f"own{k}") for k in lags]).join(F.broadcast(beside), "day")
    found = []
    for k in lags:
        others = F.col(f"network{k}.stations") - F.col(f"own{k}").isNotNull().cast("int")
        rest = F.col(f"network{k}.total") - F.coalesce(f"own{k}", F.lit(0.0))
        y = F.when(others > 0, rest / others)
        found.append(
            F.struct(
                F.corr(F.when(y.isNotNull(), F.col("x")), y).alias("correlation"),
                F.lit(-abs(k)).alias("nearness"),
                F.lit(-k).alias("order"),
                F.count(y).alias("days"),
            )
        )
    best = F.array_max(
        F.filter("found", lambda f: (f["days"] >= LEAST_DAYS) & f["correlation"].isNotNull() & ~F.isnan(f["correlation"]))
    )
    return (
        own.groupBy("station_id", F.year(F.date_from_unix_date("day")).alias("year"))
        .agg(F.array(*found).alias("found"))
        .select("station_id", "year", best.alias("best"))
        .select("station_id", "year", (-F.col("best.order")).alias("lag"), "best.correlation", "best.days")
        .where("lag != 0")
    )
