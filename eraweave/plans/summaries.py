"""Percentiles of air pressure answered from small stored summaries.

A summary holds the days of one station and decade in order of pressure, cut into
stretches of equal length, and keeps of each stretch its middle value and how many
days it stands for.  Summaries are combined by putting their values together, so
neither order nor grouping matters.  A stretch misplaces at most half its days,
which keeps every answer within 0.5 % of the days of its exact rank.

The table is only ever added to.  Each renewal appends the summaries whose series
changed under the next version number, and readers take a summary's latest version.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.plans.long_term import continuous_pressure_series
from eraweave.sources.catalog import read_if_present, shared_dir

#: Stretches of a summary; each keeps two numbers.
STRETCHES = 490
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_SCHEMA = "station STRING, decade INT, days BIGINT, print DECIMAL(38,0), held ARRAY<STRUCT<value: DOUBLE, days: BIGINT>>, version INT"


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every summary under ``folder``; a series that is gone has 0 days."""
    kept = read_if_present(spark, folder, _SCHEMA)
    columns = [c for c in kept.columns if c not in ("station", "decade")]
    latest = kept.groupBy("station", "decade").agg(F.max_by(F.struct(*columns), "version").alias("latest"))
    return latest.select("station", "decade", "latest.*")


def summarise(days: DataFrame) -> DataFrame:
    """One summary per station and decade of rows with ``station``, ``decade`` and ``pressure_hpa``."""
    # A station has one value for each day of a decade.
    ordered = days.groupBy("station", "decade").agg(F.sort_array(F.collect_list("pressure_hpa")).alias("values"))
    n = F.size("values")
    length = F.ceil(n / STRETCHES).cast("int")

    def stretch(first):
        held = F.least(length, n - first)
        return F.struct(F.get("values", first + F.floor((held - 1) / 2).cast("int")).alias("value"), held.cast("long").alias("days"))

    return ordered.select("station", "decade", F.transform(F.sequence(F.lit(0), n - 1, length), stretch).alias("held"))


def renew_summaries(series: DataFrame, folder: str) -> int:
    """Bring the summaries under ``folder`` up to date with ``series`` and return how many were made anew.

    ``series`` holds ``station``, ``obs_date`` and ``pressure_hpa``, one row per station and day; rows without
    a pressure take no part.
    """
    spark = series.sparkSession
    days = series.where("pressure_hpa IS NOT NULL").select(
        "station", (F.floor(F.year("obs_date") / 10) * 10).cast("int").alias("decade"), "obs_date", "pressure_hpa"
    )
    # The sum of hashes tells whether any day of a series was added, changed or removed.
    prints = days.groupBy("station", "decade").agg(
        F.count("*").alias("days"), F.sum(F.xxhash64("obs_date", "pressure_hpa").cast("decimal(20,0)")).cast("decimal(38,0)").alias("print")
    )
    stored = stored_summaries(spark, folder)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    before = stored.select("station", "decade", F.col("days").alias("old_days"), F.col("print").alias("old_print"))
    changed = (
        prints.join(before, ["station", "decade"], "full")
        .withColumns({"days": F.coalesce("days", F.lit(0).cast("long")), "print": F.coalesce("print", F.lit(0).cast("decimal(38,0)"))})
        .where("old_days IS NULL OR days != old_days OR print != old_print")
        .select("station", "decade", "days", "print")
    )
    new = summarise(days.join(changed.select("station", "decade"), ["station", "decade"], "left_semi"))
    renewed = changed.join(new, ["station", "decade"], "left").withColumn("version", F.lit(version))
    renewed.write.mode("append").parquet(folder)
    return spark.read.schema(_SCHEMA).parquet(folder).where(F.col("version") == version).count()


def percentiles(summaries: DataFrame) -> DataFrame:
    """Days and pressure percentiles of every decade over all ``summaries`` together."""
    decades = summaries.where("days > 0").groupBy("decade").agg(F.sum("days").alias("days"))
    held = summaries.select("decade", F.explode("held").alias("h")).groupBy("decade", F.col("h.value").alias("value"))
    held = held.agg(F.sum("h.days").alias("held")).withColumn("about", F.floor("value"))
    # First the hectopascal in which a percentile lies, then its place there, so no task orders a whole decade.
    rough = held.groupBy("decade", "about").agg(F.sum("held").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("decade").orderBy("about"))
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(q).alias("q")) for name, q in QUANTILES.items()]))
    rank = F.ceil(F.col("asked.q") * F.col("days"))
    places = (
        rough.withColumn("upto", upto)
        .join(decades, "decade")
        .select("decade", "about", asked.alias("asked"), (F.col("upto") - F.col("held")).alias("below"), "upto", "days")
        .where((F.col("below") < rank) & (rank <= F.col("upto")))
        .select("decade", "about", "asked.name", (rank - F.col("below")).alias("rest"))
    )
    within = Window.partitionBy("decade", "name").orderBy("value")
    found = held.join(places, ["decade", "about"]).withColumn("upto", F.sum("held").over(within)).where("upto >= rest")
    answers = found.groupBy("decade").agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in QUANTILES])
    return decades.join(answers, "decade").select("decade", "days", *QUANTILES)


def stored_percentiles(spark: SparkSession, root: str, *, folder: str | None = None) -> DataFrame:
    """Low, middle and high air pressure per decade; the archive's summaries are renewed first where its series changed."""
    folder = folder or f"{shared_dir(spark)}/eraweave/pressure_summaries_{zlib.crc32(root.encode()):08x}"
    renew_summaries(continuous_pressure_series(spark, root), folder)
    return percentiles(stored_summaries(spark, folder))
