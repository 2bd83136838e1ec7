"""Climate statistics over the merged daily series.

Inputs are one row per station day, so a station holds at most one row per
calendar day of 1756-2017 (under 100,000 rows) however much archive text is
loaded.  Windows partitioned by station are therefore bounded, even for the
station that dominates the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.operators.typed import SLOTS, with_daily_mean
from eraweave.plans import series
from eraweave.plans.daily import DAILY_MEAN_TEMPERATURE_SQL, TYPED_PRESSURE_SQL, TYPED_TEMPERATURE_SQL


# Reference SQL (DuckDB) for the statistics below, over the typed series.
_WITH_MEAN = f"""
SELECT t.*, d.daily_mean FROM ({TYPED_TEMPERATURE_SQL}) AS t JOIN ({DAILY_MEAN_TEMPERATURE_SQL}) AS d USING (station, obs_date)
"""
MONTHLY_TEMPERATURE_CLIMATOLOGY_SQL = f"""
SELECT station, month(obs_date) AS month, count(*) AS days, avg(daily_mean) AS mean_temp,
       stddev_samp(daily_mean) AS stddev_temp, min(daily_mean) AS min_temp, max(daily_mean) AS max_temp,
       count(DISTINCT year(obs_date)) AS years
FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS d WHERE daily_mean IS NOT NULL GROUP BY 1, 2
"""
ANNUAL_TEMPERATURE_SUMMARY_SQL = f"""
SELECT station, year(obs_date) AS year, count(daily_mean) AS days_with_mean, avg(daily_mean) AS annual_mean,
       min(temperature_min) AS lowest_min, max(temperature_max) AS highest_max
FROM ({_WITH_MEAN}) AS t GROUP BY 1, 2
"""
FROST_DAYS_PER_YEAR_SQL = f"""
SELECT station, year(obs_date) AS year, count(*) FILTER (WHERE temperature_min < 0) AS frost_days,
       count(*) FILTER (WHERE temperature_max < 0) AS ice_days,
       count(temperature_min) AS days_with_min, count(temperature_max) AS days_with_max
FROM ({TYPED_TEMPERATURE_SQL}) AS t GROUP BY 1, 2
HAVING count(temperature_min) + count(temperature_max) > 0
"""
GROWING_DEGREE_DAYS_SQL = f"""
SELECT station, year(obs_date) AS year, sum(greatest(daily_mean - 5, 0)) AS gdd, count(*) AS days
FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS d WHERE daily_mean IS NOT NULL GROUP BY 1, 2
"""
DIURNAL_RANGE_MONTHLY_SQL = f"""
SELECT station, year(obs_date) AS year, month(obs_date) AS month, count(*) AS days,
       avg(temperature_max - temperature_min) AS mean_range
FROM ({TYPED_TEMPERATURE_SQL}) AS t WHERE temperature_min IS NOT NULL AND temperature_max IS NOT NULL GROUP BY 1, 2, 3
"""
MONTHLY_PRESSURE_STATS_SQL = f"""
SELECT station, layout, year(obs_date) AS year, month(obs_date) AS month, count(*) AS days,
       avg(pressure_morn) AS mean_pressure, min(pressure_morn) AS min_pressure, max(pressure_morn) AS max_pressure
FROM ({TYPED_PRESSURE_SQL}) AS t WHERE pressure_morn IS NOT NULL GROUP BY 1, 2, 3, 4
"""

_DAILY = f"SELECT * FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS d WHERE daily_mean IS NOT NULL"
STATION_COVERAGE_SUMMARY_SQL = f"""
SELECT dataset, station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS observed_days,
       CAST(max(obs_date) - min(obs_date) + 1 AS BIGINT) AS span_days,
       count(*) / (max(obs_date) - min(obs_date) + 1) AS coverage
FROM (SELECT 'pressure' AS dataset, station, obs_date FROM ({TYPED_PRESSURE_SQL}) AS p
      UNION ALL SELECT 'temperature', station, obs_date FROM ({TYPED_TEMPERATURE_SQL}) AS t) AS m
GROUP BY 1, 2
"""
YEARLY_COMPLETENESS_SQL = f"""
SELECT dataset, station, year, count(*) AS observed_days, count(*) FILTER (WHERE usable) AS usable_days,
       CAST(dayofyear(make_date(year, 12, 31)) AS INTEGER) AS days_in_year,
       count(*) FILTER (WHERE usable) / dayofyear(make_date(year, 12, 31)) AS completeness
FROM (SELECT 'pressure' AS dataset, station, CAST(year(obs_date) AS INTEGER) AS year, pressure_morn IS NOT NULL AS usable FROM ({TYPED_PRESSURE_SQL}) AS p
      UNION ALL SELECT 'temperature', station, CAST(year(obs_date) AS INTEGER), daily_mean IS NOT NULL FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS t) AS u
GROUP BY 1, 2, 3
"""
PRESSURE_TEMPERATURE_DAILY_SQL = f"""
SELECT p.station, p.obs_date, p.pressure_morn, t.daily_mean
FROM ({TYPED_PRESSURE_SQL}) AS p JOIN ({DAILY_MEAN_TEMPERATURE_SQL}) AS t USING (station, obs_date)
"""
DAY_TO_DAY_SPIKES_SQL = f"""
SELECT d.station, d.obs_date, d.daily_mean, p.daily_mean AS previous_mean, n.daily_mean AS next_mean
FROM ({_DAILY}) AS d
JOIN ({_DAILY}) AS p ON p.station = d.station AND p.obs_date = d.obs_date - 1
JOIN ({_DAILY}) AS n ON n.station = d.station AND n.obs_date = d.obs_date + 1
WHERE abs(d.daily_mean - p.daily_mean) > 15 AND abs(d.daily_mean - n.daily_mean) > 15
"""
FILL_SINGLE_DAY_GAPS_SQL = f"""
SELECT p.station, CAST(p.obs_date + 1 AS DATE) AS obs_date, (p.daily_mean + n.daily_mean) / 2 AS daily_mean, true AS filled
FROM ({_DAILY}) AS p JOIN ({_DAILY}) AS n ON n.station = p.station AND n.obs_date = p.obs_date + 2
WHERE NOT EXISTS (SELECT 1 FROM ({_DAILY}) AS m WHERE m.station = p.station AND m.obs_date = p.obs_date + 1)
"""
RECORD_SETTING_DAYS_SQL = f"""
SELECT station, obs_date, temperature_max, previous_record FROM (
    SELECT station, obs_date, temperature_max,
           max(temperature_max) OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM ({TYPED_TEMPERATURE_SQL}) AS t WHERE temperature_max IS NOT NULL) AS r
WHERE previous_record IS NULL OR temperature_max > previous_record
"""
TOP10_WARMEST_DAYS_SQL = f"""
SELECT station, obs_date, value, CAST(rank AS INTEGER) AS rank FROM (
    SELECT station, obs_date, value, rank() OVER (PARTITION BY station ORDER BY value DESC) AS rank
    FROM (SELECT station, obs_date, coalesce(temperature_max, daily_mean) AS value FROM ({_WITH_MEAN}) AS w) AS v
    WHERE value IS NOT NULL) AS r
WHERE rank <= 10
"""
ROLLING_30_DAY_MEAN_TEMPERATURE_SQL = f"""
SELECT a.station, a.obs_date, avg(b.daily_mean) AS rolling_mean, CAST(count(b.daily_mean) AS INTEGER) AS days_used
FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS a
LEFT JOIN ({DAILY_MEAN_TEMPERATURE_SQL}) AS b
  ON b.station = a.station AND b.obs_date BETWEEN a.obs_date - 29 AND a.obs_date
GROUP BY 1, 2
"""
INTERNAL_CONSISTENCY_VIOLATIONS_SQL = f"""
SELECT station, obs_date, column_name, value, temperature_min, temperature_max FROM (
    SELECT station, obs_date, 'temperature_min' AS column_name, temperature_min AS value, temperature_min, temperature_max,
           temperature_min > temperature_max AS bad FROM ({TYPED_TEMPERATURE_SQL}) AS t
    UNION ALL SELECT station, obs_date, 'temperature_morn', temperature_morn, temperature_min, temperature_max,
           temperature_morn < temperature_min OR temperature_morn > temperature_max FROM ({TYPED_TEMPERATURE_SQL}) AS t
    UNION ALL SELECT station, obs_date, 'temperature_noon', temperature_noon, temperature_min, temperature_max,
           temperature_noon < temperature_min OR temperature_noon > temperature_max FROM ({TYPED_TEMPERATURE_SQL}) AS t
    UNION ALL SELECT station, obs_date, 'temperature_even', temperature_even, temperature_min, temperature_max,
           temperature_even < temperature_min OR temperature_even > temperature_max FROM ({TYPED_TEMPERATURE_SQL}) AS t
    UNION ALL SELECT station, obs_date, 'temperature_mean', temperature_mean, temperature_min, temperature_max,
           temperature_mean < temperature_min OR temperature_mean > temperature_max FROM ({TYPED_TEMPERATURE_SQL}) AS t
) AS c
WHERE temperature_min IS NOT NULL AND temperature_max IS NOT NULL AND value IS NOT NULL AND bad
"""
PRESSURE_REDUCTION_OFFSETS_SQL = f"""
SELECT station, CAST(month(obs_date) AS INTEGER) AS month, slot, count(*) AS examples,
       avg(pressure - pressure_reduced) AS mean_offset, avg(temp) AS mean_temp
FROM (
    SELECT station, obs_date, 'morn' AS slot, pressure_morn AS pressure, temp_morn AS temp, pressure_reduced_morn AS pressure_reduced
    FROM ({TYPED_PRESSURE_SQL}) AS t WHERE layout = 'pressure_1859'
    UNION ALL SELECT station, obs_date, 'noon', pressure_noon, temp_noon, pressure_reduced_noon
    FROM ({TYPED_PRESSURE_SQL}) AS t WHERE layout = 'pressure_1859'
    UNION ALL SELECT station, obs_date, 'even', pressure_even, temp_even, pressure_reduced_even
    FROM ({TYPED_PRESSURE_SQL}) AS t WHERE layout = 'pressure_1859'
) AS s
WHERE pressure IS NOT NULL AND pressure_reduced IS NOT NULL
GROUP BY 1, 2, 3
"""

YEARLY_EXTREME_DAYS_SQL = f"""
WITH d AS (SELECT *, CAST(year(obs_date) AS INTEGER) AS year,
                  max(daily_mean) OVER (PARTITION BY station, year(obs_date)) AS hi,
                  min(daily_mean) OVER (PARTITION BY station, year(obs_date)) AS lo
           FROM ({_DAILY}) AS x)
SELECT station, year, 'warmest' AS kind, obs_date, daily_mean FROM d WHERE daily_mean = hi
UNION ALL
SELECT station, year, 'coldest', obs_date, daily_mean FROM d WHERE daily_mean = lo
"""


def _spells_sql(days: str, value: str, name: str, agg: str, min_days: int) -> str:
    return f"""
WITH i AS (SELECT station, obs_date, {value} AS v,
                  obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS island
           FROM ({days}) AS d)
SELECT station, min(obs_date) AS spell_start, max(obs_date) AS spell_end, CAST(count(*) AS INTEGER) AS days, {agg}(v) AS {name}
FROM i GROUP BY station, island HAVING count(*) >= {min_days}
"""


WARM_SPELLS_SQL = _spells_sql(
    f"SELECT * FROM ({TYPED_TEMPERATURE_SQL}) AS t WHERE temperature_max >= 25", "temperature_max", "peak", "max", 3
)
COLD_SPELLS_SQL = _spells_sql(
    f"SELECT * FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS d WHERE daily_mean < -10", "daily_mean", "lowest", "min", 5
)
LARGEST_PRESSURE_DROPS_SQL = f"""
WITH p AS (SELECT station, obs_date, layout, pressure_morn FROM ({TYPED_PRESSURE_SQL}) AS t WHERE pressure_morn IS NOT NULL),
     d AS (SELECT c.station, c.obs_date, c.layout, q.pressure_morn - c.pressure_morn AS "drop"
           FROM p AS c JOIN p AS q ON q.station = c.station AND q.obs_date = c.obs_date - 1 AND q.layout = c.layout)
SELECT station, obs_date, layout, "drop", CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY station ORDER BY "drop" DESC) AS rank FROM d) AS r WHERE rank <= 10
"""
DAILY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH d AS (SELECT station, obs_date, daily_mean,
                  avg(daily_mean) OVER (PARTITION BY station, month(obs_date)) AS m,
                  stddev_samp(daily_mean) OVER (PARTITION BY station, month(obs_date)) AS sd
           FROM ({_DAILY}) AS x)
SELECT station, obs_date, daily_mean, daily_mean - m AS anomaly,
       CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (daily_mean - m) / sd END AS z_score
FROM d
"""
ANNUAL_MEAN_TREND_SQL = f"""
SELECT station, count(*) AS years, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       10 * regr_slope(annual_mean, year) AS slope_per_decade, regr_intercept(annual_mean, year) AS intercept
FROM ({ANNUAL_TEMPERATURE_SUMMARY_SQL}) AS a WHERE days_with_mean >= 300
GROUP BY station HAVING count(*) >= 10
"""


def _day_number(c: str = "obs_date") -> Column:
    return F.unix_date(F.col(c))


def _typed_with_mean(spark: SparkSession, root: str) -> DataFrame:
    return with_daily_mean(series.typed_temperature(spark, root))


# ---------------------------------------------------------------- frame-level


def climatology(daily: DataFrame) -> DataFrame:
    """Monthly normals per station from rows with a non-NULL daily_mean."""
    return daily.groupBy("station", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("daily_mean").alias("mean_temp"),
        F.stddev_samp("daily_mean").alias("stddev_temp"),
        F.min("daily_mean").alias("min_temp"),
        F.max("daily_mean").alias("max_temp"),
        F.countDistinct(F.year("obs_date")).alias("years"),
    )


def annual_summary(typed_with_mean: DataFrame) -> DataFrame:
    return typed_with_mean.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count("daily_mean").alias("days_with_mean"),
        F.avg("daily_mean").alias("annual_mean"),
        F.min("temperature_min").alias("lowest_min"),
        F.max("temperature_max").alias("highest_max"),
    )


def spells(days: DataFrame, value: str, *, min_days: int, extreme: str, name: str) -> DataFrame:
    """Maximal runs of consecutive calendar days in ``days`` (gaps and islands).

    Consecutive dates share ``day_number - row_number``; a missing day breaks
    the run.  ``extreme`` is 'max' or 'min' of ``value`` within the run.
    """
    w = Window.partitionBy("station").orderBy("obs_date")
    islands = days.withColumn("_island", _day_number() - F.row_number().over(w))
    agg = F.max(value) if extreme == "max" else F.min(value)
    runs = islands.groupBy("station", "_island").agg(
        F.min("obs_date").alias("spell_start"),
        F.max("obs_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        agg.alias(name),
    )
    return runs.where(F.col("days") >= min_days).select("station", "spell_start", "spell_end", "days", name)


# ---------------------------------------------------------------- jobs


def monthly_temperature_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and extremes of daily means per station and calendar month."""
    return climatology(series.daily_with_mean(spark, root))


def annual_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean, lowest minimum and highest maximum per station and year."""
    return annual_summary(_typed_with_mean(spark, root))


def yearly_extreme_days(spark: SparkSession, root: str) -> DataFrame:
    """Warmest and coldest days of each station-year by daily mean, ties kept."""
    daily = series.daily_with_mean(spark, root).withColumn("year", F.year("obs_date"))
    w = Window.partitionBy("station", "year")
    ranked = daily.withColumns({"_hi": F.max("daily_mean").over(w), "_lo": F.min("daily_mean").over(w)})
    kinds = F.array_compact(
        F.array(
            F.when(F.col("daily_mean") == F.col("_hi"), F.lit("warmest")),
            F.when(F.col("daily_mean") == F.col("_lo"), F.lit("coldest")),
        )
    )
    return ranked.select("station", F.col("year").cast("int"), F.explode(kinds).alias("kind"), "obs_date", "daily_mean")


def top10_warmest_days(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each station's warmest days by daily maximum (or mean), rank <= n with ties."""
    typed = _typed_with_mean(spark, root)
    valued = typed.select("station", "obs_date", F.coalesce("temperature_max", "daily_mean").alias("value")).where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy("station").orderBy(F.col("value").desc())
    return valued.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


def record_setting_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose maximum beats every earlier day of the station's record."""
    typed = series.typed_temperature(spark, root).where(F.col("temperature_max").isNotNull())
    w = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = typed.select("station", "obs_date", "temperature_max").withColumn(
        "previous_record", F.max("temperature_max").over(w)
    )
    return prior.where(F.col("previous_record").isNull() | (F.col("temperature_max") > F.col("previous_record")))


def rolling_30_day_mean_temperature(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing calendar-window mean of the daily mean for every station day."""
    daily = series.daily(spark, root).withColumn("_d", _day_number())
    w = Window.partitionBy("station").orderBy("_d").rangeBetween(-(days - 1), 0)
    out = daily.withColumns(
        {"rolling_mean": F.avg("daily_mean").over(w), "days_used": F.count("daily_mean").over(w).cast("int")}
    )
    return out.select("station", "obs_date", "rolling_mean", "days_used")


def frost_days_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Frost days (minimum below 0) and ice days (maximum below 0) per station-year."""
    typed = series.typed_temperature(spark, root)
    agg = typed.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.when(F.col("temperature_min") < 0, 1)).alias("frost_days"),
        F.count(F.when(F.col("temperature_max") < 0, 1)).alias("ice_days"),
        F.count("temperature_min").alias("days_with_min"),
        F.count("temperature_max").alias("days_with_max"),
    )
    return agg.where((F.col("days_with_min") + F.col("days_with_max")) > 0)


def growing_degree_days(spark: SparkSession, root: str, base: float = 5.0) -> DataFrame:
    """Yearly sum of daily mean degrees above ``base`` per station."""
    daily = series.daily_with_mean(spark, root)
    return daily.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.sum(F.greatest(F.col("daily_mean") - F.lit(base), F.lit(0.0))).alias("gdd"),
        F.count(F.lit(1)).alias("days"),
    )


def warm_spells(spark: SparkSession, root: str, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with maximum >= threshold."""
    warm = series.typed_temperature(spark, root).where(F.col("temperature_max") >= threshold)
    return spells(warm, "temperature_max", min_days=min_days, extreme="max", name="peak")


def cold_spells(spark: SparkSession, root: str, threshold: float = -10.0, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with daily mean below threshold."""
    cold = series.daily(spark, root).where(F.col("daily_mean") < threshold)
    return spells(cold, "daily_mean", min_days=min_days, extreme="min", name="lowest")


def monthly_pressure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, minimum and maximum morning pressure per station and layout."""
    typed = series.typed_pressure(spark, root).where(F.col("pressure_morn").isNotNull())
    return typed.groupBy(
        "station", "layout", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("pressure_morn").alias("mean_pressure"),
        F.min("pressure_morn").alias("min_pressure"),
        F.max("pressure_morn").alias("max_pressure"),
    )


def largest_pressure_drops(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each station's largest day-to-day falls in morning pressure within one layout."""
    typed = series.typed_pressure(spark, root).where(F.col("pressure_morn").isNotNull())
    w = Window.partitionBy("station").orderBy("obs_date")
    prev = typed.select(
        "station",
        "obs_date",
        "layout",
        "pressure_morn",
        F.lag("obs_date").over(w).alias("_pd"),
        F.lag("layout").over(w).alias("_pl"),
        F.lag("pressure_morn").over(w).alias("_pv"),
    )
    drops = prev.where((F.datediff("obs_date", "_pd") == 1) & (F.col("_pl") == F.col("layout"))).select(
        "station", "obs_date", "layout", (F.col("_pv") - F.col("pressure_morn")).alias("drop")
    )
    wr = Window.partitionBy("station").orderBy(F.col("drop").desc())
    return drops.withColumn("rank", F.rank().over(wr).cast("int")).where(F.col("rank") <= n)


def daily_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of each daily mean from the station's normal for that month."""
    daily = series.daily_with_mean(spark, root)
    w = Window.partitionBy("station", F.month("obs_date"))
    out = daily.withColumns({"_mean": F.avg("daily_mean").over(w), "_sd": F.stddev_samp("daily_mean").over(w)})
    anomaly = F.col("daily_mean") - F.col("_mean")
    z = F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0), anomaly / F.col("_sd"))
    return out.select("station", "obs_date", "daily_mean", anomaly.alias("anomaly"), z.alias("z_score"))


def annual_mean_trend(spark: SparkSession, root: str, min_days: int = 300, min_years: int = 10) -> DataFrame:
    """Least-squares trend of annual mean temperature, in degrees per decade."""
    annual = annual_summary(_typed_with_mean(spark, root)).where(F.col("days_with_mean") >= min_days)
    fit = annual.groupBy("station").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.regr_slope("annual_mean", F.col("year").cast("double")).alias("_slope"),
        F.regr_intercept("annual_mean", F.col("year").cast("double")).alias("intercept"),
    )
    return fit.where(F.col("years") >= min_years).select(
        "station", "years", "first_year", "last_year", (F.col("_slope") * 10).alias("slope_per_decade"), "intercept"
    )


def internal_consistency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Days whose fixed-hour or mean reading lies outside their own min-max range."""
    typed = series.typed_temperature(spark, root).where(
        F.col("temperature_min").isNotNull() & F.col("temperature_max").isNotNull()
    )
    lo, hi = F.col("temperature_min"), F.col("temperature_max")

    def entry(name: str, value: Column, bad: Column) -> Column:
        return F.when(bad, F.struct(F.lit(name).alias("column_name"), value.alias("value")))

    checks = [entry("temperature_min", lo, lo > hi)]
    for c in ("temperature_morn", "temperature_noon", "temperature_even", "temperature_mean"):
        v = F.col(c)
        checks.append(entry(c, v, v.isNotNull() & ((v < lo) | (v > hi))))
    found = typed.select("station", "obs_date", lo, hi, F.explode(F.array_compact(F.array(*checks))).alias("e"))
    return found.select("station", "obs_date", "e.column_name", "e.value", "temperature_min", "temperature_max")


def diurnal_range_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily range (maximum minus minimum) per station, year and month."""
    typed = series.typed_temperature(spark, root).where(
        F.col("temperature_min").isNotNull() & F.col("temperature_max").isNotNull()
    )
    return typed.groupBy(
        "station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("temperature_max") - F.col("temperature_min")).alias("mean_range"),
    )


def pressure_slots(typed_pressure: DataFrame) -> DataFrame:
    """One row per station day and slot: pressure, temp and reduced pressure."""
    slots = F.array(
        *[
            F.struct(
                F.lit(s).alias("slot"),
                F.col(f"pressure_{s}").alias("pressure"),
                F.col(f"temp_{s}").alias("temp"),
                F.col(f"pressure_reduced_{s}").alias("pressure_reduced"),
            )
            for s in SLOTS
        ]
    )
    return typed_pressure.select("station", "obs_date", "layout", F.inline(slots))


def pressure_reduction_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Mean station-minus-reduced pressure per station, month and slot (1859-1861)."""
    typed = series.typed_pressure(spark, root).where(F.col("layout") == "pressure_1859")
    ex = pressure_slots(typed).where(F.col("pressure").isNotNull() & F.col("pressure_reduced").isNotNull())
    return ex.groupBy("station", F.month("obs_date").alias("month"), "slot").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(F.col("pressure") - F.col("pressure_reduced")).alias("mean_offset"),
        F.avg("temp").alias("mean_temp"),
    )


def day_to_day_spikes(spark: SparkSession, root: str, jump: float = 15.0) -> DataFrame:
    """Days whose mean jumps more than ``jump`` degrees from both neighbours."""
    daily = series.daily_with_mean(spark, root)
    w = Window.partitionBy("station").orderBy("obs_date")
    nb = daily.select(
        "station",
        "obs_date",
        "daily_mean",
        F.lag("obs_date").over(w).alias("_pd"),
        F.lag("daily_mean").over(w).alias("previous_mean"),
        F.lead("obs_date").over(w).alias("_nd"),
        F.lead("daily_mean").over(w).alias("next_mean"),
    )
    cond = (
        (F.datediff("obs_date", "_pd") == 1)
        & (F.datediff("_nd", "obs_date") == 1)
        & (F.abs(F.col("daily_mean") - F.col("previous_mean")) > jump)
        & (F.abs(F.col("daily_mean") - F.col("next_mean")) > jump)
    )
    return nb.where(cond).select("station", "obs_date", "daily_mean", "previous_mean", "next_mean")


def fill_single_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Isolated missing daily means, filled with the average of both neighbours.

    Among days with a mean, two neighbours two days apart enclose exactly one
    day that has no row or a NULL mean; that day is filled.
    """
    daily = series.daily_with_mean(spark, root)
    w = Window.partitionBy("station").orderBy("obs_date")
    nb = daily.select(
        "station", "obs_date", "daily_mean", F.lag("obs_date").over(w).alias("_pd"), F.lag("daily_mean").over(w).alias("_pv")
    )
    return nb.where(F.datediff("obs_date", "_pd") == 2).select(
        "station",
        F.date_add("_pd", 1).alias("obs_date"),
        ((F.col("_pv") + F.col("daily_mean")) / 2.0).alias("daily_mean"),
        F.lit(True).alias("filled"),
    )


def approx_monthly_temperature_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily means per station-month."""
    daily = series.daily_with_mean(spark, root)
    agg = daily.groupBy("station", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("daily_mean", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("station", "month", "days", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def yearly_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of usable days per station, dataset and year."""
    pressure = series.typed_pressure(spark, root).select(
        F.lit("pressure").alias("dataset"), "station", "obs_date", F.col("pressure_morn").isNotNull().alias("_usable")
    )
    temperature = series.daily(spark, root).select(
        F.lit("temperature").alias("dataset"), "station", "obs_date", F.col("daily_mean").isNotNull().alias("_usable")
    )
    both = pressure.unionByName(temperature)
    agg = both.groupBy("dataset", "station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"), F.count(F.when(F.col("_usable"), 1)).alias("usable_days")
    )
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))).cast("int")
    return agg.select(
        "dataset",
        "station",
        F.col("year").cast("int"),
        "observed_days",
        "usable_days",
        days_in_year.alias("days_in_year"),
        (F.col("usable_days") / days_in_year).alias("completeness"),
    )


def station_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, days observed and coverage per station and dataset."""
    frames = []
    for name in ("pressure", "temperature"):
        m = series.merged(spark, root, name)
        frames.append(
            m.groupBy("station").agg(
                F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"), F.count(F.lit(1)).alias("observed_days")
            ).withColumn("dataset", F.lit(name))
        )
    both = frames[0].unionByName(frames[1])
    span = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return both.select(
        "dataset", "station", "first_date", "last_date", "observed_days", span.alias("span_days"),
        (F.col("observed_days") / span).alias("coverage"),
    )


def pressure_temperature_daily(spark: SparkSession, root: str) -> DataFrame:
    """Morning pressure and daily mean temperature side by side, days in both."""
    p = series.typed_pressure(spark, root).select("station", "obs_date", "pressure_morn")
    t = series.daily(spark, root).select("station", "obs_date", "daily_mean")
    return p.join(t, ["station", "obs_date"], "inner")
