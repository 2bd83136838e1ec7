"""Series that span the centuries of the archive, and how they came to be.

All work on station days, so groups are bounded by the calendar; only the
history of a station day grows with the number of its deliveries, and its
windows look one row back and one ahead.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.operators.as_of import join_as_of
from eraweave.operators.typed import PRESSURE_READINGS, SLOTS, TEMPERATURE_READINGS
from eraweave.plans import series
from eraweave.plans.daily import DAILY_MEAN_TEMPERATURE_SQL, TYPED_PRESSURE_SQL
from eraweave.plans.loads import ACCEPTED_PRESSURE_SQL, ACCEPTED_TEMPERATURE_SQL
from eraweave.sources.tables import DATASETS, read_stations

#: Layouts whose barometers were read in millimetres of mercury; all others are in hPa.
MERCURY_LAYOUTS = ("pressure_1756", "pressure_1859")
HPA_PER_MILLIMETRE = 1.333224
#: How much a mercury column expands per degree Celsius against its brass scale.
MERCURY_EXPANSION = 0.000163

#: The normal period, and the days a calendar month needs in it.
NORMAL_YEARS = (1961, 1990)
NORMAL_DAYS = 20


def continuous_pressure_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily pressure of each station in hPa at 0 degrees, comparable across all eras.

    The layout alone decides the unit.  A day without a usable reading stays,
    with a NULL pressure and no slots.
    """
    mercury = F.col("layout").isin(*MERCURY_LAYOUTS)
    values = []
    for slot in SLOTS:
        pressure, temp = F.col(f"pressure_{slot}"), F.col(f"temp_{slot}")
        reduced = F.coalesce(f"pressure_reduced_{slot}", pressure * (1 - MERCURY_EXPANSION * temp))
        values.append(F.when(mercury, reduced * HPA_PER_MILLIMETRE).otherwise(pressure))
    slots = reduce(add, [v.isNotNull().cast("int") for v in values])
    total = reduce(add, [F.coalesce(v, F.lit(0.0)) for v in values])
    return series.typed_pressure(spark, root).select(
        "station", "obs_date", "layout", F.when(slots > 0, total / slots).alias("pressure_hpa"), slots.alias("slots")
    )


def network_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature anomaly of the whole network against 1961-1990.

    Stations are averaged within cells of one degree first, and cells are
    weighted by their area, so a dense region does not outweigh the others.
    Stations without coordinates take no part.
    """
    places = read_stations(spark, root).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    places = places.groupBy(F.col("station_code").alias("station")).agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    monthly = series.daily_with_mean(spark, root).groupBy(
        "station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(F.sum("daily_mean").alias("total"), F.count(F.lit(1)).alias("days"))
    normal = F.col("year").between(*NORMAL_YEARS)
    month = Window.partitionBy("station", "month")
    normal_days = F.sum(F.when(normal, F.col("days"))).over(month)
    anomalies = monthly.select(
        "station", "year", "month", normal_days.alias("normal_days"),
        (F.col("total") / F.col("days") - F.sum(F.when(normal, F.col("total"))).over(month) / normal_days).alias("anomaly"),
    ).where(F.col("normal_days") >= NORMAL_DAYS)
    cells = anomalies.join(places, "station").groupBy(
        "year", "month", F.floor("at.latitude").alias("south"), F.floor("at.longitude").alias("west")
    ).agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("stations"))
    area = F.cos(F.radians(F.col("south") + 0.5))
    return cells.groupBy("year", "month").agg(
        F.round(F.sum(F.col("anomaly") * area) / F.sum(area), 6).alias("anomaly"),
        F.sum("stations").alias("stations"),
        F.count(F.lit(1)).alias("cells"),
    )


def daily_series_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a station day's readings with the time span in which it held.

    A delivery that repeats the current readings begins no version; readings
    that return after a change do.  The version with a NULL ``valid_to`` is the
    one in the merged series.
    """
    frames = []
    for name in DATASETS:
        readings = F.array(*series.dataset(spark, root, name).reading_columns).alias("readings")
        arrived = series.accepted(spark, root, name).where(F.col("obs_date").isNotNull()).groupBy(
            "station", "obs_date", "received_at"
        ).agg(F.max_by(F.struct(readings, "file_path"), F.struct("file_path", "line_no")).alias("now"))
        day = Window.partitionBy("station", "obs_date").orderBy("received_at")
        begun = arrived.withColumn("before", F.lag("now.readings").over(day)).where(
            ~F.col("before").eqNullSafe(F.col("now.readings"))
        )
        frames.append(
            begun.select(
                F.lit(name).alias("dataset"), "station", "obs_date", "now.readings", F.col("received_at").alias("valid_from"),
                F.lead("received_at").over(day).alias("valid_to"), "now.file_path",
            )
        )
    return frames[0].unionByName(frames[1])


def archive_values_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The temperature readings that the archive held for a station day when each of its pressure readings arrived.

    ``status`` is ``held`` where there were any, ``later`` where the first came only
    after that time, and ``never`` where none ever came.
    """
    history = daily_series_history(spark, root)
    requests = history.where("dataset = 'pressure'").select("station", "obs_date", F.col("valid_from").alias("asked_at"))
    versions = history.where("dataset = 'temperature'").select("station", "obs_date", "valid_from", "readings", "file_path")
    status = F.when(F.col("found").isNotNull(), "held").when(F.col("versions") > 0, "later").otherwise("never")
    return join_as_of(requests, versions, ["station", "obs_date"], "asked_at", "valid_from").select(
        "station", "obs_date", "asked_at", "found.readings", "found.valid_from", "found.file_path", status.alias("status")
    )


def _hpa_sql(slot: str) -> str:
    return f"""CASE WHEN layout IN ('pressure_1756', 'pressure_1859')
        THEN 1.333224 * coalesce(pressure_reduced_{slot}, pressure_{slot} * (1 - 0.000163 * temp_{slot}))
        ELSE pressure_{slot} END"""


def _history_sql(dataset: str, accepted: str, readings: tuple[str, ...]) -> str:
    return f"""
SELECT '{dataset}' AS dataset, station, obs_date, readings, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY station, obs_date ORDER BY received_at) AS valid_to, file_path
FROM (SELECT *, lag(readings) OVER (PARTITION BY station, obs_date ORDER BY received_at) AS before
      FROM (SELECT station, obs_date, received_at, file_path, [{", ".join(readings)}] AS readings
            FROM ({accepted}) AS a WHERE obs_date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY station, obs_date, received_at ORDER BY file_path DESC, line_no DESC) = 1) AS r) AS v
WHERE before IS DISTINCT FROM readings
"""


# Reference SQL (DuckDB) for the jobs above.
CONTINUOUS_PRESSURE_SERIES_SQL = f"""
SELECT station, obs_date, layout, list_avg(slots) AS pressure_hpa, CAST(list_count(slots) AS INT) AS slots
FROM (SELECT station, obs_date, layout, [{", ".join(_hpa_sql(s) for s in SLOTS)}] AS slots FROM ({TYPED_PRESSURE_SQL}) AS t) AS v
"""
NETWORK_TEMPERATURE_INDEX_SQL = f"""
WITH d AS (SELECT station, year(obs_date) AS year, month(obs_date) AS month, daily_mean
           FROM ({DAILY_MEAN_TEMPERATURE_SQL}) AS m WHERE daily_mean IS NOT NULL),
     n AS (SELECT station, month, avg(daily_mean) AS normal FROM d WHERE year BETWEEN 1961 AND 1990
           GROUP BY 1, 2 HAVING count(*) >= 20),
     a AS (SELECT station, year, month, avg(daily_mean) - any_value(normal) AS anomaly FROM d JOIN n USING (station, month) GROUP BY 1, 2, 3),
     c AS (SELECT year, month, floor(latitude) AS south, floor(longitude) AS west, avg(anomaly) AS anomaly, count(*) AS stations
           FROM a JOIN stations ON station_code = station GROUP BY 1, 2, 3, 4)
SELECT year, month, round(sum(anomaly * cos(radians(south + 0.5))) / sum(cos(radians(south + 0.5))), 6) AS anomaly,
       CAST(sum(stations) AS BIGINT) AS stations, count(*) AS cells
FROM c GROUP BY 1, 2
"""
DAILY_SERIES_HISTORY_SQL = (
    f"SELECT * FROM ({_history_sql('pressure', ACCEPTED_PRESSURE_SQL, PRESSURE_READINGS)}) AS p UNION ALL "
    f"SELECT * FROM ({_history_sql('temperature', ACCEPTED_TEMPERATURE_SQL, TEMPERATURE_READINGS)}) AS t"
)
ARCHIVE_VALUES_AS_OF_SQL = f"""
WITH h AS ({DAILY_SERIES_HISTORY_SQL}),
     t AS (SELECT * FROM h WHERE dataset = 'temperature'),
     first AS (SELECT station, obs_date, min(valid_from) AS first FROM t GROUP BY 1, 2)
SELECT p.station, p.obs_date, p.valid_from AS asked_at, t.readings, t.valid_from, t.file_path,
       CASE WHEN t.valid_from IS NOT NULL THEN 'held' WHEN first IS NOT NULL THEN 'later' ELSE 'never' END AS status
FROM h AS p
LEFT JOIN t ON t.station = p.station AND t.obs_date = p.obs_date AND t.valid_from <= p.valid_from
           AND (t.valid_to IS NULL OR t.valid_to > p.valid_from)
LEFT JOIN first ON first.station = p.station AND first.obs_date = p.obs_date
WHERE p.dataset = 'pressure'
"""
