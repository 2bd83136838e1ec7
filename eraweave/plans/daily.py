"""The merged daily tables and the reports built on them.

``upsert_latest_*`` store one row per station day, the latest delivery
winning, and can be re-run as new deliveries land: the stored table is merged
with the new records and written as a new version, then the catalog entry is
pointed at it.  Readers of the old version are never disturbed and a failed
merge leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.operators.merge import ORDER_KEY, latest_per_day, merge_into
from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS
from eraweave.operators.typed import daily_mean as _daily_mean
from eraweave.plans import series
from eraweave.plans.loads import ACCEPTED_PRESSURE_SQL, ACCEPTED_TEMPERATURE_SQL, REJECT_COLUMNS, default_target
from eraweave.plans.quality import accepted_both
from eraweave.sources.catalog import read_table, table_exists, write_table
from eraweave.sources.tables import DATASETS


def _merged_sql(accepted: str, readings: tuple[str, ...]) -> str:
    return f"""
SELECT station, obs_date, {", ".join(readings)}, file_path, line_no, layout, received_at
FROM ({accepted}) AS accepted
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY received_at DESC, file_path DESC, line_no DESC) = 1
"""


def _typed_sql(merged: str, readings: tuple[str, ...]) -> str:
    def value(c: str) -> str:
        return (
            f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.,][0-9]+)?') AND {c} NOT IN ('-999', '-99.9', '9999.9') "
            f"THEN CAST(replace({c}, ',', '.') AS DOUBLE) END AS {c}"
        )

    return f"SELECT station, obs_date, layout, {', '.join(value(c) for c in readings)} FROM ({merged}) AS merged"


# Reference SQL (DuckDB) for the merged daily series and their typed views.
MERGED_PRESSURE_SQL = _merged_sql(ACCEPTED_PRESSURE_SQL, PRESSURE_READINGS)
MERGED_TEMPERATURE_SQL = _merged_sql(ACCEPTED_TEMPERATURE_SQL, TEMPERATURE_READINGS)
UPSERT_LATEST_PRESSURE_SQL = (
    f"SELECT station, obs_date, {', '.join(PRESSURE_READINGS)}, file_path, line_no FROM ({MERGED_PRESSURE_SQL}) AS merged"
)
UPSERT_LATEST_TEMPERATURE_SQL = (
    f"SELECT station, obs_date, {', '.join(TEMPERATURE_READINGS)}, file_path, line_no FROM ({MERGED_TEMPERATURE_SQL}) AS merged"
)
TYPED_PRESSURE_SQL = _typed_sql(MERGED_PRESSURE_SQL, PRESSURE_READINGS)
TYPED_TEMPERATURE_SQL = _typed_sql(MERGED_TEMPERATURE_SQL, TEMPERATURE_READINGS)
DAILY_MEAN_TEMPERATURE_SQL = f"""
SELECT station, obs_date,
       CASE WHEN temperature_mean IS NOT NULL THEN temperature_mean
            WHEN temperature_morn IS NOT NULL AND temperature_noon IS NOT NULL AND temperature_even IS NOT NULL
            THEN (temperature_morn + temperature_noon + temperature_even) / 3.0 END AS daily_mean,
       CASE WHEN temperature_mean IS NOT NULL THEN 'stated'
            WHEN temperature_morn IS NOT NULL AND temperature_noon IS NOT NULL AND temperature_even IS NOT NULL
            THEN 'three_readings' ELSE 'none' END AS source
FROM ({TYPED_TEMPERATURE_SQL}) AS typed
"""



def _revisions_sql(dataset: str, accepted: str, readings: tuple[str, ...]) -> str:
    last = f"""
SELECT station, layout, obs_date, file_path, received_at, [{", ".join(readings)}] AS vals
FROM ({accepted}) AS a WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, layout, obs_date, file_path ORDER BY line_no DESC) = 1
"""
    names = "[" + ", ".join(f"'{c}'" for c in readings) + "]"
    return f"""
WITH l AS ({last}),
     p AS (SELECT *, lag(file_path) OVER w AS old_file, lag(vals) OVER w AS old_vals
           FROM l WINDOW w AS (PARTITION BY station, layout, obs_date ORDER BY received_at, file_path)),
     e AS (SELECT station, layout, obs_date, old_file, file_path AS new_file, old_vals, vals,
                  unnest(range(1, {len(readings)} + 1)) AS i
           FROM p WHERE old_file IS NOT NULL)
SELECT '{dataset}' AS dataset, station, layout, obs_date, {names}[i] AS column_name,
       old_vals[i] AS old_value, vals[i] AS new_value, old_file, new_file
FROM e WHERE old_vals[i] IS DISTINCT FROM vals[i]
"""


# Reference SQL (DuckDB) for delivery_revisions.
DELIVERY_REVISIONS_SQL = (
    f"SELECT * FROM ({_revisions_sql('pressure', ACCEPTED_PRESSURE_SQL, PRESSURE_READINGS)}) AS p UNION ALL "
    f"SELECT * FROM ({_revisions_sql('temperature', ACCEPTED_TEMPERATURE_SQL, TEMPERATURE_READINGS)}) AS t"
)

# Reference SQL (DuckDB) for latest_observation_per_station.
LATEST_OBSERVATION_PER_STATION_SQL = f"""
SELECT * FROM (
    SELECT 'pressure' AS dataset, station, obs_date, [{", ".join(PRESSURE_READINGS)}] AS readings, received_at
    FROM ({MERGED_PRESSURE_SQL}) AS m
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY obs_date DESC) = 1) AS p
UNION ALL
SELECT * FROM (
    SELECT 'temperature' AS dataset, station, obs_date, [{", ".join(TEMPERATURE_READINGS)}] AS readings, received_at
    FROM ({MERGED_TEMPERATURE_SQL}) AS m
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY obs_date DESC) = 1) AS t
"""


def merged_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    ds = series.dataset(spark, root, name)
    return ["station", "obs_date", *ds.reading_columns, "file_path", "line_no"]


def upsert_latest(
    spark: SparkSession,
    root: str,
    name: str,
    *,
    table: str | None = None,
    location: str | None = None,
    reject_table: str | None = None,
) -> DataFrame:
    """Merge the dataset's deliveries into its stored daily table.

    Short lines are quarantined in ``reject_table``, each once however often it
    is merged.  Returns the stored table in the merged-series columns.
    """
    if table is None or location is None:
        table, location = default_target(spark, f"{name}_daily")
    ds = series.dataset(spark, root, name)
    recs = series.records(spark, root, name)
    # Short lines are counted while merging; the reject pass runs only if any exist.
    seen = Observation(f"upsert_{name}_{uuid.uuid4().hex[:8]}")
    incoming = recs.observe(seen, F.count(F.when(F.col("short"), F.lit(1))).alias("short")).where(~F.col("short"))
    values = list(ds.reading_columns)
    if table_exists(spark, table):
        merged = merge_into(spark.table(table), incoming, values, keep=["layout"])
    else:
        merged = latest_per_day(incoming, values, keep=["layout"])
    version = f"{location.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    merged.write.parquet(version)
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    reject_table = reject_table or f"{table}_rejects"
    rejects = recs.where(F.col("short")).select(*REJECT_COLUMNS)
    if seen.get["short"] == 0:
        rejects = rejects.limit(0)
    if table_exists(spark, reject_table):
        rejects = spark.table(reject_table).select(*REJECT_COLUMNS).union(rejects)
    write_table(rejects.dropDuplicates(), reject_table, f"{location.rstrip('/')}_rejects", mode="overwrite")
    return read_table(spark, table, merged_columns(spark, root, name))


def upsert_latest_pressure(spark: SparkSession, root: str, **kw) -> DataFrame:
    """One row per station day of pressure, the latest delivered reading winning."""
    return upsert_latest(spark, root, "pressure", **kw)


def upsert_latest_temperature(spark: SparkSession, root: str, **kw) -> DataFrame:
    """One row per station day of temperature, the latest delivered reading winning."""
    return upsert_latest(spark, root, "temperature", **kw)


def typed_pressure(spark: SparkSession, root: str) -> DataFrame:
    """The merged pressure series with numeric readings."""
    return series.typed_pressure(spark, root)


def typed_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The merged temperature series with numeric readings (degrees Celsius)."""
    return series.typed_temperature(spark, root)


def daily_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Stated daily mean, else the mean of the three fixed-hour readings."""
    return _daily_mean(series.typed_temperature(spark, root))


def latest_observation_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The most recent observed day of each station and dataset, with its readings."""
    frames = []
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        # Of a station's last day the latest delivery wins, as in the merged series, so no other day is merged.
        last = series.deliveries(spark, root, name).where(F.col("obs_date").isNotNull()).groupBy("station").agg(
            F.max(F.struct("obs_date", *ORDER_KEY, F.array(*ds.reading_columns).alias("readings"))).alias("_l")
        )
        frames.append(
            last.select(F.lit(name).alias("dataset"), "station", "_l.obs_date", "_l.readings", "_l.received_at")
        )
    return frames[0].unionByName(frames[1])


def approx_distinct_station_days(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct observed days and exact row count per station and dataset.

    A HyperLogLog++ sketch per group keeps the shuffle to one small sketch per
    group and partition, however many deliveries repeat a day.
    """
    recs = accepted_both(spark, root).where(F.col("obs_date").isNotNull())
    return recs.groupBy("dataset", "station").agg(
        F.approx_count_distinct("obs_date", rsd).alias("distinct_days"), F.count(F.lit(1)).alias("rows")
    )


def delivery_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Readings a later file changed for the same station, layout and date.

    Per file and day only the last line counts; files are ordered by arrival
    then path, and each consecutive pair is compared column by column.
    """
    frames = []
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        recs = series.accepted(spark, root, name).where(F.col("obs_date").isNotNull())
        values = list(ds.reading_columns)
        per_file = recs.groupBy("station", "layout", "obs_date", "file_path").agg(
            F.max(F.struct("line_no", "received_at", *values)).alias("_r")
        )
        flat = per_file.select("station", "layout", "obs_date", "file_path", "_r.received_at", *[F.col("_r." + c).alias(c) for c in values])
        w = Window.partitionBy("station", "layout", "obs_date").orderBy("received_at", "file_path")
        prev = flat.select(
            "station",
            "layout",
            "obs_date",
            "file_path",
            *values,
            F.lag("file_path").over(w).alias("_old_file"),
            *[F.lag(c).over(w).alias("_old_" + c) for c in values],
        ).where(F.col("_old_file").isNotNull())
        changes = F.array_compact(
            F.array(
                *[
                    F.when(
                        ~F.col(c).eqNullSafe(F.col("_old_" + c)),
                        F.struct(F.lit(c).alias("column_name"), F.col("_old_" + c).alias("old_value"), F.col(c).alias("new_value")),
                    )
                    for c in values
                ]
            )
        )
        frames.append(
            prev.select(
                F.lit(name).alias("dataset"), "station", "layout", "obs_date", F.explode(changes).alias("e"),
                F.col("_old_file").alias("old_file"), F.col("file_path").alias("new_file"),
            ).select("dataset", "station", "layout", "obs_date", "e.column_name", "e.old_value", "e.new_value", "old_file", "new_file")
        )
    return frames[0].unionByName(frames[1])

