"""The stored daily tables, brought up to date delivery day by delivery day.

Everything lies below one folder:

``lines/run=<id>``      the lines a run applied: parsed rows, short lines, lines of unmatched files
``tables/run=<id>``     daily tables, log, withdrawn files and changes as a run left them
``commits/number=<n>``  which of these tables hold from then on

A run counts only once its commit exists, which it writes last, so a run
stopped at any point leaves no trace in tables, log or quarantine, and the next one
does its work again.  Two runs at a time would write the same commit number;
the later one fails and changes nothing.

A day is applied once.  Lines that land later with the arrival time of an
applied day are not read any more, so apply only days that are over
(``until``).

Deliveries can be withdrawn again: the station days they settled return to the
readings of the latest remaining delivery, taken from the stored rows, and their
files stay out of all later runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.functions import utc_day
from eraweave.operators.layouts import Dataset
from eraweave.operators.merge import ORDER_KEY, latest_per_day
from eraweave.operators.parse import layout_name, parse_records
from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS
from eraweave.plans import series
from eraweave.plans.loads import ACCEPTED_PRESSURE_SQL, ACCEPTED_TEMPERATURE_SQL, open_files
from eraweave.plans.quality import FILE_LAYOUTS_SQL
from eraweave.sources.catalog import read_if_present, register_table, shared_dir
from eraweave.sources.tables import DATASETS, read_lines

LOG_COLUMNS = ("files", "lines", "unmatched", "rejected", "undated", "new_days", "changed_days", "same_days")
LOG_SCHEMA = "dataset STRING, arrival_day DATE, " + ", ".join(f"{c} BIGINT" for c in LOG_COLUMNS)
QUARANTINE_COLUMNS = ("dataset", "outcome", "layout", "file_path", "line_no", "line", "station", "received_at")
CHANGES_SCHEMA = (
    "dataset STRING, station STRING, obs_date DATE, old_readings ARRAY<STRING>, new_readings ARRAY<STRING>, "
    "withdrawn_file STRING, new_file STRING, outcome STRING"
)
WITHDRAWN_SCHEMA = "dataset STRING, file_path STRING"
COMMIT_SCHEMA = "number BIGINT, pressure STRING, temperature STRING, log STRING, withdrawn STRING, run STRING"


@dataclass(frozen=True)
class Commit:
    """The folders that hold after a number of runs; None where nothing was stored yet."""

    number: int = 0
    pressure: str | None = None
    temperature: str | None = None
    log: str | None = None
    withdrawn: str | None = None
    run: str | None = None


def _row_columns(ds: Dataset) -> list[str]:
    """What a daily table stores of a line, the order of deliveries first."""
    return [*ORDER_KEY, *ds.reading_columns, "layout"]


def _daily_schema(ds: Dataset) -> str:
    types = {"received_at": "TIMESTAMP", "line_no": "BIGINT"}
    return "station STRING, obs_date DATE, " + ", ".join(f"{c} {types.get(c, 'STRING')}" for c in _row_columns(ds))


class DailyArchive:
    """Daily tables, log, quarantine and withdrawn files stored below ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def last(self) -> Commit:
        """The newest commit."""
        found = read_if_present(self.spark, f"{self.location}/commits", COMMIT_SCHEMA)
        row = found.orderBy(F.desc("number")).first()
        return Commit(**row.asDict()) if row else Commit()

    def commit(self, new: Commit) -> None:
        """Make a run's results hold; fails where another run has committed since."""
        row = self.spark.createDataFrame([tuple(vars(new).values())], COMMIT_SCHEMA).drop("number")
        row.coalesce(1).write.parquet(f"{self.location}/commits/number={new.number}")

    def daily(self, ds: Dataset, at: Commit | None = None) -> DataFrame:
        """The stored daily table of a dataset."""
        path = getattr(at or self.last(), ds.name)
        return read_if_present(self.spark, path, _daily_schema(ds))

    def log(self, at: Commit | None = None) -> DataFrame:
        """One row per dataset and applied arrival day."""
        return read_if_present(self.spark, (at or self.last()).log, LOG_SCHEMA)

    def withdrawn(self, at: Commit | None = None) -> DataFrame:
        """Files whose lines no longer count."""
        return read_if_present(self.spark, (at or self.last()).withdrawn, WITHDRAWN_SCHEMA)

    def lines(self, ds: Dataset) -> DataFrame:
        """Every applied line of a dataset with its ``outcome``: row, short or unmatched."""
        committed = read_if_present(self.spark, f"{self.location}/commits", COMMIT_SCHEMA).select("run")
        schema = f"{_daily_schema(ds)}, arrival_day DATE, line STRING, outcome STRING, dataset STRING, run STRING"
        kept = read_if_present(self.spark, f"{self.location}/lines", schema).where(F.col("dataset") == ds.name)
        return kept.join(F.broadcast(committed), "run", "left_semi").drop("run")

    def quarantine(self, ds: Dataset) -> DataFrame:
        """The short lines and the lines of unmatched files, each once."""
        return self.lines(ds).where("outcome != 'row'").select(*QUARANTINE_COLUMNS)

    def register(self, datasets: list[Dataset], prefix: str) -> None:
        """Point the catalog tables ``<prefix>_<dataset>`` at the newest daily tables."""
        at = self.last()
        for ds in datasets:
            if getattr(at, ds.name):
                register_table(self.spark, f"{prefix}_{ds.name}", getattr(at, ds.name), self.daily(ds, at).schema)


def held_after_arrivals(rows: DataFrame) -> DataFrame:
    """One row for each station day and arrival day with the rows ``held`` after it and ``before`` it.

    ``rows`` hold station, obs_date, arrival_day (NULL for what was stored before) and ``row``,
    whose order is that of deliveries.  Dealt out by station day, they travel once.
    """
    dealt = rows.repartition("station", "obs_date")
    arrivals = dealt.groupBy("station", "obs_date", "arrival_day").agg(F.max("row").alias("row"))
    day = Window.partitionBy("station", "obs_date").orderBy(F.asc_nulls_first("arrival_day"))
    # What a day holds after each arrival is the latest delivery up to then.
    held = F.max("row").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return arrivals.withColumn("held", held).withColumn("before", F.lag("held").over(day))


def _store_steps(archive: DailyArchive, ds: Dataset, now: Commit, rows: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Merge parsed rows into the daily table, one arrival day after another, in a single pass.

    Returns the new table's folder and how many station days each arrival day
    brought, changed or left alone.
    """
    columns = _row_columns(ds)
    row = F.struct(*columns).alias("row")
    delivered = rows.where("obs_date IS NOT NULL").select("station", "obs_date", "arrival_day", row)
    stored = archive.daily(ds, now).select("station", "obs_date", F.lit(None).cast("date").alias("arrival_day"), row)
    steps = held_after_arrivals(stored.unionByName(delivered))
    day = Window.partitionBy("station", "obs_date").orderBy(F.asc_nulls_first("arrival_day"))

    def readings(of: str):
        return F.array(*[F.col(f"{of}.{c}") for c in ds.reading_columns])

    effect = F.when(F.col("before").isNull(), "new_days").when(readings("before") != readings("held"), "changed_days")
    told = steps.select(
        F.lead(F.lit(1)).over(day).isNull().alias("last"),
        "station", "obs_date", *[F.col(f"held.{c}") for c in columns], "arrival_day",
        F.when(F.col("arrival_day").isNotNull(), effect.otherwise("same_days")).alias("effect"),
    )
    seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
    with open_files(archive.spark, 2):
        told.observe(seen, F.count(F.when(F.col("last"), 1)).alias("days")).write.partitionBy("last").parquet(folder)
    table = f"{folder}/last=true"
    if not seen.get["days"]:
        archive.spark.createDataFrame([], _daily_schema(ds)).write.parquet(table)
    effects = archive.spark.read.schema("arrival_day DATE, effect STRING, last BOOLEAN").parquet(folder)
    counts = effects.where("effect IS NOT NULL").groupBy("arrival_day").agg(
        *[F.count(F.when(F.col("effect") == c, 1)).alias(c) for c in ("new_days", "changed_days", "same_days")]
    )
    return table, counts


def _apply_dataset(archive: DailyArchive, ds: Dataset, now: Commit, lines: DataFrame, run: str) -> tuple[str, DataFrame]:
    """Store and merge the pending lines of one dataset; returns the new table's folder and the new log rows."""
    kept = f"{archive.location}/lines/run={run}/dataset={ds.name}"
    layout = layout_name(F.col("file_path"), ds.layouts)
    # Lines are parsed once; rows and short lines part ways in the write.
    short = F.col("short")
    parsed = parse_records(lines, ds).select(
        "station", "obs_date", *_row_columns(ds), "arrival_day", F.when(short, F.col("line")).alias("line"),
        F.when(short, "short").otherwise("row").alias("outcome"),
    )
    with open_files(archive.spark, 2):
        parsed.write.partitionBy("outcome").parquet(kept)
    unmatched = lines.withColumn("layout", layout).where("layout IS NULL")
    unmatched.select("station", *ORDER_KEY, "arrival_day", "line").write.parquet(f"{kept}/outcome=unmatched")
    schema = f"{_daily_schema(ds)}, arrival_day DATE, outcome STRING"
    parsed = archive.spark.read.schema(schema).parquet(kept).where("outcome != 'unmatched'")
    short = F.col("outcome") == "short"

    table, effects = _store_steps(archive, ds, now, parsed.where(~short), f"{archive.location}/tables/run={run}/{ds.name}")
    files = lines.groupBy("arrival_day", "file_path").agg(F.count("*").alias("lines")).withColumn("layout", layout)
    arrived = files.groupBy("arrival_day").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("layout").isNull(), F.col("lines")).otherwise(0)).alias("unmatched"),
    )
    faults = parsed.groupBy("arrival_day").agg(
        F.count(F.when(short, 1)).alias("rejected"), F.count(F.when(~short & F.col("obs_date").isNull(), 1)).alias("undated")
    )
    log = arrived.join(faults, "arrival_day", "left").join(effects, "arrival_day", "left")
    return table, log.select(F.lit(ds.name).alias("dataset"), "arrival_day", *[F.coalesce(c, F.lit(0)).alias(c) for c in LOG_COLUMNS])


def apply_deliveries(spark: SparkSession, root: str, archive: DailyArchive, *, until: date | None = None) -> int:
    """Apply every arrival day before ``until`` (all, if None) that no run has applied; returns how many there were.

    However many days a run takes, tables and log are those of a run for each
    day.  Lines without an arrival time are left out.
    """
    now = archive.last()
    run = uuid.uuid4().hex[:16]
    new = replace(now, number=now.number + 1, run=run, log=f"{archive.location}/tables/run={run}/log")
    logs = [archive.log(now)]
    applied = 0
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        lines = read_lines(spark, root, name).withColumn("arrival_day", utc_day(F.col("received_at")))
        if until is not None:
            lines = lines.where(F.col("arrival_day") < F.lit(until))
        # A list of days: bounded by the calendar.
        done = archive.log(now).where(F.col("dataset") == name).select("arrival_day")
        lines = lines.where("arrival_day IS NOT NULL").join(F.broadcast(done), "arrival_day", "left_anti")
        if now.withdrawn:
            lines = lines.join(archive.withdrawn(now).where(F.col("dataset") == name), "file_path", "left_anti")
        days = lines.select("arrival_day").distinct().count()
        if days:
            table, log = _apply_dataset(archive, ds, now, lines, run)
            new = replace(new, **{name: table})
            logs.append(log)
            applied += days
    if applied:
        log = logs[0]
        for more in logs[1:]:
            log = log.unionByName(more)
        log.coalesce(1).write.parquet(new.log)
        archive.commit(new)
    return applied


def withdraw_deliveries(archive: DailyArchive, datasets: list[Dataset], files: DataFrame) -> DataFrame:
    """Take files (``dataset``, ``file_path``) out of the stored daily tables and of all later runs.

    Returns one row for each station day whose readings came from such a file,
    with the readings that it holds now: ``removed`` where no delivery is
    left, ``unchanged`` where the remaining one says the same, else ``restored``.
    Files withdrawn before change nothing.
    """
    now = archive.last()
    run = uuid.uuid4().hex[:16]
    folder = f"{archive.location}/tables/run={run}"
    new = replace(now, number=now.number + 1, run=run, withdrawn=f"{folder}/withdrawn")
    archive.withdrawn(now).union(files.select("dataset", "file_path")).distinct().write.parquet(new.withdrawn)
    for ds in datasets:
        gone = archive.withdrawn(new).where(F.col("dataset") == ds.name).select("file_path")
        table = archive.daily(ds, now)
        columns = table.columns
        lost = table.join(gone, "file_path", "left_semi")
        left = archive.lines(ds).where("outcome = 'row' AND obs_date IS NOT NULL").join(gone, "file_path", "left_anti")
        left = left.join(lost.select("station", "obs_date"), ["station", "obs_date"], "left_semi")
        restored = latest_per_day(left, list(ds.reading_columns), keep=["layout"]).select(*columns)
        table.join(gone, "file_path", "left_anti").unionByName(restored).write.parquet(f"{folder}/{ds.name}")
        new = replace(new, **{ds.name: f"{folder}/{ds.name}"})

        def told(rows: DataFrame, readings: str, file: str, ds: Dataset = ds) -> DataFrame:
            return rows.select("station", "obs_date", F.array(*ds.reading_columns).alias(readings), F.col("file_path").alias(file))

        changes = told(lost, "old_readings", "withdrawn_file").join(
            told(archive.daily(ds, new), "new_readings", "new_file"), ["station", "obs_date"], "left"
        )
        outcome = F.when(F.col("new_file").isNull(), "removed").when(F.col("old_readings") == F.col("new_readings"), "unchanged")
        changes.select(
            F.lit(ds.name).alias("dataset"), "station", "obs_date", "old_readings", "new_readings", "withdrawn_file", "new_file",
            outcome.otherwise("restored").alias("outcome"),
        ).write.parquet(f"{folder}/changes/{ds.name}")
    archive.commit(new)
    return archive.spark.read.schema(CHANGES_SCHEMA).parquet(*[f"{folder}/changes/{ds.name}" for ds in datasets])


def nightly_archive_update(spark: SparkSession, root: str, *, location: str | None = None, until: date | None = None) -> DataFrame:
    """Bring the stored daily tables up to date and return the log of what every arrival day changed.

    The tables are registered as ``daily_archive_pressure`` and
    ``daily_archive_temperature``.
    """
    archive = DailyArchive(spark, location or f"{shared_dir(spark)}/eraweave/daily_archive/{uuid.uuid4().hex[:12]}")
    apply_deliveries(spark, root, archive, until=until)
    archive.register([series.dataset(spark, root, name) for name in DATASETS], "daily_archive")
    return archive.log()


def _log_sql(dataset: str, accepted: str, readings: tuple[str, ...]) -> str:
    day = "DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER)"
    return f"""
SELECT * FROM (
WITH accepted AS (SELECT *, {day} AS arrival_day, [{", ".join(readings)}] AS readings FROM ({accepted}) AS a),
     arrived AS (SELECT {day} AS arrival_day, count(DISTINCT file_path) AS files, count(*) AS lines,
                        count(*) FILTER (WHERE layout IS NULL) AS unmatched
                 FROM {dataset}_lines LEFT JOIN (SELECT file_path, layout FROM ({FILE_LAYOUTS_SQL}) AS f WHERE dataset = '{dataset}') AS l USING (file_path)
                 GROUP BY 1),
     parsed AS (SELECT arrival_day, count(*) AS parsed, count(*) FILTER (WHERE obs_date IS NULL) AS undated FROM accepted GROUP BY 1),
     held AS (SELECT station, obs_date, arrival_day, readings FROM accepted WHERE obs_date IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY station, obs_date, arrival_day ORDER BY received_at DESC, file_path DESC, line_no DESC) = 1),
     steps AS (SELECT *, lag(readings) OVER (PARTITION BY station, obs_date ORDER BY arrival_day) AS before FROM held),
     effects AS (SELECT arrival_day, count(*) FILTER (WHERE before IS NULL) AS new_days, count(*) FILTER (WHERE before != readings) AS changed_days,
                        count(*) FILTER (WHERE before = readings) AS same_days FROM steps GROUP BY 1)
SELECT '{dataset}' AS dataset, arrival_day, files, lines, unmatched, lines - unmatched - coalesce(parsed, 0) AS rejected, coalesce(undated, 0) AS undated,
       coalesce(new_days, 0) AS new_days, coalesce(changed_days, 0) AS changed_days, coalesce(same_days, 0) AS same_days
FROM arrived LEFT JOIN parsed USING (arrival_day) LEFT JOIN effects USING (arrival_day)) AS {dataset}_log
"""


# Reference SQL (DuckDB) for the log of an archive brought up to date at once.
NIGHTLY_ARCHIVE_UPDATE_SQL = (
    f"{_log_sql('pressure', ACCEPTED_PRESSURE_SQL, PRESSURE_READINGS)} UNION ALL "
    f"{_log_sql('temperature', ACCEPTED_TEMPERATURE_SQL, TEMPERATURE_READINGS)}"
)
