"""Batch loads: archive lines to stored, dated daily tables.

A load parses every matched line of a dataset, stores the records as a
Parquet catalog table, registers a view of it and reconciles the number of
rows produced with the number read back from the stored table.

Two policies exist for lines with too few tokens:

* strict (:func:`load_dataset`): the first short line fails the job with an
  error naming layout, file and line, and no table is written;
* tolerant (:func:`load_with_rejects`): short lines go to a reject table and
  everything else is stored.

Both are a single map-only pass over the lines into the table write; the
input count is observed during the write instead of re-reading the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eraweave.operators.layouts import Dataset
from eraweave.operators.parse import (
    fail_on_short_lines_in_projection,
    output_columns,
    parse_records,
    short_line_error_from,
)
from eraweave.sources.catalog import (
    TableExistsError,
    count_table_rows,
    read_table,
    register_table,
    register_view,
    shared_dir,
    table_exists,
    write_table,
)
from eraweave.operators.typed import PRESSURE_READINGS, TEMPERATURE_READINGS
from eraweave.plans import reference_sql, series
from eraweave.sources.tables import DATASETS, read_lines

#: Folders of a partitioned table that a task keeps open at once; only beyond them it sorts its rows.
MOST_FOLDERS = 500

REJECT_COLUMNS = ("file_path", "line_no", "layout", "line", "token_count")

# Reference SQL (DuckDB, over the views layouts and <dataset>_lines): every
# accepted record with its layout and arrival time, and the stored tables of
# the tolerant loads.
ACCEPTED_PRESSURE_SQL = reference_sql("accepted_pressure_records")
ACCEPTED_TEMPERATURE_SQL = reference_sql("accepted_temperature_records")
LOAD_PRESSURE_WITH_REJECTS_SQL = (
    'SELECT station, file_path, line_no, "year", "month", "day", '
    + ", ".join(PRESSURE_READINGS)
    + f", obs_date FROM ({ACCEPTED_PRESSURE_SQL}) AS accepted"
)
LOAD_TEMPERATURE_WITH_REJECTS_SQL = (
    'SELECT station, file_path, line_no, "year", "month", "day", '
    + ", ".join(TEMPERATURE_READINGS)
    + f", obs_date FROM ({ACCEPTED_TEMPERATURE_SQL}) AS accepted"
)
AUDIT_SCHEMA = (
    "dataset STRING, status STRING, input_rows BIGINT, table_rows BIGINT, "
    "counts_match BOOLEAN, error STRING"
)


@dataclass(frozen=True)
class LoadResult:
    """What a load stored and how the counts compare."""

    dataset: str
    table: str
    input_rows: int
    table_rows: int
    rejected_rows: int | None = None
    reject_table: str | None = None

    @property
    def counts_match(self) -> bool:
        return self.input_rows == self.table_rows


def default_target(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh table name and location in the shared folder for one run."""
    token = uuid.uuid4().hex[:12]
    table = f"{name}_{token}"
    return table, f"{shared_dir(spark)}/eraweave/tables/{table}"


def reconcile(spark: SparkSession, produced: int, table: str) -> DataFrame:
    """One audit row: rows produced, rows stored, and whether they agree."""
    stored = count_table_rows(spark, table)
    return stored.select(
        F.lit(produced).cast("bigint").alias("input_rows"),
        F.col("table_rows"),
        (F.lit(produced).cast("bigint") == F.col("table_rows")).alias("counts_match"),
    )


def _stored_count(spark: SparkSession, table: str) -> int:
    return count_table_rows(spark, table).first()["table_rows"]


def load_dataset(
    lines: DataFrame,
    ds: Dataset,
    table: str,
    location: str,
    *,
    mode: str = "error",
    partition_by: list[str] | None = None,
) -> LoadResult:
    """Strict load: store every matched line, failing on the first short line."""
    spark = lines.sparkSession
    recs = fail_on_short_lines_in_projection(parse_records(lines, ds))
    out = recs.select(*output_columns(ds))
    seen = Observation(f"load_{ds.name}_{uuid.uuid4().hex[:8]}")
    try:
        write_table(out.observe(seen, F.count(F.lit(1)).alias("rows")), table, location, mode=mode, partition_by=partition_by)
    except Exception as exc:
        short = short_line_error_from(exc)
        if short is not None:
            raise short from None
        raise
    register_view(spark.table(table), f"{table}_view")
    return LoadResult(ds.name, table, seen.get["rows"], _stored_count(spark, table))


@contextmanager
def open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let tasks keep ``files`` output folders open at once, so that they need not sort their rows by folder."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    # Once as many are open as the setting names, Spark sorts a task's remaining rows.
    spark.conf.set(setting, str(max(files + 1, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def load_with_rejects(
    lines: DataFrame,
    ds: Dataset,
    table: str,
    location: str,
    *,
    reject_table: str | None = None,
    mode: str = "error",
    partition_by: list[str] | None = None,
) -> LoadResult:
    """Tolerant load: quarantine short lines, store the rest.

    Rows and short lines are written by one job into the ``output=rows`` and
    ``output=rejects`` folders of ``location``, each then registered as its own
    table with its own columns, so the archive is parsed once.  With
    ``partition_by`` the rows are laid out by those columns; the rejects, which
    have no value for them, land in one default-partition folder.
    """
    spark = lines.sparkSession
    reject_table = reject_table or f"{table}_rejects"
    partition_by = list(partition_by or [])
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    for name in (table, reject_table):
        if mode == "error" and table_exists(spark, name):
            raise TableExistsError(f"table {name} already exists")
    recs = parse_records(lines, ds)
    short = F.col("short")
    cols = output_columns(ds)
    shared = ("file_path", "line_no")
    combined = recs.select(
        F.when(short, F.lit("rejects")).otherwise(F.lit("rows")).alias("output"),
        *[(F.col(c) if c in shared else F.when(~short, F.col(c))).alias(c) for c in cols],
        *[F.when(short, F.col(c)).alias(c) for c in REJECT_COLUMNS if c not in shared],
    )
    seen = Observation(f"rows_{ds.name}_{uuid.uuid4().hex[:8]}")
    watched = combined.observe(
        seen, F.count(F.lit(1)).alias("matched"), F.count(F.when(F.col("output") == "rejects", F.lit(1))).alias("short")
    )
    # Existing tables keep their rows until the new files are complete.
    root = location.rstrip("/") if mode == "error" else f"{location.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    if partition_by:
        # Dealt out by folder, in parts of even size, a task's rows go to few folders.
        watched = watched.hint("rebalance", "output", *partition_by)
    with open_files(spark, MOST_FOLDERS if partition_by else 2):
        watched.write.partitionBy("output", *partition_by).parquet(root)
    metrics = seen.get
    reject_path = "/".join([f"{root}/output=rejects", *[f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by]])
    reject_schema = combined.select(*REJECT_COLUMNS).schema
    if metrics["short"] == 0:
        spark.createDataFrame([], reject_schema).write.parquet(reject_path)
    row_schema = combined.select(*[c for c in cols if c not in partition_by], *partition_by).schema
    register_table(spark, table, f"{root}/output=rows", row_schema, partition_by)
    register_table(spark, reject_table, reject_path, reject_schema)
    register_view(spark.table(table), f"{table}_view")
    register_view(spark.table(reject_table), f"{reject_table}_view")
    produced = metrics["matched"] - metrics["short"]
    return LoadResult(ds.name, table, produced, _stored_count(spark, table), metrics["short"], reject_table)


def _target(spark, name, table, location):
    if table is None or location is None:
        fresh_table, fresh_location = default_target(spark, name)
        return table or fresh_table, location or fresh_location
    return table, location


def load_strict(spark: SparkSession, root: str, name: str, *, table=None, location=None, mode="error") -> LoadResult:
    """Strict load of one dataset from the landed tables under ``root``."""
    table, location = _target(spark, name, table, location)
    ds = series.dataset(spark, root, name)
    return load_dataset(read_lines(spark, root, name), ds, table, location, mode=mode)


def load(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """Strict load of one dataset; returns the stored table read back by name."""
    result = load_strict(spark, root, name, **kw)
    return read_table(spark, result.table, output_columns(series.dataset(spark, root, name)))


def load_pressure(spark: SparkSession, root: str, **kw) -> DataFrame:
    """All pressure lines of the three eras into one dated table (strict)."""
    return load(spark, root, "pressure", **kw)


def load_temperature(spark: SparkSession, root: str, **kw) -> DataFrame:
    """All temperature lines of the three eras into one dated table (strict)."""
    return load(spark, root, "temperature", **kw)


def load_tolerant(spark: SparkSession, root: str, name: str, *, table=None, location=None, mode="error", partition_by=None) -> LoadResult:
    table, location = _target(spark, name, table, location)
    ds = series.dataset(spark, root, name)
    return load_with_rejects(read_lines(spark, root, name), ds, table, location, mode=mode, partition_by=partition_by)


def load_pressure_with_rejects(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Pressure load that quarantines short lines; returns the stored rows."""
    result = load_tolerant(spark, root, "pressure", **kw)
    return read_table(spark, result.table, output_columns(series.dataset(spark, root, "pressure")))


def load_temperature_with_rejects(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Temperature load that quarantines short lines; returns the stored rows."""
    result = load_tolerant(spark, root, "temperature", **kw)
    return read_table(spark, result.table, output_columns(series.dataset(spark, root, "temperature")))


def load_all(spark: SparkSession, root: str, *, audit_table=None, audit_location=None, targets=None) -> DataFrame:
    """Load both datasets; a failure in one does not stop the other.

    Returns the audit table (one row per dataset), which is also stored.
    ``targets`` maps a dataset to its (table, location).
    """
    rows = []
    for name in DATASETS:
        table, location = (targets or {}).get(name, (None, None))
        try:
            result = load_strict(spark, root, name, table=table, location=location)
            rows.append((name, "ok", result.input_rows, result.table_rows, result.counts_match, None))
        except Exception as exc:  # the next dataset still loads
            text = str(exc).strip()
            message = text.splitlines()[0] if text else type(exc).__name__
            rows.append((name, "failed", None, None, None, message))
    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    audit_table, audit_location = _target(spark, "load_audit", audit_table, audit_location)
    write_table(audit, audit_table, audit_location)
    return read_table(spark, audit_table)
