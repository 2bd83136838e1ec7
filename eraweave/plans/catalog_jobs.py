"""Jobs that store tables and expose them to SQL users.

The incremental load keeps its state next to the table it fills:

``rows/run=<id>``     the records of the files a run loaded
``rejects/run=<id>``  that run's short lines
``files/run=<id>``    the file paths that run loaded
``commits/run=<id>``  a one-row marker written last

A run counts only once its marker exists.  A run stopped at any point before
that leaves rows without a marker; they are ignored, and the next run loads
the same files again under a new id.  Every read of the table joins the rows
with the committed markers, so each file's lines appear exactly once and all
together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.operators.layouts import Dataset
from eraweave.operators.parse import layout_name, output_columns, parse_records
from eraweave.plans import series
from eraweave.plans.loads import REJECT_COLUMNS, default_target, load_tolerant
from eraweave.plans.quality import quarantine_unmatched_lines
from eraweave.sources.catalog import count_table_rows, read_table, register_view, shared_dir
from eraweave.sources.tables import read_lines


def sql_catalog_queries(spark: SparkSession, root: str) -> DataFrame:
    """Load both datasets, register them by name and count each stored table in SQL."""
    frames = []
    for name in ("pressure", "temperature"):
        result = load_tolerant(spark, root, name)
        register_view(spark.table(result.table), f"{name}_daily_records")
        counted = count_table_rows(spark, result.table)
        frames.append(counted.select(F.lit(name).alias("dataset"), F.lit(result.table).alias("table_name"), "table_rows"))
    return frames[0].unionByName(frames[1])


def write_partitioned_pressure_table(
    spark: SparkSession, root: str, *, table: str | None = None, location: str | None = None, mode: str = "error"
) -> DataFrame:
    """Store the tolerant pressure load partitioned by year; read it back by name.

    Reading through the catalog keeps ``year`` a STRING with its original
    text; the columns are reselected in load order because the partition
    column is stored last.
    """
    result = load_tolerant(spark, root, "pressure", table=table, location=location, mode=mode, partition_by=["year"])
    return read_table(spark, result.table, output_columns(series.dataset(spark, root, "pressure")))


def unmatched_files_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """List files no layout reads, after storing their lines in a quarantine table."""
    table, location = default_target(spark, "unmatched_lines")
    return quarantine_unmatched_lines(spark, root, table, location)


# ---------------------------------------------------------------- incremental


class IncrementalStore:
    """The state folders of one incrementally loaded table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, part: str, run_id: str | None = None) -> str:
        base = f"{self.location}/{part}"
        return base if run_id is None else f"{base}/run={run_id}"

    def _read(self, part: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        try:
            return reader.option("basePath", self.path(part)).parquet(self.path(part) + "/run=*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def committed_runs(self) -> DataFrame:
        return self._read("commits", "run STRING, committed_at TIMESTAMP").select("run").distinct()

    def loaded_files(self) -> DataFrame:
        files = self._read("files", "file_path STRING, run STRING")
        return files.join(self.committed_runs(), "run", "left_semi").select("file_path").distinct()

    def rows(self, ds: Dataset) -> DataFrame:
        cols = output_columns(ds)
        schema = ", ".join(f"{c} {'BIGINT' if c == 'line_no' else 'DATE' if c == 'obs_date' else 'STRING'}" for c in cols)
        rows = self._read("rows", schema + ", run STRING")
        return rows.join(self.committed_runs(), "run", "left_semi").select(*cols)


def incremental_run(
    lines: DataFrame, ds: Dataset, store: IncrementalStore, *, files_per_run: int | None = None, run_id: str | None = None
) -> int:
    """Load the matched files that no committed run has loaded; returns files loaded."""
    run_id = run_id or uuid.uuid4().hex[:16]
    recs = parse_records(lines, ds)
    # Files are matched to layouts once per file, not once per line.
    landed = (
        lines.groupBy("file_path")
        .agg(F.min("received_at").alias("_arrived"))
        .where(layout_name(F.col("file_path"), ds.layouts).isNotNull())
    )
    new_files = landed.join(store.loaded_files(), "file_path", "left_anti")
    if files_per_run is not None:
        new_files = new_files.orderBy("_arrived", "file_path").limit(files_per_run)
    new_files = new_files.select("file_path")
    # The file list is stored first and read back, which also fixes the
    # batch: later steps see exactly the files recorded for this run.
    new_files.write.parquet(store.path("files", run_id))
    chosen = store.spark.read.parquet(store.path("files", run_id))
    count = chosen.count()
    if count == 0:
        return 0
    batch = recs.join(chosen, "file_path", "left_semi")
    batch.where(~F.col("short")).select(*output_columns(ds)).write.parquet(store.path("rows", run_id))
    batch.where(F.col("short")).select(*REJECT_COLUMNS).write.parquet(store.path("rejects", run_id))
    marker = store.spark.createDataFrame([(run_id,)], "run STRING").select("run", F.current_timestamp().alias("committed_at"))
    marker.coalesce(1).write.parquet(store.path("commits", run_id))
    return count


def incremental_load_new_files(
    spark: SparkSession, root: str, *, location: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Append newly arrived pressure files run after run; returns the stored rows."""
    location = location or f"{shared_dir(spark)}/eraweave/incremental/pressure_{uuid.uuid4().hex[:12]}"
    ds = series.dataset(spark, root, "pressure")
    store = IncrementalStore(spark, location)
    lines = read_lines(spark, root, "pressure")
    while incremental_run(lines, ds, store, files_per_run=files_per_run):
        pass
    return store.rows(ds)
