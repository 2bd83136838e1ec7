"""Views and Parquet catalog tables.

Tables are external Parquet tables at an explicit location, registered in
the session catalog so SQL users can query them by name.  Writing goes
first stores the files and then registers them, so a failed job leaves no
table behind, and an overwritten table keeps its rows until the new ones are
complete.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableExistsError(RuntimeError):
    """The target table already exists and overwrite was not asked for."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables, checkpoints and job state.

    This is the folder named by ``spark.checkpoint.dir``; jobs keep their
    tables and checkpoints there so that a lost executor loses nothing.  A
    session without one falls back to its SQL warehouse folder, which is
    shared storage on a cluster as well.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut a long lineage before a multi-pass consumer such as model fitting.

    The rows are checkpointed into ``spark.checkpoint.dir`` (reliable storage,
    so a lost executor does not force recomputation from the archive); a
    session without one writes them under the shared folder instead.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_dir(spark)}/eraweave/materialized/{name}_{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or none where there is no such folder yet."""
    if path is not None:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.createDataFrame([], schema)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name``, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_table(
    df: DataFrame,
    name: str,
    location: str,
    *,
    mode: str = "error",
    partition_by: list[str] | None = None,
) -> None:
    """Store ``df`` as a Parquet catalog table at ``location``.

    ``mode='error'`` refuses an existing table; ``mode='overwrite'`` writes the
    new rows to a folder of their own under ``location`` and then points the
    table there.  ``partition_by`` lays the files out by those columns.
    """
    spark = df.sparkSession
    if mode not in ("error", "overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode == "error" and table_exists(spark, name):
        raise TableExistsError(f"table {name} already exists")
    if mode == "overwrite":
        version = f"{location.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
        partition_by = partition_by or []
        df.write.partitionBy(*partition_by).parquet(version)
        columns = [c for c in df.columns if c not in partition_by]
        register_table(spark, name, version, df.select(*columns, *partition_by).schema, partition_by)
        return
    writer = df.write.format("parquet").option("path", location).mode(
        "errorifexists" if mode == "error" else mode
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: list[str] | None = None
) -> None:
    """Point the catalog table ``name`` at the Parquet files under ``path``, with exactly ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def read_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table by name, optionally reselecting columns in a given order.

    Partition columns move last in a partitioned table; reselecting restores
    the order the table was written in.
    """
    df = spark.table(name)
    return df.select(*columns) if columns else df


def count_table_rows(spark: SparkSession, name: str) -> DataFrame:
    """Count a stored table in SQL: one row with ``table_rows``."""
    return spark.sql("SELECT count(*) AS table_rows FROM IDENTIFIER(:t)", args={"t": name})
