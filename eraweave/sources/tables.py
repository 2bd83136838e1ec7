"""Reading the landed archive tables.

The archive is stored as Parquet tables side by side under one root:
``layouts``, ``stations``, ``archive_files``, ``pressure_lines`` and
``temperature_lines``.  Readers take the root as an argument and return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATASETS = ("pressure", "temperature")


def read_archive_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One archive table by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Session setting: into how many partitions line tables are dealt before they are parsed.
SCAN_PARTITIONS = "eraweave.scan.partitions"


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Deal a scan into as many partitions as the session setting ``eraweave.scan.partitions`` names.

    Set it where a table lies in a few large row groups, which would leave the
    parsing on a few cores.  Without the setting the scan stays as it is and
    costs no shuffle.  Rows are dealt by a hash of ``keys``, so a repeated task
    sees the same rows.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def read_lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The landed lines of one dataset: file_path, line_no, line, station, received_at."""
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}")
    return spread(read_archive_table(spark, root, f"{dataset}_lines"), ("file_path", "line_no"))


def read_layouts(spark: SparkSession, root: str) -> DataFrame:
    return read_archive_table(spark, root, "layouts")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_archive_table(spark, root, "archive_files")


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_archive_table(spark, root, "stations")
