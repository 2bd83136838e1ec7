"""Writing the merged daily series back out as uniform text.

Each station day becomes one line: the ISO date, then the dataset's reading
tokens in output column order, separated by single blanks, LF endings.  Files
go under ``<root>/<dataset>/station=<station>/``; each station's lines are
written by one task in date order (a station holds at most one line per
calendar day, so a task's share stays bounded).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.plans import series
from eraweave.sources.catalog import shared_dir
from eraweave.sources.tables import DATASETS


def canonical_lines(merged: DataFrame, reading_columns: list[str]) -> DataFrame:
    """station, obs_date and the canonical text line of each merged row."""
    line = F.concat_ws(" ", F.date_format("obs_date", "yyyy-MM-dd"), *[F.col(c) for c in reading_columns])
    return merged.select("station", "obs_date", line.alias("line"))


def write_canonical_text(spark: SparkSession, root: str, out_root: str) -> None:
    """Write both datasets' merged series as text folders under ``out_root``."""
    for name in DATASETS:
        ds = series.dataset(spark, root, name)
        lines = canonical_lines(series.merged(spark, root, name), list(ds.reading_columns))
        (
            lines.repartition("station")
            .sortWithinPartitions("station", "obs_date")
            .select("station", "line")
            .write.partitionBy("station")
            .text(f"{out_root.rstrip('/')}/{name}")
        )


def read_canonical_text(spark: SparkSession, out_root: str) -> DataFrame:
    """Read the text folders back: dataset, station, obs_date, line."""
    frames = []
    for name in DATASETS:
        text = spark.read.schema("value STRING, station STRING").text(f"{out_root.rstrip('/')}/{name}")
        frames.append(
            text.select(
                F.lit(name).alias("dataset"),
                "station",
                F.to_date(F.substring("value", 1, 10), "yyyy-MM-dd").alias("obs_date"),
                F.col("value").alias("line"),
            )
        )
    return frames[0].unionByName(frames[1])


def export_canonical_text(spark: SparkSession, root: str, *, out_root: str | None = None) -> DataFrame:
    """Export the merged series as canonical text and return the lines as read back."""
    out_root = out_root or f"{shared_dir(spark)}/eraweave/export_{uuid.uuid4().hex[:12]}"
    write_canonical_text(spark, root, out_root)
    return read_canonical_text(spark, out_root)
