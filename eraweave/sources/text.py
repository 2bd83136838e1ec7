"""Reading archive text files as lines.

Each delivered file becomes its lines with their 1-based position, the path
relative to the archive root, the station from the ``station=<code>``
folder and the file's modification time as arrival time.  The result has the
same shape as the landed lines tables, so everything downstream works on
either.

A file is read whole (``wholetext``) so line numbers are exact; archive files
hold at most a few thousand lines, so one file is a small unit of work, and
files are spread over tasks by Spark's file splitting.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_COLUMNS = ("file_path", "line_no", "line", "station", "received_at")


def _relative_path(uri: F.Column, root: str) -> F.Column:
    """The path below ``root``; Spark names files by percent-encoded addresses, where a plus sign stands for itself."""
    path = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", root.rstrip("/")) + "/"
    at = F.instr(path, folder)
    outside = F.raise_error(F.concat(path, F.lit(f" does not lie under {root}")))
    return F.when(at > 0, F.substr(path, at + len(folder))).otherwise(outside)


def read_text_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Lines of every file under ``root`` matching ``glob`` (a Hadoop glob).

    A missing file or an unmatched glob raises, so a load never silently
    reads nothing.
    """
    files = spark.read.text(f"{root.rstrip('/')}/{glob}", wholetext=True)
    per_file = files.select(
        _relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value"),
    )
    # A final newline ends the last line; it does not start another one.
    body = F.regexp_replace("value", "\n\\z", "")
    exploded = per_file.select(
        "file_path",
        "received_at",
        F.posexplode(F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1))).alias(
            "pos", "line"
        ),
    )
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
        F.regexp_extract("file_path", r"station=([^/]+)/", 1).alias("station"),
        "received_at",
    )


def read_text_file(spark: SparkSession, root: str, relative_path: str) -> DataFrame:
    """Lines of one file, addressed relative to the archive root."""
    return read_text_files(spark, root, relative_path)
