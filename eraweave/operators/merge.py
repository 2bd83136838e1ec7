"""Latest-delivery-wins merge of daily records.

Re-deliveries revise readings, so one station day can arrive in several
files.  The merged series keeps, per (station, obs_date), the record with the
latest arrival time; ties go to the greater file path and then the greater
line number, because a later line in a file corrects an earlier one.

The merge is a single grouped aggregation: records compare as structs that begin
with the ordering key, and the greatest is the winner, so the result does not depend on the order in
which files are merged, and applying it again to its own
output changes nothing.  A station day that is delivered over and over
costs no memory: its versions are reduced to one before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEY = ("received_at", "file_path", "line_no")


def latest_per_day(records: DataFrame, value_columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per (station, obs_date): the latest delivered record.

    ``records`` must hold station, obs_date, the ordering key and the value
    columns.  ``keep`` lists further columns carried from the winner.
    """
    keep = [c for c in (keep or []) if c not in ORDER_KEY and c not in value_columns]
    carried = list(ORDER_KEY) + list(value_columns) + keep
    winner = (
        records.where(F.col("obs_date").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.max(F.struct(*carried)).alias("_w"))
    )
    return winner.select("station", "obs_date", *[F.col("_w." + c).alias(c) for c in carried])


def merge_into(existing: DataFrame, incoming: DataFrame, value_columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Merge new records into a merged series; equal to merging all at once."""
    cols = ["station", "obs_date", *ORDER_KEY, *value_columns, *(keep or [])]
    return latest_per_day(existing.select(*cols).unionByName(incoming.select(*cols)), value_columns, keep)
