"""Station days that the loads lose in damaged lines, and how to get them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.functions import valid_date
from eraweave.operators.layouts import Dataset
from eraweave.operators.merge import ORDER_KEY
from eraweave.operators.parse import with_surplus_records
from eraweave.plans import series
from eraweave.sources.tables import DATASETS


def _least_tokens(ds: Dataset) -> Column:
    """Tokens that a line needs to hold its date and one reading."""
    need = F.lit(None).cast("int")
    for lay in ds.layouts:
        date = max(lay.position(c) for c in ("year", "month", "day"))
        reading = min(lay.position(c) for c in ds.reading_columns if lay.position(c) is not None)
        need = F.when(F.col("layout") == lay.name, max(date, reading) + 1).otherwise(need)
    return need


def recovered_days(records: DataFrame, ds: Dataset) -> DataFrame:
    """Station days found in damaged lines alone, one row each, the latest delivery winning.

    ``records`` are all parsed lines of a dataset, short ones included.  Two kinds
    of record are recovered: ``short``, a line that ends after its date and at least
    one reading (the others count as missing), and ``run_together``, a second
    record at the end of a line.  Days that any whole line gives are left out.
    """
    whole = ~F.col("short")
    kind = F.when(whole, "whole").when(F.col("token_count") >= _least_tokens(ds), "short")
    first = F.struct(kind.alias("kind"), *ds.columns)
    second = F.struct(F.lit("run_together").alias("kind"), *[F.col(f"surplus.{c}") for c in ds.columns])
    found = with_surplus_records(records, ds).select(
        "station", *ORDER_KEY, F.inline(F.when(F.col("surplus").isNotNull(), F.array(first, second)).otherwise(F.array(first)))
    )
    readings = F.array(*[F.coalesce(c, F.lit("NaN")) for c in ds.reading_columns])
    dated = found.where("kind IS NOT NULL").select(
        "station", valid_date(F.col("year"), F.col("month"), F.col("day")).alias("obs_date"), "kind", *ORDER_KEY, readings.alias("readings")
    )
    # Whole and damaged lines meet in one aggregation, so the archive is parsed and shuffled once.
    lost = F.max(F.when(F.col("kind") != "whole", F.struct(*ORDER_KEY, "kind", "readings"))).alias("lost")
    days = dated.where("obs_date IS NOT NULL").groupBy("station", "obs_date").agg(lost, F.bool_or(F.col("kind") == "whole").alias("held"))
    return days.where("NOT held").select(
        F.lit(ds.name).alias("dataset"), "station", "obs_date", "lost.readings", "lost.kind", "lost.file_path", "lost.line_no"
    )


def recover_quarantined_days(spark: SparkSession, root: str) -> DataFrame:
    """Station days of both datasets that only short or run-together lines hold."""
    frames = [recovered_days(series.records(spark, root, name), series.dataset(spark, root, name)) for name in DATASETS]
    return frames[0].unionByName(frames[1])
