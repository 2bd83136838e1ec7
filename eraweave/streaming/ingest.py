"""Structured Streaming jobs over the landed line tables.

The line tables are read with the file stream source, so newly landed files
are picked up batch by batch.  Every job keeps a checkpoint next to its
output; a restart resumes from it and neither drops nor repeats a line:
file sinks commit each batch once, and ``foreachBatch`` writers overwrite the
batch's own folder, so a replayed batch replaces rather than adds.

The jobs run with ``availableNow`` triggers: each call consumes everything
landed so far and stops, which suits archives that are delivered in bulk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.functions import reading_value, utc_day
from eraweave.operators.parse import output_columns, parse_records
from eraweave.plans import series
from eraweave.plans.loads import REJECT_COLUMNS
from eraweave.sources.catalog import shared_dir

LINES_SCHEMA = "file_path STRING, line_no BIGINT, line STRING, station STRING, received_at TIMESTAMP"


def line_stream(spark: SparkSession, root: str, dataset: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The dataset's landed lines as a stream of newly landed files."""
    source = f"{root.rstrip('/')}/{dataset}_lines.parquet*"
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _job_dir(spark: SparkSession, name: str, out: str | None) -> str:
    return (out or f"{shared_dir(spark)}/eraweave/streams/{name}_{uuid.uuid4().hex[:12]}").rstrip("/")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest


def start_ingest(spark: SparkSession, root: str, dataset: str, out: str) -> None:
    """Consume the landed lines into ``out/rows`` and ``out/rejects`` and stop."""
    ds = series.dataset(spark, root, dataset)
    recs = parse_records(line_stream(spark, root, dataset), ds)
    rows = recs.where(~F.col("short")).select(*output_columns(ds))
    rejects = recs.where(F.col("short")).select(*REJECT_COLUMNS)
    queries = [
        frame.writeStream.format("parquet")
        .option("path", f"{out}/{part}")
        .option("checkpointLocation", f"{out}/_checkpoints/{part}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        for part, frame in (("rows", rows), ("rejects", rejects))
    ]
    for q in queries:
        _run(q)


def ingested_rows(spark: SparkSession, root: str, dataset: str, out: str) -> DataFrame:
    ds = series.dataset(spark, root, dataset)
    return spark.read.parquet(f"{out}/rows").select(*output_columns(ds))


def stream_ingest(spark: SparkSession, root: str, dataset: str, *, out: str | None = None) -> DataFrame:
    out = _job_dir(spark, f"ingest_{dataset}", out)
    start_ingest(spark, root, dataset, out)
    return ingested_rows(spark, root, dataset, out)


def stream_ingest_pressure_lines(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Pressure lines parsed continuously into the pressure table (short lines quarantined)."""
    return stream_ingest(spark, root, "pressure", **kw)


def stream_ingest_temperature_lines(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Temperature lines parsed continuously into the temperature table (short lines quarantined)."""
    return stream_ingest(spark, root, "temperature", **kw)


# ---------------------------------------------------------------- arrival counts

ARRIVALS = "dataset STRING, arrival_day DATE, file_path STRING, lines BIGINT, newest TIMESTAMP, batch_id BIGINT"


def _count_batch(spark: SparkSession, out: str, delay: str):
    """Store a batch's lines per dataset, day and file, and move the days that its watermark closes."""

    def closed(newest) -> Column:
        watermark = F.unix_seconds(F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {delay}"))
        return F.coalesce(F.unix_date(F.col("arrival_day")) * 86400 + 86400 <= watermark, F.lit(False))

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dataset", utc_day(F.col("received_at")).alias("arrival_day"), "file_path").agg(
            F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("newest")
        )
        counts.write.mode("overwrite").parquet(f"{out}/arrivals/batch_id={batch_id}")
        stored = spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals").where(F.col("batch_id") <= batch_id)
        here = F.col("batch_id") == batch_id
        marks = stored.agg(F.max("newest").alias("now"), F.max(F.when(~here, F.col("newest"))).alias("before")).first()
        # A late line of a closed day adds a further row, so no line is lost.
        moved = stored.where(closed(marks.now) & (here | ~closed(marks.before)))
        moved.drop("batch_id", "newest").write.mode("overwrite").parquet(f"{out}/closed_days/batch_id={batch_id}")

    return run


def stream_daily_arrival_counts(
    spark: SparkSession, root: str, *, out: str | None = None, delay: str = "30 days", max_files_per_trigger: int = 100
) -> DataFrame:
    """Lines and files per arrival day and dataset from the line streams.

    Every batch stores its counts per day and file, and the result sums them, so
    each line counts whenever it arrives.  Once the newest arrival lies
    ``delay`` behind a day's end, the day's rows are appended to
    ``out/closed_days``; lines that come later still follow them there.
    """
    out = _job_dir(spark, "arrival_counts", out)
    frames = [
        line_stream(spark, root, name, max_files_per_trigger).select(F.lit(name).alias("dataset"), "file_path", "received_at")
        for name in ("pressure", "temperature")
    ]
    _run(
        frames[0].unionByName(frames[1]).writeStream.foreachBatch(_count_batch(spark, out, delay))
        .option("checkpointLocation", f"{out}/_checkpoints/arrivals")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals").groupBy("dataset", "arrival_day").agg(
        F.sum("lines").alias("lines"), F.countDistinct("file_path").alias("files")
    )


# ---------------------------------------------------------------- running extremes

EXTREMES_SCHEMA = "station STRING, highest_max DOUBLE, highest_date DATE, lowest_min DOUBLE, lowest_date DATE"


def running_extremes_stream(parsed: DataFrame) -> DataFrame:
    """Per station the highest maximum and lowest minimum so far, with their earliest dates."""
    tmax = reading_value(F.col("temperature_max"))
    tmin = reading_value(F.col("temperature_min"))
    day = F.unix_date("obs_date")
    late = F.lit(10_000_000)
    # The highest value wins; among equal values the earliest date, dated rows first.
    hi = F.max(F.when(tmax.isNotNull(), F.struct(tmax.alias("v"), F.coalesce(-day, -late).alias("d"))))
    lo = F.min(F.when(tmin.isNotNull(), F.struct(tmin.alias("v"), F.coalesce(day, late).alias("d"))))
    agg = parsed.groupBy("station").agg(hi.alias("_hi"), lo.alias("_lo"))

    def dated(c, sign: int):
        return F.when(c != sign * late, F.date_from_unix_date(c * sign))

    return agg.where(F.col("_hi").isNotNull() | F.col("_lo").isNotNull()).select(
        "station",
        F.col("_hi.v").alias("highest_max"),
        dated(F.col("_hi.d"), -1).alias("highest_date"),
        F.col("_lo.v").alias("lowest_min"),
        dated(F.col("_lo.d"), 1).alias("lowest_date"),
    )


def stream_station_running_extremes(spark: SparkSession, root: str, *, out: str | None = None) -> DataFrame:
    """All-time extremes per station, kept as streaming state across batches.

    Each batch writes the full current table to its own snapshot folder; the
    result is the newest snapshot.
    """
    out = _job_dir(spark, "running_extremes", out)
    ds = series.dataset(spark, root, "temperature")
    parsed = parse_records(line_stream(spark, root, "temperature"), ds).where(~F.col("short"))
    extremes = running_extremes_stream(parsed)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/snapshots/batch_id={batch_id}")

    _run(
        extremes.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", f"{out}/_checkpoints/extremes")
        .trigger(availableNow=True)
        .start()
    )
    snaps = spark.read.schema(EXTREMES_SCHEMA + ", batch_id BIGINT").parquet(f"{out}/snapshots")
    newest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(newest, "batch_id", "left_semi").select("station", "highest_max", "highest_date", "lowest_min", "lowest_date")


# ---------------------------------------------------------------- late files

LATE_SCHEMA = "dataset STRING, file_path STRING, arrival_day DATE, late_lines BIGINT, watermark TIMESTAMP, batch_id BIGINT"


def stream_late_file_report(spark: SparkSession, root: str, *, out: str | None = None, delay: str = "2 days") -> DataFrame:
    """Files whose lines arrived after the watermark had closed their arrival day.

    The watermark is the greatest arrival time seen in earlier batches minus
    ``delay``; a line is late when its whole arrival day (UTC) ends at or
    before the watermark in force when its batch arrives.  Each batch writes
    its late files and the new high-water mark to its own folders.
    """
    out = _job_dir(spark, "late_files", out)
    delay_expr = F.expr(f"INTERVAL {delay}")
    arrivals = [
        line_stream(spark, root, name).select(F.lit(name).alias("dataset"), "file_path", "received_at")
        for name in ("pressure", "temperature")
    ]

    def report(batch: DataFrame, batch_id: int) -> None:
        marks = spark.read.schema("max_seen TIMESTAMP, batch_id BIGINT").parquet(f"{out}/marks")
        # One scalar: the high-water mark of the earlier batches.
        max_seen = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_seen")).first()[0]
        day = utc_day(F.col("received_at"))
        watermark = F.lit(max_seen).cast("timestamp") - delay_expr
        late = (
            batch.withColumn("watermark", watermark)
            .where(F.col("watermark").isNotNull() & ((F.unix_date(day) + 1) * 86400 <= F.unix_seconds("watermark")))
            .groupBy("dataset", "file_path", day.alias("arrival_day"), "watermark")
            .agg(F.count(F.lit(1)).alias("late_lines"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        late.write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
        seen = batch.agg(F.max("received_at").alias("max_seen"))
        seen.write.mode("overwrite").parquet(f"{out}/marks/batch_id={batch_id}")

    spark.createDataFrame([], "max_seen TIMESTAMP").write.mode("overwrite").parquet(f"{out}/marks/batch_id=-1")
    _run(
        arrivals[0].unionByName(arrivals[1]).writeStream.foreachBatch(report)
        .option("checkpointLocation", f"{out}/_checkpoints/late")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/late").select(
        "dataset", "file_path", "arrival_day", "late_lines", "watermark", "batch_id"
    )

