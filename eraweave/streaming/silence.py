"""Alerts for stations that have stopped delivering, kept up while lines stream in.

Arrivals come in any order: a file can bring lines that were received months
before those already seen.  So the state of a station is not its last arrival but
its active stretches, spans of time without a silence in them.  A late arrival
lengthens a stretch or joins two, which takes an alert back.  However many lines a
station delivers, its state holds at most one stretch for every silence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from eraweave.sources.catalog import read_if_present, shared_dir
from eraweave.sources.tables import DATASETS
from eraweave.streaming.ingest import line_stream

SILENT_DAYS = 90
STATE = "begins ARRAY<BIGINT>, ends ARRAY<BIGINT>"


def join_stretches(begins: np.ndarray, ends: np.ndarray, longest_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches with those joined that lie no further apart than ``longest_gap``."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(begins[1:] - ends[:-1] > longest_gap) + 1
    return begins[np.concatenate(([0], apart))], ends[np.concatenate((apart - 1, [len(ends) - 1]))]


def _follow(silent_days: int):
    longest_gap = silent_days * 86_400_000_000

    def follow(key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [np.array(part, np.int64) for part in (state.get if state.exists else ([], []))]
        for pdf in arrivals:
            seen = np.unique(pdf["at"].to_numpy(np.int64))
            held = list(join_stretches(np.concatenate((held[0], seen)), np.concatenate((held[1], seen)), longest_gap))
        begins, ends = (part.tolist() for part in held)
        state.update((begins, ends))
        yield pd.DataFrame({"station": [key[0]], "begins": [begins], "ends": [ends]})

    return follow


def follow_stations(spark: SparkSession, root: str, out: str, *, silent_days: int = SILENT_DAYS, max_files_per_trigger: int = 100) -> None:
    """Consume all lines that have landed since the last call and bring every station's stretches up to date below ``out``."""
    streams = [line_stream(spark, root, name, max_files_per_trigger).select("station", F.unix_micros("received_at").alias("at")) for name in DATASETS]
    stretches = streams[0].union(streams[1]).groupBy("station").applyInPandasWithState(
        _follow(silent_days), f"station STRING, {STATE}", STATE, "update", "NoTimeout"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/stretches/batch_id={batch_id}")

    query = (
        stretches.writeStream.outputMode("update").foreachBatch(store)
        .option("checkpointLocation", f"{out}/_checkpoints/stretches").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_alerts(spark: SparkSession, out: str, *, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The alerts as of everything consumed so far.

    One row for each time that a station delivered nothing for more than
    ``silent_days`` days; ``resumed_at`` is NULL while it is silent.  The greatest arrival
    time of all stations tells how late it is.
    """
    stored = read_if_present(spark, f"{out}/stretches", f"station STRING, {STATE}, batch_id BIGINT")
    newest = stored.groupBy("station").agg(F.max_by(F.struct("begins", "ends"), "batch_id").alias("s"))
    clock = newest.agg(F.max(F.array_max("s.ends")).alias("clock"))
    silences = newest.select(
        "station", F.posexplode("s.ends").alias("k", "end"), F.get("s.begins", F.col("k") + 1).alias("next")
    ).withColumn("alert", F.col("end") + silent_days * 86_400_000_000)
    return (
        silences.join(F.broadcast(clock))
        .where("next IS NOT NULL OR alert < clock")
        .select(
            "station",
            F.timestamp_micros("end").alias("last_received"),
            F.timestamp_micros("alert").alias("alert_at"),
            F.timestamp_micros("next").alias("resumed_at"),
        )
    )


def silent_station_alerts(spark: SparkSession, root: str, *, out: str | None = None, max_files_per_trigger: int = 100) -> DataFrame:
    """Stations that delivered nothing for 90 days, and when they resumed; a further call with the same ``out`` goes on where the last one stopped."""
    out = out or f"{shared_dir(spark)}/eraweave/streams/silence_{uuid.uuid4().hex[:12]}"
    follow_stations(spark, root, out, max_files_per_trigger=max_files_per_trigger)
    return current_alerts(spark, out)


# Reference SQL (DuckDB) for silent_station_alerts.
SILENT_STATION_ALERTS_SQL = """
WITH a AS (SELECT station, received_at FROM pressure_lines UNION SELECT station, received_at FROM temperature_lines),
     n AS (SELECT station, received_at, lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS next,
                  max(received_at) OVER () AS clock FROM a)
SELECT station, received_at AS last_received, received_at + INTERVAL 90 DAY AS alert_at, next AS resumed_at
FROM n WHERE coalesce(next, clock) > received_at + INTERVAL 90 DAY
"""
