"""As-of joins: which version of something held at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(requests: DataFrame, versions: DataFrame, on: list[str], asked: str, since: str) -> DataFrame:
    """Every request with the newest version of its key that began at or before the time it asks for.

    Both frames hold the key columns ``on``; ``asked`` is the requests' time and
    ``since`` the one at which a version begins.  Adds ``found``, the version's
    further columns as a struct (NULL if none held yet), and ``versions``, how many the key has in
    all.  Keys compare as equal where both are NULL; versions that begin at the same time
    count as one, and any of them may be found.

    Requests and versions are sorted together by time within their key and read once,
    so the work grows with their sum, however many versions a key has.
    """
    further = [c for c in versions.columns if c not in on]
    told = [c for c in requests.columns if c not in on]
    # A version that begins just when a request asks comes first, as it holds then.
    timeline = versions.select(
        *on, F.col(since).alias("_at"), F.lit(0).alias("_order"), F.struct(*further).alias("_version"), F.lit(None).alias("_request")
    ).unionByName(
        requests.select(*on, F.col(asked).alias("_at"), F.lit(1).alias("_order"), F.lit(None).alias("_version"), F.struct(*told).alias("_request"))
    )
    key = Window.partitionBy(*on)
    until = key.orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.select(
            *on, "_request", F.last("_version", ignorenulls=True).over(until).alias("found"), F.count("_version").over(key).alias("versions")
        )
        .where("_request IS NOT NULL")
        .select(*on, *[F.col(f"_request.{c}").alias(c) for c in told], "found", "versions")
    )
