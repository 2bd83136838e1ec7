"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come) and normalised.  The exponent is bisected
until the mixture just meets a limit: a least entropy, or a most often that any
source is repeated.  The weights and a token budget then say how often each
source is read.  Every reading is another permutation of the source, and equal
stretches of all sources make up each block, so every block has the mixture's
weights.

Everything is DataFrame operations.  A document's place in its source comes from
a hash and the token counts of hash slices, so no text is shuffled and no source
is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize

#: Slices of a source whose token counts are known when a document is placed.
SLICES = 64
#: The exponent is found within 1 / PARTS ** PASSES.
PARTS, PASSES = 32, 4


def token_estimate(text: Column) -> Column:
    """Tokens of a text, at about four bytes each; at least 1."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1))


def _mixture(sources: DataFrame, low: float, high: float, budget: float | None) -> DataFrame:
    """Entropy and most repetition of the mixtures at PARTS + 1 exponents from ``low`` to ``high``."""
    step = (high - low) / PARTS
    tried = sources.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(PARTS))))
    tried = tried.withColumn("power", F.pow(F.col("share"), F.lit(low) + F.col("k") * step))
    # With p = power / sum(power): entropy = ln(sum) - sum(power * ln(power)) / sum.
    total = F.sum("power")
    dense = F.col("power") / F.col("share")
    most = F.max(dense) / (F.min(dense) if budget is None else total / F.lit(budget))
    return tried.groupBy("k").agg(
        (F.log(total) - F.sum(F.col("power") * F.log("power")) / total).alias("entropy"), most.alias("repeats")
    )


def temperature(
    sources: DataFrame, *, min_entropy: float | None = None, max_repeats: float | None = None, budget: float | None = None
) -> float:
    """The exponent at which the mixture of ``sources`` (with their ``share``) meets the limit.

    ``min_entropy`` (in nats) asks for the largest exponent that reaches it,
    ``max_repeats`` for the smallest that keeps to it; ``budget`` is the number
    of times that all tokens together are read, by default as often as it takes
    to read every source whole.  A limit out of reach gives the nearest end.
    """
    if (min_entropy is None) == (max_repeats is None):
        raise ValueError("give either min_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        found = {r.k: r for r in _mixture(sources, low, high, budget).collect()}
        if not found:
            return 1.0
        step = (high - low) / PARTS
        if min_entropy is not None:
            good = [k for k, r in found.items() if r.entropy >= min_entropy - 1e-12]
            at = max(good, default=0)
            low, high = low + at * step, low + min(at + 1, PARTS) * step
        else:
            good = [k for k, r in found.items() if r.repeats <= max_repeats + 1e-12]
            at = min(good, default=PARTS)
            low, high = low + max(at - 1, 0) * step, low + at * step
    return low if min_entropy is not None else high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    min_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: float | None = None,
    blocks: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Every document as often as the mixture reads it, with its ``reading`` (from 0), ``block`` and ``place``.

    Sort by ``block`` and ``place`` for the training order.  Without a
    ``budget`` every document is read at least once.  Columns of ``docs`` pass
    through; existing ones named ``reading``, ``block`` or ``place`` are
    replaced.  NULL is a source of its own, a NULL text counts as one token, and
    repeated rows are placed alike.
    """
    out = [c for c in docs.columns if c.lower() not in ("reading", "block", "place")]
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / (1 << 40)
    # The documents' own columns travel under numbers, so that no name of theirs can clash.
    own = {c: f"_own{k}" for k, c in enumerate(out)}
    placed = docs.select(
        *[F.col(f"`{c}`").alias(name) for c, name in own.items()],
        token_estimate(F.col(text_col)).alias("_tokens"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        unit.alias("_unit"),
    ).withColumn("_slice", F.floor(F.col("_unit") * SLICES))
    slices = materialize(
        placed.groupBy("_source", "_slice").agg(F.sum("_tokens").alias("tokens")), "slices"
    )
    sources = slices.groupBy("_source").agg(F.sum("tokens").alias("total"))
    everything = sources.agg(F.sum("total").alias("n")).first().n or 1
    sources = sources.withColumn("share", F.col("total") / everything)
    power = temperature(sources, min_entropy=min_entropy, max_repeats=max_repeats, budget=budget)
    dense = F.pow("share", F.lit(power - 1))
    whole = sources.agg(F.min(dense).alias("least"), F.sum(F.pow("share", F.lit(power))).alias("all")).first()
    scale = 1 / (whole.least or 1) if budget is None else budget / (whole["all"] or 1)
    # Tokens of a source's earlier slices: at most SLICES rows for each source.
    earlier = (
        slices.alias("s")
        .join(slices.select("_source", F.col("_slice").alias("before"), F.col("tokens").alias("past")), "_source")
        .groupBy("_source", "_slice")
        .agg(F.first("tokens").alias("tokens"), F.sum(F.when(F.col("before") < F.col("_slice"), F.col("past")).otherwise(0)).alias("past"))
    )
    plan = earlier.join(sources, "_source").select(
        "_source",
        "_slice",
        (F.col("past") / F.col("total")).alias("_from"),
        (F.col("tokens") / F.col("total")).alias("_wide"),
        F.greatest(dense * scale, F.lit(1.0) if budget is None else F.lit(0.0)).alias("_readings"),
    )
    at = F.col("_from") + F.col("_wide") * (F.col("_unit") * SLICES - F.col("_slice"))
    times = F.ceil(F.col("_readings") - at).cast("int")
    read = (
        placed.join(plan, ["_source", "_slice"])
        .withColumn("_at", at)
        .withColumn("reading", F.explode(F.sequence(F.lit(0), F.greatest(times, F.lit(0)))))
        .where(F.col("reading") < times)
    )
    progress = (F.col("reading") + F.col("_at")) / F.col("_readings")
    return read.select(
        *[F.col(name).alias(c) for c, name in own.items()],
        "reading",
        F.least(F.floor(progress * blocks), F.lit(blocks - 1)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed), "reading", "_unit").alias("place"),
    )


#: No source is read more often than this while every source is read whole.
MOST_READINGS = 2.0


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents: flattened source weights, no source read more than twice."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs, max_repeats=MOST_READINGS).select("doc_id", "source", "reading", "block", "place")
