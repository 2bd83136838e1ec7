"""Connected components of a link table, by alternating star contraction.

Each round re-hangs every node's neighbours below the smallest node known near
it, until every node points at the smallest one it can reach.  Rounds grow with
the logarithm of a component's diameter.  Links stay distributed: smallest
neighbours are aggregated before the shuffle, and the join that follows lets
Spark split a node with very many links.  Every round ends in a reliable
checkpoint, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours below its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    larger = links.select(F.col("b").alias("node"), F.col("a").alias("larger"))
    return (
        larger.join(least, "node")
        .select(F.col("larger").alias("a"), F.least("least", "node").alias("b"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    passed = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return passed.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node it reaches.

    ``links`` has two LONG columns, in either direction; repeated links and
    links of a node with itself are allowed, links with a NULL are ignored.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    seen = materialize(
        links.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = seen.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        seen = materialize(_hang_smaller(_hang_larger(seen)), "links")
    roots = seen.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return seen.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
