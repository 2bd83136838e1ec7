"""Near-duplicate vectors: a forest of random-projection trees with overlapping leaves.

Each tree halves the vectors again and again along random directions.  A
vector close to a border goes to both sides, and many trees are grown, so two
vectors within the threshold share a leaf of some tree almost surely.  Leaves
are compared in full, in blocks of bounded size.  Borders come from a bounded
sample; every vector is placed and compared.  Vectors of each length have a
forest of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.components import connected_components
from eraweave.llm.minhash import forest
from eraweave.llm.vectors import comparable, directions, matrix
from eraweave.sources.catalog import materialize

TREES = 10
#: Vectors per leaf that trees aim at, vectors per compared block, and vectors that borders are taken from at most.
LEAF, BLOCK, SAMPLE_ROWS = 1000, 1024, 10_000
#: Vectors this close to a border, in standard deviations of the projection, go to both sides.
OVERLAP = 0.2


class Tree:
    """One direction per level, and a border for each node that the sample still reaches."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        ahead = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
        self.ways = ahead / np.linalg.norm(ahead, axis=1, keepdims=True)
        seen = sample @ self.ways.T
        self.margin = OVERLAP * seen.std(0)
        self.usual = np.median(seen, 0)
        self.borders: list[dict[int, float]] = []
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            kinds, inverse, held = np.unique(node, return_inverse=True, return_counts=True)
            rows = np.split(np.argsort(inverse, kind="stable"), np.cumsum(held)[:-1])
            borders = {int(k): float(np.median(seen[r, level])) for k, r in zip(kinds, rows, strict=True) if len(r) >= 16}
            self.borders.append(borders)
            node = 2 * node + (seen[:, level] > self._border(node, level))

    def _border(self, node: np.ndarray, level: int) -> np.ndarray:
        kinds, inverse = np.unique(node, return_inverse=True)
        return np.array([self.borders[level].get(int(k), self.usual[level]) for k in kinds])[inverse]

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each row belongs to."""
        seen = x @ self.ways.T
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        for level in range(len(self.ways)):
            beyond = seen[row, level] - self._border(node, level)
            right, left = beyond > -self.margin[level], beyond <= self.margin[level]
            row = np.concatenate((row[left], row[right]))
            node = np.concatenate((2 * node[left], 2 * node[right] + 1))
        return row, node


def _plant(forests: dict[int, list[Tree]]):
    """Each vector once for every leaf it is in, with all its leaves alongside; ``forests`` has the trees for each length."""

    def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        lengths = pc.list_value_length(batch.column("vector"))
        for width in lengths.unique().to_pylist():
            yield width, batch.filter(pc.equal(lengths, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part in (p for at in range(0, len(batch), 2000) for p in by_length(batch.slice(at, 2000))):
                x = directions(matrix(part.column("vector")))
                found = [(r, (t << 48) + leaf) for t, tree in enumerate(forests[width]) for r, leaf in [tree.leaves(x)]]
                row, leaf = (np.concatenate(c) for c in zip(*found, strict=True))
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                own = np.split(leaf, np.searchsorted(row, np.arange(1, len(x))))
                all_leaves = pa.array([o.tobytes() for o in own], pa.binary())
                rows = pa.array(row)
                out = [pa.array(np.full(len(row), width, np.int32)), pa.array(leaf), part.column("node").take(rows), part.column("copies").take(rows)]
                out += [pa.array([v.tobytes() for v in x], pa.binary()).take(rows), all_leaves.take(rows)]
                yield pa.RecordBatch.from_arrays(out, ["width", "leaf", "node", "copies", "direction", "leaves"])

    return run


def met_before(leaf: int, leaves: list[np.ndarray]) -> np.ndarray:
    """Which pairs of vectors also share a leaf of lower number, so that each link is counted once."""
    earlier = [own[own < leaf] for own in leaves]
    kinds, column = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(leaves), len(kinds)), np.float32)
    member[np.repeat(np.arange(len(leaves)), [len(e) for e in earlier]), column] = 1
    return member @ member.T > 0


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        x = np.frombuffer(b"".join(table["direction"].to_pylist()), np.float64).reshape(len(node), -1)
        linked = x @ x.T >= least
        np.fill_diagonal(linked, False)
        if table["x"][0].as_py() != table["y"][0].as_py():
            linked &= block[:, None] != block
        a, b, n = [], [], []
        some = np.flatnonzero(linked.any(1))
        if len(some):
            linked = linked[np.ix_(some, some)]
            leaves = [np.frombuffer(v, np.int64) for v in table["leaves"].take(pa.array(some)).to_pylist()]
            fresh = linked & ~met_before(table["leaf"][0].as_py(), leaves)
            partners = fresh @ copies[some]
            pairs = forest(linked)
            a = np.concatenate((node[some], node[some[[p[1] for p in pairs]]]))
            b = np.concatenate((node[some], node[some[[p[0] for p in pairs]]]))
            n = np.concatenate((partners, np.zeros(len(pairs), np.int64)))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "partners": pa.array(n, pa.int64())})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, least: float = 0.9, trees: int = TREES
) -> DataFrame:
    """Which vectors point almost the same way: one row per input row.

    Two vectors are linked when their cosine, in double precision, is at least
    ``least``.  Returns the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, the row's own included)
    and ``kept`` (whether the row is that smallest one).

    Vectors that are NULL, zero, or hold NULL or non-finite components stay
    alone.  Only vectors of equal length are compared.  Equal vectors are compared
    once and counted each.  Rows without an id are kept and count as copies only.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(comparable("vector"), F.col("vector")))
    distinct = materialize(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .where("node is not null"),
        "vectors",
    )
    width = F.size("vector")
    held = {r.width: r["count"] for r in distinct.groupBy(width.alias("width")).count().collect()}
    if not held:
        return _answer(rows.withColumns({"copies": F.lit(1), "node": F.col("id")}), None, id_col)
    forests = {}
    for length, count in held.items():
        same = distinct.where(width == length).orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS)
        sample = directions(np.array([r.vector for r in same.collect()]))
        depth = max(0, math.ceil(math.log2(count / LEAF)))
        forests[length] = [Tree(sample, depth, seed) for seed in range(trees)]
    planted = distinct.mapInArrow(
        _plant(forests), "width int, leaf long, node long, copies long, direction binary, leaves binary"
    )
    planted = materialize(planted, "leaves")
    blocks = planted.groupBy("width", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    found = materialize(
        planted.join(blocks, ["width", "leaf"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
        .groupBy("width", "leaf", "x", "y")
        .applyInArrow(_compare(least), "a long, b long, partners long"),
        "links",
    )
    partners = found.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    known = distinct.join(partners, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
    return _answer(rows, known, id_col)


def _answer(rows: DataFrame, known: DataFrame | None, id_col: str) -> DataFrame:
    if known is not None:
        rows = rows.join(known, "vector", "left")
        links = F.coalesce(F.col("copies") - 1 + F.coalesce("partners", F.lit(0)), F.lit(0))
        component = F.coalesce("component", "node", "id")
    else:
        links, component = F.lit(0), F.col("id")
    return rows.select(
        F.col("id").alias(id_col),
        links.cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy components of all embeddings, at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
