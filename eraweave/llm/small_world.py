"""Nearest neighbours by hierarchical navigable small-world graphs, one per shard.

Every shard holds a few thousand vectors and links each to near ones in
different directions, on several levels that thin out by a constant factor.  A
search enters at the top, follows the links towards the query, and widens into
a beam on the lowest level.  Graphs are flat arrays of neighbour numbers, so a
whole block of queries moves through one at once.  Shard results are merged
and ranked by their exact cosines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.llm.vectors import comparable, directions, matrix
from eraweave.sources.catalog import materialize

#: Vectors per shard that are aimed at, and queries that search a shard together.
SHARD, QUERY_BLOCK = 4096, 512
#: Links per vector (twice as many on the lowest level), and the widths of the beam above and on that level.
LINKS, BEAM_ABOVE, BEAM = 16, 8, 96


def neighbours(x: np.ndarray, links: int, draw: np.random.Generator) -> np.ndarray:
    """For each vector, near ones of which none is closer to another chosen one than to the vector, then the nearest; two are random."""
    n = len(x)
    links = min(links, n)
    near = min(n, 3 * links)
    candidates = np.empty((n, near), np.int32)
    for at in range(0, n, 512):
        alike = x[at : at + 512] @ x.T
        alike[np.arange(len(alike)), np.arange(at, at + len(alike))] = 2
        part = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        order = np.argsort(-np.take_along_axis(alike, part, 1), axis=1)
        candidates[at : at + 512] = np.take_along_axis(part, order, 1)
    chosen = np.empty((n, links), np.int32)
    for at in range(0, n, 256):
        own = candidates[at : at + 256]
        v = x[own]
        between = v @ v.transpose(0, 2, 1)
        keep = np.zeros(own.shape, bool)
        for k in range(1, near):
            keep[:, k] = ~((between[:, k] > between[:, 0, k, None]) & keep).any(1)
        order = np.argsort(~keep, axis=1, kind="stable")[:, :links]
        chosen[at : at + 256] = np.take_along_axis(own, order, 1)
    if links > 4:
        chosen[:, -2:] = draw.integers(0, n, (n, 2))
    return chosen


def build_graph(x: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the lowest up: the vectors' numbers, and each one's neighbours as places in that level."""
    draw = np.random.default_rng(seed)
    height = np.floor(-np.log(1 - draw.random(len(x))) / math.log(LINKS)).astype(int)
    levels, members = [], np.arange(len(x))
    while True:
        levels.append((members.astype(np.int32), neighbours(x[members], LINKS if levels else 2 * LINKS, draw)))
        if len(members) <= 2 * LINKS:
            return levels
        upper = members[height[members] >= len(levels)]
        members = upper if len(upper) else members[:1]


def search_level(
    x: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Follow a level's links from each query's entries; returns places and cosines of the beam, best first (-1: none)."""
    q = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)
    seen[:, -1] = True

    def fresh(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.sort(places, 1)
        places[:, 1:][places[:, 1:] == places[:, :-1]] = -1
        places = np.where(seen[q, places], -1, places)
        seen[q, places] = True
        alike = np.einsum("qkd,qd->qk", x[places], queries)
        return places, np.where(places < 0, -np.inf, alike)

    place, alike = fresh(entries)
    open_ = place >= 0
    while open_.any():
        nearest = np.argsort(np.where(open_, -alike, np.inf), axis=1)[:, :4]
        ahead = np.where(np.take_along_axis(open_, nearest, 1), np.take_along_axis(place, nearest, 1), -1)
        np.put_along_axis(open_, nearest, False, 1)
        more = np.where(ahead[:, :, None] < 0, -1, links[ahead]).reshape(len(queries), -1)
        new, new_alike = fresh(more)
        place, alike = np.concatenate((place, new), 1), np.concatenate((alike, new_alike), 1)
        open_ = np.concatenate((open_, new >= 0), 1)
        best = np.argsort(-alike, axis=1, kind="stable")[:, :beam]
        place, alike, open_ = (np.take_along_axis(c, best, 1) for c in (place, alike, open_))
    return place, alike


def search(x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """The numbers of the vectors that each query's beam ends with, nearest first (-1: none)."""
    found = np.tile(levels[-1][0][:BEAM_ABOVE], (len(queries), 1))
    for level in range(len(levels) - 1, -1, -1):
        members, links = levels[level]
        place = np.searchsorted(members, np.maximum(found, 0)).astype(np.int64)
        place[found < 0] = -1
        place, _ = search_level(x[members], links, queries, place, BEAM_ABOVE if level else BEAM)
        found = np.where(place < 0, -1, members[place])
    return found


def _index(k: int):
    """One row per shard: its distinct vectors, the ids of each (at most the k + 1 smallest), and the graph."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x, kind = np.unique(matrix(table["vector"]), axis=0, return_inverse=True)
        kind = kind.ravel()
        order = np.argsort(kind, kind="stable")
        starts = np.searchsorted(kind[order], np.arange(len(x)))
        rank = np.arange(len(order)) - starts[kind[order]]
        ids = np.full((len(x), k + 1), -1, np.int64)
        few = rank <= k
        known = table["id"].to_numpy()
        places = np.full((len(x), k + 1), False)
        ids[kind[order][few], rank[few]] = known[order][few]
        places[kind[order][few], rank[few]] = True
        levels = build_graph(directions(x).astype(np.float32))
        return pa.table(
            {
                "shard": table["shard"][:1],
                "length": pa.array([x.shape[1]], pa.int32()),
                "vectors": pa.array([x.tobytes()], pa.binary()),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "held": pa.array([places.tobytes()], pa.binary()),
                "members": pa.array([[m.tobytes() for m, _ in levels]], pa.list_(pa.binary())),
                "links": pa.array([[n.tobytes() for _, n in levels]], pa.list_(pa.binary())),
            }
        )

    return run


_INDEX = "shard long, length int, vectors binary, ids binary, held binary, members array<binary>, links array<binary>"


def build_index(vectors: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Graphs over all comparable vectors, one row per shard; store the result to search it again and again."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & comparable("vector"))
    shards = max(1, math.ceil(rows.count() / SHARD))
    # Vectors of different lengths can't be compared, so each length has its own shards.
    shard = F.pmod(F.xxhash64("id"), F.lit(shards).cast("long")) + F.lit(shards).cast("long") * F.size("vector")
    return rows.withColumn("shard", shard).groupBy("shard").applyInArrow(_index(k), _INDEX)


def _search_shard(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(index) and len(queries):
            row = index.slice(0, 1).to_pylist()[0]
            asked, own = matrix(queries["vector"]), queries["query_id"].to_numpy()
            x = np.frombuffer(row["vectors"], np.float64).reshape(-1, asked.shape[1])
            ids = np.frombuffer(row["ids"], np.int64).reshape(len(x), -1)
            held = np.frombuffer(row["held"], bool).reshape(len(x), -1)
            levels = []
            for members, links in zip(row["members"], row["links"], strict=True):
                members = np.frombuffer(members, np.int32)
                levels.append((members, np.frombuffer(links, np.int32).reshape(len(members), -1)))
            far, there = directions(asked), directions(x)
            found = search(there.astype(np.float32), levels, far.astype(np.float32))[:, : 2 * k + 2]
            score = np.einsum("qkd,qd->qk", there[found], far)
            q, place = np.nonzero(found >= 0)
            number = found[q, place]
            pair, copy = np.nonzero(held[number] & (ids[number] != own[q][:, None]))
            out = {"query_id": own[q[pair]], "id": ids[number[pair], copy], "score": score[q[pair], place[pair]]}
        kinds = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(v, kinds[c]) for c, v in out.items()})

    return run


def search_index(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Each query's ``k`` nearest indexed vectors other than its own: query_id, rank, id and score (the cosine).

    Blocks of queries visit every shard with vectors of their length; equal scores
    rank by the smaller id.  Queries and indexed vectors that are NULL, zero or hold NULL or
    non-finite components take no part, and an empty table finds nothing.
    """
    asked = queries.select(
        F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("query_id").isNotNull() & comparable("vector"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks).cast("long")))
    # One row for each shard; a query visits those that hold vectors of its length.
    shards = F.broadcast(index.select(F.col("shard").alias("visited"), "length"))
    everywhere = asked.join(shards, F.size("vector") == F.col("length")).withColumn("shard", F.col("visited") + 0)
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = (
        spread.groupBy("shard", "block")
        .cogroup(everywhere.select("query_id", "vector", "shard", "block").groupBy("shard", "block"))
        .applyInArrow(_search_shard(k), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    index = materialize(build_index(vectors, "vec_id", "embedding", 5), "small_world")
    found = search_index(index, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding", 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
