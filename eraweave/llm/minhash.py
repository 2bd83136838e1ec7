"""Near-duplicate documents: tensored MinHash tables, confirmed on full shingle sets.

Two small collections of MinHash groups are computed per document, and every
pair of one group from each forms a table key.  99 tables of five hashes each
then cost 51 hashes instead of 495.  Two documents with 80 % of their shingles
in common meet in some table with a probability of 0.9995.

The job in steps:

1. every text becomes its set of distinct word shingles; equal sets are one
   set from here on, however many copies there are;
2. sets that meet in a table fall into one cluster of candidates;
3. clusters are compared on their full sets, in blocks of bounded size, and
   only pairs at or above the threshold become links;
4. connected links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.components import connected_components
from eraweave.llm.words import mix, shingle_sets
from eraweave.sources.catalog import materialize

#: (groups, hashes per group) of the two collections that are combined.
COLLECTIONS = ((9, 2), (11, 3))
#: Sets and shingles that one block of a candidate cluster holds at most (a longer set stands alone).
BLOCK_SETS, BLOCK_SHINGLES = 2048, 2_000_000
#: A shingle in so few sets of a block is counted pair by pair, others by matrix product.
RARE = 8

_HASHES = sum(n * k for n, k in COLLECTIONS)
_R = np.random.default_rng(7)
_FLIP = _R.integers(0, 2**63, _HASHES, dtype=np.uint64)
_FACTOR = _R.integers(0, 2**63, _HASHES, dtype=np.uint64) | np.uint64(1)


def set_names(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One 64-bit name per shingle set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return mix(total[borders[1:]] - total[borders[:-1]] + np.diff(borders).astype(np.uint64)).view(np.int64)


def minhash_groups(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The hashed MinHash groups of every set, first collection first; zeros for an empty set."""
    full = np.flatnonzero(np.diff(borders))
    out = np.zeros((len(borders) - 1, sum(n for n, _ in COLLECTIONS)), np.uint64)
    if not len(full):
        return out
    least = np.stack([np.minimum.reduceat((sets ^ x) * f, borders[full]) for x, f in zip(_FLIP, _FACTOR, strict=True)], 1)
    hash_at = group_at = 0
    for groups, width in COLLECTIONS:
        for g in range(groups):
            value = np.full(len(full), g, np.uint64)
            for k in range(width):
                value = mix(value ^ least[:, hash_at + k])
            out[full, group_at + g] = value
            hash_at += width
        group_at += groups
    return out


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets, borders in shingle_sets(batch.column(1), width):
                n = len(borders) - 1
                groups = minhash_groups(sets, borders)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.diff(borders), pa.int64()),
                        pa.array(set_names(sets, borders)),
                        pa.array([row.tobytes() for row in groups], pa.binary()),
                    ],
                    ["id", "n_shingles", "node", "groups"],
                )

    return run


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = COLLECTIONS[0][0]
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            groups = np.frombuffer(b"".join(part.column("groups").to_pylist()), np.uint64).reshape(len(part), -1)
            keys = mix(groups[:, :first, None] * np.uint64(3) + groups[:, None, first:]).reshape(len(part), -1)
            nodes = np.repeat(part.column("node").to_numpy(zero_copy_only=False), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(nodes)], ["key", "node"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node with the first of its key, from rows sorted by key; holds one row between batches."""
    last_key, leader = None, None
    for batch in batches:
        key, node = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        if not len(key):
            continue
        new = np.concatenate(([key[0] != last_key], key[1:] != key[:-1]))
        at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first = np.where(at >= 0, node[at], leader if leader is not None else 0)
        last_key, leader = key[-1], first[-1]
        pairs = np.unique(np.stack([node[~new], first[~new]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of the sets shares, as a square matrix."""
    n = len(sets)
    if n == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
    held = np.diff(np.concatenate((starts, [len(flat)])))
    column, count = np.repeat(np.arange(len(starts)), held), np.repeat(held, held)
    shared = np.zeros((n, n), np.float32)
    few = np.flatnonzero((count > 1) & (count <= RARE))
    owners, columns = owner[few], column[few]
    for k in range(1, RARE):
        same = np.flatnonzero(columns[k:] == columns[:-k])
        np.add.at(shared, (owners[same], owners[same + k]), 1)
    shared += shared.T
    many = np.flatnonzero(held > RARE)
    place = np.full(len(starts), -1)
    place[many] = np.arange(len(many))
    owners, columns = owner[count > RARE], place[column[count > RARE]]
    for at in range(0, len(many), 4096):
        here = slice(*np.searchsorted(columns, (at, at + 4096)))
        block = np.zeros((n, min(4096, len(many) - at)), np.float32)
        block[owners[here], columns[here] - at] = 1
        shared += block @ block.T
    return shared


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """(first member, member) for every further member of each group that a symmetric link matrix connects."""
    out, left = [], linked.any(1)
    while left.any():
        root = int(left.argmax())
        left[root] = False
        frontier = [root]
        while len(frontier):
            reached = np.flatnonzero(linked[frontier].any(0) & left)
            left[reached] = False
            out += [(root, int(x)) for x in reached]
            frontier = reached
    return out


def _confirm(percent: int):
    """Compare the sets of each block, or of each pair of blocks, from rows sorted by (cluster, x, y, node)."""

    def links(rows: list[tuple[int, int, np.ndarray]], across: bool) -> list[tuple[int, int]]:
        rows = [r for k, r in enumerate(rows) if not k or r[0] != rows[k - 1][0]]
        if len(rows) < 2:
            return []
        size = np.array([len(r[2]) for r in rows])
        shared = common_shingles([r[2] for r in rows])
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        np.fill_diagonal(linked, False)
        if across:
            block = np.array([r[1] for r in rows])
            linked &= block[:, None] != block
        return [(rows[a][0], rows[b][0]) for a, b in forest(linked)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def out() -> pa.RecordBatch:
            a, b = zip(*found, strict=True) if found else ((), ())
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "x", "y")), strict=True)
            values = zip(*(batch.column(c).to_pylist() for c in ("node", "block", "shingles")), strict=True)
            for k, (node, block, shingles) in zip(keys, values, strict=True):
                if k != key:
                    found += links(rows, bool(key) and key[1] != key[2])
                    key, rows = k, []
                rows.append((node, block, np.frombuffer(shingles, np.uint64)))
            yield out()
        found += links(rows, bool(key) and key[1] != key[2])
        yield out()

    return run


def _member_sets(width: int):
    """The full sets of cluster members, one row for each pair of blocks that needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, clusters, blocks = (batch.column(c).to_pylist() for c in ("node", "cluster", "blocks"))
            for first, sets, borders in shingle_sets(batch.column("text"), width):
                names = set_names(sets, borders)
                out = []
                for k, name in enumerate(names.tolist()):
                    node, n = nodes[first + k], blocks[first + k]
                    if name == node:
                        own = node % n
                        shingles = sets[borders[k] : borders[k + 1]].tobytes()
                        out += [(clusters[first + k], min(own, o), max(own, o), node, own, shingles) for o in range(n)]
                yield pa.RecordBatch.from_pylist([dict(zip(_SETS.names, r, strict=True)) for r in out], _SETS)

    return run


_SETS = pa.schema([*((c, pa.int64()) for c in ("cluster", "x", "y", "node", "block")), ("shingles", pa.binary())])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Which documents are near copies of each other: one row per input row.

    Two documents are linked when ``100 * shared shingles >= percent * united
    shingles``, with distinct shingles of ``width`` words.  Returns the id, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, the row's own included) and
    ``kept`` (whether the row is that smallest one).

    NULL texts and texts without words have no shingles and stay alone.  Rows
    without an id stay, are always kept, and count for others only as exact
    copies.  Repeated rows get the same answer each.  Further columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(
        docs.mapInArrow(_signatures(width), "id long, n_shingles long, node long, groups binary"), "signatures"
    )
    sets = materialize(
        signed.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("groups").alias("groups")),
        "sets",
    )
    meetings = (
        sets.select("node", "groups")
        .mapInArrow(_table_keys, "key long, node long")
        .repartition("key")
        .sortWithinPartitions("key", "node")
        .mapInArrow(_meetings, "a long, b long")
    )
    clusters = connected_components(meetings).withColumnRenamed("component", "cluster")
    members = clusters.join(sets.select("node", "id", "n_shingles"), "node").where("id is not null")
    blocks = members.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1)
        ).alias("blocks")
    )
    members = members.join(blocks, "cluster").select("id", "node", "cluster", "blocks")
    links = (
        docs.join(members.hint("shuffle_hash"), "id")
        .mapInArrow(_member_sets(width), "cluster long, x long, y long, node long, block long, shingles binary")
        .repartition("cluster", "x", "y")
        .sortWithinPartitions("cluster", "x", "y", "node")
        .mapInArrow(_confirm(percent), "a long, b long")
    )
    joined = connected_components(links)
    least = (
        joined.join(sets.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("component_id"))
    )
    names = joined.join(least, "component").select("node", "component_id")
    alone = sets.join(names, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(alone, "node", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy components of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=4)
