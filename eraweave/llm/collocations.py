"""Phrases whose words occur together far more often than by chance.

Every task counts the phrases of its texts in weighted automata
(:mod:`eraweave.llm.transducers`), cut into ranges by how phrases begin.  The
automata of a range are united, their counts summed, and rare phrases leave.
The parts of each remaining phrase are then read in the automata that hold them.

The ranges grow in number with the text, and a phrase's range depends on its first
two words, so a very common word spreads over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eraweave.llm import transducers
from eraweave.llm.words import text_slices, word_hashes
from eraweave.sources.catalog import materialize

#: Text of which one range holds the phrases.
RANGE_BYTES = 16 << 20
#: Words counted in one automaton before it is sent off, and arcs held before automata are united.
SHARD_WORDS, HELD_ARCS = 1_000_000, 6_000_000
#: Parts that make up more than this part of all words are sent to the phrases: at most 1000 for each length.
HOT_PART = 1000

#: Letters A-Z as a-z; whatever ends a piece of text as a line feed.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[[*b".,;:!?", 0x0B, 0x0C, 0x0D]] = 0x0A

_SHARDS = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("machine", pa.binary()), ("names", pa.binary()), ("words", pa.int64())])
_SHARDS_SQL = "lang string, range long, machine binary, names binary, words long"
_LISTED = pa.schema([("lang", pa.string()), ("phrase", pa.list_(pa.int64())), ("n", pa.int64()), ("name", pa.binary())])


def read_pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """For runs of texts: the words' hashes, how many words follow each in its piece, the distinct hashes and their names, one a line."""
    for _, raw, borders in text_slices(texts):
        raw = _READ[raw]
        pieces = np.union1d(np.flatnonzero(raw == 0x0A), borders)
        words, at = word_hashes(raw, pieces)
        left = np.repeat(at[1:], np.diff(at)) - np.arange(len(words)) - 1
        blank = (raw == 0x20) | (raw == 0x09) | (raw == 0x0A)
        edge = np.zeros(len(raw) + 1, bool)
        edge[borders] = True
        begins = np.flatnonzero(~blank & (np.concatenate(([True], blank[:-1])) | edge[:-1]))
        ends = np.flatnonzero(~blank & (np.concatenate((blank[1:], [True])) | edge[1:])) + 1
        distinct, first = np.unique(words, return_index=True)
        data = raw.tobytes()
        spelled = [data[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
        yield words, left, distinct, b"\n".join(spelled)


def _row(lang: str, number: int, machine: list[transducers.Arcs], names: dict[int, bytes], words: int) -> dict:
    single = machine[0].word[machine[0].weight > 0].tolist()
    data = transducers.to_bytes(machine)
    return {"lang": lang, "range": number, "machine": data, "names": b"\n".join(names[w] for w in single), "words": words}


def _names(row: dict, machine: list[transducers.Arcs]) -> dict[int, bytes]:
    single = machine[0].word[machine[0].weight > 0].tolist()
    return dict(zip(single, row["names"].split(b"\n") if single else [], strict=True))


def _count(longest: int, ranges: int):
    """Texts to automata, one for each language, range and ``SHARD_WORDS`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def send(lang: str) -> Iterator[pa.RecordBatch]:
            words, left, distinct, names = map(list, zip(*held.pop(lang), strict=True))
            words, left = np.concatenate(words), np.concatenate(left)
            machine = transducers.count_phrases(words, left, longest, ranges)
            del words, left
            spelled = {}
            while names:
                spelled.update(zip(distinct.pop().tolist(), names.pop().split(b"\n"), strict=False))
            parts = transducers.split(machine)
            del machine
            # Ranges are turned into bytes one at a time, to hold little at once.
            for r in list(parts):
                yield pa.RecordBatch.from_pylist([_row(lang, r, parts.pop(r), spelled, 0)], _SHARDS)

        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                for piece in read_pieces(batch.column("text").filter(pc.equal(langs, lang))):
                    held.setdefault(lang, []).append(piece)
                    if sum(len(piece[0]) for piece in held[lang]) >= SHARD_WORDS:
                        yield from send(lang)
        for lang in list(held):
            yield from send(lang)

    return run


def _unite(least: int):
    """The automata of each language and range made one, without phrases rarer than ``least``; rows come sorted by both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, names = None, [], {}

        def done() -> pa.RecordBatch:
            if key is None:
                return pa.RecordBatch.from_pylist([], _SHARDS)
            machine = transducers.union(held)
            words = int(machine[0].weight.sum())
            return pa.RecordBatch.from_pylist([_row(*key, transducers.keep_frequent(machine, least), names, words)], _SHARDS)

        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                if (row["lang"], row["range"]) != key:
                    yield done()
                    key, held, names = (row["lang"], row["range"]), [], {}
                machine = transducers.from_bytes(row["machine"])
                names |= _names(row, machine)
                held.append(machine)
                sizes = [sum(map(len, m)) for m in held]
                if sum(sizes) > max(HELD_ARCS, 2 * sizes[0]):
                    held = [transducers.union(held)]
        yield done()

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every counted phrase as a row; single words with their names."""
    for batch in batches:
        for row in batch.to_pylist():
            machine = transducers.from_bytes(row["machine"])
            names = _names(row, machine)
            for depth, arcs in enumerate(machine, 1):
                counted = arcs.weight > 0
                phrases = transducers.phrases(machine, depth)[counted]
                flat = pa.array(phrases.view(np.int64).ravel())
                lists = pa.FixedSizeListArray.from_arrays(flat, depth).cast(pa.list_(pa.int64()))
                name = [names[w] for w in phrases[:, 0].tolist()] if depth == 1 else [None] * len(phrases)
                columns = [pa.array([row["lang"]] * len(phrases), pa.string()), lists, pa.array(arcs.weight[counted]), pa.array(name, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema=_LISTED)


def _read_parts(asked: pa.Table, shards: pa.Table) -> pa.Table:
    """Compose the phrases that are asked for with the automaton of their range."""
    found = [pa.table({"lang": pa.array([], pa.string()), "part": pa.array([], pa.list_(pa.int64())), "part_n": pa.array([], pa.int64())})]
    if len(shards):
        machine = transducers.from_bytes(shards["machine"][0].as_py())
        length = pc.list_value_length(asked["part"])
        for words in length.unique().to_pylist():
            rows = asked.filter(pc.equal(length, words))
            phrases = pc.list_flatten(rows["part"]).to_numpy().view(np.uint64).reshape(-1, words)
            n = pa.array(transducers.compose(phrases, machine))
            found.append(pa.table({"lang": rows["lang"], "part": rows["part"], "part_n": n}))
    return pa.concat_tables(found)


def _range_of(phrase: Column, ranges: int) -> Column:
    """The range of a phrase, as :func:`eraweave.llm.transducers.owner` has it."""
    second = F.coalesce(F.shiftright(F.get(phrase, F.lit(1)), 1), F.lit(0).cast("long"))
    return F.pmod(F.get(phrase, F.lit(0)).bitwiseXOR(second), F.lit(ranges).cast("long"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words for each language.

    A phrase lies within one piece of text (between ``. , ; : ! ?`` and line ends) and
    occurs at least ``least`` times.  Cut in two, it scores by how often it occurs
    against how often both parts do; its weakest cut counts.  A phrase is left
    out where a longer one that holds it makes up ``covered`` percent of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    the weakest cut's parts), ``n`` (all words of the language) and ``score``.  A NULL language counts
    as ``und``, a NULL text as empty; repeated rows count each, and further columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    shards = materialize(
        texts.mapInArrow(_count(longest, ranges), _SHARDS_SQL)
        .repartition(4 * ranges, "lang", "range")
        .sortWithinPartitions("lang", "range")
        .mapInArrow(_unite(least), _SHARDS_SQL),
        "phrase_counts",
    )
    total = shards.groupBy("lang").agg(F.sum("words").alias("n"))
    listed = materialize(shards.mapInArrow(_listed, "lang string, phrase array<long>, n long, name binary"), "phrases")
    candidates = listed.where(F.size("phrase") > 1).select("lang", "phrase", F.col("n").alias("a"))

    # A part is named by the cut it belongs to: k for the first k words, -k for those after them.
    words = F.size("phrase")
    cuts = F.sequence(F.lit(1), words - 1)
    parts = F.concat(
        F.transform(cuts, lambda k: F.struct(k.alias("cut"), F.slice("phrase", F.lit(1), k).alias("part"))),
        F.transform(cuts, lambda k: F.struct((-k).alias("cut"), F.slice("phrase", k + 1, words - k).alias("part"))),
    )
    wanted = candidates.select("lang", "phrase", "a", F.inline(parts))
    asked = wanted.select("lang", "part", _range_of(F.col("part"), ranges).alias("range")).distinct()
    told = materialize(
        asked.groupBy("lang", "range")
        .cogroup(shards.select("lang", "range", "machine").groupBy("lang", "range"))
        .applyInArrow(_read_parts, "lang string, part array<long>, part_n long"),
        "part_counts",
    )
    hot = F.col("part_n") > (total.agg(F.sum("n")).first()[0] or 0) / HOT_PART
    # Common parts go to every phrase; phrases that have their answer then spread by their own hash.
    common = F.broadcast(told.where(hot).withColumnRenamed("part_n", "common_n"))
    wanted = wanted.join(common, ["lang", "part"], "left")
    key = F.when(F.col("common_n").isNull(), F.col("part")).otherwise(F.array(F.xxhash64("phrase", "cut")))
    rest = told.where(~hot).withColumnRenamed("part", "key")
    wanted = wanted.withColumn("key", key).join(rest, ["lang", "key"], "left")
    counts = wanted.groupBy("lang", "phrase", "a").agg(
        F.map_from_entries(F.collect_list(F.struct("cut", F.coalesce("common_n", "part_n")))).alias("parts")
    )
    left, right = (lambda k: F.element_at("parts", k)), (lambda k: F.element_at("parts", -k))
    weakest = F.array_min(
        F.transform(cuts, lambda k: F.struct(_score(F.col("a"), left(k), right(k)).alias("score"), k.alias("k"), left(k).alias("l"), right(k).alias("r")))
    )

    shorter = F.flatten(
        F.transform(
            F.sequence(F.lit(2), words - 1),
            lambda m: F.transform(F.sequence(F.lit(1), words - m + 1), lambda at: F.slice("phrase", at, m)),
        )
    )
    holders = (
        candidates.where(words > 2)
        .select("lang", F.col("a").alias("longer"), F.explode(shorter).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    scored = (
        counts.withColumn("weakest", weakest)
        .join(holders, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    # Words are spelled out only for phrases that can still be among the first.
    order = [F.desc("score"), F.desc("a")]
    first = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    names = listed.where("name is not null").select("lang", F.get("phrase", F.lit(0)).alias("word"), F.col("name").cast("string").alias("name"))
    spelled = (
        first.select("lang", "phrase", "a", "l", "r", "score", F.posexplode("phrase").alias("at", "word"))
        .join(names, ["lang", "word"])
        .groupBy("lang", "phrase", "a", "l", "r", "score")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda w: w["name"]), " ").alias("text"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return (
        spelled.withColumn("rank", place)
        .where(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
