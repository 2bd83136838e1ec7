"""Toxic documents, recognised by how well dictionaries compress their words.

Zstandard trains two dictionaries, one on the words that set toxic texts apart and
one on ordinary text.  Every word of a text is a window that both compress; one
that the toxic dictionary makes shorter speaks for toxicity.  How many words do so,
and by how many bytes, gives a score whose thresholds are calibrated on labelled
texts.  Words are taken alone because ordinary neighbours blur their few bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.labelled import fit_logistic, held_out, labelled_sample, sigmoid

#: Labelled texts of each label that the dictionaries and thresholds are learned from at most.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES, TOXIC_BYTES = 4096, 2048
#: A word fills its window so many times; a window as short as one word would be stored uncompressed.
TIMES = 6
#: Advantages in bytes that are counted apart.
MOST_SAVED = 8
#: Words whose advantage a task remembers.
REMEMBERED = 500_000

#: Lengths in bytes of the word beginnings that are compared between toxic and ordinary texts.
BEGINNINGS = range(3, 12)
#: A beginning marks toxic text if such a share of toxic texts holds it, and so many times the share of ordinary ones.
HELD_SHARE, HELD_RATIO = 0.01, 40


def _beginnings(words: list[bytes]) -> set[bytes]:
    return {word[:n] for word in set(words) for n in BEGINNINGS if len(word) >= n}


def telling_words(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> list[bytes]:
    """Of each toxic text the words that begin in a way which ordinary texts hardly know."""
    held = Counter(b for words in toxic for b in _beginnings(words))
    held = {b: n for b, n in held.items() if n >= max(3, HELD_SHARE * len(toxic))}
    elsewhere = Counter(b for words in ordinary for b in _beginnings(words) if b in held)
    least = min(HELD_RATIO, len(ordinary) / 3)
    telling = {b for b, n in held.items() if n / len(toxic) * (len(ordinary) + 1) / (elsewhere[b] + 1) >= least}
    chosen = ([w for w in words if any(w[:n] in telling for n in BEGINNINGS)] for words in toxic)
    return [b" ".join([b"", *words, b""]) for words in chosen if words]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; where samples are too few to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that takes every match with the dictionary's contents and writes no headers of its own."""
    how = zstandard.ZstdCompressionParameters(
        compression_level=3, window_log=13, hash_log=13, chain_log=13, search_log=6, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how)


class Savings:
    """How many words of a text the toxic dictionary compresses by 1, 2, ... bytes better than the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = compressor(toxic), compressor(ordinary)
        self._known: dict[bytes, int] = {}

    def _saved(self, word: bytes) -> int:
        saved = self._known.get(word)
        if saved is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            window = (b" " + word + b" ") * TIMES
            saved = min(max(len(self._ordinary.compress(window)) - len(self._toxic.compress(window)), 0), MOST_SAVED)
            self._known[word] = saved
        return saved

    def of(self, text: str | None) -> list[float]:
        """The counts as logarithms, and that of all words."""
        words = _words(text)
        counts = np.bincount([self._saved(w) for w in words], minlength=MOST_SAVED + 1) if words else np.zeros(MOST_SAVED + 1)
        at_least = np.cumsum(counts[::-1])[::-1][1:]
        return [*np.log1p(at_least), math.log(len(words) + 1)]


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def _scorer(sample: pd.DataFrame):
    """Learn dictionaries and calibration; returns both, or None without texts of both kinds."""
    texts = [_words(t) for t in sample["text"]]
    toxic = [t for t, y in zip(texts, sample["label"], strict=True) if y]
    ordinary = [t for t, y in zip(texts, sample["label"], strict=True) if not y]
    if not toxic or not ordinary:
        return None
    dictionaries = (
        train_dictionary(telling_words(toxic, ordinary), TOXIC_BYTES),
        train_dictionary([b" ".join(words) for words in ordinary], DICTIONARY_BYTES),
    )
    savings = Savings(*dictionaries)
    x = np.array([savings.of(t) for t in sample["text"]])
    return dictionaries, fit_logistic(x, sample["label"].to_numpy(), sample["weight"].to_numpy())


def _scores(model):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        savings = Savings(*model[0]) if model else None
        for texts in batches:
            if model and len(texts):
                x = np.array([savings.of(t.as_py()) for t in texts])
                yield pa.array(sigmoid(model[1](x)), pa.float64())
            else:
                yield pa.array(np.zeros(len(texts)), pa.float64())

    return F.arrow_udf(run, "double")


def toxicity_scores(
    docs: DataFrame,
    learn_from: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to every row of ``docs``, from the whole text alone.

    Learns from at most ``sample_rows`` texts of each label, weighted to the
    labels' shares among all labelled rows.  A NULL text counts
    as empty and gets the score of a text without toxic words; without labelled
    texts of both kinds every score is 0.  An existing
    column ``score`` is replaced; every other column passes through.
    """
    model = _scorer(labelled_sample(learn_from, labels, id_col, text_col, label_col, sample_rows))
    return docs.withColumn("score", _scores(model)(F.col(text_col).cast("string")))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a third of the labelled ids held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    learn = labels.where(~held_out("doc_id", 3, 1))
    return toxicity_scores(docs, docs, learn).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
