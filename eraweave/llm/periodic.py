"""Runs of repeated words, found with a dictionary of basic factors.

The dictionary names all stretches of 1, 2, 4, 8, ... words of a text, equal
stretches alike; a name of one length is a pair of names of half that length.
Where equal stretches follow each other closely, their places form arithmetic
progressions whose step is a period.

A run of period q is read off where stretches are at least q and less than 2q
words long: the next equal stretch then lies exactly q words on, from the run's
first word to its last possible one, so a progression's ends are the run's ends and
no run is found twice.  Stretches that occur once in their text take no part in
longer ones, so ordinary prose is done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraweave.llm.words import text_slices

#: A run repeats its period at least this often and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def find_runs(words: np.ndarray, borders: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Rows (start, length, period) of every run in a list of numbered words, by start and period.

    ``borders`` are the places where texts begin, and the end; no run crosses one.
    """
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    ends = borders[1:][text]
    place, name = np.arange(len(words)), np.asarray(words, np.int64)
    found = [np.zeros((0, 3), np.int64)]
    length = 1
    while len(place):
        order = np.argsort(name, kind="stable")
        place, name = place[order], name[order]
        gap = np.diff(place)
        equal = name[1:] == name[:-1]
        again = equal & (text[place[1:]] == text[place[:-1]])
        near = again & (gap <= length) & (2 * gap > length)
        found.append(_progressions(place[:-1][near], gap[near], length))

        names = np.cumsum(np.concatenate(([0], ~equal)))
        repeated = np.concatenate((again, [False])) | np.concatenate(([False], again))
        named = np.full(len(words) + 1, -1)
        named[place[repeated]] = names[repeated]
        place = np.sort(place[repeated])
        place = place[place + 2 * length <= ends[place]]
        place = place[named[place + length] >= 0]
        name = named[place] * (len(words) + 1) + named[place + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= repeats * runs[:, 2]) & (runs[:, 1] >= least)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(place: np.ndarray, gap: np.ndarray, length: int) -> np.ndarray:
    """Runs from places whose next equal stretch of ``length`` words lies ``gap`` words on."""
    if not len(place):
        return np.zeros((0, 3), np.int64)
    order = np.argsort(place)
    place, gap = place[order], gap[order]
    broken = np.flatnonzero((np.diff(place) != 1) | (np.diff(gap) != 0))
    first = np.concatenate(([0], broken + 1))
    last = np.concatenate((broken, [len(place) - 1]))
    return np.column_stack((place[first], place[last] - place[first] + gap[first] + length, gap[first]))


def _collapse(repeats: int, least: int):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, parts, collapsed = [], [], []
            for _, raw, at in text_slices(texts):
                rows = [raw[a:b].tobytes().split() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                borders = np.cumsum([0, *map(len, rows)])
                words = [w for row in rows for w in row]
                numbers = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy()
                runs = find_runs(numbers, borders, repeats, least)
                if len(runs):
                    steps = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
                    dropped = np.cumsum(steps - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)) > 0
                row_of = np.searchsorted(borders, runs[:, 0], side="right") - 1
                for k in np.unique(row_of).tolist():
                    gone = dropped[borders[k] : borders[k + 1]].tolist()
                    rows[k] = [w for w, drop in zip(rows[k], gone, strict=True) if not drop]
                counts.append(np.bincount(row_of, minlength=len(rows)))
                runs[:, 0] -= borders[row_of]
                parts.append(runs)
                collapsed += [b" ".join(row) for row in rows]
            found = np.concatenate([np.zeros((0, 3), np.int64), *parts])
            values = pa.StructArray.from_arrays([pa.array(c) for c in found.T], fields=list(_RUN))
            offsets = pa.array(np.concatenate(([0], *counts)).cumsum(), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, values)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(run, _FOUND)


def collapse_runs(docs: DataFrame, text_col: str = "text", *, repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``.

    ``runs`` lists every longest stretch of at least ``least`` words in which the
    words repeat with a (smallest) period at least ``repeats`` times, 3 or more:
    start (word number from 0), length and period, by start and period.
    ``collapsed`` holds the text's words, joined by single blanks, with each run cut
    down to its first period.

    Words are what lies between blanks, tabs and line ends, and differ in case.
    A NULL text counts as empty and gives no runs and an empty text.  Existing
    columns with the new names are replaced; all others pass through.
    """
    if repeats < 3:
        raise ValueError("runs must repeat at least three times")
    helper = "_" * (1 + max(len(c) for c in docs.columns))
    through = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.withColumn(helper, _collapse(repeats, least)(F.col(text_col).cast("string")))
    return found.select(*through, f"{helper}.runs", f"{helper}.collapsed")


def _more_repetitive(a: Column, b: Column) -> Column:
    """The run with more periods, compared in whole numbers; ``a`` if they are equal."""
    return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length in periods; among equals the
    first, then the one with the shortest period.  Documents without runs have NULLs there.
    """
    found = collapse_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), _more_repetitive)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listing = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        F.col("id").alias(id_col),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(listing.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
