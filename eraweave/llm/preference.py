"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a worth; the better of two is
preferred with the logistic probability of the difference.  The worth is linear
in features of the whole text, so learning is a logistic regression on feature
differences.  Every labelled text takes part: texts meet in groups of bounded
size, each of which holds texts of both labels, and Spark fits the regression
on the pairs of all groups.  The border between good and bad is the quantile of
the labelled texts' worths that the share of bad ones gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.labelled import held_out, known_texts, labelled_rows, sigmoid
from eraweave.llm.words import shingle_sets, text_slices, word_hashes
from eraweave.sources.catalog import materialize

#: Preference pairs per text of the more frequent label.
PAIRS = 8
#: Texts of the more frequent label that meet in a group, about, and of the rarer one at least.
GROUP, RARER = 1000, 100
#: The score at which a document counts as good.
BORDER = 0.3

#: Classes of bytes: 0 other signs, 1 small letters and all beyond ASCII, 2 capitals, 3 digits, 4 blanks, 5 line ends, 6 stops and commas.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 32]] = 4
_CLASS[[10, 13]] = 5
_CLASS[[44, 46]] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """Length, mix of characters, and repetition of words and phrases of every whole text."""
    rows = []
    distinct = [np.concatenate([np.diff(b) for *_, b in shingle_sets(texts, k)]) for k in (1, 3)] if len(texts) else []
    for first, raw, borders in text_slices(texts):
        n = len(borders) - 1
        doc = np.repeat(np.arange(n), np.diff(borders))
        mix = np.bincount(doc * 7 + _CLASS[raw], minlength=7 * n).reshape(n, 7)
        words, at = word_hashes(raw, borders)
        many = np.diff(at)
        same = np.concatenate(([0], np.cumsum(words[1:] == words[:-1]))) if len(words) else np.zeros(1, int)
        stutter = np.where(many > 1, same[np.maximum(at[1:] - 1, 0)] - same[np.minimum(at[:-1], len(same) - 1)], 0)
        size = np.maximum(mix.sum(1), 1)[:, None]
        held = np.maximum(many, 1)
        single, triple = (d[first : first + n] for d in distinct)
        rows.append(
            np.column_stack(
                [
                    np.sqrt(mix / size),
                    np.log1p(many),
                    mix.sum(1) / held / 10,
                    single / held,
                    triple / np.maximum(many - 2, 1),
                    stutter / held,
                    np.log1p(many / (mix[:, 5] + 1)),
                    mix[:, 0] / held,
                    (mix[:, 2] > 2 * mix[:, 1]),
                    (triple < 0.7 * (many - 2)),
                    (mix[:, 0] > 0.5 * many),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, 17))


def weighted_quantile(values: np.ndarray, weight: np.ndarray, share: float) -> float:
    """The value below which ``share`` of the weight lies, interpolated; with equal weights the usual quantile."""
    order = np.argsort(values, kind="stable")
    values, weight = values[order], weight[order]
    middle = np.cumsum(weight) - weight / 2
    return float(np.interp(middle[0] + share * (middle[-1] - middle[0]), middle, values))


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        x = text_features(texts)
        yield pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))


def _pairs(key: tuple, group: pa.Table) -> pa.Table:
    """Random pairs of a good and a bad text of a group: how the first of the two differs, and whether it is the good one."""
    group = group.sort_by([("id", "ascending"), ("copy", "ascending")])
    x = np.stack(group["x"].to_numpy()) if len(group) else np.zeros((0, 1))
    y = group["label"].to_numpy()
    good, bad = x[y == 1], x[y == 0]
    pairs = PAIRS * max(len(good), len(bad)) if len(good) and len(bad) else 0
    draw = np.random.default_rng(key[0].as_py())
    ahead = good[draw.integers(0, len(good), pairs)] - bad[draw.integers(0, len(bad), pairs)] if pairs else x[:0]
    won = np.arange(pairs) % 2
    ahead = np.where(won[:, None] == 1, ahead, -ahead)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(ahead.ravel()), ahead.shape[1]).cast(pa.list_(pa.float64()))
    return pa.table({"ahead": lists, "won": pa.array(won, pa.int64())})


def learn_worth(known: DataFrame) -> tuple[np.ndarray, float] | None:
    """How much each feature is worth, and the border; None without texts of both labels.

    ``known`` holds ``id``, ``label``, ``weight`` and features ``x`` of every text to learn from.
    """
    held = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(held) < 2:
        return None
    groups = 1 + max(held.values()) // GROUP
    # Texts of a rare label go to several groups, so that none lacks them.
    copies = F.when(F.col("label") == min(held, key=held.get), -(-RARER * groups // min(held.values()))).otherwise(1)
    pairs = (
        known.select("id", "label", "x", F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(groups)))).alias("copy"))
        .groupBy(F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(groups)).alias("group"))
        .applyInArrow(_pairs, "ahead array<double>, won long")
        .select(array_to_vector("ahead").alias("features"), F.col("won").cast("double").alias("label"))
    )
    ridge = 1 / (PAIRS * max(held.values()))
    worth = LogisticRegression(fitIntercept=False, regParam=ridge, maxIter=50).fit(pairs).coefficients.toArray()
    value = F.aggregate(F.zip_with("x", F.array(*map(F.lit, worth.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    # Worths that differ by less than a hundredth share a row, so that their number is bounded.
    rows = (
        known.select("label", "weight", F.greatest(F.least(value, F.lit(500.0)), F.lit(-500.0)).alias("worth"))
        .groupBy(F.round("worth", 2))
        .agg(F.avg("worth").alias("worth"), F.sum("weight").alias("weight"), F.sum(F.when(F.col("label") == 0, F.col("weight")).otherwise(0)).alias("bad"))
        .toPandas()
    )
    weight = rows["weight"].to_numpy()
    return worth, weighted_quantile(rows["worth"].to_numpy(), weight, rows["bad"].sum() / weight.sum())


def _scores(model):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if model and len(texts):
                worth, border = model
                scores = sigmoid(text_features(texts) @ worth - border + np.log(BORDER / (1 - BORDER)))
            else:
                scores = np.zeros(len(texts))
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(run, "double")


def learn_quality(
    learn_from: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    sample_rows: int | None = None,
):
    """What ``with_quality`` scores by, from all labelled texts; None without texts of both labels.

    ``sample_rows`` is for quick trials: at most so many texts of each label are learned from.
    """
    texts = known_texts(learn_from, id_col, text_col).select("id", F.arrow_udf(_features, "array<double>")("text").alias("x"))
    return learn_worth(materialize(texts.join(labelled_rows(labels, id_col, label_col, sample_rows), "id"), "text_features"))


def with_quality(docs: DataFrame, model, text_col: str = "text") -> DataFrame:
    """Add ``score`` by a model of ``learn_quality``; without a model every score is 0."""
    return docs.withColumn("score", _scores(model)(F.col(text_col).cast("string")))


def quality_scores(
    docs: DataFrame,
    learn_from: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    sample_rows: int | None = None,
) -> DataFrame:
    """Add ``score`` (0 to 1; good from 0.3) to every row of ``docs``, from the whole text alone.

    Learns from all labelled texts, or from at most ``sample_rows`` of each label where given.  A
    NULL text counts as empty; without labelled texts of both kinds every score
    is 0.  An existing column ``score`` is replaced; every other column
    passes through.
    """
    model = learn_quality(learn_from, labels, id_col, text_col, label_col, sample_rows=sample_rows)
    return with_quality(docs, model, text_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a fifth of the labelled ids held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    learn = labels.where(~held_out("doc_id", 5, 0))
    return quality_scores(docs, docs, learn).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= BORDER).cast("int").alias("predicted")
    )
