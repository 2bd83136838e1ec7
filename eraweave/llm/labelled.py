"""Labelled documents, all or a bounded sample of them, and logistic regression on their features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_rows(labels: DataFrame, id_col: str, label_col: str, rows: int | None = None) -> DataFrame:
    """The ids labelled 0 or 1, as (id, label, weight): all of them, or at most ``rows`` of each label, chosen by a hash of the id.

    A row's weight is the number of labelled rows that it stands for, so that
    weighted shares of the labels are those of all labelled rows.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    if rows is None:
        return known.withColumn("weight", F.lit(1.0))
    held = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [
        known.where(F.col("label") == y)
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
        .withColumn("weight", F.lit(max(1.0, held.get(y, 0) / rows)))
        for y in (0, 1)
    ]
    return chosen[0].union(chosen[1])


def known_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts that can be learned from, as (id, text); NULL ones cannot."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int
) -> pd.DataFrame:
    """At most ``rows`` labelled texts of each label 0 and 1, as (text, label, weight); see ``labelled_rows``.

    Rows whose id, text or label is NULL are not learned from.
    """
    chosen = F.broadcast(labelled_rows(labels, id_col, label_col, rows))
    sample = known_texts(docs, id_col, text_col).join(chosen, "id").toPandas()
    return sample.sort_values(["id", "text"])[["text", "label", "weight"]]


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, *, intercept: bool = True
) -> Callable[[np.ndarray], np.ndarray]:
    """The linear part of a ridge-regularised logistic regression, fitted by Newton's method.

    Only the proportions of the rows' weights count.
    """
    weight = np.ones(len(y)) if weight is None else weight / weight.mean()
    middle, spread = (x.mean(0) if intercept else np.zeros(x.shape[1])), x.std(0) + 1e-6

    def scaled(x: np.ndarray) -> np.ndarray:
        z = (x - middle) / spread
        return np.column_stack([z, np.ones(len(z))]) if intercept else z

    z = scaled(x)
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = sigmoid(z @ w)
        slope = z.T @ (weight * (p - y)) + w
        w -= np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(len(w)), slope)
    return lambda x: scaled(x) @ w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
