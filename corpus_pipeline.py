"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote and works on all of it: toxic
documents go, poor ones go, one document of each group of near copies stays,
sources are mixed to flatter weights, and the rest is packed into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.compression import toxicity_scores
from eraweave.llm.minhash import near_duplicates
from eraweave.llm.mixing import MOST_READINGS, mix_sources
from eraweave.llm.packing import pack_documents
from eraweave.llm.preference import BORDER, learn_quality, with_quality
from eraweave.sources.catalog import shared_dir

#: Documents from this toxicity on go.
TOXIC = 0.7


def _whole(docs: DataFrame) -> DataFrame:
    """Documents with their own columns in one, ``doc``, so that a column named ``score`` is not replaced."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not recognised as toxic; NULL and empty texts stay, and so do repeated rows."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity_scores(_whole(docs), docs, labels).where(F.col("score") < TOXIC).select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of good quality; all of them where the labels do not show good and poor ones to learn from."""
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    if model is None:
        return docs
    return with_quality(_whole(docs), model).where(F.col("score") >= BORDER).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id stay."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, max_repeats=MOST_READINGS).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored in the shared folder."""
    folder = f"{shared_dir(spark)}/eraweave/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
