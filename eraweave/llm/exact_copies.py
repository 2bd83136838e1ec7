"""Exact copies of documents, found with two passes of Bloom filtering.

Every text falls into one slot of a filter.  Only texts whose slot is hit more
than once can have a copy; a second filter with other slots looks at those
alone.  What passes both filters is shuffled by its digest to form groups;
every other document goes straight through with its text where it lies.

A filter has ``BITS_PER_TEXT`` slots for each text and at most ``MOST_BITS``, so
its bitmaps, which every task receives, stay below 32 MiB however large the
corpus is.  Beyond some hundred million texts more of them pass the filters
without need and take the shuffle; the answer stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize

BITS_PER_TEXT = 16
MOST_BITS = 1 << 28
#: Hash seeds of the two passes.
SEEDS = (1, 2)
#: Groups with more than this part of all rows are sent to the rows instead of gathering them: at most 1000 groups.
HOT_PART = 1000


def _slot(text: Column, seed: int, bits: int) -> Column:
    """A text's slot, from 1."""
    return F.pmod(F.xxhash64(F.lit(seed), text), F.lit(bits)) + 1


def repeated_slots(texts: DataFrame, column: str, seed: int, bits: int) -> DataFrame:
    """Bitmaps (``bucket``, ``hits``) of the slots that more than one row of ``texts`` falls into."""
    slots = texts.groupBy(_slot(F.col(column), seed, bits).alias("slot")).agg(F.count("*").alias("n")).where("n > 1")
    places = slots.select(F.bitmap_bucket_number("slot").alias("bucket"), F.bitmap_bit_position("slot").alias("place"))
    # Gathered by bucket before they become bitmaps, which are larger than the few slots of one task.
    return places.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("hits"))


def _with_hit(rows: DataFrame, column: str, seed: int, bits: int, filter_: DataFrame, name: str) -> DataFrame:
    """Add the flag ``name``: whether the row's slot is set in the filter."""
    slot = _slot(F.col(column), seed, bits)
    bucket, hits = f"{name}_bucket", f"{name}_hits"
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr(F.col(hits), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    known = F.broadcast(filter_.select(F.col("bucket").alias(bucket), F.col("hits").alias(hits)))
    return rows.join(known, F.bitmap_bucket_number(slot) == F.col(bucket), "left").withColumn(name, hit).drop(bucket, hits)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of identical texts.

    Adds ``keep_id`` (the greatest id of the group), ``group_size`` (its rows),
    ``kept`` (whether the row has that id) and ``text_sha256``.  To drop copies,
    keep the rows where ``kept``.

    A NULL text counts as empty.  A NULL id is smaller than any other, and rows
    repeated with the same id are kept or dropped together.  Existing columns
    with the new names are replaced; all others pass through.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    through = [c for c in docs.columns if c.lower() not in added]
    # Names of helper columns are longer than any column name of the table.
    helper = "_" * (1 + max(len(c) for c in docs.columns))
    text, digest, ident = helper + "text", helper + "digest", helper + "id"
    first, second, keep, size = helper + "first", helper + "second", helper + "keep", helper + "size"

    rows = docs.withColumns({ident: F.col(id_col), text: F.coalesce(F.col(text_col).cast("string"), F.lit(""))})
    count = docs.count()
    bits = min(max(1 << (BITS_PER_TEXT * count).bit_length(), 1 << 15), MOST_BITS)
    once = materialize(repeated_slots(rows, text, SEEDS[0], bits), "first_filter")
    rows = _with_hit(rows, text, SEEDS[0], bits, once, first)
    twice = materialize(repeated_slots(rows.where(F.col(first)), text, SEEDS[1], bits), "second_filter")
    rows = _with_hit(rows, text, SEEDS[1], bits, twice, second)
    rows = rows.withColumn(digest, F.sha2(F.col(text).cast("binary"), 256))

    possible = F.col(first) & F.col(second)
    groups = materialize(
        rows.where(possible)
        .groupBy(digest)
        .agg(F.max(ident).alias(keep), F.count("*").alias(size))
        .where(F.col(size) > 1),
        "copies",
    )
    hot = F.col(size) > count / HOT_PART
    rows = rows.join(F.broadcast(groups.where(hot)), digest, "left")
    settled = ~possible | F.col(size).isNotNull()
    shuffled = rows.where(~settled).drop(keep, size).join(groups.where(~hot), digest, "left")

    def told(found: DataFrame) -> DataFrame:
        best = F.when(F.col(size).isNull(), F.col(ident)).otherwise(F.col(keep))
        return found.select(
            *through,
            best.alias("keep_id"),
            F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
            F.col(ident).eqNullSafe(best).alias("kept"),
            F.col(digest).alias("text_sha256"),
        )

    return told(rows.where(settled)).union(told(shuffled))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts among all documents; the one with the greatest id stays."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


#: Reference SQL for :func:`exact_document_copies`.
EXACT_DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
