"""Token files: concatenated ids with Elias-Fano encoded document borders.

A data set is a folder of files, each holding the ids of consecutive
documents::

    ids      unsigned 16- or 32-bit little-endian, all documents in a row
    borders  Elias-Fano: where each document ends
    names    Elias-Fano: document ids, as differences from the first
    footer   lengths of the parts, as little-endian 64-bit numbers

An Elias-Fano list stores n rising numbers below u in about 2 + log2(u / n)
bits each.  ``select`` finds the k-th number from a sparse sample of bit
positions, so a reader fetches any document without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.tokens import encode_column, encoder
from eraweave.sources.catalog import shared_dir

_FOOTER = "<8q"
_HEAD = "<3q"
#: One sampled bit position for so many numbers.
SAMPLE = 256
#: Ids that a reader holds at once (a longer document is held whole).
READ_IDS = 4_000_000


class EliasFano:
    """A compressed list of rising whole numbers from 0."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, sample: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.sample = n, low_bits, low, high, sample

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little") if width else np.zeros(0, np.uint8)
        places = (values >> width) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"), places[::SAMPLE].astype("<u4"))

    def select(self, first: int, count: int) -> np.ndarray:
        """The numbers at places ``first`` to ``first + count - 1``."""
        if not count:
            return np.zeros(0, np.int64)
        group = first // SAMPLE
        start = int(self.sample[group]) // 8
        stop_group = (first + count - 1) // SAMPLE + 1
        stop = int(self.sample[stop_group]) // 8 + 1 if stop_group < len(self.sample) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + 8 * start
        at = int(np.searchsorted(ones, int(self.sample[group]))) + first - group * SAMPLE
        upper = ones[at : at + count] - np.arange(first, first + count)
        if not self.low_bits:
            return upper
        bit = first * self.low_bits
        part = np.unpackbits(self.low[bit // 8 : (bit + count * self.low_bits + 7) // 8], bitorder="little")
        part = part[bit % 8 :][: count * self.low_bits].reshape(count, self.low_bits).astype(np.int64)
        return (upper << self.low_bits) | (part << np.arange(self.low_bits)).sum(1)

    def to_bytes(self) -> bytes:
        head = struct.pack(_HEAD, self.n, self.low_bits, len(self.high))
        return head + self.sample.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, high = struct.unpack_from(_HEAD, data)
        at = struct.calcsize(_HEAD) + 4 * -(-n // SAMPLE)
        return cls(
            n,
            width,
            np.frombuffer(data, np.uint8, offset=at + high),
            np.frombuffer(data, np.uint8, high, at),
            np.frombuffer(data, "<u4", -(-n // SAMPLE), struct.calcsize(_HEAD)),
        )


def _writer(tokenizer: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        names, sizes, out = [], [], None
        end = np.array([end_id], "<u4")
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                store, local = fs.FileSystem.from_uri(path)
                store.create_dir(local.rpartition("/")[0])
                out = store.open_output_stream(local)
            names += batch.column(0).to_pylist()
            for ids in encode_column(tokenizer, batch.column(1)):
                ids = np.append(np.frombuffer(ids, "<u4"), end)
                sizes.append(len(ids))
                out.write(ids.astype(f"<u{width}").tobytes())
        if out is not None:
            known = np.array([x for x in names if x is not None], np.int64)
            first = int(known[0]) if len(known) else 0
            borders, ids = EliasFano.of(np.cumsum(sizes)).to_bytes(), EliasFano.of(known - first).to_bytes()
            out.write(borders + ids)
            out.write(struct.pack(_FOOTER, width, sum(sizes), len(borders), len(ids), first, len(names) - len(known), 0, 1))
            out.close()
            row = [[part], [path], [len(names)], [sum(sizes)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["part", "path", "documents", "tokens"])

    return run


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text", *, end_id: int = 1
) -> list[tuple[str, int]]:
    """Encode whole texts and write their ids to ``folder`` in ascending order of document id.

    Returns the files in order, each with the number of ids before it.  Every
    task writes a new file and only those of successful tasks are returned, so
    repeated tasks do no harm.  NULL and empty texts are the end id alone; rows
    without an id come first; repeated ids are all written.
    """
    files = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
        .mapInArrow(_writer(tokenizer, folder, end_id), "part long, path string, documents long, tokens long")
        .collect()
    )
    found, before = [], 0
    for row in sorted(files):
        found.append((row.path, before))
        before += row.tokens
    return found


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            store, local = fs.FileSystem.from_uri(path)
            with store.open_input_file(local) as f:
                size = f.size()
                width, tokens, a, b, first, unnamed, *_ = struct.unpack(_FOOTER, f.read_at(64, size - 64))
                borders = EliasFano.from_bytes(f.read_at(a, tokens * width))
                names = EliasFano.from_bytes(f.read_at(b, tokens * width + a))
                at = start = 0
                while at < borders.n:
                    ends = borders.select(at, min(10_000, borders.n - at))
                    ends = ends[: max(1, int(np.searchsorted(ends, start + READ_IDS, side="right")))]
                    ids = np.frombuffer(f.read_at(int(ends[-1] - start) * width, start * width), f"<u{width}")
                    starts = np.concatenate(([start], ends[:-1]))
                    flat = ids.astype("<u4").tobytes()
                    crc = [zlib.crc32(flat[4 * x : 4 * y]) for x, y in zip((starts - start).tolist(), (ends - start).tolist(), strict=True)]
                    nulls = max(0, min(len(ends), unnamed - at))
                    known = names.select(at + nulls - unnamed, len(ends) - nulls) + first
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None] * nulls + known.tolist(), pa.int64()),
                            pa.array(before + starts),
                            pa.array(ends - starts),
                            pa.array(crc, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    at, start = at + len(ends), int(ends[-1])


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Each document's id, first id's place in the whole data set, token count and crc32 of its ids, from the files."""
    listed = spark.createDataFrame(files, "path string, before long")
    return listed.repartition(max(1, len(files)), "path").mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    folder = f"{shared_dir(spark)}/eraweave/token_files/{uuid.uuid4().hex}"
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return read_token_files(spark, write_token_files(docs, tokenizer, folder))
