"""Packing training examples into sequences of fixed length, under several limits at once.

Every example needs tokens, one segment and some loss-bearing tokens; a
sequence has a capacity for each.  An open sequence repeatedly takes the
fitting example whose needs have the largest dot product with the room that is
left, so examples that are heavy in what is still plentiful go first.
Examples of equal needs are interchangeable, which keeps each choice cheap.

Examples are packed in windows of bounded size inside each partition; only the
pieces' sizes travel, never their ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraweave.llm.tokens import encode_column

#: Examples that are packed together at most.
WINDOW = 200_000
#: Different needs that are compared at once, about.
CELL = 600

_PIECES = "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"


class _Waiting:
    """The needs that examples still have, in cells of similar ones, so that a choice looks at few of them."""

    def __init__(self, kinds: np.ndarray, capacity: np.ndarray):
        share = kinds / capacity
        side = max(1, int((len(kinds) / CELL) ** 0.5))
        cell = (np.minimum((share * side).astype(np.int64), side - 1) * side ** np.arange(kinds.shape[1])).sum(1)
        order = np.argsort(cell, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(cell[order])) + 1)
        self.capacity = capacity
        self.cells = [(m, kinds[m], share[m]) for m in members]
        self.least = np.array([c[1].min(0) for c in self.cells])
        self.most = np.array([c[1].max(0) for c in self.cells])

    def best(self, room: np.ndarray) -> tuple[int, int] | None:
        """Cell and place there of the fitting needs with the largest dot product; the first of equal ones."""
        weight = room / self.capacity
        if len(self.cells) == 1:
            fits = (self.cells[0][1] <= room).all(1)
            at = int(np.where(fits, self.cells[0][2] @ weight, -1.0).argmax())
            return (0, at) if fits[at] else None
        # What fits needs no more than there is room.
        bound = np.where((self.least <= room).all(1), np.minimum(self.most, room) @ (weight / self.capacity), -1.0)
        top, first, found = -1.0, 0, None
        while True:
            c = int(bound.argmax())
            # A bound may fall short of its cell's values by a rounding error.
            if bound[c] < max(top - 1e-9, 0.0):
                return found
            bound[c] = -1.0
            numbers, kinds, share = self.cells[c]
            value = np.where((kinds <= room).all(1), share @ weight, -1.0)
            at = int(value.argmax())
            if value[at] >= 0 and (value[at] > top or value[at] == top and numbers[at] < first):
                top, first, found = value[at], numbers[at], (c, at)

    def remove(self, c: int, at: int) -> None:
        keep = np.arange(len(self.cells[c][0])) != at
        self.cells[c] = tuple(values[keep] for values in self.cells[c])
        if len(keep) == 1:
            self.cells.pop(c)
            self.least, self.most = np.delete(self.least, c, 0), np.delete(self.most, c, 0)


def place(needs: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and a position within it for every example.

    ``needs`` has a row per example and a column per limit; an example that
    exceeds a limit on its own gets a sequence to itself.
    """
    kinds, kind, left = np.unique(needs, axis=0, return_inverse=True, return_counts=True)
    examples = np.split(np.argsort(kind, kind="stable"), np.cumsum(left)[:-1])
    number, position = np.zeros(len(needs), np.int64), np.zeros(len(needs), np.int64)
    waiting = _Waiting(kinds, capacity)
    sequence = 0
    while waiting.cells:
        room, at = capacity.astype(np.int64), 0
        while waiting.cells and (room > 0).all():
            found = waiting.best(room)
            if found is None:
                if at:
                    break
                # Nothing that is left fits into an empty sequence.
                found = 0, 0
            cell, k = found
            pick = waiting.cells[cell][0][k]
            left[pick] -= 1
            example = examples[pick][left[pick]]
            number[example], position[example] = sequence, at
            at += 1
            room = room - kinds[pick]
            if not left[pick]:
                waiting.remove(cell, k)
        sequence += 1
    return number, position


def _cut_documents(tokenizer: str, end_id: int, length: int):
    """Tokenize whole texts and cut each into full sequences and one rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode_column(tokenizer, batch.column(1)), strict=True):
                ids += end
                total = len(ids) // 4
                for at in range(0, total, length):
                    piece = ids[4 * at : 4 * (at + length)]
                    rows.append((doc, at, len(piece) // 4, len(piece) // 4, zlib.crc32(piece), total))
            names = [c.split()[0] for c in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return run


def _pack(columns: list[str], capacity: np.ndarray, offset_by: str):
    def packed(batch: pa.Table, first: int) -> tuple[pa.Table, int]:
        needs = np.stack([batch[c].fill_null(0).to_numpy() if c else np.ones(len(batch), np.int64) for c in columns], 1)
        number, position = place(needs, capacity)
        order = np.lexsort((position, number))
        number, size = number[order], batch[offset_by].fill_null(0).to_numpy()[order]
        before = np.cumsum(size) - size
        starts = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
        offset = before - np.repeat(before[starts], np.diff([*starts, len(number)]))
        out = batch.take(pa.array(order))
        out = out.append_column("sequence_id", pa.array(first + number)).append_column("offset", pa.array(offset))
        return out, first + int(number[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= WINDOW:
                out, first = packed(pa.Table.from_batches(held), first)
                yield from out.to_batches()
                held, rows = [], 0
        if rows:
            yield from packed(pa.Table.from_batches(held), first)[0].to_batches()

    return run


def pack_examples(
    examples: DataFrame,
    keys: list[str],
    *,
    tokens: str = "length",
    loss_tokens: str = "loss_tokens",
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss_tokens: int = 2048,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to every example.

    ``keys`` tell examples apart and fix the outcome when a task runs again.
    NULL sizes count as 0.  An example above a limit gets its own sequence; no
    row is dropped or cut.  Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    named = examples.drop("sequence_id", "offset").withColumns({tokens: F.col(tokens).cast("long"), loss_tokens: F.col(loss_tokens).cast("long")})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in named.schema)
    pack = _pack([tokens, "", loss_tokens], np.array([max_tokens, max_segments, max_loss_tokens]), tokens)
    return (
        named.hint("rebalance", *keys[:1])
        .sortWithinPartitions(*keys)
        .mapInArrow(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = 1,
    length: int = 2048,
    max_segments: int = 128,
) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and pack them into sequences of ``length`` tokens.

    One row per piece: where it starts in its document, its length, the crc32
    of its ids (little-endian unsigned 32-bit), the document's token count, and
    its place in a sequence.  Documents longer than a sequence fill whole
    sequences and leave one rest.  NULL and empty texts are the end id alone;
    repeated rows are packed each; further columns are ignored.
    """
    pieces = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _cut_documents(tokenizer, end_id, length), _PIECES
    )
    return pack_examples(
        pieces, ["doc_id", "start"], max_tokens=length, max_segments=max_segments, max_loss_tokens=length
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level BPE tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
