"""Weighted acyclic automata that count phrases.

A transducer reads a phrase word by word; the arc of its last word carries how
often the phrase occurs.  Words are 64-bit hashes.  Arcs are flat arrays, one
set for each depth, sorted by the state they leave and then by word, so phrases
that begin alike share their first arcs, and building, union, cutting and
composition are all merges of sorted arrays.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np


@dataclass
class Arcs:
    """The arcs of one depth: the arc before each (in the depth above), its word and its weight."""

    before: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    def __len__(self) -> int:
        return len(self.word)

    def take(self, chosen: np.ndarray) -> Arcs:
        return Arcs(self.before[chosen], self.word[chosen], self.weight[chosen])


def _merge(arcs: Arcs) -> tuple[Arcs, np.ndarray]:
    """Equal arcs made one, weights summed, in sorted order; and where each given arc went."""
    if not len(arcs):
        return arcs, np.zeros(0, np.int64)
    order = np.lexsort((arcs.word, arcs.before))
    before, word = arcs.before[order], arcs.word[order]
    new = np.concatenate(([True], (before[1:] != before[:-1]) | (word[1:] != word[:-1])))
    first = np.flatnonzero(new)
    went = np.empty(len(order), np.int64)
    went[order] = np.cumsum(new) - 1
    return Arcs(before[first], word[first], np.add.reduceat(arcs.weight[order], first)), went


def owner(first: np.ndarray, second: np.ndarray | None, ranges: int) -> np.ndarray:
    """The range that phrases beginning with one or two given words belong to."""
    first = first.view(np.int64)
    return (first if second is None else first ^ (second.view(np.int64) >> 1)) % ranges


def count_phrases(words: np.ndarray, left: np.ndarray, longest: int, ranges: int = 1) -> list[Arcs]:
    """The transducer of all phrases of up to ``longest`` words in a text.

    ``left`` says how many words follow each before its piece of text ends.  The
    transducer begins in as many states as there are ranges, one for the phrases of each.
    """
    start = np.flatnonzero(left > 0)
    begins = np.concatenate((owner(words, None, ranges), owner(words[start], words[start + 1], ranges)))
    weight = np.concatenate((np.ones(len(words), np.int64), np.zeros(len(start), np.int64)))
    arcs, went = _merge(Arcs(begins, np.concatenate((words, words[start])), weight))
    depths, before = [arcs], went[len(words) :]
    for depth in range(1, longest):
        arcs, went = _merge(Arcs(before, words[start + depth], np.ones(len(start), np.int64)))
        depths.append(arcs)
        longer = left[start] > depth
        before, start = went[longer], start[longer]
    return depths


def split(machine: list[Arcs]) -> dict[int, list[Arcs]]:
    """The transducers of the single ranges."""
    ranges, first = np.unique(machine[0].before, return_index=True)
    borders = np.append(first, len(machine[0]))
    parts: dict[int, list[Arcs]] = {r: [] for r in ranges.tolist()}
    above = ranges
    for depth, arcs in enumerate(machine):
        if depth:
            above, borders = borders[:-1], np.searchsorted(arcs.before, borders)
        for r, begin, a, b in zip(parts, above.tolist(), borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            parts[r].append(Arcs(arcs.before[a:b] - begin, arcs.word[a:b], arcs.weight[a:b]))
    return parts


def union(machines: list[list[Arcs]]) -> list[Arcs]:
    """One transducer with every phrase of the given ones, equal phrases' weights summed."""
    depths, went = [], [np.zeros(1, np.int64) for _ in machines]
    for level in zip(*machines, strict=True):
        before = [moved[arcs.before] for moved, arcs in zip(went, level, strict=True)]
        arcs, moved = _merge(
            Arcs(np.concatenate(before), np.concatenate([a.word for a in level]), np.concatenate([a.weight for a in level]))
        )
        depths.append(arcs)
        went = np.split(moved, np.cumsum([len(a) for a in level])[:-1])
    return depths


def keep_frequent(machine: list[Arcs], least: int) -> list[Arcs]:
    """The transducer of phrases with at least a given weight; arcs merely on the way to them weigh nothing."""
    depths, needed = [], None
    for arcs in reversed(machine):
        own = arcs.weight >= least
        stays = own.copy()
        if needed is not None:
            stays[needed.before] = True
            needed.before = (np.cumsum(stays) - 1)[needed.before]
        needed = Arcs(arcs.before, arcs.word, np.where(own, arcs.weight, 0)).take(stays)
        depths.append(needed)
    return depths[::-1]


def compose(asked: np.ndarray, counts: list[Arcs]) -> np.ndarray:
    """Read phrases (one row of words each) in a transducer: the weight of each, 0 where it has none."""
    at = np.zeros(len(asked), np.int64)
    weight = at
    for word, arcs in zip(asked.T, counts, strict=False):
        both = Arcs(np.concatenate((at, arcs.before)), np.concatenate((word, arcs.word)), np.zeros(len(at) + len(arcs), np.int64))
        merged, went = _merge(both)
        place = np.full(len(merged), -1)
        place[went[len(at) :]] = np.arange(len(arcs))
        at = place[went[: len(at)]]
        weight = np.append(arcs.weight, 0)[at]
    return weight


def phrases(machine: list[Arcs], depth: int) -> np.ndarray:
    """The words on the way to each arc of a depth (from 1), one row for each arc."""
    rows = np.empty((len(machine[depth - 1]), depth), np.uint64)
    at = np.arange(len(rows))
    for k in range(depth - 1, -1, -1):
        rows[:, k] = machine[k].word[at]
        at = machine[k].before[at]
    return rows


def to_bytes(machine: list[Arcs]) -> bytes:
    parts = [struct.pack("<q", len(machine))]
    for arcs in machine:
        wide = len(arcs) > 0 and int(arcs.weight.max()) >= 1 << 32
        parts += [struct.pack("<qq", len(arcs), wide), arcs.word.astype("<u8").tobytes()]
        # Steps between sorted numbers and small weights leave little after compression.
        parts += [np.diff(arcs.before, prepend=0).astype("<u4").tobytes(), arcs.weight.astype("<u8" if wide else "<u4").tobytes()]
    return b"".join(parts)


def from_bytes(data: bytes) -> list[Arcs]:
    (depths,), at, machine = struct.unpack_from("<q", data), 8, []
    for _ in range(depths):
        n, wide = struct.unpack_from("<qq", data, at)
        at += 16
        word = np.frombuffer(data, "<u8", n, at)
        before = np.cumsum(np.frombuffer(data, "<u4", n, at + 8 * n), dtype=np.int64)
        weight = np.frombuffer(data, "<u8" if wide else "<u4", n, at + 12 * n).astype(np.int64)
        at += (20 if wide else 16) * n
        machine.append(Arcs(before, word, weight))
    return machine
