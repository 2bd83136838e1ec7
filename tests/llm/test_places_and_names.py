"""Places in packed sequences against a plain search, and documents whose own columns bear the operators' names."""

from __future__ import annotations

import numpy as np
import pytest

from eraweave.llm import mixing, packing

CAPACITY = np.array([100, 6, 60])


def plain_places(needs: np.ndarray) -> dict[tuple, int]:
    """How often each set of needs fills a sequence, by looking at every waiting example for every choice."""
    waiting = sorted(map(tuple, needs))
    found: dict[tuple, int] = {}
    while waiting:
        room, taken = CAPACITY.copy(), []
        while waiting and (room > 0).all():
            values = [np.dot(np.array(w) / CAPACITY, room / CAPACITY) if (np.array(w) <= room).all() else -1 for w in waiting]
            at = int(np.argmax(np.round(values, 12)))
            if values[at] < 0:
                if taken:
                    break
                at = 0
            taken.append(waiting.pop(at))
            room = room - taken[-1]
        found[tuple(sorted(taken))] = found.get(tuple(sorted(taken)), 0) + 1
    return found


@pytest.mark.parametrize("cell", [5, 600])
def test_places_equal_a_plain_search(cell, monkeypatch):
    monkeypatch.setattr(packing, "CELL", cell)
    rng = np.random.default_rng(8)
    tokens = rng.integers(1, 110, 300)
    needs = np.stack([tokens, np.ones(300, int), (tokens * rng.random(300)).astype(int)], 1)
    number, position = packing.place(needs, CAPACITY)
    found: dict[tuple, int] = {}
    for n in range(number.max() + 1):
        assert sorted(position[number == n]) == list(range((number == n).sum()))
        taken = tuple(sorted(map(tuple, needs[number == n])))
        found[taken] = found.get(taken, 0) + 1
    assert found == plain_places(needs)


def test_examples_may_have_columns_of_the_results_names(spark):
    rows = spark.createDataFrame([(k, 30, 10, "a", "b") for k in range(5)], "id long, length int, loss_tokens int, offset string, sequence_id string")
    got = packing.pack_examples(rows, ["id"], max_tokens=100).collect()
    assert sorted(r.offset for r in got) == [0, 0, 30, 30, 60] and len(got) == 5
    assert packing.pack_examples(rows.limit(0), ["id"]).count() == 0


def test_mixed_documents_keep_columns_of_any_name(spark):
    names = "doc_id long, text string, source string, _source string, _at string, _readings int, tokens int, share int, place int, `a b.c` int"
    docs = spark.createDataFrame([(k, "word " * k, "ab"[k % 2], "own", "at", 5, 6, 7, 8, 9) for k in range(40)], names)
    got = mixing.mix_sources(docs, max_repeats=2.0)
    assert got.columns == [c for c in docs.columns if c != "place"] + ["reading", "block", "place"]
    rows = got.collect()
    assert {r.doc_id for r in rows} == set(range(40))
    assert {(r._source, r._at, r._readings, r.tokens, r.share, r["a b.c"]) for r in rows} == {("own", "at", 5, 6, 7, 9)}
    assert mixing.mix_sources(docs.limit(0), max_repeats=2.0).count() == 0
