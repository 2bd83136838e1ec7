"""Transcripts longer than a stretch, on made-up chats."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from eraweave.llm import transcripts

SCHEMA = "transcript long, line_no long, line string, role string, opens boolean, stretch string"


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up chats with repeated lines, a missing marker here and there, and messages of many lines."""
    draw, rows = random.Random(4), []
    for chat in (None, *range(1, 12)):
        number = 0
        for turn in range(draw.randint(1, 9)):
            role = ("user", "assistant")[turn % 2]
            marker = {"user": "User: ", "assistant": "Assistant: "}[role] if draw.random() < 0.8 else ""
            for k in range(draw.choice((1, 2, 9))):
                line = draw.choice(("Like this.", "Why?", "", "Note: it takes time.", "x" * 90))
                rows.append((chat, number, (marker if not k else "") + line, role, not k, "clash"))
                number += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_turns_do_not_depend_on_the_stretches(lines, monkeypatch):
    def found():
        return sorted(transcripts.recover_turns(lines, lines).collect(), key=lambda r: (r.transcript or 0, r.turn))

    whole = found()
    assert len(whole) > 30
    for length in (1, 4, 7):
        monkeypatch.setattr(transcripts, "STRETCH", length)
        assert found() == whole


def test_the_path_is_the_best_of_all():
    rng = np.random.default_rng(2)
    steps, shown = -rng.integers(0, 9, (7, 6)), -rng.integers(0, 9, (6, 20))
    for _ in range(20):
        kinds = rng.integers(0, 20, 4)

        def score(path, kinds=kinds):
            return sum(steps[a, b] + shown[b, k] for a, b, k in zip((6, *path), path, kinds, strict=False))

        best = max(map(score, itertools.product(range(6), repeat=4)))
        path = transcripts.likeliest_states(kinds, steps, shown)
        assert path[0] == 6 and score(tuple(path[1:])) == best == transcripts.border_scores(kinds, steps, shown)[6].max()


def test_no_lines_give_no_turns(spark, lines):
    nothing = spark.createDataFrame([], SCHEMA)
    assert transcripts.recover_turns(nothing, lines).count() == transcripts.recover_turns(nothing, nothing).count() == 0
