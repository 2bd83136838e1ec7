"""Toxicity scores on made-up texts: rare languages, odd rows, and the counts behind a score."""

from __future__ import annotations

import math
import random

import pytest

from eraweave.llm.compression import TIMES, Savings, compressor, toxicity_scores


def _texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    # Made-up syllable languages; the second is rare, and each has insults of its own.
    draw = random.Random(seed)
    languages = [(["th", "er", "on", "an", "re", "he"], ["gromblat", "snurk"]), (["ci", "os", "mente", "ado", "rra"], ["wexipo", "jukkaz"])]
    rows = []
    for k in range(count):
        syllables, insults = languages[draw.random() < 0.12]
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(30, 400))]
        toxic = int(draw.random() < 0.15)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(insults) + draw.choice(["", "", draw.choice(syllables)]))
        rows.append((k, " ".join(words), toxic, int(syllables[0] == "ci")))
    return rows


def test_toxic_texts_of_a_rare_language_are_recognised(spark):
    schema = "doc_id long, text string, toxic int, rare int"
    learn, held = (spark.createDataFrame(_texts(seed, n), schema) for seed, n in ((1, 1500), (2, 800)))
    scored = toxicity_scores(held, learn, learn.select("doc_id", "toxic")).collect()
    for rare in (0, 1):
        own = [r for r in scored if r.rare == rare]
        caught = [r.score >= 0.7 for r in own if r.toxic]
        assert len(caught) > 8 and sum(caught) >= 0.9 * len(caught)
        assert sum(r.score >= 0.7 for r in own if not r.toxic) <= 0.01 * len(own)


def test_odd_rows_get_defined_scores(spark):
    schema = "doc_id long, text string, toxic int, rare int"
    learn = spark.createDataFrame(_texts(3, 400), schema)
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "thero " * 200_000, 0.5), (None, "gromblat snurk gromblat", 0.5), (3, "thero " * 200_000, 0.5)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scores = [r.score for r in toxicity_scores(odd, learn, learn.select("doc_id", "toxic")).orderBy("text").collect()]
    assert scores[0] == scores[1] < 0.5 < scores[2] and scores[3] == scores[4] < 0.5
    assert {r.score for r in toxicity_scores(odd, learn.where("toxic = 0"), learn.select("doc_id", "toxic")).collect()} == {0.0}
    assert toxicity_scores(odd.limit(0), learn, learn.select("doc_id", "toxic")).count() == 0


def test_savings_count_every_word():
    toxic, ordinary = b" gromblat snurk jukkaz wexipo ", b" there are other words here and then "
    pair = [compressor(d) for d in (toxic, ordinary)]
    text = "Here GROMBLAT and snurk, then gromblat"
    saved = []
    for word in text.lower().encode().split():
        window = (b" " + word + b" ") * TIMES
        saved.append(len(pair[1].compress(window)) - len(pair[0].compress(window)))
    expected = [math.log1p(sum(s >= k for s in saved)) for k in range(1, 9)] + [math.log(len(saved) + 1)]
    assert Savings(toxic, ordinary).of(text) == pytest.approx(expected) and expected[2] > 0
