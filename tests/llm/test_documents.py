"""Corpus operators on documents, against brute force and exact round trips, with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eraweave.llm import minhash, mixing, packing, preference, token_files, tokens
from eraweave.llm.compression import toxicity_scores
from eraweave.llm.preference import quality_scores

SCHEMA = "doc_id long, text string, source string, note string, component_id string"


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies edited step by step, exact copies, and odd rows."""
    rows = [(k, invented(k, 60), "a") for k in range(30)]
    base = invented(500, 80).split()
    for k in range(30, 60):
        base[(k * 7) % 80] = f"edit{k}"
        rows.append((k, " ".join(base), "b"))
    rows += [(100, rows[3][1].upper(), "a"), (101, rows[3][1], None), (101, rows[3][1], None)]
    rows += [(102, None, "c"), (103, "", "c"), (104, " \n\t", "c"), (105, "one two", "c"), (106, "ONE\ttwo", "c"), (None, "x y z", "c")]
    rows += [(107, invented(9, 20_000), "b"), (108, "  a  b\r\n\n é́ don't <|endoftext|>", "c")]
    return spark.createDataFrame([(*r, "n", "clash") for r in rows], SCHEMA).repartition(4)


def brute_components(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets[doc] = shingles
    found = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and found[b] > found[a]:
                    found[b], changed = found[a], True
    return {d: (len(s), found[d]) for d, s in sets.items()}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()]
    got = minhash.near_duplicates(docs, width=width).collect()
    assert len(got) == docs.count()
    expected = brute_components(rows, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_clusters_split_into_blocks_keep_their_links(docs, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 3)
    got = {r.component_id for r in minhash.near_duplicates(docs).where("doc_id between 30 and 59").collect()}
    assert got == {30}


def encoded(path: str, texts: list) -> list[np.ndarray]:
    plain = Tokenizer.from_file(path)
    return [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(docs, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [r.text for r in docs.collect()] + [" a", "a ", "a \n b", "\x01 x", "a\n\tb", "\u00a0a", "'s x's", "\n"]
    texts += ["a<|endoftext|>b", "x <|endoftext|> y", "a\n <|endoftext|>\n b", "a \n<|startoftext|><|endoftext|>", "a b \n", "a b\n "]
    expected = [x[:-1].tobytes() for x in encoded(path, texts)]
    encoder = tokens.Encoder(path)
    assert encoder.encode(texts) == expected
    assert encoder.encode(texts) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_marks_and_without_letters_keep_their_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "JOINED_WORDS", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["one, two. three., four.. five,. 6, 7. it's, x's. é, É. ß. ª, e\u0301. ...", "one two, don't. can't, a-b, c_d. 12a. a12, (b). b", "ONE, Two.\nThree.\nfour,", "\u0130. a\u0130, \u0958. \u0416.", ", . ,a .b"]
    expected = [x[:-1].tobytes() for x in encoded(path, texts)]
    assert tokens.Encoder(path).encode(texts) == expected


def test_few_texts_are_held_at_once(monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_CHARS", 100)
    read = []
    texts = (read.append(k) or invented(k, 10) for k in range(1000))
    next(tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode_each(texts))
    assert len(read) < 20


def test_token_files_round_trip(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, path, scratch)
    got = token_files.read_token_files(spark, files).orderBy("start").collect()
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = encoded(path, [t for _, t in rows])
    starts = np.cumsum([0, *map(len, ids)])
    expected = [(d, s, len(i), zlib.crc32(i.tobytes())) for (d, _), s, i in zip(rows, starts.tolist(), ids, strict=False)]
    assert [tuple(r) for r in got] == expected


def test_elias_fano_finds_any_number():
    for values in ([0], [5, 5, 5], np.cumsum(np.random.default_rng(1).integers(0, 900, 2000)), [0, 1 << 40]):
        read = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
        for first in {0, len(values) // 2, len(values) - 1}:
            assert read.select(first, len(values) - first).tolist() == list(values[first:])


def test_packing_keeps_every_id_within_all_limits(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, length=256, max_segments=3).toPandas()
    ids = dict(zip([r.doc_id for r in docs.collect()], encoded(path, [r.text for r in docs.collect()]), strict=True))
    for doc, pieces in got[got.doc_id.notna() & (got.doc_id != 101)].groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert pieces.length.sum() == len(ids[doc]) == pieces.doc_tokens.iloc[0]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[doc][int(p.start) : int(p.start + p.length)].tobytes()) == p.ids_crc32
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.length.sum() <= 256 and len(sequence) <= 3
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()


def test_examples_meet_the_limit_on_loss_tokens(spark):
    rows = [(k, 10 + k % 7, k % 5) for k in range(200)]
    examples = spark.createDataFrame(rows, "example long, length long, loss_tokens int")
    got = packing.pack_examples(examples, ["example"], max_tokens=100, max_segments=8, max_loss_tokens=12).toPandas()
    sums = got.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "example": "count"})
    assert len(got) == 200 and (sums.max() <= [100, 12, 8]).all()


def test_mixing_reads_every_document_and_keeps_to_its_limit(docs):
    got = mixing.mix_sources(docs, max_repeats=2.0)
    assert got.columns[:5] == docs.columns
    assert got.where("reading = 0").count() == docs.count()
    assert got.agg(F.max("reading")).first()[0] <= 1
    assert got.where("block not between 0 and 999").count() == 0


def test_mixture_meets_a_least_entropy(spark):
    sources = spark.createDataFrame([("a", 0.9), ("b", 0.09), ("c", 0.01)], "_source string, share double")
    power = mixing.temperature(sources, min_entropy=0.8)
    share = np.array([0.9, 0.09, 0.01]) ** power
    share /= share.sum()
    assert -(share * np.log(share)).sum() == pytest.approx(0.8, abs=1e-4)


def test_classifiers_learn_from_labels_and_survive_odd_rows(spark, docs):
    # Invented insults and shouting, made up for this test.
    rows = [(k, invented(k, 40) + (" you wretched blockhead" * 2 if k % 3 == 0 else ""), k % 3 == 0) for k in range(240)]
    texts = spark.createDataFrame([(k, t if k % 2 else t.upper() + " !!! !!! !!!", int(bad), k % 2) for k, t, bad in rows], "doc_id long, text string, toxic int, quality int")
    for scores, column in ((toxicity_scores, "toxic"), (quality_scores, "quality")):
        known = scores(texts, texts, texts.where("doc_id < 160")).where("doc_id >= 160").toPandas()
        assert known.score[known[column] == 1].median() > known.score[known[column] == 0].quantile(0.9)
        odd = scores(docs, texts, texts).toPandas()
        assert len(odd) == docs.count() and odd.score.between(0, 1).all()
        assert scores(docs, texts, texts.limit(0)).agg(F.max("score")).first()[0] == 0


@pytest.mark.parametrize(("scores", "column", "border"), [(toxicity_scores, "toxic", 0.7), (quality_scores, "quality", 0.3)])
def test_a_bounded_sample_keeps_the_shares_of_the_labels(spark, scores, column, border):
    # Made-up texts: an insult marks all of the few toxic texts and some clean ones, shouting all of the poor texts and some good ones.
    rare = [k % 10 == 0 for k in range(1500)]
    marked = [r or k % 10 == 1 for k, r in enumerate(rare)]
    insult, shout = " you wretched blockhead" * 2, " !!! !!! !!!"
    rows = [(k, invented(k, 30) + (insult + shout if m else ""), int(r), int(not r)) for k, (r, m) in enumerate(zip(rare, marked, strict=True))]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    above = [scores(texts, texts, texts, sample_rows=n).where(F.col("score") >= border).count() for n in (3000, 100)]
    assert abs(above[0] - above[1]) <= 60


@pytest.mark.parametrize("kept", ["quality = 1", "quality = 0", "false"])
def test_no_document_counts_as_poor_without_labels_of_both_kinds(spark, docs, scratch, kept):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").where(kept)
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_poor(spark, docs, scratch).count() == docs.count()


def test_quality_is_learned_from_every_labelled_text(spark, monkeypatch):
    # Made-up texts: only one in a hundred of the poor ones is shouted, the others are full of figures.
    monkeypatch.setattr(preference, "GROUP", 50)
    rows = [(k, invented(k, 20) + (" !!! !!!" if k % 300 == 0 else " 17 4 99 12" if k % 3 == 0 else ""), int(k % 3 > 0)) for k in range(1200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    learned = []
    monkeypatch.setattr(preference, "learn_worth", lambda known, learn=preference.learn_worth: learned.append(known.count()) or learn(known))
    got = preference.quality_scores(known, known, known).toPandas()
    assert learned == [1200]
    assert ((got.score >= preference.BORDER) == (got.quality == 1)).mean() > 0.98


def test_tokenizer_keeps_only_words_that_come_back():
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(["again", *(f"w{k}x{n}" for n in range(500))]) for k in range(4)]
    for text in texts:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [np.array(expected, "<u4").tobytes()]
    assert any(word.endswith("again") for word in encoder.known)
    # A few words may share a mark with others.
    assert len(encoder.known) < 20


def test_recurring_words_leave_the_table_only_when_unused(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 30)
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked = []
    monkeypatch.setattr(encoder, "_encode", lambda words, encode=encoder._encode: asked.extend(words) or encode(words))
    for k in range(12):
        text = f"always, here. {' '.join(f'w{k // 2}x{n}' for n in range(12))}\nalways here"
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text, None, "here  \n always"])[0] == np.array(expected, "<u4").tobytes()
    # Once for each of the first two times, with and without a comma or stop.
    assert asked.count("here") == 2
