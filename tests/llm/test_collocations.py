"""Phrase counts and scores against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from eraweave.llm import collocations as module
from eraweave.llm.collocations import collocations


def _expected(rows, longest: int, least: int, covered: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\\x0a-\\x0d]", lower):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            for m in range(1, longest + 1):
                counts[lang or "und"].update(words[i : i + m] for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        longer: dict[tuple, int] = defaultdict(int)
        for p, v in frequent.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i : i + m]] = max(longer[p[i : i + m]], v)
        best = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in longer or 100 * longer[p] < covered * a:
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_equal_plain_counting(spark, monkeypatch, longest):
    # Small limits, so that a few texts already make several automata and ranges.
    monkeypatch.setattr(module, "RANGE_BYTES", 20_000)
    draw = random.Random(3)
    vocabulary = [*"abcdefghij", "Über", "über", "É", "the", "The", "x-y", " "]
    texts = [("en", "a b c. " * 3000), ("en", None), ("en", ""), (None, "one two, one two! " * 12), ("fr", " \t\n"), ("de", "?!")]
    for _ in range(600):
        words = [draw.choice(vocabulary[: draw.randint(2, len(vocabulary))]) + draw.choice(["", "", "", ".", "\n", ",", "\t"]) for _ in range(draw.randint(1, 40))]
        texts.append((draw.choice(["en", "en", "fr", None]), " ".join(words)))
    docs = spark.createDataFrame([(t, g, 1) for g, t in texts], "text string, lang string, phrase int").repartition(3)
    for top in (2000, 7):
        found = sorted(tuple(r) for r in collocations(docs, longest=longest, top=top).collect())
        assert found == _expected(texts, longest, 10, 50, top)
    assert collocations(docs.limit(0)).count() == 0


def test_counts_leave_one_range_at_a_time():
    words = [f"w{k % 97} v{k % 89} u{k % 83}" for k in range(3000)]
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": [" ".join(words), None, "one two"]})
    sent = list(module._count(3, 40)(iter([texts])))
    assert len(sent) > 30 and all(len(batch) == 1 for batch in sent)
