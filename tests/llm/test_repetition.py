"""Exact copies and periodic runs against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import duckdb

from eraweave.llm.exact_copies import EXACT_DOCUMENT_COPIES_SQL, exact_document_copies, mark_copies
from eraweave.llm.periodic import collapse_runs, run_report


def test_exact_copies_equal_grouping_by_text(spark):
    # Made-up texts: a third are one text, some are empty or missing, one is long; ids are missing or repeated.
    rows = [(k, "same" if k % 3 == 0 else f"text {k % 1500}", 1) for k in range(4000)]
    rows += [(5000, "", 2), (5001, None, 3), (5002, "x " * 300_000, 4), (None, "only here", 5), (None, "text 7", 6), (5003, "Same", 7), (3999, "same", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int").repartition(5)
    groups: dict[str, list] = {}
    for ident, text, _ in rows:
        groups.setdefault(text or "", []).append(ident)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    found = mark_copies(docs)
    assert found.columns == ["doc_id", "text", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(str, map(tuple, found.drop("text").collect()))) == sorted(map(str, expected))
    assert mark_copies(docs.limit(0)).count() == 0


def test_document_copies_equal_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert sorted(map(tuple, exact_document_copies(spark, sf001).collect())) == sorted(con.sql(EXACT_DOCUMENT_COPIES_SQL).fetchall())


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch by trying all periods."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(6, 4 * period):
                part = words[at : at + length]
                if all(part[q:] != part[:-q] for q in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a A a A a A a A", "a " * 50_000]
    for _ in range(400):
        words = [draw.choice("abc") for _ in range(draw.randint(0, 60))]
        unit = [draw.choice("abcd") for _ in range(draw.randint(1, 9))]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words + unit * draw.randint(0, 7) + words[:5]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "Runs")
    found = {}
    for (ident, text), r in zip(
        enumerate(texts), sorted(collapse_runs(docs.selectExpr("Runs as k", "text", "1 as collapsed")).collect()), strict=True
    ):
        assert r.k == ident
        words = (text or "").split()
        expected = [(0, 50_000, 1)] if len(words) == 50_000 else _runs(words)
        assert [tuple(x) for x in r.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        found[ident] = (expected, r.collapsed)
    for r in run_report(docs, "Runs").collect():
        runs, collapsed = found[r["Runs"]]
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
