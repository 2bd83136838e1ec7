"""Vector, address and transcript operators, against brute force, with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from eraweave.llm import hosts, small_world, transcripts, vector_forest

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, drifting near copies, equal vectors, and vectors without a direction."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(600, 16))
    for k in range(100, 160):
        x[k] = x[k - 1] + 0.35 * draw.normal(size=16)
    x[200:220] = x[200]
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] + [1.0] * 15)]
    return spark.createDataFrame([(*r, 0, "clash") for r in rows], SCHEMA)


def cosines(vectors) -> np.ndarray:
    x = np.array([r.embedding for r in vectors.where("vec_id < 900").orderBy("vec_id").collect()], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_near_duplicate_vectors_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 100)
    monkeypatch.setattr(vector_forest, "BLOCK", 64)
    linked = cosines(vectors) >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(600)
    for _ in range(600):
        least = np.minimum(component, np.where(linked, component, 600).min(1))
        if (least == component).all():
            break
        component = least
    got = {r.vec_id: r for r in vector_forest.near_duplicate_vectors(vectors).collect()}
    assert [got[k].n_links for k in range(600)] == linked.sum(1).tolist()
    assert [got[k].component_id for k in range(600)] == component.tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(900, 905))
    assert vector_forest.near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_nearest_neighbours_reach_their_recall(vectors, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD", 250)
    index = small_world.build_index(vectors, "vec_id", "embedding", 5)
    got = small_world.search_index(index, vectors, "vec_id", "embedding", 5).toPandas()
    near = cosines(vectors)
    np.fill_diagonal(near, -2)
    best = -np.sort(-near, axis=1)[:, :5]
    assert got.groupby("query_id")["rank"].apply(sorted).map(lambda r: r == [1, 2, 3, 4, 5]).all()
    assert len(got) == 3000 and (got.query_id != got.id).all()
    found = got.sort_values(["query_id", "rank"]).score.to_numpy().reshape(-1, 5)
    assert np.isclose(found, best, atol=1e-9).mean() >= 0.95


def test_addresses_follow_the_longest_rule_then_their_hosts_reputation(spark):
    urls = {
        "http://A.example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/?a://b": ("x.net", "/es/", "net/es/", "block"),
        "http://bad.org/1": ("bad.org", "/1", None, "block"),
        "http://good.org/1": ("good.org", "/1", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("bad.org", 1)] * 60 + [("good.org", 0)] * 200 + [("new.org", 1), (None, 1), ("good.org", None)]
    got = hosts.judge_pages(pages, spark.createDataFrame(seen, "host string, bad int")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())
    nothing = spark.createDataFrame([], "host string, bad int")
    assert {r.verdict for r in hosts.judge_pages(pages.where("url like '%.org%'"), nothing).collect()} == {"allow"}


def test_transcripts_get_their_roles_and_turns(spark):
    # Made-up chats; every other one writes its markers in another way.
    rows = []
    for chat in range(40):
        user, bot = (("User: ", "Assistant: "), ("[customer] ", "[agent] "))[chat % 2]
        for n, (role, line, opens) in enumerate(
            [("user", user + "How does it work?", True), ("assistant", bot + "Like this.", True), ("assistant", "", False), ("assistant", "Note: it takes time.", False)]
        ):
            rows.append((chat, n, line, role, opens))
    lines = spark.createDataFrame(rows, "transcript long, line_no long, line string, role string, opens boolean")
    got = transcripts.recover_turns(lines.where("transcript < 4"), lines.where("transcript >= 4")).orderBy("transcript", "turn").collect()
    assert [(r.turn, r.role, r.text) for r in got] == 4 * [(0, "user", "How does it work?"), (1, "assistant", "Like this.\n\nNote: it takes time.")]
    assert got[0].rendered == "<|user|>\nHow does it work?\n<|end|>"
    odd = spark.createDataFrame([(None, None, None), (1, 0, None), (1, 0, None)], "transcript long, line_no long, line string")
    assert transcripts.recover_turns(odd, lines).count() >= 2


def test_a_turn_loses_only_the_marker_of_its_own_role(spark):
    # Made-up chats whose messages begin with words that also serve as markers.
    schema = "transcript long, line_no long, line string, role string, opens boolean"
    said = [("User: Is it so?", "user", True), ("### AI", "assistant", True), ("Answer: yes", "assistant", False)]
    known = [(chat, n, *line) for chat in range(40) for n, line in enumerate(said)]
    chats = [(90, 0, "User: Answer: yes or no?"), (90, 1, "### AI"), (90, 2, "Answer: 42")]
    lines = spark.createDataFrame(chats, "transcript long, line_no long, line string")
    got = transcripts.recover_turns(lines, spark.createDataFrame(known, schema)).orderBy("transcript", "turn").collect()
    assert [(r.role, r.text) for r in got] == [("user", "Answer: yes or no?"), ("assistant", "Answer: 42")]


def test_near_copies_are_found_among_vectors_of_each_length(spark):
    draw = np.random.default_rng(5)
    rows = []
    for width in (8, 8, 16, 3):
        x = draw.normal(size=width)
        rows += [(len(rows) + k, (x + 0.01 * k).tolist()) for k in range(2)]
    got = vector_forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(k, 1, k - k % 2) for k in range(8)]


def test_sites_below_a_suffix_of_two_labels_are_judged_apart(spark):
    pages = [("www.bad", 90, 1), ("shop.bad", 40, 1), ("www.good", 60, 0), ("new.good", 1, 0), ("small", 2, 1)]
    shares = []
    for suffix in ("co.uk", "org"):
        seen = [(f"{name}.{suffix}", bad) for name, count, bad in pages for _ in range(count)] + [("other.net", 0)] * 20
        found = hosts.host_reputation(spark.createDataFrame(seen, "host string, bad int")).collect()
        shares.append({r.host.removesuffix(f".{suffix}"): r.share for r in found})
    assert shares[0] == pytest.approx(shares[1])


def test_queries_are_compared_with_vectors_of_their_length_alone(spark):
    # Made-up vectors of two lengths, with ties and unusable rows.
    draw = np.random.default_rng(9)
    rows = [(k, draw.integers(-3, 4, 3 + k % 2).astype(float).tolist()) for k in range(60)]
    rows += [(60, None), (61, [0.0] * 3), (62, [1.0, float("nan"), 1.0]), (63, [5.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    usable = {k: np.array(v) for k, v in rows if v and np.isfinite(v).all() and np.any(v)}
    expected = []
    for q, x in usable.items():
        near = [(-round(float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)), 9), k) for k, y in usable.items() if k != q and len(y) == len(x)]
        expected += [(q, rank, -score) for rank, (score, _) in enumerate(sorted(near)[:4], 1)]
    found = small_world.search_index(small_world.build_index(table, "id", "v", 4), table, "id", "v", 4).collect()
    assert len(found) == len(expected)
    assert np.allclose(sorted((r.query_id, r["rank"], r.score) for r in found), sorted(expected))
    assert small_world.search_index(small_world.build_index(table.limit(0), "id", "v", 4), table, "id", "v", 4).count() == 0
