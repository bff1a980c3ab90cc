"""Groups of similar documents against a brute-force comparison of all made-up pairs."""

import random

import pytest
from pyspark.sql import functions as F

from parcelbook.llm import jaccard_join
from parcelbook.llm.jaccard_join import _undecided, join_similar_documents
from parcelbook.operators import joins


def _shingles(text, width=5):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def _groups(rows):
    sets = {d: _shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a_, b_ = sorted((root(a), root(b)))
                group[b_] = a_
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"Wö{i}" for i in range(400)]
    line = " ".join(rng.choices(words, k=12))
    texts = [None, "", " \n", "one", "ONE", "one two three four", "One two three  four", "one two three four five"]
    for copies in [1] * 40 + [2, 3, 5, 9, 40]:
        body = rng.choices(words, k=rng.randrange(6, 150))
        for _ in range(copies):
            copy = list(body)
            for _ in range(rng.randrange(0, 1 + max(1, len(copy) // 40)) if copies > 1 else 0):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (f"\n{line}" if rng.random() < 0.5 else ""))
    texts += rng.choices(texts, k=10)
    rows = list(zip(rng.sample(range(-20, 5000), len(texts)), texts))
    got = join_similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, signature string, node int, token array<int>"
    assert join_similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b", "x", 1, None), (3, "a b", None, 1, None), (3, "a b", "x", 1, None), (5, "A  b", None, None, None), (7, None, None, None, None)]
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in join_similar_documents(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(0, 1, None), (3, 1, 3), (3, 1, 3), (5, 1, 3), (7, 0, 7)]


def test_tokens_of_one_passage_are_compared_once(spark):
    passage = [(token, node, node) for token in range(50) for node in range(20)]
    others = [(50, node, node) for node in range(19)] + [(51, 30, 30), (51, 31, 30), (51, 32, 32), (52, 30, 30), (52, 31, 30)]
    left = _undecided(spark.createDataFrame(passage + others, "token long, node long, component long")).collect()
    assert sorted((r.token, r.node) for r in left) == [(0, n) for n in range(20)] + [(50, n) for n in range(19)] + [(51, n) for n in (30, 31, 32)]


def test_long_lists_of_ids_do_not_pass_through_the_driver(spark, monkeypatch):
    texts = [(i, f"{'one two three four five six seven eight nine ten ' * 3} w{i // 2} x y z") for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = sorted(map(tuple, join_similar_documents(docs).collect()))
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    assert sorted(map(tuple, join_similar_documents(docs).collect())) == want
    kept = docs.join(joins.listed_ids(spark.range(5)), docs["doc_id"] == F.col("id"), "left_anti")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString() and kept.count() == 7


def _edited(rng, body, changes, name):
    """``body`` with some words replaced by new ones, every other time by none."""
    at = set(rng.sample(range(len(body)), changes))
    return [f"{name}x{i}" if i in at else word for i, word in enumerate(body) if i not in at or rng.random() < 0.5]


def test_versions_of_one_text_match_brute_force(spark):
    rng = random.Random(3)
    body = [f"w{i}" for i in range(160)]
    texts = [body] + [_edited(rng, body, rng.randrange(1, 9), f"a{i}") for i in range(40)]
    for version in range(4):
        other = _edited(rng, body, 6, f"v{version}")
        texts += [other] + [_edited(rng, other, rng.randrange(1, 6), f"v{version}c{i}") for i in range(12)]
    texts += [body[:end] for end in range(60, 160, 7)]
    rows = list(zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)))
    got = join_similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows)


def test_loose_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    rows = [(64, " ".join(f"w{i}" for i in range(150)))]
    for copy in range(64):
        words = rows[0][1].split()
        for part in range(6):
            both = min(copy, copy ^ 1 << part)  # Every change is shared with one other copy.
            words[25 * part + 5 + both % 15] = f"c{part}x{both}"
        rows.append((copy, " ".join(words)))
    compared = []
    similar_pairs = jaccard_join._similar_pairs
    monkeypatch.setattr(jaccard_join, "_similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or similar_pairs(pairs, *rest))
    got = join_similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(rows)
    assert sum(compared) < 10 * len(rows)
