"""Tiling against a plain greedy version, and made-up documents with planted benchmark passages."""

import random

import numpy as np

from parcelbook.llm.benchmark_overlap import _candidates, find_benchmark_overlap, tile, without_benchmark_overlap


def _plain_sizes(item, text, least):
    item, text, sizes = [(x,) for x in item], [(x,) for x in text], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] is not None and item[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return sizes
        item[i:i + n] = [None] * n
        text[j:j + n] = [None] * n
        sizes.append(n)


def test_tiles_match_plain_version():
    rng = random.Random(2)
    for _ in range(60):
        item, text = rng.choices(range(1, 5), k=rng.randrange(1, 25)), rng.choices(range(1, 5), k=rng.randrange(1, 40))
        tiles = tile(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert all(item[i:i + n] == text[j:j + n] for i, j, n in tiles)
        assert len({x for i, _, n in tiles for x in range(i, i + n)}) == sum(n for *_, n in tiles)
        assert [n for *_, n in tiles][:1] == _plain_sizes(item, text, 3)[:1]


def test_planted_passages_are_found(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(2000)]
    items = [" ".join(rng.choices(words, k=k)) for k in (30, 60, 3)]
    body = lambda: " ".join(rng.choices(words, k=200))
    parts = items[1].split()
    rows = [(1, body()), (2, f"{body()} {items[0].upper()} {body()}"), (3, f"{' '.join(parts[30:])} {body()} {' '.join(parts[:30])}"),
            (4, " ".join(parts[:20])), (5, items[2]), (6, None), (7, ""), (None, items[0]), (8, items[0]), (8, items[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, seed string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_overlap(docs, benchmark).collect()}
    assert got == {(2, 0), (3, 1), (5, 2), (8, 0)}
    assert sorted(str(r.doc_id) for r in without_benchmark_overlap(docs, benchmark).collect()) == ["1", "4", "6", "7", "None"]
    assert find_benchmark_overlap(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_overlap(docs, benchmark.limit(0)).count() == 0


def test_matches_tiling_of_all_pairs(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(words, k=rng.randrange(1, 25))) for _ in range(40)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(items).split() for _ in range(2)] + [rng.choices(words, k=rng.randrange(12))]
        texts.append(" ".join(w for p in rng.sample(parts, 3) for w in p[rng.randrange(3):]))
    number = {w: i + 1 for i, w in enumerate(words)}
    coded = lambda text: np.array([number[w] for w in text.split()], np.uint64)
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            if sum(n for *_, n in tile(coded(item), coded(text), min(5, len(item.split())))) >= 0.6 * len(item.split())}
    docs, benchmark = (spark.createDataFrame([*enumerate(x)], f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id) for r in find_benchmark_overlap(docs, benchmark).collect()}
    assert got == want and len(want) > 200


def test_common_phrase_makes_no_pairs(spark):
    """Made-up texts that all share one phrase, and a short item inside a longer text."""
    rng = random.Random(7)
    text = lambda k: " ".join(f"w{rng.randrange(100_000)}" for _ in range(k))
    phrase = "which of the following is true"
    items = spark.createDataFrame([(i, f"{text(15)} {phrase} {text(15)}", i) for i in range(500)] + [(500, "paris france capital", 500)],
                                  "item_id long, item_text string, item long")
    docs = spark.createDataFrame([(i, f"{text(60)} {phrase} {text(60)}") for i in range(1000)] + [(1000, f"{text(9)} Paris France capital {text(9)}")],
                                 "doc_id long, text string")
    pairs = {(r.doc_id, r.item) for r in _candidates(docs, items, 5, 0.6).collect()}
    assert (1000, 500) in pairs and len(pairs) < 50  # a few texts also share the word beside the phrase; 500,000 pairs share the phrase
