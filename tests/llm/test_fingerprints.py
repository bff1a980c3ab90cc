"""Document sketches against exact shingle sets of made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from parcelbook.llm.fingerprints import (compare_edited_documents, containment, distinct_shingles, merge_sketches, resemblance,
                                         sketch_documents)


def _shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _likeness(a, b):
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def _texts():
    rng = random.Random(5)
    return [" ".join(rng.choices(["Élan", "river", "Stone", "of", "the", "x"], k=n)) for n in rng.choices([0, 1, 3, 5, 20, 40, 60], k=80)]


def test_edited_documents(spark):
    texts = [None, "", " \t", "one two", "one two", *_texts()]
    ids = random.Random(1).sample(range(-50, 10**6), len(texts))
    ids[7] = 2**62
    got = {r.doc_id: r for r in compare_edited_documents(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    held = sorted(zip(ids, [t or "" for t in texts]), reverse=True)
    assert len(got) == len(held)
    for (one, text), (_, following) in zip(held, held[1:] + held[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[one]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - _likeness(text, edited)) < 1e-9
        assert abs(row.near_next - _likeness(text, following)) < 1e-9
        assert (row.fingerprint == row.edited_fingerprint) == (_shingles(text) == _shingles(edited))


def test_estimates_of_long_texts(spark):
    rng = random.Random(2)
    words = [str(rng.random()) for _ in range(30_000)]
    rows = [(1, " ".join(words[:20_000])), (2, " ".join(words[10_000:])), (3, " ".join(words[:5_000]))]
    sketches = sketch_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=1024)
    pairs = sketches.alias("a").crossJoin(sketches.alias("b"))
    a, b = F.col("a.sketch"), F.col("b.sketch")
    got = {(r[0], r[1]): r[2:] for r in pairs.select("a.doc_id", "b.doc_id", resemblance(a, b, 1024), containment(a, b, 1024),
                                                     distinct_shingles(a, 1024)).collect()}
    assert abs(got[1, 2][0] - 1 / 3) < 0.06 and abs(got[1, 2][1] - 1 / 2) < 0.1 and got[3, 1][1] > 0.85 and got[1, 1][:2] == (1, 1)
    assert abs(got[1, 1][2] - 20_000) < 2_500


def test_merged_parts_equal_the_whole(spark):
    texts = [t for t in _texts() if len(t.split()) >= 5]
    parts = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, half int")
    merged = merge_sketches(sketch_documents(parts, size=16).join(parts.select("doc_id", "half"), "doc_id"), "half", size=16)
    for row in merged.collect():
        whole = set().union(*[_shingles(t) for i, t in enumerate(texts) if i % 2 == row.half])
        each = sketch_documents(spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(whole)], "doc_id long, text string"))
        assert row.sketch == sorted(h for r in each.collect() for h in r.sketch)[:16]


def test_odd_tables(spark):
    schema = "doc_id long, text string, range string, borrowed int, sketch int"
    assert compare_edited_documents(spark.createDataFrame([], schema)).count() == 0
    one = compare_edited_documents(spark.createDataFrame([(1, "a b", None, None, None)], schema)).collect()
    assert [(r.n_chars, r.near_next) for r in one] == [(3, 1.0)]
    rows = [(None, "a", "", 1, 1), (None, None, "", 1, 1), (3, "b", "", 1, 1), (3, "b", "", 1, 1)]
    assert compare_edited_documents(spark.createDataFrame(rows, schema)).count() == 4
