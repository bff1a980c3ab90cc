"""Collocations against counting every phrase in Python, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelbook.llm.collocations import find_collocations


def _plain(rows, support, longest, top):
    """Every phrase counted, scored and ranked one by one."""
    out = []
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        f, n = Counter(), 0
        for _, text in [r for r in rows if ("und" if r[0] is None else r[0]) == lang]:
            for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
        held = {p for p in f if len(p) > 1 and f[p] >= support}
        absorbed = {p[i:j] for p in held for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p in held - absorbed:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(8)
    words = [*"abcdefghijklmnopq", "Ünder", "　", "X", "x-1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["New York City Hall", "in spite of", "Ünder \t the", "a a a a a"]
    rows = []
    for _ in range(1500):
        text = "".join(rng.choice([*rng.choices(words, weights, k=6), rng.choice(fixed)]) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\x0b", "!"])
                       for _ in range(rng.choice([0, 3, 40])))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    return rows + [("en", None), ("fr", "too few words"), ("", ""), *rows[:40]]


@pytest.mark.parametrize("shards", [2, 60])  # with 60, each is mined at a support of one
def test_equals_counting_every_phrase(spark, shards):
    rows = _rows()
    table = spark.createDataFrame(rows, "lang string, text string").repartition(shards)
    want = _plain(rows, 12, 4, 50)
    assert len(want) > 100
    assert sorted(map(tuple, find_collocations(table, support=12, top=50).collect())) == want


def test_odd_tables(spark):
    schema = "lang string, text string, phrase int, words string, n int"
    assert find_collocations(spark.createDataFrame([], schema)).count() == 0
    long_text = " ".join(["red fox"] * 200_000)
    got = find_collocations(spark.createDataFrame([(None, long_text, 1, "a", None), (None, None, None, None, None)], schema)).collect()
    assert sorted((r.lang, r.phrase, r.a) for r in got) == sorted(_expected(long_text))


def _expected(text):
    return [(lang, phrase, a) for lang, _, phrase, a, *_ in _plain([(None, text)], 30, 4, 2000)]


def test_texts_dealt_out_anew_are_still_named(spark):
    rows = _rows()[:300]
    anywhere = F.pandas_udf(lambda texts: pd.Series(np.random.default_rng().random(len(texts))), "double").asNondeterministic()
    moving = spark.createDataFrame(rows, "lang string, text string").repartition(7, anywhere("text"))  # dealt differently by every job
    assert sorted(map(tuple, find_collocations(moving, support=9).collect())) == _plain(rows, 9, 4, 2000)
