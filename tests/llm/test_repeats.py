"""Repeated phrases and byte strings against brute-force versions on small made-up collections."""

import hashlib
import random

import pytest

from parcelbook.llm import passages
from parcelbook.llm.repeated_bytes import _stands_earlier, remove_repeated_bytes
from parcelbook.llm.repeated_phrases import remove_repeated_phrases


def _made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Random words with planted copies, shared passages, repeats within a text, and odd texts."""
    rng = random.Random(seed)
    words = ["añb", "of", "the", "cd", "efg", "hi", "jklm", "n", "op", "qrs"] + [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts: list[str | None] = [None, "", " \t\n", "one", "x" * 450, "ab" * 300, "the " * 90]
    for _ in range(60):
        body = " ".join(rng.choices(words, k=rng.randrange(5, 120)))
        if rng.random() < 0.5:
            cut = rng.randrange(len(body) + 1)
            body = f"{body[:cut]} {passage[rng.randrange(60):]}\n{body[cut:]}"
        texts.append(body)
    for _ in range(15):
        copy = rng.choice(texts[7:]).split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += rng.choices(texts, k=8)
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


def _without_phrases(rows, length):
    first, split = {}, {d: (t or "").encode().split() for d, t in rows}
    for d, words in split.items():
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(d, first.get(key, d))
    out = {}
    for d, words in split.items():
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < d for j in range(i, i + length)}
        out[d] = (len(words), len(gone), hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest())
    return out


def _without_strings(rows, length):
    first = {}
    for d, t in sorted((d, (t or "").encode()) for d, t in rows):
        for i in range(len(t) - length + 1):
            first.setdefault(t[i:i + length], (d, i))
    out = {}
    for d, t in ((d, (t or "").encode()) for d, t in rows):
        gone = {j for i in range(len(t) - length + 1) if first[t[i:i + length]] < (d, i) for j in range(i, i + length)}
        runs = sum(1 for i in gone if i - 1 not in gone)
        out[d] = (len(t), len(gone), runs, hashlib.sha256(bytes(c for i, c in enumerate(t) if i not in gone)).hexdigest())
    return out


def _digests(frame, runs):
    return {r.doc_id: (r.n_symbols, r.n_removed, *([len(r.removed)] if runs else []), hashlib.sha256(r.kept).hexdigest())
            for r in frame.collect()}


@pytest.mark.parametrize("collection", [20_000, 7])
def test_phrases_match_brute_force(spark, monkeypatch, collection):
    monkeypatch.setattr(passages, "COLLECTION", collection)
    rows = _made_up_texts(collection)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _digests(remove_repeated_phrases(docs), False) == _without_phrases(rows, 13)


@pytest.mark.parametrize("collection", [20_000, 7])
def test_byte_strings_match_brute_force(spark, monkeypatch, collection):
    monkeypatch.setattr(passages, "COLLECTION", collection)
    rows = _made_up_texts(collection + 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _digests(remove_repeated_bytes(docs), True) == _without_strings(rows, 100)


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_odd_tables(spark, remove):
    text = " ".join(f"word{i}" for i in range(40))
    schema = "doc_id long, text string, spans string, anchor int, n int"
    assert remove(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, text, "a", 1, 1), (2, text, "a", 1, 1), (2, text, "a", 1, 1), (3, text, None, None, None), (4, None, None, 1, 1)]
    got = sorted((r.doc_id or 0, r.n_removed == r.n_symbols) for r in remove(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, False), (2, False), (2, False), (3, True), (4, True)]


def test_one_repetitive_text_is_compared_in_bounded_collections(spark):
    limit = 5 * passages.COLLECTION // 2

    def bounded(pieces, length, most):
        assert len(pieces.text) <= limit
        return _stands_earlier(pieces, length, most)

    docs = spark.createDataFrame([(1, "a" * 120_000)], "doc long, text string")
    spans = passages.recurring_spans(docs, 20, 8, False, bounded).first().spans
    covered = bytearray(120_000)
    for begin, end in spans:
        covered[begin:end] = b"x" * (end - begin)
    assert covered == b"\0" + b"x" * 119_999
