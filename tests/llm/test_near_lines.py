"""Near-equal lines against a brute-force edit distance on made-up lines."""

import random

import pytest
from pyspark.sql import functions as F

from parcelbook.llm.near_lines import remove_near_lines, within_edits


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, line, times):
    for _ in range(times):
        at, kind = rng.randrange(len(line) + 1), rng.randrange(3)
        line = line[:at] + ("" if kind == 0 else rng.choice("abé😀 ")) + line[at + (kind != 1):]
    return line


@pytest.mark.parametrize("edits", [1, 2])
def test_distance_matches_plain_version(spark, edits):
    rng = random.Random(edits)
    pairs = [(a, _edited(rng, a, rng.randrange(4))) for a in ("".join(rng.choices("abé😀", k=rng.randrange(12))) for _ in range(800))]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
    assert all(r.near == (_distance(r.a, r.b) <= edits) for r in got)


def _near(a, b):
    """Whether lines differ in one place, of one word or character against at most two."""
    if min(len(a), len(b)) < 20 or (a.count(" ") >= 7) != (b.count(" ") >= 7):
        return False
    a, b = sorted((x.split(" ") if x.count(" ") >= 7 else list(x) for x in (a, b)), key=len)
    more = len(b) - len(a)
    return more <= 1 and any(a[:i] == b[:i] and a[i + 1:] == b[i + 1 + more:] for i in range(len(a)))


@pytest.mark.parametrize("letters", ["abcdefghijklé", "abcdé  "])
def test_removed_lines_match_brute_force(spark, letters):
    rng = random.Random(len(letters))
    pool = ["".join(rng.choices(letters, k=rng.randrange(1, 90))) for _ in range(60)]
    pool += [_edited(rng, rng.choice(pool), rng.randrange(1, 4)).replace("\n", "") for _ in range(150)] + ["", " "]
    for line in rng.choices(pool, k=100):
        words = line.split(" ")
        words[rng.randrange(len(words))] = rng.choice(["", "other", "two words"])
        pool.append(" ".join(words))
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(0, 8)))) for i in rng.sample(range(-9, 900), 120)]
    lines = sorted((d, n, line) for d, t in rows for n, line in enumerate(t.split("\n")) if line.strip())
    first = {}
    for d, n, line in lines:
        first.setdefault(line, (d, n))
    near = {b for a in first for b in first if first[a] < first[b] and _near(a, b)}
    one_edit = {b for a in first for b in first if first[a] < first[b] and min(len(a), len(b)) >= 20
                and (a.count(" ") >= 7) == (b.count(" ") >= 7) and _distance(a, b) <= 1}
    assert one_edit <= near and len(near) > 20
    want = {d: "\n".join(x for n, x in enumerate(t.split("\n")) if not x.strip() or x not in near and first[x] == (d, n)) for d, t in rows}
    got = {r.doc_id: r.text for r in remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_lines_of_one_form_are_not_paired(spark):
    rows = [(i, f"Permit {i} was issued for works at lot {i * 7} of the block named above") for i in range(20_000)]
    rows += [(i + 20_000, f"Page {i} of the minutes of the committee on public works and roads") for i in range(20_000)]
    left = remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text <> ''").agg(F.count("*"), F.max("doc_id")).first()
    assert tuple(left) == (20_001, 20_000)  # permits differ in two places, pages in one


def test_long_lines_take_linear_time(spark):
    line = "".join(random.Random(1).choices("abcdef ", k=60_000))
    rows = [(1, line), (2, line[:30_000] + "x" + line[30_000:]), (3, line[:30_000] + "xy" + line[30_000:])]
    assert [len(r.text) for r in remove_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()] == [60_000, 0, 0]


def test_odd_tables(spark):
    line = "the same line in every document"
    rows = [(None, line, 1), (1, None, 1), (2, f"{line}\n\n{line}", 1), (2, f"{line}\n\n{line}", 1), (3, line, None), (4, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = sorted((str(r.doc_id), r.n_lines, r.n_removed, r.text) for r in remove_near_lines(docs).collect() if r.text is not None)
    assert got == [("2", 3, 1, f"{line}\n"), ("2", 3, 1, f"{line}\n"), ("3", 1, 1, ""), ("4", 1, 0, ""), ("None", 1, 0, line)]
    assert remove_near_lines(docs.limit(0)).count() == 0
