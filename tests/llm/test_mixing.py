"""The Pfair schedule's bound, and a made-up collection mixed to given weights."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelbook.llm.mixing import block_slots, longest_window, mix_sources, pfair_slots, whole_parts


def test_stretches_join_within_one_block_of_every_share():
    rng = random.Random(3)
    for n in (1, 2, 3, 5, 20, 21) * 5:
        weights = {f"s{i}": round(rng.random() ** 3 + 1e-2, 3) for i in range(n)}
        parts, total = whole_parts(weights), sum(weights.values())
        given, done, length = defaultdict(int), 0, longest_window(parts) + rng.randrange(5)
        last = 3000 + rng.randrange(length)
        for begin in range(0, last, length):
            for source, block, slot in pfair_slots(parts, begin, min(begin + length, last), length):
                assert (block, slot) == (given[source], done)
                given[source] += 1
                done += 1
                assert all(abs(given[s] - done * w / total) < 1 for s, w in weights.items())
        assert done == last


def test_every_block_has_its_own_slot_in_a_long_stream(spark):
    parts = whole_parts({"a": 0.5384615384615384, "b": 0.3076923076923077, "c": 0.15384615384615385})
    blocks = {"a": 60_000, "b": 50_000, "c": 16_000}
    slots, full = block_slots(spark, parts, blocks)
    got = sorted((r.slot, r.of, r.block) for r in slots.collect())
    assert [slot for slot, _, _ in got] == list(range(sum(blocks.values()))) and full > 100_000
    given, total = dict.fromkeys(parts, 0), sum(parts.values())
    for slot, source, block in got:
        assert block == given[source]
        given[source] += 1
        assert slot >= full or all(abs(given[s] * total - (slot + 1) * n) < total for s, n in parts.items())
    assert given == blocks


@pytest.mark.parametrize("weights", [
    {"a": 0.7, "b": 0.2, "c": 0.1}, dict.fromkeys(map(str, range(21)), 1.0), {"a": 0.7000001, "b": 0.2, "c": 0.0999999}])
def test_deviation_does_not_grow_with_the_stream(spark, weights):
    total = sum(weights.values())
    rows = [(i, "x", s) for s, w in weights.items() for i in range(round(12_000 * w / total))]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=1).collect()
    full = sorted((r.mix_slot, r.source) for r in got if r.mix_full)
    assert [slot for slot, _ in full] == list(range(len(full))) and len(full) > 11_900
    given = defaultdict(int)
    for done, (_, source) in enumerate(full, 1):
        given[source] += 1
        assert all(abs(given[s] - done * w / total) < 1 for s, w in weights.items())


def test_stream_follows_weights(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randrange(1, 50), rng.choice("aaabc"), "kept") for i in range(3000)]
    rows += [(-1, None, None, "kept"), (-2, "text", None, None), (-3, "", "a", ""), (-3, "", "a", ""), (None, "t", "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_full string").withColumn("bucket", F.lit("own"))
    got = mix_sources(docs, {"a": 2, "b": 1, "c": 1}, block_chars=500).collect()
    assert sorted(str((r.doc_id, r.text, r.source)) for r in got) == sorted(str(r[:3]) for r in rows)
    assert {r.bucket for r in got} == {"own"}
    volume, total = defaultdict(int), 0
    for r in sorted((r for r in got if r.mix_full), key=lambda r: (r.mix_slot, r.mix_position)):
        volume[r.source] += len(r.text)
        total += len(r.text)
        if total % 7 == 0:
            assert all(abs(volume[s] - total * w) <= 2 * 500 + 100 for s, w in (("a", 0.5), ("b", 0.25), ("c", 0.25)))
    assert total > 30_000
    assert max(r.mix_slot for r in got if r.source in ("a", "b", "c")) < min(r.mix_slot for r in got if r.source in (None, "d"))
    assert mix_sources(docs.limit(0)).count() == 0
