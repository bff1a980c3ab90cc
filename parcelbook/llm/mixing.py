"""Interleaving sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks of equal volume. With weight w,
block k of a source is released at slot ``floor(k / w)`` and due by slot
``ceil((k + 1) / w)``. Filling every slot with the released block due first
keeps each source within one block of its share at any time.

Spark schedules stretches of the stream independently. How many blocks each
source has had where a stretch begins follows from the slots of one longest
window before it: every block that could be early or late there was released
within them. A stretch then takes the blocks between its two ends, earliest
deadline first. Weights are exact fractions, so nothing drifts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import batched
from math import gcd, lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.session import checkpoint_root
from parcelbook.sources.tables import read_table

STRETCH = 10_000
BLOCK_CHARS = 50_000
BUCKET_ROWS = 10_000
BROADCAST_BLOCKS = 100_000


def whole_parts(weights: dict[str, float]) -> dict[str, int]:
    """The smallest whole numbers in exactly the proportions of the weights as written in decimals, without those that aren't positive."""
    exact = {s: Fraction(str(w)) for s, w in weights.items() if w > 0}
    scale = lcm(*[w.denominator for w in exact.values()])
    parts = {s: int(w * scale) for s, w in exact.items()}
    shared = gcd(*parts.values())
    return {s: n // shared for s, n in parts.items()}


def _due(block: int, part: int, period: int) -> int:
    return -(-(block + 1) * period // part)


def _earliest_deadline_first(parts: dict[str, int], given: dict[str, int], begin: int, end: int,
                             until: dict[str, int] | None = None) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) from ``begin`` to ``end``, after ``given`` blocks of each source; those before ``until`` are due by the end."""
    period = sum(parts.values())
    waiting, released = [(given[s] * period // parts[s], s, given[s]) for s in parts if until is None or given[s] < until[s]], []
    heapify(waiting)
    for slot in range(begin, end):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heappop(waiting)
            due = _due(block, parts[source], period)
            heappush(released, (due if until is None else min(due, end), source, block))
        _, source, block = heappop(released)
        yield source, block, slot
        if until is None or block + 1 < until[source]:
            heappush(waiting, ((block + 1) * period // parts[source], source, block + 1))


def longest_window(parts: dict[str, int]) -> int:
    """Slots from the release of a block to its deadline, at most."""
    return -(-sum(parts.values()) // min(parts.values())) + 1


def _after(parts: dict[str, int], given: dict[str, int], begin: int, end: int) -> dict[str, int]:
    """``given`` at ``begin``, carried on to ``end``."""
    return given | {source: block + 1 for source, block, _ in _earliest_deadline_first(parts, given, begin, end)}


def blocks_given(parts: dict[str, int], slot: int, stretch: int) -> dict[str, int]:
    """How many blocks of each source stand before ``slot`` in a stream cut into stretches no shorter than the longest window."""
    if slot % stretch:
        begin = slot - slot % stretch
        return _after(parts, blocks_given(parts, begin, stretch), begin, slot)
    period, begin = sum(parts.values()), max(0, slot - longest_window(parts))
    given = {s: begin * n // period for s, n in parts.items()}
    begun = sorted((_due(given[s], n, period), s) for s, n in parts.items() if begin * n % period)
    early = [s for _, s in begun[:begin - sum(given.values())]]
    return _after(parts, {s: n + (s in early) for s, n in given.items()}, begin, slot)


def pfair_slots(parts: dict[str, int], begin: int, end: int, stretch: int) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) of the stretch at ``begin``, or of its part before ``end``."""
    return _earliest_deadline_first(parts, blocks_given(parts, begin, stretch), begin, end, blocks_given(parts, end, stretch))


def _blocks_due_before(parts: dict[str, int], given: dict[str, int], blocks: dict[str, int], source: str, block: int) -> int:
    """How many blocks that are left over are due before this one; at equal times sources go by name."""
    before = 0
    for other, part in parts.items():
        whole, rest = divmod((block + 1) * part, parts[source])
        due = whole if rest or other < source else whole - 1
        before += min(max(due - given[other], 0), blocks[other] - given[other])
    return before


def _schedule(parts: dict[str, int], blocks: dict[str, int], full: int, given: dict[str, int], stretch: int) -> Callable:
    def slots(source: str | None, begin: int) -> Iterator[tuple[str, int, int]]:
        if source is None:
            yield from pfair_slots(parts, begin, min(begin + stretch, full), stretch)
        else:
            for block in range(begin, min(begin + stretch, blocks[source])):
                yield source, block, full + _blocks_due_before(parts, given, blocks, source, block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, begin in zip(batch["source"], batch["begin"]):
                for rows in batched(slots(source, int(begin)), STRETCH):
                    yield pd.DataFrame(rows, columns=["of", "block", "slot"])
    return run


def block_slots(spark: SparkSession, parts: dict[str, int], blocks: dict[str, int]) -> tuple[DataFrame, int]:
    """The slot of every block (``of, block, slot``), and the slot up to which no source has run out.

    Each block has a slot of its own and none stays empty. From that slot on
    the blocks left over follow in the order in which they were due.
    """
    period = sum(parts.values())
    full = min(blocks[s] * period // n for s, n in parts.items())
    stretch = max(STRETCH, longest_window(parts))
    given = blocks_given(parts, full, stretch)
    work = [(None, 0, full), *[(s, given[s], blocks[s]) for s in parts]]
    tasks = sum(-(-(end - begin) // stretch) for _, begin, end in work)
    begins = (spark.createDataFrame([w for w in work if w[1] < w[2]], "source string, begin long, end long")
              .select("source", F.explode(F.sequence("begin", F.col("end") - 1, F.lit(stretch))).alias("begin"))
              .repartition(max(1, min(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))))))
    return begins.mapInPandas(_schedule(parts, blocks, full, given, stretch), "of string, block long, slot long"), full


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document with its place in a stream that mixes sources to their weights.

    Reads ``doc_id``, ``text`` and ``source``; all columns are kept, and
    ``mix_slot``, ``mix_block``, ``mix_position`` (characters of the source before it) and
    ``mix_full`` are added, in place of columns of these names. Sort by
    ``mix_slot, mix_position`` to read the stream. ``weights`` gives each source's
    share of the characters, equal shares by default; a source left out or
    without positive weight comes after all others, as do documents without
    source. No document is dropped or repeated, and a text longer than a block
    stays whole in the block in which it begins. ``mix_full`` is true until a
    source runs out; what the others have left then follows in the order in
    which it was due. The order within a source is by a hash of the id.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    added = ["mix_slot", "mix_block", "mix_position", "mix_full"]
    rows = documents.select(
        F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("doc_id", "text").alias("hash"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals = {r["source"]: r["size"] for r in sizes if r["source"] is not None}
    parts = whole_parts(weights if weights is not None else dict.fromkeys(totals, 1.0))
    blocks = {s: max(1, -(-totals[s] // block_chars)) if s in totals else 0 for s in parts}
    buckets = max(1, sum(r["n"] for r in sizes) // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("b"), before.alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("before") + F.col("within")
    inner = F.when(F.col("size") > 0, position).otherwise(F.greatest(position - 1, F.lit(0)))  # an empty text ends a block, it begins none
    placed = (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(F.broadcast(sums) if buckets * max(1, len(totals)) < BROADCAST_BLOCKS else sums,
                    F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("b")))
              .select("row", "source", position.alias("mix_position"), F.floor(inner / block_chars).alias("mix_block")))
    last = sum(blocks.values())
    if last:
        slots, full = block_slots(spark, parts, blocks)
        slots = F.broadcast(slots) if last <= BROADCAST_BLOCKS else slots.hint("merge")
        placed = placed.join(slots, (F.col("source") == F.col("of")) & (F.col("mix_block") == F.col("block")), "left")
    else:
        placed, full = placed.withColumn("slot", F.lit(None).cast("long")), 0
    return (placed.withColumn("mix_slot", F.coalesce("slot", F.lit(last) + F.col("mix_block")))
            .withColumn("mix_full", F.coalesce(F.col("slot") < full, F.lit(False)))
            .select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in added], *added))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a stream with equal shares of all sources."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_slot", "mix_block", "mix_position", "mix_full")
