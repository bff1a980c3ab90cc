"""Finding documents that hold benchmark passages, reordered ones included, by greedy string tiling.

Documents and benchmark items that share enough seeds, short runs of words, are
joined. For each pair the longest common run of words is marked as a tile,
then the longest among what is left, and so on; Karp-Rabin hashes find the
runs of a given length. A document holds an item when tiles cover enough of
the item's words, in whatever order they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.llm.words import range_hashes, slices, text_bytes, word_hashes, word_spans
from parcelbook.session import stored
from parcelbook.sources.tables import read_table

SEED_WORDS = 5
LEAST_COVER = 0.6
BROADCAST_SEEDS = 1_000_000


def _seeds(widths: list[int], short: bool) -> Callable:
    """Every run of a width's words of every text; with ``short``, a text of fewer words is one seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column(1))
            begins, ends, first = word_spans(data, offsets)
            words = word_hashes(data, begins, ends, lower=True)
            everywhere = np.repeat(np.arange(part.num_rows), np.diff(first))
            for width in widths:
                size = np.minimum(np.diff(first), width)[everywhere] if short else np.full(len(words), width)
                at = np.flatnonzero(np.arange(len(words)) + size <= first[everywhere + 1])
                seeds = range_hashes(words, at, at + size[at])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(everywhere[at])), pa.array(seeds.view(np.int64)), pa.array(size[at])],
                                                 ["id", "seed", "width"])
    return run


def _hashed_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    begins, ends, _ = word_spans(data, np.array([0, len(data)]))
    return word_hashes(data, begins, ends, lower=True)


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, words), longest first, none shorter than ``least`` and none overlapping."""
    tiles: list[tuple[int, int, int]] = []
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    length = min(len(item), len(text))
    while length >= max(least, 1):
        found = _common(item, free_item, text, free_text, length)
        if not found:
            shorter, longer = max(least, 1) - 1, length  # the greatest length with a common run lies between
            while longer - shorter > 1:
                middle = (shorter + longer) // 2
                if _common(item, free_item, text, free_text, middle):
                    shorter = middle
                else:
                    longer = middle
            if shorter < max(least, 1):
                break
            length = shorter
            continue
        for i, j in found:
            if free_item[i:i + length].all() and free_text[j:j + length].all():
                free_item[i:i + length] = free_text[j:j + length] = False
                tiles.append((i, j, length))
    return tiles


def _common(item: np.ndarray, free_item: np.ndarray, text: np.ndarray, free_text: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Where unmarked runs of ``length`` words of the item stand unmarked in the text: for each run the first place."""
    starts, hashes = [], []
    for words, free in ((item, free_item), (text, free_text)):
        marked = np.cumsum(np.append(0, ~free))
        start = np.flatnonzero(marked[length:] == marked[:len(words) - length + 1])
        starts.append(start)
        hashes.append(range_hashes(words, start, start + length))
    known, at = np.unique(hashes[1], return_index=True)
    if not len(known):
        return []
    place = np.minimum(np.searchsorted(known, hashes[0]), len(known) - 1)
    return [(i, j) for i, j in zip(starts[0].tolist(), starts[1][at[place]].tolist()) if np.array_equal(item[i:i + length], text[j:j + length])]


def _cover(width: int, least_cover: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out: list[tuple] = []
            for doc, text, items in zip(*(c.to_pylist() for c in part.columns)):
                words = _hashed_words(text)
                for item in items:
                    wanted = _hashed_words(item["item_text"])
                    near = np.isin(words, wanted)  # only runs of the item's own words can be tiles
                    held = np.flatnonzero(near)
                    gaps = np.diff(held, prepend=-2) > 1
                    squeezed = np.insert(words[held], np.flatnonzero(gaps), 0)
                    tiles = tile(wanted, squeezed, min(width, len(wanted)))
                    cover = sum(n for _, _, n in tiles) / len(wanted)
                    if cover >= least_cover:
                        out.append((doc, item["item_id"], cover, len(tiles)))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                             ["doc_id", "item_id", "cover", "n_tiles"])
    return run


def _telling_seeds(items: DataFrame, width: int, least_cover: float) -> DataFrame:
    """The seeds by which to look for each item: ``item``, ``seed``, ``times``, ``width`` and how many must be ``needed``.

    Tiles that cover enough of an item hold at least one of its seeds for every
    ``width`` words covered. All but one of these may be seeds that most other
    items have too, so the commonest are left out, and the rest must still meet.
    """
    seeds = (items.select("item", F.col("item_text").alias("text")).mapInArrow(_seeds([width], True), "id long, seed long, width long")
             .groupBy(F.col("id").alias("item"), "seed", "width").agg(F.count(F.lit(1)).alias("times")))
    common = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    of_item = Window.partitionBy("item")
    words = F.sum("times").over(of_item) + F.col("width") - 1
    return (seeds.join(common, "seed").withColumn("needed", F.greatest(F.lit(1), F.ceil(words * least_cover / F.col("width") - 1e-9)))
            .withColumn("so_far", F.sum("times").over(of_item.orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("left_out", F.coalesce(F.max(F.when(F.col("so_far") < F.col("needed"), F.col("so_far"))).over(of_item), F.lit(0)))
            .where("so_far >= needed").select("item", "seed", "times", "width", (F.col("needed") - F.col("left_out")).alias("needed")))


def _candidates(docs: DataFrame, items: DataFrame, width: int, least_cover: float) -> DataFrame:
    """Pairs (doc_id, item) that share enough seeds for tiles to cover the item."""
    wanted = _telling_seeds(items, width, least_cover).transform(stored)
    widths = [r.width for r in wanted.select("width").distinct().collect()]
    if wanted.count() <= BROADCAST_SEEDS:  # else Spark shuffles the documents' seeds to them
        wanted = F.broadcast(wanted)
    return (docs.mapInArrow(_seeds(widths, False), "id long, seed long, width long").select(F.col("id").alias("doc_id"), "seed")
            .join(wanted.drop("width"), "seed").distinct()
            .groupBy("doc_id", "item").agg(F.sum("times").alias("times"), F.first("needed").alias("needed"))
            .where("times >= needed").select("doc_id", "item"))


def find_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, width: int = SEED_WORDS, least_cover: float = LEAST_COVER) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id``, ``cover``, ``n_tiles``.

    Words are lower-cased (A-Z). Tiles have at least ``width`` words, or all
    words of a shorter item, and must cover at least ``least_cover`` of the
    item. Reads ``doc_id`` and ``text``, ``item_id`` and ``text``. Rows without
    id or words take no part; rows that repeat an id return once per item.
    Very long texts are searched whole.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("item_text")).dropna().distinct()
             .withColumn("item", F.xxhash64("item_id", "item_text")))
    asked = (_candidates(docs, items, width, least_cover).join(items, "item").groupBy("doc_id")
             .agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")).transform(stored))
    return (docs.join(asked, "doc_id").select("doc_id", "text", "items")
            .mapInArrow(_cover(width, least_cover), "doc_id long, item_id long, cover double, n_tiles long").distinct())


def without_benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    held = find_benchmark_overlap(documents, benchmark).select(F.col("doc_id").alias("__held")).distinct()
    return documents.join(held, documents["doc_id"] == held["__held"], "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    return find_benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
