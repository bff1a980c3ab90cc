"""Phrases whose words stand together more often than apart, found by mining shards of the text.

A phrase that occurs ``support`` times in all texts of a language occurs, in at
least one shard, as large a share of ``support`` times as the shard has of the
text. So each shard is mined completely at its lowered support, the phrases
frequent in any shard are united, and only those are counted in all texts.

Phrases travel as 64-bit hashes. The united phrases are held as a filter of
fixed size, ``FILTER_BITS`` bits of their hashes: what it lets through by chance
is counted as exactly as the rest and falls out by its count. With more shards
than ``support`` the lowered support is one, and shards rule nothing out. So
word pairs are counted first, and long phrases only where all pairs in them are
frequent, which helps at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.llm.words import BYTE_VALUES, mix, range_hashes, slices, text_bytes, word_hashes, word_spans
from parcelbook.session import stored
from parcelbook.sources.tables import read_table

SUPPORT = 30
LONGEST = 4
TOP = 2000
SCALE = 2_000_000
ABSORBED_PERCENT = 80
SHARD_WORDS = 1 << 19
COUNTED_WORDS = 2 << 20
STRETCH = 1 << 18
FILTER_BITS = 26

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[_PIECE_END] = 0x20
_STEP = np.uint64(0xD6E8FEB86659FD93)
MayBeFrequent = Callable[[int, np.ndarray], np.ndarray]


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Plain bytes, where words begin and end, their hashes, words left in their piece, and each text's first word."""
    data, offsets = text_bytes(texts)
    plain = _PLAIN[data]
    begins, ends, first = word_spans(plain, offsets)
    piece = np.cumsum(_PIECE_END[data], dtype=np.int64)[begins]
    new = np.ones(len(begins), bool)
    new[1:] = piece[1:] != piece[:-1]
    new[first[:-1][first[:-1] < len(begins)]] = True
    ends_at = np.append(np.flatnonzero(new)[1:], len(begins))
    room = ends_at[np.cumsum(new) - 1] - np.arange(len(begins))
    return plain, begins, ends, word_hashes(plain, begins, ends), np.minimum(room, 127).astype(np.int8), first


def _stretches(size: int) -> Iterator[slice]:
    """Parts of long arrays, so that what is worked out on the way stays small."""
    return (slice(begin, begin + STRETCH) for begin in range(0, size, STRETCH))


def _phrases(words: np.ndarray, room: np.ndarray, start: np.ndarray | np.uint64, longest: int,
             may: MayBeFrequent) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length from 0, where phrases that may be frequent begin, and their hashes.

    A phrase is tried only where both phrases one word shorter in it may be
    frequent. The empty phrase stands at every word: it counts the words.
    """
    at, hashes = np.arange(len(words), dtype=np.int32), np.array(np.broadcast_to(start, len(words)))
    known = np.ones(len(words) + 1, bool)
    for size in range(longest + 1):
        if size:
            fits = np.empty(len(at), bool)
            for part in _stretches(len(at)):
                fits[part] = (room[at[part]] >= size) & (known[at[part] + 1] | (size == 1))
            at = at[fits]
            hashes = hashes[fits]
            for part in _stretches(len(at)):
                hashes[part] = mix(hashes[part] * _STEP + words[at[part] + (size - 1)])
        kept = may(size, hashes)
        at = at[kept]
        hashes = hashes[kept]
        known = np.zeros(len(words) + 1, bool)
        for part in _stretches(len(at)):
            known[at[part]] = True
        yield size, at, hashes


class PhraseFilter:
    """A set of hashes in ``2 ** FILTER_BITS`` bits: never misses one it holds, and may take others for held."""

    def __init__(self, held: np.ndarray | None = None):
        self.held = np.zeros(1 << FILTER_BITS - 3, np.uint8) if held is None else held

    def add(self, hashes: np.ndarray) -> None:
        slot = hashes >> np.uint64(64 - FILTER_BITS)
        np.bitwise_or.at(self.held, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        out = np.empty(len(hashes), bool)
        for part in _stretches(len(hashes)):
            slot = hashes[part] >> np.uint64(64 - FILTER_BITS)
            out[part] = self.held[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1)
        return out

    def rows(self) -> pa.RecordBatch:
        bits = self.held.view(np.int64)
        used = np.flatnonzero(bits)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used])], ["at", "bits"])


def _united(parts: DataFrame) -> PhraseFilter:
    """The union of the filters of all tasks; at most ``2 ** FILTER_BITS`` bits and their places arrive here."""
    found = parts.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(1 << FILTER_BITS - 6, np.int64)
    held[found["at"].to_numpy()] = found["bits"].to_numpy()
    return PhraseFilter(held.view(np.uint8))


def _language_hash(languages: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(languages)
    return range_hashes(BYTE_VALUES[data], offsets[:-1], offsets[1:])


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """The texts of a task in shards of about ``size`` words, each language by itself.

    Yields the language, bytes of text, word hashes and the room after each word.
    """
    held: dict[str, list] = {}
    n_words = 0

    def joined(parts: list) -> tuple[int, np.ndarray, np.ndarray]:
        sizes, words, room = zip(*parts)
        return sum(sizes), np.concatenate(words), np.concatenate(room)

    def flush():
        for language in list(held):
            yield language, *joined(held.pop(language))

    for part in slices(batches):
        part = part.sort_by("lang")
        _, _, _, words, room, first = _words(part.column(1))
        n_bytes = np.concatenate([[0], np.cumsum(np.diff(text_bytes(part.column(1))[1]))])
        runs = pa.compute.run_end_encode(part.column(0))
        begin = 0
        for language, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            a, b = first[begin], first[end]
            held.setdefault(language, []).append((int(n_bytes[end] - n_bytes[begin]), words[a:b].copy(), room[a:b].copy()))
            begin = end
        n_words += len(words)
        if n_words >= size:
            yield from flush()
            n_words = 0
    yield from flush()


def _counted(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes and how often each occurs, an eighth of all hashes at a time."""
    eighth = np.empty(len(hashes), np.uint8)
    for part in _stretches(len(hashes)):
        eighth[part] = hashes[part] >> np.uint64(61)
    for number in range(8):
        yield np.unique(hashes[eighth == number], return_counts=True)


def _mine(support: int, longest: int, text_size: dict[str, int]) -> Callable:
    """All phrases of each shard that reach the shard's share of ``support``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = PhraseFilter()
        for language, size, words, room in _shards(batches, SHARD_WORDS):
            lowered = -(-support * size // max(text_size[language], 1))

            def frequent(_: int, hashes: np.ndarray) -> np.ndarray:
                for distinct, counts in _counted(hashes):
                    found.add(distinct[counts >= lowered])
                return found(hashes)
            for _ in _phrases(words, room, _language_hash(pa.array([language]))[0], longest, frequent):
                pass
        yield found.rows()
    return run


def _count(first: int, last: int, may: MayBeFrequent) -> Callable:
    """How often phrases of ``first`` to ``last`` words that may be frequent occur in each shard, and in which task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for language, _, words, room in _shards(batches, COUNTED_WORDS):
            for size, _, hashes in _phrases(words, room, _language_hash(pa.array([language]))[0], last, may):
                for distinct, counts in _counted(hashes) if size >= first else ():
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts), pa.array(np.full(len(counts), task, np.int32))],
                                                     ["phrase", "n", "task"])
    return run


def _in_task(hashes: np.ndarray, task: np.ndarray | int) -> np.ndarray:
    """Hashes of phrases together with a task that holds them."""
    return mix(hashes ^ mix(np.atleast_1d(task) + 1))


def _name(longest: int, may: MayBeFrequent, wanted: Callable[[np.ndarray, int], np.ndarray]) -> Callable:
    """The words of every phrase that is wanted from this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.empty(0, np.uint64)
        for part in slices(batches):
            plain, begins, ends, words, room, first = _words(part.column(1))
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            held = plain.tobytes()
            for size, at, hashes in _phrases(words, room, _language_hash(part.column(0))[text], longest, may):
                mine = wanted(hashes, task)
                at = at[mine]
                distinct, where = np.unique(hashes[mine], return_index=True)
                place = np.searchsorted(seen, distinct)
                new = np.append(seen, 0)[place] != distinct
                new[place == len(seen)] = True
                seen = np.insert(seen, place[new], distinct[new])
                at = at[where[new]]
                names = [[held[begins[i + j]:ends[i + j]].decode() for j in range(size)] for i in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[new].view(np.int64)), part.column(0).take(pa.array(text[at])), pa.array(names, pa.list_(pa.string()))],
                    ["phrase", "lang", "words"])
    return run


def count_frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``support`` times in a language, exactly counted.

    Returns ``lang``, ``words`` and ``n``. An empty ``words`` counts all words
    of the language, if they are that many. See ``find_collocations`` for what
    words and phrases are.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    text_size = {r.lang: r.size for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text").cast("long")).alias("size")).collect()}
    mined = _united(rows.mapInArrow(_mine(support, longest, text_size), "at long, bits long"))

    def frequent(first: int, last: int, may: MayBeFrequent) -> DataFrame:
        counts = (rows.mapInArrow(_count(first, last, may), "phrase long, n long, task int").groupBy("phrase")
                  .agg(F.sum("n").alias("n"), F.min("task").alias("task")))
        return counts.where(F.col("n") >= support).transform(stored)

    def as_filter(phrases: DataFrame, with_task: bool = False) -> PhraseFilter:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = PhraseFilter()
            for batch in batches:
                hashes = batch.column(0).to_numpy().view(np.uint64)
                held.add(_in_task(hashes, batch.column(1).to_numpy()) if with_task else hashes)
            yield held.rows()
        return _united(phrases.select("phrase", "task").mapInArrow(run, "at long, bits long"))

    def named(wanted: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
        found = rows.mapInArrow(_name(longest, lambda size, hashes: in_all(hashes), wanted), "phrase long, lang string, words array<string>")
        return found.join(counts, "phrase").dropDuplicates(["phrase"]).select("phrase", "lang", "words", "n").transform(stored)

    pairs = frequent(0, 2, lambda size, hashes: mined(hashes))
    in_pairs = as_filter(pairs)
    counts = pairs.unionByName(frequent(3, longest, lambda size, hashes: (in_pairs if size < 3 else mined)(hashes))) if longest > 2 else pairs
    in_all, in_task = as_filter(counts), as_filter(counts, with_task=True)
    names = named(lambda hashes, task: in_task(_in_task(hashes, task)))
    missing = counts.join(names, "phrase", "left_anti")
    if not missing.isEmpty():  # the texts were dealt out anew since they were counted
        in_missing = as_filter(missing)
        names = names.unionByName(named(lambda hashes, task: in_missing(hashes))).dropDuplicates(["phrase"])
    return names.select("lang", "words", "n")


def find_collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by how firmly their words stand together.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). Texts are
    lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line breaks, and
    pieces into words at spaces and tabs; phrases don't cross pieces. Every
    occurrence in every row counts, overlapping ones and those in repeated
    rows too, and whole texts are read. A phrase that occurs ``a`` times,
    at least ``support``, is cut in two where that lowers its score most:
    ``SCALE * a`` divided by the occurrences of both parts, rounded down.
    Phrases that stand within a longer one at least ``ABSORBED_PERCENT`` of the
    time are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l`` and
    ``r`` (occurrences of the parts), ``n`` (words of the language) and
    ``score``; ties go to the more frequent, then to the smaller phrase.
    """
    counts = count_frequent_phrases(docs, support, longest).withColumn("phrase", F.array_join("words", " ")).withColumn("size", F.size("words")).transform(stored)
    known = counts.select("lang", "phrase", "n")
    candidates = counts.where("size >= 2").withColumnRenamed("n", "a")
    cuts = (candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div (cast(l as decimal(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("begin"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("begin"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("longer")))
    left = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * ABSORBED_PERCENT)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language of the stored documents."""
    return find_collocations(read_table(spark, folder, "documents"))
