"""Finding where passages of a fixed length recur, over any number of texts.

A window is ``length`` consecutive symbols (bytes or words) of one text. Each
window is filed under its anchor, the run of ``anchor`` symbols inside it
with the least hash, so equal windows always meet under the same anchor at
the same distance from it. Consecutive windows with one anchor travel as one
piece of text. Only pieces whose anchor recurs are compared:

1. texts that are equal as a whole count once: all but the first are repeated
   from end to end. Count every anchor (combined before the shuffle) and keep
   those that stand in two different texts, or twice in one;
2. join these with the anchors' places, and cut the pieces out of the texts;
3. a matcher finds, in collections of a bounded number of pieces, every
   window that also stands earlier. Pieces under a frequent anchor are dealt
   over several collections, also those of one text; what is first in its collection is dealt anew,
   now by the whole window, and compared once more.

A passage in a third of all texts is thus spread over many tasks, and no
window is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.words import BYTE_VALUES, range_hashes, slices, text_bytes, word_hashes, word_spans
from parcelbook.session import stored

COLLECTION = 20_000
PLACES = "anchor long, doc long, place long"
PIECES = "key long, shared boolean, doc long, start long, windows int, lead int, piece binary"


@dataclass(frozen=True)
class Pieces:
    """Pieces compared together: equal windows have the same ``group`` and start equally far from the anchor."""

    group: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    text: list[bytes]


#: Takes pieces, the window length and the greatest lead; returns a row per piece and a column per window:
#: 1 where the window stands earlier, 0 where not. The window of piece p at column c starts at
#: ``start[p] + c - (most - lead[p])``.
Matcher = Callable[[Pieces, int, int], np.ndarray]


def _symbols(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, ...]:
    """Value, begin and end of every symbol, and each text's first symbol."""
    if not words:
        at = np.arange(len(data) + 1)
        return BYTE_VALUES[data], at[:-1], at[1:], offsets
    begins, ends, first = word_spans(data, offsets)
    return word_hashes(data, begins, ends), begins, ends, first


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys."""
    held, out = 1, keys
    while held * 2 <= width:
        out, held = np.minimum(out[:-held], out[held:]), held * 2
    return np.minimum(out[:len(out) - (width - held)], out[width - held:]) if held < width else out


def _places(values: np.ndarray, first: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: its hash, the text, the first window, their number, the anchor's lead."""
    count = len(values) - length + 1
    if count < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    at = np.arange(len(values) - anchor + 1)
    hashes = range_hashes(values, at, at + anchor)
    order = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)  # ties go to the leftmost
    chosen = (_least(order, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    whole = np.flatnonzero(np.arange(count) + length <= first[text + 1])
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (np.diff(chosen[whole]) != 0) | (np.diff(text[whole]) != 0)
    heads = np.flatnonzero(new)
    start = whole[heads]
    return (hashes[chosen[start]].view(np.int64), text[start], start - first[text[start]],
            np.diff(np.append(heads, len(whole))), chosen[start] - start)


def _count_anchors(length: int, anchor: int, words: bool) -> Callable:
    """Each anchor of a slice once: how often it stands there, most in one text, and the least and greatest text digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values, _, _, first = _symbols(*text_bytes(part.column(1)), words)
            hashes, text, *_ = _places(values, first, length, anchor)
            if not len(hashes):
                continue
            digest = np.asarray(part.column(2))[text]
            order = np.lexsort((text, hashes))
            hashes, text, digest = hashes[order], text[order], digest[order]
            new = np.diff(hashes, prepend=hashes[0] - 1) != 0
            heads, in_text = np.flatnonzero(new), np.flatnonzero(new | (np.diff(text, prepend=-1) != 0))
            times = np.diff(np.append(in_text, len(hashes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[heads]), pa.array(np.diff(np.append(heads, len(hashes)))),
                 pa.array(np.maximum.reduceat(times, np.searchsorted(in_text, heads))),
                 pa.array(np.minimum.reduceat(digest, heads)), pa.array(np.maximum.reduceat(digest, heads))],
                ["anchor", "n", "times", "least", "most"])
    return run


def _find_places(length: int, anchor: int, words: bool) -> Callable:
    """Where every text's anchors stand; ``place`` holds the first window, their number and the lead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values, _, _, first = _symbols(*text_bytes(part.column(1)), words)
            hashes, text, start, windows, lead = _places(values, first, length, anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(np.asarray(part.column(0))[text]), pa.array(start << 16 | windows << 8 | lead)],
                ["anchor", "doc", "place"])
    return run


def _cut(length: int, words: bool) -> Callable:
    """The pieces of text at the places listed for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column(1))
            _, begins, ends, first = _symbols(data, offsets, words)
            lists = part.column(2)
            text = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths()))
            key, shared, place = lists.flatten().flatten()
            place = np.asarray(place)
            start, windows, lead = place >> 16, (place >> 8 & 255).astype(np.int32), (place & 255).astype(np.int32)
            at = first[text] + start
            last = at + windows + length - 2
            inside = last < first[text + 1]  # always, unless rows with different texts share an id
            text, at, last = text[inside], at[inside], last[inside]
            held = data.tobytes()
            keep = pa.array(inside)
            columns = [key.filter(keep), shared.filter(keep), part.column(0).take(pa.array(text)), pa.array(start[inside]),
                       pa.array(windows[inside]), pa.array(lead[inside])]
            for i in range(0, len(text), COLLECTION):  # a repetitive text has a piece for each of its symbols
                pieces = [held[b:e] for b, e in zip(begins[at[i:i + COLLECTION]].tolist(), ends[last[i:i + COLLECTION]].tolist())]
                yield pa.RecordBatch.from_arrays([*(c.slice(i, COLLECTION) for c in columns), pa.array(pieces, pa.binary())],
                                                 ["key", "shared", "doc", "start", "windows", "lead", "piece"])
    return run


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables of about COLLECTION rows that never part a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if held and rows >= COLLECTION:
            last = held[-1].column(0)[-1].as_py()
            more = int(np.searchsorted(np.asarray(batch.column(0)), last, side="right"))
            if more < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, more)])
                held, rows, batch = [], 0, batch.slice(more)
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _pieces(rows: pa.Table) -> Pieces:
    column = {name: rows.column(name) for name in rows.column_names}
    key = np.asarray(column["key"])
    return Pieces(np.cumsum(np.diff(key, prepend=key[:1]) != 0), *(np.asarray(column[c]) for c in ("doc", "start", "windows", "lead")),
                  column["piece"].to_pylist())


def _rows(key, shared, doc, start, windows, lead, piece) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(shared, pa.bool_()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
         pa.array(windows, pa.int32()), pa.array(lead, pa.int32()), pa.array(piece, pa.binary())],
        ["key", "shared", "doc", "start", "windows", "lead", "piece"])


def _spans(found: np.ndarray, pieces: Pieces, most: int) -> pa.RecordBatch:
    """Rows without text for the runs of windows found; ``windows`` is the run's length."""
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    piece, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    start = pieces.start[piece] + begin - (most - pieces.lead[piece])
    return _rows(start ^ pieces.doc[piece], np.zeros(len(piece), bool), pieces.doc[piece], start, end - begin,
                 np.zeros(len(piece), np.int32), [None] * len(piece))


def _match(matcher: Matcher, length: int, anchor: int, words: bool) -> Callable:
    """Compare the pieces of each collection; windows of frequent anchors that are first in theirs go on, one by one."""
    most = length - anchor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _collections(batches):
            pieces = _pieces(table)
            found = matcher(pieces, length, most)
            yield _spans(found, pieces, most)
            columns = np.arange(most + 1)
            for p in np.flatnonzero(np.asarray(table.column("shared"))).tolist():
                begin = most - pieces.lead[p]
                left = columns[begin:begin + pieces.windows[p]][~found[p, begin:begin + pieces.windows[p]]] - begin
                if words:
                    split = pieces.text[p].split()
                    text = [b" ".join(split[i:i + length]) for i in left.tolist()]
                else:
                    text = [pieces.text[p][i:i + length] for i in left.tolist()]
                data, offsets = text_bytes(pa.array(text, pa.binary()))
                key = range_hashes(BYTE_VALUES[data], offsets[:-1], offsets[1:]).view(np.int64)
                same, zero = np.full(len(left), pieces.doc[p]), np.zeros(len(left), np.int32)
                yield _rows(key, zero.astype(bool), same, pieces.start[p] + left, zero + 1, zero, text)
    return run


def _match_again(matcher: Matcher, length: int) -> Callable:
    """Compare single windows by their whole text; rows without text are spans found before and pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _collections(batches):
            has_text = table.column("piece").is_valid()
            yield from table.filter(pc.invert(has_text)).to_batches()
            if table.num_rows > table.column("piece").null_count:
                pieces = _pieces(table.filter(has_text))
                yield _spans(matcher(pieces, length, 0), pieces, 0)
    return run


def _later_copies(docs: DataFrame) -> DataFrame:
    """``doc`` of every text that a document with a smaller id repeats as a whole."""
    texts = docs.where(F.length("text") > 0).select("doc", F.sha2("text", 256).alias("digest")).transform(stored)
    firsts = texts.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.join(firsts.select("digest", "first").repartition(partitions).transform(stored), "digest")
            .where("doc > first").select("doc").distinct())


def recurring_spans(docs: DataFrame, length: int, anchor: int, words: bool, matcher: Matcher,
                    between_documents: bool = False) -> DataFrame:
    """Per document with such windows, the spans ``[begin, end)`` of symbols whose windows also stand earlier.

    ``docs`` has the columns ``doc`` (long, not null) and ``text``; ``length``
    is at most 255. With ``between_documents`` an anchor counts only when two
    different texts hold it. Returns ``doc`` and ``spans``, an array of
    (begin, end) that may overlap; a later copy of a whole text has one
    without end.
    """
    copies = _later_copies(docs).transform(stored)
    counted = (docs.select("doc", "text", F.xxhash64("text").alias("digest"))
               .mapInArrow(_count_anchors(length, anchor, words), "anchor long, n long, times long, least long, most long")
               .groupBy("anchor").agg(F.sum("n").alias("n"), F.max("times").alias("times"),
                                      F.min("least").alias("least"), F.max("most").alias("most")))
    recurs = F.col("least") < F.col("most")
    recurring = counted.where(recurs if between_documents else recurs | (F.col("times") > 1)).select("anchor", "n").transform(stored)
    dealt = F.pmod(F.xxhash64("doc", "place"), F.ceil(F.col("n") / COLLECTION))
    places = (docs.mapInArrow(_find_places(length, anchor, words), PLACES).join(recurring, "anchor")
              .select("doc", F.struct(F.when(F.col("n") > COLLECTION, F.xxhash64("anchor", dealt)).otherwise(F.col("anchor")).alias("key"),
                                      (F.col("n") > COLLECTION).alias("shared"), "place").alias("place"))
              .groupBy("doc").agg(F.collect_list("place").alias("places")).join(copies, "doc", "left_anti"))
    pieces = docs.join(places, "doc").select("doc", "text", "places").mapInArrow(_cut(length, words), PIECES)
    found = (pieces.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_match(matcher, length, anchor, words), PIECES)
             .repartition("key").sortWithinPartitions("key").mapInArrow(_match_again(matcher, length), PIECES))
    spans = found.select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    whole = copies.select("doc", F.lit(0).cast("long").alias("begin"), F.lit(None).cast("long").alias("end"))
    return spans.unionByName(whole).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
