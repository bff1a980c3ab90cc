"""Removing byte strings that stand earlier in the collection, by a column-wise multi-document transform."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.passages import Pieces, recurring_spans
from parcelbook.llm.spans import identified, without_spans
from parcelbook.sources.tables import read_table

STRING_BYTES = 100
ANCHOR_BYTES = 32
_NOTHING = 256


def _common_prefixes(prefixes: np.ndarray, old: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Common prefixes after a round: one more than the least between two neighbours' old places, 0 across symbols."""
    out = np.zeros(len(old), dtype=np.int32)
    at = np.flatnonzero(same)
    low, high = old[at - 1] + 1, old[at]
    near = low == high
    out[at[near]] = prefixes[high[near]] + 1
    if not near.all():
        bounds = np.stack([low[~near], high[~near] + 1], axis=1).ravel()
        out[at[~near]] = np.minimum.reduceat(np.append(prefixes, 0), bounds)[::2] + 1
    return out


def _stands_earlier(pieces: Pieces, length: int, most: int) -> np.ndarray:
    """Insert one symbol per piece each round, from the last column to the first.

    Pieces are aligned at their anchors, so equal strings start in the same
    column. A round sorts the suffixes by their new first symbol, keeping the
    order of the round before (the transform), and updates the common prefix
    of each suffix with its neighbour. Where it reaches ``length``, the
    neighbours' strings are equal, and all but the earliest are marked.
    """
    count, columns = len(pieces.text), length + most
    sizes = np.fromiter(map(len, pieces.text), np.int64, count)
    begin = most - pieces.lead
    symbols = np.full((columns, count), _NOTHING, dtype=np.int32)
    piece = np.repeat(np.arange(count), sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[within + begin[piece], piece] = np.frombuffer(b"".join(pieces.text), np.uint8)
    place = pieces.start - begin
    by_place = np.lexsort((place, pieces.doc))
    rank = np.empty(count, np.int64)
    rank[by_place] = np.cumsum((np.diff(pieces.doc[by_place], prepend=0) != 0) | (np.diff(place[by_place], prepend=0) != 0))
    order = np.argsort(pieces.group, kind="stable")
    group = pieces.group.astype(np.int64) * (_NOTHING + 1)
    prefixes = np.zeros(count, dtype=np.int32)
    found = np.zeros((count, most + 1), dtype=bool)
    for column in range(columns - 1, -1, -1):
        key = (group + symbols[column])[order]
        old = np.argsort(key, kind="stable")
        key, order = key[old], order[old]
        same = np.zeros(count, dtype=bool)
        same[1:] = (key[1:] == key[:-1]) & (key[1:] % (_NOTHING + 1) != _NOTHING)
        prefixes = _common_prefixes(prefixes, old, same)
        if column <= most and (equal := prefixes >= length).any():
            heads = np.flatnonzero(~equal)
            earliest = np.minimum.reduceat(rank[order], heads)[np.cumsum(~equal) - 1]
            found[order, column] = rank[order] > earliest
    return found


def remove_repeated_bytes(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document; the two may overlap. Only ``doc_id`` and ``text`` are read.
    Returns per document ``doc_id``, ``kept`` (the bytes left, which may cut
    through a character), ``n_symbols`` (bytes of the text), ``n_removed`` and
    ``removed`` (maximal runs of byte positions). A null text is empty. A
    document without id stays whole and no other is compared with it. Rows
    that repeat an id count as one document: they lose the same bytes.
    """
    docs, unnamed = identified(documents)
    spans = recurring_spans(docs, length, min(ANCHOR_BYTES, length), False, _stands_earlier)
    return without_spans(docs, spans, False, length).unionByName(without_spans(unnamed, spans.limit(0), False, length))


def byte_string_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated byte strings are removed, as counts and a digest."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
