"""Removing phrases that an earlier document already holds, with sharded Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.passages import Pieces, recurring_spans
from parcelbook.llm.spans import identified, without_spans
from parcelbook.sources.tables import read_table

PHRASE_WORDS = 13
ANCHOR_WORDS = 5


def _stands_in_earlier_document(pieces: Pieces, length: int, most: int) -> np.ndarray:
    """One shard: confirm the phrases that two documents hold, compile them, and stream every piece past them.

    Words become numbers, so the automaton steps word by word and can't match
    inside a word.
    """
    numbers: dict[bytes, int] = {}
    streams = [tuple([numbers.setdefault(w, len(numbers)) for w in text.split()]) for text in pieces.text]
    first: dict[tuple[int, ...], int] = {}
    shared: set[tuple[int, ...]] = set()
    for stream, doc, windows in zip(streams, pieces.doc.tolist(), pieces.windows.tolist()):
        for i in range(windows):
            phrase = stream[i:i + length]
            held = first.setdefault(phrase, doc)
            if held != doc:
                shared.add(phrase)
                if doc < held:
                    first[phrase] = doc
    found = np.zeros((len(streams), most + 1), dtype=bool)
    if not shared:
        return found
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    owners = []
    for phrase in shared:
        automaton.add_word(phrase, len(owners))
        owners.append(first[phrase])
    automaton.make_automaton()
    for p, (stream, doc, lead) in enumerate(zip(streams, pieces.doc.tolist(), pieces.lead.tolist())):
        shift = most - lead - length + 1
        for end, phrase in automaton.iter(stream):
            if owners[phrase] < doc:
                found[p, end + shift] = True
    return found


def remove_repeated_phrases(documents: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Remove each word inside a run of ``length`` words that also starts in a document with a smaller ``doc_id``.

    Only ``doc_id`` and ``text`` are read. Returns per document ``doc_id``,
    ``kept`` (UTF-8, words joined by one space), ``n_symbols`` (its words),
    ``n_removed`` and ``removed`` (runs of word positions). A null text has no
    words. Texts shorter than ``length`` words stay whole. A document without
    id stays whole and no other is compared with it. Rows that repeat an id
    count as one document: they lose the same words.
    """
    docs, unnamed = identified(documents)
    spans = recurring_spans(docs, length, min(ANCHOR_WORDS, length), True, _stands_in_earlier_document, between_documents=True)
    return without_spans(docs, spans, True, length).unionByName(
        without_spans(unnamed, spans.limit(0), True, length))


def phrase_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated phrases are removed, as counts and a digest."""
    return remove_repeated_phrases(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
