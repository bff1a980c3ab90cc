"""Cutting overlapping spans of symbols out of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.words import slices

RESULT = "doc_id long, kept binary, n_symbols long, n_removed long, removed array<struct<begin:long,end:long>>"


def _merged(spans: list[dict], size: int, length: int) -> list[tuple[int, int]]:
    """The maximal runs that the spans cover; spans that touch form one run, and one without end covers a text of ``length``."""
    runs: list[tuple[int, int]] = []
    whole = size if size >= length else 0
    for begin, end in sorted((s["begin"], whole if s["end"] is None else min(s["end"], size)) for s in spans):
        if begin >= end:
            continue
        if runs and begin <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((begin, end))
    return runs


def _cut_out(split: Callable[[bytes], bytes | list[bytes]], join: bytes, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            kept, sizes, gone, removed = [], [], [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                symbols = split((text or "").encode())
                runs = _merged(spans or [], len(symbols), length)
                cuts = [0, *(x for run_ in runs for x in run_), len(symbols)]
                left = [symbols[b:e] for b, e in zip(cuts[::2], cuts[1::2]) if b < e]
                kept.append(join.join(left) if isinstance(symbols, bytes) else join.join(w for ws in left for w in ws))
                sizes.append(len(symbols))
                gone.append(sum(e - b for b, e in runs))
                removed.append([{"begin": b, "end": e} for b, e in runs])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "kept", "n_symbols", "n_removed", "removed"])
    return run


def without_spans(docs: DataFrame, spans: DataFrame, words: bool, length: int) -> DataFrame:
    """Every document of ``docs`` (``doc``, ``text``) without the symbols its ``spans`` cover.

    Symbols are the text's bytes, or its words, which are then joined by one
    space. A span without end takes all of a text of at least ``length``
    symbols. Returns ``doc_id``, ``kept``, ``n_symbols``, ``n_removed`` and
    ``removed``, the maximal runs removed.
    """
    joined = docs.join(spans, "doc", "left").select("doc", "text", "spans")
    return joined.mapInArrow(_cut_out(bytes.split if words else bytes, b" " if words else b"", length), RESULT)


def identified(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc`` and ``text`` of the documents that have an id, and of those that have none."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    return docs.where(F.col("doc").isNotNull()), docs.where(F.col("doc").isNull())
