"""Telling good documents from bad ones by co-training on a few labels.

Two classifiers see different sides of a document: its words and style, or the
page it came on (source, language, length, lines). Both learn from the labelled
documents. Then, over some rounds, each scores all other documents and labels
those it is surest of for the other to learn from: how many good and bad ones
hold each feature, summed over the whole collection. Labelled documents held
back from this calibrate and weigh the two views, which then score everything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.words import mix, slices, text_bytes, word_hashes, word_spans
from parcelbook.session import stored
from parcelbook.sources.tables import read_table

LABELLED = 10_000
VOCABULARY = 2048
ROUNDS = 3
SURE = 0.97
PULL = 1e-4
BINS = 16
PAGE_FEATURES = 1024
_STYLES = 4
_UPPER, _MARK, _DIGIT = (np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in (
    bytes(range(65, 91)), b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", b"0123456789"))


@dataclass
class Model:
    """Feature weights of both views, the bias last, and the weights of the views themselves."""

    vocabulary: np.ndarray
    text: np.ndarray
    page: np.ndarray
    views: np.ndarray


def _distinct_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash) of each distinct word of a text, and how many words each text has."""
    data, offsets = text_bytes(part.column(1))
    begins, ends, first = word_spans(data, offsets)
    words, text = word_hashes(data, begins, ends, lower=True), np.repeat(np.arange(part.num_rows), np.diff(first))
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (np.diff(text) != 0)
    return text[new], words[new], np.diff(first)


def _text_features(part: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of known words, and of the style: how much is capitals, marks, digits or repeated words."""
    rows, words, totals = _distinct_words(part)
    data, offsets = text_bytes(part.column(1))
    sizes = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) / sizes for kind in (_UPPER, _MARK, _DIGIT)]
    shares.append(1 - np.bincount(rows, minlength=len(totals)) / np.maximum(totals, 1))
    at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
    style = [len(vocabulary) + k * BINS + np.minimum(np.sqrt(s) * BINS, BINS - 1).astype(np.int64) for k, s in enumerate(shares)]
    return (np.concatenate([rows[known], np.tile(np.arange(len(totals)), _STYLES)]), np.concatenate([at[known], *style]))


def _page_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of what is known of the page without reading its words."""
    data, offsets = text_bytes(part.column(1))
    lines = np.diff(np.append(0, np.cumsum(data == 10))[offsets]) + 1
    sizes = np.diff(offsets)
    facts = [np.log2(sizes + 1).astype(np.uint64), np.log2(lines).astype(np.uint64), np.log2(sizes / lines + 1).astype(np.uint64)]
    for column in (2, 3):
        held, at = text_bytes(part.column(column))
        facts.append(word_hashes(held, at[:-1], at[1:]))
    features = [(mix(f * np.uint64(8) + np.uint64(k)) % np.uint64(PAGE_FEATURES)).astype(np.int64) for k, f in enumerate(facts)]
    return np.tile(np.arange(part.num_rows), len(facts)), np.concatenate(features)


def _logits(features: tuple[np.ndarray, np.ndarray], weights: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(features[0], weights[features[1]], rows)[:rows] + weights[-1]


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit(features: tuple[np.ndarray, np.ndarray], start: np.ndarray, good: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Logistic regression on the rows in ``use``, by full steps of Adam from ``start``; features they lack keep its weights."""
    renumbered = np.cumsum(use) - 1
    kept = use[features[0]]
    own, good = (renumbered[features[0][kept]], features[1][kept]), good[use]
    weights, mean, square = start.copy(), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, 151):
        error = _chance(_logits(own, weights, len(good))) - good
        slope = np.append(np.bincount(own[1], error[own[0]], len(start) - 1), error.sum()) / len(good) + PULL * (weights - start)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _learnt(counts: np.ndarray, features: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Log-odds of good documents by feature, from how many bad and good ones hold it.

    They are scaled down where they add up to more than one step of odds from
    one labelled document to the next, as the many words of a text do.
    """
    usual = (counts[1, -1] + 1) / (counts[:, -1].sum() + 2)
    share = (counts[1, :-1] + 2 * usual) / (counts[:, :-1].sum(axis=0) + 2)
    base = np.log(usual / (1 - usual))
    odds = np.append(np.log(share / (1 - share)) - base, 0)
    return np.append(odds[:-1] / max(_logits(features, odds, rows).std(), 1), base)


def _sure_counts(documents: DataFrame, vocabulary: np.ndarray, weights: list[np.ndarray], taught: np.ndarray) -> list[np.ndarray]:
    """For each view, how many documents the other is sure are bad or good hold each feature; the last entry counts them all.

    Every document takes part but those in ``taught``. One number per feature,
    view and label reaches the driver, however many documents there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((2, len(w)), np.int64) for w in weights]
        for part in slices(batches):
            free = ~pc.is_in(part.column(0), value_set=pa.array(taught, pa.int64())).to_numpy(zero_copy_only=False)
            features = _text_features(part, vocabulary), _page_features(part)
            for own, other in ((0, 1), (1, 0)):
                chance = _chance(_logits(features[own], weights[own], part.num_rows))
                for good, sure in enumerate((free & (chance < 1 - SURE), free & (chance > SURE))):
                    counts[other][good] += np.bincount(features[other][1][sure[features[other][0]]], minlength=len(weights[other]))
                    counts[other][good, -1] += sure.sum()
        for view, held in enumerate(counts):
            good, feature = np.nonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(good), view)), pa.array(good), pa.array(feature), pa.array(held[good, feature])],
                                             ["view", "good", "feature", "held"])

    sums = (documents.mapInArrow(run, "view long, good long, feature long, held long")
            .groupBy("view", "good", "feature").agg(F.sum("held").alias("held")).toPandas())
    counts = [np.zeros((2, len(w)), np.int64) for w in weights]
    for view, held in enumerate(counts):
        own = sums[sums["view"] == view]
        held[own["good"], own["feature"]] = own["held"]
    return counts


def _vocabulary(sample: DataFrame) -> np.ndarray:
    """The words whose presence says most about the label, by chi-square over the labelled sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, words, _ = _distinct_words(part)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), part.column(4).take(pa.array(rows))], ["word", "good"])

    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")).first()
    n, good = totals.n, totals.good or 0
    if not 0 < good < n:
        return np.empty(0, np.uint64)
    counts = (sample.mapInArrow(run, "word long, good int").groupBy("word")
              .agg(F.count(F.lit(1)).alias("held"), F.sum("good").alias("with")).where("held > 4"))
    expected = F.col("held") * (good / n)
    strength = F.pow(F.col("with") - expected, 2) / (expected * (1 - good / n) * (1 - F.col("held") / (n + 1)))
    top = counts.orderBy(strength.desc(), "word").limit(VOCABULARY).select("word").collect()
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def train(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Co-train on all documents, with the labels of at most about LABELLED of them, chosen by a hash of their ids.

    None if the labels don't name both good and bad documents.
    """
    def share(limit: int, count: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int((1 << 20) * min(1, limit / max(count, 1)))

    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))
             .dropna().groupBy("doc_id").agg(F.min("good").alias("good")))
    known = known.where(share(LABELLED, known.count()))
    sample = documents.join(F.broadcast(known), "doc_id").select("doc_id", "text", "lang", "source", "good").transform(stored)
    vocabulary = _vocabulary(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = []
            for rows, features in (_text_features(part, vocabulary), _page_features(part)):
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(part.num_rows + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(features[order].astype(np.int32))))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(4), *columns], ["doc_id", "good", "words", "page"])

    rows = sample.mapInArrow(run, "doc_id long, good int, words array<int>, page array<int>").orderBy("doc_id").toPandas()
    good = rows["good"].to_numpy(float)
    if not 0 < good.sum() < len(good):
        return None
    held_back = np.arange(len(rows)) % 4 == 0
    views = []
    for name in ("words", "page"):
        lengths = rows[name].map(len).to_numpy()
        views.append((np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows[name].to_list()).astype(np.int64)))
    weights = [_fit(view, np.zeros(size + 1), good, ~held_back) for view, size in zip(views, (len(vocabulary) + _STYLES * BINS, PAGE_FEATURES))]
    for _ in range(ROUNDS):
        counts = _sure_counts(documents, vocabulary, weights, rows["doc_id"].unique())
        weights = [_fit(view, _learnt(held, view, len(rows)), good, ~held_back) for view, held in zip(views, counts)]
    logits = np.stack([_logits(view, w, len(rows)) for view, w in zip(views, weights)], axis=1)[held_back]
    return Model(vocabulary, *weights, _calibrate(logits, good[held_back]))


def _calibrate(logits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the views and a bias that turn their logits into chances, by damped Newton steps."""
    x = np.column_stack([np.clip(logits, -30, 30), np.ones(len(good))])
    weights = np.array([1.0, 0.0, 0.0])
    for _ in range(30):
        chance = _chance(x @ weights)
        slope = x.T @ (chance - good) + 0.1 * (weights - [1, 0, 0])
        weights -= 0.5 * np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return weights


def _score(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = _logits(_text_features(part, model.vocabulary), model.text, part.num_rows)
            page = _logits(_page_features(part), model.page, part.num_rows)
            both = np.clip(text, -30, 30) * model.views[0] + np.clip(page, -30, 30) * model.views[1] + model.views[2]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(_chance(x)) for x in (text, page, both))],
                                             ["doc_id", "text_view", "page_view", "quality"])
    return run


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's chance of being good, by each view and by both, and whether to keep it.

    Good means quality 1 and not toxic. Reads ``doc_id``, ``text``, ``lang``
    and ``source``; ``doc_id``, ``quality`` and ``toxic`` of ``labels``. Nulls
    count as empty. Returns ``doc_id``, ``text_view``, ``page_view``,
    ``quality`` and ``kept`` (quality of at least one half). Without labels
    of both kinds the scores are null and every document is kept.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")])
    model = train(docs, labels)
    if model is None:
        return docs.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in ("text_view", "page_view", "quality")], F.lit(True).alias("kept"))
    scored = docs.mapInArrow(_score(model), "doc_id long, text_view double, page_view double, quality double")
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
