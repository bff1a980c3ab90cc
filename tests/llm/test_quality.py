"""Held-out accuracy of the quality scores, and odd tables."""

import os
import random

from pyspark.sql import functions as F

from parcelbook.llm.quality import score_documents
from parcelbook.sources.tables import read_table


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = read_table(spark, folder, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scored = score_documents(read_table(spark, folder, "documents"), labels.where(~held_out))
    good = (F.col("l.quality") == 1) & (F.col("toxic") == 0)
    counts = {(r.good, r.kept): r["count"] for r in scored.alias("s").join(labels.where(held_out).alias("l"), "doc_id")
              .groupBy(good.alias("good"), "kept").count().collect()}
    right = counts[True, True] + counts[False, False]
    print(counts)
    assert right / sum(counts.values()) > 0.97
    assert counts.get((False, True), 0) < 0.1 * counts[False, False]


def test_small_source_gains_from_unlabelled_documents(spark):
    """Made-up texts: no document of the rare source is labelled, but the words of most of them give it away."""
    rng = random.Random(8)
    fine, poor = [f"fine{i}" for i in range(60)], [f"poor{i}" for i in range(60)]
    rows = []
    for i in range(30_000):
        bad, rare = i % 3 == 0, i % 1000 == 0  # the rare source holds 30 documents, all of them bad
        words = rng.choices(poor if bad else fine, k=25) + rng.choices(["the", "of", "and"], k=10)
        rows.append((i, "nothing to tell by" if i % 5000 == 0 else " ".join(words), "en", "rare" if rare and bad else "abcd"[i % 4]))
    labels = [(i, int(i % 3 != 0), 0) for i in range(1, 2000) if i % 1000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    scored = score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).join(docs, "doc_id")
    means = {r.rare: r.page for r in scored.groupBy((F.col("source") == "rare").alias("rare")).agg(F.avg("page_view").alias("page")).collect()}
    assert means[True] < 0.3 < 0.55 < means[False]


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, quality string, good int"
    rows = [(1, None, None, None, None, None), (None, "", "en", "a", "x", 1), (2, "good text", "en", "a", "x", 1), (2, "good text", "en", "a", "x", 1), (3, "BAD", "en", "b", "x", 1)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (3, 0, None), (None, 1, 1), (1, None, 0)], "doc_id long, quality int, toxic int")
    assert score_documents(docs, labels).count() == 5
    assert [r.kept for r in score_documents(docs, labels.limit(0)).collect()] == [True] * 5
    assert score_documents(docs.limit(0), labels).count() == 0
