"""Turning raw documents into a training corpus: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, folder of stored tables) and works on all that
the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.benchmark_overlap import find_benchmark_overlap
from parcelbook.llm.jaccard_join import join_similar_documents
from parcelbook.llm.mixing import mix_sources
from parcelbook.llm.near_lines import remove_near_lines
from parcelbook.llm.quality import score_documents
from parcelbook.operators.joins import listed_ids
from parcelbook.session import checkpoint_root, stored
from parcelbook.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    gone = ids.select(F.col("doc_id").alias("__gone")).distinct().transform(stored).transform(listed_ids)
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier rejects as poor or toxic."""
    return _without(docs, score_documents(docs, read_table(spark, folder, "labels")).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that stand earlier, and documents that have no other lines."""
    left = remove_near_lines(docs).where("n_removed > 0").select(F.col("doc_id").alias("__id"), F.col("text").alias("__text")).dropDuplicates(["__id"])
    changed = F.col("__id").isNotNull()
    joined = docs.join(left, docs["doc_id"] == left["__id"], "left").where(~changed | F.col("__text").rlike(r"\S"))
    return joined.select(*[
        F.when(changed, F.col("__text")).otherwise(F.col("text")).alias(c) if c == "text"
        else F.when(changed, F.length("__text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(c)
        for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, join_similar_documents(docs).where("doc_id <> component_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return _without(docs, find_benchmark_overlap(docs, read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in a stream with equal shares of all sources."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_documents),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored in the shared checkpoint folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
