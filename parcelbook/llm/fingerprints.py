"""Bottom-k sketches of documents: small fingerprints that tell how alike texts are.

A sketch holds the ``SIZE`` smallest hashes of a text's distinct five-word
shingles. Sketches of parts merge into the sketch of the whole, and two of
them give estimates of resemblance, containment and distinct shingles without
the texts. Up to ``SIZE`` distinct shingles all estimates are exact; beyond,
a resemblance is off by about ``0.5 / sqrt(SIZE)`` at most times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.llm.jaccard_join import SHINGLE_WORDS, _shingle_sets
from parcelbook.llm.words import slices
from parcelbook.sources.tables import read_table

SIZE = 128
_ids = pa.int64()


def _sketches(texts: pa.Array, size: int, width: int) -> pa.ListArray:
    """The ``size`` smallest shingle hashes of each text, rising; as signed numbers in the order of the unsigned ones."""
    hashes, first = _shingle_sets(pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["doc_id", "text"]), width)
    kept = np.minimum(np.diff(first), size)
    ends = np.cumsum(kept)
    at = np.repeat(first[:-1] - ends + kept, kept) + np.arange(kept.sum())
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), (hashes[at] ^ np.uint64(1 << 63)).view(np.int64))


def sketch_documents(docs: DataFrame, size: int = SIZE, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``sketch``.

    Words are runs of characters other than ASCII white space, A-Z taken as
    a-z. A text of fewer than ``width`` words is one shingle; a null, empty or
    blank text has an empty sketch. Whole texts are read, however long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), _sketches(part.column(1), size, width)], ["doc_id", "sketch"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, sketch array<long>")


def merge_sketches(sketches: DataFrame, *keys: str, size: int = SIZE) -> DataFrame:
    """The sketch of all texts of each group together: ``keys`` and ``sketch``.

    Hashes are ranked within each task first, so a group of any size sends no
    more than ``size`` hashes per task. Groups with nothing but empty sketches
    are left out.
    """
    hashes = sketches.select(*keys, F.explode("sketch").alias("__hash")).distinct()
    least = hashes.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy("__hash"))).where(F.col("__rank") <= size)
    return least.groupBy(*keys).agg(F.array_sort(F.collect_list("__hash")).alias("sketch"))


def _union(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of two texts that both have; 1 if neither has any."""
    both = _union(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, from how densely the kept hashes lie."""
    covered = (F.element_at(sketch, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / covered)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(_union(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def text_fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes, eight bytes each, in Base64."""
    hashes = F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.translate(F.base64(F.unhex(hashes)), "\r\n", "")  # Spark may break long lines


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows sorted so that each is followed by the document with the next smaller id.

    Ids are dealt out in ranges, one per task. The first document of the next
    range is added to the end of each range, marked ``borrowed``; after the
    last range comes the first again.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan"))).alias("__id"))  # NaN has a range of its own
    bounds = sorted(set(rows.approxQuantile("__id", [i / parts for i in range(1, parts)] or [0.5], 0.25 / parts))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="__id", outputCol="__range", handleInvalid="keep")
    dealt = ranges.transform(rows).select(F.col("__range").cast("int").alias("range"), "doc_id", "text")
    first = {r.range: r.doc_id for r in dealt.groupBy("range").agg(F.max("doc_id").alias("doc_id")).collect()}  # a row per range
    falling = sorted(first, reverse=True)
    follows = spark.createDataFrame([(r, first[n]) for r, n in zip(falling, falling[1:] + falling[:1])], "range int, first long")
    borrowed = (dealt.drop("range").join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("first")))
                .select("range", "doc_id", "text", F.lit(True).alias("borrowed")))
    return (dealt.withColumn("borrowed", F.lit(False)).unionByName(borrowed).repartitionById(len(bounds) + 2, "range")
            .sortWithinPartitions(F.desc("range"), "borrowed", F.desc_nulls_first("doc_id"), F.desc("text")))


def _compare_edited(size: int, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            part = part.select(["doc_id", "text", "borrowed"])
            rows = pa.Table.from_batches([part] if last is None else [last, part]).combine_chunks().to_batches()[0]
            last = rows.slice(rows.num_rows - 1)
            texts = rows.column(1).to_pylist()
            edited = [text[:len(text) - len(text) // 2] + following[:len(text) // 2] for text, following in zip(texts, texts[1:])]
            sketches = _sketches(rows.column(1), size, width)
            out = pa.RecordBatch.from_arrays(
                [rows.column(0)[:-1], pa.array([len(t) for t in texts[:-1]], _ids),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                 sketches[:-1], _sketches(pa.array(edited, pa.string()), size, width), sketches[1:]],
                ["doc_id", "n_chars", "edited_sha256", "sketch", "edited_sketch", "next_sketch"])
            yield out.filter(pa.array(~np.asarray(rows.column(2)[:-1].to_numpy(zero_copy_only=False), bool)))
    return run


def compare_edited_documents(docs: DataFrame, size: int = SIZE, width: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints put to the test: each document against its half-edited self and against its neighbour.

    The edited text has its last ``n_chars // 2`` characters replaced by the
    first as many of the next document by falling ``doc_id`` (all, if it has
    fewer); after the last document comes the first. Rows without an id come
    before all others, rows that repeat an id by falling text, and a null text
    counts as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    found = _with_next(docs).mapInArrow(_compare_edited(size, width), "doc_id long, n_chars long, edited_sha256 string, "
                                        "sketch array<long>, edited_sketch array<long>, next_sketch array<long>")
    sketch = F.col("sketch")
    return found.select("doc_id", "n_chars", "edited_sha256", text_fingerprint(sketch).alias("fingerprint"),
                        text_fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                        resemblance(sketch, F.col("edited_sketch"), size).alias("near_edited"),
                        resemblance(sketch, F.col("next_sketch"), size).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it finds an edited copy and another document."""
    return compare_edited_documents(read_table(spark, folder, "documents"))
