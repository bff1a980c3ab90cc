"""Latest-version resolution.

Every register table is published as versions of each document, a version
being the ``good_through_date`` of the snapshot that carried it. The latest
rows of a table are all rows at each document's newest version: ties and exact
repeats are kept, because co-buyers and multi-lot documents are several rows
of one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "document_id"
VERSION = "good_through_date"


def max_version(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Newest version per document: one row of (key, version).

    A plain grouped max, so Spark combines map-side before the shuffle and a
    document with very many rows costs one partial row per task.
    """
    return (df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
            .groupBy(key).agg(F.max(version).alias(version)))


def latest(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Rows at each document's newest version, columns unchanged.

    Joined to the per-document maximum on the document key alone, so the
    result stays hash-partitioned by document and the flatten joins that
    follow reuse that partitioning. The version test is written ``>=``
    (no row exceeds its document's maximum, so it means ``==``) to keep it a
    filter rather than a second join key. The maximum side has one row per
    document. All rows of one document meet in one task, as AQE doesn't split
    a join with an aggregate on one side; a document has few rows. Rows with a
    NULL key or version are dropped.
    """
    newest = max_version(df, key, version).withColumnRenamed(version, "__newest")
    return (df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
            .join(newest, key)
            .where(F.col(version) >= F.col("__newest"))
            .select(*df.columns))


def document_attributes(latest_rows: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """One row per document: per column, the greatest value among its latest rows.

    NULL only when every row has NULL. Columns are aggregated independently,
    so the result need not be any single stored row.
    """
    return latest_rows.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def is_deed(doc_type: Column) -> Column:
    """Deed document types: conveyances of title."""
    return doc_type.isin("DEED", "DEEDO")
