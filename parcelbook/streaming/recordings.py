"""Running counts of documents recorded per day and type, kept current as snapshots stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelbook.operators.versions import KEY, document_attributes
from parcelbook.streaming.latest import merge_latest
from parcelbook.streaming.versioned import VersionedTable, file_reader

COUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("doc_type", T.StringType()),
                              T.StructField("documents", T.LongType())])


def _per_day(attrs: DataFrame, sign: int) -> DataFrame:
    return (attrs.groupBy(F.to_date("recorded_filed").alias("day"), "doc_type")
            .agg((F.count(F.lit(1)) * sign).alias("documents")))


def update_counts(counts: DataFrame | None, stored: DataFrame | None, merged: DataFrame,
                  batch: DataFrame) -> DataFrame:
    """Counts after a batch: only documents the batch touches are recounted.

    Their (day, type) under the old latest rows is subtracted and under the new
    ones added, so a late row moves a document between days or types without
    recounting anything else.
    """
    touched = batch.select(KEY).distinct()
    cols = ["recorded_filed", "doc_type"]
    new = _per_day(document_attributes(merged.join(touched, KEY, "left_semi"), cols), 1)
    parts = [new]
    if stored is not None:
        parts.append(_per_day(document_attributes(stored.join(touched, KEY, "left_semi"), cols), -1))
    if counts is not None:
        parts.append(counts)
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return (combined.groupBy("day", "doc_type").agg(F.sum("documents").cast("bigint").alias("documents"))
            .where(F.col("documents") > 0))


def run_daily_recordings_stream(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain ``<root>/latest_master`` and ``<root>/daily_recordings`` from master snapshots landed under ``landing``."""
    latest_table = VersionedTable(spark, f"{root}/latest_master")
    counts_table = VersionedTable(spark, f"{root}/daily_recordings")

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = latest_table.base_for(batch_id)
        merged = merge_latest(stored, batch)
        latest_table.write(merged, batch_id)
        merged = latest_table.read_version(batch_id)
        counts_table.write(update_counts(counts_table.base_for(batch_id), stored, merged, batch), batch_id)

    stream = file_reader(spark, schema, max_files_per_trigger).parquet(landing)
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    current = counts_table.current()
    return current if current is not None else spark.createDataFrame([], COUNTS_SCHEMA)
