"""Keeping a latest-version table current as register snapshots stream in.

Merge rule per document: rows of a newer version replace every stored row of
the document, rows of the stored version are added (repeats kept), older rows
are ignored. That is exactly "rows at each document's greatest version over
everything seen", so the result does not depend on how snapshots are split
into micro-batches or ordered within them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelbook.operators.versions import latest
from parcelbook.streaming.versioned import VersionedTable, file_reader


def merge_latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The latest table after merging one batch of rows into it.

    Only the batch's newest rows per document take part, and the stored
    table is merged by one shuffle on the document key.
    """
    incoming = latest(batch)
    if stored is None:
        return incoming
    return latest(stored.unionByName(incoming))


def merge_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch to a versioned latest table; running it again for the same id changes nothing."""
    table.write(merge_latest(table.base_for(batch_id), batch), batch_id)


def run_latest_stream(spark: SparkSession, landing: str, schema: T.StructType, table_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every snapshot file landed under ``landing`` into the latest table at ``table_root``.

    Runs until the landed files are consumed (``availableNow``) and returns
    the stored table. Progress is checkpointed at ``checkpoint``; running
    again continues with files that arrived since.
    """
    table = VersionedTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, batch_id)

    stream = file_reader(spark, schema, max_files_per_trigger).parquet(landing)
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = table.current()
    return current if current is not None else spark.createDataFrame([], schema)
