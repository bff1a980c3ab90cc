"""Watching catalogue fetches and triggering a register refresh when its date changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelbook.sources import catalog
from parcelbook.streaming.versioned import VersionedTable, file_reader

TRIGGER_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("modified", T.StringType()),
    T.StructField("stored_before", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("stored_after", T.StringType())])


def run_catalog_watch(spark: SparkSession, landing: str, schema: T.StructType, root: str, checkpoint: str,
                      on_refresh: Callable[[Row], None] | None = None,
                      identifier: str = catalog.REGISTER_DATASET,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit a refresh trigger for every fetch whose register date differs from the stored one.

    The stored date lives in a versioned one-row table under
    ``<root>/stored_date`` so it survives restarts; triggers are written to
    ``<root>/refresh_triggers`` in partitions named by batch id and handed to
    ``on_refresh`` (for instance, a function starting the refresh job) before
    the new date is stored. Fetches with an unreadable date emit nothing and keep the
    stored date. Fetches that arrive together are replayed in fetched_at
    order within their micro-batch, so batching them changes nothing.
    """
    state = VersionedTable(spark, f"{root}/stored_date")
    triggers_path = f"{root}/refresh_triggers"

    def apply(batch: DataFrame, batch_id: int) -> None:
        base = state.base_for(batch_id)
        stored = base.collect()[0].modified if base is not None else None
        decisions = catalog.refresh_decisions(catalog.last_modified(batch, identifier), stored).persist()
        emitted = decisions.where(F.col("action") == "refresh")
        (emitted.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(triggers_path))
        if on_refresh is not None:
            for row in emitted.orderBy("fetched_at").collect():
                on_refresh(row)
        last = decisions.orderBy(F.col("fetched_at").desc()).limit(1).collect()
        new_stored = last[0].stored_after if last else stored
        # The date is stored last: a failed refresh leaves it, and the batch re-runs.
        state.write(spark.createDataFrame([(new_stored,)], "modified string"), batch_id)
        decisions.unpersist()

    stream = file_reader(spark, schema, max_files_per_trigger).parquet(landing)
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    try:
        return spark.read.parquet(triggers_path).select(*TRIGGER_SCHEMA.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TRIGGER_SCHEMA)
