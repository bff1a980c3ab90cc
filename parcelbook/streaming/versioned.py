"""Tables rewritten once per micro-batch, safely under replays and restarts.

A stream's ``foreachBatch`` writes the table's new contents to
``<root>/v=<batch_id>`` and then records the batch id in ``<root>/_commits``.
Readers take the newest committed version. A batch that is run again after a
failure (Structured Streaming re-runs the last uncommitted batch with the same
id and the same input) starts from the newest version committed *before* its
id and overwrites its own folder, so it is applied exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").select("batch_id").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r.batch_id for r in rows})

    def version_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self._committed() if b < batch_id]
        return earlier[-1] if earlier else None

    def read_version(self, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def base_for(self, batch_id: int) -> DataFrame | None:
        """Contents as of the last batch committed before ``batch_id``; None when empty."""
        return self.read_version(self.version_before(batch_id))

    def current(self) -> DataFrame | None:
        committed = self._committed()
        return self.read_version(committed[-1]) if committed else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as the version of ``batch_id``, then commit it."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        (self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
         .write.mode("append").parquet(f"{self.root}/_commits"))


def file_reader(spark: SparkSession, schema, max_files_per_trigger: int | None = None):
    """A file stream reader; by default each trigger takes every file that has arrived.

    A cap on files per trigger bounds a batch's size. It suits jobs that give the
    same result however arrived files are grouped into micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader
