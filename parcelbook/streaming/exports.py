"""Continuous ingest of landed export files, each loaded exactly once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelbook.plans.ingest import REGISTER_TABLES, REPORT_SCHEMA
from parcelbook.sources import exports
from parcelbook.sources.schemas import REGISTER_LAYOUTS
from parcelbook.streaming.versioned import file_reader

EXPORT_LINES_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
                                    T.StructField("line", T.StringType())])


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def file_stats(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per finished register file: its table, data lines, dropped, rejected and accepted lines."""
    finished = exports.finished(lines)
    base = (finished.groupBy("file").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
            .withColumn("table_name", exports.table_of(F.col("file")))
            .where(F.col("table_name").isin(*REGISTER_TABLES)))
    dropped = (exports.cleanse(lines).where(~F.col("kept")).groupBy("file")
               .agg(F.count(F.lit(1)).alias("dropped")))
    verdicts = classified.groupBy("file").agg(F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                                             F.count_if(F.col("reason").isNull()).alias("accepted"))
    zero = F.lit(0).cast("bigint")
    return (base.join(dropped, "file", "left").join(verdicts, "file", "left")
            .select("table_name", "file", "data_lines", F.coalesce("dropped", zero).alias("dropped"),
                    F.coalesce("rejected", zero).alias("rejected"), F.coalesce("accepted", zero).alias("accepted")))


def ingest_report(stats: DataFrame | None, spark: SparkSession, max_bad: int) -> DataFrame:
    """The load report over every file loaded so far, as the batch load computes it."""
    names = spark.createDataFrame([(t,) for t in REGISTER_TABLES], "table_name string")
    if stats is None:
        stats = spark.createDataFrame([], "table_name string, file string, data_lines bigint, dropped bigint, "
                                          "rejected bigint, accepted bigint")
    counts = ["data_lines", "dropped", "rejected", "accepted"]
    per_file = stats.groupBy("table_name", "file").agg(*[F.sum(c).alias(c) for c in counts])  # a file may have come in parts
    per_table = per_file.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_lines").alias("data_lines"), F.sum("dropped").alias("dropped"),
        F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"),
        F.max(F.col("rejected") > max_bad).alias("__over"))
    zero = F.lit(0).cast("bigint")
    return names.join(per_table, "table_name", "left").select(
        "table_name", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                        for c in ("files", "data_lines", "dropped", "rejected", "accepted")],
        F.when(F.coalesce("__over", F.lit(False)), "failed").otherwise("loaded").alias("status"))


def run_export_ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, max_bad: int = 1) -> DataFrame:
    """Cleanse, check and load landed export files as they arrive; return the load report so far.

    Each micro-batch writes its outputs into partitions named by its batch id
    (replaced, never appended to, if the batch runs again): per-file
    statistics in ``<root>/loaded_files``, the lines seen in
    ``<root>/loaded_lines``, accepted rows of files within the bad-record
    budget in ``<root>/<table>``, rejects in ``<root>/register_rejects``. A
    line landed twice is loaded once, and an export that lands in several
    parts is loaded in full; its budget counts the parts so far, and what an
    earlier part added stays. Files still being written (``.csv``) are never
    read. A trigger takes all that has arrived.
    """
    files_path, lines_path = f"{root}/loaded_files", f"{root}/loaded_lines"

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = exports.finished(batch).dropDuplicates(["file", "line_no"])
        earlier = F.col("batch_id") < batch_id
        before, seen = _read_or_none(spark, files_path), _read_or_none(spark, lines_path)
        if seen is not None:
            lines = lines.join(seen.where(earlier).select("file", "line_no"), ["file", "line_no"], "left_anti")
        lines = lines.persist()
        classified = exports.classify_register(exports.cleanse(lines)).persist()
        stats = file_stats(lines, classified).persist()
        rejected = stats.select("file", "rejected")
        if before is not None:
            rejected = rejected.unionByName(before.where(earlier).join(stats.select("file"), "file", "left_semi").select("file", "rejected"))
        within = rejected.groupBy("file").agg(F.sum("rejected").alias("rejected")).where(F.col("rejected") <= max_bad).select("file")
        _write_partition(lines.select("file", "line_no").sort("file", "line_no"), lines_path, batch_id)
        _write_partition(stats, files_path, batch_id)
        # One row per file of this batch: only the tables they belong to get new rows.
        present = sorted({r.table_name for r in stats.select("table_name").distinct().collect()})
        for table in present:
            rows = classified.where(F.col("table_name") == table).join(within, "file", "left_semi")
            _write_partition(exports.typed_rows(rows, REGISTER_LAYOUTS[table]), f"{root}/{table}", batch_id)
        if present:
            _write_partition(classified.where(F.col("reason").isNotNull()).select(
                "table_name", "file", "line_no", "reason", "bad_column", F.col("cleaned").alias("line")),
                f"{root}/register_rejects", batch_id)
        stats.unpersist()
        classified.unpersist()
        lines.unpersist()

    stream = file_reader(spark, EXPORT_LINES_SCHEMA).parquet(landing)
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return ingest_report(_read_or_none(spark, files_path), spark, max_bad).select(*REPORT_SCHEMA.names)
