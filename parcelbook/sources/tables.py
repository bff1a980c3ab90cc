"""Reading the stored register tables by name, and replacing stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every query
    built on top of it.
    """
    return spark.read.parquet(table_path(root, name))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and its path type; they reach every store that Spark reads."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    files, path = _file_system(spark, table_path(root, name))
    return files.exists(path(table_path(root, name)))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one store; ``target`` must not exist."""
    files, path = _file_system(spark, source)
    files.mkdirs(path(target).getParent())
    if files.exists(path(target)) or not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def replace_table(df: DataFrame, root: str, name: str, *partition_by: str) -> DataFrame:
    """Store ``df`` as ``<root>/<name>.parquet``, replacing the old table.

    The new table is written in full under ``<root>/_new`` first, so a write
    that fails leaves the old one as it was, and ``df`` may read it. The old
    table is kept under ``<root>/_replaced``; remove it there when nothing
    reads it any more. Returns the stored table.
    """
    spark, run, path = df.sparkSession, uuid.uuid4().hex, table_path(root, name)
    new, old = table_path(f"{root.rstrip('/')}/_new", f"{name}-{run}"), table_path(f"{root.rstrip('/')}/_replaced", f"{name}-{run}")
    df.write.partitionBy(*partition_by).parquet(new)
    replaces = table_exists(spark, root, name)
    if replaces:
        move(spark, path, old)
    try:
        move(spark, new, path)
    except Exception:
        if replaces:
            move(spark, old, path)
        raise
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a query result as CSV files with a header line into ``path``, which must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def write_snapshot(df: DataFrame, root: str, snapshot: str) -> None:
    """Keep ``df`` under ``<root>/snapshot=<snapshot>``, leaving other snapshots as they are.

    Dynamic partition overwrite replaces only this snapshot, so earlier
    publications stay archived under their own dates.
    """
    from pyspark.sql import functions as F

    (df.withColumn("snapshot", F.lit(snapshot)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(root))
