"""Loading the landed exports: cleanse, quarantine, type, budget and store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelbook.operators import versions
from parcelbook.plans.register import Register
from parcelbook.session import warehouse_root
from parcelbook.sources import exports
from parcelbook.sources.schemas import FAMILIES, REGISTER_ENTITIES, REGISTER_LAYOUTS
from parcelbook.sources.tables import replace_table

REGISTER_TABLES = tuple(f"{f}_{e}" for f in FAMILIES for e in REGISTER_ENTITIES)
DEFAULT_MAX_BAD = 1

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("files", T.LongType()),
    T.StructField("data_lines", T.LongType()), T.StructField("dropped", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("accepted", T.LongType()),
    T.StructField("status", T.StringType())])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Register(spark, root).raw("export_lines")


def cleanse_exports(spark: SparkSession, root: str, stage_to: str | None = None) -> DataFrame:
    """Every data line of every finished export with its fate: kept, or dropped with a reason.

    Also stages the kept lines per export as gzip CSV with the header first,
    and the dropped lines with their reason, in a new run folder under
    ``stage_to`` (default: ``staged_exports`` in the warehouse folder).
    """
    lines = _lines(spark, root)
    target = stage_to or f"{warehouse_root(spark)}/staged_exports"
    stage_cleansed(lines, target)
    return exports.cleanse(lines)


def stage_cleansed(lines: DataFrame, path: str) -> str:
    """Stage each finished export's header and kept lines as gzip CSV, and its dropped lines with their reason.

    Each call writes a new folder ``<path>/run=<id>`` and returns it; nothing
    already under ``path`` is touched. Kept lines go to
    ``<run folder>/kept/file=<export>/part-*.csv.gz``. Lines are
    range-partitioned by (export, line number) and sorted within each part, so
    one export may span several parts, read in part order, with its header
    first in the first part; no export is gathered in one task. Dropped lines
    go to ``<path>/dropped`` with their reason.
    """
    run = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    cleansed = exports.cleanse(lines)
    headers = exports.finished(lines).where(F.col("line_no") == 1).select("file", "line_no",
                                                                         F.regexp_replace("line", "\r$", "").alias("value"))
    kept = cleansed.where(F.col("kept")).select("file", "line_no", F.col("cleaned").alias("value"))
    staged = headers.unionByName(kept)
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (staged.repartitionByRange(parts, "file", "line_no").sortWithinPartitions("file", "line_no").drop("line_no")
     .write.partitionBy("file").option("compression", "gzip").text(f"{run}/kept"))
    cleansed.where(~F.col("kept")).select("file", "line_no", "reason", "cleaned").write.parquet(f"{run}/dropped")
    return run


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Register export lines that survive cleansing but do not parse into their declared schema."""
    cleansed = exports.cleanse(_lines(spark, root))
    staged = exports.classify_register(cleansed)
    return staged.where(F.col("reason").isNotNull()).select("table_name", "file", "line_no", "reason",
                                                            "bad_column", F.col("cleaned").alias("line"))


def load_real_master(spark: SparkSession, root: str) -> DataFrame:
    """Typed real master rows parsed from the landed exports, without the bad-record budget."""
    return exports.load_table(exports.cleanse(_lines(spark, root)), "real_master")


def load_real_parties(spark: SparkSession, root: str) -> DataFrame:
    """Typed real party rows parsed from the landed exports, without the bad-record budget."""
    return exports.load_table(exports.cleanse(_lines(spark, root)), "real_parties")


def load_codes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store each of the five landed code exports as a typed code table, and return all their rows."""
    stored = write_codes(exports.load_codes(exports.cleanse(_lines(spark, root))), warehouse or warehouse_root(spark))
    return reduce(DataFrame.unionByName, stored.values())


def write_codes(codes: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Store one ``code_<export>`` table per code export, replacing the old ones."""
    return {f"code_{name}": replace_table(codes.where(F.col("code_table") == name), warehouse, f"code_{name}")
            for name in ("document_control", "ucc_collateral", "property_types", "states", "country")}


def pending_exports(spark: SparkSession, root: str, loaded: Iterable[str] | DataFrame = ()) -> DataFrame:
    """Finished export files not loaded yet, with their table and data-line count.

    ``loaded`` is a list of file names or a one-column DataFrame of them; a
    DataFrame is anti-joined, so the list of loaded files may be any size.
    """
    files = (exports.finished(_lines(spark, root)).groupBy("file")
             .agg((F.count(F.lit(1)) - 1).alias("data_lines")))
    if isinstance(loaded, DataFrame):
        files = files.join(loaded.toDF("file"), "file", "left_anti")
    else:
        names = list(loaded)
        if names:
            files = files.where(~F.col("file").isin(*names))
    return files.select("file", exports.table_of(F.col("file")).alias("table_name"), "data_lines")


def register_load_report(lines: DataFrame, classified: DataFrame, max_bad: int = DEFAULT_MAX_BAD) -> DataFrame:
    """Per register table: files, data lines, dropped, rejected, accepted and the budget verdict."""
    finished = exports.finished(lines).withColumn("table_name", exports.table_of(F.col("file")))
    files = (finished.groupBy("table_name")
             .agg(F.count_distinct("file").alias("files"), F.count_if(F.col("line_no") > 1).alias("data_lines")))
    cleansed = exports.cleanse(lines).withColumn("table_name", exports.table_of(F.col("file")))
    dropped = cleansed.where(~F.col("kept")).groupBy("table_name").agg(F.count(F.lit(1)).alias("dropped"))
    per_file = (classified.groupBy("table_name", "file")
                .agg(F.count_if(F.col("reason").isNotNull()).alias("__rej"),
                     F.count_if(F.col("reason").isNull()).alias("__acc")))
    per_table = per_file.groupBy("table_name").agg(
        F.sum("__rej").alias("rejected"), F.sum("__acc").alias("accepted"),
        F.max(F.col("__rej") > max_bad).alias("__over"))
    names = lines.sparkSession.createDataFrame([(t,) for t in REGISTER_TABLES], "table_name string")
    out = names.join(files, "table_name", "left").join(dropped, "table_name", "left").join(per_table, "table_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "table_name", F.coalesce("files", zero).alias("files"), F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("dropped", zero).alias("dropped"), F.coalesce("rejected", zero).cast("bigint").alias("rejected"),
        F.coalesce("accepted", zero).cast("bigint").alias("accepted"),
        F.when(F.coalesce("__over", F.lit(False)), "failed").otherwise("loaded").alias("status"))


def run_register_load(lines: DataFrame, warehouse: str, max_bad: int = DEFAULT_MAX_BAD) -> DataFrame:
    """Load the ten register exports into typed tables under ``warehouse``; return the load report.

    The landed lines are cleansed and classified once and staged, partitioned
    by table, under a fresh folder of this run; the report is computed from
    the staged lines, every table within budget is written (replacing the old
    one), a table over budget keeps its previous contents, and all rejects go
    to the ``register_rejects`` quarantine table.
    """
    spark = lines.sparkSession
    stage = f"{warehouse}/_staging/{uuid.uuid4().hex}"
    classified = exports.classify_register(exports.cleanse(lines))
    classified.write.partitionBy("table_name").parquet(stage)
    staged = spark.read.parquet(stage)
    report_rows = register_load_report(lines, staged, max_bad).collect()
    for row in report_rows:
        if row.status == "loaded":
            layout = REGISTER_LAYOUTS[row.table_name]
            replace_table(exports.typed_rows(staged.where(F.col("table_name") == row.table_name), layout),
                          warehouse, row.table_name)
    replace_table(staged.where(F.col("reason").isNotNull())
                  .select("table_name", "file", "line_no", "reason", "bad_column", F.col("cleaned").alias("line")),
                  warehouse, "register_rejects")
    return spark.createDataFrame(report_rows, REPORT_SCHEMA)


def load_register(spark: SparkSession, root: str, max_bad: int = DEFAULT_MAX_BAD,
                  warehouse: str | None = None) -> DataFrame:
    """Load the ten register exports with a per-file bad-record budget and report each table's outcome."""
    return run_register_load(_lines(spark, root), warehouse or warehouse_root(spark), max_bad)


def _latest_remarks(spark: SparkSession, root: str) -> DataFrame:
    """Remark lines of both families, loaded from the landed exports, at each document's newest version."""
    cleansed = exports.cleanse(_lines(spark, root))
    frames = [versions.latest(exports.load_table(cleansed, f"{family}_remarks"))
              .select(F.lit(family).alias("family"), "*") for family in FAMILIES]
    return reduce(DataFrame.unionByName, frames)


def latest_remarks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store ``latest_real_remarks`` and ``latest_personal_remarks``, and return the rows of both with their family."""
    target = warehouse or warehouse_root(spark)
    remarks = _latest_remarks(spark, root)
    stored = [replace_table(remarks.where(F.col("family") == f).drop("family"), target, f"latest_{f}_remarks")
              .select(F.lit(f).alias("family"), "*") for f in FAMILIES]
    return reduce(DataFrame.unionByName, stored)


def remarks_text(spark: SparkSession, root: str) -> DataFrame:
    """Each document's latest remark lines joined into one text, in line-number order.

    Line numbers are text; all-digit ones sort as whole numbers (by length
    without leading zeros, then digits, so any length works), the rest after
    them as text. A document has a handful of remark lines, so they are
    gathered per document and sorted there.
    """
    remarks = _latest_remarks(spark, root)
    nbr = F.col("remark_line_nbr")
    digits = nbr.rlike("^[0-9]+$")
    stripped = F.regexp_replace(nbr, "^0+", "")
    key = F.struct((~digits).alias("k0"), F.when(digits, F.length(stripped)).alias("k1"),
                   F.when(digits, stripped).alias("k2"), nbr.alias("k3"), F.col("remark_text_line").alias("text"))
    grouped = remarks.groupBy("family", "document_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("remark_text_line").alias("__texts"),
        F.array_sort(F.collect_list(key)).alias("__parts"))
    text = F.array_join(F.transform("__parts", lambda p: p["text"]), " ")
    return grouped.select("family", "document_id", "lines",
                          F.when(F.col("__texts") > 0, text).alias("text"))


# DuckDB statements of the same results, over the stored tables.
CLEANSE_EXPORTS_SQL = r"""WITH c AS (SELECT file, line_no,
  regexp_replace(regexp_replace(line, '\r$', ''), ',([0-9]{2})/([0-9]{2})/([0-9]{4})', ',\3-\1-\2 00:00:00', 'g')
    AS cleaned
  FROM export_lines WHERE suffix(file, '.csv.gz') AND line_no > 1),
r AS (SELECT *, CASE WHEN contains(cleaned, '0200-02-29') THEN 'impossible_date'
  WHEN contains(cleaned, '""') THEN 'doubled_quote'
  WHEN NOT regexp_matches(cleaned, '^[0-9A-Z]') THEN 'bad_start' END AS reason FROM c)
SELECT file, line_no, reason IS NULL AS kept, reason, cleaned FROM r"""

PENDING_EXPORTS_SQL = r"""SELECT file,
  CASE WHEN split_part(file, '/', 1) = 'code' THEN 'code_' || regexp_extract(file, '([^/]+)\.csv\.gz$', 1)
       ELSE split_part(file, '/', 1) || '_' || split_part(file, '/', 2) END AS table_name,
  count(*) - 1 AS data_lines
FROM export_lines WHERE suffix(file, '.csv.gz') GROUP BY file"""
