"""Latest-version tables and version-history reports of the register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.operators import versions
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register
from parcelbook.session import warehouse_root
from parcelbook.sources.schemas import VERSIONED_TABLES
from parcelbook.sources.tables import replace_table


def write_latest(spark: SparkSession, root: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Resolve one stored table to its latest rows and store it as ``latest_<table>``.

    Returns the latest rows as computed from ``root``, not a read of the
    stored copy, so a later job replacing that copy never pulls files from
    under a frame already handed out.
    """
    latest_rows = Register(spark, root).latest(table)
    replace_table(latest_rows, warehouse or warehouse_root(spark), f"latest_{table}")
    return latest_rows


def latest_real_master(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every real-property document, ties and repeats kept; stored as latest_real_master."""
    return write_latest(spark, root, "real_master", warehouse)


def latest_real_legals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every document's lots; stored as latest_real_legals."""
    return write_latest(spark, root, "real_legals", warehouse)


def latest_real_parties(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every document's parties; stored as latest_real_parties."""
    return write_latest(spark, root, "real_parties", warehouse)


def latest_real_references(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every document's cross-references; stored as latest_real_references."""
    return write_latest(spark, root, "real_references", warehouse)


def latest_personal_master(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every UCC filing; stored as latest_personal_master."""
    return write_latest(spark, root, "personal_master", warehouse)


def latest_personal_legals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every filing's lots; stored as latest_personal_legals."""
    return write_latest(spark, root, "personal_legals", warehouse)


def latest_personal_parties(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every filing's parties; stored as latest_personal_parties."""
    return write_latest(spark, root, "personal_parties", warehouse)


def latest_personal_references(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of every filing's cross-references; stored as latest_personal_references."""
    return write_latest(spark, root, "personal_references", warehouse)


def latest_all(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store ``latest_<table>`` for the eight versioned tables; one summary row each.

    rows_in is the stored table's row count, rows_latest and documents those
    of its latest rows. Each summary is one aggregate over the table and its
    latest rows together.
    """
    target = warehouse or warehouse_root(spark)
    reg = Register(spark, root)
    summaries = []
    for table in VERSIONED_TABLES:
        latest_rows = reg.latest(table)
        replace_table(latest_rows, target, f"latest_{table}")
        tagged = (reg.raw(table).select(F.lit(True).alias("__in"), F.lit(None).cast("string").alias("__doc"))
                  .unionByName(latest_rows.select(F.lit(False).alias("__in"), F.col("document_id").alias("__doc"))))
        summaries.append(tagged.agg(
            F.count_if(F.col("__in")).alias("rows_in"),
            F.count_if(~F.col("__in")).alias("rows_latest"),
            F.count_distinct("__doc").alias("documents"),
        ).select(F.lit(table).alias("table_name"), "rows_in", "rows_latest", "documents"))
    return reduce(DataFrame.unionByName, summaries)


# DuckDB statements of the same results, over the stored tables.
_LATEST_SQL = "SELECT * FROM {rows}"
LATEST_REAL_MASTER_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("real_master"))
LATEST_REAL_LEGALS_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("real_legals"))
LATEST_REAL_PARTIES_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("real_parties"))
LATEST_REAL_REFERENCES_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("real_references"))
LATEST_PERSONAL_MASTER_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("personal_master"))
LATEST_PERSONAL_LEGALS_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("personal_legals"))
LATEST_PERSONAL_PARTIES_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("personal_parties"))
LATEST_PERSONAL_REFERENCES_SQL = _LATEST_SQL.format(rows=sql_text.latest_rows("personal_references"))
LATEST_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, count(*) AS rows_latest,"
    f" count(DISTINCT document_id) AS documents FROM {sql_text.latest_rows(t)}"
    for t in VERSIONED_TABLES)
