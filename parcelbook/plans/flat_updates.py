"""Keeping the stored flat table current by replacing only the documents that changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.operators import flatten
from parcelbook.operators.versions import KEY, VERSION, latest
from parcelbook.plans.register import Register
from parcelbook.session import stored, warehouse_root
from parcelbook.sources.tables import read_table, replace_table, table_path

FLAT_TABLE = "real_flat_by_year"
REAL_TABLES = ("real_master", "real_legals", "real_parties", "real_references")
YEAR = "id_year"  # document ids begin with their year, or with FT_ and a digit


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn(YEAR, F.concat(F.lit("y"), F.left(KEY, F.lit(4))))  # read back as text, never as a number


def store_flat(flat: DataFrame, warehouse: str) -> DataFrame:
    """Store a flat table in parts by the year in the document ids, replacing the old one."""
    return replace_table(_with_year(flat).repartition(YEAR, F.pmod(F.xxhash64(KEY), F.lit(8))), warehouse, FLAT_TABLE, YEAR)


def replace_documents(spark: SparkSession, warehouse: str, changed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Put ``rebuilt`` in place of all rows of the ``changed`` documents in the stored flat table.

    Only the parts that hold a changed document are written; rows of other
    documents in them are copied as they stand. New parts are complete before
    they take the place of the old ones.
    """
    flat = read_table(spark, warehouse, FLAT_TABLE)
    years = [r[0] for r in _with_year(changed).select(YEAR).distinct().collect()]  # a few dozen at most
    kept = flat.where(F.col(YEAR).isin(years)).join(changed.select(KEY), KEY, "left_anti").select(*flat.columns)
    parts = kept.unionByName(_with_year(rebuilt))  # Spark replaces parts last, when it has read all rows
    (parts.repartition(YEAR, F.pmod(F.xxhash64(KEY), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(YEAR).parquet(table_path(warehouse, FLAT_TABLE)))
    return read_table(spark, warehouse, FLAT_TABLE)


def update_real_flat(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored flat table from the snapshots before the newest up to the newest one.

    Stores the flat table of all earlier snapshots, then rebuilds and replaces
    the documents that have a row of the newest snapshot in any of the four
    tables. One row per changed document with rows before or after:
    ``change`` (added or replaced), ``rows_before`` and ``rows_after``.
    """
    target = warehouse or warehouse_root(spark)
    reg = Register(spark, root)
    tables = {name: reg.raw(name) for name in REAL_TABLES}
    newest = reduce(DataFrame.unionByName, [t.agg(F.max(VERSION).alias("v")) for t in tables.values()]).agg(F.max("v")).first()[0]

    def flat(rows: dict[str, DataFrame]) -> DataFrame:
        return flatten.flatten_real(*[latest(rows[name]) for name in REAL_TABLES], reg.parcels(), reg.codes())

    before = store_flat(flat({name: t.where(F.col(VERSION) < F.lit(newest)) for name, t in tables.items()}), target)
    changed = (reduce(DataFrame.unionByName, [t.where(F.col(VERSION) == F.lit(newest)).select(KEY) for t in tables.values()])
               .where(F.col(KEY).isNotNull()).distinct().transform(stored))
    rebuilt = flat({name: t.join(changed, KEY, "left_semi") for name, t in tables.items()})
    counts = before.join(changed, KEY, "left_semi").groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_before")).transform(stored)
    updated = replace_documents(spark, target, changed, rebuilt)
    after = updated.join(changed, KEY, "left_semi").groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_after")).transform(stored)
    zero = F.lit(0).cast("bigint")
    return counts.join(after, KEY, "full").select(
        KEY, F.when(F.col("rows_before").isNull(), "added").otherwise("replaced").alias("change"),
        F.coalesce("rows_before", zero).alias("rows_before"), F.coalesce("rows_after", zero).alias("rows_after"))
