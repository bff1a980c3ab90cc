"""Data-quality reports: profiles, repeats, orphans, undefined codes and version skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.operators import documents as docs
from parcelbook.operators.versions import KEY, VERSION
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register
from parcelbook.sources.schemas import REGISTER_LAYOUTS, VERSIONED_TABLES

FAMILIES = ("real", "personal")
CHILD_TABLES = tuple(f"{f}_{e}" for f in FAMILIES for e in ("legals", "parties", "references"))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Latest references pointing to a document id absent from the same family's master (any version)."""
    reg = Register(spark, root)
    frames = []
    for family in FAMILIES:
        known = reg.raw(f"{family}_master").select(F.col(KEY).alias("reference_by_doc_id")).distinct()
        refs = reg.latest(f"{family}_references").where(F.col("reference_by_doc_id").isNotNull())
        frames.append(refs.join(known, "reference_by_doc_id", "left_anti")
                      .select(F.lit(family).alias("family"), KEY, "reference_by_doc_id", "reference_by_crfn"))
    return reduce(DataFrame.unionByName, frames)


def unmatched_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots named by latest legals of either family that have no parcel row, with how many documents name them."""
    reg = Register(spark, root)
    named = reduce(DataFrame.unionByName, [
        reg.latest(f"{family}_legals").select(*docs.LOT_KEY, F.lit(family).alias("family"), KEY)
        for family in FAMILIES])
    parcels = reg.parcels().select(F.col("BoroCode").alias("borough"), F.col("Block").alias("block"),
                                   F.col("Lot").alias("lot"))
    return (named.join(parcels, docs.LOT_KEY, "left_anti")
            .groupBy(*docs.LOT_KEY).agg(F.count_distinct("family", KEY).alias("documents")))


# (code table, register table, column) checked by undefined_codes.
CODE_CHECKS = (
    ("document_control", "real_master", "doc_type"),
    ("document_control", "personal_master", "doc_type"),
    ("property_types", "real_legals", "property_type"),
    ("property_types", "personal_legals", "property_type"),
    ("ucc_collateral", "personal_master", "collateral"),
)


def undefined_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code values used by latest register rows that the code tables do not define, with row counts."""
    reg = Register(spark, root)
    used = reduce(DataFrame.unionByName, [
        reg.latest(table).where(F.col(column).isNotNull())
        .select(F.lit(code_table).alias("code_table"), F.col(column).alias("code"))
        for code_table, table, column in CODE_CHECKS])
    defined = reg.codes().select("code_table", "code")
    return (used.join(defined, ["code_table", "code"], "left_anti")
            .groupBy("code_table", "code").agg(F.count(F.lit(1)).alias("rows")))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and exact distinct-value counts for every column of the eight versioned tables.

    Each table is unpivoted to (column, value) pairs and grouped by pair first,
    so map-side combining removes repeats before anything is shuffled; values
    are compared as text, which is exact for these types.
    """
    reg = Register(spark, root)
    frames = []
    for table in VERSIONED_TABLES:
        df = reg.raw(table)
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
        ])).alias("cell")).select("cell.*")
        per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_value.groupBy("column_name").agg(
            F.sum("__n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, frames)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each versioned table repeat another row exactly (NULL equal to NULL)."""
    reg = Register(spark, root)
    frames = []
    for table in VERSIONED_TABLES:
        df = reg.raw(table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("__n") > 1).alias("repeated_groups"),
        ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups"))
    return reduce(DataFrame.unionByName, frames)


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose document has no master row at any version, per child table."""
    reg = Register(spark, root)
    frames = []
    for table in CHILD_TABLES:
        family = table.split("_")[0]
        masters = reg.raw(f"{family}_master").select(KEY).distinct()
        orphans = reg.raw(table).join(masters, KEY, "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("documents"))
                      .select(F.lit(table).alias("table_name"), "rows", "documents"))
    return reduce(DataFrame.unionByName, frames)


def version_skew_documents(spark: SparkSession, root: str) -> DataFrame:
    """Real documents whose newest child rows carry another version than their newest master row."""
    reg = Register(spark, root)
    master = reg.raw("real_master").groupBy(KEY).agg(F.max(VERSION).alias("master_version"))
    frames = []
    for child in ("legals", "parties", "references"):
        versions = reg.raw(f"real_{child}").groupBy(KEY).agg(F.max(VERSION).alias("child_version"))
        frames.append(master.join(versions, KEY).where(F.col("master_version") != F.col("child_version"))
                      .select(KEY, F.lit(child).alias("child"), "master_version", "child_version",
                              F.when(F.col("child_version") < F.col("master_version"), "older")
                              .otherwise("newer").alias("relation")))
    return reduce(DataFrame.unionByName, frames)


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per real document: number of versions, first and last, rows, and whether the amount changed."""
    master = Register(spark, root).raw("real_master")
    return master.groupBy(KEY).agg(
        F.count_distinct(VERSION).alias("versions"), F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("last_version"), F.count(F.lit(1)).alias("rows"),
        ((F.count_distinct("doc_amount") + F.max(F.col("doc_amount").isNull().cast("int"))) > 1)
        .alias("amount_changed"))


# Master fields compared between consecutive versions, in output (name) order.
COMPARED_FIELDS = sorted(["crfn", "borough", "doc_type", "doc_date", "doc_amount", "recorded_filed",
                          "modified_date", "reel_year", "reel_nbr", "reel_pg", "percent_transferred"])


def master_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each later version of a real document, the master fields that changed from the previous one.

    Rows are first reduced to one per (document, version); the window then
    orders versions of a document, a handful at most.
    """
    master = Register(spark, root).raw("real_master").where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    row = F.struct(*[F.col(c) for c in master.columns if c not in (KEY, VERSION)])
    per_version = master.groupBy(KEY, VERSION).agg(F.count_distinct(row).alias("__rows"), F.max(row).alias("__row"))
    order = Window.partitionBy(KEY).orderBy(VERSION)
    seq = per_version.select(
        KEY, VERSION, "__rows", "__row",
        F.lag(VERSION).over(order).alias("previous_version"),
        F.lag("__rows").over(order).alias("__prev_rows"),
        F.lag("__row").over(order).alias("__prev"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"__row.{c}").eqNullSafe(F.col(f"__prev.{c}")), F.lit(c)) for c in COMPARED_FIELDS]))
    return (seq.where(F.col("previous_version").isNotNull() & (F.col("__rows") == 1) & (F.col("__prev_rows") == 1))
            .select(KEY, F.col(VERSION).alias("version"), "previous_version", changed.alias("changed_columns")))


# DuckDB statements of the same results, over the stored tables.
DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{fam}' AS family, document_id, reference_by_doc_id, reference_by_crfn
FROM {sql_text.latest_rows(f'{fam}_references')}
WHERE reference_by_doc_id IS NOT NULL AND reference_by_doc_id NOT IN
  (SELECT document_id FROM {fam}_master WHERE document_id IS NOT NULL)""" for fam in FAMILIES)

UNMATCHED_LOTS_SQL = f"""WITH n AS (SELECT borough, block, lot, 'real' AS family, document_id
  FROM {sql_text.latest_rows('real_legals')}
  UNION ALL SELECT borough, block, lot, 'personal', document_id FROM {sql_text.latest_rows('personal_legals')})
SELECT borough, block, lot, count(DISTINCT (family, document_id)) AS documents FROM n
WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.BoroCode = n.borough AND p.Block = n.block AND p.Lot = n.lot)
GROUP BY ALL"""

UNDEFINED_CODES_SQL = "WITH u AS (" + " UNION ALL ".join(
    f"SELECT '{ct}' AS code_table, {col} AS code FROM {sql_text.latest_rows(t)} WHERE {col} IS NOT NULL"
    for ct, t, col in CODE_CHECKS) + """)
SELECT code_table, code, count(*) AS rows FROM u
WHERE NOT EXISTS (SELECT 1 FROM code_lookups c WHERE c.code_table = u.code_table AND c.code = u.code)
GROUP BY ALL"""

ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT document_id) AS documents FROM {t} c
WHERE NOT EXISTS (SELECT 1 FROM {t.split('_')[0]}_master m WHERE m.document_id = c.document_id)"""
    for t in CHILD_TABLES)

VERSION_SKEW_DOCUMENTS_SQL = " UNION ALL ".join(
    f"""SELECT m.document_id, '{child}' AS child, m.v AS master_version, c.v AS child_version,
  CASE WHEN c.v < m.v THEN 'older' ELSE 'newer' END AS relation
FROM (SELECT document_id, max(good_through_date) AS v FROM real_master GROUP BY ALL) m
JOIN (SELECT document_id, max(good_through_date) AS v FROM real_{child} GROUP BY ALL) c USING (document_id)
WHERE m.v <> c.v""" for child in ("legals", "parties", "references"))

VERSION_HISTORY_SQL = """SELECT document_id, count(DISTINCT good_through_date) AS versions,
  min(good_through_date) AS first_version, max(good_through_date) AS last_version, count(*) AS rows,
  count(DISTINCT coalesce(doc_amount::VARCHAR, 'null')) > 1 AS amount_changed
FROM real_master GROUP BY document_id"""

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
  (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)""" for t in VERSIONED_TABLES)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c.name}' AS column_name, count(*) AS rows, count(*) - count({c.name}) AS nulls,
  count(DISTINCT {c.name}) AS distinct_values FROM {t}""" for t in VERSIONED_TABLES for c in REGISTER_LAYOUTS[t])
