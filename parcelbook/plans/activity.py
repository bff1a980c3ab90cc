"""Party, filing and recording activity reports over the latest register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.functions.dates import year_of
from parcelbook.functions.text import canonical_text, normalize_name
from parcelbook.operators import documents as docs
from parcelbook.operators.joins import code_table
from parcelbook.operators.versions import KEY, document_attributes
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register


def _latest_documents(reg: Register, family: str) -> DataFrame:
    return reg.latest(f"{family}_master").select(KEY).distinct()


def top_parties(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most frequent party names (normalised) across latest real-property documents.

    A global top-k: each task keeps its best ``top`` names and only those are
    merged, so the full name list is never sorted.
    """
    reg = Register(spark, root)
    pairs = (reg.latest("real_parties").select(normalize_name("name").alias("name"), KEY)
             .where(F.col("name").isNotNull()).distinct()
             .join(_latest_documents(reg, "real"), KEY, "left_semi"))
    counts = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("documents"))
    best = counts.orderBy(F.col("documents").desc(), F.col("name")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.col("documents").desc(), F.col("name")))
                       .cast("bigint").alias("rank"), "name", "documents")


def ucc_filings_by_collateral(spark: SparkSession, root: str) -> DataFrame:
    """UCC filings and amounts per collateral type and filing year."""
    reg = Register(spark, root)
    filings = document_attributes(reg.latest("personal_master"), ["collateral", "recorded_filed", "doc_amount"])
    grouped = (filings.groupBy("collateral", year_of(F.col("recorded_filed")).alias("year"))
               .agg(F.count(F.lit(1)).alias("filings"), F.sum("doc_amount").alias("total_amount")))
    names = (code_table(reg.codes(), "ucc_collateral", "description")
                                 .withColumnRenamed("code", "collateral"))
    return grouped.join(names, "collateral", "left").select("collateral", "description", "year", "filings",
                                                              "total_amount")


def recordings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Documents recorded per month and document type, for both register families."""
    reg = Register(spark, root)
    frames = [document_attributes(reg.latest(f"{family}_master"), ["doc_type", "recorded_filed"])
              .withColumn("family", F.lit(family)) for family in ("real", "personal")]
    documents = reduce(DataFrame.unionByName, frames)
    return (documents.groupBy("family", F.trunc(F.col("recorded_filed"), "month").alias("month"), "doc_type")
            .agg(F.count(F.lit(1)).alias("documents")))


def blanket_documents(spark: SparkSession, root: str, min_lots: int = 100) -> DataFrame:
    """Latest real documents naming at least ``min_lots`` distinct lots, with type and amount."""
    reg = Register(spark, root)
    lots = (reg.latest("real_legals").select(KEY, *docs.LOT_KEY).distinct()
            .groupBy(KEY).agg(F.count(F.lit(1)).alias("lots")).where(F.col("lots") >= min_lots))
    attrs = document_attributes(reg.latest("real_master"), ["doc_type", "doc_amount"])
    return lots.join(attrs, KEY, "left").select(KEY, "lots", "doc_type", "doc_amount")


def self_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Deeds where one normalised name is both a seller and a buyer."""
    reg = Register(spark, root)
    deed_ids = docs.documents_of_type(reg.latest("real_master"), "DEED", "DEEDO")
    names = (reg.latest("real_parties").where(F.col("party_type").isin(1, 2))
             .select(KEY, "party_type", normalize_name("name").alias("name")).where(F.col("name").isNotNull())
             .join(deed_ids, KEY, "left_semi"))
    both = names.groupBy(KEY, "name").agg(F.count_if(F.col("party_type") == 1).alias("__s"),
                                          F.count_if(F.col("party_type") == 2).alias("__b"))
    return both.where((F.col("__s") > 0) & (F.col("__b") > 0)).select(KEY, "name")


def documents_naming_party(spark: SparkSession, root: str, name_part: str = "holdings") -> DataFrame:
    """Documents of either family naming a party whose name contains a text, ignoring case and spacing."""
    reg = Register(spark, root)
    needle = F.lit(canonical_text(name_part))
    frames = []
    for family in ("real", "personal"):
        attrs = document_attributes(reg.latest(f"{family}_master"), ["doc_type", "recorded_filed"])
        names = (reg.latest(f"{family}_parties")
                 .select(KEY, "party_type", normalize_name("name").alias("name"))
                 .where(F.col("name").contains(needle)).distinct())
        frames.append(names.join(attrs, KEY).select(F.lit(family).alias("family"), KEY, "party_type", "name",
                                                     "doc_type", "recorded_filed"))
    return reduce(DataFrame.unionByName, frames)


# DuckDB statements of the same results, over the stored tables.
_PNAME = sql_text.normalized("name")
TOP_PARTIES_SQL = f"""WITH pairs AS (SELECT DISTINCT {_PNAME} AS name, document_id
  FROM {sql_text.latest_rows('real_parties')}
  WHERE document_id IN (SELECT document_id FROM {sql_text.latest_rows('real_master')}) AND {_PNAME} IS NOT NULL),
c AS (SELECT name, count(*) AS documents FROM pairs GROUP BY name)
SELECT * FROM (SELECT row_number() OVER (ORDER BY documents DESC, name)::BIGINT AS rank, name, documents FROM c)
WHERE rank <= 20"""

UCC_FILINGS_BY_COLLATERAL_SQL = f"""WITH f AS {sql_text.attributes('personal_master',
                                                                ['collateral', 'recorded_filed', 'doc_amount'])}
SELECT f.collateral, u.description, year(f.recorded_filed)::BIGINT AS year, count(*) AS filings,
  sum(f.doc_amount) AS total_amount
FROM f LEFT JOIN (SELECT code, description FROM code_lookups WHERE code_table = 'ucc_collateral') u
  ON u.code = f.collateral
GROUP BY ALL"""

RECORDINGS_BY_MONTH_SQL = " UNION ALL ".join(
    f"""SELECT '{fam}' AS family, date_trunc('month', recorded_filed)::DATE AS month, doc_type, count(*) AS documents
FROM {sql_text.attributes(f'{fam}_master', ['doc_type', 'recorded_filed'])} GROUP BY ALL"""
    for fam in ("real", "personal"))

BLANKET_DOCUMENTS_SQL = f"""WITH l AS (SELECT document_id, count(DISTINCT (borough, block, lot)) AS lots
  FROM {sql_text.latest_rows('real_legals')} GROUP BY document_id HAVING count(DISTINCT (borough, block, lot)) >= 100)
SELECT l.document_id, l.lots, a.doc_type, a.doc_amount
FROM l LEFT JOIN {sql_text.attributes('real_master', ['doc_type', 'doc_amount'])} a USING (document_id)"""

SELF_TRANSFERS_SQL = f"""WITH n AS (SELECT document_id, party_type, {_PNAME} AS name
  FROM {sql_text.latest_rows('real_parties')}
  WHERE party_type IN (1, 2) AND document_id IN
    (SELECT document_id FROM {sql_text.latest_rows('real_master')} WHERE doc_type IN ('DEED', 'DEEDO')))
SELECT document_id, name FROM n WHERE name IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE party_type = 1) > 0 AND count(*) FILTER (WHERE party_type = 2) > 0"""

DOCUMENTS_NAMING_PARTY_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{fam}' AS family, p.document_id, p.party_type, {sql_text.normalized('p.name')} AS name,
  a.doc_type, a.recorded_filed
FROM {sql_text.latest_rows(f'{fam}_parties')} p
  JOIN {sql_text.attributes(f'{fam}_master', ['doc_type', 'recorded_filed'])} a USING (document_id)
WHERE contains({sql_text.normalized('p.name')}, {sql_text.normalized("'holdings'")})"""
    for fam in ("real", "personal"))
