"""Estimates over the latest register: distinct parties, amount quantiles, frequent names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.dates import year_of
from parcelbook.functions.text import normalize_name
from parcelbook.operators.versions import KEY, document_attributes
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register

# Buckets of the HyperLogLog sketches, as a power of two: a standard error of
# under 1%, and exact counts while a sketch is still sparse.
SKETCH_SIZE = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_parties_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct normalised party names active per recording year.

    One HyperLogLog sketch per year, merged across tasks.
    """
    reg = Register(spark, root)
    years = document_attributes(reg.latest("real_master"), ["recorded_filed"]).select(
        KEY, year_of(F.col("recorded_filed")).alias("year"))
    pairs = (reg.latest("real_parties").select(KEY, normalize_name("name").alias("name"))
             .where(F.col("name").isNotNull()).join(years, KEY).select("year", "name"))
    return pairs.groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", SKETCH_SIZE)).alias("parties"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile document amounts per real document type."""
    attrs = document_attributes(Register(spark, root).latest("real_master"), ["doc_type", "doc_amount"])
    q = F.percentile_approx("doc_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (attrs.where(F.col("doc_amount") > 0).groupBy("doc_type")
            .agg(F.count(F.lit(1)).alias("documents"), q.alias("__q"))
            .select("doc_type", "documents", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def frequent_party_names(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Normalised party names holding at least ``min_share`` of all latest real party rows.

    Counts are exact: a grouped count per name (combined map-side), compared
    with the total row count, which joins in as a one-row side.
    """
    rows = Register(spark, root).latest("real_parties").select(normalize_name("name").alias("name"))
    total = rows.agg(F.count(F.lit(1)).alias("__n")).withColumn("__k", F.lit(1))
    counts = (rows.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("__k", F.lit(1)))
    return (counts.join(F.broadcast(total), "__k").where(F.col("rows") >= F.lit(min_share) * F.col("__n"))
            .select("name", "rows", (F.col("rows") / F.col("__n")).alias("share")))


# Exact counterparts in DuckDB; the estimates are checked against them within their error bounds.
_NAME = sql_text.normalized("p.name")
EXACT_DISTINCT_PARTIES_BY_YEAR_SQL = f"""SELECT year(a.recorded_filed)::BIGINT AS year, count(DISTINCT {_NAME}) AS parties
FROM {sql_text.latest_rows('real_parties')} p JOIN {sql_text.attributes('real_master', ['recorded_filed'])} a
  USING (document_id)
WHERE {_NAME} IS NOT NULL GROUP BY ALL"""

EXACT_AMOUNTS_SQL = f"""SELECT doc_type, doc_amount FROM {sql_text.attributes('real_master', ['doc_type', 'doc_amount'])}
WHERE doc_amount > 0"""

FREQUENT_PARTY_NAMES_SQL = f"""WITH r AS (SELECT {_NAME} AS name FROM {sql_text.latest_rows('real_parties')} p),
n AS (SELECT count(*) AS n FROM r)
SELECT name, count(*) AS rows, count(*) / any_value(n.n) AS share FROM r, n WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 0.01 * any_value(n.n)"""
