"""What lots are worth: comparable sales, learned deed prices and a repeat-sales index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.dates import year_of
from parcelbook.operators.documents import LOT_KEY
from parcelbook.operators.sales import earlier_sales_nearby, sale_time, single_parcels
from parcelbook.plans.market import REPEAT_SALES_SQL, repeat_sales
from parcelbook.plans.register import Register

MIN_AMOUNT = 1000  # less is a gift or a transfer in name only
SIZES = ("BldgArea", "LotArea", "AssessTot", "NumFloors", "UnitsTotal")
PLACES = ("XCoord", "YCoord", "YearBuilt")


def comparable_sales(spark: SparkSession, root: str, radius: int = 1000, days: int = 365, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """For every sale, how many sales lay near it in the year before, and their median price per square foot.

    A sale needs a price of at least ``min_amount`` and a parcel row with a
    building area and coordinates. Other sales of the same lot count too.
    """
    reg = Register(spark, root)
    lots = single_parcels(reg.parcels(), "BldgArea", "XCoord", "YCoord").where("BldgArea > 0 AND XCoord > 0 AND YCoord > 0")
    sales = (reg.raw("deed_prices").where(F.col("doc_amount") >= min_amount).join(lots, LOT_KEY)
             .select(F.col("deed_id").alias("id"), F.col("XCoord").alias("x"), F.col("YCoord").alias("y"),
                     sale_time(F.col("recorded_filed")).alias("at"), (F.col("doc_amount") / F.col("BldgArea")).alias("price")))
    return earlier_sales_nearby(sales, radius, days).select(
        F.col("id").alias("deed_id"), F.col("price").alias("price_per_sqft"), "comparables", F.col("median").alias("median_price_per_sqft"))


@dataclass(frozen=True)
class PriceModel:
    """A price as a product of powers of a lot's sizes and a steady yearly rise, corrected by trees for place, age and market."""

    trend: PipelineModel
    correction: GBTRegressionModel

    def value(self, deeds: DataFrame) -> DataFrame:
        """``deeds``, as made by ``_with_features``, with ``valued_amount``."""
        corrected = self.correction.transform(self.trend.transform(deeds).withColumnRenamed("prediction", "__trend"))
        kept = [c for c in deeds.columns if not c.startswith("__")]
        return corrected.select(*kept, F.exp(F.col("__trend") + F.col("prediction")).alias("valued_amount"))


def _with_features(deeds: DataFrame, parcels: DataFrame) -> DataFrame:
    """Deeds of lots with one parcel row, and what the model reads; unknown sizes, places and ages count as 0."""
    joined = deeds.join(single_parcels(parcels, *SIZES, *PLACES), LOT_KEY)
    year = F.datediff("recorded_filed", F.lit("2000-01-01")) / 365.25
    known = {c: F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in (*SIZES, *PLACES)}
    return joined.select(*deeds.columns, year.alias("__year"), *[F.log1p(known[c]).alias(f"__{c}") for c in SIZES],
                         *[known[c].alias(f"__{c}") for c in PLACES])


def fit_prices(sales: DataFrame, trees: int = 20) -> PriceModel:
    """Learn from ``sales`` (as made by ``_with_features``), all with a ``doc_amount``.

    The trend is fitted with Huber's loss, and the trees see errors of at most
    a factor of e, so that amounts with a digit too many hardly count.
    """
    known = sales.withColumn("__log", F.log("doc_amount"))
    sizes = [f"__{c}" for c in SIZES]
    trend = Pipeline(stages=[
        OneHotEncoder(inputCols=["borough"], outputCols=["__borough"], handleInvalid="keep"),
        VectorAssembler(inputCols=["__year", "__borough", *sizes], outputCol="__sizes"),
        LinearRegression(featuresCol="__sizes", labelCol="__log", loss="huber", maxIter=60),
        VectorAssembler(inputCols=["__year", "borough", *sizes, *[f"__{c}" for c in PLACES]], outputCol="__all")]).fit(known)
    errors = trend.transform(known).select("__all", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("__log") - F.col("prediction"))).alias("__error"))
    correction = GBTRegressor(featuresCol="__all", labelCol="__error", maxIter=trees, maxDepth=5, stepSize=0.3, maxBins=64, seed=1).fit(errors)
    return PriceModel(trend, correction)


def deed_price_model(spark: SparkSession, root: str, learned_share: float = 0.8, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Value the latest deeds with prices learned from all earlier ones.

    The first ``learned_share`` of the deeds by recording time teach the
    model; every later deed whose lot has one parcel row is valued, whatever
    its own amount. Returns ``deed_id``, the lot, ``recorded_filed``,
    ``doc_amount`` and ``valued_amount``; no rows if nothing can be learned.
    """
    reg = Register(spark, root)
    deeds = _with_features(reg.raw("deed_prices").select("deed_id", *LOT_KEY, "recorded_filed", "doc_amount"), reg.parcels())
    cut = deeds.agg(F.percentile_approx(F.unix_micros(F.col("recorded_filed").cast("timestamp")), learned_share, 10_000)).first()[0]
    later = F.unix_micros(F.col("recorded_filed").cast("timestamp")) > F.lit(cut)
    sales = deeds.where(~later & (F.col("doc_amount") >= min_amount))
    columns = ["deed_id", *LOT_KEY, "recorded_filed", "doc_amount"]
    if sales.isEmpty():
        return deeds.where("false").select(*columns, F.lit(0.0).alias("valued_amount"))
    return fit_prices(sales).value(deeds.where(later))


def assessment_fairness(spark: SparkSession, root: str, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """How evenly lots are assessed against what they sold for, per community district and year.

    ``dispersion`` is the mean distance from the median ratio in per cent of
    it; with a ``price_related_differential`` above 1, cheaper lots are assessed higher.
    """
    reg = Register(spark, root)
    lots = single_parcels(reg.parcels(), "AssessTot", "CD").where("AssessTot > 0")
    sales = (reg.raw("deed_prices").where(F.col("doc_amount") >= min_amount).join(lots, LOT_KEY)
             .select(F.col("CD").cast("long").alias("community_district"), F.year("recorded_filed").cast("long").alias("year"), "AssessTot", "doc_amount",
                     (F.col("AssessTot") / F.col("doc_amount")).alias("ratio")))
    group = ["community_district", "year"]
    medians = sales.groupBy(*group).agg(F.median("ratio").alias("median_ratio")).select(F.struct(*group).alias("of"), "median_ratio")
    return (sales.join(medians, F.struct(*group).eqNullSafe(F.col("of"))).groupBy(*group, "median_ratio").agg(
        F.count(F.lit(1)).alias("sales"), (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio")).alias("dispersion"),
        (F.avg("ratio") / (F.sum("AssessTot") / F.sum("doc_amount"))).alias("price_related_differential"))
        .select(*group, "sales", "median_ratio", "dispersion", "price_related_differential"))


def _levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """The index of one borough from how many pairs join each two years and the sum of their log price ratios.

    The least squares of all pairs need no more than these sums: for every
    year, the levels' differences to its linked years, weighted by pairs, add
    up to the years' summed log ratios.
    """
    years = np.unique(pairs[["first", "second"]])
    a, b = (np.searchsorted(years, pairs[c]) for c in ("first", "second"))
    n, change = pairs["pairs"].to_numpy(float), pairs["change"].to_numpy()
    system, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
        np.add.at(system, (i, j), sign * n)
    np.add.at(right, b, change)
    np.subtract.at(right, a, change)
    base = np.arange(len(years))
    while (base[a] != base[b]).any():  # the earliest year that links lead to
        least = np.minimum(base[a], base[b])
        np.minimum.at(base, a, least)
        np.minimum.at(base, b, least)
        base = base[base]
    level = np.zeros(len(years))
    free = np.flatnonzero(base != np.arange(len(years)))  # base years stay at 0
    level[free] = np.linalg.solve(system[np.ix_(free, free)], right[free])
    return pd.DataFrame({"borough": pairs["borough"].iloc[0], "year": years, "base_year": years[base],
                         "price_index": 100 * np.exp(level), "pairs": np.diag(system).astype(np.int64)})


def house_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-sales price index per borough and year, 100 in the first of each group of linked years.

    All pairs of sales are added up per two years first, so a borough is a
    table of at most its years squared, whatever the number of sales.
    """
    pairs = repeat_sales(spark, root).select("borough", year_of(F.col("first_recorded")).alias("first"), year_of(F.col("second_recorded")).alias("second"),
                                             F.log(F.col("second_amount") / F.col("first_amount")).alias("change"))
    sums = (pairs.where("first <> second").groupBy("borough", "first", "second")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change")))
    return sums.groupBy("borough").applyInPandas(_levels, "borough long, year long, base_year long, price_index double, pairs long")


# DuckDB statements over the stored tables.
COMPARABLE_SALES_SQL = """WITH lots AS (SELECT BoroCode AS borough, Block AS block, Lot AS lot, min(BldgArea) AS area, min(XCoord) AS x, min(YCoord) AS y
  FROM parcels GROUP BY ALL HAVING count(*) = 1),
sales AS (SELECT deed_id, recorded_filed AS at, x, y, doc_amount / area AS price FROM deed_prices JOIN lots USING (borough, block, lot)
  WHERE doc_amount >= 1000 AND area > 0 AND x > 0 AND y > 0)
SELECT s.deed_id, s.price AS price_per_sqft, count(o.deed_id) AS comparables, median(o.price) AS median_price_per_sqft
FROM sales s LEFT JOIN sales o ON o.at < s.at AND o.at >= s.at - INTERVAL 365 DAY
  AND (o.x - s.x) * (o.x - s.x) + (o.y - s.y) * (o.y - s.y) <= 1000000
GROUP BY s.deed_id, s.price"""

ASSESSMENT_FAIRNESS_SQL = """WITH lots AS (SELECT BoroCode AS borough, Block AS block, Lot AS lot, min(AssessTot) AS assessed, min(CD) AS cd
  FROM parcels GROUP BY ALL HAVING count(*) = 1),
sales AS (SELECT cd, year(recorded_filed) AS year, assessed, doc_amount AS price, assessed / doc_amount AS ratio,
    median(assessed / doc_amount) OVER (PARTITION BY cd, year(recorded_filed)) AS middle
  FROM deed_prices JOIN lots USING (borough, block, lot) WHERE doc_amount >= 1000 AND assessed > 0)
SELECT cd AS community_district, year, count(*) AS sales, any_value(middle) AS median_ratio, 100 * avg(abs(ratio - middle)) / any_value(middle) AS dispersion,
  avg(ratio) / (sum(assessed) / sum(price)) AS price_related_differential
FROM sales GROUP BY cd, year"""

YEAR_PAIRS_SQL = f"""SELECT borough, year(first_recorded) AS first, year(second_recorded) AS second, ln(second_amount / first_amount) AS change
FROM ({REPEAT_SALES_SQL}) WHERE year(first_recorded) <> year(second_recorded)"""
