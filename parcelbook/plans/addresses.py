"""Every lot's addresses in one standard spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.text import normalize_name
from parcelbook.operators.documents import LOT_KEY
from parcelbook.operators.versions import KEY
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register

# Abbreviations written out where they end or begin a text of several words.
LAST_WORDS = {"ST": "STREET", "AVE": "AVENUE", "PL": "PLACE", "RD": "ROAD", "BLVD": "BOULEVARD", "LN": "LANE", "CT": "COURT", "TER": "TERRACE"}
FIRST_WORDS = {"W": "WEST", "E": "EAST", "N": "NORTH", "S": "SOUTH"}


def _written_out(word: Column, full: dict[str, str]) -> Column:
    return F.coalesce(F.create_map(*[F.lit(x) for pair in full.items() for x in pair])[word], word)


def standard_spelling(words: Column) -> Column:
    """One text from the words of a normalised one, with its first and last word written out if it has several."""
    middle = F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0)))
    several = F.concat(F.array(_written_out(F.get(words, F.lit(0)), FIRST_WORDS)), middle,
                       F.array(_written_out(F.get(words, F.size(words) - 1), LAST_WORDS)))
    return F.array_join(F.when(F.size(words) > 1, several).otherwise(words), " ")


def address_book(spark: SparkSession, root: str) -> DataFrame:
    """Addresses per lot, how many documents and spellings each has, and whether the parcel roll knows it.

    A parcel's address is one text; each of its spaces may be where the number ends.
    """
    reg = Register(spark, root)
    rows = reg.latest("real_legals").select(F.lit("real").alias("family"), KEY, *LOT_KEY, "street_name", "street_number").unionByName(
        reg.latest("personal_legals").select(F.lit("personal").alias("family"), KEY, *LOT_KEY, "street_name", "street_number"))
    named = (rows.distinct().withColumns({"street": normalize_name("street_name"), "number": normalize_name("street_number")})
             .where("street IS NOT NULL AND number IS NOT NULL")
             .withColumns({c: standard_spelling(F.split(c, " ")) for c in ("street", "number")}))
    book = named.groupBy(*LOT_KEY, "street", "number").agg(
        F.count_distinct("family", KEY).alias("documents"), F.count_distinct("street_name").alias("spellings"))
    words = F.col("words")
    roll = (reg.parcels().select(F.col("BoroCode").alias("borough"), F.col("Block").alias("block"), F.col("Lot").alias("lot"), normalize_name("Address").alias("address"))
            .withColumn("words", F.split("address", " ")).where(F.size("words") > 1)
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select(*LOT_KEY, standard_spelling(F.slice(words, F.col("cut") + 1, F.size(words))).alias("street"),
                    standard_spelling(F.slice(words, F.lit(1), F.col("cut"))).alias("number"), F.lit(True).alias("known")).distinct())
    return book.join(roll, [*LOT_KEY, "street", "number"], "left").withColumn("on_roll", F.coalesce("known", F.lit(False))).drop("known")


def _standard(expr: str) -> str:
    for short, full in LAST_WORDS.items():
        expr = f"regexp_replace({expr}, ' {short}$', ' {full}')"
    for short, full in FIRST_WORDS.items():
        expr = f"regexp_replace({expr}, '^{short} ', '{full} ')"
    return expr


_LEGALS = " UNION ALL ".join(f"SELECT '{f}' AS family, document_id, borough, block, lot, street_name, street_number FROM {sql_text.latest_rows(f + '_legals')}"
                             for f in ("real", "personal"))

ADDRESS_BOOK_SQL = f"""WITH named AS (SELECT *, {sql_text.normalized('street_name')} AS s, {sql_text.normalized('street_number')} AS n FROM ({_LEGALS})),
split AS (SELECT BoroCode, Block, Lot, w, unnest(range(1, len(w))) AS i
  FROM (SELECT *, string_split({sql_text.normalized('Address')}, ' ') AS w FROM parcels)),
cuts AS (SELECT *, array_to_string(w[:i], ' ') AS n, array_to_string(w[i + 1:], ' ') AS s FROM split),
roll AS (SELECT DISTINCT BoroCode AS borough, Block AS block, Lot AS lot, {_standard('s')} AS street, {_standard('n')} AS number, true AS known FROM cuts),
book AS (SELECT borough, block, lot, {_standard('s')} AS street, {_standard('n')} AS number, count(DISTINCT (family, document_id)) AS documents,
  count(DISTINCT street_name) AS spellings FROM named WHERE s IS NOT NULL AND n IS NOT NULL GROUP BY ALL)
SELECT book.*, coalesce(known, false) AS on_roll FROM book LEFT JOIN roll USING (borough, block, lot, street, number)"""
