"""Matching party names that are spelled differently: which ones to compare, how alike they are, and who is who."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.functions.text import normalize_name
from parcelbook.operators.graph import connected_components
from parcelbook.session import stored

# Street words and their usual abbreviations.
STREET_WORDS = {
    "NORTH": "N", "EAST": "E", "SOUTH": "S", "WEST": "W", "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "LANE": "LN", "PLACE": "PL",
    "COURT": "CT", "DRIVE": "DR", "BOULEVARD": "BLVD", "TERRACE": "TER", "PARKWAY": "PKWY", "SQUARE": "SQ",
}
RARE_WORDS = 3
NEIGHBOURS = 10
SAME_PARTY = 0.7
SPELLING = ("words", "address", "zip")


def _words(text: Column) -> Column:
    """The words of a normalised text, without dots and apostrophes inside them."""
    return F.filter(F.split(F.regexp_replace(F.upper(text), "[.']", ""), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _letters(word: Column) -> Column:
    """The distinct characters of a word: the same after letters were swapped or doubled."""
    return F.array_join(F.array_sort(F.array_distinct(F.split(word, ""))), "")


def _as_compared(records: DataFrame) -> DataFrame:
    """Every named record's ``id``, ``words`` in alphabetical order, ``address`` with street words abbreviated, and ``zip``."""
    streets = F.create_map(*[F.lit(x) for pair in STREET_WORDS.items() for x in pair])
    address = F.array_join(F.transform(_words(F.col("address")), lambda w: F.coalesce(F.try_element_at(streets, w), w)), " ")
    return (records.select("id", F.array_sort(_words(normalize_name("name"))).alias("words"), address.alias("address"), F.left("zip", F.lit(5)).alias("zip"))
            .where(F.size("words") > 0))


def spellings(records: DataFrame) -> DataFrame:
    """Distinct spellings of name and address in ``records`` (``id``, ``name``, ``address``, ``zip``), each with its least record id."""
    return _as_compared(records).groupBy("words", "address", "zip").agg(F.min("id").alias("spelling"))


def _keys(forms: DataFrame) -> DataFrame:
    """What spellings have to share to be compared: a rare word at one address, or two rare words anywhere.

    Words count by their letters. The rarest words of a name tell most: legal
    forms such as LLC, which very many names hold, never make a key.
    """
    words = forms.select("spelling", "address", F.explode(F.array_distinct(F.transform("words", _letters))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    rank = F.row_number().over(Window.partitionBy("spelling").orderBy("names", "word"))
    rare = (words.join(counts, "word").withColumn("rank", rank).where(F.col("rank") <= RARE_WORDS)
            .groupBy("spelling", "address").agg(F.array_sort(F.collect_list("word")).alias("rare")))  # at most RARE_WORDS
    at_address = F.when(F.col("address").isNotNull(), F.transform("rare", lambda w: F.xxhash64(F.lit("at"), w, "address")))
    pairs = [F.when(F.size("rare") > j, F.xxhash64(F.lit("two"), F.get("rare", F.lit(i)), F.get("rare", F.lit(j))))
             for i, j in combinations(range(RARE_WORDS), 2)]
    alone = F.when(F.size("rare") == 1, F.xxhash64(F.lit("one"), F.get("rare", F.lit(0))))
    keys = F.array_compact(F.concat(F.coalesce(at_address, F.array().cast("array<long>")), F.array(*pairs, alone)))
    return rare.select("spelling", F.explode(keys).alias("key"))


def candidate_pairs(forms: DataFrame) -> DataFrame:
    """Pairs of spellings worth comparing, as structs ``a`` and ``b`` of the columns of ``forms``.

    Spellings with a common key are sorted by their words, and each is
    compared with the next ``NEIGHBOURS``, so a key that very many spellings
    share makes that many pairs and not its square.
    """
    row = F.struct("spelling", "words", "address", "zip")
    order = Window.partitionBy("key").orderBy(F.array_join("words", " "), "address", "spelling").rowsBetween(1, NEIGHBOURS)
    keyed = _keys(forms).join(forms, "spelling").select("key", "spelling", "words", "address", "zip")
    nearby = keyed.select(row.alias("a"), F.collect_list(row).over(order).alias("next")).select("a", F.explode("next").alias("b"))
    least, most = F.least("a", "b"), F.greatest("a", "b")
    return (nearby.select(least.alias("a"), most.alias("b")).where("a.spelling <> b.spelling")
            .withColumn("ids", F.struct("a.spelling", F.col("b.spelling").alias("other"))).dropDuplicates(["ids"]).drop("ids"))


def _apart(a: Column, b: Column) -> Column:
    """Edits between two texts as a share of the longer one."""
    return F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))


def _strangest(words: Column, others: Column) -> Column:
    """How far the word that fits worst is from any of the other name's words; an initial fits its word."""
    def nearest(word: Column) -> Column:
        return F.array_min(F.transform(others, lambda o: F.when(o.startswith(word) | word.startswith(o), 0.1 * (o != word).cast("int")).otherwise(_apart(word, o))))
    return F.array_max(F.transform(words, nearest))


def _numbers(words: Column) -> Column:
    return F.filter(words, lambda w: w.rlike("^[0-9]+$"))


def _agree(a: Column, b: Column) -> Column:
    return F.when(a == b, 1.0).when(a != b, 0.0).otherwise(0.5)


def pair_features(pairs: DataFrame) -> DataFrame:
    """Adds what tells whether the spellings ``a`` and ``b`` mean the same party."""
    a, b = F.col("a.words"), F.col("b.words")
    worst = F.array(_strangest(a, b), _strangest(b, a))
    features = {
        "name_apart": _apart(F.array_join(a, " "), F.array_join(b, " ")),
        "common_words": F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)),
        "strangest": F.array_max(worst), "less_strange": F.array_min(worst),
        "numbers": F.when(F.size(_numbers(a)) + F.size(_numbers(b)) == 0, 0.5).otherwise((_numbers(a) == _numbers(b)).cast("double")),
        "address": _agree(F.col("a.address"), F.col("b.address")),
        "address_apart": F.coalesce(_apart(F.col("a.address"), F.col("b.address")), F.lit(0.5)),
        "zip": _agree(F.col("a.zip"), F.col("b.zip")),
        "words": F.least(F.size(a), F.size(b)).cast("double"),
        "shortest": F.array_min(F.transform(F.concat(a, b), F.length)).cast("double"),
    }
    return pairs.select("*", *[value.alias(f"f_{name}") for name, value in features.items()])


def learn_matches(records: DataFrame, account: str) -> PipelineModel:
    """Learn from ``records`` whose ``account`` is known when two spellings mean the same party.

    A spelling used by several accounts counts for the least of them.
    """
    forms = spellings(records).transform(stored)
    owner = records.select(F.col("id").alias("spelling"), F.col(account).alias("account"))
    pairs = pair_features(candidate_pairs(forms))
    known = (pairs.join(owner.withColumnRenamed("account", "one"), F.col("a.spelling") == owner["spelling"]).drop("spelling")
             .join(owner.withColumnRenamed("account", "other"), F.col("b.spelling") == F.col("spelling"))
             .withColumn("label", (F.col("one") == F.col("other")).cast("double")))
    features = [c for c in pairs.columns if c.startswith("f_")]
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1)]).fit(known.select("label", *features).transform(stored))


def resolve_parties(records: DataFrame, model: PipelineModel, same: float = SAME_PARTY) -> DataFrame:
    """Each record's ``id`` and ``party``: the least id of the records that, link by link, mean the same party.

    Two spellings are linked where the model is at least ``same`` sure. A
    record without a name is a party of its own.
    """
    forms = spellings(records).transform(stored)
    scored = model.transform(pair_features(candidate_pairs(forms)))
    links = scored.where(vector_to_array("probability")[1] >= same).select(F.col("a.spelling").alias("u"), F.col("b.spelling").alias("v"))
    groups = connected_components(links.transform(stored)).select(F.col("node").alias("spelling"), "component")
    parties = forms.join(groups, "spelling", "left").select(F.coalesce("component", "spelling").alias("party"), *[F.col(c).alias(f"its_{c}") for c in SPELLING])
    same_spelling = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in SPELLING]
    found = _as_compared(records).join(parties, same_spelling).select("id", "party")
    return records.select("id").join(found, "id", "left").select("id", F.coalesce("party", "id").alias("party"))
