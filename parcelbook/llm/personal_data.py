"""Finding personal data by its form, and more of it by the words that stand before it.

Emails, IP addresses, card numbers and phone numbers of the usual form are the
seeds. The two words before a seed are a pattern. A pattern is trusted when
known identifiers of one kind follow it, over all documents, and hardly anything
speaks against it; identifiers of another form that follow a trusted pattern
become known in turn, and raise other patterns in the next round, until a round
adds none. All of it runs as SQL expressions, joins and grouped sums.

The expressions below find the same matches as the plain forms beside them, but
never recurse or start twice within one run of characters, so that a text of
many digits can't exhaust the stack or take quadratic time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.session import stored
from parcelbook.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
         r"[A-Za-z0-9.-]*?(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)")
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# [0-9]([ -]?[0-9])+ once spaces and hyphens that aren't between digits are gone
CARD, LOOSE = r"[0-9][0-9\x20-]++", r"(?<![0-9])[\x20-]|[\x20-](?![0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OTHER = r"(?<![A-Za-z0-9._%+(-])(?:[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++|[0-9(][0-9().-]{5,30}+)"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TRUST = 0.9
SUPPORT = 5
_SPANS = "array<struct<begin:int,end:int,value:string>>"


def _matches(text: Column, expression: str) -> Column:
    """Every match with its code points ``[begin, end)``: the lengths of matches and of what lies between add up."""
    values = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    between = F.split(text, expression, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("begin"), end.alias("end"), pair["value"].alias("value")))).alias("out"))

    pairs = F.zip_with(values, between, lambda v, b: F.struct(v.alias("value"), b.alias("between")))
    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add, lambda s: s["out"])


def _kept(kind: str, matches: Column) -> Column:
    digits = lambda m: F.regexp_replace(m["value"], "[^0-9]", "")
    rules = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m["value"].rlike(rf"\A{PART}(?:\.{PART}){{3}}\z"),
        "card": lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m)),
        "phone": lambda m: F.length(digits(m)).between(10, 15),
    }
    return F.filter(matches, rules[kind])


def _mentions(text: Column) -> Column:
    """All identifiers of a text with their kind (an index), whether their form is certain, and the two words before."""
    held = {
        "email": F.when(text.contains("@"), _matches(text, EMAIL)),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), _matches(text, IP)),
        "card": F.when(text.rlike("[0-9]"), _matches(F.regexp_replace(text, LOOSE, "x"), CARD)),
        "phone": F.when(text.contains("+"), _matches(text, PHONE)),
    }
    empty = F.array().cast(_SPANS)
    certain = [F.transform(F.coalesce(_kept(kind, found), empty), _mention(text, F.lit(k), True)) for k, (kind, found) in enumerate(held.items())]
    digits = lambda m: F.length(F.regexp_replace(m["value"], "[^0-9]", ""))
    guess = lambda m: F.when(m["value"].contains("@"), 0).when(digits(m) >= 13, 2).when(digits(m) >= 7, 3)
    others = F.coalesce(F.when(text.rlike("[0-9@]"), _matches(text, OTHER)), empty)
    return F.concat(*certain, F.transform(F.filter(others, lambda m: guess(m).isNotNull()), lambda m: _mention(text, guess(m), False)(m)))


def _mention(text: Column, kind: Column, certain: bool):
    def make(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["begin"] - 59, F.lit(1)), F.least(m["begin"], F.lit(60)))
        context = F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s+\z", 1))
        return F.struct(m["begin"].alias("begin"), kind.cast("int").alias("kind"), m["end"].alias("end"),
                        F.lit(certain).alias("certain"), m["value"].alias("value"), context.alias("context"))
    return make


def _trusted(graph: DataFrame, known: DataFrame) -> DataFrame:
    """Patterns (context, kind) that known identifiers of one kind vouch for, and that little speaks against.

    Against a pattern speak known identifiers of another kind, and values not
    yet known that mostly follow words without such support. Other values not
    yet known say nothing: they may be what the pattern is to find.
    """
    supported = (graph.join(known, ["kind", "value"]).groupBy("context", "kind").agg(F.count(F.lit(1)).alias("known"))
                 .groupBy("context").agg(F.max_by("kind", "known").alias("kind"), F.max("known").alias("known"), F.sum("known").alias("all"))
                 .where((F.col("known") >= SUPPORT) & (F.col("known") >= TRUST * F.col("all"))).transform(stored))
    unknown = (graph.join(known, ["kind", "value"], "left_anti")
               .join(supported.select("context", "kind", F.lit(1).alias("backed")), ["context", "kind"], "left").transform(stored))
    strays = unknown.groupBy("kind", "value").agg(F.sum("backed").alias("backed"), F.count(F.lit(1)).alias("all")).where("2 * backed < all")
    against = unknown.where("backed = 1").join(strays.select("kind", "value"), ["kind", "value"]).groupBy("context", "kind").agg(F.count(F.lit(1)).alias("against"))
    return (supported.join(against, ["context", "kind"], "left")
            .where(F.col("known") >= TRUST * (F.col("all") + F.coalesce("against", F.lit(0)))).select("context", "kind"))


def _discovered(found: DataFrame) -> DataFrame:
    """Uncertain mentions (doc_id, begin, kind, end) that trusted patterns vouch for."""
    mentions = found.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode("mentions").alias("m"), "mentions").where(
        F.col("m.certain") | ~F.exists("mentions", lambda c: c["certain"] & (c["begin"] < F.col("m.end")) & (c["end"] > F.col("m.begin"))))
    mentions = mentions.select("doc_id", "m.*").where("context <> ''").transform(stored)
    graph = mentions.select("context", "kind", "value").distinct().transform(stored)
    known = mentions.where("certain").select("kind", "value").distinct().transform(stored)
    uncertain = mentions.where("not certain")
    trusted = _trusted(graph, known).transform(stored)
    new = trusted
    while not new.isEmpty():
        known = known.unionByName(graph.join(new, ["context", "kind"]).select("kind", "value")).distinct().transform(stored)
        new = _trusted(graph, known).join(trusted, ["context", "kind"], "left_anti").transform(stored)
        trusted = trusted.unionByName(new).transform(stored)
    return uncertain.join(trusted, ["context", "kind"]).select("doc_id", F.struct("begin", "kind", "end").alias("m")).distinct()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every whole text: ``doc_id``, ``certain`` and ``spans``, arrays of (begin, kind, end) in code points.

    ``kind`` is an index into ``KINDS``. ``certain`` holds what its form alone
    gives away; ``spans`` holds this and what patterns discovered. Reads
    ``doc_id`` and ``text``; a null text is empty. In a document without id
    nothing is discovered by patterns. Rows that repeat an id share what
    patterns discovered.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.select("doc_id", _mentions(F.col("text")).alias("mentions")).transform(stored)
    more = _discovered(found).groupBy("doc_id").agg(F.collect_list("m").alias("more"))
    certain = F.transform(F.filter("mentions", lambda m: m["certain"]), lambda m: F.struct(m["begin"].alias("begin"), m["kind"].alias("kind"), m["end"].alias("end")))
    return (found.select("doc_id", F.sort_array(certain).alias("certain")).join(more, "doc_id", "left")
            .select("doc_id", "certain", F.when(F.col("more").isNull(), F.col("certain")).otherwise(
                F.sort_array(F.concat("certain", "more"))).alias("spans")))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", names[m["kind"]], m["begin"].cast("string"), m["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    def of_kind(k: int):
        return lambda m: m["kind"] == k  # a second parameter would get the span's index

    counts = [F.size(F.filter("certain", of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
