"""Removing lines that stand earlier in the collection, give or take one place.

A line's unit of change grows with it: a character in a line of few words, a
word in a longer one. Two lines are near when they differ in one place only,
where one unit stands for at most two. Each line is split into two segments,
one more than the places that may differ, so near lines share a segment, at
the same end and for the same length. Where segments are shared, the rest is
split further and further, until all but one unit is known to be equal. So
lines of one form are never paired with each other, however many there are:
each is held against the earliest of its kind, by a bit-parallel edit distance
that follows only the diagonals within reach. All of it runs as SQL
expressions, groupings and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.session import stored
from parcelbook.sources.tables import read_table

SHORTEST = 20
MANY_WORDS = 8
SPLITS = 8
BROADCAST_ROWS = 1_000_000


def _units(line: Column) -> Column:
    """A line's words if it has MANY_WORDS or more, else its characters."""
    words = F.split(line, " ")
    return F.when(F.size(words) >= MANY_WORDS, words).otherwise(F.split(line, ""))


def _segments(units: Column, more: int, begin: Column, end: Column) -> Column:
    """A stretch of a line and a hash of all that lies outside of it.

    Units ``begin`` to ``end`` are left out, and ``more`` after them: a line
    then equals a shorter one that differs from it only there.
    """
    outside = F.xxhash64(F.size(units) - more, begin, end, F.slice(units, F.lit(1), begin),
                         F.slice(units, end + more + 1, F.size(units)))
    return F.struct(F.lit(more).alias("more"), begin.alias("begin"), end.alias("end"), outside.alias("key"))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions or replacements apart.

    Bit d of mask e says that the characters of ``a`` read so far and as many
    of ``b``, ``d - edits`` more, are within e edits. Each character updates
    all diagonals of a mask at once.
    """
    characters = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    pair = F.array(F.struct(characters(a).alias("a"), characters(b).alias("b")))  # so that each text is split once, not at every step
    return F.transform(pair, lambda p: units_within_edits(p["a"], p["b"], edits))[0]


def units_within_edits(a: Column, b: Column, edits: int) -> Column:
    """The same for two arrays of words or characters."""
    full = (1 << (2 * edits + 1)) - 1
    start = F.struct(F.lit(0).alias("i"), *[F.lit(sum(1 << (edits + d) for d in range(e + 1))).alias(f"m{e}") for e in range(edits + 1)])

    def step(state: Column, char: Column) -> Column:
        same = reduce(Column.bitwiseOR, [
            F.when(F.get(b, state["i"] + (d - edits)) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(2 * edits + 1)])
        masks = [state["m0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            before = state[f"m{e - 1}"]
            masks.append(state[f"m{e}"].bitwiseAND(same).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                         .bitwiseOR(F.shiftleft(masks[-1], 1)).bitwiseAND(F.lit(full)))
        return F.struct((state["i"] + 1).alias("i"), *[m.alias(f"m{e}") for e, m in enumerate(masks)])

    gap = F.size(b) - F.size(a)
    reached = F.aggregate(a, start, step, lambda s: s[f"m{edits}"])
    return (F.abs(gap) <= edits) & (reached.bitwiseAND(F.pow(F.lit(2), gap + edits).cast("int")) != 0)


def _few(rows: DataFrame) -> DataFrame:
    """Stored rows, broadcast if they are few; else Spark shuffles the other side to them."""
    rows = rows.transform(stored)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _shared(stretches: DataFrame) -> DataFrame:
    """Keys that different lines share, one of them in full length."""
    return (stretches.groupBy("at.key").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"), F.min("at.more").alias("more"))
            .where("a <> b and more = 0").select("key"))


def _only_shared(stretches: DataFrame) -> DataFrame:
    shared = _few(_shared(stretches))
    return stretches.join(shared, stretches["at.key"] == shared["key"], "left_semi")


def _near_lines(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Digests of the lines that first stand after a line near to them."""
    units, half = F.col("units"), lambda more: F.floor((F.size("units") - more) / 2).cast("int")
    halves = [_segments(units, more, *ends) for more in (0, 1) for ends in (
        (F.lit(0), half(more)), (half(more), F.size("units") - more))]
    long = lines.where(F.length("line") >= SHORTEST).select("digest", F.xxhash64("line").alias("line_id"), _units(F.col("line")).alias("units"))
    found = _only_shared(long.select("digest", "line_id", "units", F.explode(F.array(*halves)).alias("at")))
    found = (found.groupBy("digest", "line_id", "at").agg(F.first("units").alias("units"))
             .join(firsts.select("digest", "first"), "digest").transform(stored))
    while (found.agg(F.max(F.col("at.end") - F.col("at.begin"))).first()[0] or 0) > 1:
        size = F.col("at.end") - F.col("at.begin")
        bound = lambda part: (F.col("at.begin") + F.floor(size * part / SPLITS)).cast("int")
        parts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(SPLITS - 1)), lambda k: F.struct(bound(k).alias("begin"), bound(k + 1).alias("end"))),
                         lambda part: part["begin"] < part["end"])
        split = found.select("digest", "line_id", "first", "units", F.col("at.more").alias("more"), F.explode(parts).alias("part"))
        at = F.when(F.col("more") == 0, _segments(units, 0, F.col("part.begin"), F.col("part.end"))).otherwise(
            _segments(units, 1, F.col("part.begin"), F.col("part.end")))
        found = _only_shared(split.select("digest", "line_id", "first", "units", at.alias("at"))).transform(stored)
    place = F.struct("first", "digest")
    earliest = found.groupBy("at.key").agg(F.min(place).alias("any"), F.min(F.when(F.col("at.more") == 0, place)).alias("full"))
    against = F.when(F.col("at.more") == 0, F.col("any")).otherwise(F.col("full"))
    pairs = (found.join(earliest, found["at.key"] == earliest["key"]).where(F.col("first") > against["first"])
             .select("digest", "units", against["digest"].alias("earlier")).dropDuplicates(["digest", "earlier"]))
    texts = found.groupBy(F.col("digest").alias("earlier")).agg(F.first("units").alias("others"))
    return pairs.join(texts, "earlier").where(units_within_edits(F.col("units"), F.col("others"), 2)).select("digest").distinct()


def remove_near_lines(documents: DataFrame) -> DataFrame:
    """Remove each line that stands earlier, or that first stands after a line near to it.

    Lines are near when they differ in one place only, where one unit stands
    for none, one or two: a character in lines of fewer than MANY_WORDS words,
    a word in others; lines of these two kinds aren't compared with each
    other. Earlier means in a document with a smaller ``doc_id``, or above it in the
    same one; lines are judged on the input, not on what is left. Lines under
    SHORTEST characters must be equal, and blank lines always stay. Reads
    ``doc_id`` and ``text``. Returns ``doc_id``, ``n_lines``, ``n_removed`` and
    ``text``, what is left. A null text stays null and has no lines. A document
    without id stays whole and no other is compared with it. Rows that repeat
    an id count as one document: they lose the same lines. Very long lines are
    compared whole.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("no", "line"))
             .where(F.col("line").rlike(r"\S")).select("doc_id", "no", "line", F.unhex(F.md5("line")).alias("digest")))
    places = lines.select("digest", F.struct("doc_id", "no").alias("place"))
    firsts = places.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).transform(stored)
    later = _near_lines(lines, firsts).withColumn("near", F.lit(True))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suspects = (firsts.join(later, "digest", "left").where("near or first < last").select("digest", "first", "near")
                .repartition(partitions).transform(stored))
    gone = (places.join(suspects, "digest").where("near or place > first")
            .groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_set("place.no").alias("gone")))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    return (docs.join(gone, "doc_id", "left")
            .select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")))


def documents_without_near_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier, give or take a character or a word."""
    return remove_near_lines(read_table(spark, folder, "documents"))
