"""Properties: latest-version laws on generated tables, and independence from time zone and partitioning."""

import datetime
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelbook.operators.versions import latest
from parcelbook.plans import ownership, quality

VERSIONS = [datetime.datetime(2026, m, 28) for m in (6, 7, 8)]
rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.sampled_from(VERSIONS + [None]),
                          st.integers(0, 2)), max_size=25)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(rows)
def test_latest_laws(spark, data):
    df = spark.createDataFrame(data, "document_id string, good_through_date timestamp_ntz, v int")
    once = latest(df)
    assert _rows(latest(once)) == _rows(once)
    ranked = (df.where(F.col("document_id").isNotNull() & F.col("good_through_date").isNotNull())
              .withColumn("r", F.rank().over(Window.partitionBy("document_id")
                                             .orderBy(F.col("good_through_date").desc())))
              .where(F.col("r") == 1).drop("r"))
    assert _rows(once) == _rows(ranked)
    per_doc = once.groupBy("document_id").agg(F.count_distinct("good_through_date").alias("n")).collect()
    assert all(r.n == 1 for r in per_doc)


QUERIES = [ownership.ownership_portfolio, ownership.document_search,
           quality.version_history]


def test_results_do_not_depend_on_time_zone_or_partitions(spark, odd_dir):
    baseline = {q.__name__: _rows(q(spark, odd_dir)) for q in QUERIES}
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for q in QUERIES:
            assert _rows(q(spark, odd_dir)) == baseline[q.__name__], q.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


fields = st.lists(st.one_of(
    st.none(),
    st.text(alphabet="AB1 .-/", min_size=1, max_size=6),
    st.text(alphabet='AB, "', min_size=1, max_size=6)), min_size=1, max_size=6)


def _csv(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif "," in v or '"' in v:
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(fields, min_size=1, max_size=8))
def test_split_fields_round_trip(spark, lines):
    from parcelbook.sources.exports import split_fields

    df = spark.createDataFrame([(i, _csv(v)) for i, v in enumerate(lines)], "i int, cleaned string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("cleaned")).alias("f")).collect()}
    for i, values in enumerate(lines):
        assert got[i] == values
