"""The publisher's dataset catalogue: when was the register last modified?

The catalogue lists datasets with an ``identifier`` and a ``modified`` date.
The register's freshness is read from one code dataset's entry. Fetches of
the catalogue are one row per (fetch, dataset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The document-control code dataset, whose date stands for the whole register.
REGISTER_DATASET = "k7qm-2xpd"

CATALOG_SCHEMA = T.StructType([
    T.StructField("identifier", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("modified", T.StringType()), T.StructField("issued", T.StringType()),
    T.StructField("publisher", T.StringType()), T.StructField("keyword", T.ArrayType(T.StringType()))])


def read_catalog(spark: SparkSession, path: str, fetched_at: str | None = None) -> DataFrame:
    """One fetched catalogue file (a JSON array of datasets) as catalogue rows.

    ``fetched_at`` labels the fetch; without it the file's modification time
    is used.
    """
    df = spark.read.schema(CATALOG_SCHEMA).json(path, multiLine=True)
    stamp = (F.lit(fetched_at).cast("timestamp_ntz") if fetched_at
             else F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return df.select(stamp.alias("fetched_at"), *CATALOG_SCHEMA.names)


def last_modified(entries: DataFrame, identifier: str = REGISTER_DATASET) -> DataFrame:
    """Per fetch: the dataset's ``modified`` date and a status.

    ok when exactly one entry of the fetch has the identifier and a date;
    missing when none has it; ambiguous when several do; null_date when its
    date is NULL. ``modified`` is NULL unless the status is ok.
    """
    hit = F.col("identifier") == F.lit(identifier)
    per_fetch = entries.groupBy("fetched_at").agg(
        F.count_if(hit).alias("__n"), F.max(F.when(hit, F.col("modified"))).alias("__m"))
    status = (F.when(F.col("__n") == 0, "missing").when(F.col("__n") > 1, "ambiguous")
              .when(F.col("__m").isNull(), "null_date").otherwise("ok"))
    return per_fetch.select("fetched_at", F.when(status == "ok", F.col("__m")).alias("modified"),
                            status.alias("status"))


def refresh_decisions(per_fetch: DataFrame, stored: str | None = None) -> DataFrame:
    """Replay fetches in time order, deciding refresh, skip or error at each.

    The stored date only ever becomes the date of an ok fetch (a refresh
    stores it, a skip already equals it), so the date stored before a fetch is
    the date of the latest earlier ok fetch, else the initial ``stored``. That
    makes the replay a running ``last`` over the fetches instead of a loop.
    Fetches are a catalogue's history, a few per month, so the ordered window
    over all of them is small.
    """
    earlier = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    ok_date = F.when(F.col("status") == "ok", F.col("modified"))
    before = F.coalesce(F.last(ok_date, ignorenulls=True).over(earlier), F.lit(stored).cast("string"))
    out = per_fetch.withColumn("stored_before", before)
    action: Column = (F.when(F.col("status") != "ok", "error")
                      .when(F.col("modified") == F.col("stored_before"), "skip").otherwise("refresh"))
    out = out.withColumn("action", action)
    return out.select("fetched_at", "modified", "stored_before", "action",
                      F.when(F.col("action") == "refresh", F.col("modified"))
                      .otherwise(F.col("stored_before")).alias("stored_after"))
