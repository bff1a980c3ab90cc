"""The parcel attribute table (one row per tax lot) from its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.sources.schemas import PARCEL_LAYOUT, struct_type


def load_parcels(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed parcel rows from CSV exports with a header line, under the declared 85-column schema.

    There is no bad-record allowance: a malformed line fails the read
    (FAILFAST) and an empty required field fails it too, whichever columns are
    used afterwards. Quotes inside quoted fields are doubled.
    """
    df = (spark.read.schema(struct_type(PARCEL_LAYOUT)).option("header", True).option("mode", "FAILFAST")
          .option("enforceSchema", False).option("escape", '"').csv(paths))
    df = df.where(F.concat_ws("", *df.columns) >= "")  # always true, and has Spark parse every column of every row
    for c in PARCEL_LAYOUT:
        if c.required:
            df = df.where(F.assert_true(F.col(c.name).isNotNull(), F.lit(f"parcel export: empty required field {c.name}")).isNull())
    return df


def merge_parcel_release(spark: SparkSession, folder: str, release: str) -> DataFrame:
    """All borough files of one parcel release, ``<folder>/<release>_*``, as one table; duplicates kept.

    Each borough file carries its own header; the merged table has the one
    declared header. Only the chosen release is read, since releases differ
    in layout over the years.
    """
    return load_parcels(spark, f"{folder.rstrip('/')}/{release}_*")
