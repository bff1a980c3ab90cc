"""Sales of single lots: joining them to their parcel, and finding earlier sales nearby."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.functions.dates import epoch_micros
from parcelbook.operators.documents import LOT_KEY

DAY_MICROS = 86_400_000_000
TILE_RADII = 4  # a tile is so many radii wide
TILE_WINDOWS = 2  # and so many time windows long
PART_SALES = 5_000


def single_parcels(parcels: DataFrame, *columns: str) -> DataFrame:
    """Lots that exactly one parcel row describes, as (borough, block, lot, columns...)."""
    found = parcels.select(F.col("BoroCode").alias("borough"), F.col("Block").alias("block"), F.col("Lot").alias("lot"), *columns)
    return (found.groupBy(*LOT_KEY).agg(F.count(F.lit(1)).alias("__rows"), *[F.first(c).alias(c) for c in columns])
            .where(F.col("__rows") == 1).drop("__rows"))


def _nearby(radius: int, window: int) -> Callable:
    """For the sales of one part of a tile: how many earlier sales lie near, and their median price."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        others = rows[~rows["asked"]].sort_values("at")
        at, x, y, price = (others[c].to_numpy() for c in ("at", "x", "y", "price"))
        asked = rows[rows["asked"]]
        begins = np.searchsorted(at, asked["at"] - window, "left")
        ends = np.searchsorted(at, asked["at"], "left")
        counts, medians = np.zeros(len(asked), np.int64), np.full(len(asked), np.nan)
        for i, (begin, end, px, py) in enumerate(zip(begins, ends, asked["x"], asked["y"])):
            near = price[begin:end][(x[begin:end] - px) ** 2 + (y[begin:end] - py) ** 2 <= radius * radius]
            if len(near):
                counts[i], medians[i] = len(near), np.median(near)
        return pd.DataFrame({"id": asked["id"], "price": asked["price"], "comparables": counts, "median": medians})
    return run


def earlier_sales_nearby(sales: DataFrame, radius: int, days: int) -> DataFrame:
    """Each sale with the number and median price of the sales up to ``days`` before it and ``radius`` away.

    ``sales`` has ``id``, ``x``, ``y`` (whole numbers in the unit of
    ``radius``), ``at`` (microseconds) and ``price``, none NULL. Space and time
    are cut into tiles, and each sale also goes to the tiles that its
    neighbours may lie in. A tile with many sales is asked about in parts of
    about ``PART_SALES``, each in its own task; no pairs of sales are written.
    Returns ``id``, ``price``, ``comparables`` and ``median`` (NULL if none).
    """
    window = days * DAY_MICROS
    sizes = {"x": radius * TILE_RADII, "y": radius * TILE_RADII, "at": window * TILE_WINDOWS}

    def tile(value: Column, axis: str) -> Column:
        return F.floor(value / sizes[axis])

    own = sales.select("*", *[tile(F.col(a), a).alias(f"t{a}") for a in sizes])
    keys = ["tx", "ty", "tat"]
    parts = own.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART_SALES).cast("int").alias("parts"))
    asked = own.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("asked", F.lit(True))
    reached = sales
    for axis, before, after in (("x", radius, radius), ("y", radius, radius), ("at", 0, window)):
        both = F.array_distinct(F.array(tile(F.col(axis) - before, axis), tile(F.col(axis) + after, axis)))
        reached = reached.withColumn(f"t{axis}", F.explode(both))
    others = (reached.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("asked", F.lit(False)))
    found = (asked.unionByName(others).groupBy(*keys, "part")
             .applyInPandas(_nearby(radius, window), "id long, price double, comparables long, median double"))
    return found.withColumn("median", F.when(F.col("comparables") > 0, F.col("median")))


def sale_time(recorded: Column) -> Column:
    """When a sale was recorded, as ``earlier_sales_nearby`` reads it."""
    return epoch_micros(recorded)
