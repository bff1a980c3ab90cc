"""Deeds summed up per web-map tile."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.geo import with_lonlat
from parcelbook.operators import documents as docs
from parcelbook.operators.documents import LOT_KEY
from parcelbook.operators.versions import KEY
from parcelbook.plans.register import Register

ZOOMS = range(10, 19)
TILE = ["zoom", "tile_x", "tile_y"]


def tile_of(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """The (x, y) of the web-map tile that holds a point given in degrees."""
    angle, tiles = F.radians(lat), 2 ** zoom
    return (F.floor(tiles * (lon + 180) / 360),
            F.floor(tiles * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2))


def _at_every_zoom(points: DataFrame) -> DataFrame:
    """Distinct rows per tile of each zoom level, from tiles of the finest: a coarser tile's number is a finer one's without its last bits."""
    levels = [F.struct(F.lit(z).cast("long").alias("zoom"), *[F.shiftright(c, ZOOMS[-1] - z).alias(c) for c in TILE[1:]]) for z in ZOOMS]
    return (points.distinct().withColumn("tile", F.explode(F.array(*levels)))
            .select("tile.*", *[c for c in points.columns if c not in TILE]).distinct())


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Deeds, lots and the median price in every map tile that has any, at zoom levels 10 to 18."""
    reg = Register(spark, root)
    deeds = docs.deeds(reg.latest("real_master"), ["doc_amount"])
    x, y = tile_of(F.col("lon"), F.col("lat"), ZOOMS[-1])
    parcels = with_lonlat(reg.parcels(), "XCoord", "YCoord").select(
        F.col("BoroCode").alias("borough"), F.col("Block").alias("block"), F.col("Lot").alias("lot"), x.alias("tile_x"), y.alias("tile_y")).distinct()
    points = docs.lot_documents(reg.latest("real_legals"), deeds).join(deeds, KEY).join(parcels, LOT_KEY)
    prices = _at_every_zoom(points.select(*TILE[1:], KEY, "doc_amount")).groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("deeds"), F.median(F.when(F.col("doc_amount") > 0, F.col("doc_amount"))).alias("median_amount"))
    lots = _at_every_zoom(points.select(*TILE[1:], *LOT_KEY)).groupBy(*TILE).agg(F.count(F.lit(1)).alias("lots"))
    return prices.join(lots, TILE).select(*TILE, "deeds", "lots", "median_amount")
