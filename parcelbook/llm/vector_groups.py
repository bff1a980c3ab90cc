"""Grouping near-equal vectors by tiled comparison along principal components.

Vectors are scaled to length one and turned onto the principal components of
the whole table, greatest variance first. Two vectors with a cosine of at
least ``t`` lie within ``sqrt(2 - 2t)`` of each other on every component, so a
tile, a cell on the leading components, is compared only with its neighbours.
Inside a pair of tiles the leading components are multiplied first; what is
left of a product can't exceed the product of the remaining lengths, and pairs
that can no longer reach ``t`` are given up. The few that remain are decided
by the cosine of the vectors as given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.operators.graph import connected_components
from parcelbook.session import stored
from parcelbook.sources.tables import read_table

COSINE = 0.98
TILE_AXES = 2
TILE_ROWS = 1000
STEP = 16


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows in double precision, scaled by a power of two to keep squares in range; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, keepdims=True))[1])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _principal_axes(usable: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes by falling variance, from sums over all vectors: ``size`` squared numbers reach the driver."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _unit(_matrix(batch["embedding"], size))
            total += rows.T @ rows
        at = np.indices((size, size)).reshape(2, -1)
        yield pd.DataFrame({"i": at[0], "j": at[1], "s": total.ravel()})

    sums = usable.select("embedding").mapInPandas(moments, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    total = np.zeros((size, size))
    total[sums["i"], sums["j"]] = sums["s"]
    _, axes = np.linalg.eigh((total + total.T) / 2)
    return axes[:, ::-1]


def _place(axes: np.ndarray, width: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["embedding"], len(axes))
            cells = np.floor(_unit(rows) @ axes[:, :TILE_AXES] / width).astype(np.int32)
            yield batch[["place", "vec_id", "copies"]].assign(cell=list(cells), v=[r.tobytes() for r in rows])
    return run


def _candidates(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine is at least ``cosine`` but for rounding, adding up a few components at a time."""
    rest_a = np.sqrt(np.maximum(np.cumsum((a * a)[:, ::-1], axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum((b * b)[:, ::-1], axis=1)[:, ::-1], 0))
    size = a.shape[1]
    so_far, done = a[:, :STEP] @ b[:, :STEP].T, min(STEP, size)
    bound = np.outer(rest_a[:, done], rest_b[:, done]) if done < size else 0
    i, j = np.nonzero(so_far + bound >= cosine - 1e-9)
    so_far = so_far[i, j]
    while done < size:
        part = slice(done, done + STEP)
        so_far = so_far + np.einsum("ij,ij->i", a[i, part], b[j, part])
        done = min(done + STEP, size)
        bound = rest_a[i, done] * rest_b[j, done] if done < size else 0
        keep = so_far + bound >= cosine - 1e-9
        i, j, so_far = i[keep], j[keep], so_far[keep]
    return i, j


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def _compare(axes: np.ndarray, cosine: float) -> Callable:
    """Links between two tiles: how many each vector has, and enough of them to connect all that are linked."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["v"]), np.float64).reshape(-1, len(axes))
        turned = _unit(vectors) @ axes
        left, right = np.flatnonzero(rows["side"] == 0), np.flatnonzero(rows["side"] == 1)
        one_tile = not len(right)
        right = left if one_tile else right
        found = []
        for begin in range(0, len(left), TILE_ROWS):
            for to in range(0, len(right), TILE_ROWS):
                x, y = left[begin:begin + TILE_ROWS], right[to:to + TILE_ROWS]
                i, j = _candidates(turned[x], turned[y], cosine)
                i, j = x[i], y[j]
                near = _cosines(vectors[i], vectors[j]) >= cosine
                i, j = i[near], j[near]
                if one_tile:
                    i, j = i[i != j], j[i != j]
                links = np.bincount(i, copies[j], len(ids))
                if not one_tile:
                    links += np.bincount(j, copies[i], len(ids))
                root = np.arange(len(ids))
                while (root[i] != root[j]).any():
                    least = np.minimum(root[i], root[j])
                    np.minimum.at(root, i, least)
                    np.minimum.at(root, j, least)
                    root = root[root]
                held = np.flatnonzero(links)
                found.append(pd.DataFrame({"vec_id": ids[held], "links": links[held].astype(np.int64), "root": ids[root[held]]}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype=np.int64)
    return run


def group_near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group what links connect.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors link only within a
    label and a length. One that is null, empty or zero, holds a null, NaN or
    infinite component, or has no label or id links with nothing. Returns
    every row's ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is
    its own ``component_id``). Rows that repeat an id count as one vector if
    they are equal throughout.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))
    place = F.xxhash64("label", F.size("embedding"))
    ready = rows.where(usable).select("vec_id", "embedding", place.alias("place"), F.xxhash64("label", "embedding").alias("same")).distinct()
    firsts = (ready.groupBy("place", "same", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).transform(stored))
    size = firsts.agg(F.max(F.size("embedding"))).first()[0]
    everyone = rows.select("vec_id")
    if size is None:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = sqrt(2 - 2 * cosine) + 1e-9
    axes = _principal_axes(firsts, size)
    tiles = firsts.mapInPandas(_place(axes, width), "place long, vec_id long, copies long, cell array<int>, v binary").transform(stored)
    counts = (tiles.groupBy("place", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts")).transform(stored))
    dealt = tiles.join(counts, ["place", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    steps = [F.lit(d) for d in (-1, 0, 1)]
    other = F.array(F.col("cell")[0] + F.col("dx"), F.col("cell")[1] + F.col("dy"))
    near = (counts.select("place", "cell", "parts").withColumn("dx", F.explode(F.array(*steps))).withColumn("dy", F.explode(F.array(*steps)))
            .select("place", "cell", "parts", other.alias("other"))
            .join(counts.select("place", F.col("cell").alias("other"), F.col("parts").alias("other_parts")), ["place", "other"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
            .withColumn("a", F.struct("cell", "part")).withColumn("b", F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part")))
            .where("a <= b").select("place", "a", "b", F.xxhash64("place", "a", "b").alias("pair")))
    sides = (near.select("place", "a.cell", "a.part", "pair", F.lit(0).alias("side"))
             .unionByName(near.where("a < b").select("place", "b.cell", "b.part", "pair", F.lit(1).alias("side"))))
    found = (dealt.join(sides, ["place", "cell", "part"]).select("pair", "side", "vec_id", "copies", "v")
             .groupBy("pair").applyInPandas(_compare(axes, cosine), "vec_id long, links long, root long").transform(stored))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    known = (firsts.select("place", "same", "vec_id", "copies").join(links, "vec_id", "left").join(groups, "vec_id", "left")
             .select("place", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).transform(stored))
    keyed = rows.select("vec_id", F.when(usable, place).alias("place"), F.when(usable, F.xxhash64("label", "embedding")).alias("same"))
    return (keyed.join(known, ["place", "same"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near-equal vectors counted and its group named."""
    return group_near_vectors(read_table(spark, folder, "embeddings"))
