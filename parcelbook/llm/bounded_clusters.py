"""Clustering vectors around centroids, with a heap per cluster telling which vectors to look at again.

A vector stays with its centroid as long as the distance to it (upper) is below
the distance to any other (lower). The gap between both shrinks by no more than
the centroids move. So each cluster keeps a heap of its vectors' gaps, each
offset by how far the centroids had moved when it was measured. In the next
round only the vectors whose gap is used up are popped, compared with all
centroids and pushed again; the others aren't touched.

Vectors are turned into whole numbers and all sums and distances are exact, so
results don't depend on how the table is split. Vectors lie in blocks that are
stored once; the heaps, far smaller, are stored anew in every round.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.session import stored
from parcelbook.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
SCALE = 256
SEED = 2
BLOCK = 10_000
LARGEST = 1 << 27  # squared distances of 64 components up to here fit 64 bits
MARGIN = 1e-9  # rounding errors of a distance, as a share of it, are far smaller

STATE = "block long, gaps binary, members binary, sizes binary, moved binary"


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every centroid."""
    exact = np.float64 if max(np.abs(rows).max(initial=0), np.abs(centroids).max()) < 1 << 22 else np.int64  # doubles are exact to 2**53
    x, c = rows.astype(exact), centroids.astype(exact)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of at most ``BLOCK`` vectors, one row each."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for begin in range(0, len(batch), BLOCK):
            part = batch.iloc[begin:begin + BLOCK]
            rows, ids = np.stack(part["whole"]).astype(np.int32), part["vec_id"]
            yield pd.DataFrame({"block": [number], "ids": [ids.fillna(0).to_numpy(np.int64).tobytes()],
                                "named": [ids.notna().to_numpy().tobytes()], "rows": [rows.tobytes()]})
            number += 1


def _reassign(rows: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Pop the vectors whose gap is used up, find their nearest centroid and push them there.

    Returns what each cluster gains: its vectors and their component sums.
    """
    expired, left = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster]:
            expired.append(heapq.heappop(heap)[1])
            left.append(cluster)
    if not any(heaps) and not expired:  # the first round
        expired, left = list(range(len(rows))), [-1] * len(rows)
    moved = np.zeros((len(centroids), rows.shape[1] + 1), np.int64)
    if not expired:
        return moved
    squared = _distances(rows[expired], centroids)
    nearest, at = squared.argmin(axis=1), np.arange(len(expired))  # the first of equally near ones
    upper = np.sqrt(squared[at, nearest].astype(np.float64))
    lower = np.full(len(at), np.inf)
    if len(centroids) > 1:
        squared[at, nearest] = np.iinfo(np.int64).max
        lower = np.sqrt(squared.min(axis=1).astype(np.float64))
        lower -= MARGIN * (lower + upper + drift[nearest])
    for gap, row, cluster in zip((lower - upper + drift[nearest]).tolist(), expired, nearest.tolist()):
        heapq.heappush(heaps[cluster], (gap, row))
    left, changed = np.array(left), np.flatnonzero(nearest != left)
    gains = np.column_stack([np.ones(len(changed), np.int64), rows[expired][changed].astype(np.int64)])
    np.add.at(moved, nearest[changed], gains)
    known = left[changed] >= 0
    np.subtract.at(moved, left[changed][known], gains[known])
    return moved


def _round(size: int, centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """A round over stored blocks; a block without heaps yet has all its vectors compared."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for block in batch.itertuples():
                heaps: list[list[tuple[float, int]]] = [[] for _ in centroids]
                if block.sizes is not None:
                    ends = np.cumsum(np.frombuffer(block.sizes, np.int32))
                    pairs = list(zip(np.frombuffer(block.gaps, np.float64).tolist(), np.frombuffer(block.members, np.int32).tolist()))
                    heaps = [pairs[a:b] for a, b in zip([0, *ends], ends)]
                moved = _reassign(np.frombuffer(block.rows, np.int32).reshape(-1, size), heaps, centroids, drift)
                pairs = [pair for heap in heaps for pair in heap]
                out.append((block.block, np.array([gap for gap, _ in pairs]).tobytes(), np.array([row for _, row in pairs], np.int32).tobytes(),
                            np.array([len(heap) for heap in heaps], np.int32).tobytes(), moved.tobytes()))
            yield pd.DataFrame(out, columns=["block", "gaps", "members", "sizes", "moved"])
    return run


def _gains(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What all blocks moved, added up within each task, then over tasks; one number per centroid and component arrives here."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for moved in batch["moved"]:
                total += np.frombuffer(moved, np.int64)
        yield pd.DataFrame({"at": np.arange(len(total)), "gain": total})

    sums = (state.select("moved").mapInPandas(run, "at long, gain long").groupBy("at")
            .agg(F.sum(F.col("gain").cast("decimal(38,0)")).alias("gain")).collect())
    out = np.zeros(shape[0] * shape[1], object)
    for row in sums:
        out[row["at"]] = int(row["gain"])
    return out.reshape(shape)


def _assigned(size: int, centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                rows = np.frombuffer(block.rows, np.int32).reshape(-1, size)
                members = np.frombuffer(block.members, np.int32)
                cluster = np.repeat(np.arange(len(centroids), dtype=np.int32), np.frombuffer(block.sizes, np.int32))
                apart = rows[members].astype(np.int64) - centroids[cluster]
                ids = pd.Series(np.frombuffer(block.ids, np.int64)[members], dtype="Int64")
                yield pd.DataFrame({"vec_id": ids.where(np.frombuffer(block.named, bool)[members]), "cluster": cluster,
                                    "distance": (apart * apart).sum(axis=1)})
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Reads ``vec_id`` and ``embedding``. Vectors of another length than
    ``size``, null ones and those with a null, NaN or infinite component are
    left out, as are components beyond ``LARGEST`` once scaled. Component
    ``x`` becomes ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer vectors than
    ``clusters``, each is one. Ties go to the smaller cluster number; an empty
    cluster keeps its centroid. Repeated rows count as often as they stand.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster
    and over all) and ``centroid`` (whole numbers).
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
              .where((F.size("embedding") == size) & finite)
              .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("int")).alias("whole")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "whole").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<int>")
    centroids = np.array([r.whole for r in first], np.int64)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (usable.mapInPandas(_blocks, "block long, ids binary, named binary, rows binary")
              .repartition(parts, "block").transform(stored))
    state = spark.createDataFrame([], STATE)
    totals, drift = np.zeros((len(centroids), size + 1), object), np.zeros(len(centroids))
    for number in range(rounds + 1):
        state = (blocks.join(state.drop("moved"), "block", "left").select("block", "rows", "gaps", "members", "sizes")
                 .mapInPandas(_round(size, centroids, drift), STATE).transform(stored))
        if number == rounds:
            break
        totals = totals + _gains(state, totals.shape)
        new = np.array([[s // row[0] for s in row[1:]] if row[0] else old for row, old in zip(totals.tolist(), centroids.tolist())], np.int64)
        steps = np.sqrt(((new - centroids) ** 2).sum(axis=1).astype(np.float64))
        drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids = new
    assigned = (blocks.join(state.drop("moved", "gaps"), "block").select("ids", "named", "rows", "members", "sizes")
                .mapInPandas(_assigned(size, centroids), schema).transform(stored))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster, its distance to the centroid and the centroid's digest."""
    return (cluster_vectors(read_table(spark, folder, "embeddings"))
            .withColumn("centroid_sha256", F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)).drop("centroid"))
