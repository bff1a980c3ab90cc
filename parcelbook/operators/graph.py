"""Graph operators on edge DataFrames: connected components and reachability.

Both are iterative: each round is a few joins and grouped aggregates, and the
working set is checkpointed to the session's shared checkpoint folder every
round, so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.session import stored


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    e = edges.toDF("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _all_stars(adj: DataFrame) -> bool:
    """Whether every node is the least of its component or linked to that one alone."""
    smaller, larger = F.col("v") < F.col("u"), F.col("v") > F.col("u")
    nodes = adj.groupBy("u").agg(F.count_if(smaller).alias("smaller"), F.count_if(larger).alias("larger"))
    return nodes.where("smaller > 1 or smaller = 1 and larger > 0").isEmpty()


def _with_least(adj: DataFrame) -> DataFrame:
    """Every adjacency row with ``__m``, the least neighbour of its node.

    The least neighbours are stored first, dealt out at random. The join then
    has to shuffle two plain tables, and only then does AQE split the
    partition of a hub, which is linked to most nodes of its component.
    """
    least = adj.groupBy("u").agg(F.min("v").alias("__m"))
    partitions = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return adj.join(least.repartition(partitions).transform(stored), "u")


def _large_star(adj: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the node's least closed neighbour."""
    hooked = (_with_least(adj).where(F.col("v") > F.col("u"))
              .select(F.col("v").alias("a"), F.least(F.col("u"), F.col("__m")).alias("b")))
    return _undirected(hooked)


def _small_star(adj: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the least of them."""
    smaller = _with_least(adj.where(F.col("v") < F.col("u")))
    to_least = smaller.select(F.col("v").alias("a"), F.col("__m").alias("b"))
    self_to_least = smaller.select(F.col("u").alias("a"), F.col("__m").alias("b"))
    return _undirected(to_least.unionByName(self_to_least))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node touched by an edge: ``(node, component)``.

    ``edges`` has two columns of node ids (direction ignored, self-loops and
    repeats harmless); ``component`` is the least node id of the component.
    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until every
    node is linked to its component's least id and nothing else. No round
    gathers a neighbourhood in one place: each is a grouped minimum (combined
    map-side) and a shuffled join on the node, whose hub partitions AQE splits.
    """
    adj = _undirected(edges).transform(stored)
    while not _all_stars(adj):
        adj = _small_star(_large_star(adj).transform(stored)).transform(stored)
    roots = adj.groupBy("u").agg(F.min("v").alias("__m"))
    return roots.select(F.col("u").alias("node"), F.least(F.col("u"), F.col("__m")).alias("component"))


def reachability(edges: DataFrame) -> DataFrame:
    """Per source with an outgoing edge: nodes reachable in one or more steps and the farthest shortest distance.

    Breadth-first from every source at once: each round extends the frontier
    by one edge and keeps only (source, node) pairs not seen before, so
    cycles end the search. Every round's new pairs are stored once and never
    written again. Returns ``(source, reachable, max_hops)``; the source
    itself never counts. The pairs kept are the reachability relation itself,
    which is what the counts are over.
    """
    e = (edges.toDF("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                        & (F.col("src") != F.col("dst"))).distinct().transform(stored))
    step = e.select(F.col("src").alias("source")).distinct().select("source", F.col("source").alias("node"), F.lit(0).alias("hops"))
    visited = step = step.transform(stored)
    hops = 0
    while not step.isEmpty():
        hops += 1
        step = (step.join(e, step["node"] == e["src"])
                .select("source", F.col("dst").alias("node")).distinct()
                .join(visited.select("source", "node"), ["source", "node"], "left_anti")
                .select("source", "node", F.lit(hops).alias("hops"))).transform(stored)
        visited = visited.unionByName(step)
    reached = visited.where(F.col("hops") > 0)
    return reached.groupBy("source").agg(F.count(F.lit(1)).alias("reachable"), F.max("hops").alias("max_hops"))
