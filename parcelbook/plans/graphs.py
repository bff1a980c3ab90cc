"""Graph questions over the register: reference families, reach, owner clusters, transitive portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.text import normalize_name
from parcelbook.operators import documents as docs
from parcelbook.operators import graph, ownership
from parcelbook.operators.versions import KEY
from parcelbook.plans.ownership import DEFAULT_BOROUGH, DEFAULT_NUMBER, DEFAULT_STREET_LIKE
from parcelbook.plans.register import Register
from parcelbook.session import stored


def _reference_edges(reg: Register) -> DataFrame:
    """Latest real references between two latest real documents, as (document_id, reference_by_doc_id)."""
    nodes = reg.latest("real_master").select(KEY).distinct()
    refs = reg.latest("real_references").select(KEY, "reference_by_doc_id").where(
        F.col("reference_by_doc_id").isNotNull())
    return (refs.join(nodes, KEY, "left_semi")
            .join(nodes.withColumnRenamed(KEY, "reference_by_doc_id"), "reference_by_doc_id", "left_semi")
            .select(KEY, "reference_by_doc_id"))


def reference_components(spark: SparkSession, root: str) -> DataFrame:
    """Real documents grouped into families connected by cross-references (two or more documents)."""
    comps = graph.connected_components(_reference_edges(Register(spark, root)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component").where(F.col("component_size") >= 2)
            .select(F.col("node").alias(KEY), F.col("component").alias("component_id"), "component_size"))


def reference_reach(spark: SparkSession, root: str) -> DataFrame:
    """For every referring real document: how many documents its references reach transitively, and how far."""
    reach = graph.reachability(_reference_edges(Register(spark, root)))
    return reach.select(F.col("source").alias(KEY), "reachable", F.col("max_hops").cast("bigint").alias("max_hops"))


def owner_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and borrowers resolved into clusters sharing a name or a mailing address, transitively.

    Identities are linked through shared key nodes (one per name, one per
    non-NULL address) rather than pairwise, so an address shared by many
    identities adds one edge per identity, not one per pair.
    """
    reg = Register(spark, root)
    master = reg.latest("real_master")
    deeds = docs.documents_of_type(master, "DEED", "DEEDO").withColumn("__role", F.lit(2))
    mortgages = docs.documents_of_type(master, "MTGE").withColumn("__role", F.lit(1))
    roles = deeds.unionByName(mortgages)
    parties = reg.latest("real_parties").select(KEY, "party_type", normalize_name("name").alias("name"), "address_1")
    identities = (parties.join(roles, KEY).where((F.col("party_type") == F.col("__role")) & F.col("name").isNotNull())
                  .select("name", "address_1").distinct())
    ident = identities.withColumn("__id", F.to_json(F.struct(F.lit("I").alias("k"), "name", "address_1")))
    by_name = ident.select("__id", F.concat(F.lit("N\u0000"), F.col("name")).alias("__key"))
    by_addr = ident.where(F.col("address_1").isNotNull()).select(
        "__id", F.concat(F.lit("A\u0000"), F.col("address_1")).alias("__key"))
    comps = graph.connected_components(by_name.unionByName(by_addr))
    members = ident.join(comps.withColumnRenamed("node", "__id"), "__id")
    clusters = members.groupBy("component").agg(F.min("name").alias("cluster_name"),
                                                 F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "component").select("name", "address_1", "cluster_name", "cluster_size")


def landlord_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Lots, homes and assessed value that each cluster of names and addresses owns today, by the last deed of every lot.

    Equal names are always in one cluster, so a buyer's name tells its cluster.
    """
    reg = Register(spark, root)
    deeds = docs.deeds(reg.latest("real_master"), ["recorded_filed"])
    last = (docs.lot_documents(reg.latest("real_legals"), deeds).join(deeds, KEY).groupBy(*docs.LOT_KEY)
            .agg(F.max(F.struct("recorded_filed", KEY)).alias("last")).select(*docs.LOT_KEY, F.col("last.document_id").alias(KEY)))
    buyers = reg.latest("real_parties").where("party_type = 2").join(last, KEY).select(*docs.LOT_KEY, normalize_name("name").alias("name"))
    landlords = owner_clusters(spark, root).select("name", F.col("cluster_name").alias("landlord")).distinct()
    owned = buyers.distinct().join(landlords, "name").transform(stored)
    parcels = reg.parcels().groupBy(F.col("BoroCode").alias("borough"), F.col("Block").alias("block"), F.col("Lot").alias("lot")).agg(
        F.sum("UnitsRes").alias("homes"), F.sum("AssessTot").alias("value"))
    lots = owned.select("landlord", *docs.LOT_KEY).distinct().join(parcels, docs.LOT_KEY, "left").groupBy("landlord").agg(
        F.count(F.lit(1)).alias("lots"), F.coalesce(F.sum("homes"), F.lit(0)).cast("long").alias("homes"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("assessed_value"))
    names = owned.select("landlord", "name").distinct().groupBy("landlord").agg(F.count(F.lit(1)).alias("names"))
    return names.join(lots, "landlord")


def portfolio_closure(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
                      number: str = DEFAULT_NUMBER, borough: int = DEFAULT_BOROUGH) -> DataFrame:
    """The ownership portfolio extended transitively through shared names and address lines.

    Breadth-first over buyer identities (distinct name, address_1,
    address_2): round 1 reaches identities sharing a value with the seed;
    each later round those sharing a value with an identity reached before.
    Values are matched per column and each value is expanded once, so a
    widely shared value costs one join, not a pair per identity.
    """
    reg = Register(spark, root)
    flat = reg.real_flat()
    lots = ownership.lots_at_address(reg.raw("real_legals"), street_like, number, borough)
    seed = ownership.latest_buyer(flat, lots)
    deeds = ownership.deed_buyer_rows(flat).withColumn(
        "__tid", F.to_json(F.struct(*[F.col(c) for c in ownership.MATCH_COLUMNS])))
    identity_keys = deeds.select("__tid", F.explode(F.array(*[
        F.struct(F.lit(c).alias("tag"), F.col(c).alias("value")) for c in ownership.MATCH_COLUMNS
    ])).alias("k")).select("__tid", "k.tag", "k.value").where(F.col("value").isNotNull()).distinct().transform(stored)
    frontier = seed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("tag"), F.col(c).alias("value")) for c in ownership.MATCH_COLUMNS
    ])).alias("k")).select("k.tag", "k.value").where(F.col("value").isNotNull()).transform(stored)
    keys_seen = frontier
    reached = None
    hop = 0
    while True:
        hop += 1
        new = identity_keys.join(frontier, ["tag", "value"], "left_semi").select("__tid").distinct()
        if reached is not None:
            new = new.join(reached, "__tid", "left_anti")
        new = new.withColumn("hops", F.lit(hop)).transform(stored)
        if new.isEmpty():
            break
        reached = new if reached is None else reached.unionByName(new).transform(stored)
        frontier = (identity_keys.join(new, "__tid", "left_semi").select("tag", "value").distinct()
                    .join(keys_seen, ["tag", "value"], "left_anti")).transform(stored)
        keys_seen = keys_seen.unionByName(frontier).transform(stored)
    if reached is None:
        reached = deeds.select("__tid", F.lit(0).alias("hops")).limit(0)
    rows = deeds.join(reached, "__tid")
    return ownership.as_portfolio(rows, F.col("hops").cast("bigint").alias("hops"))
