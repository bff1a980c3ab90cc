"""Joining documents whose sets of word shingles are similar, by prefix filters under several token orders.

Two sets with a Jaccard similarity of at least ``t`` share so many tokens that,
under any order of all tokens, the first few of both sets meet. The orders:

* by hash: a random order that needs no statistics. Only the first part of
  each set is ever shuffled, and of that only tokens that another set's part
  holds as well go on;
* rarest first, among the tokens of that part. Most documents use up their
  prefix on tokens that no one else has and are done.

What both orders leave must have room for enough common tokens by how many each
set has in every bin of hashes. Only pairs that pass are verified on whole sets,
which are far larger than the counts. Groups are joined without comparing all
pairs: the members of each token are compared with one pivot. Those that aren't
connected yet meet again only under changes from the pivot that they have in
common, until few pairs are left. These are all compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelbook.llm.words import mix, range_hashes, slices, text_bytes, word_hashes, word_spans
from parcelbook.operators.graph import connected_components
from parcelbook.operators.joins import listed_ids
from parcelbook.session import stored
from parcelbook.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
EXTRA = 20
TURNS = 6
FEW = 16
PAIRS = 256
BINS = 16


def _shingle_sets(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, in hash order, and where each text's set starts."""
    data, offsets = text_bytes(part.column(1))
    begins, ends, first = word_spans(data, offsets)
    words = word_hashes(data, begins, ends, lower=True)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    hashes = range_hashes(words, at, np.minimum(at + width, first[text + 1]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set; 0 for the empty set."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _part_size(n: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens of a set of n go into its part.

    Any partner shares at least ``least`` of the n tokens, so the first
    n - least + extra tokens of both sets share at least ``extra``.
    """
    least = (n * percent + 99) // 100
    return np.where(n > 0, n - least + np.maximum(n // EXTRA, 1), 0)


def _sizes(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = _shingle_sets(part, width)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first).astype(np.int64)), pa.array(_signatures(hashes, first))],
                ["doc_id", "n_shingles", "signature"])
    return run


def _parts(width: int, percent: int) -> Callable:
    """The first tokens of every distinct set of a slice, under the order by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = _shingle_sets(part, width)
            signatures, chosen = np.unique(_signatures(hashes, first), return_index=True)
            n = np.diff(first)[chosen]
            sizes = _part_size(n, percent)
            one = np.repeat(np.arange(len(chosen)), sizes)
            at = first[chosen][one] + np.arange(len(one)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(signatures[one]), pa.array(n[one].astype(np.int32))],
                ["token", "signature", "n"])
    return run


def _bins(hashes: np.ndarray) -> np.ndarray:
    """How many tokens of a set have each value in their lowest bits; one to two bins for every token."""
    size = 1 << len(hashes).bit_length()
    return np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.int16)


def _whole_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = _shingle_sets(part, width)
            bins = [_bins(hashes[begin:end]) for begin, end in zip(first, first[1:])]
            starts = np.cumsum([0, *map(len, bins)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(np.concatenate(bins))),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                ["node", "n", "bins", "tokens"])
    return run


def _common_tokens(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _most_common(a: np.ndarray, b: np.ndarray) -> int:
    """The most tokens that two sets with these bins can have in common."""
    if len(a) < len(b):
        a, b = b, a
    return int(np.minimum(a.reshape(-1, len(b)).sum(axis=0), b).sum())


def _similar(percent: int, common: Callable) -> Callable:
    """The pairs (a, b) that are similar enough when ``common`` counts what they share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.asarray(batch.column(2)) + np.asarray(batch.column(3))
            (left, at), (right, to) = ((np.asarray(column.flatten()), np.cumsum([0, *column.value_lengths().to_pylist()]))
                                       for column in (batch.column(4), batch.column(5)))
            both = np.array([common(left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]) for i in range(batch.num_rows)], dtype=np.int64)
            yield batch.select([0, 1]).filter(pa.array(100 * both >= percent * (total - both)))
    return run


def _similar_pairs(pairs: DataFrame, sets: DataFrame, column: str, percent: int, common: Callable) -> DataFrame:
    """The ``pairs`` (a, b) that are similar enough by what ``sets`` holds in ``column``."""
    left, right = (sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col(column).alias(f"held_{side}")) for side in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "held_a", "held_b")
            .mapInArrow(_similar(percent, common), "a long, b long"))


def _candidates(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (token, node, n): the tokens under which a document may meet a partner after both orders."""
    columns = "token long, signature long, n int"
    held = (docs.mapInArrow(_parts(width, percent), columns).groupBy("token")
            .agg(F.count(F.lit(1)).alias("held"), F.min("signature").alias("least"), F.max("signature").alias("most"))
            .where(F.col("least") < F.col("most")).select("token", "held").transform(stored))
    least = F.floor((F.col("n") * percent + 99) / 100)
    part = F.col("n") - least + F.greatest(F.floor(F.col("n") / EXTRA), F.lit(1))
    met = F.greatest(F.floor(least / EXTRA), F.lit(1))
    shared = (docs.mapInArrow(_parts(width, percent), columns).join(held, "token")
              .groupBy("signature", "n").agg(F.collect_set(F.struct("held", "token")).alias("tokens")))
    alone = part - F.size("tokens")
    prefix = (part - met + 1 - alone).cast("int")
    return (shared.where(prefix > 0)
            .select("signature", "n", F.explode(F.slice(F.sort_array("tokens"), F.lit(1), prefix)).alias("t"))
            .join(nodes.select("signature", "node"), "signature").select(F.col("t.token").alias("token"), "node", "n"))


def _with_common_tokens(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``rows`` with how many tokens of the whole set other documents hold too, by BINS bins of hashes.

    ``rest`` counts all other tokens. Documents that have too many of those to link are left out.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("token")
    place = F.pmod("token", F.lit(BINS))
    common = (tokens.join(shared, "token").groupBy("node")
              .agg(F.count(F.lit(1)).alias("common"), *[F.count_if(place == i).cast("int").alias(f"bin{i}") for i in range(BINS)])
              .select("node", "common", F.struct(*[f"bin{i}" for i in range(BINS)]).alias("shared")))
    return (rows.select("token", "node", "n").join(common, "node").where(100 * F.col("common") >= percent * F.col("n"))
            .select("token", "node", "n", (F.col("n") - F.col("common")).alias("rest"), "shared"))


def _may_link(percent: int) -> Column:
    """Whether a member and a pivot leave room for enough common tokens.

    Similar sets have at least ``percent / (100 + percent)`` of their summed
    sizes in common, and in no bin more than the smaller of their counts.
    """
    most = reduce(Column.__add__, [F.least(f"shared.bin{i}", f"p.shared.bin{i}") for i in range(BINS)])
    return most >= (F.col("n") + F.col("p.n")) * percent / (100 + percent) - 1e-6


def _undecided(rows: DataFrame) -> DataFrame:
    """The ``rows`` of tokens whose documents aren't all connected, under one token for each set of documents.

    All tokens of a passage stand in the same documents. Under each of them the same pairs would meet again.
    """
    members = rows.groupBy("token").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("held"),
        F.bit_xor(F.xxhash64("node")).alias("h"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("i")).where("x < y")
    return rows.join(members.groupBy("held", "h", "i").agg(F.min("token").alias("token")).select("token"), "token")


def _changes(percent: int) -> Callable:
    """The tokens that only one of a pivot and a member has, under keys of that pivot.

    ``least`` is how many of them the member has in common with any similar
    document that lies as far from the pivot or farther, and isn't similar to
    the pivot itself. With d changes, a set of n tokens has a distance of
    ``(100 + percent) * d - (100 - percent) * n``. Similar sets have their
    summed distances by ``2 * (100 + percent)`` of their changes in common. A
    set that isn't similar to the pivot has a distance above
    ``(100 - percent)`` times the pivot's size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, PAIRS) for batch in batches for at in range(0, batch.num_rows, PAIRS)):
            pivots, nodes = np.asarray(part.column(0)), np.asarray(part.column(1))
            sizes = [np.asarray(part.column(i).value_lengths()).astype(np.int64) for i in (2, 3)]
            pair = np.concatenate([np.repeat(np.arange(part.num_rows), size) for size in sizes])
            tokens = np.concatenate([np.asarray(part.column(i).flatten()) for i in (2, 3)])
            order = np.lexsort((tokens, pair))
            pair, tokens = pair[order], tokens[order]
            twice = (pair[1:] == pair[:-1]) & (tokens[1:] == tokens[:-1])
            once = ~(np.append(twice, False) | np.insert(twice, 0, False))
            pair, tokens = pair[once], tokens[once]
            distance = (100 + percent) * np.bincount(pair, minlength=part.num_rows) - (100 - percent) * sizes[1]
            partner = np.maximum(distance, (100 - percent) * sizes[0] + 1)
            least = -(-(distance + partner) // (2 * (100 + percent)))
            keys = mix(tokens.view(np.uint64) ^ mix(pivots.view(np.uint64))[pair]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(pivots[pair]), pa.array(nodes[pair]), pa.array(least[pair])],
                                             ["token", "pivot", "node", "least"])
    return run


def _by_changes(rows: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``rows`` under new tokens: what sets each document apart from the pivot it was compared with.

    Copies of one text share most tokens, but each has changes of its own. Two
    that link without being connected by the pivot have ``least`` changes in
    common. Counted from the most frequent one, the last of these stands at
    place ``least`` or later, and there most copies have only changes that no
    one else has. One of both documents is ``near`` under that token.
    """
    pairs = rows.join(pivots.select("token", F.col("p.node").alias("pivot")), "token").select("pivot", "node").distinct()
    changes = (pairs.join(sets.select(F.col("node").alias("pivot"), F.col("tokens").alias("held")), "pivot")
               .join(sets.select("node", "tokens"), "node").select("pivot", "node", "held", "tokens")
               .mapInArrow(_changes(percent), "token long, pivot long, node long, least long").transform(stored))
    held = changes.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    place = F.row_number().over(Window.partitionBy("pivot", "node").orderBy(F.desc("held"), "token"))
    shared = changes.join(held, "token").select("token", "node", (place >= F.col("least")).alias("near")).transform(stored)
    documents = rows.drop("token", "near").dropDuplicates(["node"])
    return shared.join(shared.where("near").select("token").distinct(), "token", "left_semi").join(documents, "node")


def _components(open_rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The component of every document that links connect to another which shares a token of ``open_rows``.

    The original of a group of copies has few tokens of its own, a small ``rest``, and makes a good pivot.
    Once at most FEW pairs a row are left, or in the last of TURNS turns, all pairs left are compared.
    """
    components = open_rows.sparkSession.createDataFrame([], "node long, component long")
    rows = _undecided(open_rows.withColumn("component", F.col("node")).withColumn("near", F.lit(True)).transform(stored)).transform(stored)
    for turn in range(TURNS):
        members = rows.groupBy("token").agg(F.count(F.lit(1)).alias("held"), F.count_if("near").alias("near"))
        held, pairs_left = members.agg(F.sum("held"), F.sum(F.col("held") * F.col("near"))).first()
        if not pairs_left:
            break
        last = turn == TURNS - 1 or turn > 0 and pairs_left <= FEW * held
        pivots = rows.where("near").select("token", F.struct("rest", "node", "n", "shared", "component").alias("p"))
        if not last:
            pivots = pivots.groupBy("token").agg(F.min("p").alias("p"))
        pivots = pivots.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))).transform(stored)
        pairs = (rows.join(pivots, "token").where((F.col("component") != F.col("p.component")) & _may_link(percent))
                 .select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b")).distinct())
        likely = _similar_pairs(pairs, sets, "bins", percent, _most_common).transform(stored)
        found = _similar_pairs(likely, sets, "tokens", percent, _common_tokens).transform(stored)
        if not found.isEmpty():
            components = connected_components(components.toDF("a", "b").unionByName(found)).transform(stored)
        if last:
            break
        rows = (rows.join(pivots.select("token", F.col("p.node").alias("node")), ["token", "node"], "left_anti")
                .join(components.withColumnRenamed("component", "now"), "node", "left").withColumn("component", F.coalesce("now", "component")).drop("now"))
        rows = _by_changes(_undecided(rows.transform(stored)).transform(stored), pivots, sets, percent)
        rows = _undecided(rows.transform(stored)).transform(stored)
    return components


def join_similar_documents(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by links between similar sets of ``width``-word shingles.

    Words are lower-cased (A-Z) and separated by space characters. A text with
    fewer than ``width`` words has its whole sequence as one shingle; one
    without words has none and links with nothing. Two documents link when
    their sets' intersection is at least ``percent`` hundredths of their union.
    Only ``doc_id`` and ``text`` are read. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links. Rows that repeat
    an id all return; one without id keeps a null component and links no one.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = docs.mapInArrow(_sizes(width), "doc_id long, n_shingles long, signature long").transform(stored)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (sizes.where("n_shingles > 0 and doc_id is not null").groupBy("signature").agg(F.min("doc_id").alias("node"))
             .repartition(partitions).transform(stored))
    rows = _candidates(docs.where(F.col("doc_id").isNotNull()), nodes, width, percent).transform(stored)
    asked = rows.select("node").distinct().transform(stored).transform(listed_ids)
    sets = (docs.join(asked, docs["doc_id"] == asked["node"], "left_semi").mapInArrow(_whole_sets(width), "node long, n long, bins array<smallint>, tokens array<long>")
            .dropDuplicates(["node"]).transform(stored))
    parts = _components(_with_common_tokens(rows, sets, percent), sets, percent).transform(stored)
    groups = (nodes.join(parts, "node", "left").select("signature", F.coalesce("component", "node").alias("component_id"))
              .repartition(partitions).transform(stored))
    return (sizes.withColumn("key", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("signature")))
            .join(groups.withColumnRenamed("signature", "key"), "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return join_similar_documents(read_table(spark, folder, "documents"))
