"""Ownership questions: who last bought at an address, and what else they bought.

The seed is the most recently recorded deed buyer on the lots found at an
address; a buyer's portfolio is every deed purchase whose buyer shares the
seed's name, first address line or second address line (exact match, NULL
never equal).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.functions.dates import format_utc
from parcelbook.functions.geo import with_lonlat
from parcelbook.operators.versions import is_deed
from parcelbook.session import stored

LOT_KEY = ["borough", "block", "lot"]
MATCH_COLUMNS = ["name", "address_1", "address_2"]
BUYER_ROLE = 2

PORTFOLIO_COLUMNS = ["x", "y", "borough", "block", "lot", "street_name", "street_number", "recorded_filed",
                     "address_1", "address_2", "name", "amount"]


def at_address(legals: DataFrame, street_like: str, number: str, borough: int | None = None) -> DataFrame:
    """Legal rows whose street matches a LIKE pattern and whose number is equal.

    ``%`` and ``_`` are the only wildcards and none is added; the comparison is
    case-sensitive. Values are passed as literals, never pasted into SQL.
    """
    cond = F.col("street_name").like(street_like) & (F.col("street_number") == F.lit(number))
    if borough is not None:
        cond = cond & (F.col("borough") == F.lit(borough))
    return legals.where(cond)


def lots_at_address(legals: DataFrame, street_like: str, number: str, borough: int | None = None) -> DataFrame:
    """Distinct (borough, block, lot) placed at an address by any legal row given."""
    return at_address(legals, street_like, number, borough).select(*LOT_KEY).distinct()


def recorded_between(df: DataFrame, doc_type: str, start: str, end: str) -> DataFrame:
    """Rows of one document type recorded from ``start`` to ``end`` (dates, both at midnight, inclusive)."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.lit(end).cast("date").cast("timestamp_ntz")
    return df.where((F.col("doc_type") == F.lit(doc_type)) & F.col("recorded_filed").between(lo, hi))


def deed_buyer_rows(flat: DataFrame) -> DataFrame:
    """Flat rows of deed buyers: doc_type DEED or DEEDO and party_type 2."""
    return flat.where(is_deed(F.col("doc_type")) & (F.col("party_type") == BUYER_ROLE))


def seed_order() -> list[Column]:
    """Newest recording first, then greatest document id, then least name and addresses (NULLs last)."""
    return [F.col("recorded_filed").desc(), F.col("document_id").desc(),
            F.col("name").asc_nulls_last(), F.col("address_1").asc_nulls_last(),
            F.col("address_2").asc_nulls_last()]


def latest_buyer(flat: DataFrame, lots: DataFrame) -> DataFrame:
    """At most one row: the most recently recorded deed buyer on ``lots``.

    A global top-1, planned as TakeOrderedAndProject: each task keeps its own
    best row and only those meet in the final step, so nothing is sorted in
    full.
    """
    on_lots = deed_buyer_rows(flat).join(lots, LOT_KEY, "left_semi")
    return (on_lots.select("address_1", "address_2", "name", "recorded_filed", "document_id")
            .orderBy(*seed_order()).limit(1))


def shares_identity(row_side: str, seed_side: str) -> Column:
    """Name, first address line or second address line equal; NULL never matches."""
    return ((F.col(f"{row_side}.address_1") == F.col(f"{seed_side}.address_1"))
            | (F.col(f"{row_side}.address_2") == F.col(f"{seed_side}.address_2"))
            | (F.col(f"{row_side}.name") == F.col(f"{seed_side}.name")))


def portfolio_rows(flat: DataFrame, seed: DataFrame) -> DataFrame:
    """Deed-buyer flat rows sharing an identity column with the seed.

    The seed holds at most one row (a top-1), so it is broadcast and the deed
    rows stream past it once; repeats of the flat table are kept.
    """
    seed1 = F.broadcast(seed.select(*MATCH_COLUMNS).limit(1)).alias("seed")
    return deed_buyer_rows(flat).alias("r").join(seed1, shares_identity("r", "seed")).select("r.*")


def as_portfolio(rows: DataFrame, *extra: Column) -> DataFrame:
    """Portfolio output columns: coordinates, lot, address, recording time as text, buyer, amount."""
    return rows.select(
        F.col("pl_XCoord").alias("x"), F.col("pl_YCoord").alias("y"), "borough", "block", "lot",
        "street_name", "street_number", format_utc(F.col("recorded_filed")).alias("recorded_filed"),
        "address_1", "address_2", "name", F.col("doc_amount").alias("amount"), *extra)


def ownership_portfolio(flat: DataFrame, raw_legals: DataFrame, street_like: str, number: str,
                        borough: int) -> DataFrame:
    """Every deed purchase by a buyer sharing an identity with the address's latest buyer.

    Lots are looked up in the raw legals, superseded versions included, so an
    address a lot used to carry still finds it. One hop only.
    """
    lots = lots_at_address(raw_legals, street_like, number, borough)
    return as_portfolio(portfolio_rows(flat, latest_buyer(flat, lots)))


def row_properties(df: DataFrame, columns: list[str]) -> Column:
    """Map of column name to the column's value as text (NULL stays NULL)."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*pairs)


def map_points(rows: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Located points: longitude, latitude and every attribute of the row as text."""
    located = with_lonlat(rows, x, y)
    return located.select("lon", "lat", row_properties(located, rows.columns).alias("properties"))


def lot_seeds(deed_rows: DataFrame) -> DataFrame:
    """Per non-NULL lot among deed-buyer rows, its seed buyer by the seed order.

    Two grouped aggregates instead of a window per lot: the newest
    (recorded_filed, document_id) first, then the least (name, address_1,
    address_2) with NULLs last among that document's rows. Both combine
    map-side, so a lot named by very many deeds never gathers them in one task.
    """
    rows = deed_rows.where(F.col("borough").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull())
    newest = rows.groupBy(*LOT_KEY).agg(F.max(F.struct("recorded_filed", "document_id")).alias("__k"))
    candidates = (rows.join(newest, LOT_KEY)
                  .where((F.col("recorded_filed") == F.col("__k.recorded_filed"))
                         & (F.col("document_id") == F.col("__k.document_id"))))
    order = F.struct(*[x for c in MATCH_COLUMNS for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])
    best = candidates.groupBy(*LOT_KEY).agg(F.min(F.struct(order.alias("o"), F.col("recorded_filed"))).alias("__b"))
    return best.select(*LOT_KEY, *[F.col(f"__b.o.{c}").alias(c) for c in MATCH_COLUMNS],
                       F.col("__b.recorded_filed").alias("recorded_filed"))


def _common_lots(value_lots: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """How many lots all values of each set in ``sets`` share: ``(values, lots)``, sets without any left out.

    Only the lots of the set's rarest value are listed and looked up under the
    others, so a name or address with very many lots is never listed for each
    of the identities that carry it.
    """
    rarest = (sets.select("values", F.explode("values").alias("value")).join(sizes, "value")
              .groupBy("values").agg(F.min(F.struct("lots", "value")).alias("__r"))
              .select("values", F.col("__r.value").alias("value")))
    listed = rarest.join(value_lots, "value").select(
        "values", *LOT_KEY, F.explode(F.array_except("values", F.array("value"))).alias("value"))
    return (listed.join(value_lots, ["value", *LOT_KEY]).groupBy("values", *LOT_KEY).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") == F.size("values") - 1).groupBy("values").agg(F.count(F.lit(1)).alias("lots")))


def portfolio_lots(deed_rows: DataFrame, identities: DataFrame) -> DataFrame:
    """For each distinct identity with any: the distinct lots of deed rows that share its name or an address.

    By inclusion-exclusion over the lots of each value and those that two or
    three values share. Identity columns return as ``__l_<column>``.
    """
    lots = deed_rows.where(F.col("borough").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull())
    held = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("text")) for i, c in enumerate(MATCH_COLUMNS)])
    value_lots = (lots.select(F.explode(held).alias("value"), *LOT_KEY).where(F.col("value.text").isNotNull())
                  .distinct().transform(stored))
    sizes = value_lots.groupBy("value").agg(F.count(F.lit(1)).alias("lots")).transform(stored)
    subsets = F.array(*[F.array(*[held[i] for i in chosen]) for n in (1, 2, 3) for chosen in combinations(range(3), n)])
    sets = (identities.select(*MATCH_COLUMNS, F.explode(subsets).alias("values"))
            .where(~F.exists("values", lambda v: v["text"].isNull())).transform(stored))
    shared = _common_lots(value_lots, sizes, sets.where(F.size("values") > 1).select("values").distinct())
    counts = sizes.select(F.array("value").alias("values"), "lots").unionByName(shared)
    sign = F.when(F.size("values") == 2, -1).otherwise(1)
    return (sets.join(counts, "values").groupBy(*[F.col(c).alias(f"__l_{c}") for c in MATCH_COLUMNS])
            .agg(F.sum(sign * F.col("lots")).alias("portfolio_lots")))


def portfolio_counts(deed_rows: DataFrame, identities: DataFrame) -> DataFrame:
    """For each identity (name, address_1, address_2): deed rows sharing any of them, and their distinct lots.

    Rows are counted by inclusion-exclusion over per-value counts: one
    grouping-sets aggregate counts every non-empty subset of the three columns,
    and each identity looks up its seven terms in one join, so no identity is
    ever paired with individual rows. Lots are counted likewise, see
    ``portfolio_lots``.
    """
    ident = identities.select(*MATCH_COLUMNS).distinct()
    # Every non-empty subset of the identity columns, counted in one grouping-sets pass.
    subsets = [("name",), ("address_1",), ("address_2",), ("name", "address_1"), ("name", "address_2"),
               ("address_1", "address_2"), ("name", "address_1", "address_2")]
    absent = "\u0000"  # stands for a column outside a subset; names and addresses never contain it

    def set_id(cols) -> int:
        return sum(1 << (2 - i) for i, c in enumerate(MATCH_COLUMNS) if c not in cols)

    counts = (deed_rows.groupingSets([list(c) for c in subsets], *MATCH_COLUMNS)
              .agg(F.count(F.lit(1)).alias("__c"), F.grouping_id().alias("__set"),
                   *[F.grouping(c).alias(f"__out_{c}") for c in MATCH_COLUMNS])
              .select("__set", "__c", *[F.when(F.col(f"__out_{c}") == 1, F.lit(absent)).otherwise(F.col(c))
                                        .alias(f"__k_{c}") for c in MATCH_COLUMNS]))
    lookups = ident.select(*MATCH_COLUMNS, F.explode(F.array(*[
        F.struct(F.lit(set_id(cols)).cast("bigint").alias("set"), F.lit(1 if len(cols) % 2 else -1).alias("sign"),
                 *[(F.col(c) if c in cols else F.lit(absent)).alias(c) for c in MATCH_COLUMNS])
        for cols in subsets])).alias("__l"))
    # A member column that is NULL on the identity side never equals anything, so that term counts 0.
    terms = lookups.join(counts, (F.col("__l.set") == F.col("__set"))
                         & (F.col("__l.name") == F.col("__k_name"))
                         & (F.col("__l.address_1") == F.col("__k_address_1"))
                         & (F.col("__l.address_2") == F.col("__k_address_2")), "left")
    counted = terms.groupBy(*MATCH_COLUMNS).agg(
        F.sum(F.col("__l.sign") * F.coalesce(F.col("__c"), F.lit(0))).cast("bigint").alias("portfolio_rows"))

    return counted.join(portfolio_lots(deed_rows, ident), [F.col(c).eqNullSafe(F.col(f"__l_{c}")) for c in MATCH_COLUMNS], "left").select(
        *MATCH_COLUMNS, "portfolio_rows",
        F.coalesce(F.col("portfolio_lots"), F.lit(0)).cast("bigint").alias("portfolio_lots"))


def portfolio_sizes(flat: DataFrame) -> DataFrame:
    """Every lot's latest deed buyer and the size of that buyer's portfolio (rows and distinct lots).

    The deed rows are stored once: every count below reads them, and each
    would join the whole register again.
    """
    rows = deed_buyer_rows(flat).select(*LOT_KEY, *MATCH_COLUMNS, "recorded_filed", "document_id").transform(stored)
    seeds = lot_seeds(rows)
    sizes = portfolio_counts(rows, seeds).select(*[F.col(c).alias(f"__p_{c}") for c in MATCH_COLUMNS],
                                                 "portfolio_rows", "portfolio_lots")
    joined = seeds.join(sizes, [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in MATCH_COLUMNS])
    return joined.select(*LOT_KEY, *MATCH_COLUMNS, "recorded_filed", "portfolio_rows", "portfolio_lots")
