"""Flat tables, ownership and location queries over a stored register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions.geo import with_lonlat
from parcelbook.operators import ownership
from parcelbook.plans import sql_text
from parcelbook.plans.register import Register

# The address the ownership questions start from unless told otherwise.
DEFAULT_STREET_LIKE = "VANTAGE%"
DEFAULT_NUMBER = "1"
DEFAULT_BOROUGH = 1


def flatten_real(spark: SparkSession, root: str) -> DataFrame:
    """Real-property flat table: latest documents with lots, parties, references, codes and parcels."""
    return Register(spark, root).real_flat()


def flatten_personal(spark: SparkSession, root: str) -> DataFrame:
    """Personal-property (UCC) flat table, built like the real one plus collateral."""
    return Register(spark, root).personal_flat()


def lots_at_address(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
                    number: str = DEFAULT_NUMBER, borough: int = DEFAULT_BOROUGH) -> DataFrame:
    """Parcels that any real legal row, superseded versions included, places at an address."""
    return ownership.lots_at_address(Register(spark, root).raw("real_legals"), street_like, number, borough)


def latest_owner(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
                 number: str = DEFAULT_NUMBER, borough: int = DEFAULT_BOROUGH) -> DataFrame:
    """The most recently recorded deed buyer across the parcels at an address."""
    reg = Register(spark, root)
    lots = ownership.lots_at_address(reg.raw("real_legals"), street_like, number, borough)
    return ownership.latest_buyer(reg.real_flat(), lots).select("address_1", "address_2", "name",
                                                                "recorded_filed")


def ownership_portfolio(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
                        number: str = DEFAULT_NUMBER, borough: int = DEFAULT_BOROUGH) -> DataFrame:
    """Every deed purchase by a buyer sharing the name or an address line of the address's latest buyer."""
    reg = Register(spark, root)
    return ownership.ownership_portfolio(reg.real_flat(), reg.raw("real_legals"), street_like, number, borough)


def map_points(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
               number: str = DEFAULT_NUMBER, borough: int = DEFAULT_BOROUGH) -> DataFrame:
    """The ownership portfolio as longitude/latitude points carrying all their attributes."""
    return ownership.map_points(ownership_portfolio(spark, root, street_like, number, borough))


def parcel_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude of every parcel with state-plane coordinates."""
    parcels = Register(spark, root).parcels().select("Borough", "Block", "Lot", "XCoord", "YCoord")
    return with_lonlat(parcels, "XCoord", "YCoord").select("Borough", "Block", "Lot", "lon", "lat")


def address_history(spark: SparkSession, root: str, street_like: str = DEFAULT_STREET_LIKE,
                    number: str = DEFAULT_NUMBER) -> DataFrame:
    """Every real flat row at an address (any borough), newest transaction date first, unknown dates last."""
    flat = Register(spark, root).real_flat()
    return ownership.at_address(flat, street_like, number).orderBy(F.col("doc_date").desc_nulls_last())


# DuckDB statements of the same results, over the stored tables.
FLATTEN_REAL_SQL = f"SELECT * FROM {sql_text.REAL_FLAT}"
FLATTEN_PERSONAL_SQL = f"SELECT * FROM {sql_text.PERSONAL_FLAT}"
LOTS_AT_ADDRESS_SQL = """SELECT DISTINCT borough, block, lot FROM real_legals
WHERE street_name LIKE 'VANTAGE%' AND street_number = '1' AND borough = 1"""
_SEED = f"""deeds AS (SELECT * FROM {sql_text.REAL_FLAT} WHERE doc_type IN ('DEED', 'DEEDO') AND party_type = 2),
seed AS (SELECT * FROM deeds WHERE (borough, block, lot) IN ({LOTS_AT_ADDRESS_SQL})
  ORDER BY recorded_filed DESC, document_id DESC, name ASC NULLS LAST, address_1 ASC NULLS LAST,
  address_2 ASC NULLS LAST LIMIT 1)"""
LATEST_OWNER_SQL = f"WITH {_SEED} SELECT address_1, address_2, name, recorded_filed FROM seed"
OWNERSHIP_PORTFOLIO_SQL = f"""WITH {_SEED}
SELECT r.pl_XCoord AS x, r.pl_YCoord AS y, r.borough, r.block, r.lot, r.street_name, r.street_number,
  strftime(r.recorded_filed, '%Y-%m-%d %H:%M:%S.%f') AS recorded_filed, r.address_1, r.address_2, r.name,
  r.doc_amount AS amount
FROM deeds r JOIN seed s ON r.address_1 = s.address_1 OR r.address_2 = s.address_2 OR r.name = s.name"""


def portfolio_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For every lot: its latest deed buyer and how many deed rows and lots that buyer's portfolio holds."""
    return ownership.portfolio_sizes(Register(spark, root).real_flat())


def document_search(spark: SparkSession, root: str, doc_type: str = "MTGE", start: str = "2020-01-01",
                    end: str = "2020-12-31", name: str = "HARBORLINE") -> DataFrame:
    """Documents of one type recorded in a date range whose party labels contain a name.

    One row per (map location, document): the sorted ``role:name`` labels of
    its rows joined with ``|``, kept when they contain ``name``; amount, time
    and residential units come from the row with the least lot, then least
    units. Both bounds are midnight and inclusive.
    """
    from parcelbook.functions.dates import format_utc
    from parcelbook.functions.text import party_label

    rows = ownership.recorded_between(Register(spark, root).real_flat(), doc_type, start, end)
    first_by = F.struct(*[x for c in ("borough", "block", "lot", "pl_UnitsRes", "doc_amount", "doc_date")
                          for x in (F.col(c).isNull(), F.col(c))])
    grouped = rows.groupBy(F.col("pl_XCoord").alias("x"), F.col("pl_YCoord").alias("y"), "document_id").agg(
        F.array_sort(F.collect_list(party_label(F.col("party_type_string"), F.col("name")))).alias("__labels"),
        F.min_by(F.struct("doc_amount", "doc_date", "pl_UnitsRes"), first_by).alias("__first"))
    named = (grouped.where(F.size("__labels") > 0)
             .withColumn("name_concat", F.array_join("__labels", "|"))
             .where(F.col("name_concat").contains(name)))
    return named.select("x", "y", F.col("__first.doc_amount").alias("doc_amount"), "name_concat",
                        format_utc(F.col("__first.doc_date")).alias("time"),
                        F.col("__first.pl_UnitsRes").alias("res_units"))


PORTFOLIO_SIZES_SQL = f"""WITH deeds AS (SELECT * FROM {sql_text.REAL_FLAT} WHERE doc_type IN ('DEED', 'DEEDO') AND party_type = 2),
seeds AS (SELECT * FROM (SELECT borough, block, lot, name, address_1, address_2, recorded_filed,
  row_number() OVER (PARTITION BY borough, block, lot ORDER BY recorded_filed DESC, document_id DESC,
    name ASC NULLS LAST, address_1 ASC NULLS LAST, address_2 ASC NULLS LAST) AS rn
  FROM deeds WHERE borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL) WHERE rn = 1)
SELECT s.borough, s.block, s.lot, s.name, s.address_1, s.address_2, s.recorded_filed,
  count(d.document_id) AS portfolio_rows,
  count(DISTINCT CASE WHEN d.borough IS NOT NULL AND d.block IS NOT NULL AND d.lot IS NOT NULL
    THEN (d.borough, d.block, d.lot) END) AS portfolio_lots
FROM seeds s LEFT JOIN deeds d ON d.name = s.name OR d.address_1 = s.address_1 OR d.address_2 = s.address_2
GROUP BY s.borough, s.block, s.lot, s.name, s.address_1, s.address_2, s.recorded_filed"""

DOCUMENT_SEARCH_SQL = f"""WITH r AS (SELECT * FROM {sql_text.REAL_FLAT} WHERE doc_type = 'MTGE'
  AND recorded_filed BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'),
g AS (SELECT pl_XCoord AS x, pl_YCoord AS y, document_id,
  list_sort(list(party_type_string || ':' || name) FILTER (WHERE party_type_string IS NOT NULL AND name IS NOT NULL))
    AS labels,
  arg_min((doc_amount, doc_date, pl_UnitsRes), (borough IS NULL, borough, block IS NULL, block, lot IS NULL, lot,
    pl_UnitsRes IS NULL, pl_UnitsRes, doc_amount IS NULL, doc_amount, doc_date IS NULL, doc_date)) AS f
  FROM r GROUP BY ALL)
SELECT x, y, f[1] AS doc_amount, array_to_string(labels, '|') AS name_concat,
  strftime(f[2], '%Y-%m-%d %H:%M:%S.%f') AS time, f[3] AS res_units
FROM g WHERE len(labels) > 0 AND contains(array_to_string(labels, '|'), 'HARBORLINE')"""

ADDRESS_HISTORY_SQL = f"""SELECT * FROM {sql_text.REAL_FLAT}
WHERE street_name LIKE 'VANTAGE%' AND street_number = '1' ORDER BY doc_date DESC NULLS LAST"""
