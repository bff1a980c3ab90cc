"""Flat tables: one row per document x lot x party x reference, with codes and parcels.

A document yields max(1, lots) x max(1, parties) x max(1, references) rows;
children are joined on ``document_id`` alone, so a child table's newest
version attaches even when it is older or newer than the master's. Summing a
document amount over a flat table therefore over-counts, by design.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.operators.joins import code_table
from parcelbook.sources.schemas import PARCEL_LAYOUT

PARCEL_PREFIX = "pl_"

LEGAL_COLUMNS = ["borough", "block", "lot", "easement", "partial_lot", "air_rights", "subterranean_rights",
                 "property_type", "property_type_description", "street_number", "street_name", "unit"]
PARTY_COLUMNS = ["party_type", "party_type_string", "name", "address_1", "address_2", "country", "city",
                 "state", "zip"]
PARCEL_COLUMNS = [PARCEL_PREFIX + c.name for c in PARCEL_LAYOUT]

REAL_MASTER_COLUMNS = ["document_id", "crfn", "recorded_borough", "doc_type", "doc_type_description", "doc_date",
                       "doc_amount", "recorded_filed", "modified_date", "reel_year", "reel_nbr", "reel_pg",
                       "percent_transferred", "good_through_date"]
REAL_REFERENCE_COLUMNS = ["reference_by_crfn", "reference_by_doc_id", "reference_by_reel_year",
                          "reference_by_reel_borough", "reference_by_reel_nbr", "reference_by_reel_page"]
PERSONAL_MASTER_COLUMNS = ["document_id", "crfn", "recorded_borough", "doc_type", "doc_type_description",
                           "doc_amount", "recorded_filed", "collateral", "collateral_description", "slid_num",
                           "assessment_date", "rptt_num", "file_number", "reel_year", "reel_nbr", "reel_pg",
                           "good_through_date"]
PERSONAL_REFERENCE_COLUMNS = ["reference_by_crfn", "reference_by_doc_id", "reference_by_file_nbr"]

REAL_FLAT_COLUMNS = REAL_MASTER_COLUMNS + LEGAL_COLUMNS + PARTY_COLUMNS + REAL_REFERENCE_COLUMNS + PARCEL_COLUMNS
PERSONAL_FLAT_COLUMNS = (PERSONAL_MASTER_COLUMNS + LEGAL_COLUMNS + PARTY_COLUMNS + PERSONAL_REFERENCE_COLUMNS
                         + PARCEL_COLUMNS)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Every column renamed ``<prefix><name>``."""
    return df.toDF(*[prefix + c for c in df.columns])


def party_role(party_type: Column, role1: Column, role2: Column, role3: Column) -> Column:
    """Role name of a party: the document type's role 1, 2 or 3.

    Any other party type, or no party at all, gives ``''``; a known party type
    whose role name is missing gives NULL.
    """
    return (F.when(party_type == 1, role1)
            .when(party_type == 2, role2)
            .when(party_type == 3, role3)
            .otherwise(F.lit("")))


def legals_with_parcels(legals: DataFrame, parcels: DataFrame, codes: DataFrame) -> DataFrame:
    """Lots with their property-type description and ``pl_``-prefixed parcel row.

    Parcels are joined to the lots before the lots meet the master, so
    documents without lots never produce NULL parcel keys (which would all
    land in one shuffle partition). Parcels are the dimension of the city's
    tax lots: AQE broadcasts them when their measured size allows, otherwise
    the join is shuffled on the lot key and skewed lots are split.
    """
    property_types = (code_table(codes, "property_types", "description")
        .withColumnRenamed("code", "__pt_code").withColumnRenamed("description", "property_type_description"))
    parcel_cols = prefix_columns(parcels.select(*[c.name for c in PARCEL_LAYOUT]), PARCEL_PREFIX)
    lots = legals.join(
        parcel_cols,
        (F.col("borough") == F.col("pl_BoroCode")) & (F.col("block") == F.col("pl_Block"))
        & (F.col("lot") == F.col("pl_Lot")),
        "left")
    lots = lots.join(property_types, F.col("property_type") == F.col("__pt_code"), "left")
    return lots.select("document_id", *LEGAL_COLUMNS, *PARCEL_COLUMNS)


def attach_children(master: DataFrame, lots: DataFrame, parties: DataFrame, references: DataFrame,
                     reference_columns: list[str]) -> DataFrame:
    """Chained left joins of lots, parties and references on ``document_id``.

    All four inputs are hash-partitioned by document, so the joins share one
    partitioning and add no further shuffle.
    """
    refs = references.select("document_id", *reference_columns)
    people = parties.select("document_id", "party_type", "name", "address_1", "address_2", "country", "city",
                            "state", "zip")
    return (master.join(lots, "document_id", "left")
            .join(people, "document_id", "left")
            .join(refs, "document_id", "left"))


def _document_control(codes: DataFrame) -> DataFrame:
    return (code_table(codes, "document_control", "description", "party1_type", "party2_type", "party3_type")
        .toDF("__dc_code", "doc_type_description", "__role1", "__role2", "__role3"))


def flatten_real(master: DataFrame, legals: DataFrame, parties: DataFrame, references: DataFrame,
                 parcels: DataFrame, codes: DataFrame) -> DataFrame:
    """The real-property flat table (126 columns) from latest-version tables."""
    m = (master.withColumnRenamed("borough", "recorded_borough")
         .join(_document_control(codes), F.col("doc_type") == F.col("__dc_code"), "left"))
    flat = attach_children(m, legals_with_parcels(legals, parcels, codes), parties, references,
                            REAL_REFERENCE_COLUMNS)
    flat = flat.withColumn("party_type_string",
                           party_role(F.col("party_type"), F.col("__role1"), F.col("__role2"), F.col("__role3")))
    return flat.select(*REAL_FLAT_COLUMNS)


def flatten_personal(master: DataFrame, legals: DataFrame, parties: DataFrame, references: DataFrame,
                     parcels: DataFrame, codes: DataFrame) -> DataFrame:
    """The personal-property flat table (126 columns) from latest-version tables.

    Adds the collateral description and filing fields of UCC filings.
    """
    collateral = (code_table(codes, "ucc_collateral", "description").toDF("__ucc_code", "collateral_description"))
    m = (master.withColumnRenamed("borough", "recorded_borough")
         .join(_document_control(codes), F.col("doc_type") == F.col("__dc_code"), "left")
         .join(collateral, F.col("collateral") == F.col("__ucc_code"), "left"))
    flat = attach_children(m, legals_with_parcels(legals, parcels, codes), parties, references,
                            PERSONAL_REFERENCE_COLUMNS)
    flat = flat.withColumn("party_type_string",
                           party_role(F.col("party_type"), F.col("__role1"), F.col("__role2"), F.col("__role3")))
    return flat.select(*PERSONAL_FLAT_COLUMNS)
