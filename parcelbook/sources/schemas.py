"""Declared layouts of the register exports, code exports and parcel table.

Exports carry no types of their own: each CSV line is bound to these columns
by position. ``required`` columns may not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING, BIGINT, DOUBLE, TIMESTAMP = "string", "bigint", "double", "timestamp_ntz"

_SPARK_TYPES = {
    STRING: T.StringType(),
    BIGINT: T.LongType(),
    DOUBLE: T.DoubleType(),
    TIMESTAMP: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type: str = STRING
    required: bool = False


def _cols(spec: str) -> tuple[Column, ...]:
    """Parse ``name:type!`` items; type defaults to string, ``!`` marks required."""
    out = []
    for item in spec.split():
        required = item.endswith("!")
        item = item.rstrip("!")
        name, _, kind = item.partition(":")
        out.append(Column(name, {"": STRING, "s": STRING, "l": BIGINT, "d": DOUBLE, "t": TIMESTAMP}[kind], required))
    return tuple(out)


# Register export layouts, in CSV field order.
REGISTER_LAYOUTS: dict[str, tuple[Column, ...]] = {
    "real_master": _cols(
        "document_id! record_type! crfn borough:l! doc_type! doc_date:t doc_amount:d recorded_filed:t! "
        "modified_date:t reel_year:l reel_nbr:l reel_pg:l percent_transferred:d good_through_date:t!"),
    "personal_master": _cols(
        "document_id! record_type! crfn:l borough:l! doc_type! doc_amount:d recorded_filed:t! collateral "
        "slid_num assessment_date:t rptt_num modified_date:t reel_year:l reel_nbr:l reel_pg:l file_number "
        "good_through_date:t!"),
    "real_legals": _cols(
        "document_id! record_type! borough:l! block:l! lot:l! easement! partial_lot! air_rights! "
        "subterranean_rights! property_type street_number street_name unit good_through_date:t!"),
    "real_parties": _cols(
        "document_id! record_type! party_type:l! name address_1 address_2 country city state zip "
        "good_through_date:t!"),
    "real_references": _cols(
        "document_id! record_type! reference_by_crfn reference_by_doc_id reference_by_reel_year:l "
        "reference_by_reel_borough:l reference_by_reel_nbr:l reference_by_reel_page:l good_through_date:t!"),
    "personal_references": _cols(
        "document_id! record_type! reference_by_crfn reference_by_doc_id reference_by_file_nbr "
        "good_through_date:t!"),
    "real_remarks": _cols(
        "document_id! record_type! remark_line_nbr! remark_text_line good_through_date:t!"),
}
REGISTER_LAYOUTS["personal_legals"] = REGISTER_LAYOUTS["real_legals"]
REGISTER_LAYOUTS["personal_parties"] = REGISTER_LAYOUTS["real_parties"]
REGISTER_LAYOUTS["personal_remarks"] = REGISTER_LAYOUTS["real_remarks"]

FAMILIES = ("real", "personal")
REGISTER_ENTITIES = ("master", "legals", "parties", "references", "remarks")
# The eight versioned tables the typed register is queried through.
VERSIONED_TABLES = tuple(f"{f}_{e}" for f in FAMILIES for e in ("master", "legals", "parties", "references"))

# Code exports: document_control carries the role names of each document type.
CODE_LAYOUTS: dict[str, tuple[Column, ...]] = {
    "document_control": _cols(
        "record_type code description class_code_description party1_type party2_type party3_type"),
    "ucc_collateral": _cols("record_type code description"),
    "property_types": _cols("record_type code description"),
    "states": _cols("record_type code description"),
    "country": _cols("record_type code description"),
}
CODE_COLUMNS = ("code_table", "record_type", "code", "description", "class_code_description",
                "party1_type", "party2_type", "party3_type")

# The 85-column parcel attribute table, in export order.
PARCEL_LAYOUT: tuple[Column, ...] = _cols(
    "Borough! Block:l! Lot:l! CD:l CT2010:d CB2010:l SchoolDist:l Council:l ZipCode:l FireComp PolicePrct:l "
    "Address ZoneDist1 ZoneDist2 ZoneDist3 ZoneDist4 Overlay1 Overlay2 SPDist1 SPDist2 LtdHeight AllZoning1 "
    "AllZoning2 SplitZone BldgClass LandUse:l Easements:l OwnerType OwnerName LotArea:l BldgArea:l ComArea:l "
    "ResArea:l OfficeArea:l RetailArea:l GarageArea:l StrgeArea:l FactryArea:l OtherArea:l AreaSource:l "
    "NumBldgs:l NumFloors:d UnitsRes:l UnitsTotal:l LotFront:d LotDepth:d BldgFront BldgDepth:d Ext ProxCode:l "
    "IrrLotCode LotType:l BsmtCode:l AssessLand:d AssessTot:d ExemptLand:d ExemptTot:d YearBuilt:l BuiltCode "
    "YearAlter1:l YearAlter2:l HistDist Landmark BuiltFAR:d ResidFAR:d CommFAR:d FacilFAR:d BoroCode:l BBL:d "
    "CondoNo:l Tract2010:l XCoord:l YCoord:l ZoneMap ZMCode Sanborn TaxMap:l EDesigNum APPBBL:d APPDate "
    "PLUTOMapID:l Version MAPPLUTO_F:l SHAPE_Leng:d SHAPE_Area:d")


def struct_type(layout: tuple[Column, ...]) -> T.StructType:
    """Spark schema for a layout; required columns are declared non-nullable."""
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.type], not c.required) for c in layout])


def spark_type(column: Column) -> T.DataType:
    return _SPARK_TYPES[column.type]


def conform(df, layout: tuple[Column, ...]):
    """Bind a frame's columns by position to a layout: declared names and types.

    Values that do not convert become NULL (``try_cast``); use the export
    checks first where a bad value must be rejected instead.
    """
    from pyspark.sql import functions as F

    if len(df.columns) != len(layout):
        raise ValueError(f"expected {len(layout)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").try_cast(_SPARK_TYPES[c.type]).alias(c.name)
                       for src, c in zip(df.columns, layout)])
