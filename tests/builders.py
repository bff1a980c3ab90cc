"""Small register folders built by tests, one Parquet table per name."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import types as T

from parcelbook.sources.catalog import CATALOG_SCHEMA
from parcelbook.sources.schemas import CODE_COLUMNS, PARCEL_LAYOUT, REGISTER_LAYOUTS, struct_type


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


SCHEMAS = {name: _nullable(struct_type(layout)) for name, layout in REGISTER_LAYOUTS.items()}
SCHEMAS["parcels"] = _nullable(struct_type(PARCEL_LAYOUT))
SCHEMAS["code_lookups"] = T.StructType([T.StructField(c, T.StringType()) for c in CODE_COLUMNS])
SCHEMAS["catalog_entries"] = T.StructType([T.StructField("fetched_at", T.TimestampNTZType())] + CATALOG_SCHEMA.fields)
SCHEMAS["export_lines"] = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
                                        T.StructField("line", T.StringType())])


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def register_folder(spark, base: str, **tables: list[dict]) -> str:
    """Write every known table (empty unless given) under a fresh folder; return the folder."""
    folder = os.path.join(base, f"reg-{uuid.uuid4().hex}")
    for name in SCHEMAS:
        frame(spark, name, tables.get(name, [])).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def master(doc, version, **kw):
    row = {"document_id": doc, "record_type": "M", "borough": 1, "doc_type": "DEED",
           "recorded_filed": ts("2020-01-01"), "good_through_date": ts(version)}
    row.update(kw)
    return row


def legal(doc, version, borough=1, block=1, lot=1, **kw):
    row = {"document_id": doc, "record_type": "L", "borough": borough, "block": block, "lot": lot,
           "easement": "N", "partial_lot": "E", "air_rights": "N", "subterranean_rights": "N",
           "good_through_date": ts(version)}
    row.update(kw)
    return row


def party(doc, version, party_type, name, **kw):
    row = {"document_id": doc, "record_type": "P", "party_type": party_type, "name": name,
           "good_through_date": ts(version)}
    row.update(kw)
    return row


def reference(doc, version, to_doc, **kw):
    row = {"document_id": doc, "record_type": "X", "reference_by_doc_id": to_doc, "good_through_date": ts(version)}
    row.update(kw)
    return row


def parcel(borough, block, lot, **kw):
    boroughs = {1: "MN", 2: "BX", 3: "BK", 4: "QN", 5: "SI"}
    row = {"Borough": boroughs[borough], "Block": block, "Lot": lot, "BoroCode": borough}
    row.update(kw)
    return row


def code(table, code_value, description, *roles):
    row = {"code_table": table, "record_type": "D", "code": code_value, "description": description}
    for i, role in enumerate(roles, start=1):
        row[f"party{i}_type"] = role
    return row
