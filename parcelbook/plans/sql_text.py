"""SQL text shared by the DuckDB statements that state what the queries return.

Each query that has an exact answer carries a DuckDB statement over the stored
tables (registered as views under their table names) next to its code; the
test suite runs both and compares. These fragments spell out the common
definitions once: latest rows, document attributes, normalised names and the
flat tables.
"""

from __future__ import annotations

from parcelbook.sources.schemas import PARCEL_LAYOUT


def latest_rows(table: str) -> str:
    """Rows at each document's newest version (NULL ids and versions dropped)."""
    return (f"(SELECT * EXCLUDE (__newest) FROM (SELECT *, max(good_through_date) OVER (PARTITION BY document_id)"
            f" AS __newest FROM {table} WHERE document_id IS NOT NULL AND good_through_date IS NOT NULL)"
            f" WHERE good_through_date = __newest)")


def attributes(table: str, columns: list[str]) -> str:
    """Per document, the greatest value of each column among its latest rows."""
    aggs = ", ".join(f"max({c}) AS {c}" for c in columns)
    return f"(SELECT document_id, {aggs} FROM {latest_rows(table)} GROUP BY document_id)"


def normalized(expr: str) -> str:
    """NFC, upper case, trimmed, inner white space collapsed; NULL when blank."""
    return (f"nullif(trim(regexp_replace(upper(nfc_normalize({expr})), '\\s+', ' ', 'g')), '')")


def _described(code_table: str, code: str) -> str:
    """The description of a code, NULL where the code table doesn't define it."""
    return f"(SELECT description FROM code_lookups WHERE code_table = '{code_table}' AND code_lookups.code = {code})"


def _role() -> str:
    """What a party of types 1 to 3 is called in a document of its type; other types have no name."""
    names = " UNION ALL ".join(f"SELECT code, {n} AS number, party{n}_type AS role FROM code_lookups WHERE code_table = 'document_control'"
                               for n in (1, 2, 3))
    return f"if(party_type BETWEEN 1 AND 3, (SELECT role FROM ({names}) WHERE code = doc_type AND number = party_type), '')"


_DOCUMENT = {
    "real": ["doc_date", "doc_amount", "recorded_filed", "modified_date", "reel_year", "reel_nbr", "reel_pg", "percent_transferred"],
    "personal": ["doc_amount", "recorded_filed", "collateral", "collateral_description", "slid_num", "assessment_date", "rptt_num",
                 "file_number", "reel_year", "reel_nbr", "reel_pg"],
}
_LOT = ["borough", "block", "lot", "easement", "partial_lot", "air_rights", "subterranean_rights", "property_type",
        "property_type_description", "street_number", "street_name", "unit"]
_PARTY = ["party_type", "party_type_string", "name", "address_1", "address_2", "country", "city", "state", "zip"]
_REFERENCE = {
    "real": ["crfn", "doc_id", "reel_year", "reel_borough", "reel_nbr", "reel_page"],
    "personal": ["crfn", "doc_id", "file_nbr"],
}


def _flat(family: str) -> str:
    """Each latest document with every combination of its lots, parties and references.

    Three narrow relations are joined on the document, then the parcel on the
    lot; descriptions are looked up one by one.
    """
    columns = ["document_id", "crfn", "recorded_borough", "doc_type", "doc_type_description", *_DOCUMENT[family], "good_through_date",
               *_LOT, *_PARTY, *[f"reference_by_{c}" for c in _REFERENCE[family]], *[f'"pl_{c.name}"' for c in PARCEL_LAYOUT]]
    collateral = f", {_described('ucc_collateral', 'collateral')} AS collateral_description" if family == "personal" else ""
    documents = (f"SELECT * RENAME (borough AS recorded_borough), {_described('document_control', 'doc_type')} AS doc_type_description{collateral}"
                 f" FROM {latest_rows(f'{family}_master')}")
    lots = f"SELECT * EXCLUDE (good_through_date, record_type), {_described('property_types', 'property_type')} AS property_type_description FROM {latest_rows(f'{family}_legals')}"
    parties, references = (f"SELECT * EXCLUDE (good_through_date, record_type) FROM {latest_rows(f'{family}_{part}')}" for part in ("parties", "references"))
    parcels = ", ".join(f'"{c.name}" AS "pl_{c.name}"' for c in PARCEL_LAYOUT)
    joined = " LEFT JOIN ".join([f"({documents})", *[f"({part}) USING (document_id)" for part in (lots, parties, references)],
                                 f'(SELECT {parcels} FROM parcels) ON (borough, block, lot) = ("pl_BoroCode", "pl_Block", "pl_Lot")'])
    return f"(SELECT {', '.join(columns)} FROM (SELECT *, {_role()} AS party_type_string FROM {joined}))"


REAL_FLAT = _flat("real")
PERSONAL_FLAT = _flat("personal")
