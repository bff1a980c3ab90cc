"""Document-level views of the latest register rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.operators import sequence
from parcelbook.operators.versions import KEY, document_attributes

LOT_KEY = ["borough", "block", "lot"]


def documents_of_type(latest_master: DataFrame, *doc_types: str) -> DataFrame:
    """Distinct ids of documents having a latest master row of one of ``doc_types``."""
    return latest_master.where(F.col("doc_type").isin(*doc_types)).select(KEY).distinct()


def typed_documents(latest_master: DataFrame, doc_types: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Documents of the given types with their attributes (greatest value per column)."""
    attrs = document_attributes(latest_master, columns)
    return attrs.join(documents_of_type(latest_master, *doc_types), KEY, "left_semi")


def deeds(latest_master: DataFrame, columns: list[str]) -> DataFrame:
    """Deed documents (DEED or DEEDO) with their attributes."""
    return typed_documents(latest_master, ("DEED", "DEEDO"), columns)


def lot_documents(latest_legals: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct (borough, block, lot, document_id) of the documents' latest lots."""
    return (latest_legals.select(*LOT_KEY, KEY).distinct()
            .join(documents.select(KEY), KEY, "left_semi"))


def with_previous(lot_docs: DataFrame, carry: list[str]) -> DataFrame:
    """Each lot's documents in recording order (then id), with the previous one's columns.

    Adds ``prev_<c>`` for ``document_id`` and every column of ``carry``;
    the first document of a lot has NULLs there. A lot named by a large share
    of all documents is spread over many tasks (see ``sequence.with_previous``).
    """
    return sequence.with_previous(lot_docs, LOT_KEY, ["recorded_filed", KEY], [KEY, *carry],
                                  F.date_trunc("month", "recorded_filed"))
