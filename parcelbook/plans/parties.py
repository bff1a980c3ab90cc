"""Who is who: party names matched across spellings with what filers' accounts teach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.operators.parties import learn_matches, resolve_parties
from parcelbook.plans.register import Register


def _teaches(account: str) -> Column:
    """Half of all accounts, picked by their hash, teach the model."""
    return F.pmod(F.xxhash64(account), F.lit(2)) == 0


def _filer_records(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("entry_id").alias("id"), "account_id", "name", F.col("address_1").alias("address"), "zip")


def party_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Group the names that filers typed by the person or company they mean.

    Half of the accounts teach which spellings mean the same party; the
    entries of the other half are grouped by names and addresses alone, so
    their accounts show how well that works. Returns ``entry_id``, ``name``,
    ``account_id`` and ``party_id``, the least entry of the party found.
    """
    entries = Register(spark, root).raw("filer_entries")
    model = learn_matches(_filer_records(entries.where(_teaches("account_id"))), "account_id")
    unseen = entries.where(~_teaches("account_id"))
    found = resolve_parties(_filer_records(unseen), model)
    return unseen.join(found, unseen["entry_id"] == found["id"]).select("entry_id", "name", "account_id", F.col("party").alias("party_id"))
