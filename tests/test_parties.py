"""Matched party names: how many are right on accounts that the model has not seen, and made-up hard cases."""

import pandas as pd

from parcelbook.operators.parties import candidate_pairs, learn_matches, resolve_parties, spellings
from parcelbook.plans.parties import party_name_matching
from parcelbook.sources.tables import read_table


def _pairs(groups: pd.Series) -> int:
    sizes = groups.value_counts()
    return int((sizes * (sizes - 1) // 2).sum())


def test_precision_and_recall_on_unseen_accounts(spark, data_dir):
    got = party_name_matching(spark, f"{data_dir}/sf0.1").toPandas()
    assert got["entry_id"].is_unique and 0.4 < len(got) / read_table(spark, f"{data_dir}/sf0.1", "filer_entries").count() < 0.6
    right = _pairs(got["account_id"].astype(str) + "/" + got["party_id"].astype(str))
    precision, recall = right / _pairs(got["party_id"]), right / _pairs(got["account_id"])
    assert precision > 0.95 and recall > 0.9


def test_a_common_address_makes_few_pairs(spark):
    rows = [(i, f"{i} MAPLE HOLDINGS LLC", "1 AGENT PLAZA", "10001") for i in range(3000)]
    forms = spellings(spark.createDataFrame(rows, "id long, name string, address string, zip string"))
    assert candidate_pairs(forms).count() <= 3000 * 6 * 10


def test_odd_records(spark, small_dir):
    entries = read_table(spark, small_dir, "filer_entries").selectExpr("entry_id AS id", "account_id", "name", "address_1 AS address", "zip")
    model = learn_matches(entries, "account_id")
    rows = [(1, None, "1 ELM STREET", "10001"), (2, "  ", None, None), (3, "Ann  Ray", None, None), (4, "RAY, ANN", None, None), (4, "RAY, ANN", None, None)]
    got = resolve_parties(spark.createDataFrame(rows, "id long, name string, address string, zip string"), model).distinct().collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 3), (4, 3)]
