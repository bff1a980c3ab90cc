"""Comparable sales, learned prices and the price index, against direct computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelbook.operators import sales
from parcelbook.operators.sales import earlier_sales_nearby
from parcelbook.plans import valuation
from parcelbook.sources.tables import read_table
from tests.builders import legal, master, register_folder, ts
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_comparable_sales(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(valuation.comparable_sales(spark, root), valuation.COMPARABLE_SALES_SQL, root)


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_assessment_fairness(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(valuation.assessment_fairness(spark, root), valuation.ASSESSMENT_FAIRNESS_SQL, root)


def test_a_dense_block_is_asked_about_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sales, "PART_SALES", 50)
    rng = np.random.default_rng(2)
    day = sales.DAY_MICROS
    rows = [(i, int(x), int(y), int(t) * day, float(p)) for i, (x, y, t, p) in enumerate(zip(
        rng.integers(-60, 60, 600), rng.integers(1, 60, 600), rng.integers(0, 90, 600), rng.integers(1, 99, 600)))]
    got = earlier_sales_nearby(spark.createDataFrame(rows, "id long, x long, y long, at long, price double"), radius=10, days=30)
    want = {}
    for i, x, y, t, p in rows:
        near = [q for _, a, b, s, q in rows if 0 < t - s <= 30 * day and (a - x) ** 2 + (b - y) ** 2 <= 100]
        want[i] = (p, len(near), float(np.median(near)) if near else None)
    assert {r.id: (r.price, r.comparables, r.median) for r in got.collect()} == want


def test_learned_prices_beat_the_median_of_area_and_year(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = valuation.deed_price_model(spark, root)
    columns = ["deed_id", "borough", "block", "lot", "recorded_filed", "doc_amount", "valued_amount"]
    assert got.columns == columns
    later = got.where("doc_amount >= 1000").toPandas()
    earlier = read_table(spark, root, "deed_prices").where(F.col("recorded_filed") < F.lit(later["recorded_filed"].min())).where("doc_amount >= 1000")
    lots = sales.single_parcels(read_table(spark, root, "parcels"), "BldgArea")
    known = earlier.join(lots, ["borough", "block", "lot"]).toPandas()
    later = later.merge(lots.toPandas(), on=["borough", "block", "lot"])
    last = known[known["recorded_filed"].dt.year >= known["recorded_filed"].dt.year.max() - 1]
    typical = (last["doc_amount"] / last["BldgArea"]).groupby(last["borough"]).median()
    plain = np.abs(np.log(later["doc_amount"] / (later["BldgArea"] * later["borough"].map(typical)))).median()
    learned = np.abs(np.log(later["doc_amount"] / later["valued_amount"])).median()
    assert len(later) > 400 and learned < 0.85 * plain


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_price_index_equals_direct_least_squares(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, pairs = duckdb_rows(valuation.YEAR_PAIRS_SQL, root)
    got = {(r.borough, r.year): r for r in valuation.house_price_index(spark, root).collect()}
    assert {k for k in got} == {(b, y) for b, first, second, _ in pairs for y in (first, second)}
    for borough in {b for b, *_ in pairs}:
        mine = [p[1:] for p in pairs if p[0] == borough]
        years = sorted({y for a, b, _ in mine for y in (a, b)})
        design = np.zeros((len(mine), len(years)))
        for i, (a, b, _) in enumerate(mine):
            design[i, years.index(b)], design[i, years.index(a)] = 1, -1
        level = dict(zip(years, np.linalg.lstsq(design, np.array([c for *_, c in mine]), rcond=None)[0]))
        for year in years:
            row = got[borough, year]
            assert math.isclose(row.price_index, 100 * math.exp(level[year] - level[row.base_year]), rel_tol=1e-8)
            assert row.pairs == sum(year in (a, b) for a, b, _ in mine)


def test_unlinked_years_have_bases_of_their_own(spark, scratch):
    deeds = {"A": ("2001", 1, 100.0), "B": ("2003", 1, 200.0), "C": ("2002", 2, 50.0), "D": ("2004", 2, 25.0), "E": ("2004", 2, 25.0)}

    def index(factor):
        root = register_folder(spark, scratch, real_master=[master(d, "2026-01-31", recorded_filed=ts(f"{y}-05-01"), doc_amount=a * factor)
                                                            for d, (y, _, a) in deeds.items()],
                               real_legals=[legal(d, "2026-01-31", lot=lot) for d, (_, lot, _) in deeds.items()])
        return sorted((r.year, r.base_year, round(r.price_index, 6), r.pairs) for r in valuation.house_price_index(spark, root).collect())

    assert index(1) == index(7) == [(2001, 2001, 100, 1), (2002, 2002, 100, 1), (2003, 2001, 200, 1), (2004, 2002, 50, 1)]
