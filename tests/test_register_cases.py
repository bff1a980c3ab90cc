"""Latest versions, flat-table fan-out, roles and ownership rules on hand-built registers."""

import math

from pyspark.sql import functions as F

from parcelbook.functions.geo import lonlat
from parcelbook.operators import versions
from parcelbook.plans import graphs, ingest, ownership, quality
from tests.builders import code, frame, legal, master, parcel, party, reference, register_folder, ts

DC = [code("document_control", "DEED", "DEED", "SELLER", "BUYER", "ATTORNEY"),
      code("document_control", "MTGE", "MORTGAGE", "BORROWER", "LENDER")]


def test_latest_keeps_ties_and_repeats_and_drops_nulls(spark):
    rows = [master("A", "2026-06-30"), master("A", "2026-07-31", doc_amount=1.0),
            master("A", "2026-07-31", doc_amount=1.0), master(None, "2026-07-31"),
            {**master("B", "2026-07-31"), "good_through_date": None}]
    df = frame(spark, "real_master", rows)
    got = versions.latest(df)
    assert sorted((r.document_id, r.doc_amount) for r in got.collect()) == [("A", 1.0), ("A", 1.0)]
    assert sorted(map(tuple, versions.latest(got).collect())) == sorted(map(tuple, got.collect()))


def test_flat_fan_out_and_version_skew(spark, scratch):
    root = register_folder(
        spark, scratch,
        real_master=[master("A", "2026-07-31"), master("B", "2026-07-31")],
        real_legals=[legal("A", "2026-06-30", lot=1), legal("A", "2026-06-30", lot=2)],
        real_parties=[party("A", "2026-07-31", 1, "S1"), party("A", "2026-07-31", 2, "B1"),
                      party("A", "2026-07-31", 2, "B2")],
        real_references=[reference("A", "2026-07-31", "X"), reference("A", "2026-07-31", "Y")],
        parcels=[parcel(1, 1, 1, XCoord=1000, YCoord=2000)],
        code_lookups=DC)
    flat = ownership.flatten_real(spark, root)
    assert len(flat.columns) == 126
    counts = {r.document_id: r["count"] for r in flat.groupBy("document_id").count().collect()}
    assert counts == {"A": 12, "B": 1}
    lot1 = flat.where((F.col("lot") == 1)).select("pl_XCoord").distinct().collect()
    assert [r.pl_XCoord for r in lot1] == [1000]


def test_party_roles(spark, scratch):
    root = register_folder(
        spark, scratch,
        real_master=[master("A", "2026-07-31", doc_type="MTGE"), master("B", "2026-07-31", doc_type="ZZZZ"),
                     master("C", "2026-07-31")],
        real_parties=[party("A", "2026-07-31", 4, "P4"), party("A", "2026-07-31", 3, "P3"),
                      party("B", "2026-07-31", 1, "P1")],
        code_lookups=DC)
    got = {(r.document_id, r.party_type): r.party_type_string
           for r in ownership.flatten_real(spark, root).collect()}
    assert got == {("A", 4): "", ("A", 3): None, ("B", 1): None, ("C", None): ""}


def _ownership_register(spark, scratch):
    deed = dict(doc_type="DEED")
    return register_folder(
        spark, scratch,
        real_master=[master("D1", "2026-07-31", recorded_filed=ts("2024-05-01"), **deed),
                     master("D2", "2026-07-31", recorded_filed=ts("2020-01-01"), **deed),
                     master("D3", "2026-07-31", recorded_filed=ts("2019-01-01"), **deed),
                     master("D4", "2026-07-31", recorded_filed=ts("2018-01-01"), **deed),
                     master("M1", "2026-07-31", doc_type="MTGE")],
        real_legals=[legal("D1", "2026-07-31", 1, 5, 5, street_name="O'BRIEN PLACE", street_number="1"),
                     legal("D0", "2026-06-30", 1, 6, 6, street_name="O'BRIEN PLACE", street_number="1"),
                     legal("D2", "2026-07-31", 2, 7, 7), legal("D3", "2026-07-31", 3, 8, 8),
                     legal("D4", "2026-07-31", 3, 9, 9)],
        real_parties=[party("D1", "2026-07-31", 2, "BETA LLC", address_1="9 ELM"),
                      party("D1", "2026-07-31", 2, "ALPHA LLC", address_1="1 OAK", address_2="STE 1"),
                      party("D1", "2026-07-31", 1, "SELLER"),
                      party("D2", "2026-07-31", 2, "ALPHA LLC"),
                      party("D3", "2026-07-31", 2, "OTHER", address_2="STE 1"),
                      party("D4", "2026-07-31", 2, None, address_1=None),
                      party("M1", "2026-07-31", 2, "ALPHA LLC")],
        code_lookups=DC)


def test_seed_tie_and_portfolio_rules(spark, scratch):
    root = _ownership_register(spark, scratch)
    owner = ownership.latest_owner(spark, root, "O'BRIEN%", "1", 1).collect()
    assert [(r.name, r.address_1) for r in owner] == [("ALPHA LLC", "1 OAK")]
    rows = ownership.ownership_portfolio(spark, root, "O'BRIEN%", "1", 1).collect()
    assert sorted((r.name, r.lot) for r in rows) == [("ALPHA LLC", 5), ("ALPHA LLC", 7), ("OTHER", 8)]
    assert rows[0].recorded_filed.endswith(".000000")
    assert ownership.lots_at_address(spark, root, "UNKNOWN%", "1", 1).count() == 0
    assert ownership.ownership_portfolio(spark, root, "UNKNOWN%", "1", 1).count() == 0


def test_superseded_address_still_finds_the_lot(spark, scratch):
    root = _ownership_register(spark, scratch)
    lots = {tuple(r) for r in ownership.lots_at_address(spark, root, "O'BRIEN%", "1", 1).collect()}
    assert lots == {(1, 5, 5), (1, 6, 6)}


def test_projection_control_points(spark):
    points = [(984250, 0, -74.0, 40.1666667), (988000, 212000, -73.9864659, 40.7485668),
              (1000000, 190000, -73.9432085, 40.6881688), (1050000, 250000, -73.7623314, 40.8526223)]
    df = spark.createDataFrame([p[:2] for p in points], "x long, y long")
    lon, lat = lonlat(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for (_, _, want_lon, want_lat), row in zip(points, got):
        assert math.isclose(row.lon, want_lon, abs_tol=1e-7) and math.isclose(row.lat, want_lat, abs_tol=1e-7)


def test_map_points_keep_zero_drop_null_and_round_trip(spark, small_dir):
    portfolio = ownership.ownership_portfolio(spark, small_dir)
    points = ownership.map_points(spark, small_dir).collect()
    rows = portfolio.collect()
    assert len(points) == sum(1 for r in rows if r.x is not None and r.y is not None)
    by_key = {}
    for r in rows:
        by_key.setdefault((str(r.x), str(r.y), r.name, r.recorded_filed), []).append(r)
    for p in points:
        props = p.properties
        assert set(props) == set(ownership.ownership.PORTFOLIO_COLUMNS)
        originals = by_key[(props["x"], props["y"], props["name"], props["recorded_filed"])]
        assert any((o.amount is None and props["amount"] is None) or
                   (o.amount is not None and float(props["amount"]) == o.amount) for o in originals)


def test_master_version_changes(spark, scratch):
    root = register_folder(spark, scratch, real_master=[
        master("A", "2026-06-30", doc_amount=1.0), master("A", "2026-07-31", doc_amount=2.0),
        master("A", "2026-08-31", doc_amount=2.0), master("A", "2026-08-31", doc_amount=2.0),
        master("A", "2026-09-30", doc_amount=2.0, doc_date=ts("2020-01-01")),
        master("B", "2026-06-30", doc_amount=1.0), master("B", "2026-07-31", doc_amount=1.0),
        master("B", "2026-07-31", doc_amount=3.0), master("B", "2026-08-31", doc_amount=3.0)])
    got = sorted((r.document_id, str(r.version.date()), r.changed_columns)
                 for r in quality.master_version_changes(spark, root).collect())
    assert got == [("A", "2026-07-31", ["doc_amount"]), ("A", "2026-08-31", []),
                   ("A", "2026-09-30", ["doc_date"])]


def test_remarks_text_orders_line_numbers_as_numbers(spark, scratch):
    header = "DOCUMENT ID,RECORD TYPE,REMARK LINE NBR,REMARK TEXT LINE,GOOD THROUGH DATE"
    lines = [header, "D1,R,10,TEN,10/31/2026", "D1,R,2,TWO,10/31/2026", "D1,R,A,LETTER,10/31/2026",
             "D1,R,1,,10/31/2026", "D1,R,1,OLD,09/30/2026", "D2,R,1,,10/31/2026"]
    root = register_folder(spark, scratch, export_lines=[
        {"file": "real/remarks/a.csv.gz", "line_no": i, "line": text} for i, text in enumerate(lines, start=1)])
    got = {r.document_id: (r.lines, r.text) for r in ingest.remarks_text(spark, root).collect()}
    assert got == {"D1": (4, "TWO TEN LETTER"), "D2": (1, None)}


def test_reference_families_ignore_self_links_and_repeats(spark, scratch):
    docs = [master(d, "2026-07-31") for d in ("A", "B", "C", "D", "E")]
    refs = [reference("B", "2026-07-31", "A"), reference("C", "2026-07-31", "B"),
            reference("C", "2026-07-31", "B"), reference("D", "2026-07-31", "D"),
            reference("E", "2026-07-31", "ZZ")]
    root = register_folder(spark, scratch, real_master=docs, real_references=refs)
    comps = sorted(tuple(r) for r in graphs.reference_components(spark, root).collect())
    assert comps == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3)]
    reach = sorted(tuple(r) for r in graphs.reference_reach(spark, root).collect())
    assert reach == [("B", 1, 1), ("C", 2, 2)]


def test_previous_row_across_chunks(spark):
    from parcelbook.operators.sequence import with_previous

    # One hot group spread over many range partitions, plus small groups.
    rows = [("hot", i, f"v{i}") for i in range(200)] + [("a", 5, "a5"), ("a", 1, "a1"), ("b", 3, "b3")]
    df = spark.createDataFrame(rows, "g string, k long, v string")
    got = {(r.g, r.k): (r.prev_k, r.prev_v) for r in with_previous(df, ["g"], ["k"], ["k", "v"], F.floor(F.col("k") / 10)).collect()}
    assert got[("hot", 0)] == (None, None)
    assert all(got[("hot", i)] == (i - 1, f"v{i - 1}") for i in range(1, 200))
    assert got[("a", 1)] == (None, None) and got[("a", 5)] == (1, "a1") and got[("b", 3)] == (None, None)


def test_coordinates_keep_zero_and_drop_missing_or_text(spark):
    from parcelbook.functions.geo import with_lonlat

    df = spark.createDataFrame([("a", "0", "0"), ("b", None, "5"), ("c", "x", "5"), ("d", "988000", "212000")],
                               "k string, x string, y string")
    got = {r.k: (round(r.lon, 7), round(r.lat, 7)) for r in with_lonlat(df, "x", "y").collect()}
    assert set(got) == {"a", "d"}
    assert got["d"] == (-73.9864659, 40.7485668)


def test_previous_row_on_a_million_rows(spark):
    from pyspark.sql import Window

    from parcelbook.operators.sequence import with_previous

    rows = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("k")).distinct().repartition(16)
    plain = rows.withColumn("want", F.lag("k").over(Window.partitionBy("g").orderBy("k")))
    got = with_previous(rows, ["g"], ["k"], ["k"], F.shiftright("k", 34))
    assert got.join(plain, ["g", "k"]).where(~F.col("prev_k").eqNullSafe(F.col("want"))).count() == 0
