"""Cleansing, splitting, rejects and the bad-record budget on hand-made export lines."""

import pytest
from pyspark.sql import functions as F

from parcelbook.plans import ingest
from parcelbook.sources import exports
from parcelbook.sources.schemas import REGISTER_LAYOUTS
from tests.builders import frame, register_folder

HEADER = "DOCUMENT ID,RECORD TYPE,CRFN,BOROUGH"


def _lines(spark, file, *lines):
    return frame(spark, "export_lines", [{"file": file, "line_no": i, "line": text}
                                          for i, text in enumerate([HEADER, *lines], start=1)])


# Made-up export lines, including deliberately corrupted ones.
DIRTY = [
    ("D1,M,10/30/1974,01/02/2003", True, None, "D1,M,1974-10-30 00:00:00,2003-01-02 00:00:00"),
    ("10/30/1974,M", True, None, "10/30/1974,M"),
    ("D2,M,1/2/2003", True, None, "D2,M,1/2/2003"),
    ('D3,M,"10/30/1974"', True, None, 'D3,M,"10/30/1974"'),
    ('D4,P,"DOE, JANE"', True, None, 'D4,P,"DOE, JANE"'),
    ('D5,R,"SEE,10/30/1974"', True, None, 'D5,R,"SEE,1974-10-30 00:00:00"'),
    ("D6,M,13/45/2001", True, None, "D6,M,2001-13-45 00:00:00"),
    ("D7,M,02/29/0200", False, "impossible_date", "D7,M,0200-02-29 00:00:00"),
    ('D8,P,"THE ""A"" TRUST"', False, "doubled_quote", 'D8,P,"THE ""A"" TRUST"'),
    ('D9,P,""', False, "doubled_quote", 'D9,P,""'),
    ('"D10",X', False, "bad_start", '"D10",X'),
    ("d11,X", False, "bad_start", "d11,X"),
    ("", False, "bad_start", ""),
    ("D12,M,01/02/2003\r", True, None, "D12,M,2003-01-02 00:00:00"),
]


def test_cleanse_rewrites_dates_and_drops_corrupt_lines(spark):
    lines = _lines(spark, "real/master/a.csv.gz", *[d[0] for d in DIRTY])
    got = {r.line_no: r for r in exports.cleanse(lines).collect()}
    assert 1 not in got
    for i, (_, kept, reason, cleaned) in enumerate(DIRTY, start=2):
        assert (got[i].kept, got[i].reason, got[i].cleaned) == (kept, reason, cleaned)


def test_unfinished_files_yield_nothing(spark):
    lines = _lines(spark, "real/master/b.csv", "D1,M")
    assert exports.cleanse(lines).count() == 0


def test_split_fields_handles_quotes_and_empties(spark):
    df = spark.createDataFrame([('a,"b, c",,d',), ("x,",), ('"q ""r"""',), ("",)], "cleaned string")
    got = [r.f for r in df.select(exports.split_fields(F.col("cleaned")).alias("f")).collect()]
    assert got == [["a", "b, c", None, "d"], ["x", None], ['q "r"'], [None]]


def _classify(spark, table, *lines):
    df = spark.createDataFrame([(f"{table.replace('_', '/', 1)}/x.csv.gz", i, line, True)
                                for i, line in enumerate(lines, start=2)],
                               "file string, line_no bigint, cleaned string, kept boolean")
    return [(r.reason, r.bad_column) for r in
            exports.classify(df, REGISTER_LAYOUTS[table]).orderBy("line_no").collect()]


GOOD_MASTER = "D1,M,2003000001,1,DEED,2003-01-02 00:00:00,100.00,2003-01-05 00:00:00,,,,,100.00,2026-10-31 00:00:00"


def test_reject_reasons(spark):
    bad = [
        GOOD_MASTER,
        GOOD_MASTER + ",EXTRA",
        GOOD_MASTER.rsplit(",", 1)[0],
        GOOD_MASTER.replace(",1,DEED", ",ONE,DEED"),
        GOOD_MASTER.replace("D1,M", ",M"),
        GOOD_MASTER.replace("2003-01-02", "2001-13-45"),
        GOOD_MASTER.replace(",100.00,2003", ",1O0,2003"),
        'D1,"M,2003',
        GOOD_MASTER.replace(",1,DEED", ",-7,DEED"),
    ]
    assert _classify(spark, "real_master", *bad) == [
        (None, None), ("field_count", None), ("field_count", None), ("bad_integer", "borough"),
        ("missing_required", "document_id"), ("bad_timestamp", "doc_date"), ("bad_number", "doc_amount"),
        ("unbalanced_quote", None), (None, None)]


def test_typed_rows_keep_text_verbatim(spark):
    line = 'D1,P,2,"  Doe,  Jané ",1 MAIN ST,,US,NYC,NY,10001,2026-10-31 00:00:00'
    df = spark.createDataFrame([("real/parties/x.csv.gz", 2, line, True)],
                               "file string, line_no bigint, cleaned string, kept boolean")
    layout = REGISTER_LAYOUTS["real_parties"]
    row = exports.typed_rows(exports.classify(df, layout), layout).collect()[0]
    assert row.name == "  Doe,  Jané " and row.party_type == 2 and row.address_2 is None


@pytest.mark.parametrize("bad_rows, status", [(0, "loaded"), (1, "loaded"), (2, "failed")])
def test_budget_allows_one_bad_record_per_file(spark, scratch, bad_rows, status):
    good = [GOOD_MASTER.replace("D1", f"D{i}") for i in range(3)]
    bad = [GOOD_MASTER.replace(",1,DEED", ",X,DEED")] * bad_rows
    lines = _lines(spark, "real/master/a.csv.gz", *good, *bad)
    root = register_folder(spark, scratch, export_lines=[r.asDict() for r in lines.collect()])
    warehouse = f"{root}/warehouse"
    previous = frame(spark, "real_master", [{"document_id": "OLD"}])
    previous.write.parquet(f"{warehouse}/real_master.parquet")
    report = {r.table_name: r for r in ingest.load_register(spark, root, warehouse=warehouse).collect()}
    row = report["real_master"]
    assert (row.files, row.data_lines, row.rejected, row.accepted, row.status) == (1, 3 + bad_rows, bad_rows, 3,
                                                                                    status)
    stored = [r.document_id for r in spark.read.parquet(f"{warehouse}/real_master.parquet").collect()]
    assert sorted(stored) == (["D0", "D1", "D2"] if status == "loaded" else ["OLD"])
    assert report["real_legals"].files == 0 and report["real_legals"].status == "loaded"


def test_report_rows_add_up(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        lines = spark.read.parquet(f"{root}/export_lines.parquet")
        staged = exports.classify_register(exports.cleanse(lines))
        report = ingest.register_load_report(lines, staged).collect()
        assert len(report) == 10
        for r in report:
            assert r.data_lines == r.dropped + r.rejected + r.accepted
        accepted = {r.table_name: r.accepted for r in report}
        assert ingest.load_real_master(spark, root).count() == accepted["real_master"]
        assert ingest.load_real_parties(spark, root).count() == accepted["real_parties"]


def test_codes_bound_by_file_name(spark):
    lines = frame(spark, "export_lines", [
        {"file": "code/country.csv.gz", "line_no": 1, "line": "RECORD TYPE,COUNTRY CODE,DESCRIPTION"},
        {"file": "code/country.csv.gz", "line_no": 2, "line": "N,US,COUNTRY US"},
        {"file": "code/ucc_collateral.csv.gz", "line_no": 1, "line": "RECORD TYPE,CODE,DESCRIPTION"},
        {"file": "code/ucc_collateral.csv.gz", "line_no": 2, "line": "C,1,INVENTORY"},
        {"file": "code/document_control.csv.gz", "line_no": 1, "line": "H"},
        {"file": "code/document_control.csv.gz", "line_no": 2, "line": 'D,DEEDO,"DEED, OTHER",DEEDS,SELLER,BUYER,'},
        {"file": "code/document_control.csv.gz", "line_no": 3, "line": "D,BAD,ONLY,FOUR"},
    ])
    got = sorted(tuple(r) for r in exports.load_codes(exports.cleanse(lines)).collect())
    assert got == [
        ("country", "N", "US", "COUNTRY US", None, None, None, None),
        ("document_control", "D", "DEEDO", "DEED, OTHER", "DEEDS", "SELLER", "BUYER", None),
        ("ucc_collateral", "C", "1", "INVENTORY", None, None, None, None),
    ]
