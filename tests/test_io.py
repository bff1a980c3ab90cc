"""Sources and sinks: raw landed files, staged exports, catalogue files, snapshots, CSV results, refresh."""

import pytest
import datetime
import gzip
import json
import os
from urllib.parse import quote

from pyspark.sql import functions as F

from parcelbook.functions.dates import epoch_micros
from parcelbook.operators.versions import latest
from parcelbook.plans import ingest, ownership, refresh
from parcelbook.sources import catalog, exports
from parcelbook.sources.tables import export_csv, write_snapshot
from tests.builders import frame, register_folder


def _gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_read_landed_numbers_lines_and_skips_unfinished(spark, tmp_path):
    land = tmp_path / "landing"
    _gz(str(land / "real" / "master" / "000-0.csv.gz"), ["H1", "a", "b", "c"])
    _gz(str(land / "code" / "states.csv.gz"), ["H2", "N,NY,NEW YORK"])
    (land / "real" / "master" / "000-1.csv").write_text("H1\npartial")
    paths = [str(land / "real" / "master" / "*"), str(land / "code" / "*")]
    got = sorted(tuple(r) for r in exports.read_landed(spark, paths).collect())
    assert got == [("code/states.csv.gz", 1, "H2"), ("code/states.csv.gz", 2, "N,NY,NEW YORK"),
                   ("real/master/000-0.csv.gz", 1, "H1"), ("real/master/000-0.csv.gz", 2, "a"),
                   ("real/master/000-0.csv.gz", 3, "b"), ("real/master/000-0.csv.gz", 4, "c")]


def test_staged_exports_put_the_header_first(spark, tmp_path, small_dir):
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    run = ingest.stage_cleansed(lines, str(tmp_path / "stage"))
    kept = exports.cleanse(lines).where(F.col("kept"))
    for file in ("real/parties/000-0.csv.gz", "personal/master/000-0.csv.gz"):
        # Spark escapes "/" in partition folder names.
        folder = os.path.join(run, "kept", f"file={quote(file, safe='-._')}")
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        text = []
        for p in parts:
            with gzip.open(os.path.join(folder, p), "rt", encoding="utf-8", newline="") as f:
                text += f.read().removesuffix("\n").split("\n")
        header = lines.where((F.col("file") == file) & (F.col("line_no") == 1)).collect()[0].line.removesuffix("\r")
        want = [r.cleaned for r in kept.where(F.col("file") == file).orderBy("line_no").collect()]
        assert text == [header, *want]
    dropped = spark.read.parquet(os.path.join(run, "dropped"))
    assert dropped.count() == exports.cleanse(lines).where(~F.col("kept")).count()


def test_read_catalog_file(spark, tmp_path):
    # A made-up catalogue with two datasets.
    data = [{"identifier": "k7qm-2xpd", "title": "codes", "modified": "2020-01-07", "issued": "2019-08-05",
             "publisher": "records", "keyword": ["a"]},
            {"identifier": "zzzz-0000", "title": "other", "modified": "2020-01-01", "issued": None,
             "publisher": "records", "keyword": []}]
    path = tmp_path / "data.json"
    path.write_text(json.dumps(data))
    entries = catalog.read_catalog(spark, str(path), fetched_at="2026-01-02 03:04:05")
    got = catalog.last_modified(entries).collect()
    assert [(r.fetched_at, r.modified, r.status) for r in got] == [
        (datetime.datetime(2026, 1, 2, 3, 4, 5), "2020-01-07", "ok")]


def test_snapshots_keep_earlier_publications(spark, tmp_path):
    root = str(tmp_path / "archive")
    df = spark.createDataFrame([(1,)], "v int")
    write_snapshot(df, root, "2020-01-07")
    write_snapshot(df.withColumn("v", F.lit(2)), root, "2020-02-18")
    write_snapshot(df.withColumn("v", F.lit(3)), root, "2020-02-18")
    got = sorted((str(r.snapshot), r.v) for r in spark.read.parquet(root).collect())
    assert got == [("2020-01-07", 1), ("2020-02-18", 3)]


def test_export_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a, b", 1.5), (None, 2.0)], "name string, amount double")
    export_csv(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).schema(df.schema).csv(str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_epoch_micros(spark):
    df = spark.createDataFrame([(datetime.datetime(1970, 1, 2),), (datetime.datetime(2020, 1, 1),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(epoch_micros(F.col("ts"))).collect()]
    assert got == [86_400_000_000, 1_577_836_800_000_000]


def test_address_history_newest_first(spark, scratch):
    from tests.builders import legal, master, ts
    root = register_folder(
        spark, scratch,
        real_master=[master("A", "2026-07-31", doc_date=ts("2010-01-01")),
                     master("B", "2026-07-31", doc_date=None), master("C", "2026-07-31", doc_date=ts("2020-01-01"))],
        real_legals=[legal(d, "2026-07-31", street_name="MARIGOLD ST", street_number="17") for d in "ABC"])
    got = [r.document_id for r in ownership.address_history(spark, root, "MARIGOLD%", "17").collect()]
    assert got == ["C", "A", "B"]


def test_refresh_runs_once_per_date_and_writes_state_last(spark, scratch, small_dir):
    warehouse = os.path.join(scratch, "refresh-warehouse")
    first = {r.table_name: r.rows for r in refresh.refresh_from_state(spark, small_dir, warehouse).collect()}
    assert "code_document_control" in first and any(t.startswith("latest_") for t in first)
    report = {r.table_name: r.status for r in ingest.load_register(spark, small_dir, warehouse=warehouse + "-x")
              .collect()}
    for table, status in report.items():
        assert (table in first) == (status == "loaded")
    assert ("real_flat" in first) == all(report[f"real_{e}"] == "loaded"
                                         for e in ("master", "legals", "parties", "references"))
    newest = refresh.catalog_last_modified(spark, small_dir).orderBy(F.col("fetched_at").desc()).first()
    assert refresh.read_stored_date(spark, warehouse) == newest.modified
    assert refresh.refresh_from_state(spark, small_dir, warehouse).count() == 0


def test_refresh_skips_on_error_or_same_date(spark, scratch):
    fetch = datetime.datetime(2026, 1, 1, 10, 0)
    root = register_folder(spark, scratch, catalog_entries=[
        {"fetched_at": fetch, "identifier": "k7qm-2xpd", "modified": "2020-01-07"},
        {"fetched_at": fetch, "identifier": "k7qm-2xpd", "modified": "2020-01-08"}])
    assert refresh.refresh_register(spark, root, warehouse=os.path.join(scratch, "w1")).count() == 0
    root2 = register_folder(spark, scratch, catalog_entries=[
        {"fetched_at": fetch, "identifier": "k7qm-2xpd", "modified": "2020-01-07"}])
    assert refresh.refresh_register(spark, root2, stored="2020-01-07",
                                    warehouse=os.path.join(scratch, "w2")).count() == 0



def test_conform_binds_by_position(spark):
    from parcelbook.sources.schemas import REGISTER_LAYOUTS, conform

    raw = spark.createDataFrame([("D1", "R", "1", "TEXT", "2026-10-31 00:00:00"), ("D2", "R", "2", None, "bad")],
                                "a string, b string, c string, d string, e string")
    got = conform(raw, REGISTER_LAYOUTS["real_remarks"]).collect()
    assert got[0].remark_line_nbr == "1" and got[0].good_through_date == datetime.datetime(2026, 10, 31)
    assert got[1].good_through_date is None


def test_raw_files_to_typed_tables(spark, tmp_path):
    # Made-up landed exports: one good master file, one parties file with a bad line, one unfinished file.
    land = tmp_path / "landing"
    master_header = "DOCUMENT ID,RECORD TYPE,CRFN,BOROUGH,DOC. TYPE,DOCUMENT DATE,DOCUMENT AMT,RECORDED / FILED," \
                    "MODIFIED DATE,REEL YEAR,REEL NBR,REEL PAGE,% TRANSFERRED,GOOD THROUGH DATE"
    _gz(str(land / "real" / "master" / "000-0.csv.gz"), [
        master_header,
        "D1,M,2020000000001,1,DEED,01/02/2020,100.00,01/05/2020,,,,,100.00,10/31/2026",
        "D1,M,2020000000001,1,DEED,01/02/2020,90.00,01/05/2020,,,,,100.00,09/30/2026",
        "D2,M,2020000000002,2,MTGE,02/29/0200,5.00,01/06/2020,,,,,0.00,10/31/2026"])
    _gz(str(land / "real" / "parties" / "000-0.csv.gz"), [
        "DOCUMENT ID,RECORD TYPE,PARTY TYPE,NAME,ADDRESS 1,ADDRESS 2,COUNTRY,CITY,STATE,ZIP,GOOD THROUGH DATE",
        'D1,P,2,"DOE, JANE",1 MAIN ST,,US,CITY,NY,10001,10/31/2026',
        "D1,P,X,BAD TYPE,,,US,CITY,NY,10001,10/31/2026"])
    (land / "real" / "master" / "000-1.csv").write_text(master_header + "\nD9,M,cut")
    lines = exports.read_landed(spark, [str(land / "real" / "master" / "*"), str(land / "real" / "parties" / "*")])
    warehouse = str(tmp_path / "warehouse")
    report = {r.table_name: r for r in ingest.run_register_load(lines, warehouse).collect()}
    assert (report["real_master"].data_lines, report["real_master"].dropped, report["real_master"].accepted,
            report["real_master"].status) == (3, 1, 2, "loaded")
    assert (report["real_parties"].rejected, report["real_parties"].accepted, report["real_parties"].status) == (
        1, 1, "loaded")
    stored = spark.read.parquet(f"{warehouse}/real_master.parquet")
    latest_amounts = [r.doc_amount for r in latest(stored).collect()]
    assert latest_amounts == [100.0]
    names = [r.name for r in spark.read.parquet(f"{warehouse}/real_parties.parquet").collect()]
    assert names == ["DOE, JANE"]
    rejects = spark.read.parquet(f"{warehouse}/register_rejects.parquet").collect()
    assert [(r.reason, r.bad_column) for r in rejects] == [("bad_integer", "party_type")]


def test_parcel_loader_reads_doubled_quotes_and_refuses_bad_records(spark, small_dir, tmp_path):
    """The owner names and broken records here are made up for the test."""
    from pyspark.sql import functions as F

    from parcelbook.sources.parcels import load_parcels
    from parcelbook.sources.tables import read_table

    one = read_table(spark, small_dir, "parcels").limit(1).withColumn("OwnerName", F.lit('THE "GOOD", OLD TRUST'))
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    one.write.option("header", True).option("escape", '"').csv(good)
    assert load_parcels(spark, good).first().OwnerName == 'THE "GOOD", OLD TRUST'
    one.withColumn("LotArea", F.lit("many")).write.option("header", True).option("escape", '"').csv(bad)
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        load_parcels(spark, bad).select("Block").collect()
    empty = str(tmp_path / "empty")
    one.withColumn("Lot", F.lit(None).cast("long")).write.option("header", True).option("escape", '"').csv(empty)
    with pytest.raises(Exception, match="MALFORMED|empty required field Lot"):
        load_parcels(spark, empty).count()
