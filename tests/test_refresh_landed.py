"""A refresh from real files in a landing folder: what it stores, skips and refuses."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from parcelbook.operators.versions import latest
from parcelbook.plans import ingest, refresh
from parcelbook.sources.tables import read_table


def _land(spark, root, landing, modified):
    """The stored export lines as files, and a made-up catalogue of two datasets."""
    held = {}
    for r in read_table(spark, root, "export_lines").orderBy("file", "line_no").collect():
        held.setdefault(r.file, []).append(r.line + "\n")
    for file, lines in held.items():
        path = os.path.join(landing, file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with (gzip.open if file.endswith(".gz") else open)(path, "wt", encoding="utf-8", newline="") as f:
            f.writelines(lines)
    with open(os.path.join(landing, "catalog.json"), "w") as f:
        json.dump([{"identifier": "k7qm-2xpd", "modified": modified}, {"identifier": "aaaa-0000", "modified": "2030-01-01"}], f)


def test_refresh_from_landed_files(spark, tmp_path, small_dir):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    parcels = read_table(spark, small_dir, "parcels")
    _land(spark, small_dir, landing, "2026-02-03")
    journal = {r.file: r for r in refresh.refresh_landed_files(spark, landing, parcels, warehouse).collect()}

    lines = read_table(spark, small_dir, "export_lines")
    assert {f: r.data_lines + 1 for f, r in journal.items()} == {r.file: r["count"] for r in lines.groupBy("file").count().collect()}
    report = {r.table_name: r for r in ingest.load_register(spark, small_dir, warehouse=str(tmp_path / "other")).collect()}
    for table, whole in report.items():
        mine = [r for r in journal.values() if r.table_name == table and r.status != "unfinished"]
        assert [sum(r[c] for r in mine) for c in ("data_lines", "dropped", "rejected", "accepted")] == \
            [whole.data_lines, whole.dropped, whole.rejected, whole.accepted]
        assert (whole.status == "failed") == any(r.status == "failed" for r in mine)
        stored = read_table(spark, warehouse, table)
        assert stored.count() == sum(r.accepted for r in mine if r.status == "loaded")
        assert read_table(spark, warehouse, f"latest_{table}").count() == latest(stored).count()
    for r in journal.values():
        if r.status == "unfinished":
            assert not r.file.endswith(".gz") and r.dropped == r.rejected == r.accepted == 0
        else:
            assert r.dropped + r.rejected + r.accepted == r.data_lines and (r.status == "failed") == (r.rejected > 1)
        if r.table_name.startswith("code_"):
            assert read_table(spark, warehouse, r.table_name).count() == r.accepted
    for flat in ("real_flat", "personal_flat"):
        assert len(read_table(spark, warehouse, flat).columns) == 126
    assert refresh.read_stored_date(spark, warehouse) == "2026-02-03"

    assert refresh.refresh_landed_files(spark, landing, parcels, warehouse).count() == 0
    _land(spark, small_dir, landing, None)
    assert refresh.refresh_landed_files(spark, landing, parcels, warehouse).count() == 0
    _land(spark, small_dir, landing, "2026-03-01")
    assert refresh.refresh_landed_files(spark, landing, parcels, warehouse).count() == len(journal)
    archived = spark.read.parquet(f"{warehouse}/export_archive").groupBy(F.col("snapshot").cast("string")).count().collect()
    assert {r[0]: r[1] for r in archived} == dict.fromkeys(["2026-02-03", "2026-03-01"], lines.where("endswith(file, '.gz')").count())


def test_tables_without_a_date_are_an_error(spark, tmp_path, small_dir):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    _land(spark, small_dir, landing, "2026-02-03")
    ingest.load_register(spark, small_dir, warehouse=warehouse)
    with pytest.raises(RuntimeError, match="no date of a finished refresh"):
        refresh.refresh_landed_files(spark, landing, read_table(spark, small_dir, "parcels"), warehouse)
