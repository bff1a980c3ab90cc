"""The updated flat table against a full rebuild, and what an update leaves alone."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelbook.plans import flat_updates, ownership
from parcelbook.sources.tables import read_table, replace_table
from tests.builders import legal, master, party, register_folder


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_update_equals_a_full_rebuild(spark, request, tmp_path, dataset):
    root, warehouse = request.getfixturevalue(dataset), str(tmp_path)
    report = flat_updates.update_real_flat(spark, root, warehouse).collect()
    updated = read_table(spark, warehouse, flat_updates.FLAT_TABLE).drop(flat_updates.YEAR)
    rebuilt = ownership.flatten_real(spark, root)
    assert updated.columns == rebuilt.columns
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, rebuilt.collect()))
    after = dict(Counter(r.document_id for r in rebuilt.select("document_id").collect()))
    assert report and all(r.rows_after == after.get(r.document_id, 0) for r in report)
    assert len({r.document_id for r in report}) == len(report) and {r.change for r in report} == {"added", "replaced"}


def test_only_changed_parts_are_written(spark, scratch, tmp_path):
    old, new = "2026-01-31", "2026-02-28"
    root = register_folder(
        spark, scratch, real_master=[master("20010101A", old), master("20050101B", old), master("20050101C", old), master("20060101D", new)],
        real_legals=[legal("20050101B", old), legal("20050101B", new, lot=2), legal("20050101B", new, lot=3), legal("orphan", new)],
        real_parties=[party("20050101C", old, 1, "S")])
    report = flat_updates.update_real_flat(spark, root, str(tmp_path)).collect()
    assert sorted(map(tuple, report)) == [("20050101B", "replaced", 1, 2), ("20060101D", "added", 0, 1)]
    table = read_table(spark, str(tmp_path), flat_updates.FLAT_TABLE)
    assert sorted((r.document_id, r.lot) for r in table.select("document_id", "lot").collect()) == \
        [("20010101A", None), ("20050101B", 2), ("20050101B", 3), ("20050101C", None), ("20060101D", None)]
    written = {str(r[0]): r[1] for r in table.select("id_year", "_metadata.file_modification_time").distinct().collect()}
    assert written["y2001"] < min(written["y2005"], written["y2006"])


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "t")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), root, "t")
    assert read_table(spark, root, "t").count() == 3
    assert replace_table(read_table(spark, root, "t").where("id > 0"), root, "t").count() == 2
    assert read_table(spark, root, "t").count() == 2 and len(os.listdir(os.path.join(root, "_replaced"))) == 1


def test_no_wide_copies_are_stored(spark, scratch, tmp_path, monkeypatch):
    widths = []
    monkeypatch.setattr(flat_updates, "stored", lambda rows, store=flat_updates.stored: widths.append(len(rows.columns)) or store(rows))
    root = register_folder(spark, scratch, real_master=[master("20050101B", "2026-01-31"), master("20050101B", "2026-02-28")])
    report = flat_updates.update_real_flat(spark, root, str(tmp_path)).collect()
    assert sorted(map(tuple, report)) == [("20050101B", "replaced", 1, 1)] and max(widths) <= 2
