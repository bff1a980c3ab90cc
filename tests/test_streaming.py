"""Streaming jobs against their batch counterparts, across restarts and replayed batches."""

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from parcelbook.operators.versions import latest
from parcelbook.plans import ingest, refresh
from parcelbook.sources.tables import read_table
from parcelbook.streaming.catalog import run_catalog_watch
from parcelbook.streaming.exports import run_export_ingest_stream
from parcelbook.streaming.latest import merge_batch, run_latest_stream
from parcelbook.streaming.recordings import run_daily_recordings_stream
from parcelbook.streaming.versioned import VersionedTable


def _work(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _land(df, key, staging):
    """One file per key value, in key order, rows shuffled within each."""
    folders = []
    for i, v in enumerate(r[0] for r in df.select(key).distinct().orderBy(key).collect()):
        folder = f"{staging}/{i:05d}"
        df.where(F.col(key) == F.lit(v)).orderBy(F.rand(3)).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _in_two_runs(spark, df, key, work, run):
    folders = _land(df, key, f"{work}/staging")
    half = len(folders) // 2
    result = None
    for group in (folders[:half], folders[half:]):
        for folder in group:
            spark.read.parquet(folder).write.mode("append").parquet(f"{work}/landing")
        result = run(f"{work}/landing")
    return result


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_stream_equals_batch_latest(spark, scratch, odd_dir):
    df = read_table(spark, odd_dir, "real_master")
    work = _work(scratch, "latest")
    got = _in_two_runs(spark, df, "good_through_date", work,
                       lambda landing: run_latest_stream(spark, landing, df.schema, f"{work}/t", f"{work}/c"))
    assert _rows(got.select(*df.columns)) == _rows(latest(df))


def test_replayed_batch_is_applied_once(spark, scratch, small_dir):
    df = read_table(spark, small_dir, "real_parties")
    versions = sorted(r[0] for r in df.select("good_through_date").distinct().collect())
    table = VersionedTable(spark, _work(scratch, "replay"))
    for batch_id, v in enumerate(versions):
        merge_batch(table, df.where(F.col("good_through_date") == v), batch_id)
    last = len(versions) - 1
    merge_batch(table, df.where(F.col("good_through_date") == versions[last]), last)
    assert _rows(table.current()) == _rows(latest(df))


def test_daily_recordings_stream_equals_batch(spark, scratch, odd_dir):
    df = read_table(spark, odd_dir, "real_master")
    work = _work(scratch, "daily")
    got = _in_two_runs(spark, df, "good_through_date", work,
                       lambda landing: run_daily_recordings_stream(spark, landing, df.schema, f"{work}/t",
                                                                   f"{work}/c"))
    attrs = latest(df).groupBy("document_id").agg(F.max("recorded_filed").alias("rf"), F.max("doc_type").alias("t"))
    want = attrs.groupBy(F.to_date("rf").alias("day"), F.col("t").alias("doc_type")).agg(
        F.count(F.lit(1)).alias("documents"))
    assert _rows(got) == _rows(want)


def test_export_ingest_stream_equals_batch_load(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "export_lines").select("file", "line_no", "line")
    work = _work(scratch, "ingest")
    got = _in_two_runs(spark, lines, "file", work,
                       lambda landing: run_export_ingest_stream(spark, landing, f"{work}/t", f"{work}/c"))
    want = ingest.load_register(spark, odd_dir, warehouse=f"{work}/batch")
    assert _rows(got) == _rows(want)


def test_catalog_watch_equals_refresh_log(spark, scratch, small_dir):
    entries = read_table(spark, small_dir, "catalog_entries")
    work = _work(scratch, "watch")
    started = []
    got = _in_two_runs(spark, entries, "fetched_at", work,
                       lambda landing: run_catalog_watch(spark, landing, entries.schema, f"{work}/s", f"{work}/c",
                                                         on_refresh=started.append))
    want = refresh.catalog_refresh_log(spark, small_dir).where(F.col("action") == "refresh")
    assert _rows(got) == _rows(want)
    assert sorted(r.fetched_at for r in started) == sorted(r.fetched_at for r in want.collect())


def test_exports_that_land_in_parts_are_loaded_in_full(spark, scratch, small_dir):
    df = read_table(spark, small_dir, "export_lines").select("file", "line_no", "line")
    work = _work(scratch, "parts")
    batch = ingest.load_register(spark, small_dir, warehouse=f"{work}/batch")
    for part in (F.col("line_no") % 3 < 2, F.col("line_no") % 3 > 0):  # a third of the lines lands twice
        df.where(part).write.mode("append").parquet(f"{work}/landing")
        got = run_export_ingest_stream(spark, f"{work}/landing", f"{work}/t", f"{work}/c")
    assert _rows(got) == _rows(batch)
    for table in [r.table_name for r in batch.collect() if r.status == "loaded" and r.accepted]:
        assert _rows(spark.read.parquet(f"{work}/t/{table}").drop("batch_id")) == _rows(read_table(spark, f"{work}/batch", table))
