"""Catalogue freshness and the full refresh of the register from landed exports."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelbook import session
from parcelbook.operators import flatten, versions
from parcelbook.plans import ingest
from parcelbook.plans.register import Register
from parcelbook.session import warehouse_root
from parcelbook.sources import catalog, exports
from parcelbook.sources.schemas import CODE_LAYOUTS, REGISTER_LAYOUTS
from parcelbook.sources.tables import read_table, replace_table, table_exists, write_snapshot

STATE_TABLE = "_state_last_modified"
RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
JOURNAL_SCHEMA = "file string, table_name string, status string, data_lines bigint, dropped bigint, rejected bigint, accepted bigint"


def catalog_last_modified(spark: SparkSession, root: str, identifier: str = catalog.REGISTER_DATASET) -> DataFrame:
    """For each catalogue fetch, the register's last-modified date and whether it could be read."""
    return catalog.last_modified(Register(spark, root).raw("catalog_entries"), identifier)


def catalog_refresh_log(spark: SparkSession, root: str, stored: str | None = None,
                        identifier: str = catalog.REGISTER_DATASET) -> DataFrame:
    """Replay catalogue fetches in order and decide at each whether the register must be refreshed."""
    return catalog.refresh_decisions(catalog_last_modified(spark, root, identifier), stored)


def read_stored_date(spark: SparkSession, warehouse: str) -> str | None:
    """The date of the last successful refresh, or None before the first."""
    try:
        rows = read_table(spark, warehouse, STATE_TABLE).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0].modified if rows else None


def _write_stored_date(spark: SparkSession, warehouse: str, modified: str) -> None:
    replace_table(spark.createDataFrame([(modified,)], "modified string"), warehouse, STATE_TABLE)


def write_versions_and_flats(typed: dict[str, DataFrame], codes: dict[str, DataFrame], parcels: DataFrame, target: str) -> dict[str, DataFrame]:
    """Store the latest version of each typed table, and each family's flat table if all it needs is there."""
    written = {f"latest_{name}": replace_table(versions.latest(rows), target, f"latest_{name}") for name, rows in typed.items()}
    for family, build in (("personal", flatten.flatten_personal), ("real", flatten.flatten_real)):
        needed = [f"latest_{family}_{e}" for e in ("master", "legals", "parties", "references")]
        if all(n in written for n in needed):
            flat = build(*[written[n] for n in needed], parcels, reduce(DataFrame.unionByName, codes.values()))
            written[f"{family}_flat"] = replace_table(flat, target, f"{family}_flat")
    return written


def refresh_register(spark: SparkSession, root: str, stored: str | None = None, warehouse: str | None = None,
                     identifier: str = catalog.REGISTER_DATASET) -> DataFrame:
    """Refresh the register when the newest catalogue fetch carries a new date.

    Decides on the newest fetch alone. On refresh: archives the landed lines
    under their date, loads the ten register exports (with the bad-record
    budget) and the code exports, stores the latest version of each loaded
    table and both flat tables, and writes the new stored date last, so a
    failed run leaves the old state and a rerun with the same date does
    nothing. Returns one row per written table with its row count; no rows on
    skip or error.
    """
    target = warehouse or warehouse_root(spark)
    reg = Register(spark, root)
    per_fetch = catalog_last_modified(spark, root, identifier)
    newest = per_fetch.orderBy(F.col("fetched_at").desc()).limit(1).collect()
    if not newest or newest[0].status != "ok" or newest[0].modified == stored:
        return spark.createDataFrame([], RESULT_SCHEMA)
    modified = newest[0].modified

    lines = reg.raw("export_lines")
    write_snapshot(lines, f"{target}/export_archive", modified)
    report = ingest.run_register_load(lines, target).collect()
    written: dict[str, DataFrame] = {}
    for row in report:
        if row.status == "loaded":
            written[row.table_name] = read_table(spark, target, row.table_name)
    codes = ingest.write_codes(exports.load_codes(exports.cleanse(lines)), target)
    written |= codes | write_versions_and_flats(written, codes, reg.parcels(), target)
    counts = [(name, df.count()) for name, df in written.items()]
    _write_stored_date(spark, target, modified)
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def date_of_stored_tables(spark: SparkSession, warehouse: str) -> str | None:
    """The date of the last successful refresh; None if nothing is stored yet.

    Register tables without a date are left from a refresh that failed or from
    elsewhere, and no one can tell how old they are: that is an error.
    """
    modified = read_stored_date(spark, warehouse)
    if modified is None and any(table_exists(spark, warehouse, t) for t in ingest.REGISTER_TABLES):
        raise RuntimeError(f"{warehouse} holds register tables but no date of a finished refresh")
    return modified


def refresh_from_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh against the date stored by the previous successful refresh; a rerun with the same date does nothing.

    Tables go to ``warehouse``, by default a folder of the session's warehouse
    that is named like the folder refreshed from.
    """
    target = warehouse or f"{warehouse_root(spark)}/refreshed/{root.rstrip('/').rsplit('/', 1)[-1]}"
    return refresh_register(spark, root, date_of_stored_tables(spark, target), target)


def refresh_landed_files(spark: SparkSession, landing: str, parcels: DataFrame, warehouse: str,
                         identifier: str = catalog.REGISTER_DATASET, max_bad: int = ingest.DEFAULT_MAX_BAD) -> DataFrame:
    """Refresh the register from a landing folder, and tell what became of each file in it.

    ``landing`` holds the catalogue as ``catalog.json`` and the exports as
    ``<family>/<entity>/<part>.csv.gz`` and ``code/<name>.csv.gz``. If the
    catalogue has a readable new date, the exports are archived under it, then
    typed, code, latest and flat tables replace the old ones, and the date is
    stored last. A file with more than ``max_bad`` rejected lines adds no rows
    to its register table; code tables take all lines that parse.

    Returns, and keeps in ``refresh_journal`` by date, a row per landed file:
    its table, status (loaded, failed or unfinished) and how many data lines
    it has, and of these how many were dropped, rejected and accepted. No rows
    if there was nothing to do.
    """
    before = date_of_stored_tables(spark, warehouse)
    fetch = catalog.last_modified(catalog.read_catalog(spark, f"{landing}/catalog.json"), identifier).collect()  # one fetch
    if not fetch or fetch[0].status != "ok" or fetch[0].modified == before:
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    modified = fetch[0].modified

    landed = exports.read_landed(spark, landing, unfinished=True)
    write_snapshot(exports.finished(landed), f"{warehouse}/export_archive", modified)
    lines = spark.read.parquet(f"{warehouse}/export_archive/snapshot={modified}")
    cleansed = exports.cleanse(lines)
    layouts = REGISTER_LAYOUTS | {f"code_{name}": layout for name, layout in CODE_LAYOUTS.items()}
    checked = exports.classify_register(cleansed, layouts).transform(session.stored)
    files = landed.groupBy("file").agg((F.count(F.lit(1)) - 1).alias("data_lines"))
    dropped = cleansed.where("NOT kept").groupBy("file").agg(F.count(F.lit(1)).alias("dropped"))
    verdicts = checked.groupBy("file").agg(F.count("reason").alias("rejected"), F.count_if(F.col("reason").isNull()).alias("accepted"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dropped", "rejected", "accepted")]
    status = (F.when(~F.col("file").endswith(exports.FINISHED_SUFFIX), "unfinished").when(F.col("rejected") > max_bad, "failed").otherwise("loaded"))
    journal = (files.join(dropped, "file", "left").join(verdicts, "file", "left")
               .select("file", exports.table_of(F.col("file")).alias("table_name"), status.alias("status"), "data_lines", *counts).transform(session.stored))

    within = checked.join(journal.where("status = 'loaded'").select("file"), "file", "left_semi")
    typed = {name: replace_table(exports.typed_rows(within.where(F.col("table_name") == name), REGISTER_LAYOUTS[name]), warehouse, name)
             for name in ingest.REGISTER_TABLES}
    codes = ingest.write_codes(exports.load_codes(cleansed), warehouse)
    write_versions_and_flats(typed, codes, parcels, warehouse)
    write_snapshot(journal, f"{warehouse}/refresh_journal", modified)
    _write_stored_date(spark, warehouse, modified)
    return journal


# DuckDB statements of the same results, over the stored tables.
CATALOG_LAST_MODIFIED_SQL = f"""WITH f AS (SELECT fetched_at, count(*) FILTER (WHERE identifier = '{catalog.REGISTER_DATASET}') AS n,
  max(modified) FILTER (WHERE identifier = '{catalog.REGISTER_DATASET}') AS m FROM catalog_entries GROUP BY fetched_at)
SELECT fetched_at, CASE WHEN n = 1 AND m IS NOT NULL THEN m END AS modified,
  CASE WHEN n = 0 THEN 'missing' WHEN n > 1 THEN 'ambiguous' WHEN m IS NULL THEN 'null_date' ELSE 'ok' END AS status
FROM f"""

CATALOG_REFRESH_LOG_SQL = f"""WITH RECURSIVE f AS (SELECT row_number() OVER (ORDER BY fetched_at) AS i, *
  FROM ({CATALOG_LAST_MODIFIED_SQL})),
r AS (SELECT 0::BIGINT AS i, NULL::VARCHAR AS stored
  UNION ALL SELECT f.i, CASE WHEN f.status = 'ok' THEN f.modified ELSE r.stored END FROM r JOIN f ON f.i = r.i + 1)
SELECT f.fetched_at, f.modified, r.stored AS stored_before,
  CASE WHEN f.status <> 'ok' THEN 'error' WHEN f.modified = r.stored THEN 'skip' ELSE 'refresh' END AS action,
  CASE WHEN f.status = 'ok' THEN f.modified ELSE r.stored END AS stored_after
FROM f JOIN r ON r.i = f.i - 1"""
