"""Landed CSV exports: cleansing, parsing, rejects and typed loads.

The input is the landed exports as physical lines, ``(file, line_no, line)``,
one row per line, with files named ``<family>/<entity>/<part>.csv.gz`` for the
register and ``code/<name>.csv.gz`` for code tables. A file still being
written ends in ``.csv`` and is never read. Every step is a narrow,
per-line column expression, so a whole export is cleansed and typed in one
pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.functions.dates import normalize_us_dates
from parcelbook.sources.schemas import (BIGINT, CODE_COLUMNS, CODE_LAYOUTS, DOUBLE, REGISTER_LAYOUTS,
                                        TIMESTAMP, Column as LayoutColumn, spark_type)

FINISHED_SUFFIX = ".csv.gz"
# The one impossible calendar date the register is known to emit.
IMPOSSIBLE_DATE = "0200-02-29"

# Reject reasons, in the order they are tested.
UNBALANCED_QUOTE = "unbalanced_quote"
FIELD_COUNT = "field_count"
MISSING_REQUIRED = "missing_required"
BAD_INTEGER = "bad_integer"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# One CSV field after its leading comma: a quoted run (doubled quotes inside
# it allowed) followed by a comma or the end, else any text up to the next
# comma. The line is matched with a comma prepended, so every match consumes
# at least that comma and an empty first field is never skipped.
_FIELD = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'


def read_landed(spark, paths: str | list[str], unfinished: bool = False) -> DataFrame:
    """Landed export files as physical lines: ``(file, line_no, line)``.

    ``paths`` are files or folders, read with all folders below. ``file`` is the path relative to the landing folder's parent folders as
    given (the part after the last ``/<family>/`` or ``/code/``). Finished
    exports are gzip files, which Spark reads one file per task in line
    order, so a per-file running id numbers the lines. Files still being
    written are left out, or with ``unfinished`` come too, to be counted.
    """
    raw = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*").text(paths).select(F.col("_metadata.file_path").alias("__path"), F.col("value").alias("line"))
           .withColumn("__id", F.monotonically_increasing_id()))
    first = raw.groupBy("__path").agg(F.min("__id").alias("__first"))
    rel = F.regexp_extract(F.col("__path"), r"((real|personal)/[^/]+/[^/]+|code/[^/]+)$", 1)
    return (raw.join(first, "__path")
            .select(rel.alias("file"), (F.col("__id") - F.col("__first") + 1).alias("line_no"), "line")
            .where(F.lit(unfinished) | F.col("file").endswith(FINISHED_SUFFIX)))


def finished(lines: DataFrame) -> DataFrame:
    """Lines of finished files only (``.csv.gz``); files still being written are skipped."""
    return lines.where(F.col("file").endswith(FINISHED_SUFFIX))


def table_of(file: Column) -> Column:
    """Register or code table a landed file belongs to, e.g. ``real_parties`` or ``code_states``."""
    parts = F.split(file, "/")
    base = F.regexp_extract(file, r"([^/]+)\.csv(\.gz)?$", 1)
    return (F.when(parts[0] == "code", F.concat(F.lit("code_"), base))
            .otherwise(F.concat_ws("_", parts[0], parts[1])))


def cleanse(lines: DataFrame) -> DataFrame:
    """Each data line of a finished file with its fate: kept, or dropped with a reason.

    The header (line 1) goes first; a trailing carriage return is removed;
    ``,MM/DD/YYYY`` dates are rewritten; then the line is dropped as
    ``impossible_date``, ``doubled_quote`` or ``bad_start`` (not starting with
    an ASCII digit or capital letter), tested in that order.
    """
    body = finished(lines).where(F.col("line_no") > 1)
    cleaned = normalize_us_dates(F.regexp_replace(F.col("line"), "\r$", ""))
    out = body.select("file", "line_no", cleaned.alias("cleaned"))
    reason = (F.when(F.col("cleaned").contains(IMPOSSIBLE_DATE), F.lit("impossible_date"))
              .when(F.col("cleaned").contains('""'), F.lit("doubled_quote"))
              .when(~F.col("cleaned").rlike("^[0-9A-Z]"), F.lit("bad_start")))
    return out.select("file", "line_no", reason.isNull().alias("kept"), reason.alias("reason"), "cleaned")


def split_fields(line: Column) -> Column:
    """A CSV line as an array of field texts; quotes removed, empty fields NULL.

    Double quotes group a field that contains commas; a doubled quote inside
    one stands for a quote character.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    return F.transform(raw, unquote_field)


def unquote_field(f: Column) -> Column:
    """Field text without its enclosing quotes; NULL when empty."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    text = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(f != "", text)


def layout_literal(layout: tuple[LayoutColumn, ...]) -> Column:
    """A layout as a literal array of struct(name, type, required)."""
    return F.array(*[F.struct(F.lit(c.name).alias("name"), F.lit(c.type).alias("type"),
                              F.lit(c.required).alias("required")) for c in layout])


def _field_problem(value: Column, spec: Column) -> Column:
    """struct(reason, column) for a field that cannot load into ``spec``, else NULL."""
    def bad(reason: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), spec["name"].alias("column"))

    int_ok = value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()
    ts_ok = value.rlike(_TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull()
    return (F.when(value.isNull(), F.when(spec["required"], bad(MISSING_REQUIRED)))
            .when((spec["type"] == BIGINT) & ~int_ok, bad(BAD_INTEGER))
            .when((spec["type"] == DOUBLE) & ~value.rlike(_DECIMAL), bad(BAD_NUMBER))
            .when((spec["type"] == TIMESTAMP) & ~ts_ok, bad(BAD_TIMESTAMP)))


def _first_bad_field(layout: Column) -> Column:
    """struct(reason, column) of the leftmost field of ``fields`` that cannot load into ``layout``, else NULL."""
    problems = F.filter(F.zip_with(F.col("fields"), layout, _field_problem), lambda p: p.isNotNull())
    return F.try_element_at(problems, F.lit(1))


def _with_verdict(df: DataFrame, layout: Column) -> DataFrame:
    """Add ``reason`` and ``bad_column`` for the split line in ``fields`` (both NULL when it loads).

    ``layout`` is an array of struct(name, type, required), so one expression
    serves every export. The field checks run once per line, in their own
    projection, and both outputs read that result.
    """
    line = F.col("cleaned")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    checked = (df.withColumn("__unbalanced", (quotes % 2) == 1)
               .withColumn("__wrong_count", F.size("fields") != F.size(layout))
               .withColumn("__first_bad", _first_bad_field(layout)))
    whole_line = F.col("__unbalanced") | F.col("__wrong_count")
    reason = (F.when(F.col("__unbalanced"), F.lit(UNBALANCED_QUOTE))
              .when(F.col("__wrong_count"), F.lit(FIELD_COUNT))
              .otherwise(F.col("__first_bad.reason")))
    bad_column = F.when(whole_line, F.lit(None).cast("string")).otherwise(F.col("__first_bad.column"))
    return (checked.withColumn("reason", reason).withColumn("bad_column", bad_column)
            .drop("__unbalanced", "__wrong_count", "__first_bad"))


def classify(kept_lines: DataFrame, layout: tuple[LayoutColumn, ...]) -> DataFrame:
    """Kept lines of one export, split and checked against its layout.

    Adds ``fields`` (the split line), ``reason`` and ``bad_column`` (both NULL
    when the line loads). Reasons: unbalanced_quote (odd number of double
    quotes), field_count, then the first bad field from the left:
    missing_required, bad_integer, bad_number or bad_timestamp.
    """
    return _with_verdict(kept_lines.withColumn("fields", split_fields(F.col("cleaned"))), layout_literal(layout))


def typed_rows(classified: DataFrame, layout: tuple[LayoutColumn, ...]) -> DataFrame:
    """Lines that load, bound by position to the layout's typed columns."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(*[F.col("fields")[i].cast(spark_type(c)).alias(c.name) if c.type != "string"
                       else F.col("fields")[i].alias(c.name) for i, c in enumerate(layout)])


def register_lines(cleansed: DataFrame, table: str) -> DataFrame:
    """Kept cleansed lines of one register table's export files."""
    family, entity = table.split("_", 1)
    return cleansed.where(F.col("kept") & F.col("file").startswith(f"{family}/{entity}/"))


def load_table(cleansed: DataFrame, table: str) -> DataFrame:
    """Typed rows of one register table, ignoring the bad-record budget."""
    layout = REGISTER_LAYOUTS[table]
    return typed_rows(classify(register_lines(cleansed, table), layout), layout)


def load_codes(cleansed: DataFrame) -> DataFrame:
    """All five code exports as one typed table; lines that do not parse are left out.

    Each export is bound by its configured file name, never by position in a
    listing, because the publisher's identifiers for two of them are swapped.
    """
    frames = []
    for name, layout in CODE_LAYOUTS.items():
        lines = cleansed.where(F.col("kept") & (F.col("file") == f"code/{name}{FINISHED_SUFFIX}"))
        rows = typed_rows(classify(lines, layout), layout)
        present = {c.name for c in layout}
        frames.append(rows.select(F.lit(name).alias("code_table"), *[
            F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in CODE_COLUMNS[1:]]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def classify_register(cleansed: DataFrame, by_table: dict[str, tuple[LayoutColumn, ...]] = REGISTER_LAYOUTS) -> DataFrame:
    """Kept lines of all ten register exports, or those of ``by_table``, classified in one pass.

    Adds ``table_name``, ``fields``, ``reason`` and ``bad_column``. Each
    line's layout is looked up by its table in a literal map, so the landed
    lines are read once whatever the number of tables.
    """
    tables = list(by_table)
    layouts = F.create_map(*[x for t in tables for x in (F.lit(t), layout_literal(by_table[t]))])
    lines = (cleansed.where(F.col("kept")).withColumn("table_name", table_of(F.col("file")))
             .where(F.col("table_name").isin(*tables)))
    split = lines.withColumn("fields", split_fields(F.col("cleaned")))
    return (_with_verdict(split, layouts[F.col("table_name")])
            .select("table_name", "file", "line_no", "cleaned", "fields", "reason", "bad_column"))
