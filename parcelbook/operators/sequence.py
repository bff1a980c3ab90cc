"""The previous row of each row within its group, in a given order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  chunk: Column) -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``carry``: the value on the previous row of the same group.

    ``chunk`` is computed from the row itself and never falls as ``order``
    rises, such as the month of a date; so a group holding a large share of
    all rows is spread over many tasks, alike in every run. ``lag`` runs
    within each (group, chunk), and the first row of a chunk takes the last
    row of the group's previous chunk, found on a summary table of one row per
    (group, chunk). ``order`` must be unique within a group; the first row of
    a group gets NULLs.
    """
    chunked = df.withColumn("__chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    staged = chunked.select("*", F.row_number().over(in_chunk).alias("__pos"),
                            *[F.lag(c).over(in_chunk).alias(f"__lag_{c}") for c in carry])
    ends = staged.groupBy(*keys, "__chunk").agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in carry])).alias("__last"))
    chunks = Window.partitionBy(*keys).orderBy("__chunk")
    before = ends.select(*keys, "__chunk", F.lag("__last").over(chunks).alias("__before"))
    joined = staged.join(before, [*keys, "__chunk"], "left")

    def previous(c: str) -> Column:
        return F.when(F.col("__pos") == 1, F.col(f"__before.__v_{c}")).otherwise(F.col(f"__lag_{c}"))

    return joined.select(*df.columns, *[previous(c).alias(f"prev_{c}") for c in carry])


def with_last_known(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column, name: str,
                    backwards: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` on the rows before each row of its group, NULL if there is none.

    With ``backwards`` rows are read from the end, which gives the first
    non-NULL ``value`` after each row. ``order`` and ``chunk`` are as in
    ``with_previous``, and large groups are spread over tasks alike.
    """
    def sort(columns: list[str]) -> list[Column]:
        return [F.desc(c) if backwards else F.asc(c) for c in columns]

    chunked = df.withColumn("__chunk", chunk)
    within = Window.partitionBy(*keys, "__chunk").orderBy(*sort(order)).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    pick = F.min_by if backwards else F.max_by
    ends = chunked.where(F.col(value).isNotNull()).groupBy(*keys, "__chunk").agg(pick(value, place).alias("__last"))
    chunks = chunked.select(*keys, "__chunk").distinct().join(ends, [*keys, "__chunk"], "left")
    earlier = Window.partitionBy(*keys).orderBy(*sort(["__chunk"])).rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(*keys, "__chunk", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    return (chunked.withColumn("__near", F.last(value, ignorenulls=True).over(within)).join(before, [*keys, "__chunk"])
            .select(*df.columns, F.coalesce("__near", "__before").alias(name)))
