"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 100_000


def code_table(codes: DataFrame, name: str, *columns: str) -> DataFrame:
    """One code table out of the combined code lookups, as (code, columns...).

    Code tables are dictionaries of a few hundred entries. They are left
    unhinted: Spark broadcasts them because their measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
    AQE), and would fall back to a shuffled join if one ever grew past it.
    """
    return codes.where(F.col("code_table") == name).select("code", *columns)


def listed_ids(ids: DataFrame) -> DataFrame:
    """Stored ``ids``, ready for a semi or anti join that keeps or drops rows with long texts.

    A short list goes to every executor. A longer one would pass through the
    driver's memory as a whole, so Spark shuffles the texts to it instead.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")
