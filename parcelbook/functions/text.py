"""Name and text column functions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _canonical_name(names: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function, so this one step runs in
    # Python, a whole Arrow batch at a time: NFC (E + combining acute becomes
    # É), upper case, then split on any white space and rejoin with one space,
    # which also trims both ends; a name left empty becomes NULL.
    canon = names.str.normalize("NFC").str.upper().str.split().str.join(" ")
    return canon.where(canon != "", None)


# Declared non-deterministic only so the optimizer never copies the Python
# call into a pushed-down filter: each name is normalised once per row.
_canonical_once = _canonical_name.asNondeterministic()


def canonical_text(text: str | None) -> str | None:
    """The canonical form of one parameter value, as ``normalize_name`` computes it for columns."""
    if text is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", text).upper().split())
    return out or None


def normalize_name(name: Column | str) -> Column:
    """Canonical form of a party name; NULL for NULL or blank names.

    Unicode NFC, upper case, outer white space removed and inner runs of white
    space collapsed to one space, so ``"  Harborline   nominee "`` and
    ``"HARBORLINE NOMINEE"`` compare equal.
    """
    return _canonical_once(F.col(name) if isinstance(name, str) else name)


def party_label(role: Column, name: Column) -> Column:
    """``role:name``; NULL when either part is NULL."""
    return F.concat(role, F.lit(":"), name)
