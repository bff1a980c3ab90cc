"""Access to a folder of stored register tables, raw and resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelbook.operators import flatten, versions
from parcelbook.sources.tables import read_table


class Register:
    """The register tables stored under one folder, ``<root>/<table>.parquet``.

    ``raw`` is a stored table as published (all versions); ``latest`` its rows
    at each document's newest version; ``real_flat`` and ``personal_flat`` the
    flat tables built from the latest tables. Frames are built lazily and the
    plans they take part in are optimised as a whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def latest(self, name: str) -> DataFrame:
        return versions.latest(self.raw(name))

    def codes(self) -> DataFrame:
        return self.raw("code_lookups")

    def parcels(self) -> DataFrame:
        return self.raw("parcels")

    def real_flat(self) -> DataFrame:
        return flatten.flatten_real(self.latest("real_master"), self.latest("real_legals"),
                                    self.latest("real_parties"), self.latest("real_references"),
                                    self.parcels(), self.codes())

    def personal_flat(self) -> DataFrame:
        return flatten.flatten_personal(self.latest("personal_master"), self.latest("personal_legals"),
                                        self.latest("personal_parties"), self.latest("personal_references"),
                                        self.parcels(), self.codes())
