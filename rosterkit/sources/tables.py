"""Loading the team tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rosterkit.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; columns are selected by name."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """The tables of one data folder, read lazily; tables given in ``_read`` are used as is."""

    spark: SparkSession
    base_dir: str | None
    _read: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._read:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not given")
            self._read[name] = read_table(self.spark, self.base_dir, name)
        return self._read[name]

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by the given DataFrames."""
        known = {n: getattr(self, n) for n in TABLES if n not in frames}
        return Tables(self.spark, self.base_dir, {**known, **frames})


def load(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
