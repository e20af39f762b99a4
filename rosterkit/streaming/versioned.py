"""Tables rewritten once per micro-batch, each version under its batch id.

A version is written to ``{root}/v={batch}``, then recorded in ``{root}/_commits``.  Readers
take the highest recorded version, so a batch cut short leaves the table as it was, and a
replayed batch overwrites its own version with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def record_version(spark: SparkSession, root: str, version: int) -> None:
    marker = spark.createDataFrame([(1,)], "committed int")
    marker.write.mode("overwrite").parquet(f"{root}/_commits/version={version}")


def commit_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    record_version(df.sparkSession, root, version)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    try:
        commits = spark.read.parquet(f"{root}/_commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.filter(F.col("version") < before)
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_version(spark: SparkSession, root: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/v={version}")


def read_latest(spark: SparkSession, root: str, schema: T.StructType, empty: DataFrame | None = None,
                before: int | None = None) -> DataFrame:
    """The latest committed version (before ``before`` if given), else ``empty``."""
    version = latest_version(spark, root, before)
    if version is None:
        return empty if empty is not None else spark.createDataFrame([], schema)
    return read_version(spark, root, version, schema)
