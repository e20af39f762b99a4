"""Published outputs: schedule documents for a web database, roster CSV for organisers,
and the staged copies of the source tables."""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.sources.files import read_text_table, typed, write_csv
from rosterkit.sources.schemas import ROSTER, SCHEDULE, TABLES
from rosterkit.sources.tables import read_table
from rosterkit.streaming.versioned import latest_version, record_version


def document_key(df: DataFrame) -> F.Column:
    """A key derived from the whole row, nulls included, so equal rows share one document."""
    body = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return F.sha2(body, 256)


def publish_documents(df: DataFrame, path: str) -> None:
    """Writes one JSON document per distinct row, keyed by its content, null fields written.

    Each call writes the full set to a folder of its own and then switches readers to it, so
    deleted rows disappear, and a call cut short leaves the earlier documents published.
    """
    version = time.time_ns()
    docs = df.distinct().withColumn("doc_key", document_key(df))
    docs.write.option("ignoreNullFields", "false").json(f"{path}/v={version}")
    record_version(df.sparkSession, path, version)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents published last."""
    schema = T.StructType([*SCHEDULE.fields, T.StructField("doc_key", T.StringType())])
    documents = spark.read.schema(schema).json(f"{path}/v={latest_version(spark, path)}")
    return documents.select(*[f.name for f in SCHEDULE.fields])


def export_roster_csv(roster: DataFrame, path: str) -> DataFrame:
    """Writes the roster with a header line and reads it back with the roster types.

    Rows are clustered by team so each team's rows sit together in few files.
    """
    write_csv(roster.repartition("team_id").sortWithinPartitions("team_id", "event_id"), path)
    spark = roster.sparkSession
    return typed(read_text_table(spark, path, multi_line=True), ROSTER)


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left its _SUCCESS marker in ``path``."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def stage_tables(spark: SparkSession, source_dir: str, staging_dir: str, names: list[str]) -> DataFrame:
    """Copies each named table to ``staging_dir`` unless a staged copy exists already.

    Existing copies are kept as they are and not refreshed.  Returns (table_name, rows) with
    the staged copy's row count.
    """
    counts = []
    for name in names:
        target = os.path.join(staging_dir, f"{name}.parquet")
        if not _complete(spark, target):
            read_table(spark, source_dir, name).write.mode("overwrite").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_staged(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(os.path.join(staging_dir, f"{name}.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
