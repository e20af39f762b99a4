"""Structured Streaming jobs over table folders.

Sources watch a folder for one table: files ``{name}*.parquet``, or folders of part files so named.  Sinks are
``foreachBatch`` writers that keep a keyed result table per micro-batch version, so a
restart from the checkpoint neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.operators import edits, history as hist, messages as msg
from rosterkit.sources.schemas import EDITED_ROSTER, HISTORY, TABLES
from rosterkit.sources.tables import read_table
from rosterkit.streaming.versioned import commit_version, read_latest

SEAT_COUNTS = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("seats", T.LongType()),
])


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir}/{name}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything available now, then stops; the checkpoint records progress."""
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def running_duty_counts(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Seats per team and seat text, kept up to date as history files arrive."""
    table = f"{root}/table"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_latest(spark, table, SEAT_COUNTS, before=batch_id)
        total = before.unionByName(hist.seat_counts(batch)).groupBy("team_id", "name").agg(
            F.sum("seats").cast("bigint").alias("seats"))
        commit_version(total, table, batch_id)

    _run(table_stream(spark, base_dir, "history"), add_batch, f"{root}/checkpoint")
    return read_latest(spark, table, SEAT_COUNTS)


def upsert_roster_edits(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Keyed roster table updated as edits arrive; an older edit never replaces a newer one.

    The kept table holds the latest edit of every key, scheduled or not.  An edit of an event
    that isn't in the schedule stays out of the roster until the event is scheduled.
    """
    table = f"{root}/table"
    columns = [field.name for field in EDITED_ROSTER.fields]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_latest(spark, table, EDITED_ROSTER, before=batch_id)
        commit_version(edits.latest_edits(before.unionByName(batch.select(*columns))), table, batch_id)

    _run(table_stream(spark, base_dir, "roster_edits"), merge_batch, f"{root}/checkpoint")
    keys = edits.schedule_keys(read_table(spark, base_dir, "schedule"))
    roster, _ = edits.merge_edits(edits.empty_roster(keys), read_latest(spark, table, EDITED_ROSTER), keys)
    return roster


def extract_history_stream(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """History rows extracted from duty announcements as they arrive.

    A repeated paste (same team, year and text) is dropped by streaming de-duplication, whose
    state lives in the checkpoint, so a copy arriving in a later batch is skipped too.
    """
    holidays = read_table(spark, base_dir, "holidays")
    duty = (
        table_stream(spark, base_dir, "messages").filter(F.col("kind") == "duty")
        .withColumn("_digest", F.sha2("text", 256))
        .dropDuplicates(["team_id", "kind", "year", "_digest"]).drop("_digest")
    )

    def extract_batch(batch: DataFrame, batch_id: int) -> None:
        msg.extract_history(batch, holidays).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")

    # An empty first part, so that there is a table to read before any message has come.
    spark.createDataFrame([], HISTORY).write.mode("overwrite").parquet(f"{root}/rows/batch=-1")
    _run(duty, extract_batch, f"{root}/checkpoint")
    return spark.read.schema(HISTORY).parquet(f"{root}/rows").select(*[f.name for f in HISTORY.fields])
