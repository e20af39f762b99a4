"""Cuts a table into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.common import shuffle_width
from rosterkit.sources.workspace import write_once


def shard_by_bytes(rows: DataFrame, size: str, order_by: list[str | Column], shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Rows are ranged by ``order_by``.  The bytes before a row are the totals of the partitions
    before its own plus a running sum inside it, and the row goes to the shard in whose equal
    share of all bytes its middle falls.  Shard sizes differ by one row's size at most.

    ``size`` names a column of positive sizes.  All given columns come back, and those called
    ``shard`` or ``slot`` are replaced.  Give only the columns that are wanted, since every one is
    shuffled once.  Equal keys may spread over shards; no rows give no rows.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    ranged = write_once(
        rows.select(*names)
        .withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(shuffle_width(rows.sparkSession), *order_by, "_tie")
        .withColumn("_part", F.spark_partition_id()), "sharding")

    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    starts = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(every).alias("_all"))

    running = Window.partitionBy("_part").orderBy(*order_by, "_tie")
    placed = (
        ranged.withColumn("_end", F.sum(size).over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(running))
        .join(F.broadcast(starts), "_part")
        .withColumn("_middle", 2 * (F.col("_bytes_before") + F.col("_end")) - F.col(size))
        .withColumn("shard", F.expr(f"int(least({shards - 1}, (_middle * {shards}) div (2 * _all)))"))
        .withColumn("_index", F.col("_rows_before") + F.col("_row"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *names, "shard", (F.col("_index") - F.col("_first")).alias("slot"))
