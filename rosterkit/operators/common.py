"""Join and numbering helpers that keep plans safe at any data size."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast; larger ones are shuffled.
LOOKUP_MAX_ROWS = 100_000
# Chunks that split one hot ordering group before rows are numbered inside it.
NUMBERING_CHUNKS = 64


_checked_sizes: dict[tuple[str, int], bool] = {}


def lookup(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking that it is small.

    The check reads at most ``max_rows + 1`` rows, once per distinct plan and session.  A
    larger table is returned as is and joined with a shuffle, so a lookup that grows with the
    data never fills executor memory.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _checked_sizes:
        _checked_sizes[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _checked_sizes[key] else df


def without_teams(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows of ``df`` whose team is not listed in ``teams`` (a one-column team_id table)."""
    return df.join(teams.select("team_id").distinct(), "team_id", "left_anti")


def positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
              name: str = "pos", chunks: int = NUMBERING_CHUNKS) -> DataFrame:
    """Number rows 1..n within each group by ``order_cols``; ties are numbered in any order.

    One group may hold a large share of all rows, so rows are never ranked in one window
    over a whole group.  Rows with equal ordering keys are spread over ``chunks`` chunks by a
    hash of their content; a table of counts per (group, order keys, chunk) gives every chunk
    its offset, and rows are numbered only inside their chunk.  The rows are shuffled once: the
    hash is taken again after the exchange, so the counts need every column and share it.
    """
    order_names = [c if isinstance(c, str) else None for c in order_cols]
    ordered = df
    keys = []
    for i, c in enumerate(order_cols):
        if order_names[i] is None:
            ordered = ordered.withColumn(f"_ord{i}", c)
            keys.append(f"_ord{i}")
        else:
            keys.append(c)
    chunk = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(chunks))
    # One struct as the key: it is never null, so rows with null keys meet their offsets too.
    place = F.struct(*[F.col(c) for c in group_cols + keys], chunk.alias("chunk"))
    spread = ordered.repartition(place).withColumn("_place", place)
    counts = spread.groupBy("_place").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[F.col("_place")[c] for c in group_cols]).orderBy("_place")
    offsets = counts.select("_place", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    inside = Window.partitionBy("_place").orderBy("_place")
    numbered = (
        spread.join(offsets, "_place")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_offset", "_place", *[k for k in keys if k.startswith("_ord")])
    )
    return numbered


def ship_package() -> None:
    """Send this package's code with Python tasks, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
