"""Whitening of embeddings by a blockwise QR reduction and an accurate bidiagonal singular value method."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.singular import leading_directions
from rosterkit.operators.common import ship_package
from rosterkit.sources.workspace import write_once

SCALE, OFFSET = 64, 1_000_000
# Entries beyond this size don't fit the fixed-point form.
LARGEST = 2.0 ** 56
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x - sums / n, subtracted exactly before the one division."""
    mean = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return (x - mean) - rest


def _combine_triangles(a: bytes, b: bytes) -> bytes:
    d = int((len(a) // 8) ** 0.5)
    stacked = np.frombuffer(a + b, float).reshape(-1, d)
    return _triangle(stacked, d)


def _triangle(rows: np.ndarray, d: int) -> bytes:
    """The R factor of ``rows`` as a d x d matrix; missing rows are zero."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((d - len(r), d))]).tobytes()


def _tree_sum(a: bytes, b: bytes) -> bytes:
    return (np.frombuffer(a, float) + np.frombuffer(b, float)).tobytes()


def fixed_point(rows: DataFrame, vector: str) -> DataFrame:
    """(vec_id, x) of the rows with a usable vector: x = floor(64 c) + 1000000 for each entry c."""
    usable = F.col("v").isNotNull() & F.forall(
        "v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    x = F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    return rows.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("v")).where(
        usable & (F.size("v") > 0)).select("vec_id", x.alias("x"))


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row the sum of (n x - sums)^2; null where it passes 64 bits."""
    mean = np.array([s // n for s in sums], np.int64)
    gap, rest = x - mean, [s % n for s in sums]      # n x - sums = n gap - rest
    if len(x) and (n * (int(np.abs(gap).max()) + 1)) ** 2 * len(sums) < 2 ** 63:
        exact = n * gap - np.array(rest, np.int64)
        return (exact * exact).sum(1).tolist()
    totals = ((gap.astype(object) * n - np.array(rest, object)) ** 2).sum(1)
    return [int(t) if t < 2 ** 63 else None for t in totals]


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every usable row's coordinates along the leading principal directions, each of unit variance.

    The directions are fitted on each distinct fixed-point vector once, however often it is repeated.
    Rows whose vector is null, empty or holds null, non-finite or unrepresentable entries are dropped, as
    are rows whose length differs from the commonest one of the distinct vectors (the longer on a tie).
    Directions without variance are left out, so a table of equal vectors has no result.  Only ``vec_id``
    and the vector are read; a null id stays null, and repeated rows each get their result.

    A pass over the distinct vectors sums them exactly; the next reduces each partition's centred rows to
    one triangular factor, and factors are combined pairwise in a tree.  What reaches the driver depends
    on the vector's length alone.
    """
    spark = rows.sparkSession
    ship_package()
    every = fixed_point(rows, vector)
    fit = write_once(every.select("x").distinct(), "whitening")
    common = fit.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.desc("d")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    d, n = common["d"], common["n"]
    fit, every = fit.where(F.size("x") == d), every.where(F.size("x") == d)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d, object)
        for batch in batches:
            x = _matrix(batch.column(0), d)
            total += (x >> 32).sum(0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(0).astype(object)
        yield pa.RecordBatch.from_pydict({"k": pa.array(range(d), pa.int32()), "s": pa.array(map(str, total))})

    parts = fit.mapInArrow(add_up, "k int, s string")
    sums = [int(r["s"]) for r in parts.groupBy("k").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("k").collect()]

    def over_blocks(step, finish, combine) -> np.ndarray:
        """One matrix from all centred rows: ``step`` folds a block in, ``combine`` joins partitions."""
        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = None
            for batch in batches:
                if batch.num_rows:
                    state = step(state, _centred(_matrix(batch.column(0), d), n, sums))
            if state is not None:
                yield pa.RecordBatch.from_pydict({"m": [finish(state)]})

        found = fit.mapInArrow(fold, "m binary").rdd.map(lambda r: bytes(r["m"]))
        return np.frombuffer(found.treeReduce(combine, depth=3), float)

    triangle = over_blocks(
        lambda r, block: np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r"),
        lambda r: _triangle(r, d), _combine_triangles).reshape(d, d)
    squares, directions = leading_directions(triangle, components)
    count = len(squares)
    if count == 0:
        return spark.createDataFrame([], RESULT)
    to_unit = directions * np.sqrt(n / squares)
    explained = squares / (triangle ** 2).sum()
    spread = over_blocks(
        lambda c, block: (0 if c is None else c) + (block @ to_unit).T @ (block @ to_unit),
        lambda c: c.tobytes(), _tree_sum).reshape(count, count) / n
    error = float(np.abs(spread - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), d)
            size = len(x)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "vec_id": batch.column(0).to_pandas(integer_object_nulls=True).repeat(count).astype("Int64").array,
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), size),
                "n": np.full(size * count, n),
                "deviation": pd.array(exact_deviation(x, n, sums), "Int64").repeat(count),
                "whitened": (_centred(x, n, sums) @ to_unit).ravel(),
                "explained": np.tile(explained, size),
                "identity_error": np.full(size * count, error),
            }), preserve_index=False)

    return every.mapInArrow(project, RESULT)
