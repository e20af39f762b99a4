"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame, column: str = "text_key") -> DataFrame:
    """``docs`` with the MD5 digest of ``text``; a null text counts as empty."""
    return docs.withColumn(column, F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))))


def text_blocks(texts: Iterable[bytes], size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes, so that a task works on a bounded part."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block
