"""Documents in flat files of token ids that have no index: found by their end-of-document ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.sources.workspace import write_once



def read_ids(path: str, start: int, length: int, width: int = 4) -> np.ndarray:
    """``length`` bytes of a file of little-endian ids of ``width`` bytes, from any store that Arrow can open."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = f"file://{path[5:]}"
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_at(length, start), f"<u{width}")


def scan_documents(spark: SparkSession, folder: str, end_id: int, block_bytes: int = 1 << 24, width: int = 4) -> DataFrame:
    """``file``, ``start``, ``n_tokens`` and ``closed`` of every document in the token files of ``folder``.

    Files are searched in blocks by as many tasks.  A document that begins in an earlier block gets its
    start from the last end found before: the running maximum of the blocks' last ends, one row per
    block.  Ids take ``width`` bytes, 2 or 4.  ``start`` counts ids in the file and ``n_tokens`` leaves the end id out.  A file that stops
    without an end id gives a last document that isn't ``closed``; an empty file gives none.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    step = block_bytes // width * width
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("begin")) \
        .repartition(max(1, spark.sparkContext.defaultParallelism), "path", "begin")

    def search(batches):
        for batch in batches:
            for path, length, begin in zip(batch["path"], batch["length"], batch["begin"]):
                ids = read_ids(path, begin, min(step, length - begin), width)
                ends = np.flatnonzero(ids == end_id) + begin // width
                closed = np.ones(len(ends), bool)
                last = begin // width + len(ids)
                if begin + step >= length and (not len(ends) or ends[-1] != last - 1):
                    ends, closed = np.append(ends, last), np.append(closed, False)
                # The first end closes a document whose start only earlier blocks know; a row without end keeps the block.
                before = np.append(-1, ends[:-1]) if len(ends) else [-1]
                yield pd.DataFrame({"file": path, "begin": begin, "before": before,
                                    "end": pd.array(ends if len(ends) else [None], "Int64"), "closed": closed if len(ends) else [True]})

    found = write_once(blocks.mapInPandas(search, "file string, begin long, before long, end long, closed boolean"), "token-files")
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("file", "begin").agg(F.max("end").alias("last")).select(
        "file", "begin", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"))
    start = F.when(F.col("before") < 0, F.col("carried")).otherwise(F.col("before")) + 1
    return found.where("end is not null").join(carried, ["file", "begin"]).select(
        "file", start.alias("start"), (F.col("end") - start).alias("n_tokens"), "closed")
