"""Language model scores of texts: smoothed word frequencies, and a context tree over bytes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterkit.llm.byte_model import ContextTree, byte_windows
from rosterkit.llm.common import text_blocks
from rosterkit.operators.common import ship_package
from rosterkit.sources.workspace import write_once

# The end of a text as a counted token; no word is empty.
END_TOKEN = b""
LEARNED = "word binary, window long, n long"
SCORED = ("row struct<doc_id: long, held_out: boolean>, n_tokens long, n_known long, base_score double, score double, "
          "rare array<struct<word: binary, n: long>>, lacking array<struct<window: long, times: long>>")


def plain(text: bytes | None) -> bytes:
    """The text with A to Z lowered and one space between words."""
    return b" ".join((text or b"").lower().split())


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
    return [(keys[order][starts], np.add.reduceat(counts[order], starts))]


def learned_counts(texts: DataFrame, depth: int, held: int = 200_000) -> DataFrame:
    """How often each word and each byte window occurs in the ``text`` column, over all rows.

    Tasks count before they send; ``held`` words or ten times as many windows are kept at once.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = Counter(), []

        def sent(keys: list[bytes] | None, window: np.ndarray | None, n) -> Iterator[pa.RecordBatch]:
            size = len(n)
            for at in range(0, size, 100_000):
                part = slice(at, at + 100_000)
                k = min(size - at, 100_000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[part], pa.binary()) if keys is not None else pa.nulls(k, pa.binary()),
                    pa.array(window[part].astype(np.int64)) if keys is None else pa.nulls(k, pa.int64()),
                    pa.array(n[part], pa.int64())], ["word", "window", "n"])

        for batch in batches:
            for block in text_blocks(text.as_py() or b"" for text in batch.column(0)):
                block = [plain(text) for text in block]
                for text in block:
                    words.update(text.split())
                words[END_TOKEN] += len(block)
                for _, window in byte_windows(block, depth):
                    windows.append(np.unique(window, return_counts=True))
                if sum(len(k) for k, _ in windows) > 10 * held:
                    windows = _merged(windows)
                    if len(windows[0][0]) > 5 * held:
                        yield from sent(None, *windows.pop())
                if len(words) > held:
                    yield from sent(list(words), None, list(words.values()))
                    words = Counter()
        if words:
            yield from sent(list(words), None, list(words.values()))
        if windows:
            yield from sent(None, *_merged(windows)[0])

    found = texts.select(F.col("text").cast("string").cast("binary")).mapInArrow(learn, LEARNED)
    return found.groupBy("word", "window").agg(F.sum("n").alias("n"))


def by_context(windows: DataFrame, depth: int) -> GroupedData:
    """Windows grouped by their nearest context bytes, so that each group has whole parts of the context tree."""
    return windows.groupBy(F.shiftrightunsigned("window", 8 * (depth + 1 - crown_depth(depth))).alias("near"))


def crown_depth(depth: int) -> int:
    return max(0, min(2, depth - 1))


def tree_crown(windows: DataFrame, depth: int) -> ContextTree:
    """The shortest contexts of the tree over all ``windows``, weighed with the parts below them.

    Parts are weighed in tasks.  Only sums for at most two context bytes leave them, however many texts there are.
    """
    top = crown_depth(depth)

    def weigh(part: pd.DataFrame) -> pd.DataFrame:
        counted, totals = ContextTree.part_totals(part["window"].to_numpy().astype(np.uint64), part["n"].to_numpy(), depth, top)
        return pd.concat([pd.DataFrame({"bit": bit, "at": at.astype(np.int64), "value": value.astype(float)})
                          for bit, (at, value) in enumerate([*totals, counted])])

    rows = by_context(windows, depth).applyInPandas(weigh, "bit int, at long, value double").toArrow().to_pandas()
    parts = [part for _, part in rows.sort_values(["bit", "at"]).groupby("bit")]
    counted = parts.pop()
    return ContextTree({top: (counted["at"].to_numpy().astype(np.uint64), counted["value"].to_numpy().astype(np.int64))}, top,
                       totals=[part["value"].to_numpy() for part in parts])


def window_costs(windows: DataFrame, crown: Broadcast, depth: int) -> DataFrame:
    """``window``, ``n`` and log10 probability ``cost`` of the windows that are ``asked`` for.

    Those with an ``n`` of 0 were not met in training.  Each task rebuilds the parts of the tree that it needs.
    """
    def cost(part: pd.DataFrame) -> pd.DataFrame:
        met, asked = part[part["n"] > 0], part[part["asked"]]
        tree = ContextTree({depth: (met["window"].to_numpy().astype(np.uint64), met["n"].to_numpy())}, depth,
                           ContextTree.restored(crown.value))
        return asked[["window", "n"]].assign(cost=tree.cost(asked["window"].to_numpy().astype(np.uint64)))

    return by_context(windows, depth).applyInPandas(cost, "window long, n long, cost double")


def score_documents(docs: DataFrame, held_out: Column, depth: int = 5, most_windows: int = 2_000_000,
                    lookup_share: int = 2_000_000) -> DataFrame:
    """``docs`` ids with scores of the whole texts by models trained on all rows that are not held out.

    Words are runs without ASCII white space, A to Z lowered; each text has one end token more.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, for a token's count c, all N and the V
    distinct training tokens.  ``score`` is the log10 probability of the same words, with a space between
    them and an end, by context-tree weighting over ``depth`` preceding bytes.

    Null and empty texts are one end token.  A null ``held_out`` counts as false.  Repeated rows and ids each
    get a row; other columns aren't read.  Without training rows every word is unknown and each bit has an
    even chance.

    Words that make up a ``lookup_share``-th of all tokens or more, so at most ``lookup_share`` words, are
    sent to every task; the others are joined.  So is the context tree if it has at most ``most_windows`` counted
    windows.  A larger one is built in parts: tasks get the probabilities of its most frequent windows, at
    most ``most_windows``, and the others are joined.
    """
    ship_package()
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = write_once(learned_counts(rows.where("not held_out"), depth), "language-model")
    words = counts.where("word is not null").select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    total, floor = size["tokens"], size["tokens"] + size["distinct"] + 1
    common = F.col("n") * lookup_share >= total
    table = words.where(common).toArrow()
    windows = counts.where("window is not null").select("window", "n")
    whole = windows.limit(most_windows + 1).count() <= most_windows
    if whole:
        met = windows.toArrow()
        tree = ContextTree({depth: (met["window"].to_numpy().astype(np.uint64), met["n"].to_numpy())}, depth)
    else:
        crown = spark.sparkContext.broadcast(vars(tree_crown(windows, depth)))
        frequent = F.col("n") * most_windows >= windows.agg(F.sum("n")).first()[0]
        met = window_costs(windows.withColumn("asked", frequent), crown, depth).toArrow()
        tree = ContextTree.lookup(met["window"].to_numpy().astype(np.uint64), met["n"].to_numpy(), met["cost"].to_numpy(), depth)
    costs = np.log10((table["n"].to_numpy() + 1) / floor)
    model = spark.sparkContext.broadcast((dict(zip(table["word"].to_pylist(), costs.tolist())), vars(tree)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, state = model.value
        tree = ContextTree.restored(state)
        for batch in batches:
            at = 0
            ids = batch.column(0)
            for block in text_blocks(text.as_py() or b"" for text in batch.column(1)):
                block = [plain(text) for text in block]
                sizes, found, base, rare = [], [], [], []
                for text in block:
                    tokens = text.split()
                    tokens.append(END_TOKEN)
                    sums = [cost for cost in map(known.get, tokens) if cost is not None]
                    sizes.append(len(tokens))
                    found.append(len(sums))
                    base.append(math.fsum(sums))
                    missing = Counter(t for t in tokens if t not in known) if len(sums) < len(tokens) else {}
                    rare.append([{"word": word, "n": n} for word, n in missing.items()])
                scores, (text, window, times) = tree.score(block)
                lacking = pa.StructArray.from_arrays([pa.array(window.astype(np.int64)), pa.array(times.astype(np.int64))],
                                                     ["window", "times"])
                ends = np.cumsum(np.bincount(text, minlength=len(block)))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(at, len(block)), pa.array(sizes, pa.int64()), pa.array(found, pa.int64()),
                    pa.array(base, pa.float64()), pa.array(scores),
                    pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), lacking)],
                    ["row", "n_tokens", "n_known", "base_score", "score", "rare", "lacking"])
                at += len(block)

    packed = rows.select(F.struct("doc_id", "held_out").alias("row"), F.col("text").cast("binary"))
    scored = write_once(packed.mapInArrow(score, SCORED).withColumn("place", F.monotonically_increasing_id()), "language-model")
    model.destroy()  # workers would keep the tree in memory
    rare = scored.select("place", F.inline("rare")).withColumnRenamed("n", "times").join(
        words.where(~common), "word", "left").groupBy("place").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("also_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(floor)))).alias("also"))
    if not whole:
        lacking = scored.select("place", F.inline("lacking"))
        asked = lacking.select("window").distinct().withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)})
        costs = window_costs(windows.withColumn("asked", F.lit(False)).unionByName(asked), crown, depth)
        late = lacking.join(costs, "window").groupBy("place").agg(F.sum(F.col("times") * F.col("cost")).alias("late"))
        scored = scored.join(late, "place", "left").withColumn("score", F.col("score") + F.coalesce("late", F.lit(0.0)))
    return scored.drop("rare", "lacking").join(rare, "place", "left").select(
        "row.doc_id", "row.held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("also", F.lit(0.0))).alias("base_score"), "score")
