"""Near-duplicate documents: sketches gather groups of copies, and an exact join on rare shingles finds all other links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from rosterkit.llm.common import keyed
from rosterkit.llm.shingles import mix, shingle_sets, text_batches
from rosterkit.sources.workspace import run_dir, write_once

BANDS, ROWS = 16, 4
SIZE = BANDS * ROWS
_STEP = np.uint64(0xD1342543DE82EF95)
# Shingles are counted in this many cells.  The counts only set an order, so shared cells cost time, not links.
CELLS = 1 << 18
# Bits of the arrays that tell wanted texts and shingles from others before they are sent.
MARKS = 1 << 23


def sketch(texts: list[str | None]) -> np.ndarray:
    """A ProbMinHash sketch of ``SIZE`` shingle hashes per text, zeros for a text without words.

    Every shingle is the source of a Poisson process whose rate is its weight, one plus the
    logarithm of its count.  Each arrival falls on a random component, which keeps the shingle
    that arrived first, so two texts agree in a component with the probability Jaccard similarity of
    their weights.  A process stops once its time is past the last first arrival of its text.
    """
    text, shingle, count = shingle_sets(texts)
    weight = 1 + np.log(count)
    first = np.full(len(texts) * SIZE, np.inf)
    winner = np.zeros(len(texts) * SIZE, np.uint64)
    time, draw = np.zeros(len(text)), shingle.copy()
    while len(text):
        draw = draw + _STEP
        bits = mix(draw)
        time = time - np.log(((bits >> np.uint64(12)).astype(np.float64) + 1) * 2.0**-52) / weight
        part = text * SIZE + (mix(bits) & np.uint64(SIZE - 1)).astype(np.int64)
        np.minimum.at(first, part, time)
        won = first[part] == time
        winner[part[won]] = shingle[won]
        alive = time < first.reshape(-1, SIZE).max(axis=1)[text]
        text, shingle, weight, time, draw = text[alive], shingle[alive], weight[alive], time[alive], draw[alive]
    return winner.reshape(-1, SIZE)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One hash per band of every sketch, different bands never meeting."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), 1))
    for row in range(ROWS):
        keys = mix(keys * _STEP + sketches[:, row::ROWS])
    return keys.view(np.int64)


class Scratch:
    """Tables that one run writes to the shared workspace, and deletes once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.paths = spark, run_dir(spark, "near-duplicates"), {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` as a written table; the shuffle files that made it can then go.

        Spark deletes them once the driver's JVM has collected their plan, which rarely happens by itself in so short a time.
        """
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path, table
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Deletes tables of this run."""
        context = self.spark.sparkContext
        for table in tables:
            path = context._jvm.org.apache.hadoop.fs.Path(self.paths[id(table)][0])
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many rows have a shingle in each of ``CELLS`` cells."""

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_batches(texts):
                total += np.bincount((shingle_sets(texts[part])[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pd.DataFrame({"total": [total.tobytes()]})

    # Every task sends one row of fixed size; they are merged in a tree.
    parts = docs.select(F.col("text").cast("string")).mapInPandas(count, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return np.minimum(parts.treeAggregate(np.zeros(CELLS, np.int64), np.add, np.add), (1 << 32) - 1).astype(np.uint32)


def rare_shingles(texts: list[str | None], counts: np.ndarray, threshold: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of shingles of each text, and its rarest ones in an order that is the same for all texts.

    They are as many as a text can lack and still be similar to another, and one more, so two similar texts share one.
    """
    text, shingle, _ = shingle_sets(texts)
    order = np.lexsort((shingle, text.astype(np.uint64) << np.uint64(32) | counts[shingle % np.uint64(CELLS)]))
    sizes = np.bincount(text, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    ends = starts + np.minimum(sizes, np.floor((1 - threshold) * sizes + 1e-6).astype(np.int64) + 1)
    shingle = shingle[order].view(np.int64)
    return sizes, [shingle[a:b] for a, b in zip(starts, ends)]


def arrow_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit integers per row."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows))


def sketch_documents(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``text_key`` (the MD5 digest of the text), ``bands``, ``size`` and ``rare`` (see :func:`rare_shingles`) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))

    def work(batches):
        for whole in batches:
            # Only a few texts at a time become Python strings.
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column("text").to_pylist()
                for part in text_batches(texts):
                    sizes, rare = rare_shingles(texts[part], shared.value, threshold)
                    ids, keys = (batch.column(c).slice(part.start, len(sizes)) for c in ("doc_id", "text_key"))
                    yield pa.RecordBatch.from_arrays(
                        [ids, keys, arrow_lists(list(band_keys(sketch(texts[part])))), pa.array(sizes), arrow_lists(rare)],
                        ["doc_id", "text_key", "bands", "size", "rare"])

    return keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        work, "doc_id long, text_key binary, bands array<long>, size long, rare array<long>")


def candidates(nodes: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Pairs ``text_key``, ``leader`` of texts that share a bucket and whose sizes allow them to be similar.

    The leader of a bucket is the text that shares the most buckets, weighted by their sizes: in a
    group of edited copies that is their common original.  Every other text of the bucket is compared
    with it, so pairs grow with the texts and not with the square of a group.
    """
    members = nodes.select("text_key", "size", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = scratch.keep(members.join(sizes, "bucket"))
    weights = shared.groupBy("text_key").agg(F.sum("n").alias("weight"))
    leaders = shared.join(weights, "text_key").groupBy("bucket").agg(
        F.max(F.struct("weight", "text_key", "size")).alias("leader"))
    pairs = scratch.keep(shared.join(leaders, "bucket").where(
        (F.col("text_key") != F.col("leader.text_key"))
        & (F.least("size", "leader.size") >= threshold * F.greatest("size", "leader.size") - 1e-6)).select(
        "text_key", F.col("leader.text_key").alias("leader")).distinct())
    scratch.drop(shared)
    return pairs


def marked(marks: DataFrame) -> Broadcast:
    """A bit array of fixed size for all tasks, with the bits set that the only column of ``marks`` names."""
    def mark(batches):
        bits = np.zeros(MARKS, bool)
        for batch in batches:
            bits[batch.iloc[:, 0]] = True
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()]})

    parts = marks.mapInPandas(mark, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    return marks.sparkSession.sparkContext.broadcast(parts.treeAggregate(np.zeros(MARKS // 8, np.uint8), np.bitwise_or, np.bitwise_or))


def is_set(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return bits[marks >> 3] >> (7 - (marks & 7)) & 1 == 1


def is_wanted(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that every ``text_key`` of ``keys`` passes, and few others as long as there are fewer keys than ``MARKS``.

    Texts that pass without being wanted cost time only.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(MARKS))
    bits = marked(keys.select(place(F.col("text_key"))))

    @F.pandas_udf(BooleanType())
    def test(mark: pd.Series) -> pd.Series:
        return pd.Series(is_set(bits.value, mark.to_numpy()))

    return lambda key: test(place(key))


def pairing_shingles(rooted: DataFrame, share: float) -> DataFrame:
    """``shingle``: the rare shingles from which on two texts with different roots can share ``share`` of their summed sizes.

    Most shingles occur under one root only.  Most others occur in just two texts that quote the same passage, which
    their sizes and what is left of them tell.  Shingles of more texts are all kept if their roots differ.
    """
    return rooted.select("root", "size", F.posexplode("rare").alias("at", "shingle")).groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("sizes"),
        F.min(F.col("size") - F.col("at")).alias("left")).where(
        (F.col("low") != F.col("high")) & ((F.col("n") > 2) | (F.col("left") >= share * F.col("sizes") - 1e-6))).select("shingle")


def shared_shingles(rooted: DataFrame, shingles: DataFrame) -> DataFrame:
    """A row for every rare shingle of a text that is in ``shingles``: ``text_key``, ``root``, ``size``, ``shingle`` and ``left``.

    ``left`` counts the text's shingles from this one on.  Most others are dropped where they are read, before they are sent.
    """
    # The lower half of a hash chose its cell, so rare shingles are alike there.
    bits = marked(shingles.select(F.pmod(F.shiftright("shingle", 32), F.lit(MARKS))))

    def work(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rare = batch.column("rare")
                counts, shingle = rare.value_lengths().to_numpy(), rare.flatten().to_numpy()
                row = np.repeat(np.arange(len(counts)), counts)
                hit = np.flatnonzero(is_set(bits.value, shingle >> 32 & (MARKS - 1)))
                place, row = hit - (np.cumsum(counts) - counts)[row[hit]], row[hit]
                size = batch.column("size").to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(row)), batch.column("root").take(pa.array(row)), pa.array(size),
                     pa.array(shingle[hit]), pa.array(size - place)], ["text_key", "root", "size", "shingle", "left"])

    return rooted.mapInArrow(work, "text_key binary, root long, size long, shingle long, left long").join(shingles, "shingle", "left_semi")


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key`` and its shingle set (packed hashes of 32 bits) for the texts named in ``wanted``."""
    # Copies are combined where they are read, so a text that many rows share is sent once from each task.
    texts = keyed(docs.select(F.col("text").cast("string"))).where(is_wanted(wanted)(F.col("text_key"))).groupBy("text_key").agg(
        F.min("text").alias("text")).join(wanted, "text_key", "left_semi")

    def work(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_batches(texts):
                text, shingle, _ = shingle_sets(texts[part])
                cuts = np.searchsorted(text, np.arange(part.stop - part.start + 1))
                short = (shingle >> np.uint64(32)).astype(np.uint32)
                yield pd.DataFrame({"text_key": batch["text_key"].iloc[part],
                                    "shingles": [short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    return texts.mapInPandas(work, "text_key binary, shingles binary")


@F.pandas_udf(DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of packed shingle sets.

    Different shingles of two texts share 32 bits once in four billion pairs of them, so even for texts of
    20,000 words the result is right to about five millionths.
    """
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(len(both) - common, 1))
    return pd.Series(out)


def similar(docs: DataFrame, pairs: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """``a``, ``b``: those of the pairs ``text_key``, ``leader`` that are similar.  ``pairs`` is deleted."""
    wanted = scratch.keep(pairs.select("text_key").union(pairs.select("leader")).distinct())
    if wanted.isEmpty():
        return scratch.keep(pairs.select(F.col("text_key").alias("a"), F.col("leader").alias("b")))
    sets = scratch.keep(shingles_of(docs, wanted))
    links = scratch.keep(
        # Both joins read the sets as they are, so they are sent once for both.
        pairs.alias("pair").join(sets.alias("own"), F.col("pair.text_key") == F.col("own.text_key"))
        .join(sets.alias("other"), F.col("pair.leader") == F.col("other.text_key"))
        .where(jaccard("own.shingles", "other.shingles") >= threshold).select(F.col("pair.text_key").alias("a"), F.col("pair.leader").alias("b")))
    scratch.drop(wanted, sets, pairs)
    return links


def unjoined_candidates(nodes: DataFrame, roots: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """All pairs ``text_key``, ``leader`` of texts with different roots that can be similar.  ``nodes`` is deleted.

    Similar texts of ``s`` and ``l`` shingles share ``threshold / (1 + threshold) * (s + l)``.  From the rarest
    shingle they share on, both must have so many left.  In the shorter text it therefore comes so early that a
    passage shared by texts under the threshold is no key.  Texts of the root that is most frequent at a shingle
    are only paired with others, so a group of copies isn't paired with itself.
    """
    share = threshold / (1 + threshold)
    roots = roots.withColumnRenamed("node", "text_key")
    linked = is_wanted(roots)(F.col("text_key"))
    # Texts without a link are their own root and needn't be sent to find one.
    rooted = scratch.keep(nodes.where(linked).join(roots, "text_key", "left").unionByName(
        nodes.where(~linked), allowMissingColumns=True).select(
        "text_key", F.xxhash64(F.coalesce("root", "text_key")).alias("root"), "size", "rare"))
    scratch.drop(nodes)
    mixed = scratch.keep(pairing_shingles(rooted, share))
    sized = scratch.keep(shared_shingles(rooted, mixed))
    scratch.drop(mixed, rooted)
    main = sized.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    hits = scratch.keep(sized.join(main, "shingle").withColumn("other", F.col("root") != F.col("main")).drop("main"))
    scratch.drop(sized)
    short = hits.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).alias("s")
    long = hits.withColumn("meets", F.explode(F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))).alias("l")
    pairs = scratch.keep(short.join(long, (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.other") == F.col("l.meets")) & (F.col("s.root") != F.col("l.root"))
                                    & (F.struct("s.size", "s.text_key") < F.struct("l.size", "l.text_key"))
                                    & (F.least("s.left", "l.left") >= share * (F.col("s.size") + F.col("l.size")) - 1e-6))
                         .select("s.text_key", F.col("l.text_key").alias("leader")).distinct())
    scratch.drop(hits)
    return pairs


def verified_links(docs: DataFrame, nodes: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """``a``, ``b``: links of different texts found similar, which join all texts that a chain of similar ones joins.

    Groups of copies are first joined through the leaders of their buckets.  Then every pair that can still join two
    groups is verified.  ``nodes`` is deleted.
    """
    near = similar(docs, candidates(nodes, threshold, scratch), threshold, scratch)
    rest = unjoined_candidates(nodes, components(near), threshold, scratch)
    return near.union(similar(docs, rest, threshold, scratch))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that a chain of links ``a``, ``b`` leads to.

    Every turn takes the smallest root among neighbours and then the root's own root, which
    shortens chains fast.  Each turn is written to the shared workspace.
    """
    edges = write_once(links.union(links.select("b", "a")).distinct(), "components")
    roots = write_once(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "components")
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        turned = write_once(closer.join(jump, "next", "left").select(
            "node", F.coalesce(F.least("next", "far"), "next").alias("root"), F.col("root").alias("old")), "components")
        roots = turned.select("node", "root")
        if turned.where("root <> old").isEmpty():
            return roots


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest doc_id of its class), ``text_key``
    and ``kept``, true for all rows of the one text and doc_id that stands for the class.

    A class holds equal texts and those joined by links of at least ``threshold`` Jaccard similarity
    of five-word shingles; every such link counts.  Null and empty texts are equal texts.  Reads ``doc_id`` and ``text`` only.
    """
    scratch = Scratch(docs.sparkSession)
    sketched = scratch.keep(sketch_documents(docs, threshold))
    rows = scratch.keep(sketched.select("doc_id", "text_key"))
    nodes = scratch.keep(sketched.groupBy("text_key").agg(*(F.first(c).alias(c) for c in ("bands", "size", "rare"))))
    scratch.drop(sketched)
    roots = components(verified_links(docs, nodes, threshold, scratch))
    joined = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(roots.withColumnRenamed("node", "text_key"), "text_key", "left") \
        .withColumn("root", F.coalesce("root", "text_key"))
    best = joined.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("best"))
    classes = joined.join(best, "root").select(
        "text_key", F.col("best.doc_id").alias("class_id"), (F.col("best.text_key") == F.col("text_key")).alias("_stands"))
    return rows.select("doc_id", "text_key").join(classes, "text_key").select(
        "doc_id", "class_id", "text_key", (F.col("_stands") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of :func:`duplicate_classes`, all columns as they were."""
    kept = write_once(duplicate_classes(docs, threshold).where("kept").groupBy("doc_id", "text_key").agg(
        F.count(F.lit(1)).alias("_rows")).withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_key"), "near-duplicates")
    # The row travels as one column, so no column name of the table can clash.
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).transform(keyed).drop("text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    once = packed.join(kept.where("_rows = 1"), same, "left_semi")
    # Only rows that repeat both id and text need to be gathered.
    repeated = packed.join(kept.where("_rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return once.union(repeated).select("row.*")
