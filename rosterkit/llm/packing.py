"""Packs tokenized documents into sequences of fixed capacity with little padding."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rosterkit.llm.common import shuffle_width
from rosterkit.llm.tokens import shared_encoder
from rosterkit.sources.workspace import write_once

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 keep_ids: bool = True, remembered: int = 300_000) -> DataFrame:
    """Token pieces of every document: its ids followed by ``end_id``, cut only where longer
    than ``capacity``.

    Reads ``doc_id`` and ``text``.  A null or empty text gives one piece holding the end id.
    ``ids`` holds little-endian 32-bit ids, or null without ``keep_ids``.  Python workers remember the ids
    of up to ``remembered`` words, about 250 bytes each; more words make it faster.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches):
        encoder = shared_encoder(spec.value, remembered)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), step)):
                        piece = ids[start:start + step]
                        rows.append((doc_id, n, start // 4, len(piece) // 4, zlib.crc32(piece),
                                     piece if keep_ids else None))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                                   ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


class Pool:
    """Numbers of unpacked pieces by length, with the available lengths as the bits of two integers, one
    of them reversed, so that all pairs with a given sum are found by one shift."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity = counts.tolist(), capacity
        self.bits = sum(1 << n for n, count in enumerate(self.left) if count)
        self.mirrored = sum(1 << capacity - n for n, count in enumerate(self.left) if count)

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces, or put them back if negative."""
        self.left[length] -= count
        if bool(self.left[length]) != bool(self.bits >> length & 1):
            self.bits ^= 1 << length
            self.mirrored ^= 1 << self.capacity - length

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the most unequal ones."""
        both = self.bits & self.mirrored >> self.capacity - total
        if total % 2 == 0 and self.left[total // 2] == 1:
            both &= ~(1 << total // 2)
        return (both.bit_length() - 1, total - both.bit_length() + 1) if both else None

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap``; none are needed for 0."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        below = self.bits & (1 << gap) - 1
        while below:
            first = below.bit_length() - 1
            below ^= 1 << first
            self.take(first, 1)
            found = self.pair(gap - first)
            self.take(first, -1)
            if found:
                return (first, *found)
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, each with the number of sequences that follow it.

    ``counts[n]`` is the number of pieces of length n.  From the longest length down, the gap
    that a piece leaves is looked up among the sums of one, two and three available lengths,
    and a combination that fills it exactly is used as often as the counts allow.  What is
    left goes, longest first, to the fullest sequence with room.  Work and result depend on
    the number of different lengths, not on the number of pieces.
    """
    pool = Pool(counts, capacity)
    patterns: list[tuple[tuple[int, ...], int]] = []
    for longest in range(capacity, 0, -1):
        while pool.left[longest]:
            pool.take(longest, 1)
            rest = pool.fill(capacity - longest)
            pool.take(longest, -1)
            if rest is None:
                break
            need = Counter((longest, *rest))
            times = min(pool.left[n] // k for n, k in need.items())
            for n, k in need.items():
                pool.take(n, k * times)
            patterns.append(((longest, *rest), times))

    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = pool.left[length]
        while left:
            gap = min((g for g in room if g >= length), default=None)
            if gap is None:
                each = min(left, capacity // length)
                times = left // each
                room.setdefault(capacity - each * length, []).append(((length,) * each, times))
                left -= each * times
                continue
            pattern, times = room[gap].pop()
            used = min(times, left)
            if times > used:
                room[gap].append((pattern, times - used))
            if not room[gap]:
                del room[gap]
            room.setdefault(gap - length, []).append(((*pattern, length), used))
            left -= used
    return patterns + [entry for group in room.values() for entry in group]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, runs of ranks and where they go: the rank's place within the run is
    added to the run's first sequence."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64"
                        ).sort_values(["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity`` tokens.

    Only ``length`` (1 to ``capacity``) decides.  The driver sees one count per length.  Pieces
    of a length are numbered in salted groups, so a length that many share is spread out.
    Repeated rows each get a place of their own; no rows give no sequences.
    """
    spark = pieces.sparkSession
    salted = write_once(
        pieces.withColumn("_tie", F.monotonically_increasing_id())
        .withColumn("_salt", F.pmod(F.xxhash64("_tie"), F.lit(shuffle_width(spark)))), "packing")
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts, capacity))
    length, rank, sequence, offset = (places[c].to_numpy() for c in places.columns)
    runs = spark.sparkContext.broadcast((length << 44 | rank, rank, sequence, offset))

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = salted.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_tie")) - 1
    ).join(starts, ["length", "_salt"])

    place_type = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])

    @F.pandas_udf(place_type)
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        key, first, sequences, offsets = runs.value
        at = np.searchsorted(key, lengths.to_numpy() << 44 | ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + ranks.to_numpy() - first[at], "offset": offsets[at]})

    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")
