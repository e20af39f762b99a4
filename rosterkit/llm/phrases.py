"""Phrases whose words occur together more often than apart, from exact counts of word sequences.

Each task counts sequences of up to four words in a HAT-trie: hash containers under a shallow trie of word
ids.  A container that grows too large bursts into one per next word.  When the trie is full, its largest
subtrees leave it as sorted runs, cut by a hash of their first words; the runs of one cut are merged in one
place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rosterkit.llm.common import shuffle_width, text_blocks
from rosterkit.operators.common import ship_package
from rosterkit.sources.workspace import write_once

LONGEST = 4
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
# Marks that end a piece become one byte that no text holds, and tabs become spaces.
BREAK = b"\xff"
CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")
RUN = "lang string, cut int, sequences int, words binary, ids binary, counts binary"
COUNTS = "lang string, phrase string, size int, n long"


class WordIds(dict):
    """Ids of the words met so far, from 1; the break between pieces has id 0."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.words = [BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self.words)
        self.words.append(word)
        return found


class WordTrie:
    """Counts of word sequences; ``burst`` is the most sequences one hash container holds."""

    def __init__(self, burst: int = 20_000):
        self.burst, self.ids, self.children = burst, WordIds(), {}
        self.singles = np.zeros(1, np.int64)
        self.hashes = np.zeros(0, np.uint64)

    def add(self, texts: list[bytes]) -> None:
        """Counts every word and every sequence of two to four words within a piece."""
        joined = BREAK.join(texts).lower().translate(CLEAN).replace(BREAK, b" \xff ")
        found = [word for word in joined.split(b" ") if word]
        ids = np.zeros(len(found) + LONGEST - 1, np.int64)
        ids[:len(found)] = np.fromiter(map(self.ids.__getitem__, found), np.int64, len(found))
        counts = np.bincount(ids, minlength=len(self.ids.words))
        counts[:len(self.singles)] += self.singles
        self.singles = counts
        n = len(found)
        first, second, third, fourth = (ids[k:k + n] for k in range(LONGEST))
        at = np.flatnonzero((first > 0) & (second > 0))
        at = at[np.argsort(first[at], kind="stable")]
        third = third[at]
        fourth = np.where(third > 0, fourth[at], 0)
        self._insert(self.children, first[at], (second[at] << 2 * ID_BITS) | (third << ID_BITS) | fourth, 2 * ID_BITS)

    def _insert(self, children: dict, words: np.ndarray, rests: np.ndarray, shift: int) -> None:
        """Adds sequences, sorted by ``words``, to the child of their word."""
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        for word, start, end in zip(words[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(words)]):
            child = children.get(word)
            if child is None:
                child = children[word] = Counter()
            if isinstance(child, Counter):
                child.update(rests[start:end].tolist())
                if len(child) > self.burst and shift:
                    children[word] = self._burst(child, shift)
            else:
                below = np.sort(rests[start:end])
                self._insert(child, below >> shift, below & ((1 << shift) - 1), shift - ID_BITS)

    @staticmethod
    def _burst(container: Counter, shift: int) -> dict:
        children: dict[int, Counter] = {}
        for rest, n in container.items():
            children.setdefault(rest >> shift, Counter())[rest & ((1 << shift) - 1)] = n
        return children

    def sizes(self) -> dict[int, int]:
        """Sequences held under each first word."""
        return {word: len(c) if isinstance(c, Counter) else sum(map(len, _containers(c))) for word, c in self.children.items()}

    def take(self, words: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Removes the subtrees of these first words; returns (k x 4 ids, counts)."""
        firsts, aboves, containers = [], [], []
        for word in words:
            for above, container in _leaves(self.children.pop(word), 2 * ID_BITS):
                firsts.append(word)
                aboves.append(above)
                containers.append(container)
        # Most containers are small, so all are read as one.
        sizes = np.fromiter(map(len, containers), np.int64, len(containers))
        total = int(sizes.sum())
        rest = np.fromiter(chain.from_iterable(containers), np.int64, total) | np.repeat(np.array(aboves, np.int64), sizes)
        counts = np.fromiter(chain.from_iterable(map(Counter.values, containers)), np.int64, total)
        first = np.repeat(np.array(firsts, np.int64), sizes)
        return np.column_stack([first, rest >> 2 * ID_BITS, rest >> ID_BITS & ID_MASK, rest & ID_MASK]), counts

    def hash_of(self, ids: np.ndarray) -> np.ndarray:
        """Hashes of words that don't depend on their ids."""
        new = self.ids.words[len(self.hashes):]
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(zlib.crc32, new), np.uint64, len(new))])
        return self.hashes[ids]


def _containers(node: dict) -> Iterator[Counter]:
    for child in node.values():
        if isinstance(child, Counter):
            yield child
        else:
            yield from _containers(child)


def _leaves(node: dict, shift: int, above: int = 0) -> Iterator[tuple[int, Counter]]:
    """Hash containers below ``node``, each with the id bits its keys have lost to bursts."""
    if isinstance(node, Counter):
        yield above, node
    else:
        for word, child in node.items():
            yield from _leaves(child, shift - ID_BITS, above | word << shift)


def _runs(trie: WordTrie, lang: str, ids: np.ndarray, counts: np.ndarray, cuts: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the given sequences, one for each cut.

    Sequences are cut by their first three words, and shorter ones by all of theirs, so a very common
    first word or word pair doesn't fill one cut.
    """
    deep = trie.hash_of(ids[:, 0])
    for k in (1, 2):
        deep = deep * np.uint64(0x9E3779B97F4A7C15) + np.where(ids[:, k] > 0, trie.hash_of(ids[:, k]), 0).astype(np.uint64)
    cut = ((deep ^ (deep >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) % np.uint64(cuts)
    order = np.lexsort((ids[:, 3], ids[:, 2], ids[:, 1], ids[:, 0], cut))
    ids, counts, cut = ids[order], counts[order], cut[order]
    starts = np.flatnonzero(np.diff(cut.astype(np.int64), prepend=-1))
    rows = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(cut)]):
        used, own = np.unique(np.append(ids[start:end].ravel(), 0), return_inverse=True)
        width = np.uint16 if len(used) <= 65_536 else np.uint32
        own = own[:-1].reshape(-1, LONGEST).astype(width)
        own_counts = counts[start:end]
        rows.append((lang, int(cut[start]), end - start, b" ".join(map(trie.ids.words.__getitem__, used[1:].tolist())),
                     own.T.tobytes(), own_counts.astype(np.uint16 if own_counts.max() < 65_536 else np.int64).tobytes()))
        if len(rows) == 64 or end == len(cut):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], RUN_NAMES)
            rows = []


RUN_NAMES = [part.split()[0] for part in RUN.split(", ")]


def _with_parts(trie: WordTrie, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of three and more words, and the counts of the word pairs they start with."""
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    pairs = ids[order][:, :2]
    starts = np.flatnonzero(np.any(np.diff(pairs, axis=0, prepend=-1), axis=1))
    heads = np.zeros((len(starts), LONGEST), np.int64)
    heads[:, :2] = pairs[starts]
    summed = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
    deep = ids[:, 2] > 0
    return np.vstack([heads, ids[deep]]), np.concatenate([summed, counts[deep]])


def count_runs(docs: DataFrame, cuts: int, capacity: int) -> DataFrame:
    """Sorted runs of counted word sequences from every partition; ``capacity`` bounds a task's trie."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, WordTrie] = {}
        held: dict[str, int] = {}

        def spill(lang: str, everything: bool) -> Iterator[pa.RecordBatch]:
            trie = tries[lang]
            sizes = trie.sizes()
            total, chosen = sum(sizes.values()), []
            for word in sorted(sizes, key=sizes.get, reverse=True):
                if not everything and total <= capacity // 4:
                    break
                total -= sizes[word]
                chosen.append(word)
            ids, counts = _with_parts(trie, *trie.take(chosen))
            if everything:
                used = np.flatnonzero(trie.singles[1:]) + 1
                alone = np.zeros((len(used), LONGEST), np.int64)
                alone[:, 0] = used
                ids, counts = np.vstack([alone, ids]), np.concatenate([trie.singles[used], counts])
                del tries[lang]
                held.pop(lang, None)
            else:
                held[lang] = total + 2 * len(trie.children)
            if len(ids):
                yield from _runs(trie, lang, ids, counts, cuts)

        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                for block in text_blocks(text for text, own in zip(texts, langs) if own == lang and text):
                    tries.setdefault(lang, WordTrie()).add(block)
                    held[lang] = sum(tries[lang].sizes().values()) + 2 * len(tries[lang].children)
                    if len(tries[lang].ids.words) > ID_MASK // 2:
                        yield from spill(lang, True)
                    full = dict(held)
                    while sum(full.values()) > capacity:
                        largest = max(full, key=full.get)
                        yield from spill(largest, 4 * len(tries[largest].children) > capacity)
                        full[largest] = 0
        for lang in list(tries):
            yield from spill(lang, True)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")),
                       F.col("text").cast("string").cast("binary")).mapInArrow(count, RUN)


def _merge(runs: pd.DataFrame, least: int) -> pd.DataFrame:
    """Exact counts of one cut's sequences; a row without a phrase counts all its single words."""
    ids_of, columns, counts = WordIds(), [], []
    for rows, words, ids, n in zip(runs["sequences"], runs["words"], runs["ids"], runs["counts"]):
        to_shared = np.array([0, *map(ids_of.__getitem__, words.split(b" "))], np.int64)
        counts.append(np.frombuffer(n, np.uint16 if len(n) == 2 * rows else np.int64).astype(np.int64))
        columns.append(to_shared[np.frombuffer(ids, np.uint16 if len(ids) == 8 * rows else np.uint32).reshape(LONGEST, rows)])
    ids, n = np.hstack(columns), np.concatenate(counts)
    width, out = len(ids_of.words), []
    size = (ids > 0).sum(0)
    single = int(n[size == 1].sum())

    def add(chosen: np.ndarray, length: int) -> None:
        """Sums sequences equal in their first ``length`` words and keeps those counted often enough."""
        part, weight = ids[:length, chosen], n[chosen]
        if not len(weight):
            return
        key = part[0]
        for column in part[1:]:
            if int(key.max() + 1) * width >= 2 ** 62:
                key = np.unique(key, return_inverse=True)[1]
            key = key * width + column
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        total = np.add.reduceat(weight[order], starts)
        for k in np.flatnonzero(total >= least).tolist():
            row = part[:, order[starts[k]]].tolist()
            out.append((b" ".join(ids_of.words[w] for w in row).decode("utf-8", "replace"), length, int(total[k])))

    add(size == 1, 1)
    add(size == 2, 2)
    add(size >= 3, 3)
    add(size == 4, 4)
    lang = runs["lang"].iloc[0]
    return pd.DataFrame([(lang, None, 0, single), *((lang, *row) for row in out)], columns=["lang", "phrase", "size", "n"])


def frequent_sequences(docs: DataFrame, least: int = 30, capacity: int = 1_200_000) -> DataFrame:
    """(lang, phrase, size, n) of all sequences of one to four words counted at least ``least`` times.

    Rows without a phrase hold parts of the number of words in a language.
    """
    ship_package()
    runs = count_runs(docs, 2 * shuffle_width(docs.sparkSession), capacity)
    return runs.groupBy("lang", "cut").applyInPandas(lambda group: _merge(group, least), COUNTS)


def find_phrases(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how rarely their parts occur apart.

    A phrase cut in two scores 2,000,000 times its count over the summed counts of both parts, rounded
    down; its lowest cut counts.  Phrases found at least ``covered`` percent of the time inside a longer one
    are left out.  A null language counts as ``und``; null and empty texts and languages without a frequent
    phrase add no row.  Only ``lang`` and ``text`` are read, and repeated rows count each time.  Ties go to the
    more frequent phrase, then to the smaller one in UTF-8 order.
    """
    counts = write_once(frequent_sequences(docs, least), "phrases")
    known = counts.where("phrase is not null").select("lang", "phrase", "n")
    longer = counts.where("size >= 2").withColumn("w", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda at: F.array_join(F.slice("w", at, length), " "))))
    inside = longer.where("size >= 3").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer_n")).groupBy(
        "lang", "phrase").agg(F.max("longer_n").alias("longer_n"))
    candidates = longer.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer_n").isNull() | (F.col("longer_n").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * covered))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "size", "w", F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).withColumn(
        "score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
