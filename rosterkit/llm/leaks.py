"""Finds benchmark items in documents: latent semantic search, then exact checks of what it finds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import keyed
from rosterkit.llm.shingles import mix, text_batches, word_hashes

# Passages are windows of this many words that begin every half window.
WINDOW = 32
STRIDE = WINDOW // 2
# HyperLogLog registers for each term.
REGISTERS = 256


@dataclass(frozen=True)
class LeakRules:
    """How alike a passage and an item must be.

    common_share, common_documents: terms in more documents than this share of them and this number together
        carry no weight; copies of a passage count once.
    telling_share: an item with a smaller share of other words keeps the weight of its common ones, and is found by them.
    dimensions: size of the latent space.
    min_cosine: least similarity there for a passage to be checked.
    copied: an item leaks if this share of its words is in the document in order.
    paraphrased: so much is enough if the document also has the item's answer.
    block: items, or passages of long ones, searched for together; each block takes three passes over the documents.
    """

    common_share: float = 0.02
    common_documents: int = 10
    telling_share: float = 0.125
    dimensions: int = 256
    min_cosine: float = 0.4
    copied: float = 0.8
    paraphrased: float = 0.5
    block: int = 1000


@dataclass
class Space:
    """Terms of a block of items with their weights, latent vectors, and the items' passages in that space."""

    terms: np.ndarray
    weights: np.ndarray
    latent: np.ndarray | None = None
    items: np.ndarray | None = None
    least_mass: float = 0.0


def answer_of(text: str) -> str:
    """The last sentence of an item that doesn't state its answer apart."""
    return [part for part in re.split(r"(?<=[.!?])\s+", text.strip()) if part][-1:][0] if text.strip() else ""


def passages_of(n_words: int) -> int:
    """Into how many parts an item is split for the search; up to two windows are near enough to each window of a copy."""
    return 1 if n_words <= 2 * WINDOW else -(-n_words // WINDOW)


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, by one big-integer step per word."""
    places: dict[int, int] = {}
    for at, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(one)) - 1
    row = full
    for word in other.tolist():
        if found := row & places.get(word, 0):
            row = (row + found | row - found) & full
    return len(one) - row.bit_count()


def term_hits(texts: list[str | None], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, their number by text, and for every word that is a term: text, place there, term."""
    words, counts = word_hashes(texts)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words)
    text = np.searchsorted(np.cumsum(counts), hit, "right")
    return words, counts, text, hit - (np.cumsum(counts) - counts)[text], at[hit]


def passages(texts: list[str | None], space: Space) -> tuple:
    """Passages rich enough in weighted terms to match an item: words and counts of the texts, text and
    number of each passage, and their terms with the rows where each begins."""
    words, counts, text, place, term = term_hits(texts, space.terms)
    text, term, window = np.tile(text, 2), np.tile(term, 2), np.concatenate([place // STRIDE, place // STRIDE - 1])
    useful = (window >= 0) & (space.weights[term] > 0)
    key, term = (text[useful] << 40) | window[useful], term[useful]
    order = np.argsort(key, kind="stable")
    key, term = key[order], term[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    if len(first):
        rich = np.add.reduceat(space.weights[term], first) >= space.least_mass
        sizes = np.diff(np.append(first, len(key)))
        keep = np.repeat(rich, sizes)
        key, term, first = key[first[rich]], term[keep], (np.cumsum(sizes[rich]) - sizes[rich])
    return words, counts, key >> 40, key & ((1 << 40) - 1), term, first


def _texts(docs: DataFrame, work):
    """Rows made by ``work`` from lists of texts of a bounded size."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_batches(texts):
                yield from work(batch.iloc[part], texts[part])

    return run


def surroundings(words: np.ndarray, counts: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of the two words before and the two after each given place."""
    at = place + (np.cumsum(counts) - counts)[text]
    around = np.zeros(len(at), np.uint64)
    for step in (-2, -1, 1, 2):
        inside = (place + step >= 0) & (place + step < counts[text])
        around = around * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[np.clip(at + step, 0, len(words) - 1)], np.uint64(0))
    return mix(around)


def distinct_counts(registers: np.ndarray) -> np.ndarray:
    """How many different hashes each row of HyperLogLog registers has seen, within some 7 % for 256 of them."""
    size = registers.shape[1]
    estimate = 0.7213 / (1 + 1.079 / size) * size * size / np.exp2(-registers.astype(np.float64)).sum(axis=1)
    empty = (registers == 0).sum(axis=1)
    return np.where((estimate <= 2.5 * size) & (empty > 0), size * np.log(size / np.maximum(empty, 1)), estimate)


def independent_frequency(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents.

    A term that many documents hold between the same words was copied with them: it counts once
    for each of its different surroundings, so a passage doesn't become common by being copied.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms = shared.value
        found, registers = np.zeros(len(terms) + 1, np.int64), np.zeros(len(terms) * REGISTERS, np.uint8)
        for batch in batches:
            texts = batch["text"].tolist()
            found[-1] += len(texts)
            for part in text_batches(texts):
                words, counts, text, place, term = term_hits(texts[part], terms)
                found[:-1] += np.bincount(np.unique(text << 32 | term) & 0xFFFFFFFF, minlength=len(terms))
                around = surroundings(words, counts, text, place)
                zeros = 53 - np.frexp((around >> np.uint64(12)).astype(np.float64))[1]
                np.maximum.at(registers, term * REGISTERS + (around % np.uint64(REGISTERS)).astype(np.int64), zeros.astype(np.uint8))
        yield pd.DataFrame({"found": [found.tobytes()], "registers": [registers.tobytes()]})

    # One row of a size set by the block of items comes from each task; they are merged in a tree.
    parts = docs.select("text").mapInPandas(count, "found binary, registers binary").rdd.map(
        lambda row: (np.frombuffer(row[0], np.int64), np.frombuffer(row[1], np.uint8)))
    found, registers = parts.treeReduce(lambda a, b: (a[0] + b[0], np.maximum(a[1], b[1])))
    return np.minimum(found[:-1], distinct_counts(registers.reshape(-1, REGISTERS))), int(found[-1])


@dataclass
class Sparse:
    """A matrix by its entries other than zero; long items have many passages, of which each holds few of all terms."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        out = np.zeros((self.shape[0], dense.shape[1]))
        for at in range(0, len(self.rows), 50_000):
            part = slice(at, at + 50_000)
            np.add.at(out, self.rows[part], self.values[part, None] * dense[self.columns[part]])
        return out

    def transposed(self) -> Sparse:
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


def unit_passages(items: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_items: int) -> tuple[Sparse, np.ndarray]:
    """TF-IDF vectors of length one from the passage and the term of every word, and the summed weight of each passage."""
    key, count = np.unique(items.astype(np.int64) * len(weights) + terms, return_counts=True)
    row, column = key // len(weights), key % len(weights)
    values = count * weights[column]
    norm = np.sqrt(np.bincount(row, values ** 2, n_items))
    return Sparse(row, column, values / np.maximum(norm, 1e-9)[row], (n_items, len(weights))), np.bincount(row, values, n_items)


def latent_space(docs: DataFrame, space: Space, items: Sparse, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages of all documents and of the items.

    Randomised: every task multiplies its passages with the same random test matrix and back, the
    products are summed in a tree, and the vectors follow from the sum alone (Nystrom).
    """
    rng = np.random.default_rng(7)
    width = min(dimensions + 8, len(space.terms))
    test = np.linalg.qr(rng.standard_normal((len(space.terms), width)))[0].astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((space, test))

    def multiply(batches) -> Iterator[pd.DataFrame]:
        space, test = shared.value
        total = np.zeros_like(test)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_batches(texts):
                *_, term, first = passages(texts[part], space)
                if not len(first):
                    continue
                sizes = np.diff(np.append(first, len(term)))
                norm = np.sqrt(np.add.reduceat(space.weights[term] ** 2, first))
                weight = (space.weights[term] / np.repeat(norm, sizes)).astype(np.float32)[:, None]
                image = np.add.reduceat(weight * test[term], first)
                back = weight * np.repeat(image, sizes, axis=0)
                order = np.argsort(term, kind="stable")
                new = np.flatnonzero(np.append(True, np.diff(term[order]) > 0))
                total[term[order][new]] += np.add.reduceat(back[order], new)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = docs.select("text").mapInPandas(multiply, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32))
    summed = parts.treeReduce(lambda a, b: a + b).reshape(test.shape).astype(np.float64)
    image = summed + 100 * items.transposed().times(items.times(test))
    shift = 1e-6 * max(float(np.linalg.norm(image)), 1e-9)
    image += shift * test
    core = np.linalg.cholesky((test.T @ image + image.T @ test) / 2 + shift * 1e-3 * np.eye(width))
    vectors = np.linalg.svd(np.linalg.solve(core, image.T).T, full_matrices=False)[0]
    return vectors[:, :dimensions]


def _search(docs: DataFrame, items: pd.DataFrame, rules: LeakRules) -> DataFrame:
    """Leaks of one block of items; see :func:`find_leaks`."""
    words, counts = word_hashes(items["text"].tolist())
    terms = np.unique(words)
    frequency, rows = independent_frequency(docs, terms)
    weights = np.log((rows + 1) / (frequency + 0.5))
    common = frequency > rules.common_share * rows + rules.common_documents
    parts = np.array([passages_of(n) for n in counts])
    owner = np.repeat(np.arange(len(items)), parts)
    item = np.repeat(np.arange(len(items)), counts)
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[item]
    part, term = (np.cumsum(parts) - parts)[item] + place * parts[item] // counts[item], np.searchsorted(terms, words)
    telling = np.bincount(part, ~common[term], len(owner)) >= rules.telling_share * np.bincount(part, minlength=len(owner))
    common[term[~telling[part]]] = False
    weights[common] = 0
    unit, mass = unit_passages(part, term, weights, len(owner))
    space = Space(terms, weights, least_mass=0.25 * float(mass[mass > 0].min(initial=np.inf)))
    vectors = latent_space(docs, space, unit, rules.dimensions)
    known = unit.times(vectors)
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)
    space = replace(space, latent=(weights[:, None] * vectors).astype(np.float32), items=known.astype(np.float32))
    wanted = np.split(words, np.cumsum(counts)[:-1])
    answers = [word_hashes([answer])[0] for answer in items["answer"]]
    ids = items["item_id"].tolist()
    shared = docs.sparkSession.sparkContext.broadcast((space, owner, wanted, answers, ids))

    def check(batch: pd.DataFrame, texts: list[str | None]) -> Iterator[pd.DataFrame]:
        space, owner, wanted, answers, ids = shared.value
        words, counts, text, window, term, first = passages(texts, space)
        starts, found = np.cumsum(counts) - counts, {}
        for at in range(0, len(first), 20_000):
            begin = first[at:at + 20_000]
            end = first[at + 20_000] if at + 20_000 < len(first) else len(term)
            vector = np.add.reduceat(space.latent[term[begin[0]:end]], begin - begin[0])
            vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
            rows, near = np.nonzero(vector @ space.items.T >= rules.min_cosine)
            for row, item in dict.fromkeys(zip(rows.tolist(), owner[near].tolist())):
                doc, place = int(text[at + row]), int(window[at + row]) * STRIDE
                size = len(wanted[item])
                low, high = max(0, place - size), min(int(counts[doc]), place + WINDOW + size)
                region = words[starts[doc] + low:starts[doc] + high]
                share = common_words(wanted[item], region) / size
                answered = common_words(answers[item], region) == len(answers[item])
                if share >= rules.copied or share >= rules.paraphrased and answered:
                    found[doc, item] = max(found.get((doc, item), (0.0, False)), (share, answered))
        if found:
            at = [doc for doc, _ in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[at].astype("Int64").array, "text_key": batch["text_key"].iloc[at].array,
                "item_id": [ids[item] for _, item in found], "share": [share for share, _ in found.values()],
                "answered": [answered for _, answered in found.values()]})

    return keyed(docs).mapInPandas(
        _texts(docs, check), "doc_id long, text_key binary, item_id long, share double, answered boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id``, ``share`` and ``answered`` for every item found in a document.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; where it is null or blank, the last sentence is taken.
    ``share`` is the part of the item's words that the document has in the same order near the passage.
    Items without words, and null or empty documents, match nothing; repeated rows each give their rows.
    Items are read and searched for in blocks, so a large benchmark is never held whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.alias("answer")).where(
        r"text rlike '[^\\x00-\\x20]'")
    found = docs.sparkSession.createDataFrame([], "doc_id long, text_key binary, item_id long, share double, answered boolean")
    block: list[tuple] = []
    size = 0

    def search() -> DataFrame:
        rows = pd.DataFrame(block, columns=["item_id", "text", "answer"])
        rows["answer"] = [given if given and word_hashes([given])[1][0] else answer_of(text) for given, text in zip(rows["answer"], rows["text"])]
        return _search(docs, rows, rules)

    if docs.isEmpty():
        return found
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += passages_of(len(row["text"].split()))
        if size >= rules.block:
            found, block, size = found.union(search()), [], 0
    return found.union(search()) if block else found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns as they were, whatever their names.

    Documents without text stay, and so do all if the benchmark is empty; repeated rows stay or go together.
    """
    leaking = find_leaks(docs, benchmark, rules).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    # The row travels as one column, so no column name of the table can clash.
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).transform(keyed).drop("text")
    return packed.join(leaking, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_anti").select("row.*")
