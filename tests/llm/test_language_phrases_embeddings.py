"""Language model scores, phrases and whitened embeddings against plain Python versions, on small rows
made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import byte_model, language_model, phrases, singular, whitening

TEXTS = "doc_id long, text string, lang string, n long, score string"


def sentences(seed: int, n: int, vocabulary: int = 12) -> str:
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdeé", k=3)) for _ in range(vocabulary)]
    return "".join(rng.choice(known) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "One two", sentences(1, 2000), sentences(1, 2000), "New York City. " * 40, sentences(2, 900),
             "a;b\x0bc\rd", "x " * 300, "x" * 5000, "new york, " * 35]
    rows = [(k, t, [None, "en", "de"][k % 3], 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, sentences(3, 50), "en", 7, "x")], TEXTS)


def test_word_scores_match_a_plain_version(docs):
    held_out = F.col("doc_id") % 4 == 1
    rows = language_model.score_documents(docs, held_out, lookup_share=50).collect()
    source = [(r.doc_id, r.text) for r in docs.collect()]
    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    counts = Counter(w for k, text in source if k is None or k % 4 != 1 for w in words(text))
    total, size = sum(counts.values()), len(counts)
    expected = Counter((k, len(words(text)), sum(w in counts for w in words(text)), total,
                        round(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words(text)), 6)) for k, text in source)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)


def test_context_tree_mixes_as_its_recursion_says():
    texts, depth = [sentences(5, 60).encode(), b"", b"aaaa"], 2
    seen = [(t, w) for t, w in byte_model.byte_windows(texts, depth)]
    windows = np.concatenate([w for _, w in seen])
    assert np.bincount(np.concatenate([t for t, _ in seen])).tolist() == [len(t) + 1 for t in texts]
    tree = byte_model.ContextTree({depth: np.unique(windows, return_counts=True)}, depth)
    history = []
    for text in texts:
        line = bytes([255] * depth) + text + b"\xff"
        history += [(line[k - depth:k][::-1], line[k]) for k in range(depth, len(line))]

    def estimate(zeros, ones):
        p = Fraction(1)
        for k in range(zeros):
            p *= Fraction(2 * k + 1, 2 * (k + 1))
        for k in range(ones):
            p *= Fraction(2 * k + 1, 2 * (zeros + k + 1))
        return p

    def weigh(context, bits):
        """(counts, weighted probability) of one decision after one context."""
        own = [b >> (7 - len(bits)) & 1 for c, b in history if c.startswith(context) and format(b, "08b").startswith(bits)]
        p = estimate(own.count(0), own.count(1))
        if len(context) == depth or not own:
            return own, p
        below = Fraction(1)
        for c in {c[:len(context) + 1] for c, _ in history if c.startswith(context)}:
            below *= weigh(c, bits)[1]
        return own, (p + below) / 2

    def chance(context, bits, bit, d=0):
        own, total = weigh(context[:d], bits)
        if not own:
            return None
        here = Fraction(2 * own.count(bit) + 1, 2 * len(own) + 2)
        deeper = chance(context, bits, bit, d + 1) if d < depth else None
        if deeper is None:
            return here
        stop = estimate(own.count(0), own.count(1)) / 2 / total
        return stop * here + (1 - stop) * deeper

    for context, byte in [(b"aa", 97), (b"\xff\xff", 255), (b"a ", 98), (b"zz", 97), (b"a\xff", 122)]:
        bits, p = format(byte, "08b"), 1.0
        for k in range(8):
            found = chance(context, bits[:k], int(bits[k]))
            p *= float(found) if found is not None else 0.5
        window = np.array([int.from_bytes(context + bytes([byte]), "big")], np.uint64)
        assert tree.cost(window)[0] == pytest.approx(math.log10(p), abs=1e-5)
    every = np.array([ord("a") << 16 | ord("b") << 8 | x for x in range(256)], np.uint64)
    assert (10 ** tree.cost(every)).sum() == pytest.approx(1)


def test_fewer_windows_keep_every_byte_counted(spark, docs):
    """A tree in parts gives each text the score of the whole tree, also for texts and contexts it never met."""
    windows = language_model.learned_counts(docs, 3).where("window is not null").select("window", "n").cache()
    whole = windows.agg(F.sum("n")).first()[0]
    crown = language_model.tree_crown(windows, 3)
    assert windows.count() > 60 and crown.depth == 2 and crown.weights.sum() == whole
    for held_out in (F.lit(False), F.col("doc_id") % 4 == 1):
        parts, one = (sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.score) for r in language_model.score_documents(
            docs, held_out, depth=3, most_windows=most).collect()) for most in (60, 2_000_000))
        assert [r[:3] for r in parts] == [r[:3] for r in one]
        assert [r[3] for r in parts] == pytest.approx([r[3] for r in one], rel=1e-6)


def test_scores_without_training_rows(docs):
    rows = language_model.score_documents(docs, F.lit(True)).collect()
    assert len(rows) == docs.count() and all(r.n_known == 0 and r.train_tokens == 0 for r in rows)
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def plain_phrases(rows, least, covered=80):
    out = []
    for lang in {r.lang or "und" for r in rows}:
        counts, n = Counter(), 0
        for r in rows:
            if (r.lang or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(tuple(words[k:k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
        found = []
        for p, a in counts.items():
            if len(p) < 2 or a < least:
                continue
            if any(100 * b >= covered * a and any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1))
                   for q, b in counts.items() if len(q) > len(p) and b >= least):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found), 1)]
    return sorted(out)


@pytest.mark.parametrize("capacity", [1_200_000, 200])
def test_phrases_match_a_plain_version(docs, monkeypatch, capacity):
    counted = phrases.frequent_sequences
    monkeypatch.setattr(phrases, "frequent_sequences", lambda d, least: counted(d, least, capacity))
    found = sorted(map(tuple, phrases.find_phrases(docs, least=8, top=10_000).collect()))
    assert found == plain_phrases(docs.collect(), 8) and len(found) > 50
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_trie_bursts_and_gives_all_back():
    trie, words = phrases.WordTrie(burst=3), sentences(9, 400).replace("\t", " ")
    trie.add([words.encode(), b"a b c d e"])
    assert any(isinstance(child, dict) for child in trie.children.values())
    ids, counts = trie.take(list(trie.children))
    found = Counter({tuple(trie.ids.words[k].decode() for k in row if k): n for row, n in zip(ids.tolist(), counts.tolist())})
    expected = Counter()
    for piece in re.split(r"[.,\n]", words) + ["a b c d e"]:
        piece = piece.split()
        expected.update(tuple(piece[k:k + 4]) for k in range(len(piece) - 1))
    assert found == expected and not trie.children


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 0, 0]), np.eye(7), np.triu(np.random.default_rng(1).normal(size=(30, 30))),
    np.triu(np.random.default_rng(2).normal(size=(20, 20)) * np.logspace(0, -9, 20)), np.array([[2.0]])])
def test_directions_solve_the_eigenproblem(matrix):
    squares, v = singular.leading_directions(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False)[:len(squares)] ** 2
    assert np.allclose(squares, expected, rtol=1e-10, atol=1e-14 * expected[0])
    assert np.abs(matrix.T @ matrix @ v - v * squares).max() < 1e-12 * expected[0] and np.allclose(v.T @ v, np.eye(len(squares)))


def test_whitening_matches_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0]).round(3).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)] + [(300 + k, vectors[0], "x") for k in range(50)]
    rows += [(None, vectors[1], "x"), (400, None, "x"), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (402, [float("nan")] * 6, "x"),
             (403, [float("inf")] * 6, "x"), (404, [], "x"), (405, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(5)
    found = whitening.whiten(table, components=4).collect()
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert len(found) == 351 * 4 and {r.n for r in found} == {n}
    for r in found:
        k = r.vec_id if r.vec_id is not None and r.vec_id < 300 else 0 if r.vec_id else 1
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], fit.sum(0)))
        assert abs(r.whitened) == pytest.approx(abs((x[k] - mean) @ axis) / value ** 0.5, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id >= 300 and vec_id < 350")).count() == 0
