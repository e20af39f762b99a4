"""Hashes of words and of five-word shingles, computed for many texts at once.

Words are runs without ASCII white space, in lower case.  Hashes are 64-bit and depend on the
text alone, so every task gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Arrays of this many bytes of text stay in a processor's cache.
_SEGMENT = 1 << 15
_WHITE = bytes(byte in b"\t\n\x0b\x0c\r " for byte in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of ``base``, modulo 2 to the 64th."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


_INVERSE = pow(int(_BASE), -1, 1 << 64)
_UP, _DOWN = _powers(int(_BASE), 2 * _SEGMENT), _powers(_INVERSE, 2 * _SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finisher of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segments(white: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``_SEGMENT`` bytes that end at white space, so that no word is cut; a longer word is one part."""
    at = 0
    while at < len(white):
        end = min(at + _SEGMENT, len(white))
        while end < len(white) and not white[end - 1]:
            ahead = np.flatnonzero(white[end:end + _SEGMENT])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + _SEGMENT, len(white))
        yield at, end
        at = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the number of words of each text.

    A word's hash is a polynomial in its bytes.  It is the difference of two running sums over the text, moved to the word's start.
    """
    raw = [(text or "").lower().encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    text_starts = np.cumsum(sizes + 1) - sizes - 1
    joined = b"\n".join(raw)
    data, white = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_WHITE), bool)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, end in _segments(white):
        outside = np.ones(end - at + 2, bool)
        outside[1:-1] = white[at:end]
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = (_UP, _DOWN) if end - at < len(_UP) else (_powers(int(_BASE), end - at), _powers(_INVERSE, end - at))
        values = data[at:end].astype(np.uint64)
        values += np.uint64(1)
        values *= up[1:end - at + 1]
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
    hashed, where = np.concatenate(hashes), np.concatenate(places)
    first = np.searchsorted(where, np.append(text_starts, np.iinfo(np.int64).max))
    return hashed, np.diff(first)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different five-word shingles of every text: the text's index, the hash, and how often it occurs.

    Rows are sorted by text.  A text of one to four words has one shingle, an empty one none.
    """
    words, counts = word_hashes(texts)
    ends = np.repeat(np.cumsum(counts), counts)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words))
    begins = (at + SHINGLE <= ends) | (at == ends - counts[text])
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    value = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        value = value * _BASE + np.where(at + k < ends, padded[k:k + len(words)], np.uint64(0))
    value, text = mix(value[begins]), text[begins]
    order = np.argsort(text.astype(np.uint64) << np.uint64(44) | value >> np.uint64(20))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], value[first], np.diff(np.append(first, len(value)))


def text_batches(texts: list[str | None], limit: int = 250_000) -> Iterator[slice]:
    """Slices of ``texts`` with about ``limit`` characters each; a longer text has its own."""
    start = total = 0
    for at, text in enumerate(texts):
        if at > start and total + len(text or "") > limit:
            yield slice(start, at)
            start, total = at, 0
        total += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))
