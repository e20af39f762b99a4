"""Context-tree weighting over bytes: code lengths that mix short and long contexts.

Each byte is coded as eight binary decisions.  Every decision has a tree of contexts, one more preceding
byte a level.  A node weighs its own Krichevsky-Trofimov estimate against the product of its children's
probabilities, so the mixture finds for itself how much context pays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Ends a text; no UTF-8 text holds this byte.  The context before a text consists of it too.
END = 0xFF
LOW = np.uint64(0xFF)
BYTE = np.uint64(8)
LOG_HALF = math.log(0.5)


def byte_windows(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (text index, window) for every byte of every text and its end.

    A window holds ``depth`` preceding bytes, the nearest highest, and the byte itself lowest.
    """
    pad = bytes([END]) * depth
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    ends = np.cumsum([len(t) + depth for t in texts])
    starts = np.append(depth, ends[:-1] + depth)
    for at in range(depth, len(data), 1 << 18):
        to = min(at + (1 << 18), len(data))
        window = np.zeros(to - at, np.uint64)
        for back in (*range(1, depth + 1), 0):
            window = window << BYTE | data[at - back:to - back]
        place = np.arange(at, to)
        text = np.searchsorted(ends + depth, place, side="right")
        real = text < len(texts)
        text, place, window = text[real], place[real], window[real]
        coded = place <= starts[text] + np.diff(starts, append=ends[-1] + depth)[text] - depth
        yield text[coded], window[coded]


def shorter(window: np.ndarray) -> np.ndarray:
    """Windows without their furthest context byte."""
    return window >> np.uint64(16) << BYTE | window & LOW


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = _starts(keys[order])
    return keys[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def _levels(counts: dict[int, tuple[np.ndarray, np.ndarray]], depth: int, top: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """(window, count) at every context length from ``depth`` to ``top``; longer contexts count for shorter ones."""
    found, level = {}, (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for d in range(depth, top - 1, -1):
        own = counts.get(d, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        level = found[d] = _summed(np.append(shorter(level[0]), own[0]), np.append(level[1], own[1]))
    return found


_LOG_GAMMA = np.array([math.lgamma(k / 2) if k else 0.0 for k in range(8192)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log gamma of positive multiples of one half."""
    big = np.maximum(x, 100.0)
    series = (big - 0.5) * np.log(big) - big + 0.5 * math.log(2 * math.pi) + 1 / (12 * big) - 1 / (360 * big ** 3)
    return np.where(x < 4096, _LOG_GAMMA[np.minimum(2 * x, 8191).astype(np.int64)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's estimator gives a row of bits with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class ContextTree:
    """Byte probabilities after training on counted windows.

    ``counts`` has, per context length, the windows counted at that length and how often; windows with
    longer contexts count for the shorter ones too.  Contexts never met fall back to the longest one met.

    A tree too large for one place is built in parts.  Its crown has the shortest contexts and, as ``totals``,
    the log probabilities that ``part_totals`` gives for the parts below it.  Each part is then a tree with
    that ``crown`` and all windows of some of the crown's longest contexts.
    """

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]], depth: int, crown: ContextTree | None = None,
                 totals: list[np.ndarray] | None = None):
        self.depth = depth
        windows = _levels(counts, depth, crown.depth if crown else 0)
        self.nodes, self.passed = dict(crown.nodes) if crown else {}, []
        cost = np.zeros(len(windows[depth][0]))
        for bit in range(8):
            passed = self._mix(self._weigh(windows, bit, totals and totals[bit])[0], bit, crown)
            if totals:
                self.passed.append(passed)
            nodes, odds = self.nodes[depth, bit]
            mine = np.cumsum(np.append(0, np.diff(self._node(windows[depth][0], bit)) > 0))[:len(cost)]
            if len(nodes):
                cost += self._log10_chance(odds[mine], windows[depth][0], bit)
        self.windows, self.costs = windows[depth][0], cost.astype(np.float32)
        self.weights = windows[depth][1].astype(np.float32)

    @classmethod
    def part_totals(cls, windows: np.ndarray, counts: np.ndarray, depth: int, top: int) -> tuple[
            tuple[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        """Windows with ``top`` context bytes and their counts, and for each bit (node, log probability) there."""
        levels = _levels({depth: (windows, counts)}, depth, top)
        return levels[top], [cls._weigh(levels, bit)[1] for bit in range(8)]

    @classmethod
    def lookup(cls, windows: np.ndarray, counts: np.ndarray, costs: np.ndarray, depth: int) -> ContextTree:
        """Only the costs of some windows of a tree; those of others are NaN."""
        order = np.argsort(windows)
        return cls.restored({"depth": depth, "nodes": {}, "windows": windows[order],
                             "costs": costs[order].astype(np.float32), "weights": counts[order].astype(np.float32)})

    @classmethod
    def restored(cls, state: dict) -> ContextTree:
        """A tree with the attributes of another; what either computes later is kept in ``state``."""
        tree = cls.__new__(cls)
        tree.__dict__ = state
        return tree

    @staticmethod
    def _node(window: np.ndarray, bit: int) -> np.ndarray:
        """The decision on bit ``bit`` of a window's last byte: its context and the bits before."""
        return window & ~LOW | (window & LOW) >> np.uint64(8 - bit) | np.uint64(1 << bit)

    @staticmethod
    def _log10_chance(odds: np.ndarray, windows: np.ndarray, bit: int) -> np.ndarray:
        """Log10 probability of a bit of the windows' last bytes, from the log odds of a one."""
        one = windows >> np.uint64(7 - bit) & np.uint64(1) == 1
        return np.logaddexp(0, np.where(one, -odds, odds).astype(float)) / -math.log(10)

    @classmethod
    def _weigh(cls, windows: dict, bit: int, totals: np.ndarray | None = None) -> tuple[dict, tuple[np.ndarray, np.ndarray]]:
        """For one bit, (node, chance of a one, share of its own estimate, parents of the nodes below) at every
        context length, and (node, log probability) at the shortest; ``totals`` are those of the longest."""
        found, below = {}, None
        for d in sorted(windows, reverse=True):
            keys, counts = windows[d]
            node = cls._node(keys, bit)
            starts = _starts(node)
            one = keys >> np.uint64(7 - bit) & np.uint64(1) == 1
            ones = np.add.reduceat(counts * one, starts) if len(starts) else counts
            zeros = (np.add.reduceat(counts, starts) if len(starts) else counts) - ones
            node, own = node[starts], log_estimate(zeros, ones)
            total, parent = own if totals is None else totals, None
            if below is not None:
                parent = np.searchsorted(node, shorter(below[0]))
                sums = [np.bincount(parent, part, len(node)) for part in below[1:4]]
                rest = log_estimate(zeros - sums[0], ones - sums[1])   # counted only at this length
                total = np.logaddexp(own, sums[2] + rest) + LOG_HALF
                total = np.where(np.bincount(parent, minlength=len(node)) > 0, total, own)
            found[d] = (node, (ones + 0.5) / (zeros + ones + 1), np.exp(np.minimum(own + LOG_HALF - total, 0)), parent)
            below = (node, zeros, ones, total)
        return found, (below[0], below[3])

    def _mix(self, found: dict, bit: int, crown: ContextTree | None) -> tuple[np.ndarray, np.ndarray]:
        """Fills ``nodes`` for one bit: (node, log odds of a one) at every context length below the crown.

        Returns what the longest contexts pass on: the chance mixed so far and the weight left for longer ones.
        """
        mixed, left, first = np.zeros(1), np.ones(1), 0
        if crown:
            at = np.searchsorted(crown.nodes[crown.depth, bit][0], found[crown.depth][0])
            mixed, left = (part[at] for part in crown.passed[bit])
            first = crown.depth + 1
        for d in range(first, self.depth + 1):
            node, estimate, stop, _ = found[d]
            if d:
                up = found[d - 1][3]
                mixed, left = mixed[up], left[up]
            chance = mixed + left * estimate
            self.nodes[d, bit] = node, np.log(chance / (1 - chance)).astype(np.float32)
            mixed, left = mixed + left * stop * estimate, left * (1 - stop)
        return mixed, left

    def unseen(self, windows: np.ndarray) -> np.ndarray:
        """Log10 probabilities of windows that training did not meet."""
        total = np.zeros(len(windows))
        for bit in range(8):
            odds, open_ = np.zeros(len(windows), np.float32), np.ones(len(windows), bool)
            context = windows
            for d in range(self.depth, -1, -1):
                nodes, known = self.nodes[d, bit]
                if len(nodes):
                    wanted = self._node(context, bit)
                    at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                    hit = open_ & (nodes[at] == wanted)
                    odds[hit] = known[at[hit]]
                    open_ &= ~hit
                context = shorter(context)
            total += self._log10_chance(odds, windows, bit)
        return total

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        """A hash table of window costs; where windows share a slot, the most frequent one has it."""
        bits = max(10, int(len(self.windows) * 2).bit_length())
        shift = np.uint64(64 - bits)
        keys, costs = np.full(1 << bits, np.iinfo(np.uint64).max), np.zeros(1 << bits, np.float32)
        order = np.argsort(self.weights, kind="stable")
        slot = self._slot(self.windows[order], shift)
        keys[slot], costs[slot] = self.windows[order], self.costs[order]
        return keys, costs, shift

    @staticmethod
    def _slot(windows: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (windows * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)

    def cost(self, windows: np.ndarray) -> np.ndarray:
        """Log10 probability of each window's byte after its context; NaN where a lookup lacks the window."""
        keys, costs, shift = self._slots
        slot = self._slot(windows, shift)
        out = costs[slot].astype(float)
        other = np.flatnonzero(keys[slot] != windows)
        if len(other):
            rare, back = np.unique(windows[other], return_inverse=True)
            at = np.minimum(np.searchsorted(self.windows, rare), max(len(self.windows) - 1, 0))
            known = self.windows[at] == rare if len(self.windows) else np.zeros(len(rare), bool)
            found = np.zeros(len(rare))
            found[known] = self.costs[at[known]]
            found[~known] = self.unseen(rare[~known]) if self.nodes else np.nan
            out[other] = found[back]
        return out

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Log10 probability of each whole text, its end included, but for windows that a lookup lacks.

        Those follow as (text index, window, times), in the order of the texts.
        """
        total, lacking = np.zeros(len(texts)), [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for text, windows in byte_windows(texts, self.depth):
            cost = self.cost(windows)
            gone = np.isnan(cost)
            if gone.any():
                lacking.append((text[gone], windows[gone]))
                cost[gone] = 0
            total += np.bincount(text, cost, len(texts))
        text, window = (np.concatenate(part) for part in zip(*lacking))
        order = np.lexsort((window, text))
        text, window = text[order], window[order]
        starts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (window[1:] != window[:-1]))[:len(text)])
        return total, (text[starts], window[starts], np.diff(starts, append=len(text)))
