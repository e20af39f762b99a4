"""Singular values and right singular vectors of a small square matrix, without forming its Gram matrix.

Householder reflections reduce the matrix to an upper bidiagonal B.  The differential quotient-difference
algorithm with shifts (dqds) gives the squared singular values of B, and twisted factorisations of
B'B - s^2 give one vector each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, W) with matrix = U B W' for an orthogonal U that is not kept."""
    a = np.array(matrix, float)
    d = a.shape[0]
    w = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector v for which x - 2 v (v.x) has only its first entry."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(d):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), w


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One dqds transform; None when the shift was above the smallest eigenvalue."""
    new_q, new_e, rests = [], [], []
    rest = q[0] - shift
    for k in range(len(e)):
        if rest < 0:
            return None
        rests.append(rest)
        top = rest + e[k]
        ratio = q[k + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(e[k] * ratio)
        rest = rest * ratio - shift if top else q[k + 1] - shift
    if rest < 0:
        return None
    return [*new_q, rest], new_e, [*rests, rest]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling.

    A sweep without a shift gives the diagonal of an inverse, whose sum bounds the smallest value from
    below; the next sweep takes that bound as its shift.  Blocks split where an off-diagonal vanishes.
    """
    found: list[float] = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (moved + max(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, rests = _sweep(q, e, 0.0)
            least = min(rests)
            shift = 1 / sum(1 / r for r in rests) if least > 0 else 0.0
            while shift > EPS * least:
                if moved + shift == moved:
                    break
                if (tried := _sweep(q, e, shift)) is not None:
                    q, e, _ = tried
                    moved += shift
                    break
                shift /= 2
    return np.sort(np.maximum(found, 0))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for the given eigenvalues, as columns.

    For each value the stationary and the progressive factorisation meet at the index where their joint
    pivot is smallest.  Equal or nearly equal values take the next best index until the new vector is
    independent of those found before.
    """
    a, b = [float(x) for x in diagonal], [float(x) for x in above]
    d = len(a)
    tiny = EPS * max([*map(abs, a), *map(abs, b), 1e-300]) ** 2 * EPS
    out = np.zeros((d, len(squares)))
    for column, value in enumerate(map(float, squares)):
        down, up = [0.0] * d, [0.0] * d          # multipliers of both factorisations
        s, p = [-value] * d, [0.0] * d
        for k in range(d - 1):
            pivot = s[k] + a[k] ** 2 or tiny
            down[k] = a[k] * b[k] / pivot
            s[k + 1] = b[k] ** 2 * s[k] / pivot - value
        p[-1] = a[-1] ** 2 - value
        for k in range(d - 2, -1, -1):
            pivot = b[k] ** 2 + p[k + 1] or tiny
            up[k] = a[k] * b[k] / pivot
            p[k] = a[k] ** 2 * (p[k + 1] / pivot if b[k] else 1.0) - value
        joint = np.abs(np.array(s) + np.array(p) + value)
        best, best_norm = None, -1.0
        near = out[:, [j for j in range(column) if abs(squares[j] - value) <= 1e-3 * value]]
        for twist in np.argsort(joint, kind="stable"):
            z = np.zeros(d)
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, d - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            norm = np.linalg.norm(z)
            if norm > best_norm:
                best, best_norm = z / (norm or 1), norm
            if best_norm > 0.5:
                break
        out[:, column] = best
    return out @ (1.5 * np.eye(len(squares)) - 0.5 * (out.T @ out))  # removes the last of their overlaps


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values, right singular vectors as columns) of the ``count`` largest values
    that stand out from rounding."""
    diagonal, above, w = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    real = squares > squares[:1] * (len(squares) * EPS) ** 2 * 16
    squares = squares[real][:count]
    return squares, w @ twisted_vectors(diagonal, above, squares)
