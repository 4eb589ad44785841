"""Leading eigenvalues and eigenvectors of a symmetric matrix, by way of a tridiagonal one.

The matrix is as wide as a vector, however many vectors there are, so it is
solved on the driver. Householder reflections make it tridiagonal, bisection on
Sturm counts finds the leading eigenvalues, and inverse iteration their vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues nearer to each other than this share of the largest have vectors that are kept orthogonal by force.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, the entries beside it, and the unit vectors of the reflections that lead there."""
    a = np.array(matrix, dtype=float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each of ``bounds``, how many eigenvalues are smaller: the negative pivots of the shifted matrix."""
    least = np.finfo(float).tiny / EPS
    pivot = diagonal[0] - bounds
    found = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - bounds - e * e / pivot
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved in until its bounds are neighbouring numbers."""
    reach = np.zeros(len(diagonal))
    reach[1:] += np.abs(beside)
    reach[:-1] += np.abs(beside)
    size = np.max(np.abs(diagonal) + reach)
    low = np.full(count, np.min(diagonal - reach) - EPS * size)
    high = np.full(count, np.max(diagonal + reach) + EPS * size)
    # As many eigenvalues lie below the wanted one.
    below = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= EPS * EPS * size)):
            return middle
        left = count_below(diagonal, beside, middle) > below
        low, high = np.where(left, low, middle), np.where(left, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchange; a pivot of 0 counts as a tiny one."""
    n, least = len(diagonal), EPS * max(np.max(np.abs(diagonal)), np.max(np.abs(beside), initial=0)) or 1.0
    rows, own = [], (diagonal[0] - shift, beside[0] if n > 1 else 0.0, 0.0, right[0])
    for i in range(1, n):
        below = (beside[i - 1], diagonal[i] - shift, beside[i] if i < n - 1 else 0.0, right[i])
        if abs(own[0]) >= abs(below[0]):
            pivot = own if abs(own[0]) > least else (least, *own[1:])
            f = below[0] / pivot[0]
            own = (below[1] - f * pivot[1], below[2] - f * pivot[2], 0.0, below[3] - f * pivot[3])
        else:
            pivot, f = below, own[0] / below[0]
            own = (own[1] - f * pivot[1], own[2] - f * pivot[2], 0.0, own[3] - f * pivot[3])
        rows.append(pivot)
    rows.append(own if abs(own[0]) > least else (least, *own[1:]))
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        a, b, c, r = rows[i]
        x[i] = (r - b * x[i + 1] - c * x[i + 2]) / a
    return x[:n]


def leading_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector for each of ``values`` (falling), as rows; those of a cluster are orthogonal."""
    pick, found, begin = np.random.default_rng(1), np.zeros((len(values), len(diagonal))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * abs(values[0]):
            begin = k
        x = pick.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_shifted(diagonal, beside, value, x)
            # Little may be left of a vector near the others, so it is brought to unit length and cleared again.
            for _ in range(3):
                x /= np.max(np.abs(x))
                x -= found[begin:k].T @ (found[begin:k] @ x)
                x /= np.linalg.norm(x)
        # Vectors outside the cluster are orthogonal but for rounding.
        x -= found[:k].T @ (found[:k] @ x)
        found[k] = x / np.linalg.norm(x)
    return found


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    if not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, beside, count)
    vectors = leading_vectors(diagonal, beside, values)
    for k in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    return values, vectors
