"""Leading eigenvalues and eigenvectors of a covariance matrix by slicing its spectrum.

A shifted matrix has as many negative pivots in its LDLᵀ factors as eigenvalues below the
shift. Such counts cut the axis until each wanted eigenvalue has a slice of its own. Rayleigh
quotient iteration then converges to it, kept inside the slice, and counts on both sides of
the result certify its number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
LEAST = 1e-290
"""Stands for a pivot of zero."""
ROUNDING = 8
"""Eigenvalues of a matrix of norm 1 are found to within its size times this many units of rounding."""


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues below each shift: negative pivots of the shifted matrix's LDLᵀ factors."""
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < LEAST, -LEAST, pivot)
        pivot = d - shifts - e * e / pivot
        count += pivot < 0
    return count


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    `matrix` is symmetric without negative eigenvalues. Those that are zero up to rounding are
    left out, so there may be fewer than `count`. Equal eigenvalues get orthogonal eigenvectors.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not norm:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / norm
    rounding = ROUNDING * size * EPS
    parts = tridiagonal(matrix)
    wanted = np.arange(min(count, size, size - below(*parts, np.array([rounding]))[0]))

    # The eigenvalue with `number` larger ones lies between low and high.
    low, high = np.full(len(wanted), rounding), np.full(len(wanted), 1 + rounding)
    while True:
        inside = below(*parts, high) - below(*parts, low)
        wide = (inside > 1) & (high - low > rounding)
        if not wide.any():
            break
        middle = (low + high) / 2
        above = size - below(*parts, middle) > wanted
        low, high = np.where(wide & above, middle, low), np.where(wide & ~above, middle, high)

    values, vectors = np.zeros(len(wanted)), np.zeros((size, len(wanted)))
    for number in wanted:
        values[number], vectors[:, number] = refined(matrix, parts, vectors[:, :number], number, low[number], high[number])
    order = np.argsort(-values, kind="stable")  # equal ones up to rounding can come in any order
    values, vectors = values[order], vectors[:, order]
    larger = size - below(*parts, np.stack([values + 2 * rounding, values - 2 * rounding]))
    if (larger[0] > wanted).any() or (larger[1] <= wanted).any():
        raise ArithmeticError("the eigenvalues found are not the leading ones")
    return values * norm, vectors


def refined(matrix: np.ndarray, parts: tuple[np.ndarray, np.ndarray], found: np.ndarray, number: int,
            low: float, high: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration for the eigenvalue in a slice, at right angles to those found."""
    size = len(matrix)
    rounding = ROUNDING * size * EPS
    vector = np.random.default_rng(number).standard_normal(size)
    shift, best = (low + high) / 2, (np.inf, 0.0, vector)
    for _ in range(200):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += EPS
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        error = float(np.linalg.norm(image - value * vector))
        inside = low - rounding / 2 <= value <= high + rounding / 2
        polished = best[0] <= rounding  # one step after that takes it as far as it goes
        if inside and error < best[0]:
            best = error, value, vector
        if polished:
            break
        if inside:
            shift = value
        else:  # it ran to a neighbour: halve the slice and start from its middle
            middle = (low + high) / 2
            if size - below(*parts, np.array([middle]))[0] > number:
                low = middle
            else:
                high = middle
            shift = (low + high) / 2
    return best[1], best[2]
