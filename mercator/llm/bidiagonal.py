"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

The matrix is brought to bidiagonal form by Householder reflections. The singular
values come from differential quotient-difference steps with shifts (dqds), which
keep even the smallest ones accurate, and each vector from a twisted factorisation:
one factorisation from the top and one from the bottom, joined where they fit best.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal, the one above it and the right transformation ``v`` of a square matrix ``u b v^T``."""
    work = np.array(matrix, float)
    size = len(work)
    right = np.eye(size)
    for place in range(size):
        _reflect(work[place:, place:], work[place:, place].copy())
        if place < size - 2:
            mirror = _reflect(work[place:, place + 1 :].T, work[place, place + 1 :].copy())
            if mirror is not None:
                rest = right[:, place + 1 :]
                rest -= np.outer(rest @ mirror, 2 * mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _reflect(rows: np.ndarray, column: np.ndarray) -> np.ndarray | None:
    """Mirror the rows so that ``column`` keeps only its first entry; the mirror's unit normal."""
    scale = np.abs(column).max()
    if not scale or not np.abs(column[1:]).any():
        return None
    column /= scale
    column[0] += np.copysign(np.linalg.norm(column), column[0])
    column /= np.linalg.norm(column)
    rows -= np.outer(2 * column, column @ rows)
    return column


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, largest first."""
    blocks, found = [(diagonal**2, above**2, 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        while q.size > 1:
            small = np.flatnonzero(e <= _EPS**2 * np.minimum(q[:-1], q[1:]) + _EPS**2 * moved)
            if small.size:
                cut = small[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            # A step without a shift bounds the smallest value from below; the next one shifts by that.
            q, e, rest = _step(q, e, 0.0)
            shift = (1 - 1e-10) / np.sum(1 / rest) if rest.min() > 0 else 0.0
            shifted_q, shifted_e, rest = _step(q, e, shift)
            if shift and rest.min() >= 0:
                q, e, moved = shifted_q, shifted_e, moved + shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dqds transformation, and its intermediate values: none below zero if the shift was small enough."""
    new_q, new_e, rest = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for place in range(e.size):
        rest[place] = d
        new_q[place] = total = d + e[place]
        share = q[place + 1] / total
        new_e[place] = e[place] * share
        d = d * share - shift
    rest[-1] = new_q[-1] = d
    return new_q, new_e, rest


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """A unit eigenvector of ``b^T b`` for one of its eigenvalues."""
    size, squares, ratio = diagonal.size, diagonal**2, above / diagonal[:-1]
    tiny = _EPS**2 * squares.max()
    from_top, from_bottom = np.empty(size), np.empty(size)
    lower, upper = np.empty(size - 1), np.empty(size - 1)
    s = -value
    for place in range(size - 1):
        from_top[place] = s
        pivot = s + squares[place]
        lower[place] = squares[place] * ratio[place] / (pivot if pivot else tiny)
        s = lower[place] * ratio[place] * s - value
    from_top[-1] = s
    p = squares[-1] - value
    for place in range(size - 2, -1, -1):
        from_bottom[place + 1] = p
        pivot = squares[place] * ratio[place] ** 2 + p
        share = squares[place] / (pivot if pivot else tiny)
        upper[place] = ratio[place] * share
        p = p * share - value
    from_bottom[0] = p
    twist = int(np.argmin(np.abs(from_top + from_bottom + value)))
    vector = np.zeros(size)
    vector[twist] = 1
    for place in range(twist - 1, -1, -1):
        vector[place] = -lower[place] * vector[place + 1]
    for place in range(twist, size - 1):
        vector[place + 1] = -upper[place] * vector[place]
    return vector / np.linalg.norm(vector)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the first ``count`` right singular vectors as columns.

    Vectors of values that lie close together are told apart within the space that
    they span, so the columns are orthogonal also then.
    """
    size = len(matrix)
    diagonal, above, right = bidiagonalise(matrix)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(size), np.eye(size)[:, :count]
    # Entries that rounding cannot tell from zero, kept off it: the steps divide by them.
    diagonal = np.where(np.abs(diagonal) < _EPS**2 * scale, _EPS**2 * scale, diagonal)
    values = squared_singular_values(diagonal, above)
    vectors = np.empty((size, min(count, size)))
    for place in range(vectors.shape[1]):
        first = place
        while first and values[first - 1] - values[first] <= 1e-3 * values[first - 1]:
            first -= 1
        vector = _twisted(diagonal, above, values[place])
        if first < place:
            vector = _apart(diagonal, above, values[place], vector, vectors[:, first:place])
        vectors[:, place] = vector
    return values, right @ vectors


def _apart(diagonal: np.ndarray, above: np.ndarray, value: float, vector: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Inverse iteration from ``vector``, kept at right angles to the ``known`` vectors of nearly the same value."""
    square = np.diag(diagonal**2) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    square[1:, 1:] += np.diag(above**2)
    # A little beside the value, so that the system can be solved.
    square -= np.eye(diagonal.size) * (value + 4 * _EPS * square.max())
    start = np.random.default_rng(known.shape[1]).normal(size=vector.size)
    for attempt in range(6):
        vector = vector - known @ (known.T @ vector)
        if np.linalg.norm(vector) < 1e-3 and not attempt:
            vector = start - known @ (known.T @ start)
        vector -= known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        if attempt < 5:
            vector = np.linalg.solve(square, vector)
            vector /= np.linalg.norm(vector)
    return vector
