"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST).

The integral of the resolvent around an interval projects any block of vectors onto the eigenvectors
whose values lie inside. A quadrature needs one complex solve per node. Rayleigh-Ritz in the
projected space separates the eigenpairs, and the inertia of shifted matrices says how many there must be.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Quadrature nodes on the upper half circle, and eigenvalues that an interval holds at most.
NODES = 16
PER_INTERVAL = 6
ROUNDS = 200


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    left = matrix.copy()
    for k in range(len(left) - 2):
        normal = left[k + 1:, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        if length:
            normal /= length
            left[k + 1:] -= 2 * np.outer(normal, normal @ left[k + 1:])
            left[:, k + 1:] -= 2 * np.outer(left[:, k + 1:] @ normal, normal)
    return np.diag(left).copy(), np.diag(left, 1).copy()


def counter_above(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues above a shift: the positive pivots of the shifted matrix."""
    diagonal, beside = tridiagonal(matrix)
    squares = np.concatenate([[0.0], beside ** 2]).tolist()
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps

    def above(shift: float) -> int:
        count, pivot = 0, 1.0
        for value, square in zip(diagonal.tolist(), squares):
            pivot = value - shift - square / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            count += pivot > 0
        return count

    return above


def leading_intervals(above: Callable[[float], int], low: float, high: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down, with the number of eigenvalues in each, that hold at least ``wanted`` together."""
    open_parts, taken, found = [(low, high)], [], 0
    while open_parts and found < wanted:
        a, b = open_parts.pop()
        inside = above(a) - above(b)
        if inside > PER_INTERVAL and b - a > 1e-10 * (high - low):
            # Cut in a gap, the wider the better: a value near the cut would take long to tell apart.
            cuts = [(a + (b - a) * share, (b - a) * gap) for gap in (0.05, 0.01, 0.001, 0.0) for share in np.linspace(0.25, 0.75, 21)]
            cut = next(c for c, gap in cuts if above(c - gap) == above(c + gap))
            open_parts += [(a, cut), (cut, b)]
        elif inside:
            taken.append((a, b, inside))
            found += inside
    return taken


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with values between ``low`` and ``high``, vectors as columns."""
    centre, radius, size = (low + high) / 2, (high - low) / 2, np.linalg.norm(matrix)
    turns = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    shifted = [(centre + radius * turn) * np.eye(len(matrix)) - matrix for turn in turns]
    block = np.random.default_rng(7).standard_normal((len(matrix), min(len(matrix), count + count // 2 + 4)))
    best = np.inf
    for _ in range(ROUNDS):
        # The lower half circle gives the complex conjugates, so the real parts are enough.
        projected = sum((radius * turn * np.linalg.solve(part, block)).real for turn, part in zip(turns, shifted)) / NODES
        basis = np.linalg.qr(projected)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        within = (values > low) & (values <= high)
        found = within & (errors <= 1e-9 * size)
        worst = errors[found].max(initial=0.0)
        if found.sum() == count and (worst <= 1e-15 * size or worst >= best / 2):
            return values[found], block[:, found]
        best = worst if found.sum() == count else np.inf
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, found {found.sum()}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues (all, if fewer) in falling order, and their unit vectors as rows."""
    wanted = min(wanted, len(matrix))
    reach = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if not reach:
        return np.zeros(wanted), np.eye(len(matrix))[:wanted]
    parts = [eigenpairs_within(matrix, *part) for part in leading_intervals(counter_above(matrix), -1.01 * reach, 1.01 * reach, wanted)]
    values, vectors = np.concatenate([v for v, _ in parts]), np.concatenate([v.T for _, v in parts])
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[order]
