"""The eigenvalues and eigenvectors of a scatter matrix, kept current one vector at a time.

Adding a vector to a set changes its scatter (the sum of the outer products of the centred
vectors) by one outer product. The eigenvalues then move to the roots of a secular equation
with a pole at each old eigenvalue, and the eigenvectors turn by a matrix known from the
roots. Directions that the new vector does not touch, and all but one direction of each group
of equal eigenvalues, stay as they are and leave the equation first (deflation).
"""

from __future__ import annotations

import numpy as np

#: Parts below this share of the largest eigenvalue count as zero.
NEGLIGIBLE = 1e-14


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of ``1 + sum(weights / (poles - x)) = 0``, as differences ``poles[j] - root[i]`` in row i.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies behind each pole.
    Every step fits the two nearest poles and a constant to the equation; where that leaves the
    interval known to hold the root, the interval is halved instead.
    """
    total = weights.sum()
    following = np.append(poles[1:], poles[-1] + total)
    gaps = following - poles
    # Differences are kept from the nearer pole, as those from far ones lose digits.
    middle = 1.0 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    left = middle >= 0
    left[-1] = True
    from_origin = poles - np.where(left, poles, following)[:, None]
    low = np.where(left, 0.0, -gaps / 2)
    high = np.where(left, np.where(np.arange(len(poles)) < len(poles) - 1, gaps / 2, gaps), 0.0)
    shift = (low + high) / 2
    behind = np.tri(len(poles))
    for _ in range(60):
        apart = from_origin - shift[:, None]
        terms = weights / apart
        value = 1.0 + terms.sum(axis=1)
        found = np.abs(value) <= 1e-13 * (1.0 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        high = np.where(value >= 0, shift, high)
        low = np.where(value < 0, shift, low)
        slopes = terms / apart
        slope = slopes.sum(axis=1)
        slope_left = np.einsum("ij,ij->i", slopes, behind)
        near, far = np.diagonal(apart), np.diagonal(apart) + gaps
        a = (near + far) * value - near * far * slope
        b = near * far * value
        c = value - near * slope_left - far * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = shift + step
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        shift = np.where(found, shift, moved)
    return from_origin - shift[:, None]


class Spectrum:
    """Count, sum, and eigendecomposition of the scatter of the vectors added so far."""

    def __init__(self, dimensions: int):
        self.count = 0
        self.sums = np.zeros(dimensions, np.int64)
        self.values = np.zeros(dimensions)
        self.basis = np.eye(dimensions)

    def add(self, vector: np.ndarray) -> None:
        """Add one vector of whole numbers."""
        if self.count:
            centred = vector - self.sums / self.count
            self.add_outer_product(centred * np.sqrt(self.count / (self.count + 1)))
        self.sums += vector
        self.count += 1

    def merge(self, other: Spectrum) -> None:
        """Add another set: one outer product for each of its directions, one for the distance of the means."""
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self.add_outer_product(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, direction in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self.add_outer_product(direction * np.sqrt(value))
        self.sums += other.sums
        self.count += other.count

    def add_outer_product(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        parts = vector @ self.basis
        size = parts @ parts
        if size == 0:
            return
        least = NEGLIGIBLE * (self.values[-1] + size)
        equal = np.diff(self.values) <= least
        if equal.any():
            self._gather(parts, equal)
        # A part matters if its product with the vector's length does.
        moving = np.abs(parts) * np.sqrt(size) > least
        if moving.all():
            moving = slice(None)
        poles, weights = self.values[moving], parts[moving] ** 2
        apart = _secular_roots(poles, weights)
        # Weights for which the roots found are exact keep the eigenvectors at right angles.
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs(np.prod(apart / between.T, axis=0)))
        turn = np.copysign(exact, parts[moving]) / apart
        turn /= np.sqrt(np.einsum("ij,ij->i", turn, turn))[:, None]
        self.values[moving] = poles - np.diagonal(apart)
        self.basis[:, moving] = self.basis[:, moving] @ turn.T
        if not isinstance(moving, slice):
            order = np.argsort(self.values, kind="stable")
            self.values, self.basis = self.values[order], np.ascontiguousarray(self.basis[:, order])

    def _gather(self, parts: np.ndarray, equal: np.ndarray) -> None:
        """Turn the directions of each group of equal eigenvalues so that one of them holds the group's whole part."""
        bounds = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
        for start, end in bounds.reshape(-1, 2):
            group = slice(start, end + 1)
            length = np.linalg.norm(parts[group])
            mirror = parts[group].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            square = mirror @ mirror
            if square > 0:
                self.basis[:, group] -= np.outer(self.basis[:, group] @ mirror, mirror * (2 / square))
                parts[group] = 0.0
                parts[end] = -np.copysign(length, mirror[-1])
