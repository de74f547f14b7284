"""Vectorised tree inference on a batch of readouts. ``x`` has shape (n_inputs, n_readouts); NaN means missing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees stored as arrays indexed by node. ``feature`` is a row index into ``x``; a leaf's children point to itself."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every readout, one array per tree."""
        n_readouts = x.shape[1]
        # NaN compares false and so goes right. Splits that send missing values left read a copy with NaN set to -inf.
        flat_values = np.concatenate([x, np.where(np.isnan(x), -np.inf, x)]).ravel()
        row_offsets = (self.feature + self.missing_left * len(x)) * n_readouts
        children = np.column_stack([self.right, self.left]).ravel()
        readout_indices = np.arange(n_readouts)
        for root, depth in zip(self.roots, self.depths):
            node = np.full(n_readouts, root)
            for _ in range(depth):
                node = children[
                    2 * node
                    + (
                        flat_values[row_offsets[node] + readout_indices]
                        <= self.threshold[node]
                    )
                ]
            yield node

    def margins(self, x: np.ndarray) -> np.ndarray:
        return sum(self.value[leaf] for leaf in self.leaves(x))

    def shapley(self, x: np.ndarray) -> np.ndarray:
        """Compute exact path-dependent Shapley values, with the same shape as ``x``.

        Each leaf is a cooperative game over the inputs on its path. Its value is weighted by one factor per input: a
        0/1 indicator that the readout follows the path if the input is known, or the path's cover fraction if not.
        Readouts that deviate from the path on the same inputs get the same contributions, so each leaf is evaluated
        once per mismatch bitmask.
        """
        shapley_values = np.zeros_like(x)
        points, weights = np.polynomial.legendre.leggauss(self.depths.max() // 2 + 1)
        quadrature = ((points + 1) / 2, weights / 2)
        for root in self.roots:
            stack = [(root, {}, np.zeros(x.shape[1], dtype=np.int64))]
            while stack:
                node, cover_fractions, mismatch_masks = stack.pop()
                if self.left[node] != node:
                    stack.extend(
                        self._branches(x, node, cover_fractions, mismatch_masks)
                    )
                elif cover_fractions:
                    patterns, pattern_indices = _distinct_patterns(
                        mismatch_masks, len(cover_fractions)
                    )
                    contributions = self.value[node] * _leaf_shapley_values(
                        np.array([*cover_fractions.values()]), patterns, *quadrature
                    )
                    for feature, contribution in zip(cover_fractions, contributions):
                        shapley_values[feature] += contribution[pattern_indices]
        return shapley_values

    def _branches(
        self,
        x: np.ndarray,
        node: int,
        cover_fractions: dict[int, float],
        mismatch_masks: np.ndarray,
    ):
        """Yield each child with its path's cover fraction per input and each readout's bitmask of mismatched inputs."""
        feature = self.feature[node]
        left = self.left[node]
        right = self.right[node]
        values = x[feature]
        threshold = self.threshold[node]
        goes_left = (
            ~(values > threshold) if self.missing_left[node] else values <= threshold
        )
        feature_bit = 1 << [*cover_fractions, feature].index(feature)
        for child, is_mismatch in ((left, ~goes_left), (right, goes_left)):
            fraction = (
                cover_fractions.get(feature, 1.0) * self.cover[child] / self.cover[node]
            )
            yield child, {
                **cover_fractions,
                feature: fraction,
            }, mismatch_masks | is_mismatch * feature_bit


def _distinct_patterns(
    patterns: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if 1 << n_bits <= len(patterns):
        return np.arange(1 << n_bits), patterns
    return np.unique(patterns, return_inverse=True)


def _leaf_shapley_values(
    cover_fractions: np.ndarray,
    patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley value of each input (row) under each mismatch pattern (column), for a leaf of value 1.

    By Owen's multilinear extension (1972) it is the input's gain times the integral, along the diagonal from unknown
    to known, of the other inputs' factors. That is a polynomial, which Gauss-Legendre quadrature integrates exactly.
    """
    follows_path = 1 - (patterns >> np.arange(len(cover_fractions))[:, None] & 1)
    gain = follows_path - cover_fractions[:, None]
    factors = cover_fractions[:, None] + points[:, None, None] * gain
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return gain * (weights[:, None, None] * leave_one_out_products).sum(axis=0)
