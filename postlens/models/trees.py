"""Regression trees as arrays, for walking them inside tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Walking this many (tree, row) pairs at a time keeps the work inside the processor's cache.
WALKS_PER_STEP = 16_384


@dataclass(frozen=True)
class Trees:
    """The nodes of several trees. ``children`` has a left and a right entry for each; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    n_rows: np.ndarray
    value: np.ndarray

    @cached_property
    def depths(self) -> np.ndarray:
        """The depth of each tree."""
        depths = np.zeros(len(self.roots), int)
        nodes = self.roots
        tree = np.arange(len(self.roots))
        while (is_inner := self.children[nodes, 0] != nodes).any():
            depths[tree[is_inner]] += 1
            nodes = self.children[nodes[is_inner]].ravel()
            tree = tree[is_inner].repeat(2)
        return depths

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """For each row of ``inputs``, the mean value of the leaves that it reaches.

        All rows walk a few trees before the next are read, as a large forest does not fit the processor's cache.
        """
        by_feature = np.asfortranarray(inputs)
        total = np.zeros(len(inputs))
        has_gaps = np.isnan(inputs).any()
        n_trees = max(1, WALKS_PER_STEP // max(1, len(inputs)))
        for first in range(0, len(self.roots), n_trees):
            for values in self.value[
                self.leaves(by_feature, slice(first, first + n_trees), has_gaps)
            ]:
                total += values
        return total / len(self.roots)

    def leaves(self, inputs: np.ndarray, trees: slice, has_gaps: bool) -> np.ndarray:
        """The leaf that each row reaches, as ``trees`` by rows. NaN follows the larger child, the right one on ties."""
        flat = inputs.ravel("F")
        rows = np.arange(len(inputs))
        at = np.repeat(self.roots[trees, None], len(inputs), axis=1)
        for _ in range(self.depths[trees].max()):
            # No position is out of range, and NumPy takes much longer to check that than to wrap it.
            values = flat.take(
                self.feature.take(at, mode="wrap") * len(rows) + rows, mode="wrap"
            )
            goes_right = values > self.threshold.take(at, mode="wrap")
            if has_gaps:
                gaps = np.flatnonzero(np.isnan(values))
                left_rows, right_rows = self.n_rows[self.children[at.take(gaps)].T]
                goes_right.put(gaps, left_rows <= right_rows)
            at = self.children.take(2 * at + goes_right, mode="wrap")
        return at
