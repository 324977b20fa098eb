"""Compact blocks of binned training rows, and the per-node histograms that a task computes from each block."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Up to this depth, evaluating every node with 64-row bitmasks is cheaper than traversing the tree row by row.
_MASKED_LEVELS = 9
# Maps 16 random bits to a row's bootstrap count, using the quantiles of a Poisson distribution with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def bootstrap_counts(keys: np.ndarray, seeds: np.ndarray | np.uint64) -> np.ndarray:
    """Return the Poisson bootstrap counts for the given row ``keys`` and sample ``seeds``. Seeds must be odd."""
    hashes = keys * seeds
    hashes >>= np.uint64(48)
    return _POISSON_LOOKUP.take(hashes.view(np.int64), mode="wrap")


@dataclass(frozen=True)
class Splits:
    """Candidate splits, each defined by a ``feature`` index and a ``threshold``. Split 0 matches all rows.

    A value is assigned to the bin of the highest threshold it exceeds. Values that exceed no threshold, such as an
    indicator equal to 0, have no bin and add no cost.
    """

    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    spans: dict[str, slice]

    @classmethod
    def of(
        cls, features: Sequence[str], thresholds: Mapping[str, Sequence[float]]
    ) -> Splits:
        """Build a span of splits from each numeric feature's ascending ``thresholds``, and one split per indicator."""
        edges = [[-np.inf], *(thresholds.get(name, [0.5]) for name in features)]
        sizes = list(map(len, edges))
        offsets = np.cumsum(sizes).tolist()
        spans = {
            name: slice(*offsets[i : i + 2])
            for i, name in enumerate(features)
            if name in thresholds
        }
        return cls(
            tuple(features),
            np.repeat([0, *range(len(features))], sizes),
            np.concatenate(edges),
            spans,
        )

    def numbers_in(self, subset: Splits) -> np.ndarray:
        """Map each split to its index in ``subset``, or to 0 if ``subset`` excludes its feature."""
        in_subset = np.isin(self.features, subset.features)[self.feature]
        in_subset[0] = False
        return np.cumsum(in_subset) * in_subset

    def accumulate(
        self, bin_values: np.ndarray, ufunc: np.ufunc = np.add
    ) -> np.ndarray:
        """Accumulate per-bin values in place along the first axis, giving the aggregate above each threshold."""
        for span in self.spans.values():
            bin_values[span] = ufunc.accumulate(bin_values[span][::-1])[::-1]
        return bin_values


@dataclass(frozen=True)
class Sample:
    """A tree's training sample: all rows outside the ``held_out`` fold, bootstrapped if the odd seed ``draw`` is set.

    ``column`` selects the block's target totals to fit, and the matching counts if there are several count columns.
    """

    held_out: int | None = None
    draw: np.uint64 | None = None
    column: int = 0


@dataclass(frozen=True)
class Route:
    """An array-encoded tree that maps each row to a ``label``. A right child is stored after its ``left`` sibling.

    A leaf uses split 0, which sends all rows right, and is its own right child.
    """

    split: np.ndarray
    left: np.ndarray
    label: np.ndarray
    depth: int

    @classmethod
    def both_sides(cls, split: int) -> Route:
        """Build a decision stump that assigns label 2 to rows above ``split`` and label 1 to the rest."""
        return cls(
            np.array([split, 0, 0]),
            np.array([1, 0, 1]),
            np.array([0, 1, 2], np.uint8),
            1,
        )

    @cached_property
    def labels_all(self) -> bool:
        """Whether every leaf has a non-zero label."""
        return bool(self.label[self.split == 0].all())

    @cached_property
    def top(self) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """The levels evaluated with bitmasks, and a lookup from each path through them to the node it reaches.

        Bit k of a path is the branch taken at level k. Each level lists the previous level's children that lead to a
        non-zero label, along with their splits.
        """
        is_active = self.label != 0
        for _ in range(self.depth):
            is_active |= (self.split > 0) & (
                is_active[self.left] | is_active[self.left + 1]
            )
        children = np.stack((self.left + (self.split == 0), self.left + 1)).astype(
            np.intp
        )
        levels = []
        nodes = np.zeros(1, np.intp)
        path_to_node = np.zeros(1, np.intp)
        for _ in range(min(self.depth, _MASKED_LEVELS)):
            active_idx = np.flatnonzero(is_active[nodes])
            levels.append((active_idx, self.split[nodes[active_idx]]))
            nodes = children[:, nodes[active_idx]].ravel()
            path_to_node = children[:, path_to_node].ravel()
        return levels, path_to_node


@dataclass(frozen=True)
class Block:
    """A block of binned rows, each representing ``count`` postings whose targets sum to ``totals``.

    Rows are sorted by descending number of bins, so ``layers[k]``, the k-th bin of every row that has one, needs no
    padding. ``above`` is a bitmap with one bit per split and row. ``key`` is the row hash used for bootstrap sampling.
    """

    key: np.ndarray | None
    fold: np.ndarray
    count: np.ndarray
    totals: np.ndarray
    layers: list[np.ndarray]
    above: np.ndarray

    @classmethod
    def of(
        cls,
        splits: Splits,
        rows: np.ndarray,
        bins: np.ndarray,
        **columns: np.ndarray | None,
    ) -> Block:
        """Build a block from ``columns`` and sparse bin assignments, where row ``rows[i]`` is in bin ``bins[i]``."""
        n_rows = len(columns["fold"])
        n_splits = len(splits.feature)
        lengths = np.bincount(rows, minlength=n_rows)
        order = np.argsort(-lengths, kind="stable")
        offsets, bins = (np.cumsum(lengths) - lengths)[order], bins[
            np.argsort(rows, kind="stable")
        ]
        layers = [
            bins[offsets[: np.count_nonzero(lengths > k)] + k]
            for k in range(lengths.max())
        ]
        above = np.zeros((n_splits, math.ceil(n_rows / 64)), np.uint64)
        row_idx = np.arange(n_rows)
        bitmap = above.view(np.uint8)
        masks = (128 >> row_idx % 8).astype(np.uint8)
        bitmap[0] = 255
        for layer in layers:
            np.add.at(
                bitmap.ravel(),
                layer * bitmap.shape[1] + (row_idx[: len(layer)] >> 3),
                masks[: len(layer)],
            )
        return cls(
            **{
                name: None if column is None else column.take(order, -1)
                for name, column in columns.items()
            },
            layers=[layer.astype(np.min_scalar_type(n_splits)) for layer in layers],
            above=splits.accumulate(above, np.bitwise_or),
        )

    def select(self, splits: Splits, bin_mapping: np.ndarray) -> Block:
        """Project the block onto a subset of splits. ``bin_mapping`` gives each bin's new index, or 0 to drop it."""
        rows = np.concatenate([np.arange(len(layer)) for layer in [[], *self.layers]])
        bins = bin_mapping[np.concatenate([rows[:0], *self.layers])]
        columns = {
            "key": self.key,
            "fold": self.fold,
            "count": self.count,
            "totals": self.totals,
        }
        return Block.of(splits, rows[bins > 0], bins[bins > 0], **columns)

    def labels(self, route: Route) -> np.ndarray:
        """Return the label of the leaf that each row reaches."""
        n_rows, (levels, path_to_node) = len(self.fold), route.top
        child_masks = self.above[:1]
        path = np.zeros(n_rows, np.uint8)
        for level, (active_idx, split) in enumerate(levels):
            left, right = branch_masks = np.empty(
                (2, len(active_idx), self.above.shape[1]), np.uint64
            )
            child_masks.take(active_idx, axis=0, out=left, mode="clip")
            self.above.take(split, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            child_masks = branch_masks.reshape(-1, self.above.shape[1])
            goes_right = np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=n_rows
            )
            path = path + goes_right * np.min_scalar_type(2**level).type(2**level)
        if route.depth == len(levels):
            return route.label[path_to_node].take(path, mode="wrap")
        # Below the bitmask levels, advance one level at a time by looking up each row's bit for its current split.
        bitmap = self.above.view(np.uint8)
        nodes = path_to_node.take(path)
        byte_idx = np.arange(n_rows) >> 3
        masks = np.tile(128 >> np.arange(8, dtype=np.uint8), bitmap.shape[1])[:n_rows]
        offsets = route.split.astype(np.intp) * bitmap.shape[1]
        left = route.left.astype(np.intp)
        for _ in range(len(levels), route.depth):
            nodes = left.take(nodes) + (
                bitmap.take(offsets.take(nodes) + byte_idx) & masks > 0
            )
        return route.label.take(nodes)

    def add_sums(self, sums: np.ndarray, route: Route, sample: Sample) -> None:
        """Aggregate the sample into ``sums`` by label and bin: counts in the real part, targets in the imaginary part.

        Labels start at 1, and rows with label 0 are skipped. Bin 0 gets the per-label totals only if no leaf has
        label 0.
        """
        labels = self.labels(route)
        rows = slice(None)
        weights = 1.0
        if (
            not route.labels_all
            or sample.held_out is not None
            or sample.draw is not None
        ):
            has_label = labels > 0
            rows = np.flatnonzero(
                has_label
                if sample.held_out is None
                else has_label & (self.fold != sample.held_out)
            )
        if sample.draw is not None:
            weights = bootstrap_counts(self.key.take(rows), sample.draw)
            in_bag_idx = np.flatnonzero(weights > 0)
            rows = rows.take(in_bag_idx)
            weights = weights.take(in_bag_idx).astype(float)
        offsets = (labels[rows].astype(np.intp) - 1) * sums.shape[1]
        values = np.empty(len(offsets), complex)
        np.multiply(
            (self.count[sample.column] if self.count.ndim > 1 else self.count)[rows],
            weights,
            out=values.real,
        )
        np.multiply(self.totals[sample.column][rows], weights, out=values.imag)
        if route.labels_all:
            np.add.at(sums.ravel(), offsets, values)
        for flat_idx in self._cells(rows, offsets):
            np.add.at(sums.ravel(), flat_idx, values[: len(flat_idx)])

    def _cells(
        self, rows: np.ndarray | slice, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        lengths = list(map(len, self.layers))
        for layer, n in zip(
            self.layers,
            lengths if isinstance(rows, slice) else rows.searchsorted(lengths).tolist(),
        ):
            if n:
                yield offsets[:n] + (
                    layer if n == len(layer) else layer.take(rows[:n], mode="wrap")
                )
