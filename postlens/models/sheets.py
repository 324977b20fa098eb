"""Split statistics aggregated for many trees of a forest at once within a task.

On large datasets, trees that consider every feature share most of their nodes and differ only in their bootstrap
weights. The rows of a shared node are looked up once, and one matrix product aggregates them for all of its trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from postlens.models.blocks import Block, Route, Sample, Splits, bootstrap_counts

# A matrix product over this many rows fits in the CPU cache, and its counts are exact in single precision.
PRODUCT_ROWS = 512
# When rows * trees reaches this threshold, a node is aggregated per fold, once for each distinct bootstrap draw.
FOLDWISE_CELLS = 30_000


def _get_label_paths(route: Route, depth: int) -> np.ndarray:
    """Return the splits leading to each 1-based label, negated for left branches and zero-padded to ``depth``."""
    internal = np.flatnonzero(route.split)
    nodes = np.flatnonzero(route.label)
    parent, branch = np.zeros((2, len(route.split)), np.intp)
    for side, sign in enumerate((-1, 1)):
        parent[route.left[internal] + side], branch[route.left[internal] + side] = (
            internal,
            sign * route.split[internal],
        )
    nodes, paths = nodes[route.label[nodes].argsort()], np.zeros(
        (len(nodes), depth), np.int32
    )
    for level in reversed(range(route.depth)):
        paths[:, level], nodes = branch[nodes], parent[nodes]
    return paths


def _deduplicate_paths(
    paths: np.ndarray, splits: Splits
) -> tuple[list[list[int]], list[np.ndarray]]:
    """Return one path per distinct set of conditions, sorted, and the indices of all ``paths`` sharing each set."""
    conditions = np.sort(paths, axis=1)
    # Of two bounds in the same direction on one numeric feature, the later implies the earlier, which is dropped.
    signed_features = np.sign(conditions) * (splits.feature[np.abs(conditions)] + 1)
    conditions[:, :-1][signed_features[:, :-1] == signed_features[:, 1:]] = 0
    conditions.sort(axis=1)
    order = np.lexsort(conditions.T)
    starts = np.append(
        0, 1 + np.flatnonzero(np.diff(conditions[order], axis=0).any(axis=1))
    )
    unique_paths = paths[order[starts]]
    index_groups = np.split(order, starts[1:])
    path_order = np.lexsort(unique_paths.T[::-1])
    return unique_paths[path_order].tolist(), [index_groups[i] for i in path_order]


@dataclass(frozen=True)
class Sheet:
    """Unaggregated postings with one bit per split, set when the posting is above the split's threshold.

    The bitmaps are stored by split in ``above`` and by row in ``bits``. Rows are padded to fill the 64-bit words of
    ``above``. Padding rows have key 0, so they are never included in a bootstrap sample.
    """

    key: np.ndarray
    fold: np.ndarray
    target: np.ndarray
    above: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, block: Block, new_bins: np.ndarray) -> Sheet:
        """Build a sheet from ``block``, using the splits that have a nonzero entry in ``new_bins``."""
        above = block.above[np.append(0, np.flatnonzero(new_bins))]
        n_rows = 64 * block.above.shape[1]
        packed_bits = np.zeros((-(-len(above) // 8), n_rows), np.uint8)
        for split, words in enumerate(above):
            packed_bits[split // 8] |= np.unpackbits(words.view(np.uint8)) * np.uint8(
                128 >> split % 8
            )
        padded = (
            np.pad(column, (0, n_rows - len(column)))
            for column in (block.key, block.fold, block.totals[0])
        )
        return cls(*padded, above, np.ascontiguousarray(packed_bits.T))

    @classmethod
    def joined(cls, parts: Sequence[dict]) -> Sheet:
        """Concatenate several sheets, each given as a dict of its fields."""
        return cls(
            **{
                name: np.concatenate(
                    [part[name] for part in parts], int(name == "above")
                )
                for name in parts[0]
            }
        )

    def sums(
        self, splits: Splits, trees: Sequence[tuple[Route, Sample]]
    ) -> list[np.ndarray]:
        """Return each tree's bootstrap row counts and target sums above every split, with shape (labels, splits).

        Counts are stored in the real part and target sums in the imaginary part.
        """
        depth = max(1, *(route.depth for route, _ in trees))
        paths = [_get_label_paths(route, depth) for route, _ in trees]
        n_labels = list(map(len, paths))
        n_splits = len(splits.feature)
        draws = np.repeat([sample.draw for _, sample in trees], n_labels)
        held_out = np.repeat(
            [-1 if sample.held_out is None else sample.held_out for _, sample in trees],
            n_labels,
        )
        has_folds = held_out.max() >= 0
        sums = np.zeros((len(draws), n_splits), complex)
        unique_paths, index_groups = _deduplicate_paths(np.concatenate(paths), splits)
        for rows, idx in zip(self._rows_at(unique_paths), index_groups):
            if has_folds and len(rows) * len(idx) >= FOLDWISE_CELLS:
                sums[idx] = self._foldwise_sums(rows, draws[idx], held_out[idx])[
                    :, :n_splits
                ]
            elif len(rows):
                sums[idx] = self._drawn_sums(
                    rows, draws[idx], held_out[idx] if has_folds else None
                )[:, :n_splits]
        return np.split(sums, np.cumsum(n_labels)[:-1])

    def alike(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a sort order that groups rows with identical split bits, and the start offset of each group."""
        words = np.pad(self.bits, ((0, 0), (0, -self.bits.shape[1] % 2))).view(
            np.uint16
        )
        order = np.lexsort(words.T)
        return order, np.append(
            0, 1 + np.flatnonzero(np.diff(words[order], axis=0).any(axis=1))
        )

    def merged(self, splits: Splits, samples: Sequence[Sample]) -> Block:
        """Aggregate rows with identical split bits, with a column of counts and target sums per bootstrap sample."""
        order, starts = self.alike()
        key = self.key[order]
        fold = self.fold[order]
        target = self.target[order]
        counts, totals = (
            np.empty((len(samples), len(starts)), dtype) for dtype in (np.uint32, float)
        )
        for i, sample in enumerate(samples):
            weights = bootstrap_counts(key, sample.draw)
            if sample.held_out is not None:
                weights *= fold != sample.held_out
            counts[i], totals[i] = np.add.reduceat(weights, starts), np.add.reduceat(
                weights * target, starts
            )
        in_bin = np.unpackbits(self.bits[order[starts]], axis=1)
        in_bin[:, 0] = 0
        for span in splits.spans.values():
            in_bin[:, span][:, :-1] -= in_bin[:, span][:, 1:]
        placeholder_folds = np.zeros(len(starts), np.uint8)
        return Block.of(
            splits,
            *in_bin.nonzero(),
            key=None,
            fold=placeholder_folds,
            count=counts,
            totals=totals,
        )

    def _rows_at(self, paths: Sequence[list[int]]) -> Iterator[np.ndarray]:
        """Yield the row indices matching each path, reusing the masks of the prefix shared with the previous path."""
        prev_path = [None] * len(paths[0])
        masks = np.repeat(self.above[:1], len(prev_path) + 1, axis=0)
        for path in paths:
            prefix_len = next(
                level for level, branch in enumerate(path) if branch != prev_path[level]
            )
            for level, branch in enumerate(path[prefix_len:], prefix_len):
                mask = np.bitwise_and(
                    masks[level], self.above[abs(branch)], out=masks[level + 1]
                )
                if branch < 0:
                    mask ^= masks[level]
            (word_indices,), prev_path = (mask != 0).nonzero(), path
            (bit_indices,) = (
                np.unpackbits(mask[word_indices].view(np.uint8)).view(bool).nonzero()
            )
            yield (word_indices << 6)[bit_indices >> 6] | (bit_indices & 63)

    def _foldwise_sums(
        self, rows: np.ndarray, draws: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`_drawn_sums` by combining partial sums for each fold and distinct bootstrap draw."""
        (unique_draws, inverse), folds = (
            np.unique(draws, return_inverse=True),
            self.fold[rows],
        )
        return sum(
            self._drawn_sums(rows.compress(folds == fold), unique_draws, None)[inverse]
            * (held_out != fold)[:, None]
            for fold in range(int(folds.max()) + 1)
        )

    def _drawn_sums(
        self, rows: np.ndarray, draws: np.ndarray, held_out: np.ndarray | None
    ) -> np.ndarray:
        """Return bootstrap-weighted sums of ``rows``, shaped (draws, bits), excluding each draw's ``held_out`` fold."""
        sums = np.zeros((len(draws), 8 * self.bits.shape[1]), complex)
        counts, totals = sums.real, sums.imag
        for start in range(0, len(rows), PRODUCT_ROWS):
            batch = rows[start : start + PRODUCT_ROWS]
            weights = bootstrap_counts(self.key[batch], draws[:, None])
            if held_out is not None:
                weights *= self.fold[batch] != held_out[:, None]
            above = (
                np.unpackbits(self.bits.take(batch, axis=0))
                .reshape(len(batch), -1)
                .astype(np.float32)
            )
            weights = weights.astype(np.float32)
            counts += weights @ above
            totals += (weights * self.target[batch]) @ above.astype(float)
        return sums
