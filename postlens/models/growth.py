"""Random forests and gradient-boosted trees, grown level by level from histograms that Spark aggregates over all rows.

Under squared error, a split's gain depends only on the row count and target sum on each side. Only the smaller child
of a split is aggregated; its sibling is derived from the parent by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import Semaphore

import numpy as np
import pyarrow as pa
from pyspark import RDD

from postlens.models.binned import (
    BLOCK_STORAGE_LEVEL,
    BinnedRows,
    SumRequest,
    SumFunction,
    block_sums,
    sheet_sums,
    sum_by_node,
)
from postlens.models.blocks import Block, Route, Sample, Splits
from postlens.models.node_table import TreeEnsemble
from postlens.models.sheets import Sheet
from postlens.models.specs import Boosting, Forest
from postlens.session import run_in_parallel

# Forest trees are trained in batches sized to keep one level's histogram entries, at 16 bytes each, within 64 MB.
LEVEL_SUMS = 2**22
# Boosting persists residuals after this many trees. In between, each pass subtracts the newer trees' predictions.
STORED_EVERY = 5
CHECKPOINT_EVERY = 50
# One pass for a batch of trees uses all cores. A second fills its idle time; more would only hold histograms in memory.
PARALLEL_FORESTS = 2
# Sheet aggregation costs the same whether or not a row exceeds a split, so blocks are cheaper above this many splits.
SHEET_SPLITS = 256
# Forests merge rows with identical bins if that leaves at most this fraction of the rows.
MERGED_SHARE = 0.25
# Each merged row takes 12 bytes per tree, so batches of trees are sized to keep a merged partition within 48 MB.
MERGED_CELLS = 2**22
_NO_NODES = np.zeros(0, np.intp)


class _Tree:
    """A tree being trained, with nodes indexed in level order. ``scale`` multiplies the targets when computing gains.

    At the current level, it needs histograms for the ``smaller`` child of each of the ``parents``, and for the nodes
    in ``alone``, whose parent histograms are unavailable.
    """

    def __init__(
        self,
        splits: Splits,
        spec: Forest,
        sample: Sample,
        seed: Sequence[int],
        min_gain: float = 0,
        scale: float = 1,
    ) -> None:
        self.splits = splits
        self.spec = spec
        self.sample = sample
        self.min_gain = min_gain
        self.scale = scale
        self.random = np.random.default_rng(seed)
        self.levels = []
        self.earlier = None
        self.alone = np.zeros(1, np.intp)
        self.smaller = _NO_NODES
        self.parents = 0

    def narrowed(self, splits: Splits, split_mapping: np.ndarray) -> _Tree:
        """Warm-start a new tree on the same sample, restricted to the subset ``splits``.

        The best split overall is also the best in any subset containing it, so only nodes whose split was dropped are
        regrown.
        """
        tree = _Tree(splits, self.spec, self.sample, [0])
        tree.earlier = self.levels, split_mapping
        tree._add_level(self.levels[0]["sums"], np.zeros(1, np.intp))
        if not tree.is_growing:
            tree._descend(_NO_NODES)
        return tree

    def draw_sample(self) -> None:
        self.sample = replace(
            self.sample,
            draw=self.random.integers(2**64, dtype=np.uint64) | np.uint64(1),
        )

    def column(self, name: str) -> np.ndarray:
        return np.concatenate([level[name] for level in self.levels])

    def route(self, labels: np.ndarray) -> Route:
        """Return the current tree as a :class:`Route`, treating its deepest nodes as leaves."""
        split = self.column("split")
        split[-len(self.levels[-1]["split"]) :] = 0
        left = np.where(split > 0, 2 * np.cumsum(split > 0), np.arange(len(split))) - 1
        return Route(split, left.astype(np.int32), labels, len(self.levels) - 1)

    def request(self) -> tuple[Route, Sample]:
        """Return the route and sample for the next histogram aggregation."""
        if not self.levels:
            return Route(*np.array([[0], [-1], [1]], np.int32), 0), self.sample
        pending_nodes = np.append(self.alone, self.smaller)
        labels = np.zeros(
            len(self.column("split")), np.min_scalar_type(len(pending_nodes))
        )
        labels[pending_nodes - len(self.levels[-1]["split"])] = (
            np.arange(len(pending_nodes)) + 1
        )
        return self.route(labels), self.sample

    def grow(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the current level's nodes to minimize squared error, using the requested ``histograms``.

        Returns the indices of the evaluated nodes within their level, and the histogram of each.
        """
        nodes = np.concatenate((self.alone, self.smaller, self.smaller ^ 1))
        sums = np.concatenate(
            (histograms, self.parents - histograms[len(self.alone) :])
        )
        if not self.levels:
            self._add_level(sums[:, 0].copy(), _NO_NODES)
        level = self.levels[-1]
        sums[:, 0] = level["sums"][nodes]
        gains, n_rows = self.gains(sums), sums[:, 0].real
        best = gains.argmax(axis=1)
        gain = gains.max(axis=1)
        is_split = (
            (gain > 0)
            & (gain >= self.min_gain * n_rows)
            & (n_rows >= self.spec.min_split_rows)
        )
        inner, best, self.parents = nodes[is_split], best[is_split], sums[is_split]
        level["split"][inner], level["gain"][inner], level["right"][inner] = (
            best,
            gain[is_split],
            sums[is_split, best],
        )
        self._descend(inner)
        return nodes, sums

    @property
    def is_growing(self) -> bool:
        return len(self.alone) + len(self.smaller) > 0

    @property
    def means(self) -> np.ndarray:
        sums = self.column("sums")
        return sums.imag / sums.real

    @property
    def feature_gains(self) -> np.ndarray:
        return np.bincount(
            self.splits.feature[self.column("split")],
            self.column("gain"),
            len(self.splits.features),
        )

    def _descend(self, newly_split: np.ndarray) -> None:
        """Add child levels until one needs histograms or the tree is complete."""
        while (is_split := (level := self.levels[-1])["split"] > 0).any():
            sums = np.column_stack((level["sums"] - level["right"], level["right"]))[
                is_split
            ]
            self._add_level(
                sums.ravel(),
                np.add.outer(level["earlier_left"][is_split], [0, 1]).ravel(),
            )
            pair_idx = np.cumsum(is_split)[newly_split] - 1
            self.smaller = 2 * pair_idx + sums.real[pair_idx].argmin(axis=1)
            if self.is_growing and len(self.levels) <= self.spec.depth_limit:
                return
        self.alone, self.smaller, self.parents, self.earlier = (
            _NO_NODES,
            _NO_NODES,
            0,
            None,
        )

    def _add_level(self, sums: np.ndarray, old_idx: np.ndarray) -> None:
        """Append a level, reusing still-available splits for nodes that exist in the old tree (``old_idx >= 0``)."""
        level = {
            key: np.zeros(len(sums), dtype)
            for key, dtype in (("split", "i4"), ("gain", "f8"), ("right", "c16"))
        }
        level.update(
            sums=sums,
            depth=level["split"] + len(self.levels),
            earlier_left=level["split"] - 2,
        )
        self.alone = nodes = np.flatnonzero(old_idx >= 0)
        if len(nodes):
            old_levels, split_mapping = self.earlier
            old = old_levels[len(self.levels)]
            old_split = old["split"][old_idx[nodes]]
            level["split"][nodes], is_reusable = (
                split_mapping[old_split],
                split_mapping[old_split] > 0,
            )
            self.alone, reused = (
                nodes[(old_split > 0) & ~is_reusable],
                nodes[is_reusable],
            )
            level["gain"][reused], level["right"][reused] = (
                old["gain"][old_idx[reused]],
                old["right"][old_idx[reused]],
            )
            level["earlier_left"][reused] = (
                2 * np.cumsum(old["split"] > 0)[old_idx[reused]] - 2
            )
        self.levels.append(level)

    def gains(self, sums: np.ndarray) -> np.ndarray:
        n_right = sums.real.copy()
        sum_right = sums.imag.copy()
        n_left = n_right[:, :1] - n_right
        sum_left = sum_right[:, :1] - sum_right
        is_valid = np.minimum(n_left, n_right) >= self.spec.min_leaf_rows
        n_features = len(self.splits.features)
        if (n_sampled := self.spec.features_tried(n_features)) < n_features:
            is_valid &= (
                self.random.random((len(sums), n_features)).argsort() < n_sampled
            )[:, self.splits.feature]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (sum_left / n_left - sum_right / n_right) ** 2
                * (n_left * n_right)
                * (self.scale**2 / n_right[:, :1])
            )
        return np.where(is_valid, gains, 0)


def _validate_spec(spec: Forest | Boosting) -> None:
    if spec.n_trees < 1 or spec.min_leaf_rows < 1 or spec.max_depth < 0:
        raise ValueError(
            f"Trees need a count and a least leaf size from 1 up, and a depth from 0 up: {spec}"
        )
    if isinstance(spec, Boosting) and (
        not 0 < spec.learning_rate <= 2 or spec.min_gain < 0
    ):
        raise ValueError(
            f"Boosting needs a learning rate above 0 and at most 2, and a least gain from 0 up: {spec}"
        )


def _build_ensemble(
    trees: Sequence[_Tree], values: Sequence[np.ndarray], gains: np.ndarray
) -> TreeEnsemble:
    splits = trees[0].splits
    tree_tables = []
    offset = 0
    for tree_no, (tree, value) in enumerate(zip(trees, values)):
        route = tree.route(value)
        n_rows = tree.column("sums").real.astype(np.int64)
        node_id = offset + np.arange(len(value))
        is_leaf = route.split == 0
        tree_tables.append(
            {
                "node_id": node_id,
                "tree_no": np.full(len(value), tree_no, np.int32),
                "node_depth": tree.column("depth"),
                "is_leaf": is_leaf,
                "feature": np.where(is_leaf, 0, splits.feature[route.split] + 1),
                "threshold": np.where(is_leaf, 0, splits.threshold[route.split]),
                "left_id": np.where(is_leaf, node_id, offset + route.left),
                "right_id": np.where(is_leaf, node_id, offset + route.left + 1),
                "n_rows": n_rows,
                "log_value": value,
                "parent_rows": np.append(n_rows[0], n_rows[~is_leaf].repeat(2)),
            }
        )
        offset += len(value)
    nodes = {
        name: np.concatenate([table[name] for table in tree_tables])
        for name in tree_tables[0]
    }
    nodes["feature"] = pa.array(["", *splits.features]).take(nodes["feature"])
    return TreeEnsemble(
        splits.features, pa.table(nodes), (gains / (gains.sum() or 1)).tolist()
    )


def _complete(trees: Sequence[_Tree], blocks: RDD, summing: SumFunction) -> None:
    """Grow ``trees`` in shared passes. To use idle cores, replicate partitions and divide the trees among replicas."""
    n_replicas = max(
        1,
        min(blocks.context.defaultParallelism // blocks.getNumPartitions(), len(trees)),
    )
    replicated_rdd = blocks.context.union([blocks] * n_replicas)
    while requests := {
        i: tree.request() for i, tree in enumerate(trees) if tree.is_growing
    }:
        for i, sums in sum_by_node(
            replicated_rdd, trees[0].splits, requests, n_replicas, summing
        ).items():
            if trees[i].levels or sums[0, 0].real:
                trees[i].grow(sums)
            else:
                # A bootstrap sample of very few rows can be empty, so resample.
                trees[i].draw_sample()


def _count_distinct_rows(fields: Iterable[dict]) -> Iterator[int]:
    if records := list(fields):
        yield len(Sheet.joined(records).alike()[1])


def _grow_on_merged_rows(trees: Sequence[_Tree], sheets: RDD) -> None:
    """Grow ``trees`` after pre-aggregating each tree's sample over identically binned rows within each partition."""
    splits = trees[0].splits
    samples = [tree.sample for tree in trees]

    def merge_partition(fields: Iterable[dict]) -> Iterator[dict]:
        if records := list(fields):
            yield vars(Sheet.joined(records).merged(splits, samples))

    for column, tree in enumerate(trees):
        tree.sample = Sample(column=column)
    blocks = sheets.mapPartitions(merge_partition).persist(BLOCK_STORAGE_LEVEL)
    try:
        _complete(trees, blocks, block_sums)
    finally:
        blocks.unpersist()


class ForestTrainer:
    """Fits random forests on one training set, reusing its blocks across fits."""

    def __init__(self, binned: BinnedRows, seed: int) -> None:
        self.binned = binned
        self.seed = seed % 2**64
        self.blocks = binned.single_blocks()
        self._turns = Semaphore(PARALLEL_FORESTS)
        self._passes = Semaphore(PARALLEL_FORESTS)
        self._latest = {}

    def fit(
        self, spec: Forest, features: Sequence[str], held_out: int | None
    ) -> TreeEnsemble:
        """Fit on ``features``, excluding the ``held_out`` fold. Reusing earlier fits never changes the result."""
        return next(self.fit_each(spec, features, [held_out]))

    def fit_each(
        self, spec: Forest, features: Sequence[str], held_out: Sequence[int | None]
    ) -> Iterator[TreeEnsemble]:
        """Like :meth:`fit`, once per ``held_out`` fold. Trees with the same bootstrap seed share data passes."""
        _validate_spec(spec)
        with self._turns:
            splits = self.binned.splits(features)
            forests = [self._start(spec, splits, fold) for fold in held_out]
            self._grow(
                [tree for same_seed_trees in zip(*forests) for tree in same_seed_trees],
                spec,
                splits,
            )
            self._latest.update(zip(held_out, forests))
        for trees in forests:
            importances = sum(
                gains / (gains.sum() or 1)
                for gains in (tree.feature_gains for tree in trees)
            )
            yield _build_ensemble(
                trees,
                [tree.means.clip(*self.binned.target_range) for tree in trees],
                importances,
            )

    def _start(self, spec: Forest, splits: Splits, held_out: int | None) -> list[_Tree]:
        if cached := self._latest.get(held_out):
            old_splits = cached[0].splits
            if (
                cached[0].spec == spec
                and spec.features_per_split == "all"
                and {*splits.features} <= {*old_splits.features}
            ):
                split_mapping = old_splits.numbers_in(splits)
                return [tree.narrowed(splits, split_mapping) for tree in cached]
        trees = [
            _Tree(splits, spec, Sample(held_out), (self.seed, tree_no))
            for tree_no in range(spec.n_trees)
        ]
        for tree in trees if spec.bootstrap else ():
            tree.draw_sample()
        return trees

    def _grow(self, trees: Sequence[_Tree], spec: Forest, splits: Splits) -> None:
        """Grow ``trees`` in batches, overlapping one batch's split selection with another's Spark aggregation."""
        max_nodes = math.ceil(
            min(2**spec.depth_limit, self.binned.n_rows / spec.min_leaf_rows) / 4
        )
        with self._completing(spec, splits) as (grow_trees, max_trees):

            def grow_batch(batch: np.ndarray) -> None:
                with self._passes:
                    grow_trees([trees[i] for i in batch])

            n_batches = math.ceil(
                len(trees)
                / max(1, min(max_trees, LEVEL_SUMS / (max_nodes * len(splits.feature))))
            )
            tasks = [
                partial(grow_batch, batch)
                for batch in np.array_split(range(len(trees)), n_batches)
            ]
            run_in_parallel(self.binned.rows.sparkSession, tasks, PARALLEL_FORESTS)

    @contextmanager
    def _completing(
        self, spec: Forest, splits: Splits
    ) -> Iterator[tuple[Callable[[Sequence[_Tree]], None], float]]:
        """Yield the cheapest training strategy for ``spec`` and its maximum batch size.

        All strategies produce the same trees. With feature subsampling, trees share few nodes, so sheets help only if
        many rows have identical bins.
        """
        bin_mapping = self.binned.splits(self.binned.features).numbers_in(splits)
        cached = []

        def convert_and_persist(convert: Callable[[Block], Block | Sheet]) -> RDD:
            cached.append(
                self.blocks.map(lambda fields: vars(convert(Block(**fields)))).persist(
                    BLOCK_STORAGE_LEVEL
                )
            )
            return cached[-1]

        def select_strategy() -> tuple[Callable[[Sequence[_Tree]], None], float]:
            if (
                spec.bootstrap
                and self.binned.is_large
                and len(splits.feature) <= SHEET_SPLITS
            ):
                sheets = convert_and_persist(lambda block: Sheet.of(block, bin_mapping))
                if spec.features_per_split == "all":
                    return (
                        partial(_complete, blocks=sheets, summing=sheet_sums),
                        math.inf,
                    )
                distinct_counts = sheets.mapPartitions(_count_distinct_rows).collect()
                if sum(distinct_counts) <= MERGED_SHARE * self.binned.n_rows:
                    return partial(
                        _grow_on_merged_rows, sheets=sheets
                    ), MERGED_CELLS // max(distinct_counts)
                cached.pop().unpersist()
            all_selected = splits.features == self.binned.features
            blocks = (
                self.blocks
                if all_selected
                else convert_and_persist(
                    lambda block: block.select(splits, bin_mapping)
                )
            )
            return partial(_complete, blocks=blocks, summing=block_sums), math.inf

        try:
            yield select_strategy()
        finally:
            for rdd in cached:
                rdd.unpersist()


def _compute_residuals(steps: Sequence[Sequence[Route]], block: Block) -> Block:
    """Return the block with one residual column per fit, subtracting the predictions of that fit's ``steps``."""
    totals = np.broadcast_to(block.totals, (len(steps), len(block.fold))).copy()
    for residuals, routes in zip(totals, steps):
        if routes:
            residuals -= block.count * sum(map(block.labels, routes))
    return replace(block, totals=totals)


def _estimate_prediction_totals(
    tree: _Tree, histograms: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Estimate the sum of the tree's predictions above each split from the per-level node ``histograms``.

    The deepest leaves have no histograms, so their parent's split is assumed to be independent of the other features.
    """
    totals, feature = 0, tree.splits.feature
    for depth, (level, (nodes, sums)) in enumerate(
        zip(tree.levels, histograms), start=1
    ):
        split = level["split"][nodes]
        right = level["right"][nodes]
        counts = sums.real
        left = sums[:, 0] - right
        n_right = right.real[:, None]
        is_last = (split == 0) | (depth == len(histograms))
        is_split_feature = feature == feature[split, None]
        right_counts = np.where(
            is_split_feature,
            np.minimum(counts, n_right),
            counts * n_right / counts[:, :1],
        )
        for child_sums, child_counts in (
            (left, counts - right_counts),
            (right, right_counts),
        ):
            totals += (
                is_last * child_sums.imag / np.maximum(child_sums.real, 1)
            ) @ child_counts
    return totals


class _Booster:
    """The state of one gradient boosting fit. Training is complete when ``request`` is None."""

    def __init__(
        self, binned: BinnedRows, spec: Boosting, splits: Splits, sample: Sample
    ) -> None:
        self.trees, self.steps, self.unstored = [], [], []
        self._growth = self._grow(binned, spec, splits, sample)
        self.request = next(self._growth)

    def take(self, sums: np.ndarray) -> None:
        """Resume training with the requested ``sums`` until another aggregation is needed or the fit is complete."""
        self.request = self._growth.send(sums)

    def _grow(
        self, binned: BinnedRows, spec: Boosting, splits: Splits, sample: Sample
    ) -> Generator[SumRequest | None, np.ndarray, None]:
        """Train the trees in sequence, yielding aggregation requests and receiving their histograms.

        On large datasets, the root is speculatively aggregated as the two sides of a guessed split, at no extra cost.
        The actual split is always chosen from exact sums. If it matches the guess, its children need no separate pass.
        """
        # Unlike for forests, a max depth of 0 means that no node is split.
        min_split_rows = 2 if spec.max_depth else binned.n_rows + 1
        tree_spec = Forest(
            spec.n_trees, spec.max_depth, min_split_rows, spec.min_leaf_rows
        )
        root = None
        guess = 0
        for tree_no in range(spec.n_trees):
            rate, scale = (spec.learning_rate, 2) if tree_no else (1, 1)
            tree = _Tree(splits, tree_spec, sample, [0], spec.min_gain, scale)
            if root is None:
                branch_sums = yield (
                    (Route.both_sides(guess), sample) if guess else tree.request()
                )
                root = branch_sums.sum(axis=0, keepdims=True)
            histograms = [tree.grow(root)]
            if tree.is_growing and tree.levels[0]["split"][0] == guess:
                histograms.append(tree.grow(branch_sums[tree.smaller]))
            while tree.is_growing:
                histograms.append(tree.grow((yield tree.request())))

            step = np.rint(rate * tree.means / binned.unit) * binned.unit
            self.trees.append(tree)
            self.steps.append(step)
            self.unstored.append(tree.route(step))
            if len(step) == 1:
                # A single-leaf tree shifts all residuals equally, so the next root histogram needs no data pass.
                root, guess = root - 1j * step[0] * root.real, 0
            else:
                guess = (
                    tree.gains(
                        root - 1j * rate * _estimate_prediction_totals(tree, histograms)
                    ).argmax()
                    if binned.is_large
                    else 0
                )
                root = None
        self.unstored = []
        yield None


def fit_boosting(
    binned: BinnedRows,
    spec: Boosting,
    features: Sequence[str],
    held_out: Sequence[int | None],
) -> list[TreeEnsemble]:
    """Fit one gradient-boosted ensemble per ``held_out`` fold, sharing data passes across the fits.

    The first tree fits the target without shrinkage. Later trees fit the gradient of the squared error, which is twice
    the residual, and subtract the fitted residual scaled by the learning rate.
    """
    _validate_spec(spec)
    splits = binned.splits(features)
    fits = [
        _Booster(binned, spec, splits, Sample(fold, column=i))
        for i, fold in enumerate(held_out)
    ]
    blocks = binned.merged_blocks(splits)
    n_persisted = 0
    cached = [blocks]
    try:
        while requests := {i: fit.request for i, fit in enumerate(fits) if fit.request}:
            prepare = partial(_compute_residuals, [fit.unstored.copy() for fit in fits])
            sum_fn = partial(block_sums, prepare=prepare)
            if max(len(fit.unstored) for fit in fits) >= STORED_EVERY:
                blocks = blocks.map(
                    lambda fields, prepare=prepare: vars(prepare(Block(**fields)))
                ).persist(BLOCK_STORAGE_LEVEL)
                cached.append(blocks)
                n_persisted, sum_fn = n_persisted + STORED_EVERY, block_sums
                if n_persisted % CHECKPOINT_EVERY < STORED_EVERY:
                    blocks.checkpoint()
                for fit in fits:
                    fit.unstored.clear()
            for i, sums in sum_by_node(
                blocks, splits, requests, summing=sum_fn
            ).items():
                fits[i].take(sums)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    # An ensemble averages its trees, so scale each step by the number of trees to get their sum.
    return [
        _build_ensemble(
            fit.trees,
            [step * spec.n_trees for step in fit.steps],
            sum(tree.feature_gains for tree in fit.trees),
        )
        for fit in fits
    ]
