"""A distributed training set, binned once, from which Spark aggregates the histograms used to grow trees."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.models import mllib
from postlens.models.blocks import Block, Route, Sample, Splits
from postlens.models.inputs import order_numeric_first, numeric_values
from postlens.models.sheets import Sheet
from postlens.operators.quantiles import compute_order_statistics
from postlens.session import run_in_parallel
from postlens.sources.scratch import materialize, get_checkpoint_folder
from postlens.sources.small import collect_if_small

BINS = 32
BLOCK_ROWS = 60_000
# Partition size as a multiple of the default. Every partition emits sums for every forest node, so fewer are cheaper.
FOREST_PARTITION_SIZE = 10
# Boosting runs many short jobs, so use one partition per core, up to this multiple of the default partition size.
BOOSTING_PARTITION_SIZE = 40
# Maximum total number of partial sums to collect directly to the driver; above this, reduce them with a shuffle.
FETCHED_SUMS = 2**21
# Maximum number of features to inline in the query plan, so that unused indicators don't prevent rows from merging.
LISTED_FEATURES = 1_000
# Blocks are already compact and are read in every pass, so cache them in memory uncompressed.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

SumRequest = tuple[Route, Sample]
SumFunction = Callable[[Iterable[dict], Splits, Sequence[SumRequest]], list[np.ndarray]]


def _compute_thresholds(rows: DataFrame, value: Column) -> np.ndarray:
    """Return midpoints for a low-cardinality column, otherwise exact quantiles. A repeated quantile gets its own bin."""
    distinct_rows = collect_if_small(rows.select(value).distinct(), BINS)
    if distinct_rows is not None:
        values = np.sort(np.ravel(distinct_rows))
        return (values[:-1] + values[1:]) / 2
    _, value_by_rank = compute_order_statistics(
        rows, value, lambda n: [n * i // BINS for i in range(1, BINS)]
    )
    values, counts = np.unique(list(value_by_rank.values()), return_counts=True)
    return np.union1d(values, np.nextafter(values[counts > 1], -np.inf))


def _serialize_block(splits: Splits, table: pa.Table) -> pa.RecordBatch:
    active_features = table["active_features"].combine_chunks()
    indicators = pa.array(splits.features[len(splits.spans) :], pa.string())
    indicator_offset = len(splits.feature) - len(indicators)
    rows = [pc.list_parent_indices(active_features).to_numpy()]
    bins = [
        pc.add(pc.index_in(active_features.flatten(), indicators), indicator_offset)
        .fill_null(0)
        .to_numpy()
    ]
    for i, span in enumerate(splits.spans.values()):
        bin_idx = np.searchsorted(
            splits.threshold[span], table[f"number_{i}"].to_numpy()
        )
        rows.append(np.arange(len(table)))
        bins.append(np.where(bin_idx > 0, span.start + bin_idx - 1, 0))
    rows = np.concatenate(rows)
    bins = np.concatenate(bins).astype(np.intp)
    int_columns = {name: table[name].to_numpy() for name in ("fold", "count")}
    block = Block.of(
        splits,
        rows[bins > 0],
        bins[bins > 0],
        key=(
            table["key"].to_numpy().view(np.uint64)
            if "key" in table.column_names
            else None
        ),
        totals=table["total"].to_numpy()[None],
        **{
            name: values.astype(np.min_scalar_type(values.max()))
            for name, values in int_columns.items()
        },
    )
    return pa.record_batch({"block": [pickle.dumps(vars(block))]})


def _blocks(rows: DataFrame, splits: Splits) -> RDD:
    """Build a checkpointed RDD of :class:`Block` fields, stored as plain arrays that any executor can unpickle."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield _serialize_block(splits, pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _serialize_block(splits, pa.Table.from_batches(buffer))

    get_checkpoint_folder(rows.sparkSession)
    blocks = rows.mapInArrow(serialize_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(BLOCK_STORAGE_LEVEL).checkpoint()
    blocks.count()
    return blocks


def _rebalance_blocks(blocks: RDD, n_partitions: int) -> RDD:
    """Repartition persisted ``blocks`` into ``n_partitions`` with similar row counts, without splitting any block."""

    def key_blocks(
        partition_id: int, fields: Iterable[dict]
    ) -> Iterator[tuple[tuple[int, int], dict]]:
        return (((partition_id, i), block) for i, block in enumerate(fields))

    keyed_blocks = blocks.mapPartitionsWithIndex(key_blocks)
    partition_by_key = {}
    partition_sizes = np.zeros(n_partitions)
    for key, size in sorted(
        keyed_blocks.mapValues(lambda block: len(block["fold"])).collect(),
        key=lambda pair: -pair[1],
    ):
        partition_by_key[key] = int(partition_sizes.argmin())
        partition_sizes[partition_by_key[key]] += size
    rebalanced = (
        keyed_blocks.partitionBy(n_partitions, lambda key: partition_by_key[key])
        .values()
        .persist(BLOCK_STORAGE_LEVEL)
    )
    rebalanced.count()
    blocks.unpersist()
    return rebalanced


def _align_partitions_to_cores(n_partitions: int, n_cores: int) -> int:
    """Round ``n_partitions`` up so that the partitions, or their replicas, fill the cores in whole task waves."""
    return (
        n_cores // (n_cores // n_partitions)
        if n_partitions < n_cores
        else n_cores * math.ceil(n_partitions / n_cores)
    )


@dataclass(frozen=True)
class BinnedRows:
    """Labelled rows with the bin thresholds of their numeric features and their target range.

    Targets are rounded to ``unit``, the smallest power of two whose multiples sum exactly over all rows. This makes
    results independent of row and task order: reruns, different file layouts and executor loss produce the same trees.
    """

    rows: DataFrame
    n_rows: int
    features: tuple[str, ...]
    thresholds: dict[str, np.ndarray]
    target_range: tuple[float, float]
    unit: float

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str], n_rows: int) -> BinnedRows:
        """Compute bin thresholds from all ``rows``, which must have ``target`` and ``fold`` columns."""
        numeric_cols = numeric_values(rows, features)
        threshold_jobs = (
            partial(_compute_thresholds, rows, value) for value in numeric_cols.values()
        )
        target_range, *thresholds = run_in_parallel(
            rows.sparkSession,
            [rows.agg(F.min("target"), F.max("target")).first, *threshold_jobs],
        )
        _, exponent = math.frexp(n_rows * max(map(abs, target_range)))
        ordered_features = order_numeric_first(rows, tuple(dict.fromkeys(features)))
        return cls(
            rows,
            n_rows,
            ordered_features,
            dict(zip(numeric_cols, thresholds)),
            tuple(target_range),
            2.0 ** (exponent - 50),
        )

    def splits(self, features: Iterable[str]) -> Splits:
        """Return the candidate splits for ``features``."""
        selected = set(features)
        return Splits.of(
            [feature for feature in self.features if feature in selected],
            self.thresholds,
        )

    def single_blocks(self) -> RDD:
        """Build blocks with all features and one row per posting, as required for bootstrap sampling.

        Rows are packed map-side, so the shuffle moves only compact blocks and no feature names.
        """
        numeric_cols = numeric_values(self.rows, self.features).values()
        rows = self.rows.select(
            *(value.alias(f"number_{i}") for i, value in enumerate(numeric_cols)),
            F.array_distinct("active_features").alias("active_features"),
            F.xxhash64("posting_id", "target", *numeric_cols).alias("key"),
            F.lit(1).alias("count"),
            self._rounded_target.alias("total"),
            "fold",
        )
        n_partitions = _align_partitions_to_cores(
            math.ceil(self.n_rows / (FOREST_PARTITION_SIZE * mllib.PARTITION_ROWS)),
            self._cores,
        )
        n_input_partitions = n_partitions * math.ceil(
            self.n_rows / (n_partitions * BLOCK_ROWS)
        )
        return _rebalance_blocks(
            _blocks(rows.coalesce(n_input_partitions), self.splits(self.features)),
            n_partitions,
        )

    def merged_blocks(self, splits: Splits) -> RDD:
        """Build blocks with one aggregated row per group of postings that share a fold and the same bins in ``splits``."""

        def bin_upper_edge(value: Column, thresholds: np.ndarray) -> Column:
            return F.coalesce(
                *(
                    F.when(value <= threshold, threshold)
                    for threshold in thresholds.tolist()
                ),
                F.lit(math.inf),
            )

        numeric_cols = numeric_values(self.rows, splits.features)
        active_features = F.array_distinct("active_features")
        if len(splits.features) <= LISTED_FEATURES:
            active_features = F.filter(
                active_features, lambda name: name.isin(*splits.features)
            )
        bin_edges = (
            bin_upper_edge(value, self.thresholds[name])
            for name, value in numeric_cols.items()
        )
        grouped = self.rows.groupBy(
            "fold",
            active_features.alias("active_features"),
            *(edge.alias(f"number_{i}") for i, edge in enumerate(bin_edges)),
        )
        aggregated_df = materialize(
            grouped.agg(
                F.count("*").alias("count"), F.sum(self._rounded_target).alias("total")
            )
        )
        default_partitions = math.ceil(aggregated_df.count() / mllib.PARTITION_ROWS)
        n_waves = math.ceil(
            default_partitions / (BOOSTING_PARTITION_SIZE * self._cores)
        )
        return _blocks(
            aggregated_df.repartition(min(default_partitions, n_waves * self._cores)),
            splits,
        )

    @property
    def is_large(self) -> bool:
        """Whether the row count exceeds the default partition size."""
        return self.n_rows > mllib.PARTITION_ROWS

    @property
    def _rounded_target(self) -> Column:
        return F.rint(F.col("target") / self.unit) * self.unit

    @property
    def _cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism


def block_sums(
    fields: Iterable[dict],
    splits: Splits,
    asked: Sequence[SumRequest],
    prepare: Callable[[Block], Block] = lambda block: block,
) -> list[np.ndarray]:
    """Compute a partition's split statistics, one block and one tree at a time."""
    histograms = [
        np.zeros((int(route.label.max()), len(splits.feature)), complex)
        for route, _ in asked
    ]
    for block in (prepare(Block(**block_fields)) for block_fields in fields):
        for histogram, request in zip(histograms, asked):
            block.add_sums(histogram, *request)
    return [splits.accumulate(histogram.T).T for histogram in histograms]


def sheet_sums(
    fields: Iterable[dict], splits: Splits, asked: Sequence[SumRequest]
) -> list[np.ndarray]:
    """Compute a partition's split statistics from its :class:`Sheet` data for all trees at once."""
    return Sheet.joined(list(fields)).sums(splits, asked)


def sum_by_node(
    blocks: RDD,
    splits: Splits,
    asked: dict[int, SumRequest],
    n_replicas: int = 1,
    summing: SumFunction = block_sums,
) -> dict[int, np.ndarray]:
    """Aggregate the row counts and target sums above every split for all trees in ``asked``, in a single pass.

    Each tree's result has shape (node labels, splits). If ``blocks`` is a union of ``n_replicas`` copies of the data,
    the trees are divided among the replicas.
    """
    n_partitions = blocks.getNumPartitions() // n_replicas
    n_labels = sum(int(route.label.max()) for route, _ in asked.values())

    def aggregate_partition(
        partition_id: int, fields: Iterable[dict]
    ) -> Iterable[tuple[int, np.ndarray]]:
        assigned_trees = np.array_split(list(asked), n_replicas)[
            partition_id // n_partitions
        ].tolist()
        fields = iter(fields)
        # Exhaust the iterator even if this replica has no trees; otherwise Spark won't reuse the Python worker.
        for first_block in fields:
            if assigned_trees:
                return zip(
                    assigned_trees,
                    summing(
                        chain([first_block], fields),
                        splits,
                        [asked[tree] for tree in assigned_trees],
                    ),
                )
        return ()

    partial_sums = blocks.mapPartitionsWithIndex(aggregate_partition)
    sums_by_tree = {}
    if (
        n_partitions > 1
        and n_partitions * n_labels * len(splits.feature) > FETCHED_SUMS
    ):
        partial_sums = partial_sums.reduceByKey(
            add, min(len(asked), blocks.context.defaultParallelism), int
        )
    for tree, sums in partial_sums.collect():
        sums_by_tree[tree] = sums_by_tree[tree] + sums if tree in sums_by_tree else sums
    return sums_by_tree
