"""Range partitioning of an ordered corpus into shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split, and shards are contiguous runs of groups. The minimum capacity
is found by binary search with a greedy feasibility check. The search uses the sizes of key ranges instead of individual
groups, and assumes that a multi-group range can be split anywhere. This relaxation can only lower the capacity. Spark
then refines the ranges that contain cuts until every cut lies on a group boundary, which proves the cuts optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import with_rank
from postlens.sources.scratch import materialize

# Each refinement splits a range into at most 2 ** FAN_OUT_BITS subranges.
FAN_OUT_BITS = 10


class _KeyRange(NamedTuple):
    low: int
    high: int
    size: int
    n_rows: int


class _CumulativeSizeIndex:
    """Prefix sums over the sizes of sorted key ranges. A position is an offset into the cumulative size."""

    def __init__(self, ranges: Iterable[_KeyRange]):
        self.ranges = sorted(ranges)
        self.starts = [0, *accumulate(key_range.size for key_range in self.ranges)]
        self.total = self.starts[-1]

    def around(self, position: int) -> _KeyRange | None:
        """Return the range that a cut at ``position`` would split, or None if it is on a range boundary."""
        index = bisect_right(self.starts, position) - 1
        return None if self.starts[index] == position else self.ranges[index]

    def cuts_near(self, position: int) -> tuple[int, int]:
        """Return the nearest valid cuts at or before and at or after ``position``."""
        position = min(max(position, 0), self.total)
        key_range = self.around(position)
        if key_range is None or key_range.low < key_range.high:
            return position, position
        index = bisect_right(self.starts, position)
        return self.starts[index - 1], self.starts[index]

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Return whether greedily filling ``n_shards`` shards up to ``capacity`` covers all the data."""
        position = 0
        for _ in range(n_shards):
            position = self.cuts_near(position + capacity)[0]
        return position == self.total

    def best_cuts(self, n_shards: int) -> list[int]:
        """Return cuts for the minimum feasible capacity, using any slack to balance the remaining shards."""
        capacity = bisect_left(
            range(self.total),
            True,
            key=lambda candidate: self.fits(candidate, n_shards),
        )
        earliest_cuts = [self.total]
        for _ in range(n_shards - 1):
            earliest_cuts.append(self.cuts_near(earliest_cuts[-1] - capacity)[1])
        cuts = [0]
        for n_remaining in range(n_shards, 1, -1):
            target = cuts[-1] + max((self.total - cuts[-1]) // n_remaining, 1)
            below, above = self.cuts_near(target)
            nearest = (
                below
                if cuts[-1] < below and target - below <= above - target
                else above
            )
            cuts.append(
                min(
                    max(nearest, earliest_cuts[n_remaining - 1]),
                    self.cuts_near(cuts[-1] + capacity)[0],
                )
            )
        return cuts[1:]


def _collect_range_stats(sizes: DataFrame, cell: Column) -> list[_KeyRange]:
    cells = (
        sizes.withColumn("cell", cell).filter(F.col("cell").isNotNull()).groupBy("cell")
    )
    return [
        _KeyRange(*row[1:])
        for row in cells.agg(
            F.min("key"), F.max("key"), F.sum("size"), F.count("*")
        ).collect()
    ]


def _refine_cells(ranges: Iterable[_KeyRange]) -> Column:
    """Map keys in ``ranges`` to finer cells by masking the low bits that remain unresolved; other keys map to null."""
    prefixes = defaultdict(list)
    for key_range in ranges:
        suffix_bits = (key_range.low ^ key_range.high).bit_length()
        mask_bits = (
            0
            if key_range.n_rows <= 2**FAN_OUT_BITS
            else max(suffix_bits - FAN_OUT_BITS, 0)
        )
        prefixes[suffix_bits, mask_bits].append(key_range.low >> suffix_bits)
    return F.coalesce(
        *(
            F.when(
                F.shiftright("key", suffix_bits).isin(values),
                F.shiftleft(F.shiftright("key", mask_bits), mask_bits),
            )
            for (suffix_bits, mask_bits), values in prefixes.items()
        )
    )


def compute_minimax_boundaries(sizes: DataFrame, n_shards: int) -> list[int]:
    """Return the start key of each shard after the first, given rows (key, size) with 64-bit keys and positive sizes.

    Trailing empty shards have no entry. Each pass over ``sizes`` collects at most 1,024 aggregates per cut.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    index = _CumulativeSizeIndex(
        _collect_range_stats(sizes, F.shiftright("key", 64 - FAN_OUT_BITS))
    )
    while True:
        cuts = index.best_cuts(n_shards)
        to_refine = set(map(index.around, cuts)) - {None}
        if not to_refine:
            return [
                index.ranges[bisect_left(index.starts, cut)].low
                for cut in cuts
                if cut < index.total
            ]
        index = _CumulativeSizeIndex(
            [
                *(set(index.ranges) - to_refine),
                *_collect_range_stats(sizes, _refine_cells(to_refine)),
            ]
        )


def _assign_shard(
    key: Column, boundaries: Sequence[int], first_shard: int = 0
) -> Column:
    if not boundaries:
        return F.lit(first_shard)
    middle = len(boundaries) // 2
    below = _assign_shard(key, boundaries[:middle], first_shard)
    above = _assign_shard(key, boundaries[middle + 1 :], first_shard + middle + 1)
    return F.when(key < boundaries[middle], below).otherwise(above)


def _key_and_size(group_key: Column | None) -> tuple[Column, Column]:
    key = (
        F.xxhash64("text")
        if group_key is None
        else F.coalesce(group_key.cast("long"), F.lit(-(2**63)))
    )
    return key.alias("key"), (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    ).alias("size")


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    carry: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Assign each row of ``docs`` to a shard, returning (doc_id, size, shard, slot) followed by the ``carry`` columns.

    ``size`` is the text's UTF-8 byte length plus one for a separator; a null text has zero bytes. ``group_key`` is an
    integer sort key, nulls first, and rows with the same key stay together. It defaults to a hash of the text, which
    randomizes the corpus order and keeps exact duplicates in one shard. ``slot`` is the 0-based position in the shard,
    ordered by key and then by id; duplicate rows and null ids get slots like any other. With fewer groups than shards,
    the trailing shards stay empty. Columns not in ``carry`` are ignored, and a ``carry`` column whose name collides
    with an output column is dropped.
    """
    carry_names = docs.select(*carry).columns
    rows = materialize(
        docs.select(
            "doc_id",
            *_key_and_size(group_key),
            F.struct(F.lit(0), *carry).alias("carried")
        )
    )
    shard = _assign_shard(
        F.col("key"), compute_minimax_boundaries(rows.select("key", "size"), n_shards)
    )
    ranked = with_rank(
        rows.withColumn("shard", shard), "no", ["key", "doc_id"], ["shard"]
    )
    carry_cols = [
        F.col("carried")[name].alias(name)
        for name in carry_names
        if name not in ("doc_id", "size", "shard", "slot")
    ]
    return ranked.select(
        "doc_id", "size", "shard", (F.col("no") - 1).alias("slot"), *carry_cols
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`shard_documents` output as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
