"""Compute exact quantiles for tables and groups of any size, without a full sort or collect.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead uses a coarse
histogram to find the bucket containing each target rank, repeatedly splits large buckets, and sorts only the values
in the few small buckets that remain. Each pass is a scan with map-side aggregation; two are usually enough.

For a whole table, histograms are bounded in size, so they are collected to the driver and the next pass filters on
literals that can be pushed down. The number of groups is unbounded, so per-group buckets stay in a DataFrame and are
joined instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.numbers import is_finite
from postlens.operators.relational import join_broadcast_or_salted
from postlens.sources.small import pin

# The initial histogram uses log-scale buckets; 65,537 of them cover the full range of doubles.
BUCKETS_PER_DOUBLING = 32
DIVISIONS = 16_384
# Buckets with at most this many rows are grouped by exact value.
LISTED_ROWS = 50_000


def _band() -> Column:
    return F.expr(
        f"floor(signum(double(_value)) * log2(1 + abs(double(_value))) * {BUCKETS_PER_DOUBLING})"
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``size`` values between ``low`` and ``high``, starting at rank ``start``."""

    start: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.size

    def part(self, value: Column) -> Column:
        """Return a sub-bucket key that is monotonic in ``value``.

        Integers beyond 2^53 may be indistinguishable as doubles, in which case they must be grouped by exact value.
        """
        width = float(self.high) - float(self.low)
        if self.size <= LISTED_ROWS or width == 0:
            return value
        return F.floor((value.cast("double") - float(self.low)) / width * DIVISIONS)


def _count_buckets(
    values_df: DataFrame, parent_start: Column, bucket_key: Column
) -> list[_Bucket]:
    buckets, next_start = [], {}
    histogram_df = values_df.groupBy(parent_start.alias("_parent"), bucket_key).agg(
        *_bucket_aggregates()
    )
    for low, high, size, parent in sorted(
        histogram_df.select("_low", "_high", "_size", "_parent").collect()
    ):
        buckets.append(_Bucket(next_start.get(parent, parent), size, low, high))
        next_start[parent] = buckets[-1].start + size
    return buckets


def compute_order_statistics(
    rows: DataFrame, value: Column, get_ranks: Callable[[int], Sequence[int]]
) -> tuple[int, dict]:
    """Return the row count ``n`` and the finite ``value`` at each zero-based rank in ``get_ranks(n)``.

    Out-of-range ranks are omitted from the result.
    """
    values_df, value = rows.select(value.alias("_value")), F.col("_value")
    buckets = _count_buckets(values_df, F.lit(0), _band())
    n = sum(bucket.size for bucket in buckets)
    values_by_rank, pending_ranks = {}, set(get_ranks(n))
    while True:
        buckets_by_rank = {
            rank: bucket
            for bucket in buckets
            for rank in pending_ranks
            if bucket.holds(rank)
        }
        values_by_rank |= {
            rank: bucket.low
            for rank, bucket in buckets_by_rank.items()
            if bucket.low == bucket.high
        }
        pending_ranks -= values_by_rank.keys()
        bucket_filters = {
            bucket: value.between(bucket.low, bucket.high)
            for rank, bucket in buckets_by_rank.items()
            if rank in pending_ranks
        }
        if not bucket_filters:
            return n, values_by_rank
        buckets = _count_buckets(
            values_df.filter(reduce(or_, bucket_filters.values())),
            F.coalesce(
                *(
                    F.when(in_bucket, bucket.start)
                    for bucket, in_bucket in bucket_filters.items()
                )
            ),
            F.coalesce(
                *(
                    F.when(in_bucket, bucket.part(value))
                    for bucket, in_bucket in bucket_filters.items()
                )
            ),
        )


def compute_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute quantiles of a column's finite values, interpolating linearly at position q(n - 1).

    Each quantile is None if the column has no finite values.
    """

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn(q * (n - 1))
            for q in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(position: float) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    n, values_by_rank = compute_order_statistics(
        rows.filter(is_finite(column)), F.col(column), get_adjacent_ranks
    )
    return [interpolate(q * (n - 1)) if n else None for q in probabilities]


def compute_group_order_statistics(
    rows: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's row count ``n`` and the finite ``value`` at each named zero-based rank.

    Each rank is a SQL expression in terms of ``n`` and must be in range for the group.
    """
    values_df = rows.select(*keys, value.alias("_value")).withColumn("_band", _band())
    rank_filters = {
        name: f"{rank} BETWEEN _start AND _start + _size - 1"
        for name, rank in ranks.items()
    }
    bucket_keys = [*keys, "n", "_band", "_start"]

    def select_target_buckets(
        histogram_df: DataFrame, parent_keys: Sequence[str]
    ) -> DataFrame:
        rank_offset = F.sum("_size").over(
            Window.partitionBy(*parent_keys).orderBy("_low")
        ) - F.col("_size")
        return histogram_df.withColumn("_start", F.col("_start") + rank_offset).filter(
            " OR ".join(rank_filters.values())
        )

    def split_buckets(buckets_df: DataFrame, split_sql: str) -> DataFrame:
        candidates_df = join_broadcast_or_salted(
            values_df, buckets_df, [*keys, "_band"]
        ).filter("_value BETWEEN _low AND _high")
        return select_target_buckets(
            candidates_df.groupBy(*bucket_keys, F.expr(split_sql).alias("_part"))
            .agg(*_bucket_aggregates())
            .drop("_part"),
            bucket_keys,
        )

    log_histogram_df = values_df.groupBy(*keys, "_band").agg(*_bucket_aggregates())
    initial_buckets_df = log_histogram_df.withColumns(
        {"n": F.sum("_size").over(Window.partitionBy(*keys)), "_start": F.lit(0)}
    )
    buckets_df, width_sql = (
        pin(select_target_buckets(initial_buckets_df, keys)),
        "(double(_high) - double(_low))",
    )
    while not buckets_df.filter(f"_size > {LISTED_ROWS} AND {width_sql} > 0").isEmpty():
        buckets_df = pin(
            split_buckets(
                buckets_df,
                f"floor(try_divide(double(_value) - double(_low), {width_sql}) * {DIVISIONS})",
            )
        )
    agg_exprs = (
        F.expr(f"max(_low) FILTER (WHERE {contains_rank})").alias(name)
        for name, contains_rank in rank_filters.items()
    )
    return split_buckets(buckets_df, "_value").groupBy(*keys, "n").agg(*agg_exprs)


def compute_group_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and named quantiles of each group with finite values, as in :func:`compute_quantiles`."""
    positions = {name: f"{float(q)!r}D * (n - 1)" for name, q in quantiles.items()}
    ranks = {
        f"_{round_fn}_{name}": f"{round_fn}({pos})"
        for name, pos in positions.items()
        for round_fn in ("floor", "ceil")
    }
    order_stats_df = compute_group_order_statistics(
        rows.filter(is_finite(column)), keys, F.col(column), ranks
    )
    quantile_exprs = (
        f"_floor_{name} + (_ceil_{name} - _floor_{name}) * ({pos} % 1) AS {name}"
        for name, pos in positions.items()
    )
    return order_stats_df.selectExpr(*keys, "n", *quantile_exprs)
