"""Deterministic random splits, folds and samples of exact size.

Rows are ordered by a seeded hash of their key and divided at exact ranks. Computing the boundaries reads only the key
column, the full rows are never shuffled, and the result does not depend on the file layout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import shuffle_key
from postlens.operators.quantiles import (
    compute_group_order_statistics,
    compute_order_statistics,
)
from postlens.operators.relational import join_broadcast_or_salted
from postlens.sources.small import pin

PLOT_POINTS = 1_000
PLOT_SEED = 42


def _bucket_by_rank(
    df: DataFrame, order: Column, get_start_ranks: Callable[[int], Sequence[int]]
) -> Column:
    """Return each row's zero-based bucket, where new buckets start at the ranks ``get_start_ranks(n)`` of ``order``."""
    _, boundaries = compute_order_statistics(df, order, get_start_ranks)
    return sum(
        ((order >= boundary).cast("int") for boundary in boundaries.values()), F.lit(0)
    )


def with_split(
    df: DataFrame, train_fraction: float, seed: int, key: str = "posting_id"
) -> DataFrame:
    """Add ``split``: 'train' for ``train_fraction`` of the rows (rounded to the nearest row), 'test' for the rest."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The train share must lie strictly between 0 and 1, not {train_fraction}"
        )
    bucket = _bucket_by_rank(
        df, shuffle_key("split", seed, key), lambda n: [round(n * train_fraction)]
    )
    return df.withColumn("split", F.when(bucket < 1, "train").otherwise("test"))


def with_folds(
    df: DataFrame, n_folds: int, seed: int, key: str = "posting_id"
) -> DataFrame:
    """Add a zero-based ``fold`` column. Folds are equal in size, with any remainder spread over the first folds."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")

    def get_start_ranks(n: int) -> list[int]:
        return [
            fold * (n // n_folds) + min(fold, n % n_folds) for fold in range(1, n_folds)
        ]

    return df.withColumn(
        "fold", _bucket_by_rank(df, shuffle_key("folds", seed, key), get_start_ranks)
    )


def sample(
    df: DataFrame,
    key: str = "posting_id",
    size: int = PLOT_POINTS,
    seed: int = PLOT_SEED,
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.filter(
        _bucket_by_rank(df, shuffle_key("sample", seed, key), lambda n: [size]) < 1
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    size: int = PLOT_POINTS,
    seed: int = PLOT_SEED,
) -> DataFrame:
    """Sample up to ``size`` rows from each group, as in :func:`sample`."""
    order = shuffle_key("sample", seed, key)
    cutoffs = pin(
        compute_group_order_statistics(
            df, group_cols, order, {"_cut": f"least(n, {size}) - 1"}
        ).drop("n")
    )
    return (
        join_broadcast_or_salted(df, cutoffs, group_cols)
        .filter(order <= F.col("_cut"))
        .drop("_cut")
    )
