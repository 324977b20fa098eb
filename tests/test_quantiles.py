import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import quantiles, sampling
from postlens.operators.outliers import trim_by_quantile
from postlens.operators.relational import with_rank
from postlens.sources.small import create_local_df
from tests.support.tables import index_by_key

QUANTILE_PROBABILITIES = {
    "least": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q99": 0.99,
    "greatest": 1.0,
}
RNG = np.random.default_rng(3)
GROUPS = {
    "skewed": RNG.lognormal(11, 1, 3_000),
    "signed": RNG.normal(0, 1e-3, 500),
    "narrow": 1e9 + RNG.random(2_000) ** 4,
    "tied": np.concatenate([np.full(1_500, 7.0), RNG.normal(7, 0.01, 500)]),
    "extreme": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300]),
    None: np.array([4.0]),
}


@pytest.fixture(params=["roomy", "crowded"])
def values(request, spark, monkeypatch):
    """Return GROUPS as a DataFrame, plus null and non-finite values. "crowded" forces repeated bucket splitting."""
    if request.param == "crowded":
        monkeypatch.setattr(quantiles, "LISTED_ROWS", 20)
        monkeypatch.setattr(quantiles, "DIVISIONS", 64)
    rows = [(name, value) for name, group in GROUPS.items() for value in group.tolist()]
    rows += [
        (name, value)
        for name in ("skewed", "empty")
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return create_local_df(spark, rows, "name string, value double")


def test_group_quantiles_are_exact(values):
    result = index_by_key(
        quantiles.compute_group_quantiles(
            values, ["name"], "value", QUANTILE_PROBABILITIES
        ),
        "name",
    )
    assert result.keys() == GROUPS.keys()
    for name, group in GROUPS.items():
        assert result[name]["n"] == len(group)
        np.testing.assert_allclose(
            [result[name][q] for q in QUANTILE_PROBABILITIES],
            np.quantile(group, [*QUANTILE_PROBABILITIES.values()]),
            1e-14,
        )


@pytest.mark.parametrize("name", ["skewed", "narrow", "tied", "extreme"])
def test_global_quantiles_are_exact(values, name):
    result = quantiles.compute_quantiles(
        values.filter(F.col("name") == name),
        "value",
        [*QUANTILE_PROBABILITIES.values()],
    )
    np.testing.assert_allclose(
        result, np.quantile(GROUPS[name], [*QUANTILE_PROBABILITIES.values()]), 1e-14
    )


def test_quantile_is_none_without_finite_values(values):
    assert quantiles.compute_quantiles(
        values.filter("name = 'empty'"), "value", [0.5]
    ) == [None]


def test_order_statistics_are_exact_for_integers_beyond_double_precision(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "LISTED_ROWS", 5)
    n, values_by_rank = quantiles.compute_order_statistics(
        spark.range(100), F.col("id") + 2**62, lambda n: [37, n]
    )
    assert (n, values_by_rank) == (100, {37: 2**62 + 37})


def test_low_quantile_trims_lower_tail(spark):
    df = spark.range(11).select(F.col("id").cast("double").alias("x"))
    assert sorted(row.x for row in trim_by_quantile(df, "x", 0.5).collect()) == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert sorted(row.x for row in trim_by_quantile(df, "x", 0.55).collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_ranks_are_consecutive_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3_000).selectExpr(
        "if(id % 10 = 0, NULL, least(id % 10, 3)) AS name", "id % 7 AS n", "id"
    )
    ranked_rows = with_rank(df, "rank", [F.desc("n"), "id"], ["name"]).collect()
    assert len(ranked_rows) == 3_000
    for name in (None, 1, 2, 3):
        group = sorted(
            (row for row in ranked_rows if row.name == name),
            key=lambda row: (-row.n, row.id),
        )
        assert [row.rank for row in group] == list(range(1, len(group) + 1))


@pytest.mark.parametrize(
    ("n", "n_train"), [(0, 0), (1, 1), (2, 2), (3, 2), (1_237, 990)]
)
def test_split_has_exact_sizes(spark, n, n_train):
    split_sizes = Counter(
        row.split
        for row in sampling.with_split(spark.range(n), 0.8, 42, "id").collect()
    )
    assert (split_sizes["train"], split_sizes["test"]) == (n_train, n - n_train)


def test_split_is_uniform_and_depends_on_seed_not_partitioning(spark):
    def get_train_ids(df, seed):
        return {
            row.id
            for row in sampling.with_split(df, 0.8, seed, "id")
            .filter("split = 'train'")
            .collect()
        }

    train_ids = get_train_ids(spark.range(4_000), 42)
    assert (
        train_ids
        == get_train_ids(spark.range(4_000).repartition(5), 42)
        != get_train_ids(spark.range(4_000), 43)
    )
    for group in (range(400), range(3_000, 4_000), range(0, 4_000, 7)):
        assert abs(len(train_ids & set(group)) / len(group) - 0.8) < 2 / math.sqrt(
            len(group)
        )


@pytest.mark.parametrize("share", [0, 1, -0.2, math.nan])
def test_split_rejects_invalid_train_fraction(spark, share):
    with pytest.raises(ValueError, match="strictly between"):
        sampling.with_split(spark.range(5), share, 42, "id")


def test_remainder_rows_are_assigned_to_first_folds(spark):
    fold_sizes = Counter(
        row.fold
        for row in sampling.with_folds(spark.range(1_003), 5, 42, "id").collect()
    )
    assert [fold_sizes[fold] for fold in range(5)] == [201, 201, 201, 200, 200]


def test_each_group_is_sampled_independently(spark):
    df = spark.range(2_000).selectExpr("id", "if(id < 20, NULL, 'large') AS name")
    sampled_ids = {
        row.id
        for row in sampling.sample_per_group(df, ["name"], "id", size=50).collect()
    }
    assert sampled_ids == set(range(20)) | {
        row.id for row in sampling.sample(df.filter("id >= 20"), "id", 50).collect()
    }
