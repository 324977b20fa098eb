"""Tests that trees trained from aggregates match reference results while limiting passes and rows scanned."""

from dataclasses import replace
from itertools import product
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from postlens.config import load_settings
from postlens.models import binned, growth
from postlens.models.artifacts import Artifacts
from postlens.models.blocks import Block, Route, Sample
from postlens.models.inputs import with_vector
from postlens.models.mllib import MllibEnsemble
from postlens.models.sheets import Sheet
from postlens.models.specs import Boosting, Forest
from postlens.models.trainer import Trainer
from postlens.models.trees import WALKS_PER_STEP, Trees
from postlens.plans import flow, training
from tests.support.encoded import (
    FEATURES,
    to_feature_matrix,
    create_encoded_df,
    generate_encoded_rows,
    predictions,
    to_target_vector,
)
from tests.support.tables import create_df

# Round sizes to a few distinct values so that all implementations have the same candidate split thresholds.
ROWS = [
    row | {"size_scaled": round(2 * row["size_scaled"]) / 2}
    for row in generate_encoded_rows(1_200, seed=5)
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_encoded_df(spark, ROWS)


@pytest.fixture(scope="module")
def trainer(rows):
    return Trainer(rows, FEATURES, seed=42, folds=3)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of nodes aggregated in each pass over the data."""
    node_counts = []

    def sum_by_node_spy(*args, **kwargs):
        sums = binned.sum_by_node(*args, **kwargs)
        node_counts.append(sum(map(len, sums.values())))
        return sums

    monkeypatch.setattr(growth, "sum_by_node", sum_by_node_spy)
    return node_counts


def test_workflow_reuses_trees_unaffected_by_dropped_features(spark, output, passes):
    # Synthetic data: salary depends only on seniority, so no tree splits on industry.
    cases = enumerate(
        product([("junior", 40_000.0), ("senior", 90_000.0)], "abcdef", range(10))
    )
    postings = [
        {
            "posting_id": i,
            "seniority_level": level,
            "industry": industry,
            "mean_salary": salary,
        }
        for i, ((level, salary), industry, _) in cases
    ]
    settings = load_settings()
    settings = replace(settings, selection=replace(settings.selection, n_features=1))
    summary = flow.run_stages(
        spark, create_df(spark, "postings", postings), output, settings
    ).first()
    assert (summary.n_features, summary.mae, passes) == (1, 0, [100, 100])


def fit_mllib_boosting(rows, spec):
    estimator = GBTRegressor(
        featuresCol="vector",
        labelCol="target",
        maxIter=spec.n_trees,
        maxDepth=spec.max_depth,
        stepSize=spec.learning_rate / 2,
        minInstancesPerNode=spec.min_leaf_rows,
        minInfoGain=spec.min_gain,
    )
    return MllibEnsemble(FEATURES, (estimator.fit(with_vector(rows, FEATURES)),))


def test_boosting_fits_remaining_trees_without_extra_passes_after_convergence(
    rows, trainer, passes
):
    spec = Boosting(
        n_trees=12, max_depth=6, learning_rate=0.8, min_leaf_rows=20, min_gain=0.003
    )
    model = trainer.fit(spec)
    n_passes = len(passes)
    expected = predictions(fit_mllib_boosting(rows, spec).predict(rows))
    np.testing.assert_allclose(predictions(model.predict(rows)), expected, rtol=1e-10)
    assert (trainer.fit(replace(spec, n_trees=300)).n_trees, len(passes)) == (
        300,
        2 * n_passes,
    )


def test_boosting_cross_validation_shares_passes_across_folds(trainer, passes):
    spec = Boosting(n_trees=7, max_depth=2)
    (cv_scores,) = trainer.cross_validate([spec])
    assert len(passes) == 7 * 2
    expected = [
        trainer.score(trainer.fit(spec, held_out=fold), fold) for fold in range(3)
    ]
    np.testing.assert_allclose(cv_scores, expected, rtol=1e-12)


def test_refit_on_feature_subset_matches_fresh_fit_and_aggregates_fewer_nodes(
    rows, passes
):
    spec = Forest(n_trees=6, max_depth=11)
    reused = Trainer(rows, FEATURES, 42)
    fresh = Trainer(rows, FEATURES, 42)
    reused.fit(spec)
    node_ratios = []
    for features in (FEATURES[:-1], FEATURES[1:-2], FEATURES[3:-2]):
        fresh.fit(Forest(n_trees=1, max_depth=1))
        passes.clear()
        expected = fresh.fit(spec, features)
        n_fresh_nodes = sum(passes)
        assert reused.fit(spec, features) == expected
        node_ratios.append((sum(passes) - n_fresh_nodes) / n_fresh_nodes)
    assert node_ratios[0] < 0.8


def test_boosting_matches_reloaded_mllib_model(
    spark, rows, trainer, output, monkeypatch
):
    monkeypatch.setattr(growth, "STORED_EVERY", 2)
    monkeypatch.setattr(growth, "CHECKPOINT_EVERY", 4)
    spec = Boosting(n_trees=8, learning_rate=0.4)
    artifacts = Artifacts(spark, output)
    artifacts.save_model("boosting", fit_mllib_boosting(rows, spec))
    (_, expected), model = artifacts.model(), trainer.fit(spec)
    np.testing.assert_allclose(
        predictions(model.predict(rows)),
        predictions(expected.predict(rows)),
        rtol=1e-10,
    )
    assert model.importances() == pytest.approx(expected.importances())


@pytest.mark.parametrize("spec", [Forest(n_trees=4, max_depth=5), Boosting(n_trees=3)])
def test_training_is_deterministic_across_row_order_and_partitioning(
    spark, rows, monkeypatch, spec
):
    expected = Trainer(rows, FEATURES, seed=42).fit(spec)
    monkeypatch.setattr("postlens.models.mllib.PARTITION_ROWS", 30)
    monkeypatch.setattr(binned, "FETCHED_SUMS", 0)
    assert (
        Trainer(
            create_encoded_df(spark, ROWS[::-1]).repartition(3), FEATURES, seed=42
        ).fit(spec)
        == expected
    )


def test_boosting_merges_rows_with_identical_features(rows):
    features = FEATURES[1:5]
    table = binned.BinnedRows.of(
        Trainer(rows, FEATURES, seed=42).rows, FEATURES, len(ROWS)
    )
    (block,) = table.merged_blocks(table.splits(features)).collect()
    _, counts = np.unique(to_feature_matrix(ROWS, features), axis=0, return_counts=True)
    assert sorted(block["count"]) == sorted(counts)
    assert block["totals"].sum() == pytest.approx(
        to_target_vector(ROWS).sum(), rel=1e-12
    )


def test_feature_subsampling_shares_passes_and_respects_min_node_sizes(trainer, passes):
    spec = Forest(
        n_trees=200,
        max_depth=6,
        min_split_rows=30,
        min_leaf_rows=5,
        features_per_split="0.5",
    )
    nodes = trainer.fit(spec).nodes.to_pandas()
    assert len(passes) == 6
    assert (
        nodes.n_rows.min(),
        nodes.query("not is_leaf").n_rows.min(),
        nodes.node_depth.max(),
    ) == (5, 30, 6)
    best_feature = (
        trainer.fit(Forest(n_trees=1, max_depth=1, bootstrap=False))
        .nodes["feature"][0]
        .as_py()
    )
    assert (
        nodes.query("node_depth == 0").feature == best_feature
    ).mean() == pytest.approx(3 / 7, abs=0.12)


def test_folds_share_blocks_and_exclude_held_out_rows(rows, monkeypatch):
    calls = []
    single_blocks = binned.BinnedRows.single_blocks
    monkeypatch.setattr(
        binned.BinnedRows,
        "single_blocks",
        lambda table: calls.append(1) or single_blocks(table),
    )
    trainer = Trainer(rows, FEATURES, seed=42, folds=3)
    (scores,) = trainer.cross_validate(
        [Forest(n_trees=1, min_split_rows=len(ROWS), bootstrap=False)]
    )
    np.testing.assert_allclose(-scores, trainer.baseline_mse())
    assert calls == [1]


def test_trees_share_passes_and_use_independent_bootstrap_samples(trainer, passes):
    roots = (
        trainer.fit(Forest(n_trees=300, max_depth=3))
        .nodes.to_pandas()
        .query("node_depth == 0")
    )
    assert passes == [300, 300, 600]
    assert roots.n_rows.mean() == pytest.approx(len(ROWS), rel=0.01)
    assert roots.log_value.std() == pytest.approx(
        to_target_vector(ROWS).std() / np.sqrt(len(ROWS)), rel=0.15
    )


def test_deep_tree_separates_all_distinct_feature_vectors(rows, trainer):
    model = trainer.fit(Forest(n_trees=1, bootstrap=False))
    _, group_ids = np.unique(
        to_feature_matrix(ROWS, FEATURES), axis=0, return_inverse=True
    )
    means = np.bincount(group_ids, to_target_vector(ROWS)) / np.bincount(group_ids)
    assert max(model.nodes["node_depth"].to_pylist()) > 11
    np.testing.assert_allclose(
        predictions(model.predict(rows)), means[group_ids], rtol=1e-10
    )


@pytest.mark.parametrize("spec", [Forest(n_trees=5), Boosting(n_trees=5)])
def test_fits_single_row_without_active_features(spark, spec):
    df = create_encoded_df(
        spark, [ROWS[0] | {"active_features": [], "size_scaled": None}]
    )
    predicted = predictions(Trainer(df, FEATURES, seed=42).fit(spec).predict(df))
    np.testing.assert_allclose(predicted, [ROWS[0]["target"]], rtol=1e-12)


def test_forest_aggregates_one_child_per_split_over_few_large_partitions(
    rows, passes, monkeypatch
):
    monkeypatch.setattr("postlens.models.mllib.PARTITION_ROWS", len(ROWS) // 20)
    table = binned.BinnedRows.of(
        Trainer(rows, FEATURES, seed=42).rows, FEATURES, len(ROWS)
    )
    forest_trainer = growth.ForestTrainer(table, seed=42)
    forest_trainer.fit(Forest(n_trees=10, max_depth=4), FEATURES, None)
    assert (forest_trainer.blocks.getNumPartitions(), passes) == (2, [10, 10, 20, 40])


def test_boosting_uses_one_pass_per_level_and_counts_all_rows_across_blocks(
    trainer, passes, monkeypatch, session_setting
):
    spec = Boosting(n_trees=6)
    expected = trainer.fit(spec)
    assert passes == [1, 1, 2] * 6
    monkeypatch.setattr(binned, "BLOCK_ROWS", 70)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert trainer.fit(spec) == expected
    assert (
        expected.nodes.to_pandas().query("node_depth == 0").n_rows.tolist()
        == [len(ROWS)] * 6
    )


def create_distributed_trainer(rows, monkeypatch, folds=1):
    """Create a trainer that treats the small test dataset as a large training set with two partitions."""
    monkeypatch.setattr("postlens.models.mllib.PARTITION_ROWS", len(ROWS) // 20)
    return Trainer(rows, FEATURES, seed=42, folds=folds)


def test_node_reached_by_different_tree_paths_is_scanned_once(trainer, monkeypatch):
    table = binned.BinnedRows.of(trainer.rows, FEATURES, len(ROWS))
    splits = table.splits(FEATURES)
    blocks = table.single_blocks().collect()
    sheets = [
        vars(Sheet.of(Block(**fields), splits.numbers_in(splits))) for fields in blocks
    ]
    left = np.array([1, 0, 3, 2, 3])
    label = np.array([0, 0, 0, 0, 1])
    last = len(splits.feature) - 1
    requests = [
        (
            Route(np.array([first, 0, second, 0, 0]), left, label, 2),
            Sample(draw=np.uint64(seed)),
        )
        for first, second, seed in (
            (5, last, 3**39),
            (last, 5, 5**27),
            (5, last, 7**22),
        )
    ]
    calls, drawn_sums = [], Sheet._drawn_sums
    monkeypatch.setattr(
        Sheet,
        "_drawn_sums",
        lambda *args: calls.append(len(args[2])) or drawn_sums(*args),
    )
    sums = np.array(binned.sheet_sums(sheets, splits, requests))
    expected = binned.block_sums(blocks, splits, requests)
    np.testing.assert_array_equal(sums[..., 1:], np.array(expected)[..., 1:])
    assert calls == [3] and sums[..., 0].real.min() > 0


def test_distributed_refits_with_shared_nodes_produce_identical_forests(
    rows, monkeypatch
):
    spec = Forest(n_trees=6, max_depth=7)
    feature_subsets = (FEATURES, FEATURES[:-1], FEATURES[1:-2])
    reference_trainer = Trainer(rows, FEATURES, seed=42)
    expected = [reference_trainer.fit(spec, features) for features in feature_subsets]
    distributed_trainer = create_distributed_trainer(rows, monkeypatch)
    assert [
        distributed_trainer.fit(spec, features) for features in feature_subsets
    ] == expected


def test_final_boosting_fit_shares_passes_with_model_comparison(
    spark, trainer, passes, output, monkeypatch
):
    monkeypatch.setattr(Trainer, "leaves_cores_idle", False)
    spec = Boosting(n_trees=4, max_depth=2)
    settings = load_settings()
    selection = replace(settings.selection, method="off")
    settings = replace(
        settings,
        compared_kinds=["boosting"],
        models={"boosting": spec},
        selection=selection,
    )
    model = training.run_training(
        trainer, Artifacts(spark, output), settings, compare=True
    )
    assert len(passes) == 4 * 2
    assert (trainer.fit(spec), len(passes)) == (model, 2 * 4 * 2)


def test_distributed_boosting_aggregates_root_and_children_in_one_pass(
    rows, trainer, passes, monkeypatch
):
    spec = Boosting(n_trees=20, learning_rate=0.3)
    expected = trainer.fit(spec, held_out=1)
    passes.clear()
    assert (
        create_distributed_trainer(rows, monkeypatch, folds=3).fit(spec, held_out=1)
        == expected
    )
    # Allow extra passes: the first tree has no speculative root split, and some later ones are mispredicted.
    assert 20 * 2 + 1 < len(passes) < 20 * 2.5


def test_large_forest_trains_two_tree_groups_concurrently(rows, trainer, monkeypatch):
    spec = Forest(n_trees=4, max_depth=2)
    barrier = Barrier(2, timeout=60)
    expected = trainer.fit(spec)
    fresh_trainer = Trainer(rows, FEATURES, seed=42)
    n_splits = len(
        binned.BinnedRows.of(fresh_trainer.rows, FEATURES, len(ROWS))
        .splits(FEATURES)
        .feature
    )

    def sum_after_barrier(*args):
        barrier.wait()
        return binned.sum_by_node(*args)

    monkeypatch.setattr(growth, "LEVEL_SUMS", 2 * n_splits)
    monkeypatch.setattr(growth, "sum_by_node", sum_after_barrier)
    assert fresh_trainer.fit(spec) == expected


@pytest.mark.parametrize("n_rows", [0, 1, WALKS_PER_STEP // 2, WALKS_PER_STEP + 1])
def test_scoring_traverses_all_trees_regardless_of_batch_size(n_rows):
    roots = np.arange(0, 15, 3)
    inputs = np.random.default_rng(1).random((n_rows, 5))
    children = (roots[:, None, None] + [[1, 2], [1, 1], [2, 2]]).reshape(-1, 2)
    sizes = np.tile([3, 1, 2], 5)
    values = np.outer(2 ** np.arange(5), [0, 0, 1.0]).ravel()
    stumps = Trees(roots, np.arange(15) // 3, np.full(15, 0.5), children, sizes, values)
    inputs[::7, 3] = np.nan
    np.testing.assert_array_equal(
        stumps.predict(inputs), ~(inputs <= 0.5) @ 2 ** np.arange(5) / 5
    )


@pytest.mark.parametrize(
    ("features", "most_rows"), [(FEATURES[1:5], 2 * 26), (FEATURES, len(ROWS))]
)
def test_feature_subsampling_produces_same_forest_from_merged_rows(
    rows, trainer, monkeypatch, features, most_rows
):
    spec = Forest(
        n_trees=8,
        max_depth=4,
        min_split_rows=10,
        min_leaf_rows=5,
        features_per_split="0.5",
    )
    expected = trainer.fit(spec, features, held_out=2)
    row_counts = []
    original_complete = growth._complete

    def complete_spy(trees, blocks, aggregator):
        row_counts.append(sum(len(block["fold"]) for block in blocks.collect()))
        original_complete(trees, blocks, aggregator)

    monkeypatch.setattr(growth, "_complete", complete_spy)
    monkeypatch.setattr(growth, "MERGED_CELLS", 4 * 26)
    assert (
        create_distributed_trainer(rows, monkeypatch, folds=3).fit(
            spec, features, held_out=2
        )
        == expected
    )
    assert max(row_counts) <= most_rows


def test_forest_cross_validation_shares_passes_across_folds(
    rows, trainer, passes, monkeypatch
):
    spec = Forest(n_trees=30, max_depth=5)
    expected = [
        trainer.score(trainer.fit(spec, held_out=fold), fold) for fold in range(3)
    ]
    passes.clear()
    (cv_scores,) = create_distributed_trainer(
        rows, monkeypatch, folds=3
    ).cross_validate([spec])
    np.testing.assert_allclose(cv_scores, expected, rtol=1e-14)
    assert len(passes) == 5


def test_rows_are_packed_before_shuffle_and_blocks_are_evenly_partitioned(
    rows, monkeypatch, session_setting
):
    plans, build_blocks = [], binned._blocks
    table = binned.BinnedRows.of(
        create_distributed_trainer(rows, monkeypatch).rows, FEATURES, len(ROWS)
    )

    def build_blocks_spy(df, splits):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return build_blocks(df, splits)

    monkeypatch.setattr(binned, "_blocks", build_blocks_spy)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 70)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "35")
    sizes = [
        sum(len(block["fold"]) for block in partition)
        for partition in table.single_blocks().glom().collect()
    ]
    assert (len(sizes), sum(sizes)) == (2, len(ROWS)) and np.ptp(sizes) <= 70
    assert "Exchange" not in plans[0]
