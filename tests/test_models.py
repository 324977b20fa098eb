from dataclasses import replace

import numpy as np
import pytest

from postlens.config import load_settings
from postlens.models.artifacts import Artifacts
from postlens.models.linear import LinearModel
from postlens.models.mllib import FittedForest, map_feature_importances
from postlens.models.selection import (
    elbow,
    eliminate_by_model,
    score_feature_counts,
    get_selected_features,
)
from postlens.models.specs import SCORINGS, Boosting, Forest, Linear
from postlens.models.trainer import Trainer
from tests.support.encoded import (
    FEATURES,
    to_feature_matrix,
    create_encoded_df,
    solve_least_squares,
    generate_encoded_rows,
    predictions,
    to_target_vector,
)
from tests.support.tables import to_rows

TRAINING = generate_encoded_rows(1_503, seed=1)
HOLDOUT = generate_encoded_rows(400, seed=2)
X = to_feature_matrix(TRAINING, FEATURES)
Y = to_target_vector(TRAINING)
FOREST = Forest(n_trees=20, max_depth=8, min_leaf_rows=3)
BOOSTING = Boosting(n_trees=15, learning_rate=0.5)


@pytest.fixture(scope="module")
def trainer(spark):
    unlabelled = [TRAINING[0] | {"posting_id": -1, "target": None}]
    return Trainer(
        create_encoded_df(spark, TRAINING + unlabelled), FEATURES, seed=42, folds=3
    )


@pytest.fixture(scope="module")
def folds(trainer):
    return np.array(
        [
            fold
            for _, fold in sorted(trainer.rows.select("posting_id", "fold").collect())
        ]
    )


@pytest.mark.parametrize(
    ("l2", "n_absent"), [(0.0, 1), (0.1, 1), (500.0, 1), (0.0, 1_000)]
)
def test_least_squares_with_duplicate_constant_and_absent_features(spark, l2, n_absent):
    def add_extra_features(row):
        has_sql = "skill_sql" in row["active_features"]
        return row | {
            "active_features": [
                *row["active_features"],
                "always",
                "twin" if has_sql else "opposite",
            ]
        }

    rows = list(map(add_extra_features, TRAINING))
    features = (
        *FEATURES,
        "always",
        "twin",
        "opposite",
        *(f"never_{i}" for i in range(n_absent)),
    )
    model = Trainer(create_encoded_df(spark, rows), features, seed=42).fit(
        Linear(l2=l2)
    )
    intercept, weights = solve_least_squares(to_feature_matrix(rows, features), Y, l2)
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients.values()],
        [intercept, *weights],
        atol=1e-9,
    )
    predicted = predictions(model.predict(create_encoded_df(spark, HOLDOUT)))
    np.testing.assert_allclose(
        predicted, intercept + to_feature_matrix(HOLDOUT, features) @ weights, atol=1e-9
    )


def test_least_squares_finds_minimum_norm_solution_with_many_sparse_collinear_features(
    spark,
):
    def add_extra_features(row):
        row_id = row["posting_id"]
        return row | {
            "active_features": [
                *row["active_features"],
                f"town_{row_id % 1_100}",
                f"land_{row_id % 11}",
            ]
        }

    rows = list(map(add_extra_features, TRAINING))
    features = (
        *FEATURES,
        *(f"town_{i}" for i in range(1_100)),
        *(f"land_{i}" for i in range(11)),
    )
    model = Trainer(create_encoded_df(spark, rows), features, seed=42).fit(Linear())
    intercept, weights = solve_least_squares(to_feature_matrix(rows, features), Y)
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients.values()],
        [intercept, *weights],
        atol=1e-7,
    )


@pytest.mark.parametrize(("l1", "n_used"), [(0.01, 5), (0.1, 3), (10.0, 0)])
def test_lasso_satisfies_optimality_conditions(trainer, l1, n_used):
    model = trainer.fit(Linear(l1=l1))
    weights = np.array(list(model.coefficients.values()))
    residuals = Y - model.intercept - X @ weights
    neg_gradient = residuals @ X / len(Y)
    is_active = weights != 0
    assert (is_active.sum(), residuals.mean()) == pytest.approx((n_used, 0), abs=1e-9)
    np.testing.assert_allclose(
        neg_gradient[is_active], l1 * np.sign(weights[is_active]), atol=1e-8
    )
    assert (np.abs(neg_gradient[~is_active]) <= l1).all()


@pytest.mark.parametrize("spec", [Linear(), Linear(l2=500.0), Linear(l1=0.1)])
def test_iterative_solver_for_wide_linear_models_matches_exact_solution(
    trainer, monkeypatch, spec
):
    exact = trainer.fit(spec, held_out=1)
    monkeypatch.setattr("postlens.models.trainer.MAX_MOMENT_FEATURES", 0)
    assert trainer.fit(spec, held_out=1).coefficients == pytest.approx(
        exact.coefficients, abs=1e-4
    )


def test_cross_validation_from_aggregates_matches_refitting_on_rows(trainer, folds):
    expected, baseline = [], []
    for fold in range(3):
        held_out = folds == fold
        intercept, weights = solve_least_squares(X[~held_out][:, :3], Y[~held_out], 0.1)
        errors = intercept + X[held_out][:, :3] @ weights - Y[held_out]
        mse = np.mean(errors**2)
        expected.append(
            (-mse, -np.sqrt(mse), -np.abs(errors).mean(), 1 - mse / Y[held_out].var())
        )
        baseline.append(np.mean((Y[~held_out].mean() - Y[held_out]) ** 2))
    for scoring, scores in zip(SCORINGS, zip(*expected), strict=True):
        np.testing.assert_allclose(
            trainer.cross_validate([Linear(l2=0.1)], FEATURES[:3], scoring), [scores]
        )
    np.testing.assert_allclose(trainer.baseline_mse(), baseline)


def reference_tree_predictions(x, y, spec, depth=0):
    """Return the fitted values of a regression tree built from individual rows by exhaustive split search."""

    def squared_error(mask):
        return y[mask].var() * mask.sum() + y[~mask].var() * (~mask).sum()

    split_masks = [column <= threshold for column in x.T for threshold in set(column)]
    split_masks = [
        mask
        for mask in split_masks
        if min(mask.sum(), (~mask).sum()) >= spec.min_leaf_rows
    ]
    fitted = np.full(len(y), y.mean())
    if split_masks and depth < spec.depth_limit and len(y) >= spec.min_split_rows:
        best_split = min(split_masks, key=squared_error)
        for mask in (best_split, ~best_split):
            fitted[mask] = reference_tree_predictions(x[mask], y[mask], spec, depth + 1)
    return fitted


@pytest.mark.parametrize(
    "limit", [{}, {"max_depth": 3}, {"min_split_rows": 90}, {"min_leaf_rows": 40}]
)
def test_tree_stopping_criteria_match_reference(spark, trainer, limit):
    spec = Forest(n_trees=2, bootstrap=False, **limit)
    predicted = predictions(
        trainer.fit(spec, FEATURES[1:]).predict(create_encoded_df(spark, TRAINING))
    )
    np.testing.assert_allclose(predicted, reference_tree_predictions(X[:, 1:], Y, spec))


def test_forest_matches_its_node_table_representation(spark, trainer):
    forest = trainer.fit(FOREST)
    holdout_df = create_encoded_df(spark, HOLDOUT)
    node_forest = FittedForest.of(spark, forest).cut_to(FOREST)
    assert (
        forest.n_trees
        == node_forest.nodes.filter("node_depth = 0")
        .select("log_value")
        .distinct()
        .count()
        == 20
    )
    np.testing.assert_allclose(
        predictions(forest.predict(holdout_df)),
        predictions(node_forest.predict(holdout_df)),
    )
    assert forest.importances() == pytest.approx(node_forest.importances())


@pytest.mark.parametrize("spec", [FOREST, replace(FOREST, min_split_rows=12), BOOSTING])
def test_tree_models_learn_signal_and_predict_identically_after_publishing(
    spark, trainer, spec, tmp_path
):
    holdout_df = create_encoded_df(spark, HOLDOUT)
    model = trainer.fit(spec, FEATURES[::-1][1:])
    predicted = predictions(model.predict(holdout_df))
    assert (
        np.mean((predicted - to_target_vector(HOLDOUT)) ** 2)
        < 0.07 * to_target_vector(HOLDOUT).var()
    )

    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    least_important, *_, second, first = sorted(importances, key=importances.get)
    assert least_important == "skill_r"
    if spec != BOOSTING:
        assert {first, second} == {"seniority_level", "location_Asia"}

    artifacts = Artifacts(spark, str(tmp_path / "artifacts"))
    for _ in range(2):
        artifacts.save_model("trees", model)
        artifacts.publish(str(tmp_path / "store"))
    _, reloaded = Artifacts(spark, str(tmp_path / "store")).model()
    np.testing.assert_allclose(
        predictions(reloaded.predict(holdout_df)), predicted, rtol=1e-12
    )


def test_forest_ignores_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr("postlens.models.mllib.PARTITION_ROWS", 400)
    training_dfs = (
        create_encoded_df(spark, TRAINING),
        create_encoded_df(spark, TRAINING[::-1]).repartition(3),
    )
    models = (
        Trainer(df, FEATURES, seed=42).fit(replace(FOREST, max_depth=4))
        for df in training_dfs
    )
    np.testing.assert_allclose(
        *(
            predictions(model.predict(create_encoded_df(spark, HOLDOUT)))
            for model in models
        ),
        1e-12,
    )


def test_learning_rate_scales_residual_correction(spark):
    cases = [
        (["skill_sql", "skill_r"], 1.9),
        (["skill_sql"], 1.0),
        (["skill_r"], 0.9),
        ([], 0.0),
    ] * 10
    rows = [
        row | {"active_features": active, "target": target}
        for row, (active, target) in zip(TRAINING, cases)
    ]
    model = Trainer(create_encoded_df(spark, rows), FEATURES[4:6], seed=42).fit(
        Boosting(2, max_depth=1, learning_rate=0.5)
    )
    both_skills, only_sql, *_ = predictions(
        model.predict(create_encoded_df(spark, rows))
    )
    assert both_skills - only_sql == pytest.approx(0.5 * 0.9, abs=1e-4)


def test_batched_cross_validation_matches_individual_fits(trainer):
    base_spec = Forest(n_trees=2, bootstrap=False)
    specs = [
        base_spec,
        replace(base_spec, n_trees=1, max_depth=3),
        replace(base_spec, min_split_rows=200),
        BOOSTING,
    ]
    expected = [trainer.score(trainer.fit(spec, held_out=2), 2) for spec in specs]
    np.testing.assert_allclose(trainer.cross_validate(specs)[:, 2], expected, rtol=1e-4)


def test_forest_cross_validation_has_no_data_leakage(spark):
    noisy_rows = generate_encoded_rows(300, seed=3, noise=50)
    trainer = Trainer(create_encoded_df(spark, noisy_rows), FEATURES, seed=42, folds=3)
    assert (
        -trainer.cross_validate([Forest(n_trees=5, max_depth=12)]).mean()
        > trainer.baseline_mse().mean()
    )


def test_more_trees_reduce_error_with_feature_subsampling(trainer):
    specs = [
        Forest(n_trees, max_depth=4, features_per_split="sqrt") for n_trees in (1, 60)
    ]
    single_tree_mse, ensemble_mse = -trainer.cross_validate(specs).mean(axis=1)
    assert ensemble_mse < 0.8 * single_tree_mse


def test_feature_elimination_refits_each_round_and_keeps_rare_predictive_category(
    spark, monkeypatch
):
    def add_industry_premium(row):
        return row | {
            "active_features": [*row["active_features"], "industry_Quant"],
            "target": row["target"] + 3.7,
        }

    rows = [
        add_industry_premium(row) if i % 167 == 0 else row
        for i, row in enumerate(TRAINING)
    ]
    trainer = Trainer(
        create_encoded_df(spark, rows),
        (*FEATURES, "industry_Quant", "status_x", "status_y"),
        seed=42,
    )
    original_fit, feature_counts = trainer.fit, []
    monkeypatch.setattr(
        trainer,
        "fit",
        lambda *args: feature_counts.append(len(args[1])) or original_fit(*args),
    )
    drop_rounds = eliminate_by_model(
        trainer, load_settings().ranking_model(), count=3, step=2
    )
    assert [
        drop_rounds[feature]
        for feature in ("status_x", "status_y", "skill_r", "skill_go")
    ] == [1, 1, 2, 2]
    assert feature_counts == [10, 8, 6, 4]
    selected = get_selected_features(drop_rounds, ["skill_go", "seniority_level"])
    assert selected == [
        "seniority_level",
        "location_Asia",
        "industry_Quant",
        "skill_go",
    ]


def test_scores_plateau_once_informative_features_are_included(trainer):
    scores = score_feature_counts(trainer, Linear(l2=0.1), [7, 1, 5, 6], step=2)
    assert list(scores) == [1, 5, 6, 7]
    assert scores[1] < -0.1 < -0.012 < scores[5] == pytest.approx(scores[7], rel=0.02)
    assert elbow(scores) == 5
    with pytest.raises(ValueError, match="8 of 7"):
        score_feature_counts(trainer, Linear(), [2, 8], step=2)


@pytest.mark.parametrize(
    ("scores", "chosen"),
    [
        ([0, 0.8, 0.9, 0.95, 0.98, 1], 10),
        ([0, 0.5, 0.55, 0.95, 0.98, 1], 20),
        ([0, 0.15, 0.3, 0.45, 0.75, 1], 40),
        ([0, 0.01, 0.02, 0.05, 0.3, 1], 5),
        ([1, 1, 1, 1, 1, 1], 5),
    ],
)
def test_elbow(scores, chosen):
    assert elbow(dict(zip([5, 10, 15, 20, 30, 40], scores))) == chosen


def test_invalid_inputs_raise_value_error(spark, output):
    with pytest.raises(ValueError, match="too few labelled rows"):
        Trainer(create_encoded_df(spark, TRAINING[:4]), FEATURES, seed=42, folds=5)
    with pytest.raises(ValueError, match="2 feature names for 3 importances"):
        map_feature_importances(["a", "b"], [0.1, 0.2, 0.7])
    with pytest.raises(ValueError, match="at most one penalty"):
        Linear(l1=1, l2=1)
    with pytest.raises(ValueError, match="never fitted"):
        Artifacts(spark, output).save_model("forest", FOREST)


def test_coefficients_are_saved_by_name(spark, output):
    Artifacts(spark, output).save_model("ridge", LinearModel(1.5, {"skill_r": -2.0}))
    saved = to_rows(spark.read.parquet(f"{output}/model/coefficients.parquet"))
    assert {row["feature"]: row["coefficient"] for row in saved} == {
        "(intercept)": 1.5,
        "skill_r": -2.0,
    }
