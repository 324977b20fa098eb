from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from postlens.config import load_settings
from postlens.models import tuning
from postlens.models.artifacts import Artifacts
from postlens.models.specs import MODEL_KINDS, Linear
from postlens.models.trainer import Trainer
from postlens.operators.preprocessing import Preprocessor, save_preprocessor
from postlens.plans import training
from postlens.plans.preparation import encode
from postlens.sources.tables import load
from tests.support.encoded import (
    to_feature_matrix,
    create_encoded_df,
    solve_least_squares,
    predictions,
    to_target_vector,
)
from tests.support.tables import index_by_key, to_rows


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    """Return the sample postings as dense matrices, with the ridge model's holdout error as a baseline."""
    preprocessor = Preprocessor.fit(load(spark, sample_dir, "postings"))
    postings, holdout = (
        to_rows(
            encode(
                load(spark, sample_dir, name), preprocessor, for_training=True
            ).orderBy("posting_id")
        )
        for name in ("postings", "holdout_postings")
    )
    rows = [row for row in postings if row["target"] is not None]
    features = preprocessor.feature_names()
    x = to_feature_matrix(rows, features)
    y = to_target_vector(rows)
    holdout_x = to_feature_matrix(holdout, features)
    intercept, weights = solve_least_squares(x, y, 0.1)
    ridge_predictions = intercept + holdout_x @ weights

    def compute_relative_mae(predicted):
        return np.nanmean(abs(predicted - to_target_vector(holdout))) / np.nanmean(
            abs(ridge_predictions - to_target_vector(holdout))
        )

    fit_results = {
        "preprocessor": preprocessor,
        "features": features,
        "ridge": ridge_predictions,
    }
    return SimpleNamespace(
        rows=rows,
        x=x,
        y=y,
        holdout_x=holdout_x,
        error_against_ridge=compute_relative_mae,
        **fit_results,
    )


@pytest.fixture
def quick(quick_config, monkeypatch):
    settings = load_settings(quick_config)
    monkeypatch.setattr(training, "load_settings", lambda: settings)
    return settings


@pytest.fixture(scope="module")
def trainer(spark, data):
    return Trainer(create_encoded_df(spark, data.rows), data.features, seed=42, folds=3)


def test_linear_and_ridge_predictions(spark, sample_dir, data):
    intercept, weights = solve_least_squares(data.x, data.y)
    expected = intercept + data.holdout_x @ weights
    np.testing.assert_allclose(
        predictions(training.fit_linear(spark, sample_dir)), expected, rtol=1e-10
    )
    np.testing.assert_allclose(
        predictions(training.fit_ridge(spark, sample_dir)), data.ridge, rtol=1e-10
    )


def test_lasso_predictions_match_proximal_gradient_descent(spark, sample_dir, data):
    x = data.x - data.x.mean(axis=0)
    weights = np.zeros(len(data.features))
    covariance = x.T @ x / len(x)
    target_covariance = data.y @ x / len(x)
    step_size = 1 / np.linalg.norm(covariance, 2)
    for _ in range(5_000):
        updated_weights = weights + step_size * (
            target_covariance - covariance @ weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            abs(updated_weights) - 0.1 * step_size, 0
        )
    expected = data.y.mean() + (data.holdout_x - data.x.mean(axis=0)) @ weights
    np.testing.assert_allclose(
        predictions(training.fit_lasso(spark, sample_dir)), expected, rtol=1e-9
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (training.fit_forest, 1.35),
        (training.fit_boosting, 1.25),
        (training.fit_regularized_boosting, 1.45),
    ],
)
def test_small_ensemble_mae_is_close_to_ridge_baseline(
    spark, sample_dir, data, quick, query, most
):
    assert data.error_against_ridge(predictions(query(spark, sample_dir))) <= most


def test_top_feature_importances(spark, sample_dir, data, quick):
    ranks, features, importances = zip(
        *sorted(training.top_feature_importances(spark, sample_dir).collect())
    )
    assert ranks == tuple(range(1, 11))
    assert {"seniority_level", "company_size"} < set(features) < set(data.features)
    assert list(importances) == sorted(importances, reverse=True)
    assert 0.5 < sum(importances) <= 1


def test_cross_validated_forest_outperforms_mean_baseline(
    spark, sample_dir, data, quick
):
    folds, sizes, scores, baselines, means = zip(
        *training.cross_validate_forest(spark, sample_dir).collect()
    )
    assert (folds, list(sizes)) == (
        (0, 1, 2),
        list(map(len, np.array_split(data.y, 3))),
    )
    assert means == pytest.approx([np.mean(scores)] * 3)
    assert 0 > means[0] > 0.7 * np.mean(baselines)


def test_ridge_feature_elimination_matches_refitting_each_round(
    spark, sample_dir, data
):
    expected = dict.fromkeys(data.features)
    remaining = list(data.features)
    round_no = 0
    while len(remaining) > 15:
        _, weights = solve_least_squares(
            to_feature_matrix(data.rows, remaining), data.y, 0.1
        )
        round_no += 1
        for _, feature in sorted(zip(abs(weights).round(9), remaining))[
            : min(2, len(remaining) - 15)
        ]:
            expected[feature] = round_no
            remaining.remove(feature)
    result = training.eliminate_features_ridge(spark, sample_dir).collect()
    assert {row.feature: row.dropped_in_round for row in result} == expected
    assert {row.feature for row in result if row.is_selected} == {
        *remaining,
        "seniority_level",
    }


def test_forest_feature_elimination_keeps_informative_features(
    spark, sample_dir, data, quick
):
    result = index_by_key(training.eliminate_features(spark, sample_dir), "feature")
    elimination_rounds = sorted(
        row["dropped_in_round"] for row in result.values() if row["dropped_in_round"]
    )
    assert elimination_rounds == [
        1 + i // quick.selection.step for i in range(len(data.features) - 15)
    ]
    assert all(
        result[feature]["is_selected"]
        for feature in ("seniority_level", "location_United States")
    )


def test_feature_count_search(spark, sample_dir, data, quick):
    counts, scores, selected_flags = zip(
        *training.search_feature_count(spark, sample_dir).collect()
    )
    assert (list(counts), sum(selected_flags)) == (quick.selection.feature_counts, 1)
    assert -data.y.var() < scores[0] < scores[1] < 0


def test_model_comparison(spark, sample_dir, data, quick):
    rows = training.compare_models(spark, sample_dir).collect()
    scores = {row.model_name: row.mean_neg_mse for row in rows}
    assert list(scores) == list(MODEL_KINDS)
    assert [row.mean_neg_mse for row in rows if row.is_best] == [max(scores.values())]
    assert (
        scores["lasso"] < scores["linear"] == pytest.approx(scores["ridge"], rel=0.02)
    )
    assert all(
        -0.65 * data.y.var() < score < 0
        for kind, score in scores.items()
        if kind != "lasso"
    )


def test_default_grid_size_and_seeded_sampling():
    settings = load_settings()
    grid = settings.tuning.grid
    n_candidates = settings.tuning.draws
    candidates = tuning.sample_grid(grid, n_candidates, settings.seed)
    assert (len(set(tuning.expand_grid(grid))), len(set(candidates))) == (1_920, 30)
    assert (
        candidates
        == tuning.sample_grid(grid, n_candidates, settings.seed)
        != tuning.sample_grid(grid, n_candidates, 7)
    )


@pytest.mark.parametrize(
    ("query", "n_settings"),
    [(training.tune_forest_random, 5), (training.tune_forest_grid, 32)],
)
def test_tuning_evaluates_distinct_candidates_and_flags_best(
    spark, sample_dir, quick, query, n_settings
):
    rows = query(spark, sample_dir).collect()
    assert (
        len({tuple(row[name] for name in training.TUNING_COLUMNS) for row in rows})
        == len(rows)
        == n_settings
    )
    best = max(rows, key=lambda row: row.mean_r2)
    assert [row for row in rows if row.is_best] == [best]
    assert 0.4 <= best.mean_r2 < 1


def test_training_job_end_to_end(spark, sample_dir, data, quick):
    scored_df = training.train_salary_model(spark, sample_dir)
    rows = scored_df.collect()
    ((model_name, n_features),) = {(row.model_name, row.n_features) for row in rows}
    assert model_name in MODEL_KINDS and n_features in (15, 16)
    assert all(
        row.predicted_salary == round(np.expm1(row.log_prediction)) for row in rows
    )
    assert data.error_against_ridge(predictions(scored_df)) <= 1.35


def test_training_reuses_saved_model_name_and_tuned_hyperparameters(
    spark, trainer, quick, output
):
    artifacts = Artifacts(spark, output)
    settings = replace(quick, compared_kinds=["lasso", "forest"])
    assert (
        training.run_training(
            trainer, artifacts, settings, compare=True, tune=True, train=False
        )
        is None
    )
    assert (artifacts.best_name(), len(artifacts.features())) in {
        ("forest", 15),
        ("forest", 16),
    }
    with pytest.raises(FileNotFoundError, match="saved model"):
        artifacts.model()
    model = training.run_training(trainer, artifacts, settings)
    assert list(model.features) == artifacts.features()
    assert (
        model.n_trees
        == artifacts.tuned_forest().n_trees
        != quick.default_forest.n_trees
    )


def test_best_model_fitted_during_comparison_matches_model_fitted_afterwards(
    spark, trainer, quick, tmp_path, monkeypatch
):
    settings = replace(
        quick,
        compared_kinds=["boosting"],
        selection=replace(quick.selection, model="ridge"),
    )
    predicted = []
    for has_idle_cores in (True, False):
        monkeypatch.setattr(Trainer, "leaves_cores_idle", has_idle_cores)
        artifacts = Artifacts(spark, str(tmp_path / str(has_idle_cores)))
        model = training.run_training(trainer, artifacts, settings, compare=True)
        predicted.append(predictions(model.predict(trainer.rows)))
    np.testing.assert_array_equal(*predicted)


def test_retraining_with_default_settings(spark, sample_dir, data):
    scored_df = training.retrain_saved_selection(spark, sample_dir)
    assert scored_df.select(
        "model_name", "n_features", "n_trees"
    ).distinct().collect() == [("forest", 16, 200)]
    predicted = predictions(scored_df)
    assert data.y.min() <= predicted.min() and predicted.max() <= data.y.max()
    assert data.error_against_ridge(predicted) <= 1.45


def test_retraining_requires_features_and_model_name_and_preserves_saved_values(
    spark, trainer, quick, output
):
    artifacts = Artifacts(spark, output)
    retrain = partial(training.run_retraining, trainer.rows, output, quick)
    with pytest.raises(FileNotFoundError, match="feature selection"):
        retrain(model_name="ridge")
    artifacts.save_features(["company_size", "industry_unheard_of"])
    with pytest.raises(FileNotFoundError, match="saved model name"):
        retrain()
    artifacts.save_best_name("forest")
    assert retrain().n_trees == quick.default_forest.n_trees
    ridge_model = retrain(features=["seniority_level"], model_name="ridge")
    assert (artifacts.model(), ridge_model.features) == (
        ("ridge", ridge_model),
        ("seniority_level",),
    )
    assert (artifacts.best_name(), artifacts.features()) == (
        "forest",
        ["company_size", "industry_unheard_of"],
    )


def test_feature_selection_methods(trainer, quick):
    def run_selection(method):
        return training.select_features(
            trainer, replace(quick, selection=replace(quick.selection, method=method))
        )

    assert run_selection("off") == list(trainer.features)
    elbow_features = run_selection("elbow")
    assert "seniority_level" in elbow_features
    assert {len(elbow_features), len(elbow_features) - 1} & set(
        quick.selection.feature_counts
    )


def test_training_rejects_invalid_options_without_writing_output(
    spark, trainer, quick, output
):
    artifacts = Artifacts(spark, output)
    with pytest.raises(ValueError, match="Unknown model kind 'svm'"):
        training.run_training(trainer, artifacts, quick, model_name="svm")
    with pytest.raises(ValueError, match="Only the forest"):
        training.run_training(trainer, artifacts, quick, model_name="ridge", tune=True)
    with pytest.raises(FileNotFoundError, match="saved model name"):
        training.run_training(trainer, artifacts, quick)
    with pytest.raises(ValueError, match="Cannot select 999"):
        training.select_features(
            trainer, replace(quick, selection=replace(quick.selection, n_features=999))
        )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "text",
    [
        "sed = 1",
        "[models.svm]",
        "model = 'svm'",
        "compared_kinds = ['svm']",
        "[models.ridge]\nalpha = 1",
        "scoring = 'accuracy'",
        "[tuning]\nscoring = 'accuracy'",
    ],
)
def test_load_settings_rejects_unknown_keys_and_values(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    with pytest.raises(ValueError, match="sed|svm|alpha|accuracy"):
        load_settings(str(path))


def test_exported_bundle_matches_ridge_predictions(spark, sample_dir, data):
    scored_df = training.export_model_bundle(spark, sample_dir)
    assert scored_df.first().model_name == "ridge"
    np.testing.assert_allclose(predictions(scored_df), data.ridge, rtol=1e-10)


def test_publish_requires_artifacts_and_load_requires_complete_bundle(
    spark, data, trainer, tmp_path
):
    artifact_dir = tmp_path / "artifacts"
    publish_dir = tmp_path / "deep" / "store"
    artifacts = Artifacts(spark, str(artifact_dir))
    with pytest.raises(FileNotFoundError, match="No artifact folder"):
        artifacts.publish(str(publish_dir))
    artifact_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="No artifacts"):
        artifacts.publish(str(publish_dir))

    artifacts.save_features(data.features)
    artifacts.save_model("linear", trainer.fit(Linear()))
    artifacts.publish(str(publish_dir))
    with pytest.raises(FileNotFoundError, match="preprocessing state"):
        Artifacts(spark, str(publish_dir)).bundle()

    save_preprocessor(data.preprocessor, str(artifact_dir))
    artifact_names = [
        "column_roles.json",
        "model",
        "model.json",
        "preprocessor.parquet",
        "selected_features.json",
    ]
    assert artifacts.publish(str(publish_dir)) == [
        str(publish_dir / name) for name in artifact_names
    ]
    assert Artifacts(spark, str(publish_dir)).bundle().model == artifacts.model()[1]
    with pytest.raises(ValueError, match="onto itself"):
        artifacts.publish(f"file:{artifact_dir}/")
