"""Training jobs: feature selection, model comparison, hyperparameter tuning, final fit and export."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import Settings, load_settings
from postlens.models import tuning
from postlens.models.artifacts import Artifacts, ModelBundle
from postlens.models.published import load_feature_list
from postlens.models.selection import (
    elbow,
    eliminate_by_model,
    score_feature_counts,
    get_selected_features,
)
from postlens.models.specs import Boosting, Forest, ModelSpec, require_kind
from postlens.models.trainer import Model, Trainer
from postlens.operators.estimates import with_estimate
from postlens.operators.metrics import TOP_FEATURES, rank_importances
from postlens.operators.preprocessing import Preprocessor, save_preprocessor
from postlens.plans.preparation import encode
from postlens.session import run_in_parallel
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.small import create_local_df
from postlens.sources.tables import load, write_table

log = logging.getLogger(__name__)

TUNING_COLUMNS = {
    "n_trees": "int",
    "max_depth": "int",
    "min_split_rows": "int",
    "min_leaf_rows": "int",
    "features_per_split": "string",
    "bootstrap": "boolean",
}
# Forest hyperparameters that stand in for a previous tuning run in the retraining query.
PUBLISHED_TUNED_FOREST = Forest(
    n_trees=200,
    max_depth=10,
    min_split_rows=10,
    min_leaf_rows=5,
    features_per_split="0.5",
)


def select_features(trainer: Trainer, settings: Settings) -> list[str]:
    """Select the training features using the configured method."""
    selection = settings.selection
    spec = settings.ranking_model()
    if selection.method == "off":
        return list(trainer.features)
    n_features = selection.n_features
    if selection.method == "elbow":
        n_features = elbow(
            score_feature_counts(
                trainer,
                spec,
                selection.feature_counts,
                selection.step,
                settings.scoring,
            )
        )
    return get_selected_features(
        eliminate_by_model(trainer, spec, n_features, selection.step),
        selection.always_keep,
    )


def run_comparison(
    trainer: Trainer,
    features: Sequence[str],
    artifacts: Artifacts,
    settings: Settings,
    ahead: Sequence[Boosting] = (),
) -> dict[str, float]:
    """Cross-validate the configured model kinds and save the name of the best. Ties go to the first."""
    specs = {
        kind: settings.models[require_kind(kind)] for kind in settings.compared_kinds
    }
    scores = tuning.compare_model_kinds(
        trainer, specs, features, settings.scoring, ahead
    )
    log.info("Cross-validated scores: %s", scores)
    artifacts.save_best_name(max(scores, key=scores.get))
    return scores


def run_tuning(
    trainer: Trainer,
    features: Sequence[str],
    artifacts: Artifacts,
    forests: Sequence[Forest],
    scoring: str,
) -> dict[Forest, float]:
    """Cross-validate ``forests`` and save the best hyperparameters for later training. Ties go to the first."""
    scores = tuning.score_forests(trainer, forests, features, scoring)
    best_spec = max(scores, key=scores.get)
    log.info(
        "Best of %d forests, with %s %.4f: %s",
        len(scores),
        scoring,
        scores[best_spec],
        best_spec,
    )
    artifacts.save_tuned_forest(best_spec)
    return scores


def _get_candidate_forests(settings: Settings, search: str) -> list[Forest]:
    if search == "grid":
        return tuning.expand_grid(settings.tuning.grid)
    return tuning.sample_grid(
        settings.tuning.grid, settings.tuning.draws, settings.seed
    )


def resolve_final_spec(
    name: str, artifacts: Artifacts, settings: Settings
) -> ModelSpec:
    """Return the final spec for a model kind. A forest uses the saved tuned spec, falling back to the default."""
    return (
        (artifacts.tuned_forest() or settings.default_forest)
        if name == "forest"
        else settings.models[name]
    )


def _save_final(model: Model, name: str, artifacts: Artifacts) -> Model:
    artifacts.save_model(name, model)
    log.info(
        "Saved a %s model on %d features in %s",
        name,
        len(model.features),
        artifacts.folder,
    )
    return model


def _fit_final(
    trainer: Trainer,
    features: Sequence[str],
    name: str,
    artifacts: Artifacts,
    settings: Settings,
) -> Model:
    return _save_final(
        trainer.fit(resolve_final_spec(name, artifacts, settings), features),
        name,
        artifacts,
    )


def _compare_and_prefit(
    trainer: Trainer,
    features: Sequence[str],
    candidates: Sequence[str],
    artifacts: Artifacts,
    settings: Settings,
) -> dict[str, Model]:
    """Run the model comparison while fitting the boosting ``candidates`` on the full training set.

    Boosting builds trees sequentially, so a standalone fit is slow regardless of core count. If cores are idle, the fits
    run in parallel with the comparison and are returned. Otherwise they share its data passes and the trainer keeps them.
    """
    specs = {kind: settings.models[require_kind(kind)] for kind in candidates}
    boosting_specs = {
        kind: spec for kind, spec in specs.items() if isinstance(spec, Boosting)
    }
    if not trainer.leaves_cores_idle:
        run_comparison(
            trainer, features, artifacts, settings, list(boosting_specs.values())
        )
        return {}
    fits = [partial(trainer.fit, spec, features) for spec in boosting_specs.values()]
    _, *models = run_in_parallel(
        trainer.spark,
        [partial(run_comparison, trainer, features, artifacts, settings), *fits],
    )
    return dict(zip(boosting_specs, models))


def run_training(
    trainer: Trainer,
    artifacts: Artifacts,
    settings: Settings,
    *,
    compare: bool = False,
    tune: bool = False,
    train: bool = True,
    model_name: str | None = None,
) -> Model | None:
    """Select and save features, then run the enabled compare, tune and train steps. Return the saved model, if any.

    Trains ``model_name`` if given, the forest when tuning, and otherwise the best model from this or a previous
    comparison. A forest uses saved tuned hyperparameters when available. Validation happens up front, so invalid
    options fail before the first fit.
    """
    name = model_name and require_kind(model_name)
    if tune:
        if name not in (None, "forest"):
            raise ValueError(f"Only the forest can be tuned, not {name}")
        name = "forest"
    if train and not compare:
        name = name or artifacts.best_name()

    features = select_features(trainer, settings)
    artifacts.save_features(features)
    prefit_models = {}
    if compare:
        candidates = [name] if name else settings.compared_kinds
        prefit_models = _compare_and_prefit(
            trainer, features, candidates if train else [], artifacts, settings
        )
    if tune:
        forests = _get_candidate_forests(settings, settings.tuning.search)
        run_tuning(trainer, features, artifacts, forests, settings.tuning.scoring)
    if not train:
        return None
    name = name or artifacts.best_name()
    if name in prefit_models:
        return _save_final(prefit_models[name], name, artifacts)
    return _fit_final(trainer, features, name, artifacts, settings)


def run_retraining(
    encoded: DataFrame,
    folder: str,
    settings: Settings,
    features: Sequence[str] | None = None,
    model_name: str | None = None,
) -> Model:
    """Refit the final model using the artifacts of previous runs in ``folder``, and save it there.

    Skips feature selection, comparison and tuning, and leaves their saved results unchanged. ``features`` and
    ``model_name`` override the saved values; it is an error if either is neither passed nor saved.
    """
    artifacts = Artifacts(encoded.sparkSession, folder)
    features = features or artifacts.features()
    name = require_kind(model_name) if model_name else artifacts.best_name()
    model = _fit_final(
        Trainer(encoded, features, settings.seed), features, name, artifacts, settings
    )
    if not artifacts.has_features():
        artifacts.save_features(features)
    return model


def prepare_training(
    postings: DataFrame,
    settings: Settings,
    folds: int = 1,
    features: Sequence[str] | None = None,
    n_kinds: int = 1,
) -> tuple[Preprocessor, Trainer]:
    """Fit the preprocessor on all ``postings`` and build a trainer over them, using all features by default.

    With multiple ``folds`` or model kinds, the encoded rows are materialized so that each is encoded only once.
    """
    preprocessor = Preprocessor.fit(
        postings, settings.preparation.vocabulary_size, settings.columns
    )
    encoded = encode(postings, preprocessor, for_training=True)
    train_df = materialize(encoded) if max(folds, n_kinds) > 1 else encoded
    return preprocessor, Trainer(
        train_df, features or preprocessor.feature_names(), settings.seed, folds
    )


def _prepare(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    folds: int = 1,
    features: Sequence[str] | None = None,
) -> tuple[Preprocessor, Trainer]:
    return prepare_training(
        load(spark, data_dir, "postings", spread=True), settings, folds, features
    )


def _prepare_with_published_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Trainer:
    features = [row.feature for row in load_feature_list(spark, data_dir)]
    return _prepare(spark, data_dir, settings, settings.folds, features)[1]


def _new_artifacts(spark: SparkSession) -> Artifacts:
    return Artifacts(spark, new_output_folder(spark, "artifacts"))


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_postings", spread=True)


def train_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training job, then reload the saved best model and return its holdout predictions."""
    settings = load_settings()
    artifacts = _new_artifacts(spark)
    preprocessor, trainer = _prepare(spark, data_dir, settings, settings.folds)
    save_preprocessor(preprocessor, artifacts.folder)
    run_training(trainer, artifacts, settings, compare=True)
    bundle = artifacts.bundle()
    return with_estimate(_load_holdout(spark, data_dir), bundle).select(
        "posting_id",
        F.lit(bundle.name).alias("model_name"),
        F.lit(len(bundle.model.features)).alias("n_features"),
        "log_prediction",
        "predicted_salary",
    )


def retrain_saved_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end retraining job from a folder seeded with the published features and tuned forest spec.

    Reloads the saved forest and returns its holdout predictions.
    """
    settings = load_settings()
    artifacts = _new_artifacts(spark)
    artifacts.save_features([row.feature for row in load_feature_list(spark, data_dir)])
    artifacts.save_best_name("forest")
    artifacts.save_tuned_forest(PUBLISHED_TUNED_FOREST)
    postings = load(spark, data_dir, "postings", spread=True)
    preprocessor = Preprocessor.fit(
        postings, settings.preparation.vocabulary_size, settings.columns
    )
    save_preprocessor(preprocessor, artifacts.folder)

    run_retraining(
        encode(postings, preprocessor, for_training=True), artifacts.folder, settings
    )
    bundle = artifacts.bundle()
    return bundle.predict(_load_holdout(spark, data_dir)).select(
        "posting_id",
        F.lit(bundle.name).alias("model_name"),
        F.lit(len(bundle.model.features)).alias("n_features"),
        F.lit(bundle.model.n_trees).alias("n_trees"),
        "log_prediction",
    )


def export_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a ridge model with its preprocessor, then score the holdout set using only the published copy."""
    settings = load_settings()
    artifacts = _new_artifacts(spark)
    preprocessor, trainer = _prepare(spark, data_dir, settings)
    save_preprocessor(preprocessor, artifacts.folder)
    artifacts.save_features(trainer.features)
    artifacts.save_model("ridge", trainer.fit(settings.models["ridge"]))
    store_folder = new_output_folder(spark, "model-store")
    artifacts.publish(store_folder)
    bundle = Artifacts(spark, store_folder).bundle()
    predictions_df = bundle.predict(_load_holdout(spark, data_dir))
    return predictions_df.select(
        "posting_id", F.lit(bundle.name).alias("model_name"), "log_prediction"
    )


def _fit_and_predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Fit one model kind on all features, save it, and return its ``log_prediction`` for each holdout posting."""
    settings = load_settings()
    preprocessor, trainer = _prepare(spark, data_dir, settings)
    model = trainer.fit(settings.models[kind])
    _new_artifacts(spark).save_model(kind, model)
    return (
        ModelBundle(kind, preprocessor, model)
        .predict(_load_holdout(spark, data_dir))
        .select("posting_id", "log_prediction")
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares (minimum-norm solution) and return holdout predictions."""
    return _fit_and_predict(spark, data_dir, "linear")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression, the baseline for the other models, and return holdout predictions."""
    return _fit_and_predict(spark, data_dir, "ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso regression and return holdout predictions."""
    return _fit_and_predict(spark, data_dir, "lasso")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 300-tree random forest and return holdout predictions."""
    return _fit_and_predict(spark, data_dir, "forest")


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 300 shallow gradient-boosted trees and return holdout predictions."""
    return _fit_and_predict(spark, data_dir, "boosting")


def fit_regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized gradient-boosted trees and return holdout predictions.

    Uses deeper trees and a higher learning rate, constrained by a minimum leaf size and minimum split gain.
    """
    return _fit_and_predict(spark, data_dir, "regularized_boosting")


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feature importances of the default forest and return the top ten."""
    settings = load_settings()
    _, trainer = _prepare(spark, data_dir, settings)
    ranked_df = rank_importances(
        spark, trainer.fit(settings.default_forest).importances()
    )
    saved_df = write_table(
        ranked_df, new_output_folder(spark, "importances"), "feature_importances"
    )
    return saved_df.filter(F.col("importance_rank") <= TOP_FEATURES)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative MSE per fold for the default forest and for a baseline that always predicts the mean."""
    settings = load_settings()
    _, trainer = _prepare(spark, data_dir, settings, settings.folds)
    (scores,) = trainer.cross_validate([settings.default_forest])
    fold_metrics = zip(trainer.fold_sizes, scores, -trainer.baseline_mse())
    rows = [
        (fold, *metrics, scores.mean()) for fold, metrics in enumerate(fold_metrics)
    ]
    schema = "fold int, n_rows bigint, neg_mse double, baseline_neg_mse double, mean_neg_mse double"
    return create_local_df(spark, rows, schema)


def _run_feature_elimination(
    spark: SparkSession, data_dir: str, settings: Settings, spec: ModelSpec
) -> DataFrame:
    _, trainer = _prepare(spark, data_dir, settings)
    elimination_rounds = eliminate_by_model(
        trainer, spec, settings.selection.n_features, settings.selection.step
    )
    selected = get_selected_features(elimination_rounds, settings.selection.always_keep)
    _new_artifacts(spark).save_features(selected)
    rows = [
        (feature, round_no, feature in selected)
        for feature, round_no in elimination_rounds.items()
    ]
    return create_local_df(
        spark, rows, "feature string, dropped_in_round int, is_selected boolean"
    )


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination by forest importance and save the selected features.

    Returns each feature's elimination round and whether it was selected.
    """
    settings = load_settings()
    return _run_feature_elimination(spark, data_dir, settings, settings.default_forest)


def eliminate_features_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's elimination round by ridge coefficient magnitude. All fits share one pass over the data."""
    settings = load_settings()
    return _run_feature_elimination(spark, data_dir, settings, settings.models["ridge"])


def search_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated negative MSE for each candidate feature count, flagging the elbow point."""
    settings = load_settings()
    selection = settings.selection
    _, trainer = _prepare(spark, data_dir, settings, settings.folds)
    scores = score_feature_counts(
        trainer, settings.default_forest, selection.feature_counts, selection.step
    )
    rows = [
        (n_features, score, n_features == elbow(scores))
        for n_features, score in scores.items()
    ]
    return create_local_df(
        spark, rows, "n_features int, mean_neg_mse double, is_chosen boolean"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the six kinds of model on the published feature selection, with the best marked."""
    settings = load_settings()
    artifacts = _new_artifacts(spark)
    trainer = _prepare_with_published_features(spark, data_dir, settings)
    scores = run_comparison(trainer, trainer.features, artifacts, settings)
    best_name = artifacts.best_name()
    rows = [(kind, score, kind == best_name) for kind, score in scores.items()]
    return create_local_df(
        spark, rows, "model_name string, mean_neg_mse double, is_best boolean"
    )


def _tune_and_refit(spark: SparkSession, data_dir: str, search: str) -> DataFrame:
    settings = load_settings()
    artifacts = _new_artifacts(spark)
    trainer = _prepare_with_published_features(spark, data_dir, settings)
    forests = _get_candidate_forests(settings, search)
    scores = run_tuning(
        trainer, trainer.features, artifacts, forests, settings.tuning.scoring
    )
    best_spec = artifacts.tuned_forest()
    artifacts.save_model("forest", trainer.fit(best_spec))
    rows = [
        (
            draw_no,
            *(getattr(forest, name) for name in TUNING_COLUMNS),
            score,
            forest == best_spec,
        )
        for draw_no, (forest, score) in enumerate(scores.items(), start=1)
    ]
    params_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in TUNING_COLUMNS.items()
    )
    return create_local_df(
        spark, rows, f"draw_no int, {params_ddl}, mean_r2 double, is_best boolean"
    )


def tune_forest_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search over 30 forests and return their cross-validated R-squared scores.

    Saves the best hyperparameters and the forest refitted with them.
    """
    return _tune_and_refit(spark, data_dir, "random")


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full grid search and return each forest's cross-validated R-squared score.

    Saves the best hyperparameters and the forest refitted with them.
    """
    return _tune_and_refit(spark, data_dir, "grid").drop("draw_no")
