"""Experiments: train a model from a custom configuration, and compare all model kinds."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import Settings, load_settings
from postlens.functions.numbers import is_finite
from postlens.models.artifacts import Artifacts, ModelBundle
from postlens.models.published import load_feature_list
from postlens.models.specs import MODEL_KINDS, require_kind
from postlens.operators.metrics import Metric, mean_log_ratio, standard_metrics
from postlens.operators.preprocessing import save_preprocessor
from postlens.plans.evaluation import run_evaluation
from postlens.plans.preparation import artifact_folder, encode
from postlens.plans.training import resolve_final_spec, prepare_training, run_training
from postlens.schemas import require_columns, require_rows
from postlens.session import run_in_parallel
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.tables import load, write_table


def run_experiment(
    postings: DataFrame, test_set: DataFrame, output: str, settings: Settings
) -> DataFrame:
    """Prepare, train and cross-validate the configured model, then score ``test_set`` using the saved artifacts.

    Writes the artifacts and ``scores``, which contains each posting's unrounded ``prediction`` in euros, the model's
    feature count and its mean cross-validation score.
    """
    artifacts = Artifacts(postings.sparkSession, artifact_folder(output))
    require_columns(
        test_set, ("posting_id", *settings.columns.inputs), "the postings to score"
    )
    preprocessor, trainer = prepare_training(postings, settings, settings.folds)
    save_preprocessor(preprocessor, artifacts.folder)
    run_training(trainer, artifacts, settings, model_name=settings.model)
    features = artifacts.features()
    spec = resolve_final_spec(settings.model, artifacts, settings)
    cv_score = trainer.cross_validate([spec], features, settings.scoring).mean()
    score_cols = (
        F.lit(len(features)).alias("n_features"),
        "prediction",
        F.lit(float(cv_score)).alias("cv_score"),
    )
    return write_table(
        artifacts.bundle().predict(test_set).select("posting_id", *score_cols),
        output,
        "scores",
    )


def run_model_report(
    postings: DataFrame,
    test_set: DataFrame,
    output: str,
    settings: Settings,
    *,
    kinds: Sequence[str],
    metrics: Mapping[str, Metric],
    deciding_metric: str,
    higher_is_better: bool = False,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Fit each of ``kinds`` on ``postings`` and evaluate it on ``test_set``, in euros, with the given ``metrics``.

    Writes each evaluation, prefixed with its kind, and ``model_comparison``, which is returned. Its ``is_best`` column
    flags the kind with the best ``deciding_metric`` (the first on ties), or none if that metric fails for every kind.
    """
    spark = postings.sparkSession
    specs = {kind: settings.models[require_kind(kind)] for kind in kinds}
    if deciding_metric not in metrics:
        raise ValueError(
            f"The deciding metric {deciding_metric!r} is not among {', '.join(metrics)}"
        )
    require_rows(
        test_set.filter(is_finite("mean_salary")), "the test set with a known salary"
    )
    preprocessor, trainer = prepare_training(
        postings, settings, features=features, n_kinds=len(specs)
    )
    encoded = materialize(
        encode(test_set, preprocessor, for_training=False).drop("target")
    )

    def fit_and_evaluate(kind: str) -> DataFrame:
        model = ModelBundle(kind, preprocessor, trainer.fit(specs[kind]))
        evaluation = run_evaluation(encoded, model, output, prefix=kind, custom=metrics)
        n_cases = (
            F.lit(evaluation.summary.first().n_cases).cast("bigint").alias("n_cases")
        )
        return evaluation.custom.select(
            F.lit(kind).alias("model_name"), "metric", n_cases, "score", "failed"
        )

    scores = reduce(
        DataFrame.union,
        run_in_parallel(spark, [partial(fit_and_evaluate, kind) for kind in specs]),
    )
    ranking_scores = scores.filter(
        (F.col("metric") == deciding_metric) & ~F.col("failed")
    ).select("model_name", "score")
    kind_scores = dict(ranking_scores.take(len(specs)))
    best = (max if higher_is_better else min)(
        filter(kind_scores.__contains__, specs), key=kind_scores.get, default=None
    )
    comparison = scores.withColumn("is_best", F.col("model_name").eqNullSafe(best))
    return write_table(comparison.coalesce(1), output, "model_comparison")


def report_metrics() -> dict[str, Metric]:
    """Return the default metrics for a model report."""
    standard = standard_metrics()
    return {name: standard[name] for name in ("r2", "mae", "rmse", "mape")} | {
        "mean_log_ratio": mean_log_ratio()
    }


def _load_training_and_holdout(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name, spread=True)
        for name in ("postings", "holdout_postings")
    ]


def train_configured_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an experiment from a settings file: ridge on salary in euros, with revenue and job title among the inputs."""
    with resources.as_file(
        resources.files("postlens") / "experiments" / "revenue_and_title.toml"
    ) as path:
        settings = load_settings(str(path))
    return run_experiment(
        *_load_training_and_holdout(spark, data_dir),
        new_output_folder(spark, "experiment"),
        settings,
    )


def evaluate_model_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all six model kinds on the published features and flag the one with the lowest holdout MAE."""
    return run_model_report(
        *_load_training_and_holdout(spark, data_dir),
        new_output_folder(spark, "model-report"),
        load_settings(),
        kinds=list(MODEL_KINDS),
        metrics=report_metrics(),
        deciding_metric="mae",
        features=[row.feature for row in load_feature_list(spark, data_dir)],
    )
