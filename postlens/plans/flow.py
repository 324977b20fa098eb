"""Resumable end-to-end workflow: prepare, train and evaluate under one output folder.

Stages share data only through persisted outputs, so any of them can run in a later session.
"""

import hashlib
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import Settings, load_settings
from postlens.models.artifacts import Artifacts, ModelBundle
from postlens.models.trainer import Trainer
from postlens.operators.preprocessing import load_preprocessor
from postlens.operators.quantiles import compute_quantiles
from postlens.plans.evaluation import run_evaluation
from postlens.plans.preparation import (
    SPLITS,
    artifact_folder,
    load_encoded,
    run_preparation,
)
from postlens.plans.training import run_training
from postlens.sources.files import join_path, require_path
from postlens.sources.journal import Journal
from postlens.sources.scratch import new_output_folder, create_scratch_folder
from postlens.sources.small import create_local_df
from postlens.sources.tables import load, table_path, write_table

log = logging.getLogger(__name__)

STAGES = ("prepare", "train", "evaluate")
SUMMARY_TABLE = "summary"


def open_journal(spark: SparkSession, output: str) -> Journal:
    """Open the journal that tracks stage runs for the workflow in ``output``."""
    return Journal(spark, join_path(output, "journal"), STAGES)


def load_trainer(
    spark: SparkSession, prepared: str, settings: Settings, in_folds: bool = True
) -> Trainer:
    """The training set that the prepare stage saved in the folder ``prepared``. Cross-validation needs ``in_folds``."""
    features = load_preprocessor(spark, artifact_folder(prepared)).feature_names()
    return Trainer(
        load_encoded(spark, prepared, "train"),
        features,
        settings.seed,
        settings.folds if in_folds else 1,
    )


def _evaluate(spark: SparkSession, prepared: str, trained: str, output: str) -> None:
    """Evaluate the saved model on the saved test set against a baseline that predicts the median training salary."""
    train, test = (load_encoded(spark, prepared, split) for split in SPLITS)
    name, model = Artifacts(spark, artifact_folder(trained)).model()
    bundle = ModelBundle(
        name, load_preprocessor(spark, artifact_folder(prepared)), model
    )
    evaluation = run_evaluation(test, bundle, join_path(output, "evaluation"))
    (median,) = compute_quantiles(train, "mean_salary", [0.5])
    (baseline_mae,) = evaluation.errors.agg(
        F.avg(F.abs(F.col("actual") - median))
    ).first()
    summary = evaluation.summary.select(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        (F.col("n_cases") + F.col("n_skipped")).alias("n_test"),
        F.lit(len(model.features)).alias("n_features"),
        *("mae", "rmse", "r2", "mape"),
        F.lit(baseline_mae).alias("baseline_mae"),
    )
    write_table(summary, output, SUMMARY_TABLE)


def _fingerprint(stage: str, settings: Settings, tune: bool, model_name: str) -> str:
    """Hash the settings that the outputs of ``stage`` depend on."""
    preparation_settings = (settings.seed, settings.preparation, settings.columns)
    stage_settings = (
        preparation_settings if stage == "prepare" else (settings, tune, model_name)
    )
    return hashlib.sha256(repr(stage_settings).encode()).hexdigest()


def run_stages(
    spark: SparkSession,
    postings: DataFrame | None,
    output: str,
    settings: Settings,
    *,
    stages: Collection[str] = STAGES,
    tune: bool = False,
    save: bool = True,
    resume: bool = False,
    model_name: str | None = None,
) -> DataFrame | None:
    """Run the selected ``stages`` and return a one-row metrics summary if they include evaluation.

    Any omitted upstream stage must already be complete. Only the prepare stage requires ``postings``. If ``resume``
    is true, stages already completed with the same settings are skipped. If ``save`` is false, new results are
    written to a scratch folder and ``output`` is only read. ``model_name`` overrides the configured model type.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
    model_name = model_name or settings.model
    work_dir = output if save else create_scratch_folder(spark)
    saved_journal = open_journal(spark, output)
    journal = saved_journal if save else open_journal(spark, work_dir)
    stage_dirs = dict.fromkeys(STAGES, output)

    def prepare() -> None:
        run_preparation(postings, work_dir, settings)

    def train() -> None:
        trainer = load_trainer(
            spark,
            stage_dirs["prepare"],
            settings,
            tune or settings.selection.method == "elbow",
        )
        run_training(
            trainer,
            Artifacts(spark, artifact_folder(work_dir)),
            settings,
            tune=tune,
            model_name=model_name,
        )

    def evaluate() -> None:
        _evaluate(spark, stage_dirs["prepare"], stage_dirs["train"], work_dir)

    upstream_ran = False
    last_stage_index = max(map(STAGES.index, stages), default=-1)
    for stage, run_stage in zip(
        STAGES[: last_stage_index + 1], (prepare, train, evaluate)
    ):
        fingerprint = _fingerprint(stage, settings, tune, model_name)
        completion = None if upstream_ran else saved_journal.completion(stage)
        if completion and (
            stage not in stages or (resume and completion.fingerprint == fingerprint)
        ):
            log.info("Using the %s stage of attempt %d", stage, completion.attempt)
            continue
        if stage not in stages:
            raise FileNotFoundError(
                f"There is no finished, current {stage} stage in {output}; run that stage too"
            )
        if stage == "prepare" and postings is None:
            raise ValueError("The prepare stage needs cleaned postings")
        with journal.running(stage, fingerprint):
            run_stage()
        stage_dirs[stage], upstream_ran = work_dir, True

    if "evaluate" not in stages:
        return None
    summary_path = table_path(stage_dirs["evaluate"], SUMMARY_TABLE)
    require_path(spark, summary_path, "saved summary")
    return spark.read.parquet(summary_path)


def get_stage_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return the completing attempt, completion count and row count for each completed stage in ``output``."""
    journal = open_journal(spark, output)
    completions = list(filter(None, map(journal.completion, STAGES)))
    rows = []
    if completions:
        n_train, n_test = (
            load_encoded(spark, output, split).count() for split in SPLITS
        )
        completed_stages = [entry.stage for entry in journal.entries if entry.finished]
        for entry, n_rows in zip(completions, (n_train + n_test, n_train, n_test)):
            rows.append(
                (
                    entry.stage,
                    entry.attempt,
                    completed_stages.count(entry.stage),
                    n_rows,
                )
            )
    return create_local_df(
        spark, rows, "stage string, finished_in int, times_finished int, n_rows bigint"
    )


def run_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow with default settings and return the split sizes and the random forest's test metrics."""
    return run_stages(
        spark,
        load(spark, data_dir, "postings"),
        new_output_folder(spark, "flow"),
        load_settings(),
    )


def resume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow through training, resume it in a second attempt, and return the progress of each stage."""
    output = new_output_folder(spark, "flow")
    settings = load_settings()
    run_stages(
        spark,
        load(spark, data_dir, "postings"),
        output,
        settings,
        stages=("prepare", "train"),
    )
    summary = run_stages(spark, None, output, settings, resume=True).first()
    return get_stage_progress(spark, output).withColumn(
        "mae", F.when(F.col("stage") == "evaluate", summary.mae)
    )
