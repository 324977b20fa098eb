"""Evaluation: evaluate a model on a test set, and earlier model runs from the prediction log."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import to_safe_file_name
from postlens.models.published import PublishedModel
from postlens.models.specs import ModelSpec
from postlens.operators import metrics, sampling
from postlens.operators.estimates import Scorer
from postlens.operators.preprocessing import Imputer
from postlens.session import run_in_parallel
from postlens.sources.files import join_path, write_text
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.small import collect_bounded, create_local_df
from postlens.sources.tables import load, write_table

log = logging.getLogger(__name__)

REPORT_FILE = "evaluation_report.txt"


@dataclass(frozen=True)
class Evaluation:
    """Per-case errors, and a one-row ``summary`` with all metrics, ``n_skipped``, the grades and a report.

    ``custom`` has a row (metric, score, failed) for each caller-supplied metric, or is None if there are none.
    """

    errors: DataFrame
    summary: DataFrame
    custom: DataFrame | None


def run_evaluation(
    test_set: DataFrame,
    model: Scorer,
    output_dir: str,
    save: bool = True,
    prefix: str | None = None,
    custom: Mapping[str, metrics.Metric] | None = None,
) -> Evaluation:
    """Score a test set once and compute error metrics over the rows with a finite ``mean_salary``.

    With ``save``, writes the errors, the standard and ``custom`` metrics, a text report, the error chart data and the
    top feature importances, prepending ``prefix`` to each output name.
    """
    if model is None or isinstance(model, ModelSpec):
        raise ValueError("Refusing to evaluate a model that was never fitted")
    spark = test_set.sparkSession
    title = F.lit(prefix or "the model")
    salary_cols = F.col("mean_salary").alias("actual"), F.rint("prediction").alias(
        "predicted"
    )
    predictions = materialize(
        metrics.flag_valid_cases(
            model.predict(test_set).select("posting_id", *salary_cols)
        )
    )
    errors = metrics.with_errors(predictions.filter("is_case").drop("is_case"))
    metrics_df = metrics.measure(errors)
    extra_cols = {
        "n_skipped": predictions.count() - F.col("n_cases"),
        "report": metrics.format_report(title),
    }
    graded = metrics.with_grades(metrics_df).withColumns(extra_cols)
    summary_row = graded.first()
    if summary_row.n_cases == 0:
        raise ValueError("The test set has no rows with a known salary")
    log.info("%s", summary_row.report)
    summary = create_local_df(spark, [summary_row], graded.schema)
    scores = (
        metrics.score_custom_metrics(errors.withColumn("run_name", title), custom).drop(
            "run_name"
        )
        if custom
        else None
    )

    if save:
        importances = metrics.rank_importances(spark, model.importances())
        tables = {
            "predictions": errors,
            "metrics": summary.select(*metrics_df.columns),
            "error_histograms": metrics.error_histograms(errors),
            "error_scatter": sampling.sample(errors),
            "top_features": importances.filter(
                F.col("importance_rank") <= metrics.TOP_FEATURES
            ),
            **({"custom_metrics": scores} if custom else {}),
        }
        run_in_parallel(
            spark,
            [
                partial(write_table, df, output_dir, name, prefix)
                for name, df in tables.items()
            ],
        )
        write_text(
            spark, join_path(output_dir, REPORT_FILE, prefix), summary_row.report
        )
    return Evaluation(errors, summary, scores)


def run_error_export(
    prediction_log: DataFrame, output_dir: str
) -> tuple[DataFrame, int]:
    """Write ``prediction_errors``, partitioned by run. Return the table and the number of skipped entries."""
    entries = metrics.with_predicted_euros(
        metrics.deduplicate_prediction_log(prediction_log)
    )
    skip_obs = Observation()
    observed = materialize(
        entries.observe(skip_obs, F.count_if(~F.col("is_case")).alias("n"))
    )
    errors = metrics.with_errors(observed.filter("is_case").drop("is_case"))
    output_df = errors.withColumn("run", to_safe_file_name(F.col("run_name")))
    written = write_table(
        output_df, output_dir, "prediction_errors", partition_by=["run"]
    )
    n_skipped = skip_obs.get["n"]
    log.info("Left out %d entries without a finite pay and prediction", n_skipped)
    return written.drop("run"), n_skipped


def run_grading(
    prediction_log: DataFrame, output_dir: str, currency: str = "€"
) -> DataFrame:
    """Grade each logged run and write its report to a text file prefixed with the run name."""
    spark = prediction_log.sparkSession
    graded = metrics.with_grades(
        metrics.measure(metrics.compute_logged_errors(prediction_log), ["run_name"])
    )
    report = metrics.format_report(F.col("run_name"), currency).alias("report")
    reports = graded.select(
        "run_name", "r2", "mape", "fit_grade", "accuracy_grade", report
    )
    reports_with_prefix = reports.withColumn(
        "prefix", to_safe_file_name(F.col("run_name"))
    )
    runs = collect_bounded(reports_with_prefix, metrics.MAX_RUNS, "model runs")
    for run in runs:
        write_text(spark, join_path(output_dir, REPORT_FILE, run.prefix), run.report)
    return create_local_df(spark, runs, reports_with_prefix.schema).drop("prefix")


def _load_errors(spark: SparkSession, data_dir: str, *segment_cols: str) -> DataFrame:
    return metrics.compute_logged_errors(
        load(spark, data_dir, "prediction_log"), *segment_cols
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published model on the imputed holdout postings and return its main metrics and grades."""
    fit_imputer = partial(Imputer.fit, load(spark, data_dir, "postings"))
    model, imputer = run_in_parallel(
        spark, [partial(PublishedModel.load, spark, data_dir), fit_imputer]
    )
    test_set = imputer.transform(load(spark, data_dir, "holdout_postings", spread=True))
    summary = run_evaluation(
        test_set, model, new_output_folder(spark, "evaluation")
    ).summary
    metric_cols = ("mae", "rmse", "r2", "mape", "within_10")
    return summary.select(
        "n_cases", "n_skipped", *metric_cols, "fit_grade", "accuracy_grade"
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged case's prediction in euros, with its residual, absolute error and percentage error."""
    errors, _ = run_error_export(
        load(spark, data_dir, "prediction_log"), new_output_folder(spark, "errors")
    )
    return errors


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 regression metrics for each logged run."""
    return metrics.measure(_load_errors(spark, data_dir), ["run_name"])


def grade_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's fit and accuracy grades, with a text report."""
    return run_grading(
        load(spark, data_dir, "prediction_log"), new_output_folder(spark, "grades")
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of each logged run's residuals and percentage errors."""
    return metrics.error_histograms(
        materialize(_load_errors(spark, data_dir)), ["run_name"]
    )


def error_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of each run's cases, for predicted-vs-actual and residual plots."""
    errors = materialize(
        _load_errors(spark, data_dir).select(
            "run_name", "case_id", "actual", "predicted", "residual"
        )
    )
    return sampling.sample_per_group(errors, ["run_name"], "case_id")


def rank_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged runs on the cases that all of them scored."""
    return metrics.rank_runs(_load_errors(spark, data_dir))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each logged run's bias and error by region, seniority and salary band."""
    segment_cols = ("location", "seniority_level")
    return metrics.errors_by_segment(
        materialize(_load_errors(spark, data_dir, *segment_cols)), segment_cols
    )


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged run on four custom metrics. A failing metric does not affect the others."""
    standard = metrics.standard_metrics()
    metrics_by_name = {
        "r2": standard["r2"],
        "mae": standard["mae"],
        "median_absolute_error": metrics.median_absolute_error,
        "mean_log_ratio": metrics.mean_log_ratio(),
    }
    return metrics.score_custom_metrics(
        materialize(_load_errors(spark, data_dir)), metrics_by_name
    )
