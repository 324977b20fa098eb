"""Model evaluation metrics. A *case* is a row with ``actual`` and ``predicted`` salaries in euros."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark import errors as spark_errors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.numbers import (
    finite,
    is_finite,
    sample_variance,
    from_log_scale,
    has_variation,
)
from postlens.operators.distributions import compute_histograms
from postlens.operators.quantiles import compute_group_quantiles
from postlens.operators.relational import join_broadcast_or_salted, with_rank
from postlens.session import run_in_parallel
from postlens.sources.small import collect_bounded, create_local_df, pin

log = logging.getLogger(__name__)

# Inclusive percentage error thresholds for the within_* metrics.
TOLERANCES = (5, 10, 15)
# Minimum R² and maximum MAPE for each grade.
FIT_GRADES = {"excellent": 0.9, "good": 0.8, "moderate": 0.7}
ACCURACY_GRADES = {"high": 10, "moderate": 20}
LOWEST_GRADE = "needs improvement"
ERROR_BINS = 30
TOP_FEATURES = 10
MAX_RUNS = 100_000

# A custom metric: an aggregate, or a function mapping cases to a DataFrame of ``run_name`` and one score column.
Metric = Column | Callable[[DataFrame], DataFrame]
# Exceptions raised by a faulty metric. Cluster and storage failures are not included, so they still fail the job.
METRIC_ERRORS = (
    ArithmeticError,
    AttributeError,
    LookupError,
    TypeError,
    ValueError,
    spark_errors.AnalysisException,
    spark_errors.ArithmeticException,
    spark_errors.ArrayIndexOutOfBoundsException,
    spark_errors.IllegalArgumentException,
    spark_errors.PythonException,
    spark_errors.SparkRuntimeException,
)


def with_errors(cases_df: DataFrame) -> DataFrame:
    """Add ``residual``, ``absolute_error`` and ``percentage_error`` (null when the actual salary is 0)."""
    residual = F.col("actual") - F.col("predicted")
    pct_error = F.abs(F.try_divide(residual, "actual")) * 100
    return cases_df.withColumns(
        {
            "residual": residual,
            "absolute_error": F.abs(residual),
            "percentage_error": pct_error,
        }
    )


def flag_valid_cases(df: DataFrame) -> DataFrame:
    """Add ``is_case``: whether both ``actual`` and ``predicted`` are finite."""
    return df.withColumn(
        "is_case", (is_finite("actual") & is_finite("predicted")).eqNullSafe(True)
    )


def with_predicted_euros(log_df: DataFrame) -> DataFrame:
    """Replace ``log_prediction`` with ``predicted`` in euros and flag valid cases."""
    return flag_valid_cases(
        log_df.withColumn("predicted", from_log_scale(finite("log_prediction"))).drop(
            "log_prediction"
        )
    )


def deduplicate_prediction_log(log_df: DataFrame, *segment_cols: str) -> DataFrame:
    """Deduplicate the log. Rows with the same key are identical, so only the required columns are compared."""
    return log_df.select(
        "run_name", "case_id", *segment_cols, "actual", "log_prediction"
    ).distinct()


def compute_logged_errors(log_df: DataFrame, *segment_cols: str) -> DataFrame:
    """Compute errors for the distinct valid cases in a prediction log, keeping ``segment_cols``."""
    return with_errors(
        with_predicted_euros(deduplicate_prediction_log(log_df, *segment_cols))
        .filter("is_case")
        .drop("is_case")
    )


def standard_metrics() -> dict[str, Column]:
    """Return the case count and the sixteen evaluation metrics as aggregates over :func:`with_errors` output."""
    n = F.count("*")
    mae = F.avg("absolute_error")
    mean_actual = F.avg("actual")
    mse = F.avg(F.col("residual") * F.col("residual"))
    r2 = 1 - F.try_divide(mse, F.var_pop("actual"))
    within_counts = {
        tolerance: F.count_if(F.col("percentage_error") <= tolerance)
        for tolerance in TOLERANCES
    }
    return {
        "n_cases": n,
        "mae": mae,
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(has_variation("actual"), r2).when(
            n > 1, (mse == 0).cast("double")
        ),
        "mape": F.avg("percentage_error"),
        "mean_actual": mean_actual,
        "mean_predicted": F.avg("predicted"),
        "std_actual": F.sqrt(sample_variance("actual")),
        "std_predicted": F.sqrt(sample_variance("predicted")),
        "mae_percent": F.try_divide(mae, mean_actual) * 100,
        "rmse_percent": F.try_divide(F.sqrt(mse), mean_actual) * 100,
        "mean_residual": F.avg("residual"),
        "std_residual": F.sqrt(sample_variance("residual")),
        **{
            f"within_{tolerance}": F.try_divide(100 * count, n)
            for tolerance, count in within_counts.items()
        },
    }


def measure(
    errors: DataFrame,
    keys: Sequence[str] = (),
    metric_names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the standard metrics, or only ``metric_names``, per group in one aggregation. Supports streaming."""
    metrics = standard_metrics()
    return errors.groupBy(*keys).agg(
        *(metrics[name].alias(name) for name in metric_names or metrics)
    )


def with_grades(metrics_df: DataFrame) -> DataFrame:
    """Add ``fit_grade`` from R² and ``accuracy_grade`` from MAPE. Undefined metrics get the lowest grade."""
    fit = (F.when(F.col("r2") >= min_r2, grade) for grade, min_r2 in FIT_GRADES.items())
    accuracy = (
        F.when(F.col("mape") <= max_mape, grade)
        for grade, max_mape in ACCURACY_GRADES.items()
    )
    fallback = F.lit(LOWEST_GRADE)
    return metrics_df.withColumns(
        {
            "fit_grade": F.coalesce(*fit, fallback),
            "accuracy_grade": F.coalesce(*accuracy, fallback),
        }
    )


def format_report(title: Column, currency: str = "€") -> Column:
    """Format a row of graded standard metrics as a human-readable report."""

    def format_metric(name: str, decimals: int = 2) -> Column:
        return F.coalesce(
            F.replace(F.format_number(name, decimals), F.lit(",")), F.lit("undefined")
        )

    def format_currency(name: str) -> Column:
        return F.concat(format_metric(name), F.lit(f" {currency}"))

    lines = [
        ("Evaluation of %s on %s cases\n", title, "n_cases"),
        ("Fit: %s (R² %s)", "fit_grade", format_metric("r2", 4)),
        (
            "Accuracy: %s (mean percentage error %s%%)\n",
            "accuracy_grade",
            format_metric("mape"),
        ),
        (
            "Mean absolute error: %s, or %s%% of mean pay",
            format_currency("mae"),
            format_metric("mae_percent"),
        ),
        (
            "Root mean squared error: %s, or %s%% of mean pay",
            format_currency("rmse"),
            format_metric("rmse_percent"),
        ),
        *(
            (
                f"Cases off by at most {tolerance}%%: %s%%",
                format_metric(f"within_{tolerance}", 1),
            )
            for tolerance in TOLERANCES
        ),
        (
            "\nMean pay: %s actual, %s predicted",
            format_currency("mean_actual"),
            format_currency("mean_predicted"),
        ),
        (
            "Residuals: mean %s, standard deviation %s\n",
            format_currency("mean_residual"),
            format_currency("std_residual"),
        ),
    ]
    return F.concat_ws("\n", *(F.format_string(*line) for line in lines))


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by descending importance, starting at 1 and breaking ties by name."""
    ranked = sorted(importances.items(), key=lambda pair: (-pair[1], pair[0]))
    rows = [(rank, *pair) for rank, pair in enumerate(ranked, start=1)]
    return create_local_df(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def error_histograms(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute histograms of the residuals and percentage errors per group."""
    unpivoted_df = errors.unpivot(
        list(keys), ["residual", "percentage_error"], "measure", "value"
    )
    return compute_histograms(
        unpivoted_df, "value", [*keys, "measure"], ERROR_BINS
    ).drop("density")


def rank_runs(errors: DataFrame) -> DataFrame:
    """Rank runs by RMSE on the cases scored by every run, so that no run benefits from skipping hard cases.

    ``errors`` is already deduplicated, so each window partition has at most one row per run.
    """
    n_runs = errors.agg(F.count_distinct("run_name")).scalar()
    counted_df = errors.withColumn(
        "scored_by", F.count("*").over(Window.partitionBy("case_id"))
    )
    shared_cases_df = counted_df.filter(F.col("scored_by") == n_runs)
    metrics_df = measure(
        shared_cases_df, ["run_name"], ["n_cases", "mae", "rmse", "r2", "mape"]
    )
    ranked_df = with_rank(
        metrics_df.withColumnRenamed("n_cases", "n_shared"),
        "run_rank",
        ["rmse", "run_name"],
    )
    return ranked_df.withColumns(
        {"run_rank": F.col("run_rank").cast("int"), "is_best": F.col("run_rank") == 1}
    )


def errors_by_segment(errors: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute each run's error metrics by each segment column and by salary band (bottom 25%, middle 50%, top 25%)."""
    quartiles_df = pin(
        compute_group_quantiles(
            errors, ["run_name"], "actual", {"q1": 0.25, "q3": 0.75}
        )
    )
    actual = F.col("actual")
    band = (
        F.when(actual <= F.col("q1"), "low")
        .when(actual > F.col("q3"), "high")
        .otherwise("middle")
    )
    banded_df = join_broadcast_or_salted(errors, quartiles_df, ["run_name"]).withColumn(
        "pay_band", band
    )
    id_cols = ["run_name", "residual", "absolute_error", "percentage_error"]
    unpivoted_df = banded_df.unpivot(
        id_cols, [*segment_cols, "pay_band"], "dimension", "segment"
    )
    return measure(
        unpivoted_df,
        ["run_name", "dimension", "segment"],
        ["n_cases", "mae", "rmse", "mape", "mean_residual"],
    )


def median_absolute_error(errors: DataFrame) -> DataFrame:
    """Compute each run's exact median absolute error. Usable as a :data:`Metric`."""
    return compute_group_quantiles(
        errors, ["run_name"], "absolute_error", {"score": 0.5}
    ).drop("n")


def mean_log_ratio() -> Column:
    """Return a :data:`Metric` for the mean of ln(predicted / actual), which is null unless all amounts are positive."""
    all_positive = F.min(F.least("actual", "predicted")) > 0
    return F.when(all_positive, F.avg(F.log(F.try_divide("predicted", "actual"))))


def _score_runs(
    errors: DataFrame, runs: list[str], name: str, metric: Metric
) -> dict[str, float | None]:
    """Score all runs in one batch. If the metric raises, bisect recursively to isolate the failing runs."""
    try:
        scores_df = (
            errors.groupBy("run_name").agg(metric)
            if isinstance(metric, Column)
            else metric(errors)
        )
        scores_df = scores_df.toDF("run_name", "score").withColumn(
            "score", finite(F.col("score").cast("double"))
        )
        return dict(scores_df.take(len(runs)))
    except METRIC_ERRORS as exc:
        if len(runs) <= 1:
            log.warning(
                "Metric %s raised an error: %s", name, str(exc).partition("\n")[0]
            )
            return {}
    halves = (runs[: len(runs) // 2], runs[len(runs) // 2 :])
    partial_scores = (
        _score_runs(errors.filter(F.col("run_name").isin(half)), half, name, metric)
        for half in halves
    )
    return reduce(dict.__or__, partial_scores)


def score_custom_metrics(errors: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Evaluate custom metrics for each run. A failed or undefined metric logs a warning and yields a null score."""
    spark = errors.sparkSession
    runs = sorted(
        run
        for (run,) in collect_bounded(
            errors.select("run_name").distinct(), MAX_RUNS, "model runs"
        )
    )
    metric_scores = run_in_parallel(
        spark, [partial(_score_runs, errors, runs, *item) for item in metrics.items()]
    )
    rows = [
        (run, name, scores.get(run))
        for run in runs
        for name, scores in zip(metrics, metric_scores)
    ]
    for run, name, score in rows:
        if score is None:
            log.warning("Metric %s failed for run %s", name, run)
    scores_df = create_local_df(
        spark, rows, "run_name string, metric string, score double"
    )
    return scores_df.withColumn("failed", F.isnull("score"))
