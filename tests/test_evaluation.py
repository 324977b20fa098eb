import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens.models.published import PublishedModel
from postlens.operators import metrics
from postlens.plans import evaluation
from postlens.plans.sql import render_statement
from postlens.sources.small import create_local_df
from postlens.sources.tables import load
from tests.support.tables import (
    index_by_key,
    select_fields,
    query_rows,
    read_rows,
    to_rows,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return PublishedModel.load(spark, sample_dir)


def test_evaluation_writes_all_outputs_with_prefix(spark, odd_dir, model, output):
    result = evaluation.run_evaluation(
        load(spark, odd_dir, "holdout_postings"), model, output, prefix="may"
    )
    summary = result.summary.first()
    assert all(path.name.startswith("may_") for path in Path(output).glob("[!.]*"))
    assert (
        len(read_rows(output, "may_predictions"))
        == len(read_rows(output, "may_error_scatter"))
        == summary.n_cases
    )
    assert read_rows(output, "may_metrics") == [
        select_fields(summary.asDict(), metrics.standard_metrics())
    ]
    assert Counter(
        row["measure"] for row in read_rows(output, "may_error_histograms")
    ) == {
        "residual": 30,
        "percentage_error": 30,
    }
    assert len(read_rows(output, "may_top_features")) == 10
    assert (
        Path(output, "may_evaluation_report.txt").read_text("utf-8") == summary.report
    )


def test_writes_nothing_when_save_is_disabled_or_holdout_is_unlabelled(
    spark, sample_dir, model, output
):
    holdout_df = load(spark, sample_dir, "holdout_postings")
    evaluation.run_evaluation(holdout_df, model, output, save=False)
    with pytest.raises(ValueError, match="no rows with a known salary"):
        evaluation.run_evaluation(
            holdout_df.withColumn("mean_salary", F.lit(math.nan)), model, output
        )
    assert not Path(output).exists()


def test_published_model_feature_importances_match_split_gains(sample_dir, model):
    nodes = index_by_key(read_rows(sample_dir, "model_nodes"), "node_id")
    gains = defaultdict(Counter)
    for node in nodes.values():
        for child in (
            () if node["is_leaf"] else (nodes[node["left_id"]], nodes[node["right_id"]])
        ):
            gains[node["tree_no"]][node["feature"]] += (
                child["n_rows"] * (child["log_value"] - node["log_value"]) ** 2
            )
    expected = {
        row.feature: sum(
            tree_gains[row.feature] / tree_gains.total()
            for tree_gains in gains.values()
        )
        / len(gains)
        for row in model.features
    }
    assert model.importances() == pytest.approx(expected)


def test_grade_boundaries(spark):
    rows = [(0.9, 10.0), (0.8, 10.01), (0.7, 20.0), (0.6999, 20.01), (None, None)]
    graded_rows = metrics.with_grades(
        create_local_df(spark, rows, "r2 double, mape double")
    ).collect()
    lowest_grades = ["needs improvement"] * 2
    assert [row.fit_grade for row in graded_rows] == [
        "excellent",
        "good",
        "moderate",
        *lowest_grades,
    ]
    assert [row.accuracy_grade for row in graded_rows] == [
        "high",
        "moderate",
        "moderate",
        *lowest_grades,
    ]


def test_reports_include_metric_values(spark, odd_dir, odd_db):
    graded_runs = index_by_key(evaluation.grade_model_runs(spark, odd_dir), "run_name")
    expected_by_run = index_by_key(
        query_rows(odd_db, render_statement("regression_metrics")), "run_name"
    )
    assert graded_runs.keys() == expected_by_run.keys()
    assert (
        graded_runs["perfect"]["fit_grade"],
        graded_runs["perfect"]["accuracy_grade"],
    ) == ("excellent", "high")
    for run, row in graded_runs.items():
        expected = expected_by_run[run]
        assert (row["r2"], row["mape"]) == pytest.approx(
            (expected["r2"], expected["mape"])
        )
        substrings = [
            f"{expected['n_cases']} cases",
            f"{expected['r2']:.4f}",
            row["fit_grade"],
            row["accuracy_grade"],
        ]
        for name in expected.keys() - {
            "run_name",
            "n_cases",
            "r2",
            "mse",
            "std_actual",
            "std_predicted",
        }:
            substrings.append(
                f"{expected[name]:.1f}"
                if name.startswith("within")
                else f"{expected[name]:.2f}"
            )
        assert [text for text in substrings if text not in row["report"]] == []


def test_errors_and_reports_are_written_per_run(spark, odd_dir, odd_db, output):
    prediction_log_df = load(spark, odd_dir, "prediction_log")
    errors_df, n_excluded = evaluation.run_error_export(prediction_log_df, output)
    assert errors_df.count() + n_excluded == len(
        query_rows(odd_db, "SELECT DISTINCT * FROM prediction_log")
    )
    reports = index_by_key(
        evaluation.run_grading(prediction_log_df, output, currency="$"), "run_name"
    )
    assert len(list(Path(output).glob("prediction_errors.parquet/run=*"))) == len(
        reports
    )
    assert len(list(Path(output).glob("*evaluation_report.txt"))) == len(reports)
    assert "70000.00 $" in Path(output, "perfect_evaluation_report.txt").read_text(
        "utf-8"
    )


def test_metric_failure_is_isolated_to_affected_runs(spark, caplog):
    rows = [("a", 10.0, 8.0), ("b", 0.0, 1.0), ("c", 4.0, 2.0)]
    errors_df = metrics.with_errors(
        create_local_df(spark, rows, "run_name string, actual double, predicted double")
    )
    checked_actual = F.when(F.col("actual") == 0, F.raise_error("no pay")).otherwise(
        F.col("actual")
    )
    exprs = {
        "worst": F.max("absolute_error"),
        "checked": F.avg(checked_actual),
        "broken": F.avg("no_such_column"),
    }
    scores = {
        (row.run_name, row.metric): row.score
        for row in metrics.score_custom_metrics(errors_df, exprs).collect()
    }
    assert [[scores[run, metric] for run in "abc"] for metric in exprs] == [
        [2, 1, 2],
        [10, None, 4],
        [None] * 3,
    ]
    assert "Metric checked failed for run b" in caplog.text


def test_error_scatter_samples_up_to_1000_distinct_cases_per_run(spark, make_dir):
    base_row = {"log_prediction": math.log1p(100)}
    sizes = {"large": 2_500, "small": 40}
    log_rows = [
        base_row | {"run_name": run, "case_id": i, "actual": i}
        for run in sizes
        for i in range(sizes[run])
    ]
    sampled_rows = to_rows(
        evaluation.error_scatter(spark, make_dir(prediction_log=log_rows * 2))
    )
    case_keys = {(row["run_name"], row["case_id"]) for row in sampled_rows}
    assert Counter(run for run, _ in case_keys) == {"large": 1_000, "small": 40}
    assert len(sampled_rows) == 1_040
    assert all(
        (row["actual"], row["residual"]) == (row["case_id"], row["case_id"] - 100)
        for row in sampled_rows
    )


def test_runs_without_a_shared_case_are_not_ranked(spark, make_dir):
    log_rows = [
        {"run_name": run, "case_id": i, "actual": 1.0, "log_prediction": 1.0}
        for i, run in enumerate("ab")
    ]
    assert (
        evaluation.rank_model_runs(
            spark, make_dir(prediction_log=log_rows * 2)
        ).collect()
        == []
    )


def test_custom_metric_scoring_propagates_storage_errors(spark, tmp_path):
    # Simulate a truncated Parquet file containing only the magic bytes.
    (tmp_path / "part-0.parquet").write_text("PAR1")
    corrupt_df = spark.read.schema("run_name string, score double").parquet(
        str(tmp_path)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        metrics.score_custom_metrics(
            spark.sql("SELECT 'a' AS run_name"),
            {"stored": lambda errors_df: corrupt_df},
        )
