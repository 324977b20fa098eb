from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens.config import load_settings
from postlens.models.specs import MODEL_KINDS
from postlens.operators.preprocessing import (
    Preprocessor,
    load_preprocessor,
    save_preprocessor,
)
from postlens.plans import evaluation, experiments, serving, training
from postlens.roles import Roles
from postlens.sources.tables import load
from tests.support.encoded import solve_least_squares
from tests.support.tables import index_by_key, create_df, read_rows

TABLES = ("postings", "holdout_postings")


def test_configured_model_matches_ridge_on_reference_design_matrix(spark, sample_dir):
    train, holdout = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet").sort_values("posting_id")
        for name in TABLES
    )
    combined = pd.concat([train, holdout])
    columns = []
    for name in ("company_size", "revenue"):
        imputed = combined[name].fillna(train[name].median()).to_numpy()
        columns.append(
            (imputed - imputed[: len(train)].mean()) / imputed[: len(train)].std()
        )
    combined = combined.fillna(
        {
            name: train[name].mode()[0]
            for name in ("seniority_level", "status", "ownership")
        }
    )
    columns.append(
        combined.seniority_level.map(
            {"junior": 1, "midlevel": 2, "senior": 3, "lead": 4}
        ).fillna(-1)
    )
    for name in ("status", "location", "industry", "ownership", "job_title"):
        values = combined[name].fillna("nan").to_numpy()
        columns += [
            values == value
            for value in sorted(
                set(values[: len(train)]), key=lambda v: (v == "nan", v)
            )[1:]
        ]
    encoder = Preprocessor.fit(load(spark, sample_dir, "postings")).skills
    encoded_tables = (
        encoder.transform(load(spark, sample_dir, name)).collect() for name in TABLES
    )
    skill_lists = [
        row.skill_features for rows in encoded_tables for row in sorted(rows)
    ]
    x = np.column_stack(
        [
            *columns,
            *(
                [feature in skills for skills in skill_lists]
                for feature in encoder.features
            ),
        ]
    )
    labelled_idx = np.flatnonzero(train.mean_salary >= 0)
    y = train.mean_salary.to_numpy()[labelled_idx]
    intercept, weights = solve_least_squares(x[labelled_idx], y, 0.1)

    _, n_features, predictions, scores = zip(
        *sorted(experiments.train_configured_model(spark, sample_dir).collect())
    )
    np.testing.assert_allclose(
        predictions, intercept + x[len(train) :] @ weights, rtol=1e-7
    )
    assert set(n_features) == {x.shape[1]}
    assert (
        0.99
        <= -scores[0] / np.abs(intercept + x[labelled_idx] @ weights - y).mean()
        <= 1.25
    )


@pytest.mark.parametrize("transform_target", [True, False])
def test_scoring_inverts_log_transform_only_when_enabled(
    spark, output, transform_target
):
    postings_df = create_df(
        spark, "postings", [{"posting_id": i, "mean_salary": 50.0} for i in range(10)]
    )
    defaults = load_settings()
    roles = Roles(("revenue",), ("job_title",), transform_target)
    selection = replace(defaults.selection, method="off")
    config = replace(defaults, model="linear", columns=roles, selection=selection)
    assert experiments.run_experiment(
        postings_df, postings_df, output, config
    ).first().prediction == pytest.approx(50)
    assert (
        serving.run_scoring(postings_df.drop("status"), f"{output}/artifacts")
        .first()
        .predicted_salary
        == 50
    )
    with pytest.raises(ValueError, match="revenue"):
        experiments.run_experiment(
            postings_df.drop("revenue"), postings_df, output, config
        )


@pytest.mark.parametrize(
    ("roles", "features"),
    [
        (Roles((), ()), ["seniority_level"]),
        (
            Roles(("revenue",), ("job_title", "company")),
            ["revenue", "seniority_level", "job_title_b_c", "company_nan"],
        ),
    ],
)
def test_preprocessor_round_trip_preserves_roles(spark, output, roles, features):
    postings = [
        {"job_title": "a", "company": "x", "revenue": 1.0},
        {"job_title": "b_c", "revenue": 3.0},
    ]
    postings_df = create_df(spark, "postings", postings)
    save_preprocessor(fitted := Preprocessor.fit(postings_df, roles=roles), output)
    loaded = load_preprocessor(spark, output)
    assert (loaded.roles, loaded.feature_names()) == (roles, features)
    assert (
        loaded.transform(postings_df).collect()
        == fitted.transform(postings_df).collect()
    )


@pytest.mark.parametrize(
    "categorical", [("company_size",), ("company",), ("mean_salary",), ("skill",)]
)
def test_roles_reject_conflicting_categorical_columns(categorical):
    with pytest.raises(ValueError, match=categorical[0]):
        Roles(categorical=categorical)


def test_report_covers_all_model_kinds_and_flags_lowest_mae(
    spark, sample_dir, quick_config, monkeypatch
):
    monkeypatch.setattr(
        experiments, "load_settings", lambda: load_settings(quick_config)
    )
    rows = experiments.evaluate_model_kinds(spark, sample_dir).collect()
    mae = {row.model_name: row.score for row in rows if row.metric == "mae"}
    assert (len(rows), mae.keys()) == (30, MODEL_KINDS.keys())
    assert all(row.is_best == (row.model_name == min(mae, key=mae.get)) for row in rows)
    assert max(mae.values()) <= 1.7 * mae["ridge"]


def test_report_scores_in_euros_writes_per_model_and_tolerates_metric_failure(
    spark, sample_dir, output, caplog
):
    postings_df, holdout_df = (load(spark, sample_dir, name) for name in TABLES)
    metrics = {"broken": F.avg("no_such_column"), "bias": F.avg("residual")}
    options = {
        "kinds": ["lasso", "ridge"],
        "metrics": metrics,
        "deciding_metric": "bias",
        "higher_is_better": True,
    }
    report_df = experiments.run_model_report(
        postings_df, holdout_df, output, load_settings(), **options
    )
    ridge = index_by_key(report_df.where("model_name = 'ridge'"), "metric")
    actual = index_by_key(holdout_df, "posting_id")
    pairs = [
        (actual[key]["mean_salary"], pred)
        for key, pred in training.fit_ridge(spark, sample_dir).collect()
    ]
    residuals = [
        salary - round(np.expm1(pred))
        for salary, pred in pairs
        if salary is not None and np.isfinite(salary)
    ]
    assert (ridge["bias"]["n_cases"], ridge["bias"]["score"]) == pytest.approx(
        (len(residuals), np.mean(residuals))
    )
    assert (
        ridge["broken"]["failed"],
        ridge["broken"]["is_best"],
        "broken" in caplog.text,
    ) == (True, False, True)
    assert (
        len(read_rows(output, "model_comparison")) == 4
        and Path(output, "lasso_predictions.parquet").exists()
    )

    with pytest.raises(ValueError, match="known salary"):
        experiments.run_model_report(
            postings_df, holdout_df.limit(0), output, load_settings(), **options
        )
    with pytest.raises(ValueError, match="never fitted"):
        evaluation.run_evaluation(holdout_df, load_settings().default_forest, output)


def test_report_encodes_each_posting_once_across_models(
    spark, sample_dir, quick_config, output, monkeypatch
):
    n_encoded = spark.sparkContext.accumulator(0)
    original_transform = Preprocessor.transform
    counting_col = F.udf(
        lambda features: n_encoded.add(1) or features, "array<string>"
    )("active_features")
    monkeypatch.setattr(
        Preprocessor,
        "transform",
        lambda *args: original_transform(*args).withColumn(
            "active_features", counting_col
        ),
    )
    postings_df, holdout_df = (load(spark, sample_dir, name) for name in TABLES)
    options = {
        "kinds": ["ridge", "forest"],
        "metrics": experiments.report_metrics(),
        "deciding_metric": "mae",
    }
    experiments.run_model_report(
        postings_df, holdout_df, output, load_settings(quick_config), **options
    )
    assert n_encoded.value == postings_df.count() + holdout_df.count()
