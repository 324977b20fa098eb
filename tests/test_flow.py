from dataclasses import replace
from pathlib import Path

import pytest

from postlens.config import load_settings
from postlens.plans import flow
from postlens.sources.journal import Journal
from postlens.sources.tables import load
from tests.support.tables import assert_same_rows, index_by_key, read_rows, to_rows


@pytest.fixture(scope="module")
def quick(quick_config):
    settings = load_settings(quick_config)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(flow, "load_settings", lambda: settings)
        yield settings


@pytest.fixture(scope="module")
def uninterrupted(spark, sample_dir, quick):
    (summary,) = to_rows(flow.run_flow(spark, sample_dir))
    return summary


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_forest_outperforms_median_baseline(sample_dir, uninterrupted):
    n_rows = len(read_rows(sample_dir, "postings"))
    assert (uninterrupted["n_train"], uninterrupted["n_test"]) == (
        round(0.8 * n_rows),
        n_rows - round(0.8 * n_rows),
    )
    assert uninterrupted["n_features"] in (15, 16)
    assert uninterrupted["mae"] <= min(
        uninterrupted["rmse"], 0.85 * uninterrupted["baseline_mae"]
    )


def test_resumed_flow_matches_uninterrupted_run(
    spark, sample_dir, quick, uninterrupted
):
    n_train = uninterrupted["n_train"]
    n_test = uninterrupted["n_test"]
    assert flow.resume_flow(spark, sample_dir).collect() == [
        ("prepare", 1, 1, n_train + n_test, None),
        ("train", 1, 1, n_train, None),
        ("evaluate", 2, 1, n_test, pytest.approx(uninterrupted["mae"], rel=1e-12)),
    ]


def test_resume_after_crash_reuses_completed_stages(
    spark, sample_dir, quick, uninterrupted, output, monkeypatch
):
    def save_wrong_model_and_crash(trainer, artifacts, settings, **_):
        artifacts.save_model("lasso", trainer.fit(settings.models["lasso"]))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flow, "run_training", save_wrong_model_and_crash)
        flow.run_stages(spark, load(spark, sample_dir, "postings"), output, quick)
    with pytest.raises(FileNotFoundError, match="train stage"):
        flow.run_stages(spark, None, output, quick, stages=["evaluate"])

    prepared_mtimes = get_file_mtimes(f"{output}/train_encoded.parquet")
    assert_same_rows(
        flow.run_stages(spark, None, output, quick, resume=True), [uninterrupted]
    )
    assert get_file_mtimes(f"{output}/train_encoded.parquet") == prepared_mtimes
    progress = index_by_key(flow.get_stage_progress(spark, output), "stage")
    assert [progress[stage]["finished_in"] for stage in flow.STAGES] == [1, 2, 2]

    final_mtimes = get_file_mtimes(output)
    assert_same_rows(
        flow.run_stages(spark, None, output, quick, resume=True), [uninterrupted]
    )
    assert_same_rows(
        flow.run_stages(spark, None, output, quick, stages=["evaluate"], save=False),
        [uninterrupted],
    )
    lasso_summary = flow.run_stages(
        spark, None, output, quick, resume=True, save=False, model_name="lasso"
    ).first()
    assert lasso_summary.mae > uninterrupted["mae"]
    with pytest.raises(ValueError, match="needs cleaned postings"):
        flow.run_stages(spark, None, output, replace(quick, seed=7), resume=True)
    assert get_file_mtimes(output) == final_mtimes


def test_restarting_stage_invalidates_it_and_downstream_stages(spark, output):
    first_attempt = Journal(spark, output, "abc")
    for stage in "abc":
        with first_attempt.running(stage, "same"):
            pass
    with pytest.raises(InterruptedError), Journal(spark, output, "abc").running(
        "b", "same"
    ):
        raise InterruptedError
    third_attempt = Journal(spark, output, "abc")
    assert (
        third_attempt.attempt,
        [bool(third_attempt.completion(stage)) for stage in "abc"],
    ) == (3, [True, False, False])


def test_raises_on_missing_upstream_output_or_unknown_stage(spark, quick, output):
    with pytest.raises(FileNotFoundError, match="prepare stage"):
        flow.run_stages(spark, None, output, quick, stages=["train"])
    with pytest.raises(ValueError, match="deploy"):
        flow.run_stages(spark, None, output, quick, stages=["deploy"])


def test_folds_are_assigned_only_for_cross_validation(
    spark, sample_dir, quick, output, monkeypatch
):
    fold_counts = []
    elbow_settings = replace(quick, selection=replace(quick.selection, method="elbow"))
    monkeypatch.setattr(
        flow,
        "run_training",
        lambda trainer, *_, **__: fold_counts.append(trainer.folds),
    )
    flow.run_stages(
        spark,
        load(spark, sample_dir, "postings"),
        output,
        quick,
        stages=["prepare", "train"],
    )
    flow.run_stages(spark, None, output, quick, stages=["train"], tune=True)
    flow.run_stages(spark, None, output, elbow_settings, stages=["train"])
    assert fold_counts == [1, quick.folds, quick.folds]
