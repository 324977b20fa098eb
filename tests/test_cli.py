"""End-to-end CLI tests that chain jobs, each reading the output of an upstream job."""

from pathlib import Path

import pytest

from postlens.cli import main
from postlens.sources.incremental import IncrementalTable
from tests.support.tables import assert_same_rows, index_by_key, read_rows, write_rows


def run(job, **options):
    flags = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    main([*job.split(), *flags])


def test_end_to_end_from_raw_postings_to_serving(
    spark, sample_dir, quick_config, output, tmp_path
):
    model_dir = tmp_path / "store"
    holdout_path = f"{sample_dir}/holdout_postings.parquet"
    run(
        "clean",
        raw=f"{sample_dir}/raw_postings.parquet",
        lookups=sample_dir,
        output=output,
    )
    run(
        "prepare",
        postings=f"{output}/cleaned_postings.csv",
        output=output,
        train_share=0.9,
        seed=1,
    )
    run("train", prepared=output, config=quick_config, model_name="lasso")
    run("retrain", prepared=output, model_name="ridge")
    run("export", artifacts=f"{output}/artifacts", output=model_dir)
    run(
        "evaluate",
        postings=holdout_path,
        model=model_dir,
        output=output,
        prefix="fresh",
    )
    run("score", postings=holdout_path, model=model_dir, output=output)
    assert len(read_rows(output, "train_postings")) == pytest.approx(
        9 * len(read_rows(output, "test_postings")), abs=5
    )
    assert read_rows(output, "fresh_metrics")[0]["mape"] < 50
    scores = index_by_key(read_rows(output, "scores"), "posting_id")
    for prediction in read_rows(output, "fresh_predictions"):
        assert (
            prediction["predicted"]
            == scores[prediction["posting_id"]]["predicted_salary"]
        )

    write_rows(
        tmp_path / "inbox", "salary_requests", read_rows(sample_dir, "salary_requests")
    )
    run("serve", requests=tmp_path / "inbox", model=model_dir, output=output)
    run(
        "stream estimates",
        inbox=tmp_path / "inbox",
        model=model_dir,
        output=tmp_path / "stream",
    )
    streamed_df = IncrementalTable(spark, str(tmp_path / "stream" / "answers")).read()
    assert_same_rows(streamed_df.drop("request_day"), read_rows(output, "answers"))


@pytest.mark.parametrize(
    ("job", "inputs", "written"),
    [
        (
            "collect",
            {"listing_pages": "listing_pages", "job_pages": "job_pages"},
            "collected_postings.csv",
        ),
        ("upsert", {"job_pages": "job_pages"}, "current_jobs"),
        (
            "enrich --companies {data}",
            {"job_pages": "job_pages", "postings": "postings"},
            "raw_postings.parquet",
        ),
        ("ingest", {"files": "posting_files"}, "ingested_postings.parquet"),
        ("grade", {"log": "prediction_log"}, "prediction_errors.parquet"),
        (
            "report --kinds ridge",
            {"postings": "postings", "test": "holdout_postings"},
            "model_comparison.parquet",
        ),
        ("flow --stages prepare", {"postings": "postings"}, "train_encoded.parquet"),
    ],
)
def test_job_writes_output_table(spark, sample_dir, output, job, inputs, written):
    paths = {
        option: f"{sample_dir}/{table}.parquet" for option, table in inputs.items()
    }
    run(job.format(data=sample_dir), output=output, **paths)
    assert list(Path(output, written).rglob("_SUCCESS"))


def test_hypotheses_job_prints_results(spark, sample_dir, capsys):
    run("hypotheses", postings=f"{sample_dir}/postings.parquet", benchmark=100_000)
    assert "work_mode" in capsys.readouterr().out


def test_missing_input_exits_with_path_in_message(spark, output):
    with pytest.raises(SystemExit, match="nowhere.csv"):
        run("explore", postings=f"{output}/nowhere.csv", output=output)
