import math
from pathlib import Path

import duckdb
import numpy as np
import pytest

from postlens.config import load_settings
from postlens.operators.preprocessing import (
    Preprocessor,
    load_preprocessor,
    save_preprocessor,
)
from postlens.plans import preparation
from postlens.plans.sql import render_statement
from postlens.sources.tables import load
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    create_df,
    select_fields,
    query_rows,
    read_rows,
    to_rows,
)


def test_both_splits_are_encoded_with_preprocessor_fitted_on_train(
    spark, odd_dir, output
):
    prepared = preparation.run_preparation(
        load(spark, odd_dir, "postings"), output, load_settings()
    )
    unencoded_rows = read_rows(output, "train_postings") + read_rows(
        output, "test_postings"
    )
    assert_same_rows(unencoded_rows, read_rows(odd_dir, "postings"))
    with duckdb.connect() as db:
        db.execute(
            f"CREATE VIEW postings AS FROM '{output}/train_postings.parquet/*.parquet'"
        )
        state = read_rows(preparation.artifact_folder(output), "preprocessor")
        assert_same_rows(state, query_rows(db, render_statement("fit_preprocessor")))
        for split, encoded_df in prepared.encoded.items():
            db.execute(
                f"CREATE OR REPLACE VIEW holdout_postings AS FROM '{output}/{split}_postings.parquet/*.parquet'"
            )
            assert_same_rows(
                encoded_df.drop("target"),
                query_rows(db, render_statement("apply_preprocessor")),
            )


def test_prepared_rows_have_expected_splits_and_targets(spark, odd_dir):
    rows = to_rows(preparation.prepare_datasets(spark, odd_dir))
    assert_same_rows(
        preparation.split_train_test(spark, odd_dir),
        [select_fields(row, ["posting_id", "split"]) for row in rows],
    )
    assert (
        index_by_key(rows, "posting_id").keys()
        == index_by_key(read_rows(odd_dir, "postings"), "posting_id").keys()
    )
    scaled_sizes = [row["size_scaled"] for row in rows if row["split"] == "train"]
    assert len(scaled_sizes) == round(0.8 * len(rows))
    assert (np.mean(scaled_sizes), np.std(scaled_sizes)) == pytest.approx((0, 1))
    for row in rows:
        salary = row["mean_salary"]
        log_salary = (
            None if salary is None or salary < 0 else pytest.approx(math.log1p(salary))
        )
        assert row["target"] == (log_salary if row["split"] == "train" else salary)


def test_writes_no_output_when_save_is_disabled(spark, sample_dir, output):
    prepared = preparation.run_preparation(
        load(spark, sample_dir, "postings"), output, load_settings(), save=False
    )
    assert prepared.encoded["test"].count() > 0
    assert not Path(output).exists()


def test_missing_column_error_includes_column_name(spark, sample_dir, output):
    with pytest.raises(ValueError, match="job_title"):
        preparation.run_preparation(
            load(spark, sample_dir, "postings").drop("job_title"),
            output,
            load_settings(),
        )


def test_preprocessor_fitted_on_all_null_columns_round_trips(spark, output):
    train_df = create_df(
        spark,
        "postings",
        [{"skills": "['sql']", "location": "b_c"}, {"location": "a_b"}],
    )
    save_preprocessor(Preprocessor.fit(train_df), output)
    preprocessor = load_preprocessor(spark, output)
    assert preprocessor.feature_names() == [
        "company_size",
        "seniority_level",
        "location_b_c",
        "skill_sql",
    ]
    posting = {
        "skills": "['SQL', 'unpooled']",
        "location": "b_c",
        "status": "remote",
        "company_size": 5.0,
    }
    encoded_row = preprocessor.transform(
        create_df(spark, "postings", [posting])
    ).first()
    assert (encoded_row.size_scaled, encoded_row.seniority_rank) == (None, -1)
    assert encoded_row.active_features == ["location_b_c", "skill_sql"]
    with pytest.raises(ValueError, match="industry"):
        preprocessor.transform(train_df.drop("industry"))


def test_ties_break_lexicographically_and_constant_size_is_only_centred(spark):
    rows = [
        {"status": status, "company_size": 0.1, "skills": f"['{status}']"}
        for status in "cbaabc"
    ]
    preprocessor = Preprocessor.fit(
        create_df(spark, "postings", rows), vocabulary_size=2
    )
    assert preprocessor.imputer.modes["status"] == "a"
    assert preprocessor.numbers.scales == {"company_size": (0.1, 1.0)}
    assert preprocessor.skills.features == ["skill_a", "skill_b", "skill_other"]


def test_saving_unfitted_or_loading_missing_preprocessor_raises(spark, output):
    with pytest.raises(ValueError, match="never fitted"):
        save_preprocessor(None, output)
    with pytest.raises(FileNotFoundError, match="preprocessing state"):
        load_preprocessor(spark, output)
