from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postlens.plans import cleaning
from postlens.plans.sql import render_statement
from postlens.schemas import POSTINGS
from postlens.sources.tables import load, read_csv
from tests.support.tables import assert_same_rows, query_rows


def test_job_overwrites_csv_and_reports_data_quality_issues(
    spark, sample_dir, odd_dir, odd_db, output
):
    gazetteer = cleaning.load_gazetteer(spark, odd_dir)
    for data_dir in (sample_dir, odd_dir):
        result = cleaning.run_cleaning(
            load(spark, data_dir, "raw_postings"), gazetteer, output
        )
    assert_same_rows(
        read_csv(spark, f"{output}/cleaned_postings.csv", POSTINGS),
        result.postings.replace("", None),
    )

    ages = query_rows(odd_db, render_statement("post_age_days"))
    assert result.n_too_old == sum(not row["is_kept"] for row in ages)
    assert result.n_unreadable_ages == sum(row["age_days"] is None for row in ages)
    retained_ids = {row["posting_id"] for row in ages if row["is_kept"]}
    locations = query_rows(
        odd_db,
        f"({render_statement('resolve_job_location')}) UNION ALL ({render_statement('resolve_headquarter')})",
    )
    unmapped = [
        row
        for row in locations
        if row["posting_id"] in retained_ids
        and row["country"]
        and not row["region_name"]
    ]
    assert result.n_without_region == len({row["posting_id"] for row in unmapped})
    assert result.countries_without_region == sorted(
        {row["country"] for row in unmapped}
    )


def test_strict_mode_fails_before_writing(spark, odd_dir, output):
    raw_df = load(spark, odd_dir, "raw_postings")
    gazetteer = cleaning.load_gazetteer(spark, odd_dir)
    with pytest.raises(ValueError, match="Nowhere Land"):
        cleaning.run_cleaning(raw_df, gazetteer, output, strict=True)
    assert not Path(output).exists()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_postings.parquet"):
        cleaning.engineer_features(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, make_dir):
    path = Path(make_dir(), "raw_postings.parquet")
    pq.write_table(pq.read_table(path).drop_columns("salary"), path)
    with pytest.raises(ValueError, match="missing.*salary"):
        cleaning.engineer_features(spark, str(path.parent))
