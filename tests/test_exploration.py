from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from postlens.operators.skills import estimate_top_skills
from postlens.plans import exploration
from postlens.plans.sql import render_statement
from postlens.schemas import NUMBER_COLUMNS, RAW_COLUMNS
from postlens.sources.tables import load
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    query_rows,
    read_rows,
    to_rows,
)


def finite_values(rows, column):
    values = np.array([row[column] for row in rows], dtype=float)
    return values[np.isfinite(values)]


def test_report_writes_twelve_sections_and_overwrites_on_rerun(
    spark, sample_dir, odd_dir, odd_db, output
):
    for data_dir in (sample_dir, odd_dir):
        exploration.run_exploration(load(spark, data_dir, "postings"), output)
    assert len(list(Path(output).glob("*.parquet/_SUCCESS"))) == 12
    for section in exploration.REPORT_SECTIONS.keys() - {
        "preview",
        "overview",
        "density_curves",
        "scatter_sample",
    }:
        assert_same_rows(
            read_rows(output, section), query_rows(odd_db, render_statement(section))
        )
    assert_same_rows(
        read_rows(output, "preview"),
        query_rows(odd_db, "FROM postings ORDER BY posting_id LIMIT 5"),
    )


def test_report_raises_on_missing_column(spark, sample_dir, output):
    with pytest.raises(ValueError, match="revenue"):
        exploration.run_exploration(
            load(spark, sample_dir, "postings").drop("revenue"), output
        )


def test_density_curves_match_exact_gaussian_kde(spark, odd_dir):
    curves = to_rows(exploration.density_curves(spark, odd_dir))
    postings = read_rows(odd_dir, "postings")
    for column in NUMBER_COLUMNS:
        values = finite_values(postings, column)
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1_000
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        exact_density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        curve = sorted(
            (row["point_no"], row["x"], row["density"])
            for row in curves
            if row["column_name"] == column
        )
        point_indices, x, density = np.array(curve).T
        assert point_indices.tolist() == list(range(1_000))
        np.testing.assert_allclose(x, grid, atol=1e-9 * np.ptp(grid))
        np.testing.assert_allclose(
            density, exact_density, atol=1e-3 * exact_density.max()
        )


def test_handles_constant_and_all_null_columns(spark, make_dir):
    postings = [
        {"posting_id": i, "company_size": 0.1, "min_salary": float(i)}
        for i in range(30)
    ]
    data_dir = make_dir(postings=postings)
    column_stats = index_by_key(
        exploration.describe_numbers(spark, data_dir), "column_name"
    )
    assert (
        column_stats["company_size"]["std"],
        column_stats["company_size"]["whisker_high"],
    ) == (0, 0.1)
    assert set(column_stats["revenue"].values()) == {"revenue", 0, None}
    assert {
        row.column_name for row in exploration.density_curves(spark, data_dir).collect()
    } == {"min_salary"}
    nonempty_bins_df = exploration.numeric_histograms(spark, data_dir).filter(
        "column_name <> 'min_salary' AND n > 0"
    )
    assert nonempty_bins_df.select("column_name", "bin_no", "n").collect() == [
        ("company_size", 20, 30)
    ]
    correlations_df = exploration.correlation_matrix(spark, data_dir).dropna()
    assert correlations_df.collect() == [("min_salary", "min_salary", 30, 1.0)]


def test_scatter_sample_is_uniform_and_ignores_row_order(
    spark, odd_dir, odd_db, make_dir
):
    sql = f"""SELECT posting_id, company_size, mean_salary FROM postings
        SEMI JOIN ({render_statement("trim_salary_quantile")}) USING (posting_id) WHERE isfinite(company_size)"""
    eligible = index_by_key(query_rows(odd_db, sql), "posting_id")
    sample = sorted(
        to_rows(exploration.scatter_sample(spark, odd_dir)),
        key=lambda row: row["posting_id"],
    )
    assert len(index_by_key(sample, "posting_id")) == 1_000 < len(eligible)
    assert sample == [
        {"sample_no": i, **eligible[row["posting_id"]]}
        for i, row in enumerate(sample, start=1)
    ]
    for column in ("posting_id", "company_size", "mean_salary"):
        median = np.median(finite_values(eligible.values(), column))
        assert np.mean(finite_values(sample, column) <= median) == pytest.approx(
            0.5, abs=0.05
        )
    assert_same_rows(
        exploration.scatter_sample(
            spark, make_dir(postings=read_rows(odd_dir, "postings")[::-1])
        ),
        sample,
    )


def test_approx_quantiles_are_within_half_percent_rank_error(spark, odd_dir, make_dir):
    salaries = np.random.default_rng(1).lognormal(11, 0.5, 60_000).tolist()
    postings = read_rows(odd_dir, "postings")
    postings += [
        {"posting_id": i, "company": "Giant", "mean_salary": salary}
        for i, salary in enumerate(salaries)
    ]
    by_company = defaultdict(list)
    for posting in postings:
        by_company[posting["company"]].append(posting)
    expected = {
        company: np.sort(finite_values(rows, "mean_salary"))
        for company, rows in by_company.items()
    }
    estimates = index_by_key(
        exploration.approx_salary_quantiles(spark, make_dir(postings=postings)),
        "company",
    )
    assert estimates.keys() == {
        company for company, values in expected.items() if len(values)
    }
    for company, row in estimates.items():
        values, n = expected[company], row["n"]
        assert n == len(values)
        for name, q in exploration.SKETCHED_QUANTILES.items():
            min_rank, max_rank = np.clip(
                [np.floor((q - 0.005) * n), np.ceil((q + 0.005) * n) + 1], 1, n
            ).astype(int)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir, make_dir):
    raw_rows = read_rows(odd_dir, "raw_postings") + [
        {"posting_id": i, "company": f"c{i}"} for i in range(100_000)
    ]
    raw_rows = [row | {"industry": None} for row in raw_rows]
    estimates = index_by_key(
        exploration.approx_distinct_counts(spark, make_dir(raw_postings=raw_rows)),
        "column_name",
    )
    for column in RAW_COLUMNS:
        values = [row[column] for row in raw_rows if row.get(column) is not None]
        assert estimates[column]["n_values"] == len(values)
        assert estimates[column]["n_distinct"] == pytest.approx(
            len(set(values)), rel=0.03
        )


def test_approx_top_skills_finds_heavy_hitters_in_long_tailed_data(spark):
    skills_expr = "array('rare' || id, 'common' || int(sqrt(id % 3600))) AS skills"
    top_skills = estimate_top_skills(
        spark.range(72_000).selectExpr(skills_expr)
    ).collect()
    assert [(row.freq_rank, row.total_mentions) for row in top_skills] == [
        (rank, 144_000) for rank in range(1, 51)
    ]
    exact_counts = {f"common{i}": 20 * (2 * i + 1) for i in range(60)}
    assert all(
        abs(row.n_mentions - exact_counts[row.skill]) <= 144 for row in top_skills
    )
    excluded_skills = exact_counts.keys() - {row.skill for row in top_skills}
    assert (
        max(map(exact_counts.get, excluded_skills))
        <= min(exact_counts[row.skill] for row in top_skills) + 288
    )


def test_approx_top_skills_returns_fifty_skills_without_heavy_hitters(spark):
    top_skills = estimate_top_skills(
        spark.range(60_000).selectExpr("array('rare' || id) AS skills")
    ).collect()
    assert len({row.skill for row in top_skills}) == 50
    assert all(row.n_mentions - 1 <= 60 for row in top_skills)


def test_approx_skill_counts_are_exact_at_low_cardinality(spark, make_dir):
    raw_skills = ["['SQL', ' sql', 'r']", "['r', '', 'sql']", "['cut", None]
    data_dir = make_dir(
        raw_postings=[
            {"posting_id": i, "skills": text} for i, text in enumerate(raw_skills)
        ]
    )
    top_skills_df = exploration.approx_frequent_skills(spark, data_dir)
    assert top_skills_df.collect() == [(1, "sql", 3, 6), (2, "r", 2, 6), (3, "", 1, 6)]
