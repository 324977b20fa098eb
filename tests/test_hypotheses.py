import math
from collections import defaultdict
from statistics import NormalDist, fmean, stdev, variance

import numpy as np
import pytest

from postlens.functions.student_t import critical_values, upper_tails
from postlens.plans import hypotheses
from postlens.plans.sql import render_statement
from postlens.sources.tables import load
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    create_df,
    select_fields,
    query_rows,
)

NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)
DECISION_COLUMNS = ("t_stat", "dof", "p_value", "ci_low", "ci_high", "reject")


def reference_tail_probability(t, dof):
    """Compute P(T > t) by integrating the density from 0 to t, substituting t = sqrt(dof) tan(angle)."""
    max_angle = math.atan(t / math.sqrt(dof))
    area = WEIGHTS @ np.cos((NODES + 1) * max_angle / 2) ** (dof - 1) * max_angle / 2
    return 0.5 - area * math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)


def reference_critical_value(tail_prob, dof):
    low, high = 0.0, 100.0
    for _ in range(55):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if reference_tail_probability(mid, dof) > tail_prob
            else (low, mid)
        )
    return low


def reference_t_test(a, b=None, null_value=0.0, sides=2, alpha=0.05):
    groups = [a] if b is None else [a, b]
    estimate = fmean(a) - (fmean(b) if b else 0)
    result = {
        "n_a": len(a),
        "n_b": b and len(b),
        "mean_a": fmean(a),
        "mean_b": b and fmean(b),
        "estimate": estimate,
    }
    mean_variances = [
        variance(group) / len(group) for group in groups if len(group) > 1
    ]
    std_error = math.sqrt(sum(mean_variances))
    if len(mean_variances) < len(groups) or std_error == 0:
        return result | {"std_error": std_error}
    dof = std_error**4 / sum(
        var**2 / (len(group) - 1) for var, group in zip(mean_variances, groups)
    )
    t = (estimate - null_value) / std_error
    p = float(sides * reference_tail_probability(abs(t) if sides == 2 else t, dof))
    margin = std_error * reference_critical_value(alpha / sides, dof)
    decision = (t, dof, p, estimate - margin, estimate + margin, p < alpha)
    return result | {"std_error": std_error} | dict(zip(DECISION_COLUMNS, decision))


def pay(rows, column=None, *labels):
    return [
        row["mean_salary_usd"]
        for row in rows
        if column is None or row[column] in labels
    ]


def seniority_groups(rows):
    return pay(rows, "seniority_level", "senior"), pay(
        rows, "seniority_level", "junior", "midlevel"
    )


def work_mode_groups(rows):
    return pay(rows, "status", "on-site"), pay(rows, "status", "remote", "hybrid")


def group_by_segment(rows, *columns):
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(row[column] for column in columns)].append(row)
    return [
        (dict(zip(columns, key)), segment_rows) for key, segment_rows in grouped.items()
    ]


def compare_groups_by_segment(rows, columns, split_groups, sides):
    for key, segment_rows in group_by_segment(rows, *columns):
        groups = split_groups(segment_rows)
        if None not in key.values() and min(map(len, groups)) >= 2:
            result = reference_t_test(*groups, sides=sides)
            yield key | result | {
                "difference": result["estimate"],
                "lower_bound": result.get("ci_low"),
            }


@pytest.fixture(scope="module")
def typical(odd_db):
    return query_rows(
        odd_db,
        f"FROM postings JOIN ({render_statement('trim_salary_iqr')}) USING (posting_id, mean_salary)",
    )


@pytest.fixture(scope="module")
def at_home(typical):
    return [row for row in typical if row["location"] == "United States"]


def test_t_distribution_against_closed_forms_and_tables():
    t = np.array([-3.0, 0.0, 1e-9, 0.5, 2.0, 7.0, 1e5])
    np.testing.assert_allclose(
        upper_tails(t, np.full(len(t), 1.0)), np.arctan2(1, t) / np.pi, rtol=1e-11
    )
    normal_tails = [math.erfc(value / math.sqrt(2)) / 2 for value in t]
    np.testing.assert_allclose(
        upper_tails(t, np.full(len(t), 1e15)), normal_tails, rtol=1e-11
    )
    critical = critical_values(
        np.array([0.025, 0.025, 0.05, 0.025]), np.array([1, 10, 30, 1e15])
    )
    np.testing.assert_allclose(
        critical,
        [12.706204736, 2.228138852, 1.697260887, NormalDist().inv_cdf(0.975)],
        1e-9,
    )


def test_salary_hypotheses_match_reference(spark, odd_dir, at_home):
    expected = {
        "benchmark": reference_t_test(pay(at_home), null_value=128_000),
        "seniority": reference_t_test(*seniority_groups(at_home)),
        "work_mode": reference_t_test(*work_mode_groups(at_home), sides=1),
    }
    df = hypotheses.salary_hypotheses(spark, odd_dir)
    assert_same_rows(
        df,
        [
            select_fields({"question": name} | row, df.columns)
            for name, row in expected.items()
        ],
        1e-7,
    )


def test_custom_parameters_and_row_counts(spark, odd_dir, typical, at_home):
    postings_df = load(spark, odd_dir, "postings")
    result = hypotheses.run_hypothesis_tests(
        postings_df, benchmark_usd=240_000, usd_per_euro=2.0, alpha=0.2
    )
    expected = reference_t_test(
        [2 * row["mean_salary"] for row in at_home], null_value=240_000, alpha=0.2
    )
    assert_same_rows(
        [
            select_fields(
                index_by_key(result.tests, "question")["benchmark"], DECISION_COLUMNS
            )
        ],
        [select_fields(expected, DECISION_COLUMNS)],
        1e-7,
    )
    assert (result.n_before, result.n_after) == (postings_df.count(), len(typical))


def test_benchmark_by_segment(spark, odd_dir, at_home):
    df = hypotheses.benchmark_test_by_segment(spark, odd_dir)
    expected = []
    for key, segment_rows in group_by_segment(at_home, "industry", "seniority_level"):
        salaries = pay(segment_rows)
        stats = {
            "n": len(salaries),
            "mean": fmean(salaries),
            "std": stdev(salaries) if len(salaries) > 1 else None,
        }
        expected.append(
            select_fields(
                key | stats | reference_t_test(salaries, null_value=128_000), df.columns
            )
        )
    assert_same_rows(df, expected, 1e-7)


def test_seniority_gap_by_company(spark, odd_dir, at_home):
    df = hypotheses.seniority_gap_by_company(spark, odd_dir)
    expected = compare_groups_by_segment(
        at_home, ["company"], seniority_groups, sides=2
    )
    assert_same_rows(df, [select_fields(row, df.columns) for row in expected], 1e-7)


def test_onsite_premium_by_segment(spark, odd_dir, typical):
    df = hypotheses.onsite_premium_by_segment(spark, odd_dir)
    expected = compare_groups_by_segment(
        typical, ["location", "industry"], work_mode_groups, sides=1
    )
    assert_same_rows(df, [select_fields(row, df.columns) for row in expected], 1e-7)


def test_decision_is_null_for_zero_variance_or_empty_group(spark):
    posting = {"location": "United States", "status": "on-site"}
    levels = [("senior", 100_000.1), ("junior", 90_000.7)] * 50
    rows = [
        posting | {"seniority_level": level, "mean_salary": salary}
        for level, salary in levels
    ]
    results = index_by_key(
        hypotheses.run_hypothesis_tests(create_df(spark, "postings", rows)).tests,
        "question",
    )
    assert results["benchmark"]["reject"] is True
    assert results["seniority"]["estimate"] == pytest.approx(9_999.4 * 1.08)
    assert select_fields(results["work_mode"], ["n_b", "mean_b", "estimate"]) == {
        "n_b": 0,
        "mean_b": None,
        "estimate": None,
    }
    for question in ("seniority", "work_mode"):
        assert select_fields(results[question], DECISION_COLUMNS) == dict.fromkeys(
            DECISION_COLUMNS
        )


def test_zero_variance_segment_has_no_confidence_interval(spark, make_dir):
    reposts = [
        {"posting_id": i, "location": "United States", "mean_salary": 100_000.1}
        for i in range(3)
    ]
    (segment,) = hypotheses.benchmark_test_by_segment(
        spark, make_dir(postings=reposts)
    ).collect()
    assert segment == (
        None,
        None,
        3,
        pytest.approx(108_000.108),
        0.0,
        None,
        None,
        None,
        None,
        None,
    )
