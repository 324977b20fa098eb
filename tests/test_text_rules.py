"""Example-based tests for the text parsing rules."""

import math

import pytest
from pyspark.sql import functions as F

from postlens.functions import numbers, postings, skills
from postlens.functions.urls import resolve_url
from postlens.operators.cleaning import with_salary
from postlens.operators.estimates import word_estimate
from tests.support.odd_rows import NBSP
from tests.support.tables import evaluate, create_df

EXAMPLES = {
    "age": (
        lambda text: postings.age_in_days(postings.normalize_relative_date(text)),
        {
            "an hour ago": 0,
            "a day ago": 1,
            "17 days ago": 17,
            "two months ago": 60,
            "twelve months ago": 360,
            "1 year ago": 365,
            **dict.fromkeys(
                [
                    "3 weeks ago",
                    "30+ days ago",
                    "yesterday",
                    "A month ago",
                    "fourteen days ago",
                    None,
                ]
            ),
        },
    ),
    "revenue": (
        postings.revenue_in_euros,
        {
            "€352.44B": 3.5244e11,
            "€12M": 1.2e7,
            "€1,250": 1250,
            "€ 2.5B": 2.5e9,
            "€5K": None,
            "€1.5b": None,
        },
    ),
    "size": (
        postings.head_count,
        {"1,234": 1234, f" 7{NBSP}": 7, "10,000+": None, "51-200": None, "1.5": None},
    ),
    "job place": (
        lambda text: postings.extract_job_location(text, F.lit("Seat, US")),
        {
            "Austin, TX . Hybrid": "TX",
            "A. B. C": "multi-location",
            "On-site": "Seat, US",
            "": "",
            None: None,
        },
    ),
    "headquarter": (
        postings.headquarter_place,
        {"Waco, TX": "Waco", "St. Paul": "St", "A, D.C.": "multi-location"},
    ),
    "seniority": (
        postings.seniority_rank,
        {"junior": 1, "lead": 4, "intern": -1, "Senior": -1, None: -1},
    ),
    "listed skills": (
        skills.listed_skills,
        {
            "['Python', 'sql', 'sql', '']": ["python", "sql", "sql", ""],
            f"[\"{NBSP}Master's \", 3, None, 'a, b',]": ["master's", "a, b"],
            r"['it\'s']": ["it's"],
            **dict.fromkeys(["[]", "nan", "['python'", "python, sql", None], []),
        },
    ),
    "typed skills": (
        skills.typed_skills,
        {"['a, B']": ["a, b"], "Python,\n SQL ": ["python", "sql"], None: []},
    ),
    # Examples from RFC 3986, section 5.4.
    "links": (
        lambda href: resolve_url(F.lit("http://a/b/c/d;p?q"), href),
        {
            "g:h": "g:h",
            "g": "http://a/b/c/g",
            "./g/.": "http://a/b/c/g/",
            "//g": "http://g",
            "?y": "http://a/b/c/d;p?y",
            "#s": "http://a/b/c/d;p?q#s",
            "g?y/../x": "http://a/b/c/g?y/../x",
            "..": "http://a/b/",
            "../../../g": "http://a/g",
            "/./g": "http://a/g",
            "..g": "http://a/b/c/..g",
        },
    ),
}


@pytest.mark.parametrize("rule", EXAMPLES)
def test_parsing_rule_matches_examples(spark, rule):
    expression, expected = EXAMPLES[rule]
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_parses_salaries(spark):
    expected = {
        "€90,000 - €120,000": (90_000, 120_000, 105_000),
        "Base: €9 - €3 a year": (9, 3, 6),
        "€100,000": (100_000, 100_000, 100_000),
        "€90.000": (90, 90, 90),
        "€1.2.3 - €4": (None, 4, None),
        **dict.fromkeys(
            ["negotiable", "€90K", "from €90,000", "€5\n", "€1 – €2", None],
            (None, None, None),
        ),
    }
    raw_df = create_df(
        spark,
        "raw_postings",
        [{"job_title": text, "salary": text} for text in expected],
    )
    parsed_df = with_salary(raw_df).select(
        "job_title", "min_salary", "max_salary", "mean_salary"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_estimates_are_rounded_half_to_even_to_thousands(spark):
    messages = evaluate(
        spark, word_estimate, [25_500, 24_500, 1_234_567, 499], "bigint"
    )
    assert messages == [
        f"Estimated annual salary: € {amount}"
        for amount in ("26,000", "24,000", "1,235,000", "0")
    ]


def test_log_transform_round_trips_valid_amounts(spark):
    amounts = [0.0, 1.0, 123_456.0, -0.5, math.nan, math.inf, None]
    result = evaluate(
        spark,
        lambda amount: numbers.from_log_scale(numbers.to_log_scale(amount)),
        amounts,
        "double",
    )
    assert result == [0.0, 1.0, 123_456.0, None, None, None, None]
