"""Test queries against hand-computed results on small tables. All data is synthetic."""

import math
from datetime import date, datetime

from postlens.plans import cleaning, evaluation, exploration, preparation, serving
from postlens.schemas import RAW_COLUMNS, TABLES, TEXT_COLUMNS
from postlens.streaming import backfill


def table(columns, *rows, key="posting_id"):
    """Return the rows as dicts, adding a sequential ``key`` column that starts at 1."""
    return [
        {key: row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(rows, start=1)
    ]


def collect_distinct_rows(df, *columns):
    """Collect rows into a set of tuples with doubles rounded to six decimals, asserting there are no duplicates."""
    rows = (df.select(*columns) if columns else df).collect()
    rounded_rows = {
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    }
    assert len(rounded_rows) == len(rows)
    return rounded_rows


PLACES = [("Lyon", "Chile"), ("Lyon", "France"), ("Arica", "Chile")]
LOOKUPS = {
    "place_countries": table("place country", *PLACES, key="entry_no"),
    "country_regions": table(
        "country region_name", ("France", "Europe"), ("Unrecognized", "Other")
    ),
}
RAW_POSTINGS = table(
    "seniority_level post_date location headquarter ownership company_size revenue salary",
    (
        "senior",
        "3 days ago",
        "Lyon . Hybrid",
        "Arica, CL",
        "Public",
        "1,200",
        "€2.5M",
        "€40,000 - €60,000",
    ),
    (None, "12 months ago", "Atlantis", None, None, "Public", None, "on request"),
    ("junior", "soon", None, "Lyon", "Cooperative", "€3B", "Cooperative", "€30,000"),
    ("lead", "a year ago", "Arica", "Arica", None, None, None, "€90,000"),
    ("lead", None, "Lyon", " Nowhere .x", None, "Cooperative", None, None),
)
# Single tree: predicts 30,400 up to mid-level; at higher levels, 52,500 in Europe and 20,000 elsewhere.
MODEL_TABLES = {
    "model_features": table(
        "feature source_column category center spread",
        ("seniority_level", "seniority_level", "", 0.0, 1.0),
        ("location_Europe", "location", "Europe", 0.0, 1.0),
        key="slot",
    ),
    "model_nodes": table(
        " ".join(TABLES["model_nodes"].names[1:]),
        (0, 0, False, "seniority_level", 2.0, 2, 3, 9, 10.0),
        (0, 1, True, "", 0.0, 2, 2, 5, math.log1p(30_400)),
        (0, 1, False, "location_Europe", 0.5, 4, 5, 4, 10.0),
        (0, 2, True, "", 0.0, 4, 4, 2, math.log1p(20_000)),
        (0, 2, True, "", 0.0, 5, 5, 2, math.log1p(52_500)),
        key="node_id",
    ),
}
TEXTS = table(
    "status location industry",
    ("remote", "Europe", "Retail"),
    ("hybrid", "Europe", "Retail "),
    ("hybrid", "Europe", ""),
    ("remote", "Remote", None),
    (None, "Asia", "Retail"),
)


def test_misplaced_value_audit(spark, make_dir):
    expected_counts = dict.fromkeys(RAW_COLUMNS, (0, 0, 5))
    expected_counts |= dict.fromkeys(
        ("seniority_level", "post_date", "location", "headquarter"), (0, 0, 1)
    )
    expected_counts |= {
        "ownership": (2, 0, 3),
        "company_size": (2, 1, 1),
        "revenue": (1, 1, 3),
        "salary": (0, 3, 1),
    }
    result = cleaning.misplaced_value_audit(spark, make_dir(raw_postings=RAW_POSTINGS))
    assert collect_distinct_rows(result) == {
        (name, *row) for name, row in expected_counts.items()
    }


def test_status_from_location(spark, make_dir):
    raw_postings = table(
        "status location",
        ("hybrid", "Town . Remote"),
        ("remote", None),
        (None, "Fully Remote"),
        (None, "Town.\xa0HYBRID . remote"),
        (None, "On-site"),
    )
    assert collect_distinct_rows(
        cleaning.status_from_location(spark, make_dir(raw_postings=raw_postings))
    ) == {
        (1, "hybrid", "remote", False),
        (2, "remote", None, False),
        (3, None, None, False),
        (4, None, "hybrid", True),
        (5, None, None, False),
    }


def test_unmapped_places(spark, make_dir):
    result = cleaning.unmapped_places(
        spark, make_dir(raw_postings=RAW_POSTINGS, **LOOKUPS)
    )
    assert collect_distinct_rows(result) == {
        ("place", "Nowhere", 1),
        ("country", "Chile", 2),
    }


def test_cleaning_null_audit(spark, make_dir):
    assert collect_distinct_rows(
        cleaning.cleaning_null_audit(
            spark, make_dir(raw_postings=RAW_POSTINGS, **LOOKUPS)
        )
    ) == {
        ("location", 1, 1, 0, 0),
        ("headquarter", 1, 2, 0, 1),
        ("ownership", 2, 0, 2, 0),
        ("company_size", 0, 3, 0, 3),
        ("revenue", 2, 2, 0, 0),
        ("mean_salary", 1, 2, 0, 1),
    }


def test_stream_cleaning_recognizes_only_two_default_ownership_types(spark, make_dir):
    result = backfill.stream_engineer_features(
        spark, make_dir(raw_postings=RAW_POSTINGS, **LOOKUPS)
    )
    columns = (
        "location",
        "headquarter",
        "ownership",
        "company_size",
        "revenue",
        "min_salary",
        "mean_salary",
    )
    assert collect_distinct_rows(result, "posting_id", *columns) == {
        (1, "Europe", None, "Public", 1_200, 2.5e6, 40_000, 50_000),
        (2, "Other", None, "Public", None, None, None, None),
        (3, None, "Europe", "Cooperative", None, 3e9, 30_000, 30_000),
        (5, "Europe", "Other", None, None, None, None, None),
    }


def test_null_patterns(spark, make_dir):
    non_null_row = dict.fromkeys(RAW_COLUMNS, "")
    raw_postings = [
        non_null_row,
        non_null_row | {"job_title": None, "salary": None},
        {},
        {},
    ]
    result = exploration.null_patterns(spark, make_dir(raw_postings=raw_postings))
    assert collect_distinct_rows(result) == {
        ("0000000000000", 0, 1, 0.25),
        ("1000000000010", 2, 1, 0.25),
        ("1" * 13, 13, 2, 0.5),
    }


def test_describe_texts(spark, make_dir):
    expected = dict.fromkeys(TEXT_COLUMNS, (0, 0, None, None))
    expected |= {
        "status": (4, 2, "hybrid", 2),
        "location": (5, 3, "Europe", 3),
        "industry": (4, 3, "Retail", 2),
    }
    result = exploration.describe_texts(spark, make_dir(postings=TEXTS))
    assert collect_distinct_rows(result) == {
        (name, *row) for name, row in expected.items()
    }


def test_category_shares(spark, make_dir):
    assert collect_distinct_rows(
        exploration.category_shares(spark, make_dir(postings=TEXTS))
    ) == {
        ("status", "remote", 2, 50),
        ("status", "hybrid", 2, 50),
        ("location", "Europe", 3, 60),
        ("location", "Remote", 1, 20),
        ("location", "Asia", 1, 20),
        ("industry", "Retail", 2, 50),
        ("industry", "Retail ", 1, 25),
        ("industry", "", 1, 25),
    }


def test_crosstab_percentages_round_half_to_even(spark, make_dir):
    headquarter_rows = table(
        "headquarter status", ("Asia", "remote"), *[("Asia", "hybrid")] * 15
    )
    assert collect_distinct_rows(
        exploration.crosstab_percentages(
            spark, make_dir(postings=TEXTS + headquarter_rows)
        )
    ) == {
        ("location_status", "Europe", "remote", 1, 33.3),
        ("location_status", "Europe", "hybrid", 2, 66.7),
        ("headquarter_status", "Asia", "remote", 1, 6.2),
        ("headquarter_status", "Asia", "hybrid", 15, 93.8),
    }


def test_form_choices(spark, make_dir):
    expected_choices = {
        "status": ["remote", "hybrid"],
        "location": ["Europe", "Asia"],
        "industry": ["Retail", "Retail ", ""],
    }
    result = serving.form_choices(spark, make_dir(postings=TEXTS))
    assert collect_distinct_rows(result) == {
        (field, choice)
        for field, choices in expected_choices.items()
        for choice in choices
    }


def test_salary_box_stats(spark, make_dir):
    postings = table(
        "status location job_title mean_salary",
        ("remote", "Remote", "chemist", 10.0),
        ("remote", None, "chemist", 20.0),
        ("remote", "Asia", "data analyst", 20.0),
        ("remote", "Asia", None, 30.0),
        ("remote", None, None, 100.0),
        ("remote", "Asia", "chemist", 999.0),
        ("hybrid", "Asia", "chemist", math.nan),
    )
    assert collect_distinct_rows(
        exploration.salary_box_stats(spark, make_dir(postings=postings))
    ) == {
        ("status", "remote", 5, 20, 20, 30, 10, 30, 1),
        ("location", "Asia", 2, 22.5, 25, 27.5, 20, 30, 0),
        ("job_title", "chemist", 1, 20, 20, 20, 20, 20, 0),
    }


def test_raw_salary_summary(spark, make_dir):
    raw_postings = table(
        "seniority_level post_date salary",
        ("senior", "a day ago", "€10"),
        ("senior", "a day ago", "€10 - €30"),
        ("senior", None, "€30"),
        (None, "2 hours ago", "€20"),
        ("lead", "a day ago", "€46"),
        ("senior", "2 years ago", "€25"),
        ("junior", "a day ago", None),
    )
    result = exploration.raw_salary_summary(spark, make_dir(raw_postings=raw_postings))
    assert collect_distinct_rows(result) == {
        ("senior", 3, 20, 10, 20),
        (None, 1, 20, None, 20),
    }


def test_trim_outliers_in_sequence(spark, make_dir):
    rows = [
        (1.0, 10.0),
        (2.0, 50.0),
        (2.0, 50.0),
        (100.0, None),
        (200.0, 900.0),
        (math.nan, 5.0),
    ]
    result = preparation.trim_outliers_in_sequence(
        spark, make_dir(postings=table("company_size mean_salary", *rows))
    )
    assert collect_distinct_rows(result) == {
        (1, 1, 10, 196, 50),
        (2, 2, 50, 196, 50),
        (3, 2, 50, 196, 50),
    }


def test_errors_by_segment(spark, make_dir):
    cases = [
        ("Asia", 0.0, 30),
        ("Asia", 100.0, 60),
        (None, 200.0, 200),
        ("Asia", None, 5),
    ]
    rows = [
        ("a", location, actual, math.log1p(predicted))
        for location, actual, predicted in cases
    ]
    prediction_log = table(
        "run_name location actual log_prediction", *rows, key="case_id"
    )
    assert collect_distinct_rows(
        evaluation.errors_by_segment(
            spark, make_dir(prediction_log=prediction_log + prediction_log[:1])
        )
    ) == {
        ("a", "location", "Asia", 2, 35, 35.355339, 40, 5),
        ("a", "location", None, 1, 0, 0, 0, 0),
        ("a", "seniority_level", None, 3, 23.333333, 28.867513, 20, 3.333333),
        ("a", "pay_band", "low", 1, 30, 30, None, -30),
        ("a", "pay_band", "middle", 1, 40, 40, 40, 40),
        ("a", "pay_band", "high", 1, 0, 0, 0, 0),
    }


def test_seniority_order_check(spark, make_dir):
    holdout = table("seniority_level location", ("junior", "Europe"), (None, None))
    assert collect_distinct_rows(
        serving.seniority_order_check(
            spark, make_dir(holdout_postings=holdout, **MODEL_TABLES)
        )
    ) == {
        (1, 30_400, 30_400, 52_500, 52_500, True),
        (2, 30_400, 30_400, 20_000, 20_000, False),
    }


def test_score_raw_postings_imputes_seniority_with_lexicographically_first_mode(
    spark, make_dir
):
    postings = table("seniority_level", ("senior",), ("junior",))
    data_dir = make_dir(
        raw_postings=RAW_POSTINGS, postings=postings, **LOOKUPS, **MODEL_TABLES
    )
    assert collect_distinct_rows(serving.score_raw_postings(spark, data_dir)) == {
        (1, "Europe", 50_000, 52_500, -2_500),
        (2, "Other", None, 30_400, None),
        (3, None, 30_000, 30_400, -400),
        (5, "Europe", None, 52_500, None),
    }


REQUESTS = table(
    "requested_at seniority_level status location headquarter industry ownership company_size skills",
    (
        datetime(2025, 3, 2, 23),
        "lead",
        "remote",
        "Europe",
        "Asia",
        "Retail",
        "Public",
        5.0,
        "SQL, Zig, zig,",
    ),
    (
        datetime(2025, 3, 1, 8),
        "junior",
        "remote",
        "Europe",
        "Asia",
        "retail",
        "Public",
        5.0,
        "['Zig']",
    ),
    (
        datetime(2025, 3, 9, 0),
        "lead",
        None,
        "Europe",
        "Asia",
        "retail",
        "Public",
        math.nan,
        None,
    ),
    key="request_id",
)


def test_unseen_request_values(spark, make_dir):
    data_dir = make_dir(
        salary_requests=REQUESTS * 2, postings=[REQUESTS[0] | {"skills": "['sql']"}]
    )
    assert collect_distinct_rows(serving.unseen_request_values(spark, data_dir)) == {
        ("seniority_level", "junior", 1, date(2025, 3, 1)),
        ("industry", "retail", 2, date(2025, 3, 1)),
        ("skills", "zig", 2, date(2025, 3, 1)),
    }


def test_stream_estimates(spark, make_dir):
    assert collect_distinct_rows(
        backfill.stream_estimates(
            spark, make_dir(salary_requests=REQUESTS * 3, **MODEL_TABLES)
        )
    ) == {
        (1, date(2025, 3, 2), True, 52_500, "Estimated annual salary: € 52,000"),
        (2, date(2025, 3, 1), True, 30_400, "Estimated annual salary: € 30,000"),
        (3, date(2025, 3, 9), False, None, None),
    }


def test_parse_skills_accepts_tabs_and_newlines_but_rejects_form_feed_and_nbsp(
    spark, make_dir
):
    postings = table(
        "skills",
        ("\n[\t'A',\r\n .5, 2., 1e3,None ,\n]\t",),
        ("['a',\f'b']",),
        ("['a',\xa0'b']",),
    )
    result = sorted(cleaning.parse_skills(spark, make_dir(postings=postings)).collect())
    assert result == [(1, True, ["a"]), (2, False, []), (3, False, [])]
