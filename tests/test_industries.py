"""Tests for industry classification from company descriptions. All companies are fictional."""

from datetime import datetime

import pytest

from postlens.operators.industries import IndustryTerms, with_industry
from postlens.plans import collection
from postlens.sources.small import create_local_df
from tests.support.tables import create_df

ENTRIES = [
    ("bank", "Banking"),
    (" 401(k) Plans\xa0", "Banking"),
    ("payments", "Banking"),
    ("PAYMENTS", "Software"),
    (".NET services", "Software"),
    ("health", "Health Care"),
    ("cafés", "Cafés"),
    ("cafés", "Cafés"),
    ("工作機械", "Machinery"),
    (" ", "Retail"),
]
TERMS = [
    {"entry_no": i, "term": term, "industry": industry}
    for i, (term, industry) in enumerate(ENTRIES)
]
PROFILE_VERSIONS = [
    ("Firm", 2020, "A bank, a bank."),
    (" FIRM ", 2024, "Cafés, and more\nCAFÉS, next to a bank."),
    ("firm", 2025, None),
    ("Quiet Health", 2024, "Quiet Health likes short meetings."),
    (None, 2024, "A bank."),
]
PROFILES = [
    {
        "profile_id": i,
        "company": company,
        "updated_at": datetime(year, 1, 1),
        "about": about,
    }
    for i, (company, year, about) in enumerate(PROFILE_VERSIONS)
]


def test_classification_uses_latest_description_and_ignores_company_name(
    spark, make_dir
):
    result_df = collection.company_industries(
        spark, make_dir(company_profiles=PROFILES, industry_terms=TERMS)
    )
    assert sorted(result_df.collect()) == [
        ("firm", 1, "Cafés", 2),
        ("quiet health", 3, None, 0),
    ]


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_assigns_at_most_one_industry_per_description(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("postlens.sources.small.BROADCAST_ROWS", broadcast_rows)
    expected = [
        ("Firm", "The profile outranks this bank.", "Cafés"),
        ("Quiet Health", "Quiet Health sells 401(K) plans.", "Banking"),
        ("Other", "Healthy growth on the embankment.", None),
        ("Other", "Payments and .net\nservices", "Software"),
        ("Other", "Health first, then a bank and cafés", "Health Care"),
        (None, "私たちは工作機械を作る", "Machinery"),
        (None, None, None),
    ]
    jobs_df = create_local_df(
        spark,
        [row[:2] for row in expected * 2],
        "company string, company_description string",
    )
    terms = IndustryTerms(create_df(spark, "industry_terms", TERMS))
    actual = with_industry(
        jobs_df, create_df(spark, "company_profiles", PROFILES), terms
    ).collect()
    assert (len(actual), set(actual)) == (2 * len(expected), set(expected))
