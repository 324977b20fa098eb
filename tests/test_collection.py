import csv
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from postlens.functions import html
from postlens.functions.descriptions import required_years
from postlens.functions.skills import listed_skills
from postlens.operators import pages
from postlens.operators.preprocessing import Preprocessor
from postlens.plans import cleaning, collection, exploration
from postlens.plans.sql import render_statement
from postlens.sources.tables import load
from tests.support import plain_pages
from tests.support.odd_rows import build_job_html, build_job_page
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    evaluate,
    create_df,
    select_fields,
    query_rows,
    read_rows,
    to_rows,
)


@pytest.fixture(scope="module")
def fetches(odd_dir):
    return plain_pages.parse_fetches(read_rows(odd_dir, "job_pages"))


@pytest.fixture(scope="module")
def usable(fetches):
    return [fetch for fetch in fetches if fetch["usable"]]


@pytest.fixture(scope="module")
def walks(odd_dir):
    return plain_pages.replay_crawls(read_rows(odd_dir, "listing_pages"))


@pytest.fixture(scope="module")
def followed(walks, fetches):
    """Map each crawl ID to the latest fetch of each of its links (None if never fetched)."""
    latest_fetches = {(fetch["crawl_id"], fetch["url"]): fetch for fetch in fetches}
    return {
        crawl: [latest_fetches.get((crawl, url)) for url in links]
        for crawl, (_, _, links) in walks.items()
    }


def test_extracts_page_fields(spark, odd_dir, fetches):
    expected = [
        select_fields(fetch, ["page_id", *pages.PAGE_FIELDS, "usable"])
        for fetch in fetches
    ]
    assert_same_rows(collection.extract_page_fields(spark, odd_dir), expected)


def test_parses_header_fields(spark, odd_dir, usable):
    expected = [
        select_fields(fetch, ["page_id", *pages.HEADER_FIELDS]) for fetch in usable
    ]
    assert_same_rows(collection.parse_job_headers(spark, odd_dir), expected)


def test_whole_word_matching_ignores_substrings(spark):
    pages_df = create_df(
        spark,
        "job_pages",
        [
            build_job_page(
                1, "u", build_job_html(title="<h1>International Headsets Lead</h1>")
            )
        ],
    )
    fields_df = pages.with_page_fields(pages_df)
    assert pages.with_header_fields(fields_df).first().seniority_level == "intern"
    whole_word_row = pages.with_header_fields(fields_df, whole_words=True).first()
    assert (whole_word_row.seniority_level, whole_word_row.role) == (None, "lead")


def test_first_element_finds_matching_closing_tag_in_random_html(spark):
    rng = random.Random(7)

    def build_random_html(depth):
        tag = rng.choice(["div", "div", "span"])
        class_attr = rng.choice(["", "", ' class="wanted"'])
        inner_html = "".join(
            build_random_html(depth - 1)
            for _ in range(rng.randint(0, 3) if depth else 0)
        )
        return f"<{tag}{class_attr}>{rng.randint(0, 99)}{inner_html}</{tag}>{rng.randint(0, 99)}"

    def extract_target_text(doc):
        return html.text_of(
            html.first_element(html.tokenize(doc), html.has_class("wanted"))
        )

    html_docs = [build_random_html(5) + build_random_html(2) for _ in range(300)]
    expected = [
        plain_pages.text(plain_pages.parse_html(doc).first(lambda e: e.css == "wanted"))
        for doc in html_docs
    ]
    assert evaluate(spark, extract_target_text, html_docs) == expected


def test_truncated_html_does_not_fail_the_job(spark):
    # A synthetic page, deliberately truncated at every third character.
    full_html = build_job_html(
        title='<!-- x --><script>a<b</script><h1 title="a<b">T</h1>'
    )
    truncated_pages = [
        build_job_page(end, "u", full_html[:end]) for end in range(0, len(full_html), 3)
    ]
    assert len(
        to_rows(pages.parse_job_pages(create_df(spark, "job_pages", truncated_pages)))
    ) == len(truncated_pages)


def test_collects_job_links(spark, odd_dir, walks):
    expected = [
        {"crawl_id": crawl, "url": url, "first_page_no": page_no}
        for crawl, (_, _, links) in walks.items()
        for url, page_no in links.items()
    ]
    assert_same_rows(collection.collect_job_links(spark, odd_dir), expected)


def test_crawl_coverage_reports_stop_reason_and_link_counts(
    spark, odd_dir, walks, followed
):
    assert {reason for _, reason, _ in walks.values()} == {
        "limit",
        "absent",
        "bad_status",
        "no_cards",
    }
    expected = []
    for crawl, (pages_read, reason, links) in walks.items():
        outcomes = Counter(fetch and fetch["usable"] for fetch in followed[crawl])
        crawl_summary = {
            "crawl_id": crawl,
            "pages_read": pages_read,
            "stop_reason": reason,
            "n_links": len(links),
        }
        counts = {
            "n_extracted": outcomes[True],
            "n_unfetched": outcomes[None],
            "n_failed": outcomes[False],
        }
        expected.append(crawl_summary | counts)
    assert_same_rows(collection.crawl_coverage(spark, odd_dir), expected)


def test_crawled_postings_match_reference(spark, odd_dir, followed):
    columns = ["crawl_id", "url", *collection.COLLECTED_FIELDS]
    expected = [
        select_fields(fetch, columns)
        for crawl_fetches in followed.values()
        for fetch in crawl_fetches
        if fetch and fetch["usable"]
    ]
    assert_same_rows(collection.crawl_postings(spark, odd_dir), expected)


def test_rerun_with_lower_page_limit_overwrites_output(spark, odd_dir, output):
    input_dfs = [load(spark, odd_dir, name) for name in ("listing_pages", "job_pages")]
    full_count = collection.run_collection(*input_dfs, output).count()
    postings = to_rows(collection.run_collection(*input_dfs, output, page_limit=1))
    assert 0 < len(postings) < full_count

    csv.field_size_limit(2**30)
    written_keys = []
    for path in Path(output).glob("collected_postings.csv/crawl_id=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            written_keys += [
                (path.parent.name, row["url"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(written_keys) == sorted(
        (f"crawl_id={row['crawl_id']}", row["url"]) for row in postings
    )

    failed_links = read_rows(output, "failed_links")
    single_page_crawls = plain_pages.replay_crawls(
        read_rows(odd_dir, "listing_pages"), page_limit=1
    )
    assert len(failed_links) + len(postings) == sum(
        len(links) for _, _, links in single_page_crawls.values()
    )
    reason_by_url = {row["url"]: row["reason"] for row in failed_links}
    assert reason_by_url["https://odd.example/spoiled"] == "latest fetch is unusable"
    assert reason_by_url["https://odd.example/X"] == "never fetched"


def _reference_current_jobs(usable_fetches):
    first_seen = {
        fetch["url"]: fetch["fetched_at"].date() for fetch in reversed(usable_fetches)
    }
    return [
        select_fields(fetch, ["url", "page_id", *collection.TRACKED_FIELDS])
        | {"first_seen": first_seen[url], "last_seen": fetch["fetched_at"].date()}
        for url, fetch in {fetch["url"]: fetch for fetch in usable_fetches}.items()
    ]


def test_upsert_keeps_latest_usable_fetch_per_url(spark, odd_dir, usable):
    assert_same_rows(
        collection.upsert_crawled_postings(spark, odd_dir),
        _reference_current_jobs(usable),
    )


def test_upsert_is_idempotent_and_order_independent(spark, fetches, usable, output):
    older_df, newer_df = (
        create_df(spark, "job_pages", batch) for batch in (fetches[:20], fetches[20:])
    )
    collection.run_upsert(spark, [newer_df], output)
    assert_same_rows(
        collection.run_upsert(spark, [older_df, newer_df], output),
        _reference_current_jobs(usable),
    )


def test_extracts_skills_from_descriptions(spark, odd_dir, odd_db, usable):
    skill_frequencies = query_rows(odd_db, render_statement("skill_frequencies"))
    top_skills = sorted(
        row["skill"] for row in skill_frequencies if row["in_top_50"] and row["skill"]
    )
    expected = []
    for fetch in usable:
        description = (fetch["job_description"] or "").lower()
        matches = [
            skill
            for skill in top_skills
            if re.search(rf"(?<![^\W_]){re.escape(skill)}(?![^\W_])", description)
        ]
        expected.append(
            {"page_id": fetch["page_id"], "skills": matches, "n_skills": len(matches)}
        )
    assert_same_rows(collection.extract_description_skills(spark, odd_dir), expected)


def test_parses_required_years_of_experience(spark):
    expected = {
        "About you: 3+ years in a like role.": 3,
        "Two years of relevant experience": 2,
        "3-5 years as an analyst": 3,
        "5 or more years. Also 2+ yrs with SQL": 5,
        "1.5 years of experience": 1,
        "Founded 20 years ago. Experience welcome": None,
        "A 100 years in business": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, required_years, expected) == list(expected.values())


def test_derives_industry_and_experience_for_every_usable_page(spark, odd_dir, usable):
    derived = index_by_key(
        collection.derive_industry_experience(spark, odd_dir), "page_id"
    )
    assert derived.keys() == {fetch["page_id"] for fetch in usable}
    assert select_fields(derived[-5], ["industry", "experience"]) == {
        "industry": "Banking",
        "experience": "3+ years",
    }
    for fetch in usable:
        years_match = re.search(r"(\d+)\+ years", fetch["job_description"] or "")
        assert derived[fetch["page_id"]]["min_years"] == (
            years_match and int(years_match[1])
        )


def test_salary_by_region_deduplicates_jobs_by_latest_usable_fetch(spark, make_dir):
    def build_page(page_id, url, subheader, salary_text, minutes=0):
        salary_html = f'<div class="job-details-header_compensationRow__xsXnC">{salary_text}</div>'
        return build_job_page(
            page_id,
            url,
            build_job_html(subheader=f"Firm · {subheader}", salary=salary_html),
            minutes=minutes,
        )

    job_pages = [
        build_page(1, "raised", "a day ago · Spain · Hybrid", "€1"),
        *[build_page(2, "raised", "a day ago · Spain · Hybrid", "€10 - €30", minutes=1)]
        * 3,
        build_job_page(3, "raised", "<h1>Try again</h1>", minutes=2),
        build_page(4, "second", "today · France · Hybrid", "€50"),
        build_page(5, "unpaid", "today · France · Hybrid", "negotiable"),
        build_page(6, "old", "a year ago · France · Hybrid", "€70"),
        build_page(7, "unplaced", "today · Chile", ""),
    ]
    places = [
        {"entry_no": i, "place": name, "country": name}
        for i, name in enumerate(["Spain", "France", "Chile"])
    ]
    summary_df = exploration.crawled_salary_by_region(
        spark, make_dir(job_pages=job_pages, place_countries=places)
    )
    assert set(summary_df.collect()) == {
        ("Europe", "hybrid", 3, 2, 35.0, 35.0),
        (None, None, 1, 0, None, None),
    }


def test_enriched_postings_are_valid_cleaning_input(spark, make_dir):
    titles = [
        "Sr. Analyst",
        "Mid-Level Analyst, Headsets",
        "Junior Head of Data",
        "International Analyst",
    ]
    description = "SQL, Python and a master's degree"
    job_pages = [
        build_job_page(
            i,
            f"job/{i}",
            build_job_html(title=f"<h1>{title}</h1>", description=description),
        )
        for i, title in enumerate(titles)
    ]
    job_pages += [
        build_job_page(8, "job/0", build_job_html(), minutes=-5),
        build_job_page(9, "job/1", None, minutes=5),
    ]
    postings = [{"posting_id": 1, "skills": "['sql', \"master's degree\", 'java']"}]
    data_dir = make_dir(job_pages=job_pages, postings=postings)
    raw = index_by_key(
        collection.enrich_crawled_postings(spark, data_dir), "posting_id"
    )
    assert {key: row["seniority_level"] for key, row in raw.items()} == {
        0: "senior",
        1: "midlevel",
        2: "lead",
        3: None,
    }
    assert evaluate(spark, listed_skills, [raw[0]["skills"]]) == [
        ["master's degree", "sql"]
    ]

    cleaned_df = cleaning.engineer_features(
        spark, make_dir(raw_postings=list(raw.values()))
    )
    attributes_df = cleaned_df.select(
        "industry", "company_size", "revenue", "mean_salary"
    )
    assert attributes_df.collect() == [("Banking", 1_200.0, 3e6, 55_000.0)] * len(
        titles
    )
    train_df = create_df(
        spark, "postings", [{"industry": name} for name in ("Arts", "Banking")]
    )
    assert Preprocessor.fit(train_df).transform(cleaned_df).first().active_features == [
        "industry_Banking"
    ]
