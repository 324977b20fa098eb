import math
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from postlens.sources.incremental import IncrementalTable
from postlens.streaming import backfill, jobs
from tests.support import plain_pages
from tests.support.odd_rows import (
    card,
    build_job_html,
    build_job_page,
    build_listing_page,
)
from tests.support.tables import assert_same_rows, select_fields, read_rows, write_rows


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return str(folder)


def test_aggregates_links_across_all_fetches(spark, odd_dir):
    dates_by_url = defaultdict(list)
    for page in plain_pages.deduplicate_and_sort_pages(
        read_rows(odd_dir, "listing_pages")
    ):
        for url in plain_pages.links(page) if page["http_status"] == 200 else ():
            dates_by_url[url].append(page["fetched_at"].date())
    expected = [
        {
            "url": url,
            "n_pages": len(dates),
            "first_seen": dates[0],
            "last_seen": dates[-1],
        }
        for url, dates in dates_by_url.items()
    ]
    assert_same_rows(backfill.stream_job_links(spark, odd_dir), expected)


def test_keeps_latest_usable_fetch_per_crawl_and_url(spark, odd_dir):
    fetches = plain_pages.parse_fetches(read_rows(odd_dir, "job_pages"))
    latest_fetches = {
        (fetch["crawl_id"], fetch["url"]): fetch for fetch in fetches if fetch["usable"]
    }
    expected = [
        select_fields(fetch, ["crawl_id", "url", "page_id", *jobs.CRAWLED_FIELDS])
        for fetch in latest_fetches.values()
    ]
    assert_same_rows(backfill.stream_crawled_postings(spark, odd_dir), expected)


def test_upsert_ignores_stale_pages_and_quarantines_unusable_pages_once(
    spark, inbox, output
):
    unusable_page = build_job_page(3, "job", "<h1>Try again</h1>", minutes=9)
    batches = [
        [build_job_page(2, "job", build_job_html()), unusable_page],
        [build_job_page(9, "job", build_job_html(), minutes=-9_000), unusable_page],
    ]
    for batch_no, batch in enumerate(batches):
        write_rows(inbox, "job_pages", batch, f"delivery{batch_no}")
        job = jobs.extract_postings(jobs.read_stream(spark, inbox, "job_pages"), output)
        job.catch_up()
        assert [row.page_id for row in job.result().collect()] == [2]
        assert [
            row.page_id
            for row in jobs.quarantined_pages(spark, output).read().collect()
        ] == [3]


def test_metrics_include_late_data_after_each_batch(spark, inbox, output):
    def build_case(case_id, year, actual):
        prediction = {
            "scored_at": datetime(year, 1, 1, 23, 59),
            "log_prediction": math.log1p(100),
        }
        return {"run_name": "run", "case_id": case_id, "actual": actual} | prediction

    job = jobs.monitor_errors(jobs.read_stream(spark, inbox, "prediction_log"), output)
    write_rows(
        inbox,
        "prediction_log",
        [build_case(1, 2020, 110.0), build_case(2, 2025, 100.0)],
        "first",
    )
    job.catch_up()
    assert job.result().count() == 2
    write_rows(
        inbox,
        "prediction_log",
        [
            build_case(1, 2020, 110.0),
            build_case(3, 2020, 130.0),
            build_case(4, 2021, None),
        ],
        "second",
    )
    job.catch_up()
    metrics = job.result().select("score_day", "n_cases", "mae").collect()
    assert sorted(metrics) == [(date(2020, 1, 1), 2, 20.0), (date(2025, 1, 1), 1, 0.0)]


@pytest.mark.parametrize("stored_before_crash", [False, True])
def test_rows_are_processed_exactly_once_after_mid_batch_crash(
    spark, inbox, output, monkeypatch, stored_before_crash
):
    original_add = IncrementalTable.add

    def simulate_crash(table, rows, batch_no):
        if stored_before_crash:
            original_add(table, rows, batch_no)
        raise InterruptedError

    write_rows(
        inbox, "listing_pages", [build_listing_page(1, 1, 1, card("/job"))], "first"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "add", simulate_crash)
        jobs.track_links(
            jobs.read_stream(spark, inbox, "listing_pages"), output
        ).catch_up()

    write_rows(
        inbox,
        "listing_pages",
        [
            build_listing_page(1, 1, 1, card("/job")),
            build_listing_page(2, 1, 2, card("/job")),
        ],
        "second",
    )
    job = jobs.track_links(jobs.read_stream(spark, inbox, "listing_pages"), output)
    job.catch_up()
    assert job.result().select("url", "n_pages").collect() == [
        ("https://odd.example/job", 2)
    ]
    assert all(spark.conf.get(key, None) is None for key in jobs.STATE_SETTINGS)
