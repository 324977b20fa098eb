"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from postlens.models.published import PublishedModel
from postlens.operators import cleaning, distributions, pages
from postlens.operators.preprocessing import Preprocessor
from postlens.operators.relational import join_broadcast_or_salted, newest
from postlens.plans import exploration, hypotheses
from postlens.plans.cleaning import load_gazetteer
from postlens.sources.posting_files import parse_records, validate_files
from postlens.sources.small import pin
from postlens.sources.tables import load

NARROW_TRANSFORMS = {
    "job_pages": lambda df, _: pages.parse_job_pages(df),
    "listing_pages": lambda df, _: pages.with_links(df),
    "posting_files": lambda df, _: parse_records(validate_files(df)),
    "raw_postings": lambda df, path: cleaning.clean(
        cleaning.filter_recent(df), load_gazetteer(df.sparkSession, path)
    ),
    "postings": lambda df, _: Preprocessor.fit(df).transform(df),
}
SHUFFLE_PATTERN = r"(?<!Broadcast)Exchange"


@pytest.fixture
def plan_of(capsys, session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", NARROW_TRANSFORMS)
def test_parsing_cleaning_and_encoding_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, table
):
    plan = plan_of(NARROW_TRANSFORMS[table](load(spark, sample_dir, table), sample_dir))
    assert not re.search(f"{SHUFFLE_PATTERN}|EvalPython|NestedLoop|Cartesian", plan)
    assert plan.count("FileScan") == 1


def test_scoring_uses_single_arrow_eval_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        PublishedModel.load(spark, sample_dir).predict(
            load(spark, sample_dir, "holdout_postings")
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(SHUFFLE_PATTERN, plan)


def test_page_is_parsed_once_and_unused_fields_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(
        pages.parse_job_pages(load(spark, sample_dir, "job_pages"))
        .filter("usable")
        .select("job_title")
    )
    assert plan.count("regexp_extract_all") == 1
    assert "job-details-about" not in plan


def test_outlier_filter_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(hypotheses.trim_salary_iqr(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(mean_salary", plan)
    assert "ReadSchema: struct<posting_id:bigint,mean_salary:double>" in plan


def test_hot_keys_are_partially_aggregated_before_shuffle(spark, sample_dir, plan_of):
    latest_df = newest(
        load(spark, sample_dir, "job_pages"), ["url"], pages.FETCH_ORDER_COLUMNS
    )
    by_company_df = hypotheses.seniority_gap_by_company(spark, sample_dir)
    for df in (
        latest_df,
        by_company_df,
        exploration.category_shares(spark, sample_dir),
    ):
        plan = plan_of(df)
        assert "partial_" in re.split(SHUFFLE_PATTERN, plan)[-1]
        assert "Window" not in plan


def test_lookups_above_broadcast_threshold_use_sort_merge_join(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("postlens.sources.small.BROADCAST_ROWS", 10)
    plan = plan_of(
        load_gazetteer(spark, sample_dir).resolve_headquarter(
            load(spark, sample_dir, "raw_postings")
        )
    )
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_skewed_high_cardinality_keys_are_salted_or_partially_aggregated(
    spark, plan_of, session_setting
):
    session_setting("spark.sql.adaptive.enabled", "false")
    pay_df = spark.range(220_000).selectExpr(
        "if(id % 2 = 0, 'common', string(id)) AS title", "double(id) AS pay"
    )
    box_stats_df = distributions.compute_box_stats(pay_df, "pay", ["title"])
    lines = plan_of(box_stats_df).splitlines()
    shuffles = [
        (line, child)
        for line, child in zip(lines, lines[1:])
        if re.search(SHUFFLE_PATTERN, line)
    ]
    assert len(shuffles) == 3 and all(
        "_salt" in line or "partial_" in child for line, child in shuffles
    )
    assert box_stats_df.filter("title = 'common'").select("n", "median").first() == (
        110_000,
        109_999,
    )

    joined_df = join_broadcast_or_salted(
        pay_df, pin(pay_df.groupBy("title").count()), ["title"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_large_lookup_table_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr("postlens.sources.small.BROADCAST_ROWS", 10)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    assert (
        pin(spark.range(100).mapInArrow(count_rows, "id long")).count()
        == rows_computed.value
        == 100
    )
