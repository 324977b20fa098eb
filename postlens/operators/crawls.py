"""Derive job links and postings from the fetch records of multiple crawls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.pages import (
    DEFAULT_LAYOUT,
    FETCH_ORDER_COLUMNS,
    BoardLayout,
    with_links,
)
from postlens.operators.relational import newest

PAGE_LIMIT = 500
LINK_KEY = ("crawl_id", "url")
OUTCOMES = ("extracted", "unfetched", "failed")


def get_reached_pages(
    listing_pages_df: DataFrame,
    page_limit: int = PAGE_LIMIT,
    layout: BoardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the latest fetch of each listing page a crawl reaches, including the invalid page that stops it.

    A page is reached if all preceding pages exist and are valid. Fetches are deduplicated by page first, so each
    window partition has at most ``page_limit`` rows.
    """
    fetches_df = with_links(
        listing_pages_df.filter(F.col("page_no").between(1, page_limit)), layout
    )
    page_key = ("crawl_id", "page_no")
    pages_df = newest(
        fetches_df.select(*page_key, *FETCH_ORDER_COLUMNS, "problem", "links"),
        page_key,
        FETCH_ORDER_COLUMNS,
    )
    preceding_window = (
        Window.partitionBy("crawl_id")
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reached = (
        F.count_if(F.col("problem").isNull()).over(preceding_window)
        == F.col("page_no") - 1
    )
    return (
        pages_df.withColumn("is_reached", is_reached)
        .filter("is_reached")
        .select(*page_key, "problem", "links")
    )


def get_distinct_links(reached_pages_df: DataFrame) -> DataFrame:
    """Return each crawl's distinct job links with the first page they appear on."""
    links_df = reached_pages_df.filter(F.col("problem").isNull()).select(
        "crawl_id", "page_no", F.explode("links").alias("url")
    )
    return links_df.groupBy(*LINK_KEY).agg(F.min("page_no").alias("first_page_no"))


def join_latest_fetches(
    links_df: DataFrame, fetches_df: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Left join each link to its latest fetch in the same crawl, adding ``fields`` and one of ``OUTCOMES``."""
    latest_df = newest(
        fetches_df.select(*LINK_KEY, *FETCH_ORDER_COLUMNS, "usable", *fields),
        LINK_KEY,
        FETCH_ORDER_COLUMNS,
    )
    outcome = (
        F.when(F.col("usable"), "extracted")
        .when(~F.col("usable"), "failed")
        .otherwise("unfetched")
    )
    return links_df.join(latest_df, list(LINK_KEY), "left").select(
        *LINK_KEY, outcome.alias("outcome"), *fields
    )


def summarize_crawl_coverage(
    crawls_df: DataFrame,
    reached_pages_df: DataFrame,
    outcomes_df: DataFrame,
    page_limit: int = PAGE_LIMIT,
) -> DataFrame:
    """Return the pages read, stop reason and link counts by outcome for each ``crawl_id`` in ``crawls_df``."""
    page_stats_df = reached_pages_df.groupBy("crawl_id").agg(
        F.count_if(F.col("problem").isNull()).cast("int").alias("pages_read"),
        F.max("problem").alias("problem"),
    )
    counts = {
        f"n_{outcome}": F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
    }
    link_stats_df = outcomes_df.groupBy("crawl_id").agg(
        F.count("*").alias("n_links"),
        *(count.alias(name) for name, count in counts.items()),
    )
    reason = F.coalesce(
        F.when(F.col("pages_read") == page_limit, "limit"), "problem", F.lit("absent")
    )
    joined_df = (
        crawls_df.select("crawl_id")
        .distinct()
        .join(page_stats_df, "crawl_id", "left")
        .join(link_stats_df, "crawl_id", "left")
    )
    return joined_df.fillna(0).select(
        "crawl_id", "pages_read", reason.alias("stop_reason"), "n_links", *counts
    )


def get_latest_usable_fetches(
    fetches_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``fields`` from the latest usable fetch per key. An unusable fetch never supersedes a usable one."""
    return newest(
        fetches_df.filter("usable").select(*keys, *FETCH_ORDER_COLUMNS, *fields),
        keys,
        FETCH_ORDER_COLUMNS,
    )
