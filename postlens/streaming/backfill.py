"""Backfill the streaming jobs' output tables by replaying historical data one delivery at a time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlens.models.published import PublishedModel
from postlens.plans.cleaning import load_gazetteer
from postlens.sources.deliveries import split_into_deliveries
from postlens.sources.files import join_path, rename
from postlens.sources.scratch import new_output_folder, create_scratch_folder
from postlens.sources.tables import load
from postlens.streaming import jobs


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_factory: Callable[[DataFrame, str], jobs.StreamingJob],
) -> DataFrame:
    """Replay a standard table through a streaming job and return the final output table.

    The job stops after each delivery and restarts from its checkpoint for the next, as it would on a schedule.
    """
    landing_dir = create_scratch_folder(spark)
    job = job_factory(
        jobs.read_stream(spark, landing_dir, table), new_output_folder(spark, "stream")
    )
    for index, delivery in enumerate(
        split_into_deliveries(load(spark, data_dir, table, spread=True))
    ):
        rename(spark, delivery, join_path(landing_dir, f"delivery-{index}"))
        job.catch_up()
    return job.result()


def stream_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored requests through the published model and return the ``answers`` table."""
    model = PublishedModel.load(spark, data_dir)
    return backfill(
        spark, data_dir, "salary_requests", partial(jobs.answer_requests, model=model)
    )


def stream_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored listing pages and return the accumulated job links."""
    return backfill(spark, data_dir, "listing_pages", jobs.track_links)


def stream_crawled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored job pages and return the latest usable version of each posting per crawl."""
    return backfill(spark, data_dir, "job_pages", jobs.extract_postings)


def stream_engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw postings and return the cleaned table."""
    gazetteer = load_gazetteer(spark, data_dir)
    return backfill(
        spark,
        data_dir,
        "raw_postings",
        partial(jobs.clean_postings, gazetteer=gazetteer),
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the daily error metrics for each run."""
    return backfill(spark, data_dir, "prediction_log", jobs.monitor_errors)
