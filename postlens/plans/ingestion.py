"""Ingestion: loading partner CSV files and exchanging tables between jobs as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import CLEANED_COLUMNS, RAW_POSTINGS
from postlens.session import run_in_parallel
from postlens.sources.posting_files import parse_records, validate_files
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.tables import load, read_csv, write_csv, write_table


def run_ingestion(files: DataFrame, output: str) -> DataFrame:
    """Ingest partner files into one typed table and return it. Invalid files and records do not fail the job.

    Writes ``ingested_postings``, ``quarantined_records`` with rejection reasons, and ``unread_files`` with
    validation results. A rerun overwrites all three.
    """
    validated = validate_files(files)
    records = materialize(parse_records(validated))
    is_valid = F.isnull("reason")
    tables = {
        "ingested_postings": records.filter(is_valid).select(
            "file_id", *CLEANED_COLUMNS
        ),
        "quarantined_records": records.filter(~is_valid).select(
            "file_id", "record_no", "record", "reason"
        ),
        "unread_files": validated.filter(F.col("verdict") != "training").select(
            "file_id", "file_name", "verdict"
        ),
    }
    writes = [partial(write_table, df, output, name) for name, df in tables.items()]
    ingested, *_ = run_in_parallel(files.sparkSession, writes)
    return ingested


def ingest_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all partner files that are usable for training and return their valid records."""
    return run_ingestion(
        load(spark, data_dir, "posting_files", spread=True),
        new_output_folder(spark, "ingestion"),
    )


def validate_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner file's missing required columns and whether it is usable for training or scoring."""
    validated = validate_files(load(spark, data_dir, "posting_files"))
    return validated.select("file_id", "missing_training", "missing_scoring", "verdict")


def save_and_reload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw postings through CSV. Values are unchanged, except that empty strings become null."""
    path = write_csv(
        load(spark, data_dir, "raw_postings", spread=True),
        new_output_folder(spark, "csv"),
        "raw_postings",
    )
    return read_csv(spark, path, RAW_POSTINGS)
