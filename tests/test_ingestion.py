import csv
import io
import math
import re
from pathlib import Path

import pytest

from postlens.plans import ingestion
from postlens.schemas import (
    CLEANED_COLUMNS,
    MODEL_INPUTS,
    NUMBER_COLUMNS,
    POSTINGS,
    RAW_POSTINGS,
)
from postlens.sources.tables import load, read_csv, read_table, write_csv
from tests.support.odd_rows import BYTE_ORDER_MARK
from tests.support.tables import assert_same_rows, read_rows, to_rows

csv.field_size_limit(2**30)
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def reference_csv_records(content):
    """Parse records with Python's CSV reader, using None for a record with an unclosed quote."""
    records = []
    try:
        records.extend(
            csv.reader(
                io.StringIO((content or "").removeprefix(BYTE_ORDER_MARK), newline=""),
                strict=True,
            )
        )
    except csv.Error:
        records.append(None)
    return [record for record in records if record != []]


def plain_verdict(file):
    header, *records = reference_csv_records(file["content"]) or [[]]
    missing_training, missing_scoring = (
        sorted(set(required) - set(header))
        for required in (CLEANED_COLUMNS, MODEL_INPUTS)
    )
    rules = {
        "empty": not records,
        "training": not missing_training,
        "scoring_only": not missing_scoring,
        "rejected": True,
    }
    verdict = next(name for name, applies in rules.items() if applies)
    return {
        "file_id": file["file_id"],
        "missing_training": missing_training,
        "missing_scoring": missing_scoring,
        "verdict": verdict,
    }


def reference_posting(header, record):
    """Parse a record into a typed posting, or return None if it is malformed."""
    if record is None or len(record) > len(header):
        return None
    fields = [None if field in NULL_MARKERS else field for field in record] + [
        None
    ] * len(header)
    posting = {name: fields[header.index(name)] for name in CLEANED_COLUMNS}
    numeric_fields = {
        name: posting[name] for name in NUMBER_COLUMNS if posting[name] is not None
    }
    for text in numeric_fields.values():
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
        ) or math.isinf(float(text)):
            return None
    return posting | {name: float(text) for name, text in numeric_fields.items()}


@pytest.fixture(scope="module")
def files(odd_dir):
    return read_rows(odd_dir, "posting_files")


@pytest.fixture(scope="module")
def parsed(files):
    postings = []
    for file in files:
        if plain_verdict(file)["verdict"] == "training":
            header, *records = reference_csv_records(file["content"])
            postings += [
                (file["file_id"], reference_posting(header, record))
                for record in records
            ]
    return postings


def test_file_validation_matches_reference(spark, odd_dir, files):
    assert_same_rows(
        ingestion.validate_posting_files(spark, odd_dir), map(plain_verdict, files)
    )


def test_ingests_only_valid_records(spark, odd_dir, parsed):
    expected = [
        {"file_id": file_id} | posting for file_id, posting in parsed if posting
    ]
    assert_same_rows(ingestion.ingest_posting_files(spark, odd_dir), expected)


def test_ingestion_is_idempotent_and_accounts_for_all_records_and_files(
    spark, odd_dir, files, parsed, output
):
    for _ in range(2):
        ingestion.run_ingestion(load(spark, odd_dir, "posting_files"), output)
    quarantined = read_rows(output, "quarantined_records")
    assert sorted(row["file_id"] for row in quarantined) == sorted(
        file_id for file_id, posting in parsed if not posting
    )
    assert len(read_rows(output, "ingested_postings")) + len(quarantined) == len(parsed)
    reasons = {row["record"]: row["reason"] for row in quarantined}
    assert reasons['cut,"off\nand,more'] == "unclosed quote"
    assert reasons["," * 14] == "more fields than the header"
    assert reasons["t,s,s,c,l,h,i,o,inf,2,[],3,4,5"] == "company_size is not a number"
    skipped = {
        row["file_id"]: row["verdict"]
        for row in map(plain_verdict, files)
        if row["verdict"] != "training"
    }
    assert {
        row["file_id"]: row["verdict"] for row in read_rows(output, "unread_files")
    } == skipped


def _with_empty_text_as_null(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def test_csv_round_trip_preserves_values_except_empty_strings(spark, odd_dir):
    expected = _with_empty_text_as_null(read_rows(odd_dir, "raw_postings"))
    assert_same_rows(ingestion.save_and_reload_csv(spark, odd_dir), expected)


def test_overwritten_prefixed_csv_round_trips_through_python_reader(
    spark, odd_dir, output
):
    raw_df = load(spark, odd_dir, "raw_postings")
    write_csv(raw_df.repartition(3), output, "raw", prefix="weekly")
    path = Path(write_csv(raw_df, output, "raw", prefix="weekly"))
    assert path.name == "weekly_raw.csv"
    written_rows = []
    for file in path.glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as f:
            written_rows += [
                row | {"posting_id": int(row["posting_id"])}
                for row in csv.DictReader(f)
            ]
    assert_same_rows(
        _with_empty_text_as_null(written_rows),
        _with_empty_text_as_null(to_rows(raw_df)),
    )


def test_external_csv_is_read_by_header_and_assigned_ids(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        ",".join(["note", *reversed(CLEANED_COLUMNS)])
        + "\n"
        + ("x,5.5" + "," * 13 + "analyst\n") * 2
    )
    rows = to_rows(read_table(spark, str(path), POSTINGS))
    assert [(row["job_title"], row["mean_salary"]) for row in rows] == [
        ("analyst", 5.5)
    ] * 2
    assert len({row["posting_id"] for row in rows}) == 2
    with pytest.raises(ValueError, match="post_date, salary"):
        read_table(spark, str(path), RAW_POSTINGS)


def test_missing_csv_error_includes_path(spark, output):
    with pytest.raises(FileNotFoundError, match=output):
        read_csv(spark, output, RAW_POSTINGS)
