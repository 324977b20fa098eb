"""The standard tables, and the roles that the columns of a posting play."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

RAW_COLUMNS = (
    "job_title",
    "seniority_level",
    "status",
    "company",
    "location",
    "post_date",
    "headquarter",
    "industry",
    "ownership",
    "company_size",
    "revenue",
    "salary",
    "skills",
)
SALARY_COLUMNS = ("min_salary", "max_salary", "mean_salary")
CLEANED_COLUMNS = (
    *(name for name in RAW_COLUMNS if name not in ("post_date", "salary")),
    *SALARY_COLUMNS,
)
NUMBER_COLUMNS = ("company_size", "revenue", *SALARY_COLUMNS)
TEXT_COLUMNS = tuple(name for name in CLEANED_COLUMNS if name not in NUMBER_COLUMNS)

ONE_HOT_COLUMNS = ("status", "location", "headquarter", "industry", "ownership")
CHOICE_COLUMNS = ("seniority_level", *ONE_HOT_COLUMNS)
MODEL_INPUTS = (*CHOICE_COLUMNS, "company_size", "skills")
SENIORITY_LEVELS = ("junior", "midlevel", "senior", "lead")


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _cleaned_types(names: Iterable[str]) -> dict[str, DataType]:
    return {name: DOUBLE if name in NUMBER_COLUMNS else TEXT for name in names}


POSTINGS = _struct(posting_id=LONG, **_cleaned_types(CLEANED_COLUMNS))
RAW_POSTINGS = _struct(posting_id=LONG, **dict.fromkeys(RAW_COLUMNS, TEXT))

TABLES = {
    "listing_pages": _struct(
        page_id=LONG,
        crawl_id=LONG,
        page_no=INT,
        url=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        html=TEXT,
    ),
    "job_pages": _struct(
        page_id=LONG, crawl_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
    "raw_postings": RAW_POSTINGS,
    "postings": POSTINGS,
    "holdout_postings": POSTINGS,
    "posting_files": _struct(file_id=LONG, file_name=TEXT, content=TEXT),
    "salary_requests": _struct(
        request_id=LONG, requested_at=TIMESTAMP, **_cleaned_types(MODEL_INPUTS)
    ),
    "prediction_log": _struct(
        case_id=LONG,
        run_name=TEXT,
        scored_at=TIMESTAMP,
        seniority_level=TEXT,
        location=TEXT,
        actual=DOUBLE,
        log_prediction=DOUBLE,
    ),
    "place_countries": _struct(entry_no=LONG, place=TEXT, country=TEXT),
    "country_regions": _struct(country=TEXT, region_name=TEXT),
    "company_profiles": _struct(
        profile_id=LONG, company=TEXT, updated_at=TIMESTAMP, about=TEXT
    ),
    "industry_terms": _struct(entry_no=LONG, term=TEXT, industry=TEXT),
    "model_features": _struct(
        feature=TEXT,
        slot=INT,
        source_column=TEXT,
        category=TEXT,
        center=DOUBLE,
        spread=DOUBLE,
    ),
    "model_nodes": _struct(
        node_id=LONG,
        tree_no=INT,
        node_depth=INT,
        is_leaf=BOOLEAN,
        feature=TEXT,
        threshold=DOUBLE,
        left_id=LONG,
        right_id=LONG,
        n_rows=LONG,
        log_value=DOUBLE,
    ),
}


def require_columns(
    rows: DataFrame, required: Iterable[str], what: str = "the input"
) -> None:
    """Fail, naming every absent column, before any work is spent on ``rows``."""
    present = set(rows.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(
            f"Required columns are missing from {what}: {', '.join(missing)}"
        )


def require_rows(rows: DataFrame, what: str = "the input") -> None:
    """Fail if ``rows`` is empty."""
    if rows.isEmpty():
        raise ValueError(f"There are no rows in {what}")
