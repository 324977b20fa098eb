"""Cleaning and data quality audits for raw postings. No step shuffles the postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.postings import (
    EURO,
    age_in_days,
    parse_amount,
    head_count,
    revenue_in_euros,
    extract_salary_amounts,
    normalize_relative_date,
)
from postlens.functions.text import trim
from postlens.operators.domains import Domain, build_domain
from postlens.operators.places import Gazetteer
from postlens.operators.profiling import summarize_columns
from postlens.operators.relational import compute_once
from postlens.schemas import RAW_COLUMNS

MAX_AGE_DAYS = 360
# Maps each cleaned column that can gain or lose values to its raw source column.
DERIVED_FROM = {
    "location": "location",
    "headquarter": "headquarter",
    "ownership": "ownership",
    "company_size": "company_size",
    "revenue": "revenue",
    "mean_salary": "salary",
}


def with_age(raw_df: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Add ``age_days`` and ``is_kept``. Postings with an unparseable date are kept."""
    normalized_df = compute_once(
        raw_df, {"age_days": normalize_relative_date(F.col("post_date"))}
    )
    age_df = compute_once(normalized_df, {"age_days": age_in_days(F.col("age_days"))})
    return age_df.withColumn(
        "is_kept", F.coalesce(F.col("age_days") <= max_age_days, F.lit(True))
    )


def filter_recent(raw_df: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Drop postings older than ``max_age_days``, keeping those of unknown age."""
    return with_age(raw_df, max_age_days).filter("is_kept").drop("age_days", "is_kept")


def with_salary(raw_df: DataFrame) -> DataFrame:
    """Replace the ``salary`` text with ``min_salary``, ``max_salary`` and their mean. Bounds are not reordered."""
    amounts_df = compute_once(
        raw_df, {"salary": extract_salary_amounts(F.col("salary"))}
    )
    bounds = {
        "min_salary": parse_amount(F.element_at("salary", 1)),
        "max_salary": parse_amount(F.element_at("salary", -1)),
    }
    mean = (F.col("min_salary") + F.col("max_salary")) / 2
    return (
        compute_once(amounts_df, bounds).withColumn("mean_salary", mean).drop("salary")
    )


def repair_company_fields(raw_df: DataFrame, ownership_domain: Domain) -> DataFrame:
    """Move misplaced ownership types and euro amounts to the correct columns, then parse size and revenue as numbers.

    A missing company field on a page shifts the later fields left, so the repair only moves values to the right.
    """
    size = F.col("company_size")
    revenue = F.col("revenue")
    size_is_owner = F.col("_size_is_owner")
    revenue_is_owner = F.col("_revenue_is_owner")
    flagged_df = ownership_domain.flag(
        raw_df, {"_size_is_owner": "company_size", "_revenue_is_owner": "revenue"}
    )
    realigned_cols = {
        "ownership": F.when(size_is_owner, size)
        .when(revenue_is_owner, revenue)
        .otherwise(F.col("ownership")),
        "revenue": F.when(size.contains(EURO), size).when(
            revenue.contains(EURO), revenue
        ),
        "company_size": F.when(~size_is_owner, size),
    }
    numeric_cols = {
        "company_size": head_count(size),
        "revenue": revenue_in_euros(revenue),
    }
    return (
        compute_once(flagged_df, realigned_cols)
        .withColumns(numeric_cols)
        .drop("_size_is_owner", "_revenue_is_owner")
    )


def clean(
    recent_df: DataFrame, gazetteer: Gazetteer, ownership_domain: Domain | None = None
) -> DataFrame:
    """Repair company fields, map locations to regions and parse salaries. Extra columns pass through.

    ``ownership_domain`` holds the known ownership types and defaults to the ``ownership`` values in ``recent_df``.
    """
    repaired_df = repair_company_fields(
        recent_df, ownership_domain or build_domain(recent_df, "ownership")
    )
    return with_salary(gazetteer.with_regions(repaired_df)).drop("post_date")


def with_location_status(raw_df: DataFrame) -> DataFrame:
    """Add ``location_status`` (work mode parsed from the location) and ``can_fill`` (it can fill a null ``status``)."""
    location_parts = F.transform(F.split(F.lower("location"), r"\."), trim)
    matched_df = build_domain(raw_df, "status").first_member(
        raw_df, "location_status", location_parts
    )
    return matched_df.withColumn(
        "can_fill", F.col("status").isNull() & F.col("location_status").isNotNull()
    )


def audit_misplaced_values(raw_df: DataFrame) -> DataFrame:
    """Count the ownership types, values containing a euro sign and nulls in each raw column."""
    flagged_df = build_domain(raw_df, "ownership").flag(
        raw_df, {f"{name}_is_owner": name for name in RAW_COLUMNS}
    )
    return summarize_columns(
        flagged_df,
        RAW_COLUMNS,
        n_owner=lambda name: F.count_if(f"{name}_is_owner"),
        n_euro=lambda name: F.count_if(F.col(name).contains(EURO)),
        n_null=lambda name: F.count_if(F.isnull(name)),
    )


def audit_nulls(recent_df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count nulls before and after cleaning, and values recovered and lost, for each derived column.

    The original null state is carried in flag columns to avoid joining the cleaned rows back to the raw rows.
    """

    def was_null(name: str) -> Column:
        return F.col(f"{name}_was_null")

    flagged_df = recent_df.withColumns(
        {f"{name}_was_null": F.isnull(source) for name, source in DERIVED_FROM.items()}
    )
    return summarize_columns(
        clean(flagged_df, gazetteer),
        DERIVED_FROM,
        null_before=lambda name: F.count_if(was_null(name)),
        null_after=lambda name: F.count_if(F.isnull(name)),
        n_recovered=lambda name: F.count_if(was_null(name) & F.isnotnull(name)),
        n_lost=lambda name: F.count_if(~was_null(name) & F.isnull(name)),
    )
