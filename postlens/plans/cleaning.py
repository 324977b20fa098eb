"""Cleaning: transform raw postings into the table used for analysis and training, and audit the result."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlens.functions.skills import is_skill_list, listed_skills
from postlens.operators import cleaning
from postlens.operators.domains import build_domain
from postlens.operators.places import Gazetteer
from postlens.schemas import POSTINGS, RAW_POSTINGS, SALARY_COLUMNS, require_columns
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.tables import load, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned postings and the run's data quality metrics."""

    postings: DataFrame
    n_too_old: int
    n_unreadable_ages: int
    n_without_region: int
    countries_without_region: list[str]


def run_cleaning(
    raw: DataFrame,
    gazetteer: Gazetteer,
    output_dir: str,
    max_age_days: int = cleaning.MAX_AGE_DAYS,
    strict: bool = False,
) -> CleaningResult:
    """Drop old postings, clean the rest and write ``cleaned_postings.csv``, replacing an earlier version.

    The counts are observed while the rows pass and need no scan of their own. With ``strict``, a country that has no
    region stops the job before anything is replaced.
    """
    require_columns(raw, RAW_POSTINGS.names, "the raw postings")
    ownership_domain = build_domain(
        cleaning.filter_recent(raw, max_age_days), "ownership"
    )
    age_obs, region_obs = Observation(), Observation()
    raw_with_age = cleaning.with_age(raw, max_age_days).observe(
        age_obs,
        F.count_if(~F.col("is_kept")).alias("old"),
        F.count_if(F.isnull("age_days")).alias("unreadable"),
    )
    unmapped = F.col("unmapped_countries")
    cleaned = cleaning.clean(
        raw_with_age.filter("is_kept"), gazetteer, ownership_domain
    ).observe(
        region_obs,
        F.count_if(F.size(unmapped) > 0).alias("postings"),
        F.array_union(
            F.collect_set(F.get(unmapped, 0)), F.collect_set(F.get(unmapped, 1))
        ).alias("countries"),
    )
    postings = materialize(cleaned.select(*POSTINGS.names))

    countries = sorted(region_obs.get["countries"])
    if countries and strict:
        raise ValueError(f"These countries have no region: {', '.join(countries)}")
    write_csv(postings, output_dir, "cleaned_postings")
    result = CleaningResult(
        postings,
        age_obs.get["old"],
        age_obs.get["unreadable"],
        region_obs.get["postings"],
        countries,
    )
    log.info(
        "Dropped %d old postings and kept %d of unreadable age",
        result.n_too_old,
        result.n_unreadable_ages,
    )
    if countries:
        log.warning(
            "%d postings are in countries without a region: %s",
            result.n_without_region,
            ", ".join(countries),
        )
    return result


def load_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Build a gazetteer from the ``place_countries`` and ``country_regions`` lookup tables in ``data_dir``."""
    return Gazetteer.of(
        load(spark, data_dir, "place_countries"),
        load(spark, data_dir, "country_regions"),
    )


def _load_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_postings")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return recent postings with repaired company fields, regions and numeric salaries."""
    raw = load(spark, data_dir, "raw_postings", spread=True)
    return run_cleaning(
        raw, load_gazetteer(spark, data_dir), new_output_folder(spark, "cleaning")
    ).postings


def post_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's age in days and whether it is recent enough to keep. Log the count of unparseable dates."""
    ages = cleaning.with_age(_load_raw_postings(spark, data_dir)).select(
        "posting_id", "age_days", "is_kept"
    )
    log.info(
        "%d posting dates are unreadable", ages.filter(F.isnull("age_days")).count()
    )
    return ages


def repair_company_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced ownership, size and revenue values to the correct columns and parse the numeric ones."""
    raw = _load_raw_postings(spark, data_dir)
    repaired = cleaning.repair_company_fields(raw, build_domain(raw, "ownership"))
    return repaired.select("posting_id", "ownership", "company_size", "revenue")


def misplaced_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw columns contain ownership values or euro amounts, to show where repair is needed."""
    return cleaning.audit_misplaced_values(_load_raw_postings(spark, data_dir))


def status_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the work mode from each location string and flag whether it can fill a missing status."""
    statuses = cleaning.with_location_status(_load_raw_postings(spark, data_dir))
    return statuses.select("posting_id", "status", "location_status", "can_fill")


def resolve_job_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job's location to a place, country and region."""
    return (
        load_gazetteer(spark, data_dir)
        .resolve_location(_load_raw_postings(spark, data_dir))
        .select("posting_id", "location.*")
    )


def resolve_headquarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each posting's company headquarters to a town, country and region."""
    resolved = load_gazetteer(spark, data_dir).resolve_headquarter(
        _load_raw_postings(spark, data_dir)
    )
    return resolved.select("posting_id", "headquarter.*")


def unmapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the towns and countries missing from the lookup tables, with the number of postings each affects."""
    return load_gazetteer(spark, data_dir).gaps(_load_raw_postings(spark, data_dir))


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each salary string into its lower bound, upper bound and mean."""
    return cleaning.with_salary(_load_raw_postings(spark, data_dir)).select(
        "posting_id", *SALARY_COLUMNS
    )


def parse_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's skills into an array of normalised names and flag whether the list was well formed."""
    skills_text = F.col("skills")
    return load(spark, data_dir, "postings", spread=True).select(
        "posting_id",
        is_skill_list(skills_text).alias("well_formed"),
        listed_skills(skills_text).alias("skill_list"),
    )


def cleaning_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the nulls that cleaning fills and the values it sets to null."""
    return cleaning.audit_nulls(
        cleaning.filter_recent(_load_raw_postings(spark, data_dir)),
        load_gazetteer(spark, data_dir),
    )
