"""Collection: extract postings from stored listing pages and job pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.descriptions import required_years
from postlens.functions.skills import format_skill_list
from postlens.operators import crawls, pages
from postlens.operators.crawls import LINK_KEY, PAGE_LIMIT
from postlens.operators.industries import (
    IndustryTerms,
    classify_company_profiles,
    with_industry,
)
from postlens.operators.pages import DEFAULT_LAYOUT, FETCH_ORDER_COLUMNS, BoardLayout
from postlens.operators.relational import newest
from postlens.operators.skills import get_top_skills, with_extracted_skills
from postlens.schemas import RAW_COLUMNS
from postlens.sources.deliveries import split_into_deliveries
from postlens.sources.files import join_path
from postlens.sources.incremental import IncrementalTable
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.tables import load, write_csv, write_table

COLLECTED_FIELDS = (
    "job_title",
    "seniority_level",
    "role",
    "status",
    "company",
    "location",
    "post_date",
    "headquarter",
    "company_description",
    "industry",
    "experience",
    "ownership",
    "company_size",
    "revenue",
    "job_description",
    "salary",
)
# Collection leaves these null; they are derived from the descriptions downstream.
DERIVED_FIELDS = ("industry", "experience")
TRACKED_FIELDS = ("crawl_id", "job_title", "company", "location", "post_date", "salary")


def run_collection(
    listing_pages: DataFrame,
    job_pages: DataFrame,
    output_dir: str,
    page_limit: int = PAGE_LIMIT,
    layout: BoardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Join each crawl's links to their latest fetches and return the postings, with all values as raw text.

    Writes ``collected_postings.csv``, partitioned by crawl, and ``failed_links``, which records the reason for each
    link that produced no posting. A rerun overwrites both.
    """
    links = crawls.get_distinct_links(
        crawls.get_reached_pages(listing_pages, page_limit, layout)
    )
    parsed_cols = [name for name in COLLECTED_FIELDS if name not in DERIVED_FIELDS]
    joined = materialize(
        crawls.join_latest_fetches(
            links, pages.parse_job_pages(job_pages, layout), parsed_cols
        )
    )
    succeeded = F.col("outcome") == "extracted"

    postings = joined.filter(succeeded).withColumns(
        dict.fromkeys(DERIVED_FIELDS, F.lit(None).cast("string"))
    )
    postings = postings.select(*LINK_KEY, *COLLECTED_FIELDS)
    write_csv(postings, output_dir, "collected_postings", partition_by=["crawl_id"])
    reason = F.when(F.col("outcome") == "unfetched", "never fetched").otherwise(
        "latest fetch is unusable"
    )
    write_table(
        joined.filter(~succeeded).select(*LINK_KEY, reason.alias("reason")),
        output_dir,
        "failed_links",
    )
    return postings


def run_enrichment(
    job_pages: DataFrame,
    postings: DataFrame,
    profiles: DataFrame,
    terms: IndustryTerms,
    output_dir: str,
) -> DataFrame:
    """Write and return ``raw_postings``, the input to cleaning, from the latest usable fetch of each job.

    Job pages have no industry or skills field. The industry is inferred from the company's ``profiles`` and its
    description. Skills are extracted from the job description, using the most mentioned skills in the cleaned
    ``postings`` as the vocabulary. The fetch's ``page_id`` becomes the ``posting_id``.
    """
    parsed_cols = [name for name in COLLECTED_FIELDS if name not in DERIVED_FIELDS]
    jobs = crawls.get_latest_usable_fetches(
        pages.parse_job_pages(job_pages, whole_words=True), ["url"], parsed_cols
    )
    tagged = with_extracted_skills(
        pages.with_standard_seniority(jobs),
        "job_description",
        list(get_top_skills(postings)),
    )
    formatted = materialize(
        tagged.withColumn("skills", format_skill_list(F.col("skills"))).drop(
            "job_description"
        )
    )
    enriched = with_industry(formatted, profiles, terms)
    return write_table(
        enriched.select(F.col("page_id").alias("posting_id"), *RAW_COLUMNS),
        output_dir,
        "raw_postings",
    )


def _merge_jobs(versions: DataFrame) -> DataFrame:
    return newest(
        versions, ["url"], FETCH_ORDER_COLUMNS, first_seen=F.min("first_seen")
    )


def run_upsert(
    spark: SparkSession, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Upsert batches of job pages into the ``current_jobs`` table and return it.

    The table keeps each URL's latest usable fetch and the date of its first. The merge uses only max and min, so it is
    idempotent and order-independent: batches may arrive in any order and more than once.
    """
    table = IncrementalTable(spark, join_path(output_dir, "current_jobs"), _merge_jobs)
    for batch in batches:
        usable = pages.parse_job_pages(batch).filter("usable")
        versions = usable.select(
            "url",
            *FETCH_ORDER_COLUMNS,
            *TRACKED_FIELDS,
            F.to_date("fetched_at").alias("first_seen")
        )
        table.add(versions, table.next_batch_no())
    last_seen = F.to_date("fetched_at").alias("last_seen")
    return table.read().select(
        "url", "page_id", *TRACKED_FIELDS, "first_seen", last_seen
    )


def _load_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listing_pages", spread=True)


def _load_parsed_job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_job_pages(load(spark, data_dir, "job_pages", spread=True))


def crawl_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return one posting per crawl and link whose latest fetch is usable."""
    job_pages = load(spark, data_dir, "job_pages", spread=True)
    return run_collection(
        _load_listing_pages(spark, data_dir),
        job_pages,
        new_output_folder(spark, "collection"),
    )


def collect_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job links that each crawl finds before it stops."""
    return crawls.get_distinct_links(
        crawls.get_reached_pages(_load_listing_pages(spark, data_dir))
    )


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each job page's text fields and ``usable`` flag, deduplicating after the markup is dropped."""
    return (
        _load_parsed_job_pages(spark, data_dir)
        .select("page_id", *pages.PAGE_FIELDS, "usable")
        .distinct()
    )


def parse_job_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seniority, role, work mode, company, age and location from each usable job page."""
    return (
        _load_parsed_job_pages(spark, data_dir)
        .filter("usable")
        .select("page_id", *pages.HEADER_FIELDS)
        .distinct()
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each crawl stopped, and how many of its links produced postings."""
    reached_pages = materialize(
        crawls.get_reached_pages(_load_listing_pages(spark, data_dir))
    )
    joined = crawls.join_latest_fetches(
        crawls.get_distinct_links(reached_pages),
        _load_parsed_job_pages(spark, data_dir),
    )
    return crawls.summarize_crawl_coverage(
        load(spark, data_dir, "listing_pages"), reached_pages, joined
    )


def upsert_crawled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored job pages batch by batch and return the latest version of each job."""
    job_pages = load(spark, data_dir, "job_pages", spread=True)
    batches = (
        spark.read.schema(job_pages.schema).parquet(path)
        for path in split_into_deliveries(job_pages)
    )
    return run_upsert(spark, batches, new_output_folder(spark, "upsert"))


def extract_description_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each usable page's job description against the 50 most mentioned skills."""
    vocabulary = list(get_top_skills(load(spark, data_dir, "postings", spread=True)))
    tagged = with_extracted_skills(
        _load_parsed_job_pages(spark, data_dir).filter("usable"),
        "job_description",
        vocabulary,
    )
    return (
        tagged.select("page_id", "skills")
        .distinct()
        .withColumn("n_skills", F.size("skills"))
    )


def load_industry_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, IndustryTerms]:
    """Load the ``company_profiles`` and ``industry_terms`` tables from ``data_dir``."""
    return load(spark, data_dir, "company_profiles"), IndustryTerms(
        load(spark, data_dir, "industry_terms")
    )


def company_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each company's industry from its latest profile, with the number of supporting term matches."""
    return classify_company_profiles(*load_industry_inputs(spark, data_dir))


def derive_industry_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the company's industry and the required experience for each usable page, or null if not found."""
    min_years = required_years(F.col("job_description")).alias("min_years")
    usable = _load_parsed_job_pages(spark, data_dir).filter("usable")
    jobs = materialize(
        usable.select(
            "page_id", *LINK_KEY, "company", "company_description", min_years
        ).distinct()
    )
    enriched = with_industry(jobs, *load_industry_inputs(spark, data_dir))
    experience = F.concat("min_years", F.lit("+ years")).alias("experience")
    return enriched.select("page_id", *LINK_KEY, "industry", "min_years", experience)


def enrich_crawled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled job as a raw posting ready for cleaning, with industry, skills and standardised seniority."""
    job_pages, postings = (
        load(spark, data_dir, name, spread=True) for name in ("job_pages", "postings")
    )
    profiles, terms = load_industry_inputs(spark, data_dir)
    return run_enrichment(
        job_pages, postings, profiles, terms, new_output_folder(spark, "enrichment")
    )
