"""Parse stored listing pages and job pages. All transformations are row-level, so they also support streaming."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import html
from postlens.functions.text import first_matching_term
from postlens.functions.urls import resolve_url
from postlens.operators.relational import compute_once

# Keywords to match in a title or subheader. If several match, the first one listed takes precedence.
SENIORITY_WORDS = ("sr", "senior", "jr", "junior", "mid-level", "intern")
ROLE_WORDS = ("lead", "chief", "manager", "head")
WORK_MODES = ("hybrid", "remote", "on-site")
SUBHEADER_SEPARATOR = "·"
# Maps title keywords to the canonical seniority levels used by the models.
STANDARD_LEVELS = {"sr": "senior", "jr": "junior", "mid-level": "midlevel"}

COMPANY_FACTS = ("headquarter", "company_size", "revenue", "ownership")
PAGE_FIELDS = (
    "job_title",
    "subheader",
    "salary",
    "job_description",
    "company_description",
    *COMPANY_FACTS,
)
HEADER_FIELDS = (
    "seniority_level",
    "role",
    "status",
    "company",
    "post_date",
    "location",
)
FETCH_ORDER_COLUMNS = ("fetched_at", "page_id")


@dataclass(frozen=True)
class BoardLayout:
    """CSS class names that identify the elements of a job board's pages."""

    card: str = "company-jobs-preview-card_companyJobsContainer"
    promoted_card_ending: str = "_mcTYr"
    subheader: str = "job-details-header_detailsRow"
    salary: str = "job-details-header_compensationRow__xsXnC"
    job_descriptions: tuple[str, ...] = (
        "job-details-about_plainTextDescription",
        "job-details-about_showAll",
    )
    company: str = "company-details_companyDetailsContainer"
    company_facts: str = "company-details_detailsRow"


DEFAULT_LAYOUT = BoardLayout()


def with_links(
    listing_pages: DataFrame, layout: BoardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace ``html`` with ``links`` (the job URLs from non-promoted cards) and ``problem``.

    ``problem`` is the reason a crawl would stop at this page ('bad_status' or 'no_cards'), or null for a valid page.
    """
    page = F.col("html")
    regular_card = html.class_starts_with(layout.card, layout.promoted_card_ending)
    has_cards = html.has_element(page, html.class_contains([layout.card])).eqNullSafe(
        True
    )
    stop_reason = F.when(~F.col("http_status").eqNullSafe(200), "bad_status").when(
        ~has_cards, "no_cards"
    )
    links = F.transform(
        html.first_links(page, regular_card),
        lambda href: resolve_url(F.col("url"), href),
    )
    tokenized_df = compute_once(listing_pages, {"html": html.tokenize(page)})
    return compute_once(
        tokenized_df, {"problem": stop_reason, "links": F.array_distinct(links)}
    ).drop("html")


def with_page_fields(
    job_pages: DataFrame, layout: BoardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace ``html`` with the ``PAGE_FIELDS`` columns and ``usable``, which is false for error and partial pages.

    Company facts are unlabelled, so they are extracted by position; the cleaning step fixes misaligned values.
    Only ``usable`` and the subheader are always computed. Fields that are not selected downstream are pruned.
    """
    page = F.col("html")
    company = F.col("_company")
    facts = F.col("_facts")
    title = html.by_tag("h1")
    paragraph = html.by_tag("p")
    facts_row = html.class_starts_with(layout.company_facts)

    def extract_first_text(tokens: Column, selector: html.Selector) -> Column:
        return html.text_of(html.first_element(tokens, selector))

    sections = {
        "subheader": extract_first_text(
            page, html.class_contains([layout.subheader], "p")
        ),
        "_company": html.first_element(page, html.class_starts_with(layout.company)),
    }
    is_usable = (
        F.col("subheader").contains(SUBHEADER_SEPARATOR)
        & html.has_element(company, paragraph)
        & html.has_element(page, title)
        & html.has_element(page, facts_row)
    )
    spans = html.first_elements(facts, html.by_tag("span"), len(COMPANY_FACTS))
    fields = {
        "job_title": extract_first_text(page, title),
        "salary": extract_first_text(page, html.has_class(layout.salary)),
        "job_description": extract_first_text(
            page, html.class_contains(layout.job_descriptions, "div")
        ),
        "company_description": extract_first_text(company, paragraph),
        **{name: F.get(facts, position) for position, name in enumerate(COMPANY_FACTS)},
    }
    return (
        job_pages.transform(compute_once, {"html": html.tokenize(page)})
        .transform(compute_once, sections)
        .transform(compute_once, {"usable": is_usable.eqNullSafe(True)})
        .withColumn("_facts", html.first_element(page, facts_row))
        .withColumn("_facts", F.transform(spans, html.text_of))
        .withColumns(fields)
        .drop("html", "_company", "_facts")
    )


def with_header_fields(pages: DataFrame, whole_words: bool = False) -> DataFrame:
    """Add ``HEADER_FIELDS``, parsed from ``job_title`` and a ``subheader`` such as 'Firm · a day ago · Town · Hybrid'.

    Keywords match as substrings by default, so 'International' yields 'intern'; set ``whole_words`` to prevent this.
    """
    title = F.lower("job_title")
    subheader_parts = F.split("subheader", SUBHEADER_SEPARATOR, 3)
    location = F.replace(
        F.get(subheader_parts, 2), F.lit(SUBHEADER_SEPARATOR), F.lit(".")
    )
    return pages.withColumns(
        {
            "seniority_level": first_matching_term(title, SENIORITY_WORDS, whole_words),
            "role": first_matching_term(title, ROLE_WORDS, whole_words),
            "status": first_matching_term(
                F.lower("subheader"), WORK_MODES, whole_words
            ),
            "company": F.trim(F.get(subheader_parts, 0)),
            "post_date": F.trim(F.get(subheader_parts, 1)),
            "location": F.coalesce(F.trim(location), F.lit("")),
        }
    )


def with_standard_seniority(postings: DataFrame) -> DataFrame:
    """Normalise ``seniority_level`` to the levels used by the models. Any non-null ``role`` maps to 'lead'."""
    level = F.when(F.isnotnull("role"), "lead").otherwise(F.col("seniority_level"))
    return postings.replace(STANDARD_LEVELS, subset="seniority_level").withColumn(
        "seniority_level", level
    )


def parse_job_pages(
    job_pages: DataFrame,
    layout: BoardLayout = DEFAULT_LAYOUT,
    whole_words: bool = False,
) -> DataFrame:
    """Parse every fetched page into its page fields, header fields and ``usable`` flag."""
    return with_header_fields(with_page_fields(job_pages, layout), whole_words)
