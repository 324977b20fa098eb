"""Exploratory analysis: the data for every table and chart in the exploratory report, plus raw data profiling."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.numbers import is_finite, sample_variance
from postlens.functions.postings import MULTI_LOCATION
from postlens.operators import (
    cleaning,
    crawls,
    distributions,
    outliers,
    pages,
    profiling,
    sampling,
    skills,
)
from postlens.operators.relational import top, with_rank
from postlens.plans.cleaning import load_gazetteer
from postlens.schemas import (
    CLEANED_COLUMNS,
    NUMBER_COLUMNS,
    POSTINGS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    require_columns,
)
from postlens.session import run_in_parallel
from postlens.sources.scratch import materialize, new_output_folder
from postlens.sources.tables import load, write_table

PAY_QUANTILE = 0.99
HISTOGRAM_BINS = 40
PREVIEW_ROWS = 5
# The rank error of an approximate quantile is at most 1/2,000 of its group's row count.
SKETCH_ACCURACY = 2_000
SKETCHED_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
# Values of ``location`` that are not geographic regions.
NON_GEOGRAPHIC_LOCATIONS = ("Remote", MULTI_LOCATION)


def _is_not_excluded(column: str, *excluded: str) -> Column:
    """Build a null-safe NOT IN condition that is true for nulls."""
    return ~F.col(column).isin(*excluded).eqNullSafe(True)


def _trim_top_salaries(postings: DataFrame) -> DataFrame:
    return outliers.trim_by_quantile(
        postings, "mean_salary", PAY_QUANTILE, "upper_bound"
    )


def _preview(postings: DataFrame) -> DataFrame:
    return postings.orderBy("posting_id").limit(PREVIEW_ROWS)


def _compute_correlations(postings: DataFrame) -> DataFrame:
    return profiling.compute_correlations(
        postings, ["company_size", "revenue", "min_salary", "max_salary"]
    )


def _compute_histograms(postings: DataFrame) -> DataFrame:
    values = profiling.unpivot_values(postings, NUMBER_COLUMNS)
    return distributions.compute_histograms(
        values, "value", ["column_name"], HISTOGRAM_BINS
    )


def _compute_densities(postings: DataFrame) -> DataFrame:
    return distributions.density_curves(
        profiling.unpivot_values(postings, NUMBER_COLUMNS), "value", ["column_name"]
    )


def _compute_category_shares(postings: DataFrame) -> DataFrame:
    return profiling.category_shares(
        postings, ["seniority_level", "status", "location", "ownership", "industry"]
    )


def _sample_scatter_points(trimmed: DataFrame) -> DataFrame:
    pairs = trimmed.filter(is_finite("company_size"))
    sampled = sampling.sample(pairs.select("posting_id", "company_size", "mean_salary"))
    return top(sampled, sampling.PLOT_POINTS, "sample_no", ["posting_id"])


def _compute_crosstabs(postings: DataFrame) -> DataFrame:
    region = F.when(
        _is_not_excluded("location", *NON_GEOGRAPHIC_LOCATIONS, "Other"),
        F.col("location"),
    )
    return profiling.compute_crosstabs(
        postings,
        location_status=(region, F.col("status")),
        headquarter_status=(F.col("headquarter"), F.col("status")),
        location_seniority=(region, F.col("seniority_level")),
    )


def _compute_salary_box_stats(trimmed: DataFrame) -> DataFrame:
    location_filter = _is_not_excluded("location", *NON_GEOGRAPHIC_LOCATIONS)
    filters = {
        **dict.fromkeys(("seniority_level", "status"), F.lit(True)),
        **dict.fromkeys(("location", "headquarter", "industry"), location_filter),
        "job_title": location_filter & _is_not_excluded("job_title", "data analyst"),
    }
    masked = trimmed.withColumns(
        {name: F.when(condition, F.col(name)) for name, condition in filters.items()}
    )
    unpivoted = masked.unpivot(
        "mean_salary", list(filters), "dimension", "category"
    ).filter(F.isnotnull("category"))
    return distributions.compute_box_stats(
        unpivoted, "mean_salary", ["dimension", "category"]
    )


def _rank_skills(postings: DataFrame) -> DataFrame:
    ranked = with_rank(
        skills.count_skills(postings), "freq_rank", skills.mention_count_order()
    )
    return ranked.withColumn("in_top_50", F.col("freq_rank") <= skills.VOCABULARY_SIZE)


REPORT_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "salary_box_stats": _compute_salary_box_stats,
    "skill_frequencies": _rank_skills,
    "describe_numbers": partial(distributions.describe_numbers, columns=NUMBER_COLUMNS),
    "describe_texts": partial(profiling.describe_texts, columns=TEXT_COLUMNS),
    "numeric_histograms": _compute_histograms,
    "density_curves": _compute_densities,
    "scatter_sample": _sample_scatter_points,
    "correlation_matrix": _compute_correlations,
    "category_shares": _compute_category_shares,
    "crosstab_percentages": _compute_crosstabs,
    "preview": _preview,
    "overview": partial(profiling.overview, columns=CLEANED_COLUMNS),
}
# Sections that exclude the top 1% of salaries.
TRIMMED_SECTIONS = ("salary_box_stats", "scatter_sample")


def run_exploration(postings: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write each report section as a table in ``output``, overwriting any earlier report, and return them by name.

    Sections run in parallel, and each reads only the columns it needs.
    """
    require_columns(postings, POSTINGS.names, "the cleaned postings")
    trimmed = _trim_top_salaries(postings)

    def write_section(name: str) -> DataFrame:
        return write_table(
            REPORT_SECTIONS[name](trimmed if name in TRIMMED_SECTIONS else postings),
            output,
            name,
        )

    writes = [partial(write_section, name) for name in REPORT_SECTIONS]
    return dict(zip(REPORT_SECTIONS, run_in_parallel(postings.sparkSession, writes)))


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "postings")


def explore_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration job and return the report's column overview."""
    return run_exploration(
        _postings(spark, data_dir), new_output_folder(spark, "exploration")
    )["overview"]


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, exact quartiles and whiskers of each numeric column."""
    return distributions.describe_numbers(_postings(spark, data_dir), NUMBER_COLUMNS)


def describe_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each text column."""
    return profiling.describe_texts(_postings(spark, data_dir), TEXT_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between company size, revenue, minimum salary and maximum salary."""
    return _compute_correlations(_postings(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and densities in 40 equal-width bins for each numeric column."""
    return _compute_histograms(_postings(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve at 1,000 points for each numeric column."""
    return _compute_densities(_postings(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's count and share for pie charts and word clouds."""
    return _compute_category_shares(_postings(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of company size and salary pairs, small enough to plot."""
    return _sample_scatter_points(_trim_top_salaries(_postings(spark, data_dir)))


def crosstab_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate work mode and seniority as percentages within each region."""
    return _compute_crosstabs(_postings(spark, data_dir))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics by seniority, work mode, region, headquarters, industry and title.

    The top 1% of salaries are excluded.
    """
    return _compute_salary_box_stats(_trim_top_salaries(_postings(spark, data_dir)))


def skill_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all skills. The top 50 form the model vocabulary."""
    return _rank_skills(load(spark, data_dir, "postings", spread=True))


def trim_salary_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with a salary at or below the 99th percentile, along with that upper bound."""
    return _trim_top_salaries(_postings(spark, data_dir)).select(
        "posting_id", "mean_salary", "upper_bound"
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles and the 99th percentile for each company using mergeable sketches."""
    percentiles = F.percentile_approx(
        "mean_salary", list(SKETCHED_QUANTILES.values()), SKETCH_ACCURACY
    )
    quantile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(SKETCHED_QUANTILES)
    )
    with_salary = _postings(spark, data_dir).filter(is_finite("mean_salary"))
    return with_salary.groupBy("company").agg(
        F.count("*").alias("n"), *quantile_columns
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of raw columns is missing."""
    return profiling.count_null_patterns(
        load(spark, data_dir, "raw_postings"), RAW_COLUMNS
    )


def raw_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw location, headquarters and ownership values by frequency to help prioritise cleaning and lookups."""
    raw = load(spark, data_dir, "raw_postings")
    return profiling.rank_value_counts(
        raw, ["location", "headquarter", "ownership"], "raw_value"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each raw column."""
    return profiling.estimate_distinct(
        load(spark, data_dir, "raw_postings"), RAW_COLUMNS
    )


def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most frequent skills in raw postings without counting every skill."""
    return skills.estimate_top_skills(
        load(spark, data_dir, "raw_postings", spread=True)
    )


def raw_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise salaries by seniority level directly from raw postings, excluding old postings and outliers."""
    with_salary = cleaning.with_salary(
        cleaning.filter_recent(load(spark, data_dir, "raw_postings"))
    )
    salaries = materialize(
        with_salary.filter(F.isnotnull("mean_salary")).select(
            "seniority_level", "mean_salary"
        )
    )
    return distributions.summarize_with_median(
        outliers.trim_by_fences(salaries, "mean_salary"),
        "mean_salary",
        ["seniority_level"],
        n=F.count("*"),
        mean=F.avg("mean_salary"),
        std=F.sqrt(sample_variance("mean_salary")),
    )


def crawled_salary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current salaries by region and work mode directly from stored job pages, deduplicated by URL."""
    fetches = pages.parse_job_pages(load(spark, data_dir, "job_pages", spread=True))
    jobs = crawls.get_latest_usable_fetches(
        fetches, ["url"], ["status", "post_date", "location", "headquarter", "salary"]
    )
    with_location = load_gazetteer(spark, data_dir).resolve_location(
        cleaning.with_salary(cleaning.filter_recent(jobs))
    )
    summary = distributions.summarize_with_median(
        materialize(
            with_location.select("location.region_name", "status", "mean_salary")
        ),
        "mean_salary",
        ["region_name", "status"],
        n_jobs=F.count("*"),
        n_with_salary=F.count("mean_salary"),
        average_salary=F.avg("mean_salary"),
    )
    return summary.withColumnRenamed("median", "median_salary")
