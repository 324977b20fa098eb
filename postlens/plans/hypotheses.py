"""Salary hypothesis tests: difference from the benchmark, seniority gap and on-site premium."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import ttests
from postlens.operators.outliers import trim_by_fences
from postlens.session import run_in_parallel
from postlens.sources.tables import load

log = logging.getLogger(__name__)

USD_PER_EURO = 1.08
BENCHMARK_USD = 128_000
HOME_REGION = "United States"


@dataclass(frozen=True)
class HypothesisResult:
    """Test results, one row per hypothesis, and the posting counts before and after outlier removal."""

    tests: DataFrame
    n_before: int
    n_after: int


def remove_salary_outliers(
    postings: DataFrame, usd_per_euro: float = USD_PER_EURO
) -> DataFrame:
    """Keep postings with a salary within the global IQR fences and add ``mean_salary_usd``."""
    return trim_by_fences(postings, "mean_salary").withColumn(
        "mean_salary_usd", F.col("mean_salary") * usd_per_euro
    )


def _filter_home_region(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("location") == HOME_REGION)


def _seniority_gap() -> Column:
    level = F.col("seniority_level")
    return ttests.welch_contrast(
        F.col("mean_salary_usd"), level == "senior", level.isin("junior", "midlevel")
    )


def _onsite_premium() -> Column:
    is_onsite = F.col("status") == "on-site"
    is_remote_or_hybrid = F.col("status").isin("remote", "hybrid")
    return ttests.welch_contrast(
        F.col("mean_salary_usd"), is_onsite, is_remote_or_hybrid, one_sided=True
    )


def _compare_groups(
    postings: DataFrame, segments: list[str], contrast: Column
) -> DataFrame:
    """Run a two-sample t-test for each segment with non-null keys and at least two values in each group."""
    contrasts = ttests.compute_contrast_by_segment(
        postings.dropna(subset=segments), segments, contrast
    )
    return ttests.with_test_results(
        contrasts.filter("n_a >= 2 AND n_b >= 2")
    ).withColumnRenamed("estimate", "difference")


def run_hypothesis_tests(
    postings: DataFrame,
    benchmark_usd: float = BENCHMARK_USD,
    usd_per_euro: float = USD_PER_EURO,
    alpha: float = ttests.ALPHA,
) -> HypothesisResult:
    """Remove pay outliers and answer the three questions for the United States, all from one aggregation."""
    trimmed = remove_salary_outliers(postings, usd_per_euro)
    n_before, n_after = run_in_parallel(
        postings.sparkSession, [postings.count, trimmed.count]
    )
    log.info(
        "%d of %d postings are left after removing pay outliers", n_after, n_before
    )
    hypotheses = {
        "benchmark": ttests.one_sample_contrast(
            F.col("mean_salary_usd"), benchmark_usd
        ),
        "seniority": _seniority_gap(),
        "work_mode": _onsite_premium(),
    }
    structs = (
        F.struct(F.lit(name).alias("question"), value.alias("contrast"))
        for name, value in hypotheses.items()
    )
    contrasts = (
        _filter_home_region(trimmed)
        .agg(F.array(*structs).alias("questions"))
        .select(F.inline("questions"))
    )
    results = ttests.with_test_results(
        contrasts.select("question", "contrast.*"), alpha
    )
    group_stats = ("n_a", "n_b", "mean_a", "mean_b", "estimate")
    tests = results.select(
        "question",
        *group_stats,
        "t_stat",
        "dof",
        "p_value",
        "ci_low",
        "ci_high",
        "reject",
    )
    return HypothesisResult(tests, n_before, n_after)


def salary_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full inference job and return a test result and confidence interval for each US salary hypothesis."""
    return run_hypothesis_tests(load(spark, data_dir, "postings")).tests


def trim_salary_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings left after IQR outlier removal, with salaries in euros and US dollars."""
    return remove_salary_outliers(load(spark, data_dir, "postings")).select(
        "posting_id", "mean_salary", "mean_salary_usd"
    )


def benchmark_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the mean US salary against the benchmark for each combination of industry and seniority level."""
    segments = ["industry", "seniority_level"]
    contrast = ttests.one_sample_contrast(F.col("mean_salary_usd"), BENCHMARK_USD)
    contrasts = ttests.compute_contrast_by_segment(
        _filter_home_region(remove_salary_outliers(load(spark, data_dir, "postings"))),
        segments,
        contrast,
    )
    sample_stats = ("n_a AS n", "mean_a AS mean", "std_error * sqrt(n_a) AS std")
    return ttests.with_test_results(contrasts).selectExpr(
        *segments, *sample_stats, "t_stat", "p_value", "ci_low", "ci_high", "reject"
    )


def seniority_gap_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether senior US salaries differ from junior and mid-level ones within each company."""
    tests = _compare_groups(
        _filter_home_region(remove_salary_outliers(load(spark, data_dir, "postings"))),
        ["company"],
        _seniority_gap(),
    )
    return tests.select(
        "company",
        "n_a",
        "n_b",
        "difference",
        "std_error",
        "t_stat",
        "dof",
        "p_value",
        "ci_low",
        "ci_high",
        "reject",
    )


def onsite_premium_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether on-site salaries exceed remote and hybrid ones within each region and industry."""
    segments = ["location", "industry"]
    tests = _compare_groups(
        remove_salary_outliers(load(spark, data_dir, "postings")),
        segments,
        _onsite_premium(),
    )
    lower_bound = F.col("ci_low").alias("lower_bound")
    return tests.select(
        *segments,
        "n_a",
        "n_b",
        "difference",
        "t_stat",
        "dof",
        "p_value",
        lower_bound,
        "reject",
    )
