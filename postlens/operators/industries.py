"""Classify companies by industry from their own descriptions, using a manually maintained term lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import SPACE, trim
from postlens.operators.relational import compute_once, join_broadcast_or_salted, newest
from postlens.sources.small import pin

# Matches a run of letters and digits, or any other non-space character. Unspaced scripts are tokenized per character.
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^\p{{IsHan}}\p{{IsHiragana}}\p{{IsKatakana}}]]+|[^{SPACE}]"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def company_key(company: Column) -> Column:
    """Normalize a company name into a join key, or null if it is blank."""
    return F.nullif(F.lower(trim(company)), F.lit(""))


class IndustryTerms:
    """A tokenized (term, industry) lookup table. A term mapped to several industries splits its weight evenly."""

    def __init__(self, industry_terms: DataFrame) -> None:
        tokenized_df = industry_terms.select(
            _tokens(F.col("term")).alias("tokens"), "industry"
        ).filter("size(tokens) > 0")
        by_term = tokenized_df.groupBy(
            F.array_join("tokens", " ").alias("_phrase"),
            F.size("tokens").alias("_width"),
        )
        self.terms = pin(by_term.agg(F.collect_set("industry").alias("_industries")))
        self.widths = sorted(self.terms.agg(F.collect_set("_width")).first()[0]) or [1]

    def classify(self, df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
        """Return ``keys``, ``industry`` and ``n_mentions`` for texts that match a term. Expects one row per key.

        Matching is whole-word and case-insensitive, and ignores the company name in ``company_key``. The industry with
        the highest total weight is selected, with ties broken by earliest mention and then by name.
        """
        masked_text = F.replace(
            F.lower(text_col), F.coalesce("company_key", F.lit("")), F.lit(" | ")
        )
        tokenized_df = compute_once(
            df.filter(F.isnotnull(text_col)), {"_tokens": _tokens(masked_text)}
        ).select(*keys, "_tokens")
        start_positions = F.sequence(
            F.lit(1), F.greatest(F.size("_tokens") - F.col("_width") + 1, F.lit(1))
        )
        spans_df = tokenized_df.withColumn(
            "_width", F.explode(F.lit(self.widths))
        ).withColumn("_at", F.explode(start_positions))
        ngram = F.array_join(F.slice("_tokens", F.col("_at"), F.col("_width")), " ")
        matched_df = join_broadcast_or_salted(
            spans_df.withColumn("_phrase", ngram).drop("_tokens"),
            self.terms,
            ["_phrase", "_width"],
        )
        by_industry = matched_df.withColumn(
            "industry", F.explode("_industries")
        ).groupBy(*keys, "industry")
        scores_df = by_industry.agg(
            F.struct(
                -F.round(F.sum(1 / F.size("_industries")), 6), F.min("_at"), "industry"
            ).alias("_order"),
            F.count("*").alias("n_mentions"),
        )
        top_industry_cols = (
            F.min_by(name, "_order").alias(name) for name in ("industry", "n_mentions")
        )
        return scores_df.groupBy(*keys).agg(*top_industry_cols)


def classify_company_profiles(
    profiles_df: DataFrame, terms: IndustryTerms
) -> DataFrame:
    """Classify each company's latest profile with non-null text. ``industry`` is null if no term matches.

    Older versions are ignored because they may describe a previous line of business.
    """
    keyed_df = profiles_df.select(
        company_key(F.col("company")).alias("company_key"),
        "updated_at",
        "profile_id",
        "about",
    )
    latest_df = newest(keyed_df.dropna(), ["company_key"], ["updated_at", "profile_id"])
    classified_df = terms.classify(latest_df, ["company_key"], "about")
    return (
        latest_df.select("company_key", "profile_id")
        .join(classified_df, "company_key", "left")
        .fillna(0, "n_mentions")
    )


def with_industry(
    jobs_df: DataFrame, profiles_df: DataFrame, terms: IndustryTerms
) -> DataFrame:
    """Set ``industry`` from the company profile, falling back to ``company_description``; null if neither matches.

    The job description is ignored because it says little about the employer's industry. ``jobs_df`` is scanned
    twice, and each distinct text is classified once.
    """
    keyed_df = jobs_df.withColumn("company_key", company_key(F.col("company")))
    join_keys = ["company_key", "company_description"]
    profile_industry_df = classify_company_profiles(profiles_df, terms).select(
        "company_key", F.col("industry").alias("_by_profile")
    )
    classified_df = terms.classify(
        keyed_df.select(*join_keys).distinct(), join_keys, "company_description"
    )
    page_industry_df = classified_df.select(
        *join_keys, F.col("industry").alias("_by_page")
    )
    with_profile_df = join_broadcast_or_salted(
        keyed_df, pin(profile_industry_df.dropna()), ["company_key"], "left"
    )
    joined_df = join_broadcast_or_salted(
        with_profile_df, pin(page_industry_df), join_keys, "left"
    ).drop("company_key")
    return joined_df.withColumn("industry", F.coalesce("_by_profile", "_by_page")).drop(
        "_by_profile", "_by_page"
    )
