"""Skill counts and skill extraction from free text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postlens.functions.skills import listed_skills
from postlens.functions.text import contains_term
from postlens.operators.relational import compute_once, top
from postlens.sources.small import create_local_df

VOCABULARY_SIZE = 50
# With this many counters, the sketch's error is at most 0.022% of all mentions.
SKETCH_COUNTERS = 10_000


def mention_count_order() -> list[Column]:
    """Return the sort order for skills: mention count descending, then name ascending."""
    return [F.desc("n_mentions"), F.asc("skill")]


def skills_as_array(df: DataFrame) -> Column:
    """Return the ``skills`` column as an array, parsing it if it is still a string."""
    skills = F.col("skills")
    return (
        skills
        if isinstance(df.schema["skills"].dataType, ArrayType)
        else listed_skills(skills)
    )


def with_parsed_skills(df: DataFrame) -> DataFrame:
    """Parse ``skills`` once, for steps that reference the column several times."""
    return compute_once(df, {"skills": skills_as_array(df)})


def explode_skills(postings: DataFrame) -> DataFrame:
    """Explode the skill lists into one ``skill`` row per element."""
    return postings.select(F.explode(skills_as_array(postings)).alias("skill"))


def count_skills(postings: DataFrame) -> DataFrame:
    """Count the mentions and distinct postings for each skill.

    A posting is counted only at its first mention of the skill, which avoids shuffling posting ids.
    """
    mentions = with_parsed_skills(postings).select(
        "skills", F.posexplode("skills").alias("at", "skill")
    )
    is_first = F.array_position("skills", F.col("skill")) == F.col("at") + 1
    return mentions.groupBy("skill").agg(
        F.count("*").alias("n_mentions"), F.count_if(is_first).alias("n_postings")
    )


def get_top_skills(postings: DataFrame, top_k: int = VOCABULARY_SIZE) -> dict[str, int]:
    """Return exact mention counts for the ``top_k`` most mentioned skills, in descending order."""
    counts = (
        explode_skills(postings).groupBy("skill").agg(F.count("*").alias("n_mentions"))
    )
    return dict(counts.orderBy(*mention_count_order()).take(top_k))


def estimate_top_skills(postings: DataFrame, top_k: int = VOCABULARY_SIZE) -> DataFrame:
    """Rank the ``top_k`` most mentioned skills using a fixed-memory frequent-items sketch.

    The sketch reports only skills whose counts exceed its error bound. Falls back to exact counts if too few do.
    """
    sketch = F.call_function(
        "approx_top_k", F.col("skill"), F.lit(top_k), F.lit(max(top_k, SKETCH_COUNTERS))
    )
    frequent_items, total = explode_skills(postings).agg(sketch, F.count("*")).first()
    estimates = dict(frequent_items)
    if len(estimates) < top_k and sum(estimates.values()) != total:
        estimates = get_top_skills(postings, top_k)
    counts = create_local_df(
        postings.sparkSession, estimates.items(), "skill string, n_mentions bigint"
    )
    return top(counts, top_k, "freq_rank", mention_count_order()).withColumn(
        "total_mentions", F.lit(total).cast("bigint")
    )


def with_extracted_skills(
    df: DataFrame, text_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Add ``skills``: a sorted array of the ``vocabulary`` entries that appear as whole terms in ``text_col``."""
    lowered = F.col("_lowered")
    matches = F.array(
        *(
            F.when(contains_term(lowered, skill), skill)
            for skill in sorted(set(vocabulary))
            if skill
        )
    )
    df = compute_once(df, {"_lowered": F.lower(text_col)})
    return df.withColumn("skills", F.array_compact(matches.cast("array<string>"))).drop(
        "_lowered"
    )
