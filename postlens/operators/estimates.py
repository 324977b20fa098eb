"""Score salary estimate requests and keep the request form in sync with the training data."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import finite, to_log_scale
from postlens.functions.skills import typed_skills
from postlens.operators.profiling import unpivot_values
from postlens.operators.relational import compute_once
from postlens.operators.skills import explode_skills, with_parsed_skills
from postlens.roles import Roles
from postlens.schemas import (
    CHOICE_COLUMNS,
    MODEL_INPUTS,
    SENIORITY_LEVELS,
    require_columns,
)

ESTIMATE_MESSAGE_PREFIX = "Estimated annual salary: € "
# Cleaning leaves this work mode among the region values, but the form does not offer it as a region.
EXCLUDED_FORM_CHOICE = "Remote"
ANSWER_COLUMNS = ("accepted", "predicted_salary", "message")


class Scorer(Protocol):
    """A model that scores cleaned postings: either a published model or a trained model with its preprocessing."""

    roles: Roles

    def predict(self, postings_df: DataFrame) -> DataFrame:
        """Add ``log_prediction`` and ``prediction``. ``skills`` may be a stringified list or an array."""

    def importances(self) -> dict[str, float]:
        """Return the feature importances."""


def with_prediction(scored_df: DataFrame, on_log_scale: bool = True) -> DataFrame:
    """Add ``prediction``, in unrounded euros, from the model output in ``log_prediction``."""
    output = F.col("log_prediction")
    if on_log_scale:
        return scored_df.withColumn("prediction", F.expm1(output))
    return scored_df.withColumns(
        {"prediction": output, "log_prediction": to_log_scale(output)}
    )


def with_estimate(postings_df: DataFrame, model: Scorer) -> DataFrame:
    """Add the model output and ``predicted_salary``, the prediction in whole euros (rounded half to even)."""
    return model.predict(postings_df).withColumn(
        "predicted_salary", F.rint("prediction").try_cast("bigint")
    )


def estimate_by_seniority(postings_df: DataFrame, model: Scorer) -> DataFrame:
    """Predict each posting's salary at every seniority level, all else equal, and flag whether it is non-decreasing."""
    variants_df = with_parsed_skills(postings_df).withColumn(
        "seniority_level", F.explode(F.lit(list(SENIORITY_LEVELS)))
    )
    salaries = {
        f"{level}_salary": F.max(
            F.when(F.col("seniority_level") == level, F.col("predicted_salary"))
        )
        for level in SENIORITY_LEVELS
    }
    by_posting = with_estimate(variants_df, model).groupBy("posting_id")
    pivoted_df = by_posting.agg(
        *(salary.alias(name) for name, salary in salaries.items())
    )
    return pivoted_df.withColumn(
        "is_ordered", F.array(*salaries) == F.sort_array(F.array(*salaries))
    )


def word_estimate(salary: Column) -> Column:
    """Format the user-facing message, rounding the salary to the nearest thousand (half to even)."""
    return F.concat(
        F.lit(ESTIMATE_MESSAGE_PREFIX), F.format_number(F.bround(salary, -3), 0)
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``missing_inputs`` (names of the missing model inputs) and ``accepted`` (true if none are missing)."""
    require_columns(requests_df, MODEL_INPUTS, "the requests")
    missing_inputs = (
        F.when(F.isnull(finite(name) if name == "company_size" else name), name)
        for name in MODEL_INPUTS
    )
    validated_df = requests_df.withColumn(
        "missing_inputs", F.array_compact(F.array(*missing_inputs))
    )
    return validated_df.withColumn("accepted", F.size("missing_inputs") == 0)


def parse_form_skills(requests_df: DataFrame) -> DataFrame:
    """Parse the ``skills`` form input into an array."""
    return compute_once(requests_df, {"skills": typed_skills(F.col("skills"))})


def score_requests(requests_df: DataFrame, model: Scorer) -> DataFrame:
    """Add ``ANSWER_COLUMNS``. Rejected requests get a null estimate and message."""
    scored_df = with_estimate(parse_form_skills(validate_requests(requests_df)), model)
    salary = F.when(F.col("accepted"), F.col("predicted_salary"))
    return scored_df.withColumns(
        {"predicted_salary": salary, "message": word_estimate(salary)}
    )


def get_form_choices(postings_df: DataFrame) -> DataFrame:
    """Return the form's options as distinct ``field`` and ``choice`` pairs."""
    return (
        unpivot_values(postings_df, CHOICE_COLUMNS, "field", "choice")
        .filter(F.col("choice") != EXCLUDED_FORM_CHOICE)
        .distinct()
    )


def find_unseen_values(requests_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Find requested categories and skills that are absent from the training data.

    ``requests_df`` must be deduplicated. Both sides are reduced to distinct values before the anti join.
    """
    input_arrays = {name: F.array(name) for name in CHOICE_COLUMNS}
    input_arrays["skills"] = F.array_except(typed_skills(F.col("skills")), F.lit([""]))
    requested_values_df = (
        requests_df.withColumns(input_arrays)
        .unpivot("requested_at", list(input_arrays), "field", "values")
        .select(
            "requested_at", "field", F.explode_outer("values").alias("unseen_value")
        )
        .dropna()
        .groupBy("field", "unseen_value")
        .agg(
            F.count("*").alias("n_requests"),
            F.to_date(F.min("requested_at")).alias("first_seen"),
        )
    )
    categories_df = unpivot_values(training_df, CHOICE_COLUMNS, "field", "unseen_value")
    known_values_df = categories_df.union(
        explode_skills(training_df).select(F.lit("skills"), "skill")
    ).distinct()
    return requested_values_df.join(
        known_values_df, known_values_df.columns, "left_anti"
    )
