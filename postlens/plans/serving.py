"""Serving: predicting salaries for batches of postings and for form requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.artifacts import MODEL_CARD, Artifacts
from postlens.models.published import PublishedModel, load_feature_list, model_inputs
from postlens.operators import cleaning, estimates
from postlens.operators.estimates import ANSWER_COLUMNS, Scorer
from postlens.operators.preprocessing import Imputer
from postlens.plans.cleaning import load_gazetteer
from postlens.schemas import MODEL_INPUTS, require_columns, require_rows
from postlens.session import run_in_parallel
from postlens.sources.files import exists, join_path
from postlens.sources.scratch import new_output_folder
from postlens.sources.tables import load, write_table


def load_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load the model in ``folder`` from either training artifacts or the two tables of a published model."""
    if exists(spark, join_path(folder, MODEL_CARD)):
        return Artifacts(spark, folder).bundle()
    return PublishedModel.load(spark, folder)


def run_scoring(postings: DataFrame, model_folder: str) -> DataFrame:
    """Return each posting's raw model output and predicted salary in whole euros.

    Raises an error if the input is empty or lacks required columns.
    """
    model = load_scorer(postings.sparkSession, model_folder)
    require_columns(
        postings, ("posting_id", *model.roles.inputs), "the postings to score"
    )
    require_rows(postings, "the postings to score")
    scored = estimates.with_estimate(postings, model)
    return scored.select("posting_id", "log_prediction", "predicted_salary")


def run_serving(requests: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Deduplicate and score requests, then write and return the ``answers`` table.

    Also writes ``refused_requests`` with the names of their missing inputs. A rerun overwrites both.
    """
    spark = requests.sparkSession
    model = load_scorer(spark, model_folder)
    require_columns(requests, ("request_id", *MODEL_INPUTS), "the requests")
    scored = estimates.score_requests(
        requests.select("request_id", *MODEL_INPUTS).distinct(), model
    )
    rejected = (
        estimates.validate_requests(requests)
        .filter("NOT accepted")
        .select("request_id", "missing_inputs")
    )
    tables = {
        "answers": scored.select("request_id", *ANSWER_COLUMNS),
        "refused_requests": rejected.distinct(),
    }
    answers, _ = run_in_parallel(
        spark, [partial(write_table, df, output, name) for name, df in tables.items()]
    )
    return answers


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "salary_requests", spread=True)


def score_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring job on the holdout postings using the published model, without imputation."""
    return run_scoring(load(spark, data_dir, "holdout_postings", spread=True), data_dir)


def serve_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full serving job, returning a formatted estimate for each complete request and rejecting the rest."""
    return run_serving(
        _load_requests(spark, data_dir), data_dir, new_output_folder(spark, "serving")
    )


def score_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, impute and score recent raw postings, and compute the gap between advertised and predicted salary."""

    def clean() -> DataFrame:
        recent = cleaning.filter_recent(
            load(spark, data_dir, "raw_postings", spread=True)
        )
        return cleaning.clean(recent, load_gazetteer(spark, data_dir))

    fit_imputer = partial(Imputer.fit, load(spark, data_dir, "postings"))
    cleaned, imputer, model = run_in_parallel(
        spark, [clean, fit_imputer, partial(PublishedModel.load, spark, data_dir)]
    )
    return estimates.with_estimate(imputer.transform(cleaned), model).select(
        "posting_id",
        "location",
        F.col("mean_salary").alias("advertised_salary"),
        "predicted_salary",
        (F.col("mean_salary") - F.col("predicted_salary")).alias("gap"),
    )


def seniority_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the published model's predictions are non-decreasing in seniority for each holdout posting."""
    holdout = load(spark, data_dir, "holdout_postings", spread=True)
    return estimates.estimate_by_seniority(
        holdout, PublishedModel.load(spark, data_dir)
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete request as a feature vector in the order the published model expects."""
    accepted = estimates.validate_requests(_load_requests(spark, data_dir)).filter(
        "accepted"
    )
    requests = estimates.parse_form_skills(
        accepted.select("request_id", *MODEL_INPUTS).distinct()
    )
    return requests.select(
        "request_id",
        model_inputs(requests, load_feature_list(spark, data_dir)).alias("inputs"),
    )


def form_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request form's options for each categorical input."""
    return estimates.get_form_choices(load(spark, data_dir, "postings"))


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request categories and skills unseen in training, which encoding would ignore or group together."""
    requests = _load_requests(spark, data_dir).drop("company_size").distinct()
    return estimates.find_unseen_values(
        requests, load(spark, data_dir, "postings", spread=True)
    )
