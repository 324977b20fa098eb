"""The published model: a table of selected features with their scaling parameters, and a table of tree nodes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlens.functions.postings import seniority_rank
from postlens.models.node_table import NodeEnsemble
from postlens.operators.estimates import with_prediction
from postlens.operators.skills import with_parsed_skills
from postlens.roles import Roles
from postlens.schemas import MODEL_INPUTS, require_columns
from postlens.sources.small import collect_bounded
from postlens.sources.tables import load

MAX_PUBLISHED_FEATURES = 10_000


def load_feature_list(spark: SparkSession, folder: str) -> list[Row]:
    """Collect the ``model_features`` table in ``folder``, sorted in model input order."""
    features = collect_bounded(
        load(spark, folder, "model_features"),
        MAX_PUBLISHED_FEATURES,
        "selected features",
    )
    if not features:
        raise ValueError(f"The feature list of the model in {folder} is empty")
    return sorted(features, key=lambda feature: feature.slot)


def _raw_input(feature: Row) -> Column:
    source_col = F.col(feature.source_column)
    if feature.source_column == "company_size":
        return source_col
    if feature.source_column == "seniority_level":
        return seniority_rank(source_col)
    if feature.source_column == "skills":
        return F.array_contains(source_col, feature.category).cast("double")
    return source_col.eqNullSafe(feature.category).cast("double")


def model_inputs(df: DataFrame, features: Sequence[Row]) -> Column:
    """Build the array of scaled inputs for a published model. ``skills`` must already be parsed into an array."""
    require_columns(df, dict.fromkeys(feature.source_column for feature in features))
    return F.array(
        *(
            (_raw_input(feature) - feature.center) / feature.spread
            for feature in features
        )
    )


@dataclass(frozen=True)
class PublishedModel:
    """A self-contained model that scores postings without imputing missing values."""

    features: list[Row]
    ensemble: NodeEnsemble
    roles: Roles = Roles()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PublishedModel:
        """Read the ``model_features`` and ``model_nodes`` tables, raising a clear error if either is missing."""
        features = load_feature_list(spark, folder)
        return cls(
            features,
            NodeEnsemble.load(spark, folder, [feature.feature for feature in features]),
        )

    def predict(self, postings_df: DataFrame) -> DataFrame:
        """Add ``log_prediction`` and ``prediction`` to cleaned postings. ``skills`` is returned as an array column."""
        require_columns(postings_df, MODEL_INPUTS)
        parsed_df = with_parsed_skills(postings_df)
        return with_prediction(
            self.ensemble.score(parsed_df, model_inputs(parsed_df, self.features))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error."""
        return self.ensemble.importances()
