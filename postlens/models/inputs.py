"""Convert encoded postings to model inputs: individual feature columns or MLlib vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.roles import number_column


def map_feature_importances(
    features: Sequence[str], importances: Sequence[float]
) -> dict[str, float]:
    """Map feature names to importances. A length mismatch means that the names belong to a different model."""
    if len(features) != len(importances):
        raise ValueError(
            f"There are {len(features)} feature names for {len(importances)} importances"
        )
    return dict(zip(features, map(float, importances)))


def numeric_values(encoded_df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return a double column for each of ``features`` that is numeric in ``encoded_df``, replacing nulls with 0."""
    columns = set(encoded_df.columns)
    numeric = (feature for feature in features if number_column(feature) in columns)
    return {
        feature: F.coalesce(F.col(number_column(feature)).cast("double"), F.lit(0.0))
        for feature in numeric
    }


def feature_values(encoded_df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return a double column for each feature. Features missing from the encoding evaluate to 0."""
    numeric_cols = numeric_values(encoded_df, features)
    return [
        numeric_cols.get(name, F.array_contains("active_features", name).cast("double"))
        for name in features
    ]


def order_numeric_first(
    encoded_df: DataFrame, features: Sequence[str]
) -> tuple[str, ...]:
    """Return ``features`` in vector order: numeric features first, then indicators."""
    numeric_cols = numeric_values(encoded_df, features)
    return tuple(sorted(features, key=lambda feature: feature not in numeric_cols))


def with_vector(encoded_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``vector``, a sparse MLlib vector of ``features`` ordered as in :func:`order_numeric_first`."""
    numeric_cols = numeric_values(encoded_df, features)
    temp_cols = {f"_{feature}": column for feature, column in numeric_cols.items()}
    df = encoded_df.withColumns(temp_cols)
    input_cols = list(temp_cols)
    if indicators := [feature for feature in features if feature not in numeric_cols]:
        df = CountVectorizerModel.from_vocabulary(
            indicators, "active_features", "_indicators"
        ).transform(df)
        input_cols.append("_indicators")
    return (
        VectorAssembler(inputCols=input_cols, outputCol="vector")
        .transform(df)
        .drop(*input_cols)
    )
