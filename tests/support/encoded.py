"""Synthetic encoded postings with a known linear signal, and helpers to convert them to dense matrices."""

import numpy as np
from pyspark.sql.types import ArrayType, StringType, StructType

from postlens.sources.small import create_local_df

ENCODED_POSTINGS = (
    StructType()
    .add("posting_id", "long")
    .add("size_scaled", "double")
    .add("seniority_rank", "integer")
    .add("active_features", ArrayType(StringType()))
    .add("mean_salary", "double")
    .add("target", "double")
)
FEATURES = (
    "company_size",
    "seniority_level",
    "location_Asia",
    "location_Europe",
    "skill_sql",
    "skill_r",
    "skill_go",
)


def generate_encoded_rows(n_rows, seed, noise=0.1):
    """Generate encoded postings with known feature effects.

    Salary increases with company size, seniority and SQL, and is lower in Asia and Europe. R and Go have no effect.
    """
    rng, rows = np.random.default_rng(seed), []
    for posting_id in range(n_rows):
        size = rng.normal()
        rank = int(rng.integers(1, 5))
        region = int(rng.integers(3))
        active_features = [
            *FEATURES[2:4][region : region + 1],
            *(skill for skill in FEATURES[4:] if rng.random() < 0.5),
        ]
        target = (
            11
            + 0.15 * size
            + 0.3 * rank
            + (-0.9, -0.4, 0)[region]
            + 0.25 * ("skill_sql" in active_features)
        )
        values = (
            posting_id,
            size,
            rank,
            active_features,
            None,
            target + rng.normal(0, noise),
        )
        rows.append(dict(zip(ENCODED_POSTINGS.names, values)))
    return rows


def create_encoded_df(spark, rows):
    return create_local_df(
        spark, [list(row.values()) for row in rows], ENCODED_POSTINGS
    )


def to_feature_matrix(rows, features):
    def get_feature_value(row, feature):
        numeric_features = {
            "company_size": row["size_scaled"],
            "seniority_level": row["seniority_rank"],
        }
        return numeric_features.get(feature, feature in row["active_features"])

    return np.array(
        [[get_feature_value(row, feature) for feature in features] for row in rows],
        dtype=float,
    )


def to_target_vector(rows):
    return np.array([row["target"] for row in rows], dtype=float)


def predictions(predictions_df):
    """Collect the ``log_prediction`` column as an array ordered by ``posting_id``."""
    return np.array(
        [
            value
            for _, value in sorted(
                predictions_df.select("posting_id", "log_prediction").collect()
            )
        ]
    )


def solve_least_squares(x, y, l2=0.0):
    """Return the intercept and minimum-norm least-squares coefficients, using an SVD of the design matrix."""
    augmented_x = np.vstack((x - x.mean(axis=0), np.sqrt(l2) * np.eye(x.shape[1])))
    weights, *_ = np.linalg.lstsq(
        augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
    )
    return y.mean() - x.mean(axis=0) @ weights, weights
