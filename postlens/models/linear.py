"""Linear models fitted in a single pass over the data.

The Gram matrix of the features and target determines every least-squares fit and its error. It is aggregated once per
fold, after which any penalty, feature subset or held-out fold can be evaluated cheaply without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.models.inputs import numeric_values
from postlens.models.specs import Linear
from postlens.operators.preprocessing import MAX_MODEL_FEATURES
from postlens.sources.scratch import materialize
from postlens.sources.small import collect_bounded, create_local_df
from postlens.sources.tables import read_parquet, table_path, write_table

# The Gram matrix grows quadratically with the number of features. Wider models reach the same fit iteratively.
MAX_MOMENT_FEATURES = 1_000
MAX_FEATURE_PAIRS = 5_000_000
INTERCEPT = "(intercept)"
COEFFICIENT_COLUMNS = "feature string, coefficient double"
_TOLERANCE = 1e-11
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: dict[str, float]

    @property
    def features(self) -> tuple[str, ...]:
        """The features that the model was fitted on."""
        return tuple(self.coefficients)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``log_prediction``, using a sparse dot product for each row's active indicators."""
        names = pa.array(self.features, pa.string())
        weights = np.array([*self.coefficients.values(), 0.0])

        @F.arrow_udf("double")
        def sum_active_weights(active: pa.Array) -> pa.Array:
            feature_idx = pc.index_in(active.flatten(), names).fill_null(-1).to_numpy()
            sums = np.bincount(
                pc.list_parent_indices(active).to_numpy(),
                weights[feature_idx],
                len(active),
            )
            return pa.array(sums, pa.float64())

        terms = (
            col * self.coefficients[name]
            for name, col in numeric_values(encoded_df, self.features).items()
        )
        return encoded_df.withColumn(
            "log_prediction",
            sum(terms, sum_active_weights("active_features") + self.intercept),
        )

    def importances(self) -> dict[str, float]:
        """Return the absolute value of each feature's coefficient."""
        return {
            feature: abs(coefficient)
            for feature, coefficient in self.coefficients.items()
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the intercept and the coefficients, keyed by feature name."""
        rows = [(INTERCEPT, self.intercept), *self.coefficients.items()]
        write_table(
            create_local_df(spark, rows, COEFFICIENT_COLUMNS).hint("rebalance"),
            model_dir,
            "coefficients",
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, features: Sequence[str]
    ) -> LinearModel:
        """Load a model written by :meth:`save`."""
        schema = StructType.fromDDL(COEFFICIENT_COLUMNS)
        coefficients_df = read_parquet(
            spark, table_path(model_dir, "coefficients"), schema, "coefficients"
        )
        coefficients = dict(
            collect_bounded(coefficients_df, MAX_MODEL_FEATURES, "coefficients")
        )
        return cls(
            coefficients[INTERCEPT],
            {feature: coefficients[feature] for feature in features},
        )


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of products) of a set of rows. Both axes are ordered: constant 1, features, target."""

    features: tuple[str, ...]
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.features, self.products + other.products)

    def select(self, features: Sequence[str]) -> Moments:
        """Return the moments for a subset of the features."""
        feature_to_idx = {
            feature: i for i, feature in enumerate(self.features, start=1)
        }
        selected_idx = [0, *(feature_to_idx[feature] for feature in features), -1]
        return Moments(
            tuple(features), self.products[np.ix_(selected_idx, selected_idx)]
        )

    def solve(self, spec: Linear) -> LinearModel:
        """Fit a lasso, ridge or ordinary least-squares model from these moments, according to ``spec``."""
        n = self.products[0, 0]
        sums = self.products[0, 1:]
        centered = self.products[1:, 1:] - np.outer(sums, sums / n)
        nonconstant = np.flatnonzero(
            np.diag(centered)[:-1] > _TOLERANCE * np.diag(self.products)[1:-1]
        )
        scatter = centered[np.ix_(nonconstant, nonconstant)]
        xty = centered[nonconstant, -1]
        weights = np.zeros(len(self.features))
        if spec.l1:
            weights[nonconstant] = _solve_lasso(scatter, xty, n * spec.l1)
        elif spec.l2:
            weights[nonconstant] = np.linalg.solve(
                scatter + spec.l2 * np.eye(len(nonconstant)), xty
            )
        else:
            weights[nonconstant] = _solve_least_norm(scatter, xty)
        return LinearModel(
            float((sums[-1] - sums[:-1] @ weights) / n),
            dict(zip(self.features, weights.tolist())),
        )

    def squared_error(self, model: LinearModel) -> float:
        """Return the model's sum of squared errors over the aggregated rows."""
        residual = np.array([model.intercept, *model.coefficients.values(), -1.0])
        return max(
            float(residual @ self.select(model.features).products @ residual), 0.0
        )


def _solve_least_norm(scatter: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution. Rank is based on correlations to preserve rare categories."""
    scale = np.sqrt(np.diag(scatter))
    eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(scale, scale))
    eigvecs /= scale[:, None]
    is_nonzero = eigvals > _TOLERANCE * len(scale)
    weights = eigvecs[:, is_nonzero] @ (
        xty @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])
    return weights - null_basis @ (weights @ null_basis)


def _solve_lasso(scatter: np.ndarray, xty: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the lasso by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(xty))
    for _ in range(_MAX_STEPS):
        prev_weights = weights.copy()
        for i, row in enumerate(scatter):
            rho = xty[i] - row @ weights + row[i] * weights[i]
            weights[i] = (rho - np.clip(rho, -penalty, penalty)) / row[i]
        if np.allclose(weights, prev_weights, rtol=0, atol=_TOLERANCE):
            return weights
    raise ArithmeticError("The lasso did not converge")


def moments_by_fold(
    rows: DataFrame, features: Sequence[str], folds: int
) -> list[Moments]:
    """Aggregate each fold's Gram matrix within, then across partitions. ``rows`` must have ``fold`` and ``target``."""
    size = len(features) + 2
    numeric_cols = numeric_values(rows, features)
    numeric_idx = {
        name: i for i, name in enumerate(features, start=1) if name in numeric_cols
    }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((folds, size, size))
        for batch in batches:
            design = np.zeros((batch.num_rows, size))
            active = batch["active_features"]
            # Indicators that the model does not use map to the intercept column, which is always 1.
            feature_idx = (
                pc.index_in(active.flatten(), pa.array(features))
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            design[pc.list_parent_indices(active).to_numpy(), feature_idx] = design[
                :, 0
            ] = 1
            for name, i in {**numeric_idx, "target": -1}.items():
                design[:, i] = batch[name].to_numpy()
            for fold in range(folds):
                fold_design = design[batch["fold"].to_numpy() == fold]
                totals[fold] += fold_design.T @ fold_design
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_idx, "product": totals.ravel()[flat_idx]})

    df = rows.select(
        "fold",
        "target",
        "active_features",
        *(col.alias(name) for name, col in numeric_cols.items()),
    )
    cell_sums = (
        df.mapInArrow(sum_partition, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    products = np.zeros((folds, size, size))
    products.put(cell_sums[0].to_numpy(), cell_sums[1].to_numpy())
    return [Moments(tuple(features), matrix) for matrix in products]


def _sparse_products(
    rows: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Gram matrix of :class:`Moments` in sparse coordinate (COO) format: row, column and sum arrays."""
    numeric_cols = {
        INTERCEPT: F.lit(1.0),
        **numeric_values(rows, features),
        "(target)": F.col("target"),
    }
    names = F.concat(F.lit(list(numeric_cols)), "active_features")
    values = F.concat(
        F.array(*numeric_cols.values()),
        F.array_repeat(F.lit(1.0), F.size("active_features")),
    )
    df = rows.select(F.map_from_arrays(names, values).alias("entries"))
    pairs_df = df.select("*", F.explode("entries").alias("a", "x")).select(
        "*", F.explode("entries").alias("b", "y")
    )
    sums_df = materialize(
        pairs_df.filter("a <= b")
        .groupBy("a", "b")
        .agg(F.sum(F.col("x") * F.col("y")).alias("sum"))
    )
    if sums_df.count() > MAX_FEATURE_PAIRS:
        raise ValueError(
            f"More than {MAX_FEATURE_PAIRS:,} pairs of features occur together; fit a ridge model instead"
        )
    table = sums_df.toArrow()
    labels = pa.array([INTERCEPT, *features, "(target)"])
    indexed = pa.table(
        {side: pc.index_in(table[side], labels) for side in "ab"}
        | {"sum": table["sum"]}
    ).drop_null()
    i, j, sums = (column.to_numpy() for column in indexed.columns)
    return (
        np.append(i, j[i != j]),
        np.append(j, i[i != j]),
        np.append(sums, sums[i != j]),
    )


def fit_wide_least_squares(rows: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit ordinary least squares on any number of sparse features in a single pass over the data.

    The conjugate gradient solver starts at 0 and uses no preconditioning, so it stays in the row space of the data and
    converges to the minimum-norm solution.
    """
    i, j, sums = _sparse_products(rows, features)
    size = len(features) + 2
    totals = np.bincount(j[i == 0], sums[i == 0], size)

    def scatter_matvec(weights: np.ndarray, target_weight: float = 0.0) -> np.ndarray:
        intercept = -(totals[1:-1] @ weights + totals[-1] * target_weight) / totals[0]
        return np.bincount(
            i, sums * np.concatenate([[intercept], weights, [target_weight]])[j], size
        )[1:-1]

    weights = np.zeros(len(features))
    residual = direction = scatter_matvec(weights, 1.0)
    tolerance = 1e-13 * np.linalg.norm(sums[(i == size - 1) & (j < size - 1)])
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(residual) <= tolerance:
            intercept = (totals[-1] - totals[1:-1] @ weights) / totals[0]
            return LinearModel(float(intercept), dict(zip(features, weights.tolist())))
        scatter_direction = scatter_matvec(direction)
        prev_sq_norm = residual @ residual
        step = prev_sq_norm / (direction @ scatter_direction)
        weights, residual = (
            weights + step * direction,
            residual - step * scatter_direction,
        )
        direction = residual + residual @ residual / prev_sq_norm * direction
    raise ArithmeticError("Least squares did not converge")
