"""Training and cross-validation for all model types on a shared training set."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, partial, reduce
from threading import Lock
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.models.binned import BinnedRows
from postlens.models.growth import ForestTrainer, fit_boosting
from postlens.models.linear import (
    MAX_MOMENT_FEATURES,
    LinearModel,
    Moments,
    fit_wide_least_squares,
    moments_by_fold,
)
from postlens.models.mllib import (
    PARTITION_ROWS,
    FittedForest,
    MllibEnsemble,
    TrainingVectors,
)
from postlens.models.node_table import NodeEnsemble, TreeEnsemble
from postlens.models.specs import (
    SCORINGS,
    Boosting,
    Forest,
    Linear,
    ModelSpec,
    require_scoring,
)
from postlens.operators.sampling import with_folds
from postlens.schemas import require_columns
from postlens.session import run_in_parallel

# Tree training waits on Spark between levels, so fits can run with higher concurrency than other actions.
PARALLEL_FITS = 16

Model = LinearModel | TreeEnsemble | MllibEnsemble | NodeEnsemble
Summary = TypeVar("Summary")


def _memoize(compute: Callable[[], Summary]) -> Callable[[], Summary]:
    """Wrap ``compute`` in a thread-safe cache so that it runs at most once across concurrent fits."""
    lock, cached = Lock(), cache(compute)

    def wrapper() -> Summary:
        with lock:
            return cached()

    return wrapper


class Trainer:
    """Fits models on the labelled rows of an encoded training set, sharing aggregates between fits.

    Linear models are solved from cross-product sums, and trees are trained from sums over binned rows. Both are
    computed lazily. When ``folds`` is greater than 1, rows are assigned to folds and any fit can hold one out.
    """

    def __init__(
        self, encoded_df: DataFrame, features: Sequence[str], seed: int, folds: int = 1
    ) -> None:
        require_columns(
            encoded_df,
            ("posting_id", "seniority_rank", "active_features", "target"),
            "the training set",
        )
        labelled_df = encoded_df.filter(F.isnotnull("target"))
        self.rows = (
            with_folds(labelled_df, folds, seed)
            if folds > 1
            else labelled_df.withColumn("fold", F.lit(0))
        )
        self.spark = encoded_df.sparkSession
        self.features = tuple(features)
        self.seed = seed
        self.folds = folds

        fold_stats = (
            self.rows.groupBy("fold")
            .agg(F.count("*"), F.avg("target"), F.var_pop("target"))
            .take(folds)
        )
        if len(fold_stats) < folds:
            raise ValueError(
                f"The training set has too few labelled rows: it needs at least {folds}"
            )
        _, self.fold_sizes, self.fold_means, self.fold_variances = map(
            np.array, zip(*sorted(fold_stats))
        )

        self._moments = _memoize(
            partial(moments_by_fold, self.rows, self.features, folds)
        )
        self._vectors = _memoize(
            partial(
                TrainingVectors.of, self.rows, self.features, int(self.fold_sizes.sum())
            )
        )
        self._binned = binned = _memoize(
            partial(BinnedRows.of, self.rows, self.features, int(self.fold_sizes.sum()))
        )
        self._forests = _memoize(lambda: ForestTrainer(binned(), seed))
        self._fitted_ahead = {}

    def fit(
        self,
        spec: ModelSpec,
        features: Sequence[str] | None = None,
        held_out: int | None = None,
    ) -> Model:
        """Fit ``spec`` on ``features`` (all by default), excluding the ``held_out`` fold."""
        features = features or self.features
        if isinstance(spec, Linear) and self._has_moments:
            train_moments = (
                moments
                for fold, moments in enumerate(self._moments())
                if fold != held_out
            )
            return reduce(Moments.__add__, train_moments).select(features).solve(spec)
        if spec == Linear():
            return fit_wide_least_squares(
                self.rows.filter(~F.col("fold").eqNullSafe(held_out)), features
            )
        if isinstance(spec, Linear):
            return self._vectors().subset(features, held_out).fit_penalized(spec)
        if isinstance(spec, Boosting):
            cached_model = self._fitted_ahead.pop(
                (spec, tuple(features), held_out), None
            )
            return (
                cached_model
                or fit_boosting(self._binned(), spec, features, [held_out])[0]
            )
        return self._forests().fit(spec, features, held_out)

    def score(self, model: Model, fold: int, scoring: str = SCORINGS[0]) -> float:
        """Evaluate ``model`` on one fold; higher is better. R-squared is 1 or 0 if the fold's target is constant."""
        power = 1 if require_scoring(scoring) == "neg_mean_absolute_error" else 2
        if power == 2 and isinstance(model, LinearModel) and self._has_moments:
            error = self._moments()[fold].squared_error(model) / self.fold_sizes[fold]
        else:
            predictions_df = model.predict(self.rows.filter(F.col("fold") == fold))
            (error,) = predictions_df.agg(
                F.avg(F.abs(F.col("log_prediction") - F.col("target")) ** power)
            ).first()
        if scoring == "r2":
            variance = self.fold_variances[fold]
            return float(
                np.isclose(error, 0)
                if np.isclose(variance, 0)
                else 1 - error / variance
            )
        return -float(
            np.sqrt(error) if scoring == "neg_root_mean_squared_error" else error
        )

    def cross_validate(
        self,
        specs: Sequence[ModelSpec],
        features: Sequence[str] | None = None,
        scoring: str = SCORINGS[0],
        prefit: Sequence[Boosting] = (),
    ) -> np.ndarray:
        """Return the cross-validation scores as an array of shape (specs, folds).

        Forests that differ only in tree count and stopping criteria are pruned from a single fit. Other tree models
        are trained for all folds in the same passes. Specs in ``prefit`` are also trained on the full training set and
        cached for a later :meth:`fit`.
        """
        require_scoring(scoring)
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")

        def validate_group(
            group: list[ModelSpec], fold: int
        ) -> dict[tuple[ModelSpec, int], float]:
            if len(group) == 1:
                return {
                    (group[0], fold): self.score(
                        self.fit(group[0], features, fold), fold, scoring
                    )
                }
            covering_forest = FittedForest.of(
                self.spark, self.fit(_get_covering_forest(group), features, fold)
            )
            score_pruned = cache(
                lambda spec: self.score(covering_forest.cut_to(spec), fold, scoring)
            )
            return {
                (spec, fold): score_pruned(replace(spec, max_depth=spec.depth_limit))
                for spec in group
            }

        def validate_boosting(spec: Boosting) -> dict[tuple[ModelSpec, int], float]:
            selected = tuple(features or self.features)
            held_out = [*range(self.folds), *([None] if spec in prefit else [])]
            models = fit_boosting(self._binned(), spec, selected, held_out)
            if spec in prefit:
                self._fitted_ahead[spec, selected, None] = models.pop()
            return {
                (spec, fold): self.score(model, fold, scoring)
                for fold, model in enumerate(models)
            }

        def validate_forest(spec: Forest) -> dict[tuple[ModelSpec, int], float]:
            models = self._forests().fit_each(
                spec, features or self.features, range(self.folds)
            )
            scoring_tasks = [
                partial(self.score, model, fold, scoring)
                for fold, model in enumerate(models)
            ]
            return {
                (spec, fold): score
                for fold, score in enumerate(run_in_parallel(self.spark, scoring_tasks))
            }

        tasks = []
        for group in _group_compatible_specs(specs):
            if len(group) > 1 or isinstance(group[0], Linear):
                tasks += [
                    partial(validate_group, group, fold) for fold in range(self.folds)
                ]
            else:
                validate_folds = (
                    validate_forest
                    if isinstance(group[0], Forest)
                    else validate_boosting
                )
                tasks.insert(0, partial(validate_folds, *group))
        scores = {
            key: score
            for result in run_in_parallel(self.spark, tasks, PARALLEL_FITS)
            for key, score in result.items()
        }
        return np.array(
            [[scores[spec, fold] for fold in range(self.folds)] for spec in specs]
        )

    def baseline_mse(self) -> np.ndarray:
        """Return the per-fold mean squared error of a baseline that predicts the mean target of the training folds."""
        fold_sums = self.fold_sizes * self.fold_means
        train_means = (fold_sums.sum() - fold_sums) / (
            self.fold_sizes.sum() - self.fold_sizes
        )
        return self.fold_variances + (self.fold_means - train_means) ** 2

    @property
    def leaves_cores_idle(self) -> bool:
        """Whether the training set is small enough that training one tree uses at most half of the cores."""
        return int(self.fold_sizes.sum()) <= PARTITION_ROWS * (
            self.spark.sparkContext.defaultParallelism // 2
        )

    @property
    def _has_moments(self) -> bool:
        return len(self.features) <= MAX_MOMENT_FEATURES


def _group_compatible_specs(specs: Sequence[ModelSpec]) -> list[list[ModelSpec]]:
    """Deduplicate ``specs`` and group the forests that can be pruned from a single fit."""
    groups = defaultdict(list)
    for spec in dict.fromkeys(specs):
        group_key = (
            (spec.min_leaf_rows, spec.features_per_split, spec.bootstrap)
            if isinstance(spec, Forest)
            else spec
        )
        groups[group_key].append(spec)
    return list(groups.values())


def _get_covering_forest(specs: Sequence[Forest]) -> Forest:
    max_trees = max(spec.n_trees for spec in specs)
    max_depth = max(spec.depth_limit for spec in specs)
    return replace(specs[0], n_trees=max_trees, max_depth=max_depth, min_split_rows=2)
