"""MLlib support: regularized regression on wide data, tree ensembles saved in MLlib format, and forest pruning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegression,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.inputs import (
    map_feature_importances,
    order_numeric_first,
    with_vector,
)
from postlens.models.linear import LinearModel
from postlens.models.node_table import NodeEnsemble, TreeEnsemble
from postlens.models.specs import Forest, Linear
from postlens.session import run_in_parallel
from postlens.sources.files import join_path, read_json, require_path, write_json
from postlens.sources.scratch import materialize, get_checkpoint_folder

PARTITION_ROWS = 100_000
_COLUMNS = {
    "featuresCol": "vector",
    "labelCol": "target",
    "predictionCol": "_part_prediction",
}
_PARTS_FILE = "parts.json"


@dataclass(frozen=True)
class MllibEnsemble:
    """An MLlib gradient-boosted model, or a random forest made of one or more sub-models, with its feature names."""

    features: tuple[str, ...]
    parts: tuple[RandomForestRegressionModel | GBTRegressionModel, ...]

    @property
    def n_trees(self) -> int:
        """The total number of trees across all sub-models."""
        return sum(model.getNumTrees for model in self.parts)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``log_prediction`` column."""
        df = with_vector(encoded_df, self.features).withColumn(
            "log_prediction", F.lit(0.0)
        )
        n_trees = self.n_trees
        for model in self.parts:
            weighted_prediction = F.col(model.getPredictionCol()) * (
                model.getNumTrees / n_trees
            )
            df = model.transform(df).withColumn(
                "log_prediction", F.col("log_prediction") + weighted_prediction
            )
            df = df.drop(model.getPredictionCol())
        return df.drop("vector")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error.

        For boosted trees, MLlib computes this on doubled residuals, which underweights the first tree.
        """
        values = [model.featureImportances.toArray() for model in self.parts]
        return map_feature_importances(
            self.features,
            np.average(values, 0, [model.getNumTrees for model in self.parts]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each sub-model in MLlib format, plus a manifest listing them."""
        names = [f"mllib-{i}" for i in range(len(self.parts))]
        writers = (
            PipelineModel([model]).write().session(spark).overwrite()
            for model in self.parts
        )
        run_in_parallel(
            spark,
            [
                partial(writer.save, join_path(folder, name))
                for writer, name in zip(writers, names)
            ],
        )
        write_json(spark, join_path(folder, _PARTS_FILE), names)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> MllibEnsemble:
        """Load an ensemble written by :meth:`save`."""
        paths = [
            join_path(folder, name)
            for name in read_json(spark, join_path(folder, _PARTS_FILE), "fitted trees")
        ]
        for path in paths:
            require_path(spark, path, "fitted trees")
        pipelines = run_in_parallel(
            spark, [partial(PipelineModel.load, path) for path in paths]
        )
        return cls(tuple(features), tuple(pipeline.stages[0] for pipeline in pipelines))


@dataclass(frozen=True)
class FittedForest:
    """The node table of a fitted forest, which can be pruned to fewer trees or stricter stopping criteria."""

    features: tuple[str, ...]
    nodes: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, forest: TreeEnsemble) -> FittedForest:
        """Materialize the nodes in a scratch table shared by all pruned forests."""
        return cls(forest.features, materialize(spark.createDataFrame(forest.nodes)))

    def cut_to(self, spec: Forest) -> NodeEnsemble:
        """Prune the forest to match a fit with the tree count, maximum depth and minimum split size of ``spec``."""
        depth = F.col("node_depth")
        is_retained = (depth == 0) | (
            (depth <= spec.depth_limit) & (F.col("parent_rows") >= spec.min_split_rows)
        )
        is_leaf = (
            F.col("is_leaf")
            | (depth == spec.depth_limit)
            | (F.col("n_rows") < spec.min_split_rows)
        )
        leaf_defaults = {
            "feature": "",
            "threshold": 0.0,
            "left_id": F.col("node_id"),
            "right_id": F.col("node_id"),
        }
        split_cols = {
            name: F.when(is_leaf, value).otherwise(F.col(name))
            for name, value in leaf_defaults.items()
        }
        retained_df = self.nodes.filter(is_retained & (F.col("tree_no") < spec.n_trees))
        pruned_df = retained_df.withColumns({"is_leaf": is_leaf, **split_cols}).drop(
            "parent_rows"
        )
        return NodeEnsemble(self.features, pruned_df)


@dataclass(frozen=True)
class TrainingVectors:
    """Training data with ``vector``, ``target`` and ``fold`` columns, split into ``partitions`` partitions."""

    rows: DataFrame
    features: tuple[str, ...]
    partitions: int

    @classmethod
    def of(
        cls, encoded_df: DataFrame, features: Sequence[str], n_rows: int
    ) -> TrainingVectors:
        """Assemble the feature vectors once and checkpoint them.

        Partitioning and sort order depend only on the data, so sums are reproducible across input file layouts.
        """
        get_checkpoint_folder(encoded_df.sparkSession)
        n_partitions = math.ceil(n_rows / PARTITION_ROWS)
        partitioned_df = encoded_df.repartition(n_partitions, "posting_id")
        sorted_df = partitioned_df.sortWithinPartitions(
            "seniority_rank", "active_features", "posting_id"
        )
        vectors_df = with_vector(sorted_df, features).select("vector", "target", "fold")
        return cls(
            vectors_df.checkpoint(),
            order_numeric_first(encoded_df, features),
            n_partitions,
        )

    def subset(self, features: Sequence[str], held_out: int | None) -> TrainingVectors:
        """Slice the vectors to ``features`` and exclude the ``held_out`` fold."""
        df = (
            self.rows
            if held_out is None
            else self.rows.filter(F.col("fold") != held_out)
        )
        requested = set(features)
        selected_by_index = {
            i: feature
            for i, feature in enumerate(self.features)
            if feature in requested
        }
        if len(selected_by_index) < len(self.features):
            slicer = VectorSlicer(
                inputCol="whole", outputCol="vector", indices=list(selected_by_index)
            )
            df = slicer.transform(df.withColumnRenamed("vector", "whole")).drop("whole")
        return replace(self, rows=df, features=tuple(selected_by_index.values()))

    def fit_penalized(self, spec: Linear) -> LinearModel:
        """Fit a lasso or ridge model with L-BFGS. MLlib scales the ridge penalty by row count and target stddev."""
        n_rows, target_stddev = self.rows.agg(
            F.count("*"), F.stddev_samp("target")
        ).first()
        model = LinearRegression(
            **_COLUMNS,
            regParam=spec.l1 or spec.l2 * (target_stddev or 0.0) / n_rows,
            elasticNetParam=1.0 if spec.l1 else 0.0,
            standardization=False,
            solver="l-bfgs",
            maxIter=500,
            tol=1e-12,
        ).fit(self.rows)
        return LinearModel(
            model.intercept,
            dict(zip(self.features, model.coefficients.toArray().tolist())),
        )
