"""Tree ensembles stored as a table with one row per node, the format in which models are published."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions.numbers import finite
from postlens.models.inputs import feature_values, map_feature_importances
from postlens.models.trees import Trees
from postlens.operators.relational import join_salted, with_total
from postlens.schemas import TABLES
from postlens.sources.files import join_path, read_json, write_json
from postlens.sources.scratch import materialize
from postlens.sources.small import collect_bounded
from postlens.sources.tables import read_parquet, table_path, write_table

# A node takes 48 bytes in array form, so a broadcast ensemble stays within 96 MB.
MAX_BROADCAST_NODES = 2_000_000
MAX_TREES = 100_000
NODE_TABLE = "model_nodes"
_IMPORTANCES_FILE = "importances.json"
_CACHE_BYTES = 64 * 2**20


def _predict_with_cache(
    trees: Trees, n_features: int, matrices: Iterable[np.ndarray]
) -> Iterator[list[float]]:
    """Yield predictions for each batch, traversing the trees only on cache misses.

    The cache key is the binned row, since rows on the same side of every threshold reach the same leaves. A partition
    has far fewer distinct keys than rows.
    """
    thresholds = [
        np.unique([*trees.threshold[trees.feature == i], np.inf])
        for i in range(n_features)
    ]
    cache = {}
    for matrix in matrices:
        if len(cache) * (100 + 4 * n_features) > _CACHE_BYTES:
            cache.clear()
        matrix = np.where(np.isfinite(matrix), matrix, np.nan)
        bins = np.column_stack(list(map(np.searchsorted, thresholds, matrix.T))).astype(
            np.int32
        )
        cache_keys = bins.view(f"V{4 * n_features}").ravel().tolist()
        cache_misses = {
            key: row_idx for row_idx, key in enumerate(cache_keys) if key not in cache
        }
        cache.update(
            zip(
                cache_misses,
                trees.predict(matrix[list(cache_misses.values())]).tolist(),
            )
        )
        yield [cache[key] for key in cache_keys]


def _score_with_broadcast(
    df: DataFrame, inputs: Column, broadcast_trees: Broadcast, n_features: int
) -> DataFrame:
    @F.arrow_udf("double")
    def mean_leaf_value(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrices = (
            np.asarray(batch.flatten()).reshape(len(batch), n_features)
            for batch in batches
        )
        for predictions in _predict_with_cache(
            Trees(**broadcast_trees.value), n_features, matrices
        ):
            yield pa.array(predictions, pa.float64())

    return df.withColumn("log_prediction", mean_leaf_value(inputs))


@dataclass(frozen=True)
class NodeEnsemble:
    """A tree ensemble that predicts the mean ``log_value`` of the leaves reached. ``features`` sets the input order.

    Values at or below the threshold go left. Missing values go to the child with more training rows, right on ties.
    """

    features: tuple[str, ...]
    nodes: DataFrame

    @property
    def n_trees(self) -> int:
        """The number of trees, counted by their root nodes."""
        return self.nodes.filter("node_depth = 0").count()

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``log_prediction`` to encoded postings."""
        return self.score(
            encoded_df, F.array(*feature_values(encoded_df, self.features))
        )

    def score(self, df: DataFrame, inputs: Column) -> DataFrame:
        """Add ``log_prediction`` for the ``inputs`` array, using a UDF if the trees can be broadcast, else joins."""
        broadcast_trees = self._broadcast_trees
        n_features = len(self.features)
        if broadcast_trees is None:
            return self._score_by_joins(
                df.withColumn("_inputs", F.transform(inputs, finite))
            )
        return _score_with_broadcast(df, inputs, broadcast_trees, n_features)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's squared error reduction, averaged over trees with positive gain."""
        child = F.explode(F.array("left_id", "right_id")).alias("node_id")
        splits_df = self.nodes.filter("NOT is_leaf").select(
            "tree_no", "feature", F.col("log_value").alias("before"), child
        )
        children_df = self.nodes.select("node_id", "n_rows", "log_value")
        gain = F.sum(
            F.col("n_rows") * (F.col("log_value") - F.col("before")) ** 2
        ).alias("gain")
        gains_df = (
            splits_df.join(children_df, "node_id")
            .groupBy("tree_no", "feature")
            .agg(gain)
        )
        gains_by_feature = with_total(
            gains_df.filter("gain > 0"), ["tree_no"], "gain"
        ).groupBy("feature")
        totals = dict(
            gains_by_feature.agg(F.sum(F.col("gain") / F.col("total"))).take(
                len(self.features)
            )
        )
        return {
            feature: totals.get(feature, 0.0) / (sum(totals.values()) or 1)
            for feature in self.features
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table."""
        write_table(self.nodes, folder, NODE_TABLE)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> NodeEnsemble:
        """Read the node table in ``folder``."""
        return cls(
            tuple(features),
            read_parquet(
                spark, table_path(folder, NODE_TABLE), TABLES[NODE_TABLE], "model"
            ),
        )

    @property
    def _numbered_nodes(self) -> DataFrame:
        """The nodes with feature names replaced by input indices, and with every leaf pointing to itself."""
        feature_idx = (
            F.array_position(F.lit(list(self.features)), F.col("feature")) - 1
        ).cast("int")
        is_leaf = F.col("is_leaf")
        child_cols = {
            col: F.when(is_leaf, F.col("node_id")).otherwise(F.col(col))
            for col in ("left_id", "right_id")
        }
        return self.nodes.withColumns(
            {"feature": F.when(is_leaf, 0).otherwise(feature_idx), **child_cols}
        )

    @cached_property
    def _broadcast_trees(self) -> Broadcast | None:
        """The :class:`Trees` fields, broadcast as plain arrays that any executor can unpickle, or None if too large."""
        n_nodes = self.nodes.count()
        if n_nodes == 0:
            raise ValueError("The model has no trees")
        if n_nodes > MAX_BROADCAST_NODES:
            return None
        table = self._numbered_nodes.toArrow().sort_by("node_id")
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        if (nodes["feature"] < 0).any():
            raise ValueError(
                "The model splits on a feature that its feature list lacks"
            )
        trees = Trees(
            roots=np.flatnonzero(nodes["node_depth"] == 0),
            feature=nodes["feature"].astype(np.intp),
            threshold=nodes["threshold"],
            children=np.searchsorted(
                nodes["node_id"], np.column_stack((nodes["left_id"], nodes["right_id"]))
            ),
            n_rows=nodes["n_rows"],
            value=nodes["log_value"],
        )
        return self.nodes.sparkSession.sparkContext.broadcast(vars(trees))

    def _score_by_joins(self, df: DataFrame) -> DataFrame:
        """Traverse all trees for each distinct input, with one join per level. Joins are salted to handle skew."""
        nodes_df = self._numbered_nodes
        for side in ("left", "right"):
            nodes_df = nodes_df.join(
                self.nodes.select("node_id", "n_rows").toDF(
                    f"{side}_id", f"{side}_rows"
                ),
                f"{side}_id",
            )
        nodes_df = materialize(nodes_df)
        roots = [
            root
            for (root,) in collect_bounded(
                nodes_df.filter("node_depth = 0").select("node_id"), MAX_TREES, "trees"
            )
        ]
        within_threshold = F.get("_inputs", F.col("feature")) <= F.col("threshold")
        goes_left = F.coalesce(
            within_threshold, F.col("left_rows") > F.col("right_rows")
        )
        child = (
            F.when(goes_left, F.col("left_id"))
            .otherwise(F.col("right_id"))
            .alias("node_id")
        )

        frontier_df = (
            df.select("_inputs")
            .distinct()
            .withColumn("node_id", F.explode(F.lit(roots)))
        )
        while True:
            joined_df = join_salted(
                frontier_df.select("_inputs", "node_id"),
                nodes_df,
                ["node_id"],
                ["_inputs"],
            )
            frontier_df = materialize(
                joined_df.select("_inputs", child, "is_leaf", "log_value")
            )
            if frontier_df.filter("NOT is_leaf").isEmpty():
                break
        predictions_df = materialize(
            frontier_df.groupBy("_inputs").agg(
                F.avg("log_value").alias("log_prediction")
            )
        )
        return join_salted(df, predictions_df, ["_inputs"], df.columns).drop("_inputs")


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted random forest or boosted ensemble, stored as a node table and feature importances.

    Node IDs equal row indices. Each node also has ``parent_rows``, the number of training rows at its parent.
    """

    features: tuple[str, ...]
    nodes: pa.Table
    shares: list[float]

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return pc.count_distinct(self.nodes["tree_no"]).as_py()

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``log_prediction``, reading only the features that the trees split on."""
        spark, nodes = encoded_df.sparkSession, self.nodes
        features = (
            sorted(set(nodes["feature"].unique().to_pylist()) - {""})
            or self.features[:1]
        )
        if len(nodes) > MAX_BROADCAST_NODES:
            return NodeEnsemble(
                tuple(features), materialize(spark.createDataFrame(nodes))
            ).predict(encoded_df)
        trees = Trees(
            roots=np.flatnonzero(nodes["node_depth"].to_numpy() == 0),
            feature=pc.index_in(nodes["feature"], pa.array(features))
            .fill_null(0)
            .to_numpy()
            .astype(np.intp),
            threshold=nodes["threshold"].to_numpy(),
            children=np.column_stack((nodes["left_id"], nodes["right_id"])),
            n_rows=nodes["n_rows"].to_numpy(),
            value=nodes["log_value"].to_numpy(),
        )
        broadcast = spark.sparkContext.broadcast(vars(trees))
        return _score_with_broadcast(
            encoded_df,
            F.array(*feature_values(encoded_df, features)),
            broadcast,
            len(features),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error.

        For boosted trees, this is computed on doubled residuals, which underweights the first tree.
        """
        return map_feature_importances(self.features, self.shares)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table and the feature importances."""
        write_table(spark.createDataFrame(self.nodes), folder, NODE_TABLE)
        write_json(spark, join_path(folder, _IMPORTANCES_FILE), self.shares)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> TreeEnsemble:
        """Load an ensemble written by :meth:`save`."""
        schema = StructType([*TABLES[NODE_TABLE]]).add("parent_rows", "long")
        nodes = (
            read_parquet(spark, table_path(folder, NODE_TABLE), schema, "fitted trees")
            .toArrow()
            .sort_by("node_id")
        )
        return cls(
            tuple(features),
            nodes,
            read_json(spark, join_path(folder, _IMPORTANCES_FILE), "fitted trees"),
        )
