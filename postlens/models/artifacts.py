"""Save, load and publish the training artifacts that downstream jobs need."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens.models.linear import LinearModel
from postlens.models.mllib import MllibEnsemble
from postlens.models.node_table import NodeEnsemble, TreeEnsemble
from postlens.models.specs import Forest, require_kind
from postlens.models.trainer import Model
from postlens.operators.estimates import with_prediction
from postlens.operators.preprocessing import Preprocessor, load_preprocessor
from postlens.roles import Roles
from postlens.sources import files
from postlens.sources.tables import copy_output

log = logging.getLogger(__name__)

SELECTED_FEATURES = "selected_features.json"
BEST_MODEL_NAME = "best_model_name.txt"
TUNED_FOREST = "tuned_forest.json"
MODEL_FOLDER = "model"
MODEL_CARD = "model.json"
MODEL_FORMATS = {
    "coefficients": LinearModel,
    "trees": TreeEnsemble,
    "mllib": MllibEnsemble,
    "forest_nodes": NodeEnsemble,
}


@dataclass(frozen=True)
class ModelBundle:
    """A trained model and the preprocessor used to train it."""

    name: str
    preprocessor: Preprocessor
    model: Model

    def __post_init__(self) -> None:
        if not isinstance(self.model, Model):
            raise ValueError(f"The {self.name} model was never fitted")

    @property
    def roles(self) -> Roles:
        """The roles of the posting columns in the model."""
        return self.preprocessor.roles

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``log_prediction`` and ``prediction`` columns to ``postings``, encoding them first if needed."""
        encoded = (
            postings
            if "active_features" in postings.columns
            else self.preprocessor.transform(postings)
        )
        return with_prediction(self.model.predict(encoded), self.roles.transform_target)

    def importances(self) -> dict[str, float]:
        """Return the model's feature importances."""
        return self.model.importances()


@dataclass(frozen=True)
class Artifacts:
    """A folder of training artifacts. Loading a missing artifact raises an error that names it."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def save_features(self, features: Sequence[str]) -> None:
        """Save the selected features, in order."""
        files.write_json(self.spark, self._path(SELECTED_FEATURES), list(features))

    def has_features(self) -> bool:
        """Whether a feature selection has been saved."""
        return files.exists(self.spark, self._path(SELECTED_FEATURES))

    def features(self) -> list[str]:
        """The saved feature selection."""
        return files.read_json(
            self.spark, self._path(SELECTED_FEATURES), "feature selection"
        )

    def save_best_name(self, name: str) -> None:
        """Save the model type selected for training."""
        files.write_text(self.spark, self._path(BEST_MODEL_NAME), require_kind(name))

    def best_name(self) -> str:
        """Load the model type selected for training."""
        return require_kind(
            files.read_text(
                self.spark, self._path(BEST_MODEL_NAME), "saved model name"
            ).strip()
        )

    def save_tuned_forest(self, forest: Forest) -> None:
        """Save the tuned forest hyperparameters."""
        files.write_json(self.spark, self._path(TUNED_FOREST), asdict(forest))

    def tuned_forest(self) -> Forest | None:
        """Load the tuned hyperparameters, or return None if the forest was never tuned."""
        path = self._path(TUNED_FOREST)
        return (
            Forest(**files.read_json(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def save_model(self, name: str, model: Model | None) -> None:
        """Save a fitted model. The metadata needed to load it is written last."""
        format_by_type = {
            model_type: model_format
            for model_format, model_type in MODEL_FORMATS.items()
        }
        if type(model) not in format_by_type:
            raise ValueError("Refusing to save a model that was never fitted")
        model.save(self.spark, self._path(MODEL_FOLDER))
        metadata = {
            "name": name,
            "format": format_by_type[type(model)],
            "features": list(model.features),
        }
        files.write_json(self.spark, self._path(MODEL_CARD), metadata)

    def model(self) -> tuple[str, Model]:
        """Load the saved model and return (name, model)."""
        metadata = files.read_json(self.spark, self._path(MODEL_CARD), "saved model")
        return metadata["name"], MODEL_FORMATS[metadata["format"]].load(
            self.spark, self._path(MODEL_FOLDER), metadata["features"]
        )

    def bundle(self) -> ModelBundle:
        """Load the model and its preprocessor, raising an error if any required artifact is missing."""
        files.require_path(
            self.spark, self._path(SELECTED_FEATURES), "feature selection"
        )
        name, model = self.model()
        return ModelBundle(name, load_preprocessor(self.spark, self.folder), model)

    def publish(self, destination: str) -> list[str]:
        """Copy every artifact to ``destination`` under the same name, overwriting existing copies. Return the new paths."""
        files.require_path(self.spark, self.folder, "artifact folder")
        names = files.list_names(self.spark, self.folder)
        if not names:
            raise FileNotFoundError(f"No artifacts in {self.folder}")
        published_paths = [files.join_path(destination, name) for name in names]
        for name, target in zip(names, published_paths):
            copy_output(self.spark, self._path(name), target)
            log.info("Published %s", target)
        return published_paths
