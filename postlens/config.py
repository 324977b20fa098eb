"""Preparation and training settings, loaded from ``defaults.toml`` with optional overrides from a TOML file."""

import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from postlens.models.specs import (
    MODEL_KINDS,
    Forest,
    ModelSpec,
    require_kind,
    require_scoring,
)
from postlens.roles import Roles


@dataclass(frozen=True)
class PreparationConfig:
    """Settings for splitting and encoding postings."""

    train_share: float
    vocabulary_size: int


@dataclass(frozen=True)
class SelectionConfig:
    """Feature selection settings."""

    method: str
    n_features: int
    feature_counts: list[int]
    step: int
    always_keep: list[str]
    model: str

    def __post_init__(self) -> None:
        if self.method not in ("fixed", "elbow", "off"):
            raise ValueError(
                f"Unknown selection method {self.method!r}; choose fixed, elbow or off"
            )


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter search settings for the random forest."""

    search: str
    draws: int
    scoring: str
    grid: dict[str, list]

    def __post_init__(self) -> None:
        if self.search not in ("random", "grid"):
            raise ValueError(f"Unknown search {self.search!r}; choose random or grid")
        require_scoring(self.scoring)


@dataclass(frozen=True)
class Settings:
    """Top-level settings. See ``defaults.toml`` for a description of each."""

    seed: int
    folds: int
    model: str
    scoring: str
    columns: Roles
    preparation: PreparationConfig
    selection: SelectionConfig
    default_forest: Forest
    compared_kinds: list[str]
    models: dict[str, ModelSpec]
    tuning: TuningConfig

    def ranking_model(self) -> ModelSpec:
        """Return the spec of the model whose feature importances drive feature elimination."""
        kind = require_kind(self.selection.model)
        return self.default_forest if kind == "forest" else self.models[kind]


def _deep_merge(defaults: dict, overrides: dict) -> dict:
    nested = {
        key: _deep_merge(defaults.get(key, {}), value)
        for key, value in overrides.items()
        if isinstance(value, dict)
    }
    return defaults | overrides | nested


def load_settings(path: str | None = None) -> Settings:
    """Load the default settings and apply overrides from ``path``, if given. Unknown keys raise an error."""
    defaults = tomllib.loads(
        resources.files("postlens").joinpath("defaults.toml").read_text("utf-8")
    )
    config = _deep_merge(
        defaults, tomllib.loads(Path(path).read_text("utf-8")) if path else {}
    )
    try:
        sections = {
            "model": require_kind(config["model"]),
            "scoring": require_scoring(config["scoring"]),
            "columns": Roles.of(**config["columns"]),
            "preparation": PreparationConfig(**config["preparation"]),
            "selection": SelectionConfig(**config["selection"]),
            "default_forest": Forest(**config["default_forest"]),
            "compared_kinds": [require_kind(kind) for kind in config["compared_kinds"]],
            "models": {
                kind: MODEL_KINDS[require_kind(kind)](**params)
                for kind, params in config["models"].items()
            },
            "tuning": TuningConfig(**config["tuning"]),
        }
        return Settings(**config | sections)
    except TypeError as error:
        raise ValueError(f"Invalid settings in {path}: {error}") from error
