"""Model comparison and random forest hyperparameter tuning, using cross-validation on shared folds."""

import random
from collections.abc import Mapping, Sequence
from itertools import product

from postlens.models.specs import Boosting, Forest, ModelSpec
from postlens.models.trainer import Trainer


def compare_model_kinds(
    trainer: Trainer,
    model_specs: Mapping[str, ModelSpec],
    features: Sequence[str],
    scoring: str,
    ahead: Sequence[Boosting] = (),
) -> dict[str, float]:
    """Return each model's mean score across folds. ``ahead`` is passed to :meth:`Trainer.cross_validate`."""
    scores = trainer.cross_validate(
        list(model_specs.values()), features, scoring, ahead
    )
    return dict(zip(model_specs, scores.mean(axis=1).tolist()))


def expand_grid(param_grid: Mapping[str, Sequence]) -> list[Forest]:
    """Return a forest spec for every hyperparameter combination in ``param_grid``."""
    return [
        Forest(**dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]


def sample_grid(
    param_grid: Mapping[str, Sequence], n_samples: int, seed: int
) -> list[Forest]:
    """Sample up to ``n_samples`` forest specs from the grid, uniformly and without replacement."""
    forests = expand_grid(param_grid)
    return random.Random(seed).sample(forests, min(n_samples, len(forests)))


def score_forests(
    trainer: Trainer, forests: Sequence[Forest], features: Sequence[str], scoring: str
) -> dict[Forest, float]:
    """Return each forest's mean score across folds."""
    return dict(
        zip(
            forests,
            trainer.cross_validate(forests, features, scoring).mean(axis=1).tolist(),
        )
    )
