"""Model types and their hyperparameters."""

import math
from dataclasses import dataclass

DEEPEST_TREE = 30


@dataclass(frozen=True)
class Linear:
    """Least squares regression with an unpenalized intercept and no additional feature scaling.

    Lasso adds ``l1`` times the L1 norm of the coefficients to half the mean squared error. Ridge adds ``l2`` times
    their squared L2 norm to the sum of squared errors.
    """

    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        if min(self.l1, self.l2) != 0:
            raise ValueError(
                "A linear model takes at most one penalty, and none below 0"
            )


@dataclass(frozen=True)
class Forest:
    """A random forest that averages independent regression trees.

    A ``max_depth`` of 0 means only ``DEEPEST_TREE`` limits the depth. A node needs ``min_split_rows`` rows to be split,
    and a leaf needs ``min_leaf_rows``. ``features_per_split`` is 'all', 'sqrt' or a fraction string such as '0.3'.
    """

    n_trees: int = 100
    max_depth: int = 0
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    features_per_split: str = "all"
    bootstrap: bool = True

    @property
    def depth_limit(self) -> int:
        """The effective maximum depth, capped at ``DEEPEST_TREE``."""
        return min(self.max_depth or DEEPEST_TREE, DEEPEST_TREE)

    @property
    def limits_splits(self) -> bool:
        """Whether ``min_split_rows`` prevents any split that ``min_leaf_rows`` would allow."""
        return self.min_split_rows > 2 * self.min_leaf_rows

    def features_tried(self, n_features: int) -> int:
        """Return how many of ``n_features`` are sampled as candidates for each split."""
        if self.features_per_split == "all":
            return n_features
        if self.features_per_split == "sqrt":
            return math.isqrt(n_features)
        return max(1, int(float(self.features_per_split) * n_features))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss. A split must reduce its node's variance by ``min_gain``."""

    n_trees: int = 300
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    min_gain: float = 0.0


ModelSpec = Linear | Forest | Boosting

MODEL_KINDS = {
    "linear": Linear,
    "lasso": Linear,
    "ridge": Linear,
    "forest": Forest,
    "boosting": Boosting,
    "regularized_boosting": Boosting,
}
# Supported cross-validation metrics; higher is always better.
SCORINGS = (
    "neg_mean_squared_error",
    "neg_root_mean_squared_error",
    "neg_mean_absolute_error",
    "r2",
)


def require_scoring(name: str) -> str:
    """Return ``name`` if it is a supported scoring metric, otherwise raise ``ValueError``."""
    if name not in SCORINGS:
        raise ValueError(
            f"Unknown scoring metric {name!r}; choose from {', '.join(SCORINGS)}"
        )
    return name


def require_kind(name: str) -> str:
    """Return ``name`` if it is a supported model kind, otherwise raise ``ValueError``."""
    if name not in MODEL_KINDS:
        raise ValueError(
            f"Unknown model kind {name!r}; choose from {', '.join(MODEL_KINDS)}"
        )
    return name
