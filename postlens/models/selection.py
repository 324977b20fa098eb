"""Recursive feature elimination, with the feature count chosen by the elbow of the cross-validation error."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

import numpy as np

from postlens.models.specs import SCORINGS, ModelSpec
from postlens.models.trainer import Trainer
from postlens.session import run_in_parallel

TIE_DECIMALS = 9


def require_feature_count(count: int, features: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``count`` features can be selected from ``features``."""
    if not 1 <= count <= len(features):
        raise ValueError(f"Cannot select {count} of {len(features)} features")


def eliminate_features(
    features: Sequence[str],
    importance_fn: Callable[[tuple[str, ...]], Mapping[str, float]],
    count: int,
    step: int,
) -> dict[str, int | None]:
    """Drop the least important features, ``step`` per round, recomputing importances before each round.

    Returns a mapping from each feature to its 1-based elimination round, or None for the ``count`` selected features.
    """
    require_feature_count(count, features)
    if step < 1:
        raise ValueError(
            f"Elimination must drop at least one feature at a time, not {step}"
        )
    elimination_rounds = dict.fromkeys(features)
    round_no = 0
    while len(remaining := tuple(get_selected_features(elimination_rounds))) > count:
        round_no += 1
        ranked = sorted(
            (round(value, TIE_DECIMALS), feature)
            for feature, value in importance_fn(remaining).items()
        )
        elimination_rounds.update(
            (feature, round_no)
            for _, feature in ranked[: min(step, len(remaining) - count)]
        )
    return elimination_rounds


def eliminate_by_model(
    trainer: Trainer, spec: ModelSpec, count: int, step: int
) -> dict[str, int | None]:
    """Run :func:`eliminate_features`, refitting ``spec`` on the remaining features before each round."""
    return eliminate_features(
        trainer.features,
        lambda remaining: trainer.fit(spec, remaining).importances(),
        count,
        step,
    )


def get_selected_features(
    elimination_rounds: Mapping[str, int | None], always_keep: Sequence[str] = ()
) -> list[str]:
    """Return the selected features in model order, followed by any eliminated features listed in ``always_keep``."""
    selected = [
        feature for feature, round_no in elimination_rounds.items() if round_no is None
    ]
    return selected + [
        feature
        for feature in always_keep
        if elimination_rounds.get(feature) is not None
    ]


def score_feature_counts(
    trainer: Trainer,
    spec: ModelSpec,
    counts: Sequence[int],
    step: int,
    scoring: str = SCORINGS[0],
) -> dict[int, float]:
    """Return the mean cross-validation score for each feature count. Selection excludes the held-out fold.

    Elimination runs for different counts share feature subsets, so each subset is fitted only once per fold.
    """
    counts = sorted(set(counts))
    for count in counts:
        require_feature_count(count, trainer.features)

    def score_fold(fold: int) -> list[float]:
        @cache
        def evaluate(
            features: tuple[str, ...],
        ) -> tuple[dict[str, float], float | None]:
            model = trainer.fit(spec, features, fold)
            return model.importances(), (
                trainer.score(model, fold, scoring) if len(features) in counts else None
            )

        results = (
            eliminate_features(
                trainer.features, lambda subset: evaluate(subset)[0], count, step
            )
            for count in counts
        )
        return [
            evaluate(tuple(get_selected_features(elimination_rounds)))[1]
            for elimination_rounds in results
        ]

    scores = run_in_parallel(
        trainer.spark, [partial(score_fold, fold) for fold in range(trainer.folds)]
    )
    return dict(zip(counts, np.mean(scores, axis=0).tolist()))


def elbow(scores: Mapping[int, float]) -> int:
    """Return the feature count at the elbow of the score curve, using the Kneedle algorithm (Satopaa et al., 2011).

    With counts and scores min-max scaled, the elbow is the first peak of score minus count after which that difference
    falls by more than one average step before the next peak. If there is no such peak, return the best-scoring count,
    breaking ties by the lowest count.
    """
    counts = sorted(scores)
    best_count = max(counts, key=scores.get)
    x = np.array(counts)
    y = np.array([scores[count] for count in counts])
    if np.ptp(y) == 0:
        return best_count
    diff_curve = (y - y.min()) / np.ptp(y) - (x - x.min()) / np.ptp(x)
    peaks = [
        i
        for i in range(len(diff_curve))
        if diff_curve[i] == diff_curve[max(i - 1, 0) : i + 2].max()
    ]
    for peak, next_peak in zip(peaks, [*peaks[1:], len(diff_curve)]):
        if diff_curve[peak] - diff_curve[peak:next_peak].min() > 1 / (len(counts) - 1):
            return counts[peak]
    return best_count
