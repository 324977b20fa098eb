"""Student's t distribution, which Spark SQL lacks. It is applied only to aggregated rows, one per test.

Averaging Craig's formula for the normal tail over a chi-squared variance gives, for t >= 0,

    P(T > t) = 1/pi * integral over v >= 0 of (1 + (t cosh v)^2 / dof)^(-dof / 2) / cosh v.

The integrand is smooth enough that the midpoint rule is accurate to about twelve digits for any degrees of freedom.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = 0.1
_COSH = np.cosh(np.arange(_STEP / 2, 32, _STEP))
_MAX_NEWTON_STEPS = 100


def _tail_and_density(t: np.ndarray, dof: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ratio = np.square(t[:, None] * _COSH) / dof[:, None]
    terms = np.exp(-dof[:, None] / 2 * np.log1p(ratio)) * (_STEP / np.pi)
    return terms @ (1 / _COSH), t * ((terms / (1 + ratio)) @ _COSH)


def upper_tails(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute the survival function P(T > t) element-wise."""
    tail_prob, _ = _tail_and_density(np.abs(t), dof)
    return np.where(t < 0, 1 - tail_prob, tail_prob)


def critical_values(tail_prob: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Solve P(T > t) = ``tail_prob`` < 0.5 by Newton's method, starting from the normal quantile (a lower bound)."""
    t = np.where(dof > 0, [-NormalDist().inv_cdf(p) for p in tail_prob], np.nan)
    unconverged = np.flatnonzero(dof > 0)
    for _ in range(_MAX_NEWTON_STEPS):
        current_prob, density = _tail_and_density(t[unconverged], dof[unconverged])
        step = (current_prob - tail_prob[unconverged]) / density
        t[unconverged] += step
        unconverged = unconverged[np.abs(step) > 1e-9 * t[unconverged]]
        if not len(unconverged):
            break
    return t


def upper_tail(t: Column, dof: Column) -> Column:
    """Return the upper-tail probability P(T > t), or null if either argument is null."""

    @F.arrow_udf("double")
    def t_upper_tail(values: pa.Array, dofs: pa.Array) -> pa.Array:
        return pa.array(
            upper_tails(np.asarray(values), np.asarray(dofs)), from_pandas=True
        )

    return t_upper_tail(t, dof.cast("double"))


def critical_value(tail_prob: Column, dof: Column) -> Column:
    """Return the critical value for upper-tail probability ``tail_prob``, or null if ``dof`` is null."""

    @F.arrow_udf("double")
    def t_critical_value(tail_probs: pa.Array, dofs: pa.Array) -> pa.Array:
        return pa.array(
            critical_values(np.asarray(tail_probs), np.asarray(dofs)), from_pandas=True
        )

    return t_critical_value(tail_prob, dof.cast("double"))
