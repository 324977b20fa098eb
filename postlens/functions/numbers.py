"""Numeric helpers. NaN and infinities count as missing everywhere, although Spark treats them as values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
DECIMAL = rf"[+-]?{UNSIGNED_DECIMAL}(?:[eE][+-]?[0-9]++)?"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null. Supports predicate pushdown."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Return ``value``, or null if it is not finite."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def to_log_scale(amount: Column) -> Column:
    """Return ln(1 + amount), the scale used for training, or null if the amount is negative or not finite."""
    return F.when((amount >= 0) & (amount < math.inf), F.log1p(amount))


def from_log_scale(log_amount: Column | str) -> Column:
    """Invert :func:`to_log_scale` and round to a whole amount using half-even rounding."""
    return F.rint(F.expm1(log_amount))


def has_variation(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance is unreliable here, as rounding can leave it above zero."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column | str) -> Column:
    """Return a group's sample variance: exactly 0 for constant values, and null for fewer than two values."""
    return F.when(has_variation(value), F.var_samp(value)).when(F.count(value) > 1, 0.0)


def shuffle_key(salt: str, seed: int, *keys: str) -> Column:
    """Hash the key columns into a deterministic pseudorandom sort key, so task retries produce the same order.

    The hash is collision-free on a single bigint key, so rows with distinct keys never tie.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
