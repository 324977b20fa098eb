"""Outlier removal using exact quantiles. Bounds are inlined as literals to allow predicate pushdown."""

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import is_finite
from postlens.operators.quantiles import compute_quantiles

IQR_MULTIPLIER = 1.5
Number = TypeVar("Number", float, Column)


def compute_tukey_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences. Values strictly outside them are outliers."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def trim_by_quantile(
    df: DataFrame, column: str, quantile: float, bound_col: str = "bound"
) -> DataFrame:
    """Drop the tail beyond a quantile: the upper tail if ``quantile`` is above 0.5, otherwise the lower tail.

    Rows at the bound are kept and rows without a finite value are dropped. The bound is added as ``bound_col``.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {quantile}")
    bound = F.lit(*compute_quantiles(df, column, [quantile])).cast("double")
    is_within_bound = (
        F.col(column) <= bound if quantile > 0.5 else F.col(column) >= bound
    )
    return df.filter(is_finite(column) & is_within_bound).withColumn(bound_col, bound)


def trim_in_sequence(
    df: DataFrame, bound_cols: Mapping[str, str], quantile: float
) -> DataFrame:
    """Trim by each ``column: bound column`` pair in order, computing each bound on the remaining rows."""
    for column, bound_col in bound_cols.items():
        df = trim_by_quantile(df, column, quantile, bound_col)
    return df


def trim_by_fences(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is within the Tukey fences (inclusive) computed over the whole DataFrame."""
    q1, q3 = compute_quantiles(df, column, [0.25, 0.75])
    return df.filter(
        F.lit(False)
        if q1 is None
        else F.col(column).between(*compute_tukey_fences(q1, q3))
    )
