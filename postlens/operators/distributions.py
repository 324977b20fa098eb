"""Per-group statistics for box plots, histograms and density curves.

Each operator computes a few statistics per group, joins them back to the rows and aggregates again, so a group's
rows are never collected in one place. Non-finite values are excluded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import is_finite, sample_variance
from postlens.operators.outliers import compute_tukey_fences
from postlens.operators.profiling import add_missing_column_summaries, unpivot_values
from postlens.operators.quantiles import compute_group_quantiles
from postlens.operators.relational import join_null_safe, join_broadcast_or_salted
from postlens.sources.small import pin

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values in a bin 1/64 of a bandwidth wide are merged at their mean, which changes the density by far less than 0.1%.
BINS_PER_BANDWIDTH = 64
# Beyond this many bandwidths the Gaussian kernel is zero in double precision.
KERNEL_CUTOFF = 39


def compute_box_stats(
    rows: DataFrame, column: str, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers, the outlier count and any named aggregates per group."""
    value = F.col(column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    quartiles_df = pin(compute_group_quantiles(rows, keys, column, QUARTILES))
    is_inlier = value.between(*compute_tukey_fences(q1, q3))
    return (
        join_broadcast_or_salted(rows.filter(is_finite(value)), quartiles_df, keys)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(q1, F.min(F.when(is_inlier, value))).alias("whisker_low"),
            F.greatest(q3, F.max(F.when(is_inlier, value))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def describe_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its mean, standard deviation, min, max and box plot statistics."""
    stats_df = compute_box_stats(
        unpivot_values(rows, columns),
        "value",
        ["column_name"],
        mean=F.avg("value"),
        std=F.sqrt(sample_variance("value")),
        minimum=F.min("value"),
        maximum=F.max("value"),
    )
    return add_missing_column_summaries(stats_df, columns, ["n", "n_outliers"]).select(
        "column_name",
        "n",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def summarize_with_median(
    rows: DataFrame, column: str, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates and the exact ``median`` of ``column`` (null if it has no values) per group."""
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(
        aggregated_df,
        compute_group_quantiles(rows, keys, column, {"median": 0.5}).drop("n"),
        keys,
        "left",
    )


def compute_histograms(
    rows: DataFrame, column: str, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute a histogram per group with ``n_bins`` equal-width bins from its min to its max, including empty bins."""
    value = F.col(column)
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    values_df = rows.select(*keys, column).filter(is_finite(value))
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = pin(
        values_df.groupBy(*keys).agg(
            (F.min(value) - margin).alias("low"),
            (F.max(value) + margin).alias("high"),
            F.count("*").alias("total"),
        )
    )
    bin_index = F.least(
        F.floor(F.try_divide(n_bins * (value - low), high - low)), F.lit(n_bins - 1)
    ).cast("int")
    binned_df = (
        join_broadcast_or_salted(values_df, ranges_df, keys)
        .withColumns({"bin_no": bin_index, "n": F.lit(1)})
        .drop(column)
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    )
    width = (high - low) / n_bins
    return (
        all_bins_df.withColumn("n", F.lit(0))
        .unionByName(binned_df)
        .groupBy(*all_bins_df.columns)
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            bin_no,
            (low + bin_no * width).alias("bin_low"),
            (low + (bin_no + 1) * width).alias("bin_high"),
            "n",
            F.try_divide("n", width * F.col("total")).alias("density"),
        )
    )


def density_curves(
    rows: DataFrame, column: str, keys: Sequence[str], n_points: int = 1_000
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth per group with at least two distinct values.

    The curve is evaluated at ``n_points`` evenly spaced points, extending half the data range past each end. Values
    are first aggregated into narrow bins, so the number of kernels scales with the range rather than the row count.
    """
    value = F.col(column)
    start = F.col("start")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    values_df = rows.select(*keys, column).filter(is_finite(value))
    value_range = F.max(value) - F.min(value)
    grids_df = values_df.groupBy(*keys).agg(
        (F.min(value) - value_range / 2).alias("start"),
        (2 * value_range / (n_points - 1)).alias("step"),
        (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        F.count("*").alias("total"),
    )
    grids_df = pin(grids_df.filter(step > 0))
    bins_df = (
        join_broadcast_or_salted(values_df, grids_df, keys)
        .groupBy(
            *grids_df.columns, F.floor((value - start) / bandwidth * BINS_PER_BANDWIDTH)
        )
        .agg(F.count("*").alias("n"), F.avg(value).alias("center"))
    )

    def get_grid_index(offset_bandwidths: int) -> Column:
        index = F.round(
            (F.col("center") + offset_bandwidths * bandwidth - start) / step
        )
        return F.greatest(F.lit(0), F.least(index, F.lit(n_points - 1))).cast("int")

    x = start + F.col("point_no") * step
    kernels_df = bins_df.withColumn(
        "point_no",
        F.explode(
            F.sequence(get_grid_index(-KERNEL_CUTOFF), get_grid_index(KERNEL_CUTOFF))
        ),
    )
    distance = (x - F.col("center")) / bandwidth
    heights_df = kernels_df.select(
        *grids_df.columns,
        "point_no",
        (F.col("n") * F.exp(-distance * distance / 2)).alias("height"),
    )
    all_points_df = grids_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    density = F.sum("height") / (F.col("total") * bandwidth * math.sqrt(2 * math.pi))
    return (
        heights_df.unionByName(all_points_df.withColumn("height", F.lit(0.0)))
        .groupBy(*all_points_df.columns)
        .agg(density.alias("density"))
        .select(*keys, "point_no", x.alias("x"), "density")
    )
