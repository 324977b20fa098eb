"""One-sample and Welch t-tests with confidence intervals, for any number of segments at once.

A test needs only the count, mean and variance of its groups. The builders here are aggregates that return a *contrast*:
a struct of ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``estimate``, ``std_error``, ``dof``, ``null_value`` and
``one_sided``. Several contrasts can share one ``agg``; :func:`with_test_results` then computes the test results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import sample_variance
from postlens.functions.student_t import critical_value, upper_tail

ALPHA = 0.05
NEGLIGIBLE_P_VALUE = 1e-12


def _contrast(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def one_sample_contrast(
    values: Column, benchmark: float, one_sided: bool = False
) -> Column:
    """Contrast the mean of ``values`` with a benchmark. The one-sided alternative is that the mean is greater."""
    n = F.count(values)
    return _contrast(
        n_a=n,
        n_b=F.lit(None).cast("bigint"),
        mean_a=F.avg(values),
        mean_b=F.lit(None).cast("double"),
        estimate=F.avg(values),
        std_error=F.sqrt(F.try_divide(sample_variance(values), n)),
        dof=n - 1.0,
        null_value=F.lit(float(benchmark)),
        one_sided=F.lit(one_sided),
    )


def welch_contrast(
    values: Column, in_group_a: Column, in_group_b: Column, one_sided: bool = False
) -> Column:
    """Contrast two group means without assuming equal variances. The one-sided alternative is ``mean_a > mean_b``."""
    a = F.when(in_group_a, values)
    b = F.when(in_group_b, values)
    n_a, n_b = F.count(a), F.count(b)
    se_sq_a = F.try_divide(sample_variance(a), n_a)
    se_sq_b = F.try_divide(sample_variance(b), n_b)
    return _contrast(
        n_a=n_a,
        n_b=n_b,
        mean_a=F.avg(a),
        mean_b=F.avg(b),
        estimate=F.avg(a) - F.avg(b),
        std_error=F.sqrt(se_sq_a + se_sq_b),
        dof=F.try_divide(
            (se_sq_a + se_sq_b) ** 2,
            F.try_divide(se_sq_a**2, n_a - 1) + F.try_divide(se_sq_b**2, n_b - 1),
        ),
        null_value=F.lit(0.0),
        one_sided=F.lit(one_sided),
    )


def compute_contrast_by_segment(
    df: DataFrame, segment_cols: list[str], contrast: Column
) -> DataFrame:
    """Aggregate ``contrast`` per segment and flatten its fields into columns."""
    return (
        df.groupBy(*segment_cols)
        .agg(contrast.alias("contrast"))
        .select(*segment_cols, "contrast.*")
    )


def with_test_results(contrasts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``t_stat``, ``p_value``, ``ci_low``, ``ci_high`` and ``reject`` to a DataFrame of flattened contrasts.

    For a one-sided test ``ci_low`` is the one-sided bound at level 1 - alpha. If the standard error is zero or null,
    these columns and ``dof`` are null.
    """
    if not 0 < alpha < 0.5:
        raise ValueError(
            f"The significance level must lie strictly between 0 and 0.5, not {alpha}"
        )
    estimate, std_error, t, dof, one_sided = map(
        F.col, ("estimate", "std_error", "t_stat", "dof", "one_sided")
    )
    n_tails = F.when(one_sided, 1).otherwise(2)
    p_value = n_tails * upper_tail(F.when(one_sided, t).otherwise(F.abs(t)), dof)
    margin = std_error * critical_value(alpha / n_tails, dof)
    t_stats = contrasts.withColumns(
        {
            "t_stat": F.try_divide(estimate - F.col("null_value"), std_error),
            "dof": F.when(std_error > 0, dof),
        }
    )
    return t_stats.withColumns(
        {
            "p_value": F.when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value),
            "ci_low": estimate - margin,
            "ci_high": estimate + margin,
            "reject": p_value < alpha,
        }
    )
