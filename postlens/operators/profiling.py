"""Data profiling statistics. Each function scans the table once, regardless of the number of columns."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.numbers import finite, is_finite, has_variation
from postlens.operators.relational import with_rank, with_total
from postlens.sources.small import create_local_df

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
DISTINCT_SKETCH_BITS = 14


def summarize_columns(
    rows: DataFrame, columns: Iterable[str], **metrics: Callable[[str], Column]
) -> DataFrame:
    """Return one summary row per column, even for an empty table. Each metric maps a column name to an aggregate."""
    summaries = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(agg_fn(column).alias(name) for name, agg_fn in metrics.items())
        )
        for column in columns
    )
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def add_missing_column_summaries(
    summaries: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row with ``count_columns`` set to 0 for each column missing from ``summaries`` because it had no values."""
    columns_df = create_local_df(
        summaries.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(summaries, "column_name", "left").fillna(
        0, list(count_columns)
    )


def overview(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type and counts of present and missing values."""
    dtypes = dict(rows.dtypes)

    def count_present(name: str) -> Column:
        return F.count(finite(name) if dtypes[name] == "double" else name)

    return summarize_columns(
        rows,
        columns,
        column_no=lambda name: F.lit(columns.index(name) + 1),
        data_type=lambda name: F.lit(dtypes[name]),
        n_present=count_present,
        n_missing=lambda name: F.count("*") - count_present(name),
    )


def count_null_patterns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by null pattern, a string with one character per column: '1' if null, otherwise '0'."""
    pattern = F.concat(
        *(F.when(F.isnull(name), "1").otherwise("0") for name in columns)
    )
    counts = rows.groupBy(pattern.alias("pattern")).agg(
        F.count("*").alias("n_postings")
    )
    return with_total(counts, [], "n_postings").select(
        "pattern",
        F.regexp_count("pattern", F.lit("1")).alias("n_null_columns"),
        "n_postings",
        (F.col("n_postings") / F.col("total")).alias("share"),
    )


def unpivot_values(
    rows: DataFrame,
    columns: Sequence[str],
    variable: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into (column name, value) rows, dropping null values."""
    return rows.unpivot([], list(columns), variable, value).filter(F.isnotnull(value))


def value_counts(
    rows: DataFrame, columns: Sequence[str], value: str = "value"
) -> DataFrame:
    """Count the postings for each distinct non-null value in each column."""
    unpivoted_df = unpivot_values(rows, columns, value=value)
    return unpivoted_df.groupBy("column_name", value).agg(
        F.count("*").alias("n_postings")
    )


def rank_value_counts(
    rows: DataFrame, columns: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return :func:`value_counts` with ``freq_rank``, which ranks each column's values by descending frequency."""
    return with_rank(
        value_counts(rows, columns, value),
        "freq_rank",
        [F.desc("n_postings"), value],
        ["column_name"],
    )


def category_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with each category's percentage of its column's non-null values."""
    counts = with_total(
        value_counts(rows, columns, "category"),
        ["column_name"],
        "n_postings",
        fixed_keys=True,
    )
    return counts.withColumn(
        "percent", 100 * F.col("n_postings") / F.col("total")
    ).drop("total")


def describe_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, exact distinct count and mode, breaking ties by the smallest value."""
    summaries = (
        value_counts(rows, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_postings").alias("n"),
            F.count("*").alias("n_distinct"),
            F.min_by("value", F.struct(-F.col("n_postings"), "value")).alias(
                "top_value"
            ),
            F.max("n_postings").alias("top_count"),
        )
    )
    return add_missing_column_summaries(summaries, columns, ["n", "n_distinct"])


def estimate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count without shuffling the values."""

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first because the HyperLogLog sketch ignores empty strings.
        hashes = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, DISTINCT_SKETCH_BITS))

    return summarize_columns(
        rows, columns, n_values=F.count, n_distinct=estimate_cardinality
    )


def compute_crosstabs(rows: DataFrame, **charts: tuple[Column, Column]) -> DataFrame:
    """Cross-tabulate each named (row, column) pair, returning cell counts and row percentages."""
    cells = (
        F.struct(
            F.lit(chart).alias("chart"),
            row.alias("row_value"),
            column.alias("column_value"),
        )
        for chart, (row, column) in charts.items()
    )
    pairs_df = rows.select(F.inline(F.array(*cells))).dropna()
    counts = pairs_df.groupBy(*pairs_df.columns).agg(F.count("*").alias("n_postings"))
    percent = F.bround(100 * F.col("n_postings") / F.col("total"), 1)
    return (
        with_total(counts, ["chart", "row_value"], "n_postings")
        .withColumn("percent", percent)
        .drop("total")
    )


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both values are finite."""

    def summarize_pair(a: str, b: str) -> Column:
        both_finite = is_finite(a) & is_finite(b)
        x = F.when(both_finite, F.col(a))
        y = F.when(both_finite, F.col(b))
        coefficient = (
            F.lit(1.0)
            if a == b
            else F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        )
        return F.struct(
            F.count(x).alias("n_pairs"),
            F.when(has_variation(x) & has_variation(y), coefficient).alias(
                "correlation"
            ),
        )

    summaries = {
        frozenset(pair): summarize_pair(*pair)
        for pair in combinations_with_replacement(columns, 2)
    }
    cells = (
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            summaries[frozenset((a, b))].alias("summary"),
        )
        for a, b in product(columns, repeat=2)
    )
    matrix_df = rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix_df.select("column_a", "column_b", "summary.*")
