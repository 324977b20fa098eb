"""General-purpose reshaping, join and ranking operations that handle data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postlens.schemas import INT
from postlens.sources.scratch import materialize
from postlens.sources.small import create_local_df

# Each key's rows are spread across this many salts, one per bit of the bitmask that tracks the salts in use.
NUM_SALTS = 64


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters or branches.

    The optimizer inlines a projected expression into every filter it pushes down. It does not inline generator
    output, so the columns are produced by a generator that yields exactly one row.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values)),
    )


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``right_df`` to ``rows`` on ``keys``. Null keys match each other, as they do in ``groupBy``."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _with_salt(rows: DataFrame, salt_columns: Sequence[Column | str]) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_on_salt(
    salted_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    exploded_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    replicated_df = exploded_df.filter(F.getbit("_salts", "_salt") == 1).drop("_salts")
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_salted(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_null_safe`, with salting to handle skewed keys in ``rows`` and a ``right_df`` of any size.

    Rows are shuffled by join key and a salt hashed from ``salt_columns``, which should vary within a group. Right-side
    rows are replicated only for the salts their key uses, so rare keys cost no more than in a regular join.
    """
    salted_df = _with_salt(rows, salt_columns)
    right_with_salts_df = join_null_safe(
        salted_df.groupBy(*keys).agg(_salt_bitmask()), right_df, keys
    )
    return _join_on_salt(salted_df, right_with_salts_df, keys, how)


def join_broadcast_or_salted(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_null_safe` to a ``right_df`` materialized by ``pin``: broadcast if small, otherwise salted.

    The salts in use are materialized so that chaining these joins does not double the query plan at every step.
    Streams cannot be scanned in advance, so they are not salted; the micro-batch size bounds a hot key's rows per task.
    """
    if right_df.isLocal() or rows.isStreaming:
        return join_null_safe(
            rows, F.broadcast(right_df) if right_df.isLocal() else right_df, keys, how
        )
    salted_df = _with_salt(rows, rows.columns)
    right_with_salts_df = materialize(
        join_null_safe(salted_df.groupBy(*keys).agg(_salt_bitmask()), right_df, keys)
    )
    return _join_on_salt(salted_df, right_with_salts_df.hint("merge"), keys, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    having: Column | None = None,
    **summaries: Column,
) -> DataFrame:
    """Add named group aggregates to each row, salting as in :func:`join_salted` so that no task gets a whole group.

    If ``having`` is given, only groups whose aggregates satisfy it are kept.
    """
    salted_df = _with_salt(rows, salt_columns)
    aggregated_df = salted_df.groupBy(*keys).agg(
        _salt_bitmask(), *(expr.alias(name) for name, expr in summaries.items())
    )
    return _join_on_salt(
        salted_df,
        aggregated_df if having is None else aggregated_df.filter(having),
        keys,
        "inner",
    )


def with_total(
    counts: DataFrame, keys: Sequence[str], count_column: str, fixed_keys: bool = False
) -> DataFrame:
    """Add ``total``, the group sum of ``count_column``, without shuffling a whole group to one task as a window would.

    Set ``fixed_keys`` when the keys are a small set defined in code, such as column names, to broadcast the totals.
    """
    totals = counts.groupBy(*keys).agg(F.sum(count_column).alias("total"))
    if not keys:
        return counts.withColumn("total", totals.scalar())
    return join_null_safe(counts, F.broadcast(totals) if fixed_keys else totals, keys)


def newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with any named ``summaries`` aggregated over all of the key's rows.

    Using an aggregation reduces hot keys map-side, before the shuffle.
    """
    other_columns = [
        name for name in rows.columns if name not in (*keys, *order, *summaries)
    ]
    latest_row = F.max(F.struct(*order, *other_columns)).alias("_last")
    aggregated_df = rows.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in summaries.items())
    )
    return aggregated_df.select(*keys, "_last.*", *summaries)


def with_rank(
    rows: DataFrame,
    rank_column: str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based row number within groups of any size, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Materializing the result keeps the
    partitions stable, so only their sizes need to be combined to convert local row numbers into global ones.
    An ungrouped local DataFrame is numbered on the driver.
    """
    if rows.isLocal() and not keys:
        return top(rows, rows.count(), rank_column, order).select(
            *rows.columns, F.col(rank_column).cast("bigint")
        )
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_columns = {
        "_part": F.spark_partition_id(),
        "_no": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_columns))
    partition_stats_df = numbered_df.groupBy(*keys, "_part").agg(
        F.count("*").alias("_size"), F.max("_no").alias("_last_no")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets_df = partition_stats_df.select(
        *keys, "_part", (last_rank - F.col("_last_no")).alias("_shift")
    )
    joined_df = join_null_safe(
        numbered_df, offsets_df if keys else F.broadcast(offsets_df), [*keys, "_part"]
    )
    return joined_df.select(
        *rows.columns, (F.col("_no") + F.col("_shift")).alias(rank_column)
    )


def top(
    rows: DataFrame, limit: int, rank_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` as a local DataFrame, with a one-based ``rank_column`` prepended."""
    ranked_rows = (
        (rank, *row)
        for rank, row in enumerate(rows.orderBy(*order).take(limit), start=1)
    )
    return create_local_df(
        rows.sparkSession,
        ranked_rows,
        StructType([StructField(rank_column, INT), *rows.schema]),
    )
