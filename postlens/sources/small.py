"""Size-checked helpers for small data. All driver collects and broadcasts go through this module."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.sources.scratch import materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
BROADCAST_IDS = 1_000_000


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return None if there are more than ``max_rows``."""
    head = rows.take(max_rows + 1)
    return head if len(head) <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect data that must be small, such as model parameters. Raise a ``ValueError`` if it exceeds ``max_rows``."""
    collected = collect_if_small(rows, max_rows)
    if collected is None:
        raise ValueError(f"There are more than {max_rows:,} {description}")
    return collected


def _to_arrow(rows: Sequence[Sequence], column_names: Sequence[str]) -> pa.Table:
    return pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(list(rows), struct_type.names), struct_type)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table. If it is within the broadcast limits, return a local DataFrame instead."""
    materialized_df = materialize(rows)
    collected = collect_if_small(materialized_df, BROADCAST_ROWS)
    if collected is not None:
        arrow_table = _to_arrow(collected, rows.columns)
        if arrow_table.nbytes <= BROADCAST_BYTES:
            return rows.sparkSession.createDataFrame(
                arrow_table, materialized_df.schema
            )
    return materialized_df


def materialize_with_join_hint(ids_df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame and add a broadcast or sort-merge join hint based on its row count."""
    materialized_df = materialize(ids_df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_IDS
        else materialized_df.hint("merge")
    )
