"""Schemas and loader for the standard corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.sources.tables import read_parquet, repartition_to_cores, table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``.

    Set ``spread`` to repartition across the available cores when per-row processing is expensive.
    """
    df = read_parquet(
        spark,
        table_path(data_dir, name),
        StructType.fromDDL(TABLES[name]),
        f"{name} table",
    )
    return repartition_to_cores(df) if spread else df
