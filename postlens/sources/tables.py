"""Read and write Parquet and CSV tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postlens.schemas import TABLES, TEXT, require_columns
from postlens.sources.files import (
    copy_file,
    exists,
    is_folder,
    is_same_path,
    list_names,
    join_path,
    require_path,
)
from postlens.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, name: str, prefix: str | None = None) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet", prefix)


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``. Set ``spread`` to repartition it for per-row parsing."""
    df = read_parquet(spark, table_path(data_dir, name), TABLES[name], f"{name} table")
    return repartition_to_cores(df) if spread else df


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition by the first column to one partition per core, if at least half the cores would otherwise be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, rows.columns[0])
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, what: str = "input table"
) -> DataFrame:
    """Read a Parquet table and cast it to ``schema``. Raise a clear error if the table or a column is missing."""
    require_path(spark, path, what)
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return (
        df
        if df.schema == schema
        else df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name. Empty fields become null; malformed numbers raise an error.

    Multiline values make files non-splittable, so a large table should be supplied as many files. Posting files
    exported by other tools have no ``posting_id``, so one is generated for each row.
    """
    require_path(spark, path, "CSV table")
    options = {**CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}
    header = spark.read.options(**options).csv(path).columns
    read_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, TEXT)
            for name in header
        ]
    )
    df = spark.read.options(**options).schema(read_schema).csv(path)
    require_columns(df, (name for name in schema.names if name != "posting_id"), path)
    if "posting_id" in schema.names and "posting_id" not in header:
        df = materialize(df.withColumn("posting_id", F.monotonically_increasing_id()))
    return df.select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV if ``path`` ends in ``.csv`` and Parquet otherwise."""
    reader = read_csv if path.rstrip("/").endswith(".csv") else read_parquet
    return reader(spark, path, schema)


def get_overwrite_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``. Raise if the existing contents are not a table.

    Partitioned output is rebalanced first, which coalesces small partitions into fewer files and splits large ones.
    """
    spark = rows.sparkSession
    if not exists(spark, join_path(path, "_SUCCESS")):
        unexpected = [
            name
            for name in list_names(spark, path)
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected:
            raise FileExistsError(
                f"Refusing to replace {path}: {unexpected[0]} is not part of a written table"
            )
    output_df = (
        rows.hint("rebalance", *map(F.col, partition_by)) if partition_by else rows
    )
    return (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    prefix: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``[prefix_]name.parquet`` to ``folder`` in overwrite mode and return the written table."""
    path = table_path(folder, name, prefix)
    get_overwrite_writer(rows, path, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    prefix: str | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``[prefix_]name.csv`` to ``folder`` in overwrite mode and return its path."""
    path = join_path(folder, f"{name}.csv", prefix)
    get_overwrite_writer(rows, path, partition_by).options(**CSV_DIALECT).csv(path)
    return path


def copy_output(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy a file, table or folder.

    Tables are rewritten through Spark, so large ones are copied in parallel and no stale part files remain from a
    previous copy.
    """
    if is_same_path(spark, source, target):
        raise ValueError(f"Cannot copy {source} onto itself")
    if not is_folder(spark, source):
        copy_file(spark, source, target)
    elif list_names(spark, source, "part-*.parquet"):
        get_overwrite_writer(spark.read.parquet(source), target).parquet(target)
    elif list_names(spark, source, "part-*.txt"):
        get_overwrite_writer(spark.read.text(source), target).text(target)
    else:
        for name in list_names(spark, source):
            copy_output(spark, join_path(source, name), join_path(target, name))
