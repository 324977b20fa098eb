"""Split a stored table into deliveries so that an incremental job can replay its history in batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.files import exists, join_path
from postlens.sources.scratch import create_scratch_folder

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[str]:
    """Distribute the rows, unchanged, round-robin across ``num_deliveries`` scratch folders in a single pass.

    Returns the folder paths.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    assigned_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_deliveries
    )
    assigned_df.write.mode("append").partitionBy("delivery").parquet(folder)
    paths = [
        join_path(folder, f"delivery={delivery_no}")
        for delivery_no in range(num_deliveries)
    ]
    for path in paths:
        if not exists(spark, path):
            df.limit(0).write.parquet(path)
    return paths
