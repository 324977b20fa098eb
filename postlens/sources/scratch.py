"""Store intermediate results on shared cluster storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import make_temporary_folder, join_path

log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is also where Spark then keeps its checkpoints.

    Only a session on a single machine may go without the setting; it gets a folder that lasts until it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = Path(tempfile.gettempdir(), f"postlens-{uuid.uuid4().hex}").as_uri()
        make_temporary_folder(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _new_path(spark: SparkSession, prefix: str) -> str:
    return join_path(
        get_checkpoint_folder(spark), f"postlens/{prefix}-{uuid.uuid4().hex}"
    )


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, persistent output path for a query that has no output location of its own."""
    folder = _new_path(spark, prefix)
    log.info("Writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    folder = _new_path(spark, "scratch")
    make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike a cache, this survives executor loss. Unlike an RDD checkpoint, it allows downstream column pruning and gives
    the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
