"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the standard tables. All stages except the last filter rows without modifying them. Nulls, duplicate
rows and extra columns are handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.decontamination import drop_contaminated
from postlens.llm.language import (
    FOREIGN_BITS_PER_BYTE,
    fit_languages,
    filter_by_language,
)
from postlens.llm.near_duplicates import drop_near_duplicates
from postlens.llm.packing import ids_checksum, pack_documents
from postlens.llm.tables import load
from postlens.llm.tokenizer import Tokenizer
from postlens.llm.toxicity import drop_toxic, fit_toxicity
from postlens.sources.scratch import new_output_folder
from postlens.sources.tables import table_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it, since batches use off-heap memory."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the labelled documents.

    Drops documents that contain no letters, match several languages equally, or match none of them well.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language(
        docs, fit_languages(docs), max_bits_per_byte=FOREIGN_BITS_PER_BYTE
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(
        docs,
        fit_toxicity(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, returning one row per chunk with its token ids."""
    _limit_arrow_batch_size(spark)
    return pack_documents(
        docs, Tokenizer.from_file(), carry=[ids_checksum(), "token_ids"]
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's result is written under ``output`` (by default a new directory in the shared folder) and read back.
    Existing tables are never overwritten.
    """
    output_dir = output or new_output_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = spark.read.parquet(table_path(output_dir, name))
    return docs
