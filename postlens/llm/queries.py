"""Queries that apply the corpus operators to the standard tables. Every query takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.chat import render_per_participant
from postlens.llm.cross_entropy import cross_entropy_difference
from postlens.llm.decontamination import find_contamination
from postlens.llm.language import fit_languages, identify_languages
from postlens.llm.near_duplicates import cluster_near_duplicates
from postlens.llm.packing import ids_checksum, pack_documents
from postlens.llm.search import find_nearest_vectors, quantize
from postlens.llm.sharding import shard_documents
from postlens.llm.tables import load
from postlens.llm.tokenizer import Tokenizer
from postlens.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from postlens.sources.small import materialize_with_join_hint


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Labels for a fifth of the ids are held out."""
    docs = load(spark, data_dir, "documents", spread=True)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_sentences", "offences"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the placement of each piece."""
    docs = load(spark, data_dir, "documents", spread=True)
    pieces = pack_documents(
        docs, Tokenizer.from_file(tokenizer_path), carry=[ids_checksum()]
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, keeping identical texts together.

    Byte-balanced boundaries are recomputed when the shard count changes, so ``grown_shard`` is null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = shard_documents(load(spark, data_dir, "documents"), 8, carry=[checksum])
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out from training."""
    docs = load(spark, data_dir, "documents", spread=True)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def domain_relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using documents labelled high quality as the target domain."""
    high_quality = (
        load(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id", "quality")
        .distinct()
    )
    docs = load(spark, data_dir, "documents", spread=True).join(
        materialize_with_join_hint(high_quality), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("quality").isNotNull())


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark text and a digest of the matched item ids."""
    hits = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the one to keep."""
    clusters = cluster_near_duplicates(load(spark, data_dir, "documents", spread=True))
    return clusters.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("keep")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantized inner product."""
    vectors = quantize(load(spark, data_dir, "embeddings"))
    return find_nearest_vectors(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's point of view, as text with the spans to train on."""
    return render_per_participant(load(spark, data_dir, "conversations")).drop(
        "messages"
    )
