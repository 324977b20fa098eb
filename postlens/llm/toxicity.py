"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence is toxic with probability p = sigmoid(bias + sum of its cue weights), and a document with the noisy-OR
1 - prod(1 - p). Only documents are labelled; fitting the noisy-OR attributes their labels to sentences. Cues are word
and stem (prefix) features. Weights are non-negative, so padding a document with benign text cannot mask toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import (
    GOLDEN,
    Words,
    sizes_to_offsets,
    slice_by_bytes,
    sanitized_text,
)
from postlens.sources.scratch import materialize

STEM_BYTES = range(3, 13)
THRESHOLD = 0.5
# Critical value for a cue's likelihood-ratio statistic: the 99th percentile of chi-squared with one degree of freedom.
MIN_ASSOCIATION = 6.63
# Initialize weights above zero; at zero, the gradients of rare cues are too small to overcome the L1 penalty.
_INITIAL_WEIGHT = 0.3
_PREFILTER_SHIFT = np.uint64(44)
_SCORE_SCHEMA = "score double, n_sentences long, offences array<struct<start: long, length: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, their weights, and the bias (the log-odds of a sentence without cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into sentences and return them with the index of each sentence's source text.

    A sentence ends with a newline or with the space after ``.``, ``!`` or ``?``. No characters are dropped.
    """
    contiguous_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "")
    offsets = sizes_to_offsets(pc.binary_length(contiguous_texts).to_numpy())
    data = np.frombuffer(contiguous_texts.buffers()[2], np.uint8, offsets[-1])
    terminators = np.flatnonzero(
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[offsets] = is_boundary[
        terminators[data[terminators + 1] == ord(" ")] + 2
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    sentences = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), contiguous_texts.buffers()[2]
    )
    return sentences, np.searchsorted(offsets, boundaries[:-1], "right") - 1


def _extract_features(sentences: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sentence indices, feature hashes), first for whole words and then for each stem length."""
    words = Words.of(sentences)
    sentence_idx = words.owners()
    starts = words.starts
    lengths = words.lengths
    yield sentence_idx, words.hashes()
    stem_hashes = words.read(starts, STEM_BYTES[0] - 1) * GOLDEN
    for stem_length in STEM_BYTES:
        eligible_idx = np.flatnonzero(lengths >= stem_length)
        sentence_idx = sentence_idx[eligible_idx]
        starts = starts[eligible_idx]
        lengths = lengths[eligible_idx]
        stem_hashes = (
            stem_hashes[eligible_idx] + words.data[starts + stem_length - 1]
        ) * GOLDEN
        yield sentence_idx, stem_hashes


def _find_cues(sentences: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and the index into ``cues`` for every cue occurrence."""
    prefilter = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
    prefilter[cues >> _PREFILTER_SHIFT] = True
    matches = []
    for sentence_idx, hashes in _extract_features(sentences):
        candidates = np.flatnonzero(
            prefilter[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        cue_idx = np.searchsorted(cues, hashes[candidates], "right") - 1
        matches.append(
            np.stack([sentence_idx[candidates], cue_idx])[
                :, cues[cue_idx] == hashes[candidates]
            ]
        )
    return tuple(np.concatenate(matches, axis=1))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            sentences, doc_idx = split_sentences(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].to_numpy()
            for sentence_idx, hashes in _extract_features(sentences):
                pairs = pa.table(
                    {"cue": hashes.view(np.int64), "doc": doc_idx[sentence_idx]}
                )
                distinct_pairs = pairs.group_by(
                    ["cue", "doc"], use_threads=False
                ).aggregate([])
                distinct_pairs = distinct_pairs.append_column(
                    "toxic", pa.array(labels[distinct_pairs["doc"].to_numpy()])
                )
                counts = distinct_pairs.group_by("cue", use_threads=False).aggregate(
                    [("toxic", "sum"), ("toxic", "count")]
                )
                yield from counts.select(
                    ["cue", "toxic_sum", "toxic_count"]
                ).to_batches()


def _select_cues(examples: DataFrame, toxic_rate: float, max_cues: int) -> np.ndarray:
    """Select the words and stems significantly associated with toxic documents, using a likelihood-ratio test (G-test)."""
    partial_counts = examples.mapInArrow(
        _count_features, "cue long, toxic_sum long, toxic_count long"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic_sum").alias("toxic"), F.sum("toxic_count").alias("total")
    )
    toxic = F.col("toxic")
    non_toxic = F.col("total") - F.col("toxic")
    total = F.col("total")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.ln(observed / (total * expected_rate))
        ).otherwise(0.0)

    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(
        non_toxic, 1 - toxic_rate
    )
    significant_cues = counts.filter(
        (toxic > total * toxic_rate) & (toxic >= 2) & (g_statistic > MIN_ASSOCIATION)
    )
    top_cues = (
        significant_cues.orderBy(g_statistic.desc(), "cue").select("cue").take(max_cues)
    )
    return np.sort(np.array([row.cue for row in top_cues], np.int64).view(np.uint64))


def _collect_bags(examples: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect each example's label, sentence count and cue occurrences to the driver in a deterministic order."""

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            sentences, doc_idx = split_sentences(chunk["text"])
            sentence_idx, cue_idx = _find_cues(sentences, cues)
            order = np.lexsort((cue_idx, sentence_idx))
            sentence_idx = sentence_idx[order]
            cue_idx = cue_idx[order]
            doc_offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
            list_offsets = pa.array(
                np.searchsorted(sentence_idx, doc_offsets), pa.int32()
            )
            sentence_lists = pa.ListArray.from_arrays(
                list_offsets,
                (sentence_idx - doc_offsets[doc_idx[sentence_idx]]).astype(np.int32),
            )
            cue_lists = pa.ListArray.from_arrays(list_offsets, cue_idx.astype(np.int32))
            columns = [
                chunk["draw"],
                chunk["toxic"],
                np.diff(doc_offsets),
                sentence_lists,
                cue_lists,
            ]
            yield pa.record_batch(columns, ["draw", "toxic", "size", "sentence", "cue"])

    schema = "draw long, toxic int, size long, sentence array<int>, cue array<int>"
    return (
        examples.mapInArrow(build_bags, schema)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Minimise the negative log-likelihood with an L1 ``penalty`` on the weights, using projected Adam."""
    is_toxic = bags["toxic"].to_numpy() == 1
    bag_sizes = bags["size"].to_numpy()
    doc_offsets = sizes_to_offsets(bag_sizes)
    cue_idx = pc.list_flatten(bags["cue"]).to_numpy()
    positions = (
        doc_offsets[pc.list_parent_indices(bags["cue"]).to_numpy()]
        + pc.list_flatten(bags["sentence"]).to_numpy()
    )
    matched_sentences, sentence_idx = np.unique(positions, return_inverse=True)
    doc_idx = np.searchsorted(doc_offsets, matched_sentences, "right") - 1
    n_unmatched = bag_sizes - np.bincount(doc_idx, minlength=len(bag_sizes))

    params = np.append(
        np.full(n_cues, _INITIAL_WEIGHT), np.log(is_toxic.sum() / bag_sizes.sum())
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        bias = params[-1]
        logits = bias + np.bincount(
            sentence_idx, params[cue_idx], len(matched_sentences)
        )
        hazard = np.bincount(
            doc_idx, np.logaddexp(0, logits), len(bag_sizes)
        ) + n_unmatched * np.logaddexp(0, bias)
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[doc_idx] * _sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ n_unmatched * _sigmoid(bias)
        gradient = np.append(
            np.bincount(cue_idx, logit_grad[sentence_idx], n_cues) + penalty, bias_grad
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = 0.3 * min(1, 2 * (1 - step / steps))
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 5_000,
    penalty: float = 0.25,
    steps: int = 500,
) -> ToxicityModel:
    """Fit a sentence-level model on ``docs`` (doc_id, text) from document-level ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled documents are sampled by hash. Spark selects the ``max_cues`` most significant
    cues and locates their occurrences; only those positions are collected to the driver to fit the weights.
    Null labels, null ids and empty texts are skipped. Documents are deduplicated by id and count as toxic if any of
    their labels is toxic. If either class has no examples, the model scores every document 0.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(doc_labels.orderBy("draw").limit(max_examples))
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter(F.col("text") != "")
    )
    deduplicated_docs = labelled_docs.groupBy("draw", "toxic").agg(
        F.max("text").alias("text")
    )
    examples = materialize(deduplicated_docs.select("draw", "toxic", sanitized_text()))
    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0.0, 1.0):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    cues = _select_cues(examples, toxic_rate, max_cues)
    weights, bias = _fit_noisy_or(
        _collect_bags(examples, cues), len(cues), penalty, steps
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    sentences, doc_idx = split_sentences(texts)
    sentence_idx, cue_idx = _find_cues(sentences, model.cues)
    hazards = np.logaddexp(
        0, model.bias + np.bincount(sentence_idx, model.weights[cue_idx], len(doc_idx))
    )
    doc_scores = -np.expm1(-np.bincount(doc_idx, hazards, len(texts)).astype(float))
    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    flagged = np.flatnonzero(
        (doc_scores[doc_idx] >= THRESHOLD)
        & (sentence_scores >= np.minimum(max_scores, THRESHOLD)[doc_idx])
    )

    doc_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    char_offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
    spans = [
        char_offsets[flagged] - char_offsets[doc_offsets[doc_idx[flagged]]],
        np.diff(char_offsets)[flagged],
        sentence_scores[flagged],
    ]
    offences = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(flagged, doc_offsets), pa.int32()),
        pa.StructArray.from_arrays(spans, ["start", "length", "score"]),
    )
    return pa.StructArray.from_arrays(
        [doc_scores, np.diff(doc_offsets), offences],
        ["score", "n_sentences", "offences"],
    )


def predict_toxicity(model: ToxicityModel) -> Column:
    """Return a (score, n_sentences, offences) struct for the ``text`` column; see :func:`score_toxicity`."""

    @F.arrow_udf(_SCORE_SCHEMA)
    def noisy_or(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[row_slice], model)
                for row_slice in slice_by_bytes(texts)
            ]
        )

    return noisy_or(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one (doc_id, score, n_sentences, offences) row per row of ``docs``, based only on its full ``text``.

    For documents scoring at least 0.5, ``offences`` lists the flagged sentences as (start, length, score), with
    zero-based character offsets. These are the sentences scoring at least 0.5 or, if there are none, the top-scoring
    sentence and any ties. Null and empty texts have no sentences and score 0. Duplicate rows and null ids are scored
    like any other row; other columns are ignored.
    """
    return docs.select("doc_id", predict_toxicity(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(predict_toxicity(model)["score"] < threshold)
