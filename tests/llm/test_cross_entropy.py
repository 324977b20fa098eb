import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.cross_entropy import cross_entropy_difference
from tests.llm.support import (
    documents,
    collect_sorted_ids,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support.tables import index_by_key, read_rows


def compute_reference_losses(texts, is_target, min_count, prior):
    """Compute each text's leave-one-out loss under the target and background bigram models."""
    tokens = [
        [*re.findall(r"\w+|[^\w\s]+", (text or "").lower()), "<end>"] for text in texts
    ]
    target_counts = Counter(
        token for doc, in_target in zip(tokens, is_target) if in_target for token in doc
    )
    vocabulary = {token for token, count in target_counts.items() if count >= min_count}
    ids = [
        [token if token in vocabulary else "<other>" for token in doc] for doc in tokens
    ]
    pairs = [list(zip([doc[-1], *doc], doc)) for doc in ids]

    def compute_loss(i, corpus_indices):
        scale = target_counts.total() / sum(len(ids[j]) for j in corpus_indices)
        unigrams = Counter(word for j in corpus_indices if j != i for word in ids[j])
        bigrams = Counter(pair for j in corpus_indices if j != i for pair in pairs[j])
        p_unigram = {
            w: (scale * unigrams[w] + 1)
            / (scale * unigrams.total() + len(vocabulary) + 1)
            for w in ids[i]
        }
        probs = (
            (scale * bigrams[v, w] + prior * p_unigram[w])
            / (scale * unigrams[v] + prior)
            for v, w in pairs[i]
        )
        return -mean(map(math.log2, probs))

    indices = range(len(texts))
    return [
        (
            compute_loss(i, [j for j in indices if is_target[j]]),
            compute_loss(i, indices),
        )
        for i in indices
    ]


@pytest.mark.parametrize("fan_in", [1_024, 2])
def test_losses_match_reference_for_any_fan_in(spark, monkeypatch, fan_in):
    monkeypatch.setattr("postlens.llm.cross_entropy.CHUNK_BYTES", 900)
    monkeypatch.setattr("postlens.llm.cross_entropy.FAN_IN", fan_in)
    monkeypatch.setattr("postlens.llm.cross_entropy.CHUNKS_PER_TASK", 1)
    rng = random.Random(0)
    texts = [
        " ".join(generate_random_words(rng, rng.randint(1, 40), ("ka", "Lo", "mi,")))
        for _ in range(50)
    ]
    texts += [None, "", texts[0]]
    expected = compute_reference_losses(
        texts, [i % 3 == 0 for i in range(len(texts))], 2, 5.0
    )
    scored = cross_entropy_difference(
        documents(spark, enumerate(texts), 3), F.col("doc_id") % 3 == 0, prior=5.0
    )
    for row, (target, background) in zip(
        sorted(scored.collect()), expected, strict=True
    ):
        assert (row.target_loss, row.background_loss) == pytest.approx(
            (target, background)
        )
        assert row.score == pytest.approx(target - background)


def test_tied_words_beyond_max_words_stay_in_vocabulary(spark):
    texts = ["a a a a b b b c c c", "a b c d"]
    scored = cross_entropy_difference(
        documents(spark, enumerate(texts)), F.col("doc_id") == 0, max_words=2, prior=1.0
    )
    for row, expected in zip(
        sorted(scored.collect()),
        compute_reference_losses(texts, [True, False], 2, 1.0),
        strict=True,
    ):
        assert (row.target_loss, row.background_loss) == pytest.approx(expected)


@pytest.mark.parametrize("max_words", [0, 10])
def test_losses_are_independent_of_max_words(spark, monkeypatch, max_words):
    monkeypatch.setattr("postlens.llm.cross_entropy.CHUNK_BYTES", 900)
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(1, 400)]
    weights = [1 / rank for rank in range(1, 400)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(40)
    ] + [None, "w1", "unseen"]
    expected = compute_reference_losses(
        texts, [i % 3 == 0 for i in range(len(texts))], 2, 5.0
    )
    docs = documents(spark, enumerate(texts)).repartitionByRange(len(texts), "doc_id")
    scored = cross_entropy_difference(
        docs, F.col("doc_id") % 3 == 0, max_words=max_words, prior=5.0
    )
    for row, losses in zip(sorted(scored.collect()), expected, strict=True):
        assert (row.target_loss, row.background_loss) == pytest.approx(losses)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    scored = cross_entropy_difference(docs, F.col("doc_id") > 5)
    assert collect_sorted_ids(scored) == collect_sorted_ids(docs)
    assert all(
        math.isfinite(row.score) and (row.n_tokens == 0) == (row.doc_id in (1, 2))
        for row in scored.collect()
    )
    assert {
        row.score for row in cross_entropy_difference(docs, F.lit(False)).collect()
    } == {0.0}
    assert cross_entropy_difference(docs.limit(0), F.lit(True)).count() == 0


def test_query_scores_high_quality_documents_closer_to_target(spark, sample_dir):
    scored = index_by_key(queries.domain_relevance_scores(spark, sample_dir), "doc_id")
    labels = read_rows(sample_dir, "labels")
    poor, good = (
        mean(
            scored[row["doc_id"]]["score"] for row in labels if row["quality"] == label
        )
        for label in (0, 1)
    )
    assert good < poor
    assert len(scored) == len(read_rows(sample_dir, "documents"))
