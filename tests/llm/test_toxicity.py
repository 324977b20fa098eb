import math
import random

import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    split_sentences,
)
from postlens.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_ids,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support.tables import index_by_key, read_rows

LABELS = "doc_id long, toxic int"


def generate_document(rng, is_toxic):
    """Return a synthetic document and its toxic sentence (empty if none). Placeholder toxic words start with 'grox'."""
    sentences = [
        " ".join(generate_random_words(rng, 6)) + ". "
        for _ in range(rng.randint(3, 12))
    ]
    toxic_sentence = (
        f"You GROX{generate_random_words(rng, 1)[0]} {generate_random_words(rng, 1)[0]}! "
        if is_toxic
        else ""
    )
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return "Où? " + "".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_document(rng, doc_id % 5 == 0)[0])
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (1, 1),
        (2, 1),
        (7, None),
        (None, 1),
        (100, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_TEXTS), create_local_df(spark, labels, LABELS)
    )


def test_split_sentences_is_lossless():
    sentences, text_indices = split_sentences(
        pa.array(["skipped", "Hi. Pi is 3.14!\nNo? é", "", "x. "])[1:]
    )
    assert sentences.to_pylist() == ["Hi. ", "Pi is 3.14!\n", "No? ", "é", "x. "]
    assert text_indices.tolist() == [0, 0, 0, 0, 2]


def test_model_trained_on_document_labels_locates_toxic_sentences_in_unseen_documents(
    spark, model
):
    rng = random.Random(2)
    cases = [generate_document(rng, doc_id % 2 == 0) for doc_id in range(60)]
    scores_by_id = index_by_key(
        score_toxicity(documents(spark, enumerate(text for text, _ in cases)), model),
        "doc_id",
    )
    for doc_id, (text, toxic_sentence) in enumerate(cases):
        flagged_sentences = [
            text[span["start"] : span["start"] + span["length"]]
            for span in scores_by_id[doc_id]["offences"]
        ]
        assert (scores_by_id[doc_id]["score"] >= 0.5, flagged_sentences) == (
            (True, [toxic_sentence]) if toxic_sentence else (False, [])
        )


def test_long_document_score_is_noisy_or_of_all_sentence_scores(spark, model):
    sentences = ["Kalo mine.\n", "You groxka!\n"]
    docs = documents(
        spark, enumerate([*sentences, sentences[0] * 5_000 + sentences[1]])
    )
    clean_score, toxic_score, document_score = (
        row.score for row in sorted(score_toxicity(docs, model).collect())
    )
    assert document_score == pytest.approx(
        1 - (1 - clean_score) ** 5_000 * (1 - toxic_score)
    )
    assert document_score >= toxic_score > 0.5


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scored_df = score_toxicity(docs, model)
    assert collect_sorted_ids(scored_df) == collect_sorted_ids(docs)
    assert all(
        0 <= row.score <= 1 and (row.doc_id in (1, 2)) == (row.score == 0)
        for row in scored_df.collect()
    )
    filtered_df = drop_toxic(docs.filter("doc_id IS DISTINCT FROM 6"), model)
    assert (filtered_df.columns, filtered_df.filter("score = 'mine'").count()) == (
        docs.columns,
        len(EDGE_CASE_TEXTS) - 1,
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(7, 0)], [(7, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS[6:])
    model = fit_toxicity(docs, create_local_df(spark, labels, LABELS))
    assert model.bias == -math.inf
    assert {row.score for row in score_toxicity(docs, model).collect()} == {0.0}


def test_predicts_base_rate_without_informative_features(spark):
    docs = documents(spark, [(doc_id, "all alike") for doc_id in range(4)])
    model = fit_toxicity(
        docs, create_local_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS)
    )
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([0.25] * 4, abs=0.01)


def test_toxicity_query_meets_holdout_accuracy_threshold(spark, sample_dir):
    scores_by_id = index_by_key(queries.toxicity_scores(spark, sample_dir), "doc_id")
    assert len(scores_by_id) == len(read_rows(sample_dir, "documents"))
    holdout_labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if scores_by_id[label["doc_id"]]["held_out"]
    ]
    assert (
        sum(
            scores_by_id[label["doc_id"]]["predicted"] == label["toxic"]
            for label in holdout_labels
        )
        >= 0.8 * len(holdout_labels)
        > 0
    )
