import random

import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.language import (
    SuffixAutomaton,
    fit_languages,
    identify_languages,
    filter_by_language,
    encode_letters,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_ids,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support.tables import index_by_key, read_rows

# Two synthetic languages with the same alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "open": ("ka", "lo", "mi", "ne", "su"),
    "closed": ("akl", "olm", "imn", "ens", "usk"),
}


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize("seed", range(4))
def test_phrase_counts_match_naive_substring_search(seed):
    rng = random.Random(seed)
    sample = "".join(rng.choices("abcé", k=1_500)) + "ab" * 150
    texts = [
        "".join(rng.choices("abcéz", k=size)) for size in (1, 5, 255, 256, 3_000)
    ] + [sample * 2, "ab" * 2_000]
    counts = SuffixAutomaton.of(sample.encode()).count_phrases(
        [encode_letters(pa.array(["", *texts]))]
    )
    assert counts.tolist() == [
        0,
        *(
            reference_phrase_count(f"{text} ".encode(), sample.encode())
            for text in texts
        ),
    ]


def test_normalizes_text_to_lowercase_letters_and_single_spaces():
    assert (
        encode_letters(pa.array(["  Él, 42—Da!", "7"])).tobytes().decode()
        == "él da \0\0"
    )


def generate_language_documents(seed, count):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * count
    return [
        (100 + i, " ".join(generate_random_words(rng, 12, SYLLABLES[lang])), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(
            spark,
            [
                *generate_language_documents(1, 30),
                *EDGE_CASE_TEXTS,
                (50, None, "mute"),
                (51, "123", "mute"),
            ],
        ),
        20,
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = generate_language_documents(2, 20)
    rows.append((0, " ".join([rows[0][1]] * 300 + [rows[1][1]] * 900), "closed"))
    actual = index_by_key(
        identify_languages(documents(spark, [row[:2] for row in rows]), model), "doc_id"
    )
    assert list(model) == ["closed", "open"]
    assert all(
        actual[doc_id]["lang_pred"] == lang and actual[doc_id]["score"] > 0.9
        for doc_id, _, lang in rows
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    actual = identify_languages(docs, model)
    assert collect_sorted_ids(actual) == collect_sorted_ids(docs)
    assert collect_sorted_ids(actual.filter("lang_pred = 'und' AND score = 0")) == [
        1,
        2,
        3,
        4,
    ]
    filtered = filter_by_language(docs, model)
    assert (
        filtered.columns,
        collect_sorted_ids(filtered.filter("score = 'mine'")),
    ) == (docs.columns, [5, 6, 7, 7, 8, None])
    assert collect_sorted_ids(
        filter_by_language(
            documents(spark, generate_language_documents(3, 2)), model, ["open"]
        )
    ) == [100, 102]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row[1:3] for row in identify_languages(docs, fit_languages(docs)).collect()
    } == {("a", 0.5)}
    assert fit_languages(docs.limit(0)) == {}
    assert {row.lang_pred for row in identify_languages(docs, {}).collect()} == {"und"}
    assert filter_by_language(docs, {}).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    actual = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    held_out = [
        doc
        for doc in read_rows(sample_dir, "documents")
        if actual[doc["doc_id"]]["held_out"]
    ]
    assert (
        sum(actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
        >= 0.95 * len(held_out)
        > 0
    )
