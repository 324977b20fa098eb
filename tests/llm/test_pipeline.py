import random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from postlens.llm.tables import TABLES
from postlens.sources.small import create_local_df
from postlens.sources.tables import write_table
from tests.llm.support import (
    documents,
    collect_sorted_ids,
    generate_random_words,
    with_conflicting_columns,
)

CLEAN, TOXIC = range(40), range(100, 112)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus with documents for each filter stage to drop; 'groxka' is a placeholder toxic word."""
    rng = random.Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))

    def generate_text(n_words):
        return " ".join(generate_random_words(rng, n_words)) + "."

    texts, benchmark_text = {
        doc_id: generate_text(90) for doc_id in CLEAN
    }, generate_text(20)
    texts |= {
        doc_id: f"{generate_text(40)} Su groxka! {generate_text(40)}"
        for doc_id in TOXIC
    }
    texts |= {
        200: None,
        201: "",
        202: "1 2 3",
        300: texts[0],
        301: f"{texts[1]} Kalo.",
        400: f"{generate_text(50)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx") for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*CLEAN[:30], *TOXIC[:10])
    ]
    write_table(documents(spark, rows + rows[2:4]), data_dir, "documents")
    write_table(create_local_df(spark, labels, TABLES["labels"]), data_dir, "labels")
    write_table(
        create_local_df(spark, [("1", benchmark_text)], TABLES["benchmark"]),
        data_dir,
        "benchmark",
    )
    return data_dir


def test_stages_drop_expected_documents_and_pack_clean_documents(spark, corpus, output):
    packed_df = corpus_pipeline.run(spark, corpus, output)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        filtered_df = spark.read.parquet(f"{output}/{name}.parquet")
        assert (
            filtered_df.schema == docs.schema and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_ids.append(
            set(collect_sorted_ids(docs)) - set(collect_sorted_ids(filtered_df))
        )
        docs = filtered_df
    assert dropped_ids == [{200, 201, 202}, set(TOXIC), {300, 301}, {400}]
    assert collect_sorted_ids(packed_df) == list(CLEAN)


def test_language_filter_drops_unknown_languages_and_keeps_short_texts(spark, corpus):
    # The three languages and the random-letter text are synthetic.
    rng = random.Random(1)
    syllables_by_lang = {
        "open": ("ka", "lo", "mi", "ne", "su"),
        "closed": ("akl", "olm", "imn", "ens"),
    }

    def generate_text(n_words, syllables):
        return " ".join(generate_random_words(rng, n_words, syllables))

    valid_rows = [
        (generate_text(n_words, syllables_by_lang[lang]), lang)
        for lang in syllables_by_lang
        for n_words in [60] * 10
    ]
    valid_rows += [
        (generate_text(n_words, syllables_by_lang[lang]), None)
        for lang in syllables_by_lang
        for n_words in (1, 3, 500)
    ] + [("Kaloz", None)]
    unknown_lang_rows = [
        (generate_text(60, ("ka", "tri", "po", "vel", "du")), None),
        (generate_text(60, ascii_lowercase), None),
    ]
    docs = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(valid_rows + unknown_lang_rows)],
    )
    assert collect_sorted_ids(
        corpus_pipeline.filter_languages(spark, docs, corpus)
    ) == list(range(len(valid_rows)))


def test_all_stages_handle_empty_input_with_extra_columns(spark, corpus):
    docs = with_conflicting_columns(documents(spark, []))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus)
        assert result.isEmpty() and (
            name == "packing" or result.columns == docs.columns
        )
