import random
import re

import pytest

from postlens.llm import queries, statements
from postlens.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from postlens.sources.small import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, index_by_key, query_rows


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_query_matches_reference_sql_without_python_udfs(
    spark, sample_dir, corpus_db, capsys
):
    hits = queries.benchmark_hits(spark, sample_dir)
    expected = query_rows(corpus_db, statements.BENCHMARK_HITS_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(hits, expected)
    hits.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|SortMergeJoin", plan
    )


@pytest.mark.parametrize("limit", [2**20, 1_000])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("postlens.llm.decontamination.BROADCAST_BYTES", limit)
    rng = random.Random(0)
    items = {
        item_id: rng.choices("abcde", k=size)
        for item_id, size in zip(range(7, 14), (0, 2, 3, 4, 4, 9, 12))
    }
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(40)]
    docs = documents(
        spark, [(i, ", ".join(words).upper()) for i, words in enumerate(texts)]
    )
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    actual = index_by_key(find_contamination(docs, benchmark_df, 4), "doc_id")
    ngrams = [
        (str(item_id), item[i : i + 4])
        for item_id, item in items.items()
        if item
        for i in range(max(len(item) - 3, 1))
    ]
    for doc_id, words in enumerate(texts):
        hits = [
            (item_id, i, len(g))
            for item_id, g in ngrams
            for i in range(len(words))
            if words[i : i + len(g)] == g
        ]
        covered = sorted(
            {pos for _, start, width in hits for pos in range(start, start + width)}
        )
        row = actual[doc_id]
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == covered
        assert (row["n_words"], row["n_hit"]) == (len(words), len(covered))
        assert row["item_ids"] == sorted({item_id for item_id, _, _ in hits})


def test_lowercases_only_ascii_letters(spark):
    docs = documents(spark, [(1, "L'éTé"), (2, "L'ÉTÉ"), (3, "l été")])
    assert collect_sorted_ids(
        drop_contaminated(docs, benchmark(spark, [(1, "l été")]))
    ) == [2, 3]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    edge_case_items = [
        (1, None),
        (2, "?"),
        (None, "TWICE"),
        *[(3, LONG_TEXT[-300:])] * 2,
    ]
    items = with_conflicting_columns(benchmark(spark, edge_case_items))
    actual = find_contamination(docs, items)
    assert collect_sorted_ids(actual) == [1, 2, 3, 4, 5, 6, 7, 8, None]
    assert {row.doc_id: row.item_ids for row in actual.collect() if row.n_hit} == {
        6: ["3"],
        7: [""],
        8: [""],
    }
    filtered = drop_contaminated(docs, items)
    assert (filtered.columns, collect_sorted_ids(filtered.filter("row = 'mine'"))) == (
        docs.columns,
        [1, 2, 3, 4, 5, None],
    )

    cleaned = cut_contaminated_spans(docs, items)
    assert (cleaned.columns, collect_sorted_ids(cleaned)) == (
        docs.columns,
        collect_sorted_ids(docs),
    )
    texts = dict(cleaned.select("doc_id", "text").collect())
    assert (texts[1], texts[3], texts[7], texts[None]) == (
        None,
        " \n\t?! ",
        "said over",
        "nobody's text",
    )
    assert (
        LONG_TEXT.startswith(texts[6]) and 280 < len(LONG_TEXT) - len(texts[6]) <= 300
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    assert find_contamination(docs, benchmark(spark, [])).select(
        "n_words", "n_hit"
    ).collect() == [(2, 0)]
    assert drop_contaminated(docs.limit(0), benchmark(spark, [(1, "a")])).count() == 0
