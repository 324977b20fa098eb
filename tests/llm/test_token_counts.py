import os
import random

import pytest

from postlens.llm.token_counts import (
    EDITS_TYPE,
    apply_edit_log,
    apply_edits,
    index_tokens,
)
from postlens.llm.tokenizer import Tokenizer
from postlens.sources.small import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Fragments whose tokenization depends on the adjacent text.
FRAGMENTS = (
    "the",
    " ",
    "  ",
    "\n",
    "\n\n",
    "'",
    "s",
    "ll",
    "12",
    ".",
    "é",
    "日本",
    " ",
    "ing ",
    "\x1c",
)


def random_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def edited(text, edits):
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_incremental_counts_match_full_retokenization(spark, tokenizer, plain_ids):
    rng = random.Random(0)
    texts = [random_text(rng, 300) for _ in range(400)]
    indexed_df = index_tokens(documents(spark, enumerate(texts)), tokenizer)
    for _ in range(2):
        sizes = (0, 2, 5, 400)
        edits = [
            [
                (
                    rng.randint(0, len(text)),
                    rng.choice(sizes),
                    random_text(rng, rng.choice(sizes)),
                )
                for _ in range(6)
            ]
            for text in texts
        ]
        edits_df = spark.createDataFrame(
            list(enumerate(edits)), f"doc_id long, edits {EDITS_TYPE}"
        )
        indexed_df = apply_edits(indexed_df.join(edits_df, "doc_id"), tokenizer)
        previous_texts, texts = texts, list(map(edited, texts, edits))
    for row, old_text, new_text in zip(
        sorted(indexed_df.collect()), previous_texts, texts, strict=True
    ):
        assert (row.text, row.n_tokens) == (new_text, len(plain_ids(new_text)))
        assert row.token_change == len(plain_ids(new_text)) - len(plain_ids(old_text))


def test_apply_edits_handles_edge_cases_with_bounded_reencoding(
    spark, tokenizer, plain_ids
):
    indexed_df = with_conflicting_columns(
        index_tokens(make_edge_case_documents(spark), tokenizer)
    )
    edits_sql = "array(NULL, (NULL, 1, 'x'), (-5, 7, NULL), (99999999, NULL, ' end'))"
    result = apply_edits(
        indexed_df.selectExpr("*", f"CAST({edits_sql} AS {EDITS_TYPE}) AS edits"),
        tokenizer,
    )
    assert collect_sorted_ids(result) == collect_sorted_ids(indexed_df)
    for row in result.collect():
        expected = (dict(EDGE_CASE_TEXTS)[row.doc_id] or "")[2:] + " end"
        assert (row.text, row.n_tokens) == (expected, len(plain_ids(expected)))
        assert row.reencoded_chars < 300 < len(LONG_TEXT)
    assert index_tokens(documents(spark, []), tokenizer).count() == 0


def test_edit_log_is_applied_in_order_across_batches(spark, tokenizer, plain_ids):
    indexed_df = index_tokens(
        documents(spark, [(1, "one"), (2, "two"), (3, "three"), (None, "none")]),
        tokenizer,
    )
    entries = [(1, edit_no, 0, 0, f"{edit_no} ") for edit_no in (2, 1, 3, 3)]
    entries += [(2, 1, 0, 1, "T"), (9, 1, 0, 0, "x"), (None, 1, 0, 1, "")]
    log_df = create_local_df(
        spark,
        entries,
        "doc_id long, edit_no long, start long, length long, replacement string",
    )
    rows = apply_edit_log(indexed_df, log_df, tokenizer, edits_at_once=2).collect()
    assert sorted(row.text for row in rows) == ["3 2 1 one", "Two", "none", "three"]
    assert all(row.n_tokens == len(plain_ids(row.text)) for row in rows)
    assert apply_edit_log(indexed_df, log_df.limit(0), tokenizer).count() == 4


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        index_tokens(
            documents(spark, []),
            Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"),
        )
