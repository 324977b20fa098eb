import zlib
from collections import defaultdict

import numpy as np
import pytest

from postlens.llm import queries
from postlens.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support.tables import read_rows


def sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_fit_picks_tightest_window_and_emits_fullest():
    pieces = [Piece(length, None) for length in (5, 7, 2, 6, 4, 1)]
    windows = [
        ([piece.length for piece in content], is_open)
        for content, is_open in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([5, 1], True)]


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, plain_ids):
    docs = make_edge_case_documents(spark).repartition(4, "doc_id")
    pieces = pack_documents(
        docs, tokenizer, sequence_length=64, open_windows=2, merged_windows=3
    ).collect()
    sequence_lengths(pieces, 64)
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in EDGE_CASE_TEXTS:
        expected[doc_id] += [*plain_ids(text), 1]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        actual[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert actual == expected
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
    with pytest.raises(ValueError, match="positive"):
        pack_documents(docs, tokenizer, open_windows=0)


@pytest.mark.parametrize(
    ("n_docs", "expected"), [(5, [1] * 5 + [0] * 11), (4, [1] * 4)]
)
def test_merges_partial_sequences_across_tasks_and_pads_unless_power_of_two(
    spark, tokenizer, n_docs, expected
):
    pieces = pack_documents(
        documents(spark, [(i, "") for i in range(n_docs)], 3),
        tokenizer,
        sequence_length=16,
    )
    (sequence,) = assemble_sequences(pieces, 16).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected
    assert sorted(sequence.doc_ids) == sequence.offsets == list(range(n_docs))


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir, plain_ids):
    ids = {
        doc["doc_id"]: np.array([*plain_ids(doc["text"]), 1], "<u4")
        for doc in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.97 * 2048
