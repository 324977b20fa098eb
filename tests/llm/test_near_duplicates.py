import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.alignment import alignment_similarity
from postlens.llm.components import connected_components
from postlens.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postlens.sources.small import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_ids,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def reference_similarity(left, right):
    lcs_row = np.zeros(len(right) + 1, int)
    for symbol in left:
        lcs_row[1:] = np.maximum.accumulate(
            np.maximum(lcs_row[1:], lcs_row[:-1] + (right == symbol))
        )
    return lcs_row[-1] / (len(left) + len(right) - lcs_row[-1])


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_clusters(rows):
    words = {doc_id: re.findall(r"[^\W_]+", text.lower()) for doc_id, text in rows}
    shingles = {
        doc_id: [hash(tuple(doc[i : i + 5])) for i in range(max(len(doc) - 4, 1))]
        for doc_id, doc in words.items()
    }
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    candidates = (
        pair
        for pair in combinations(words, 2)
        if not shingle_sets[pair[0]].isdisjoint(shingle_sets[pair[1]])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if reference_similarity(shingles[a], np.array(shingles[b])) >= 0.8
    ]
    return reference_connected_components(words, edges)


def apply_random_edits(rng, items, n_edits, make_item):
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items))
        items[pos : pos + rng.randrange(3)] = [
            make_item() for _ in range(rng.randint(1, 2))
        ]
    return items


@pytest.mark.parametrize("n_symbols", [2, 5, 1_000])
def test_banded_alignment_matches_full_dp_table(monkeypatch, n_symbols):
    monkeypatch.setattr("postlens.llm.alignment._ROWS_AT_ONCE", 7)
    rng = random.Random(n_symbols)
    for _ in range(300):
        original = rng.choices(range(n_symbols), k=rng.randint(1, 120))
        truncated = original[rng.randrange(len(original) // 4 + 1) :]
        edited = np.array(
            apply_random_edits(
                rng, truncated, rng.randrange(12), lambda: rng.randrange(n_symbols)
            )
        )
        threshold = rng.choice((0.5, 0.8, 1.0))
        expected = reference_similarity(original, edited)
        for pair in ((np.array(original), edited), (edited, np.array(original))):
            assert alignment_similarity(*pair, threshold) == (
                expected if expected >= threshold else None
            )


def test_minhash_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, n_samples=200)
    words = [f"w{i}" for i in range(300)]
    texts = [words, words[:-10], words[::-1], words + words[:1] * 3_000]
    baseline, *variants = map(
        minhash.buckets, minhash.shingles(pa.array([" ".join(text) for text in texts]))
    )
    truncated_sim, reversed_sim, repeated_sim = (
        np.mean(baseline == variant) for variant in variants
    )
    assert truncated_sim > 0.75 and reversed_sim == 0 and repeated_sim < 0.02


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges + edges[:5], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_clusters_match_all_pairs_alignment_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("postlens.llm.near_duplicates.BLOCK_TEXTS", 8)
    monkeypatch.setattr("postlens.llm.near_duplicates.FIRST_PARTNERS", 1)
    rng, texts = random.Random(1), []
    shared_prefix = generate_random_words(rng, 150)
    texts.append(shared_prefix)
    for _ in range(12):
        original = shared_prefix + generate_random_words(rng, 45)
        texts += [
            apply_random_edits(
                rng,
                original,
                rng.randrange(5),
                lambda: generate_random_words(rng, 1)[0],
            )
            for _ in range(6)
        ]
    texts += [texts[1][100:] + texts[1][:100], texts[2], generate_random_words(rng, 3)]
    rows = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    expected = reference_duplicate_clusters(rows)
    assert 12 < len(set(expected.values())) < 40
    assert (
        dict(
            cluster_near_duplicates(documents(spark, rows))
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    near_duplicate = (9, f"A new start. {LONG_TEXT[:-99].upper()} The end.")
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, near_duplicate])
    )
    deduped = drop_near_duplicates(docs)
    assert (
        deduped.columns,
        collect_sorted_ids(deduped.filter("class_id = 'mine'")),
    ) == (docs.columns, [1, 3, 4, 5, 6, 7, None])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_near_duplicates_are_aligned_once(spark, monkeypatch):
    alignment_count = spark.sparkContext.accumulator(0)

    def alignment_spy(*args):
        alignment_count.add(1)
        return alignment_similarity(*args)

    monkeypatch.setattr(
        "postlens.llm.near_duplicates.alignment_similarity", alignment_spy
    )
    text = " ".join(generate_random_words(random.Random(3), 100))
    clusters = cluster_near_duplicates(
        documents(spark, [(1, text), (2, f"{text} kalo")] * 200)
    )
    assert (sorted(clusters.collect()), alignment_count.value) == (
        [(1, 1, 200), (2, 1, 200)],
        1,
    )


def test_query_matches_all_pairs_alignment(spark, sample_dir):
    expected = reference_duplicate_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    )
    assert sorted(queries.duplicate_classes(spark, sample_dir).collect()) == [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in sorted(expected.items())
    ]
