import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.sharding import (
    compute_minimax_boundaries,
    shard_documents,
    write_shards,
)
from postlens.sources.small import create_local_df
from tests.llm.support import documents, collect_sorted_ids, make_edge_case_documents
from tests.support.tables import index_by_key, read_rows


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, remaining_shards):
        ends = range(start, len(sizes) + 1)
        return (
            sum(sizes[start:])
            if remaining_shards == 1
            else min(
                max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
                for end in ends
            )
        )

    return min_capacity(0, n_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("spread", "heavy", "n_shards"),
    [(2**63, 0, 5), (2**63, 3_000, 8), (40, 0, 3), (40, 0, 1)],
)
def test_boundaries_minimize_max_shard_size(
    spark, monkeypatch, spread, heavy, n_shards
):
    monkeypatch.setattr("postlens.llm.sharding.FAN_OUT_BITS", 2)
    rng = random.Random(n_shards)
    rows = [
        (rng.randrange(-spread, spread), rng.randint(1, 100)) for _ in range(120)
    ] + [(5, 1)] * heavy
    key_sizes, shard_sizes = Counter(), Counter()
    boundaries = compute_minimax_boundaries(
        create_local_df(spark, rows, "key long, size long"), n_shards
    )
    for key, size in rows:
        key_sizes[key] += size
        shard_sizes[sum(key >= boundary for boundary in boundaries)] += size
    assert max(shard_sizes.values()) == min_shard_capacity(
        [key_sizes[key] for key in sorted(key_sizes)], n_shards
    )
    assert len(shard_sizes) == n_shards


def test_written_shards_preserve_edge_case_rows_and_colocate_duplicates(spark, output):
    docs = make_edge_case_documents(spark)
    sharded_df = shard_documents(docs, 3, carry=["text", "key", "size"])
    write_shards(sharded_df, output)
    written_df = spark.read.parquet(output)
    assert sharded_df.columns == ["doc_id", "size", "shard", "slot", "text", "key"]
    assert collect_sorted_ids(written_df) == collect_sorted_ids(docs)
    rows = written_df.collect()
    assert_contiguous_slots(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 1 and row.key == "mine"
        for row in rows
    )
    assert len({row.shard for row in rows if row.doc_id in (7, 8)}) == 1
    assert shard_documents(docs.limit(0), 3).count() == 0


def test_preserves_custom_order_and_leaves_extra_shards_empty(spark):
    docs = documents(spark, [(3, "c"), (None, "n"), (1, "a")])
    assignments = (
        shard_documents(docs, 5, F.col("doc_id"))
        .orderBy("shard")
        .select("doc_id", "shard")
        .collect()
    )
    assert assignments == [(None, 0), (1, 1), (3, 2)]


def test_shard_manifest_has_eight_balanced_shards(spark, sample_dir):
    manifest = index_by_key(queries.shard_manifest(spark, sample_dir), "doc_id")
    shard_sizes = Counter()
    assert_contiguous_slots(manifest.values())
    for doc in read_rows(sample_dir, "documents"):
        row = manifest[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.1 * shard_sizes.total() / 8
