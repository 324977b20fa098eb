"""Near-duplicate detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each text is represented as a sequence of word shingles, labelled with their occurrence index. For each of several hash
functions, the shingles with the smallest hashes are sampled and kept in text order. Texts with an identical sample
share a bucket, which is likely only if they are similar in both content and order.

Buckets are never expanded into all pairs. Exact duplicates are collapsed first. Every bucket member is then aligned
with the bucket's shortest text (the pivot), which resolves a group of near duplicates at linear cost. Buckets that
still span several clusters are searched block by block using a similarity upper bound with no false negatives. Each
round verifies a limited number of candidates per text, until no cross-cluster candidate pair remains unverified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.alignment import alignment_similarity
from postlens.llm.components import connected_components
from postlens.llm.words import GOLDEN, Words, mix64, slice_by_bytes, sanitized_text
from postlens.operators.relational import join_salted, with_group_aggregates
from postlens.sources.scratch import materialize
from postlens.sources.small import materialize_with_join_hint

BLOCK_TEXTS = 1024
FIRST_PARTNERS, PARTNER_GROWTH = 4, 16
PARITY_BITS = 2048
_HASHES_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and hashing.

    Texts with similarity s share a bucket with a probability of about 1 - (1 - s ** sample_size) ** n_samples or more.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sample_size: int = 4
    n_samples: int = 24

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sample_size, self.n_samples) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes must be positive"
            )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes. A text shorter than a shingle gets one hash, or none if it has no words."""
        words = Words.of(texts)
        pad_positions = np.repeat(words.first[1:], self.shingle_words)
        word_hashes = np.insert(words.hashes(), pad_positions, 0)
        shingle_hashes = np.zeros(len(word_hashes) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            shingle_hashes = (
                shingle_hashes * GOLDEN
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        shingle_hashes = mix64(shingle_hashes)
        starts = words.first[:-1] + self.shingle_words * np.arange(len(texts))
        for start, n_words in zip(starts.tolist(), np.diff(words.first).tolist()):
            yield shingle_hashes[
                start : start + max(n_words - self.shingle_words + 1, min(n_words, 1))
            ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket hash per ordered sample of ``shingles``, which must not be empty."""
        order = np.argsort(shingles, kind="stable")
        sorted_shingles = shingles[order]
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = np.arange(len(order)) - np.searchsorted(
            sorted_shingles, sorted_shingles
        )
        labelled = mix64(shingles + occurrence * GOLDEN)
        seeds = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN
        ) | np.uint64(1)
        size = min(self.sample_size, len(order))
        step = _HASHES_PER_BATCH // len(order) + 1
        sample_indices = [
            np.sort(
                np.argpartition(seeds[start : start + step, None] * labelled, size - 1)[
                    :, :size
                ]
            )
            for start in range(0, self.n_samples, step)
        ]
        for sampled in shingles[np.concatenate(sample_indices)].T:
            seeds = seeds * GOLDEN + sampled
        return seeds.view(np.int64)


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return (doc_id, digest, size, buckets) for each text. Texts with the same words have the same digest."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            digests, sizes, buckets = [], [], []
            for text, shingles in zip(rows["text"], method.shingles(rows["text"])):
                digests.append(
                    xxhash.xxh3_128_digest(
                        shingles if len(shingles) else text.as_buffer()
                    )
                )
                sizes.append(len(shingles))
                buckets.append(method.buckets(shingles) if len(shingles) else None)
            columns = [
                rows["doc_id"],
                digests,
                sizes,
                pa.array(buckets, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "buckets"])

    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, size long, buckets array<long>"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, size, pivot, pivot_size) for buckets with multiple texts; the pivot is the shortest."""
    deduped = sketches.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("all")
    )
    members = deduped.select(F.explode("all").alias("bucket"), "doc_id", "size")
    pivot_order = F.shiftleft("size", 32) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 32
    )
    aggregates = {
        "n_texts": F.count("*"),
        "pivot": F.min_by("doc_id", pivot_order),
        "pivot_size": F.min("size"),
    }
    return with_group_aggregates(
        members, ["bucket"], ["doc_id"], F.col("n_texts") > 1, **aggregates
    ).drop("n_texts")


def _build_shingle_sequences(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return (doc_id, shingles, parity) for each text.

    Each shingle flips one bit of ``parity``, so the Hamming distance is a lower bound on unmatched shingles.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            sequences = [
                shingles.astype("<u4") for shingles in method.shingles(rows["text"])
            ]
            counts = (
                np.bincount(shingles % PARITY_BITS, minlength=PARITY_BITS)
                for shingles in sequences
            )
            columns = [
                [shingles.tobytes() for shingles in sequences],
                [np.packbits(n & 1).tobytes() for n in counts],
            ]
            yield pa.record_batch(
                [rows["doc_id"], *columns], ["doc_id", "shingles", "parity"]
            )

    return texts.mapInArrow(
        encode_batches, "doc_id long, shingles binary, parity binary"
    )


def _build_candidate_sequences(
    texts: DataFrame, shared_buckets: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Run :func:`_build_shingle_sequences` on the texts in ``shared_buckets``.

    The result is deduplicated, since a duplicate row would multiply all of its pairs in later joins.
    """
    ids = materialize_with_join_hint(shared_buckets.select("doc_id").distinct())
    sequences = materialize(
        _build_shingle_sequences(texts.join(ids, "doc_id", "left_semi"), method)
    )
    return (
        sequences
        if sequences.count() == ids.count()
        else materialize(sequences.distinct())
    )


def _verify_pairs(
    pairs: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Align ``pairs`` and return (doc_id, partner, linked). The join is salted because ``partner`` may be skewed."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        decoded = (
            (np.frombuffer(side.as_buffer(), "<u4") for side in pair)
            for pair in zip(left, right)
        )
        return pa.array(
            [alignment_similarity(*pair, threshold) is not None for pair in decoded],
            pa.bool_(),
        )

    partners = sequences.select(
        F.col("doc_id").alias("partner"), F.col("shingles").alias("partner_shingles")
    )
    joined = join_salted(pairs, partners, ["partner"], ["doc_id"]).join(
        sequences, "doc_id"
    )
    return materialize(
        joined.select(
            "doc_id",
            "partner",
            is_similar("shingles", "partner_shingles").alias("linked"),
        )
    )


def _with_class_id(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add ``class_id``, the smallest id in the current connected component of ``node_col``."""
    joined = df.join(roots.toDF(node_col, "class_id"), node_col, "left")
    return joined.withColumn("class_id", F.coalesce("class_id", node_col))


def _build_candidate_blocks(members: DataFrame, sequences: DataFrame) -> DataFrame:
    """Split each bucket into bounded-size blocks that together cover all of its cross-cluster pairs.

    Members outside the bucket's largest cluster are probes, and all members are targets. Both sides are
    hash-partitioned, and every probe partition is paired with every target partition. The largest cluster is never
    compared with itself.
    """
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK_TEXTS).alias("rows"),
        F.ceil(F.sum("count") / BLOCK_TEXTS).alias("columns"),
    )
    unresolved = join_salted(
        members, bucket_stats.filter(F.col("rows") > 0), ["bucket"], ["doc_id"]
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    in_largest = F.col("class_id") == F.col("largest")
    row = F.pmod(F.xxhash64("doc_id"), n_rows)
    column = F.pmod(F.xxhash64("doc_id"), n_columns)

    def tag_cells(cells: Column, is_probe: bool) -> Column:
        return F.transform(
            cells,
            lambda cell: F.struct(cell.alias("cell"), F.lit(is_probe).alias("seeks")),
        )

    target_cells = tag_cells(
        F.sequence(column, column + (n_rows - 1) * n_columns, n_columns), False
    )
    probe_cells = tag_cells(
        F.sequence(row * n_columns, (row + 1) * n_columns - 1), True
    )
    replicated = unresolved.join(sequences.select("doc_id", "parity"), "doc_id").select(
        "*",
        F.inline(
            F.when(in_largest, target_cells).otherwise(
                F.concat(target_cells, probe_cells)
            )
        ),
    )
    member = F.struct(
        "doc_id", "class_id", "size", "seeks", in_largest.alias("settled"), "parity"
    )
    return (
        replicated.groupBy("bucket", "cell")
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _generate_candidate_pairs(
    blocks: DataFrame, threshold: float, max_partners: int
) -> DataFrame:
    """Return (doc_id, partner, has_more) for each probe's top ``max_partners`` cross-cluster candidates per block."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *fields, parity_bytes = batch["members"].values.flatten()
            ids, clusters, sizes, is_probe, in_largest = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            parity = np.frombuffer(
                b"".join(parity_bytes.to_pylist()), np.uint64
            ).reshape(-1, PARITY_BITS // 64)
            offsets = batch["members"].offsets.to_numpy()
            pairs = []
            for block in map(np.arange, offsets[:-1], offsets[1:]):
                targets = block[~is_probe[block]]
                for probe in block[is_probe[block]]:
                    is_canonical = in_largest[targets] | (ids[targets] < ids[probe])
                    ratio = np.minimum(sizes[targets], sizes[probe]) / np.maximum(
                        sizes[targets], sizes[probe]
                    )
                    eligible = targets[
                        is_canonical
                        & (clusters[targets] != clusters[probe])
                        & (ratio >= threshold - _ROUNDING_TOLERANCE)
                    ]
                    unmatched = np.bitwise_count(parity[eligible] ^ parity[probe]).sum(
                        axis=1, dtype=np.int64
                    )
                    total = sizes[eligible] + sizes[probe]
                    upper_bound = (total - unmatched) / (total + unmatched)
                    candidates = np.flatnonzero(
                        upper_bound >= threshold - _ROUNDING_TOLERANCE
                    )
                    partners = ids[eligible[candidates]]
                    for partner in partners[
                        np.lexsort((partners, -upper_bound[candidates]))[:max_partners]
                    ]:
                        pairs.append(
                            (ids[probe], partner, len(candidates) > max_partners)
                        )
                if pairs and (
                    len(pairs) >= BLOCK_TEXTS or block[-1] + 1 == offsets[-1]
                ):
                    yield pa.record_batch(
                        list(map(list, zip(*pairs))), ["doc_id", "partner", "has_more"]
                    )
                    pairs = []

    candidate_pairs = blocks.mapInArrow(
        search_blocks, "doc_id long, partner long, has_more boolean"
    )
    return candidate_pairs.groupBy("doc_id", "partner").agg(
        F.max("has_more").alias("has_more")
    )


def _cluster_buckets(
    shared_buckets: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected components, as (node, root), of all similar pairs of texts that share a bucket."""
    has_similar_size = F.col("pivot_size") >= (threshold - _ROUNDING_TOLERANCE) * F.col(
        "size"
    )
    pivot_pairs = shared_buckets.filter(
        has_similar_size & (F.col("doc_id") != F.col("pivot"))
    )
    checked = _verify_pairs(
        pivot_pairs.select("doc_id", F.col("pivot").alias("partner")).distinct(),
        sequences,
        threshold,
    )
    roots = connected_components(checked.filter("linked").select("doc_id", "partner"))
    max_partners, has_more = FIRST_PARTNERS, True
    while has_more:
        members = _with_class_id(
            shared_buckets.select("bucket", "doc_id", "size"), roots, "doc_id"
        )
        candidates = _generate_candidate_pairs(
            _build_candidate_blocks(members, sequences), threshold, max_partners
        )
        pairs = materialize(candidates.join(checked, ["doc_id", "partner"], "left"))
        is_new = F.col("linked").isNull()
        has_more, has_new = pairs.agg(F.bool_or("has_more"), F.bool_or(is_new)).first()
        if has_new:
            newly_checked = _verify_pairs(
                pairs.filter(is_new).select("doc_id", "partner"), sequences, threshold
            )
            roots = connected_components(
                roots.union(newly_checked.filter("linked").select("doc_id", "partner"))
            )
            checked = checked.union(newly_checked)
        max_partners *= PARTNER_GROWTH
    return roots


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near-duplicate documents and return one row (doc_id, class_id, n_rows) per id in ``docs``.

    ``class_id`` is the smallest id in the cluster, and ``n_rows`` is the number of input rows with that ``doc_id``.

    Two texts are linked if they share a bucket and the fraction of matching columns in their shingle alignment is at
    least ``method.threshold``; clusters are the connected components. Words are lower-cased runs of letters and digits.
    Texts without words are duplicates only if they are identical, and null is treated as empty. Rows with a null id are
    excluded. An id that appears with different texts gets their smallest ``class_id``. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text()).filter(
        F.col("doc_id").isNotNull()
    )
    sketches = materialize(_compute_sketches(texts, method))
    shared_buckets = materialize(_find_shared_buckets(sketches))
    roots = _cluster_buckets(
        shared_buckets,
        _build_candidate_sequences(texts, shared_buckets, method),
        method.threshold,
    )
    digests = sketches.select("doc_id", "digest")
    canonical = _with_class_id(
        digests.groupBy("digest").agg(F.min("doc_id").alias("original")),
        roots,
        "original",
    )
    clustered = join_salted(digests, canonical, ["digest"], ["doc_id"])
    return clustered.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the smallest id from each cluster.

    Clusters come from :func:`cluster_near_duplicates`. Rows with a null id are kept.
    """
    clusters = materialize(cluster_near_duplicates(docs, method))
    is_canonical = F.col("doc_id") == F.col("class_id")
    is_repeated = F.col("n_rows") > 1
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique = rows.join(
        materialize_with_join_hint(
            clusters.filter(~is_canonical | is_repeated).select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )
    repeated = rows.join(
        materialize_with_join_hint(
            clusters.filter(is_canonical & is_repeated).select("doc_id")
        ),
        "doc_id",
        "left_semi",
    )
    deduped = repeated.groupBy("doc_id").agg(
        F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    )
    return unique.union(deduped).select("row.*")
