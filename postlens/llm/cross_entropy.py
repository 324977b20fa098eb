"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One bigram model is fitted on the target documents and one on the whole corpus. To be comparable, they share a
vocabulary and smoothing, and the corpus counts are scaled to the size of the target. With counts c over N tokens
and V ids, P(w) = (c(w) + 1) / (N + V) and P(w | v) = (c(v w) + prior * P(w)) / (c(v) + prior).

Bigram counts grow with the corpus and are never collected. Documents are grouped into chunks, and bigrams into shards.
Each chunk sends its partial counts to the matching shards and receives the totals over all chunks. With many chunks,
tree aggregation keeps task size bounded regardless of corpus size or bigram skew.

The vocabulary also grows with the corpus. Only the most frequent words are sent to every task; each chunk looks up the
ids and counts of its rare words with a join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import (
    GOLDEN,
    Words,
    sizes_to_offsets,
    slice_by_bytes,
    sanitized_text,
)
from postlens.operators.relational import with_rank
from postlens.sources.scratch import materialize

CHUNK_BYTES = 3 * 2**20
# Approximate number of senders aggregated per task. Their messages total roughly the size of CHUNKS_PER_TASK chunks.
FAN_IN = 1024
CHUNKS_PER_TASK = 3
_END_OF_TEXT = 0
# Both ids of a bigram are packed into one signed 64-bit key.
_ID_BITS = 31
_CHUNK_SCHEMA = "doc_ids array<long>, is_target array<boolean>, lengths array<long>, tokens binary, rare binary"
_MESSAGE_SCHEMA = "shard long, sender long, packed binary"
_SCORE_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double"


def _pack(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress equal-length arrays of mostly small integers."""
    values = np.concatenate(arrays, dtype="<i8", casting="unsafe")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: pa.Scalar, n_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(byte_planes), axis=1).view("<i8").reshape(n_rows, -1)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Yield (rows, token hashes, tokens per text) for each chunk, with an end-of-text token appended to each text."""
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], CHUNK_BYTES)
    ):
        words = Words.of(rows["text"], with_symbols=True)
        tokens = np.insert(words.hashes().view(np.int64), words.first[1:], _END_OF_TEXT)
        yield rows, pa.array(tokens).dictionary_encode(), np.diff(words.first) + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, tokens, lengths in _tokenize_batches(batches):
        codes = tokens.indices.to_numpy()
        n_distinct = len(tokens.dictionary)
        in_target = np.repeat(rows["is_target"].to_numpy(zero_copy_only=False), lengths)
        counts = [
            np.bincount(codes[in_target], minlength=n_distinct),
            np.bincount(codes, minlength=n_distinct),
        ]
        yield pa.record_batch(
            [tokens.dictionary, *counts], ["word", "target", "background"]
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Shared vocabulary and unigram counts of the target and background models.

    ``words`` holds the sorted hashes of the frequent words, indexed by id, and ``counts`` has one row per model. The
    next id is the out-of-vocabulary (OOV) id, which has no hash and uses the last column of ``counts``. Higher ids
    belong to the ``rare`` words (word, id, target, background), if any. ``sizes`` holds each model's total token count.
    """

    words: np.ndarray
    counts: np.ndarray
    rare: DataFrame | None
    n_ids: int
    sizes: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, max_words: int, min_count: int) -> "_Vocabulary":
        partial_counts = texts.mapInArrow(
            _count_words, "word long, target long, background long"
        )
        models = ("target", "background")
        in_vocab = F.col("target") >= min_count
        counts = materialize(
            partial_counts.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in models)
            )
        )
        sum_cols = [*models, *(F.when(~in_vocab, F.col(name)) for name in models)]
        n_words, *totals = counts.agg(
            F.count_if(in_vocab), *(F.coalesce(F.sum(c), F.lit(0)) for c in sum_cols)
        ).first()
        if n_words.bit_length() > _ID_BITS:
            raise ValueError(
                f"The ids of {n_words:,} words do not fit in {_ID_BITS} bits"
            )
        token_totals, oov_counts = np.reshape(totals, (2, 2))
        frequent, rare = counts.filter(in_vocab), None
        if n_words > max_words:
            is_rare = F.col("background") <= _get_cutoff_count(frequent, max_words)
            frequent, rare = frequent.filter(~is_rare), frequent.filter(is_rare)
        frequent_table = frequent.toArrow().sort_by("word")
        if rare is not None:
            rare = with_rank(rare, "id", ["word"]).withColumn(
                "id", F.col("id") + len(frequent_table)
            )
        unigram_counts = np.column_stack(
            [np.stack([frequent_table[name].to_numpy() for name in models]), oov_counts]
        )
        return cls(
            frequent_table["word"].to_numpy(),
            unigram_counts,
            rare,
            n_words + 1,
            token_totals,
        )


def _get_cutoff_count(counts: DataFrame, n_words: int) -> int:
    """Return the background count of the most frequent word outside the top ``n_words``."""
    histogram = (
        counts.groupBy("background")
        .count()
        .orderBy(F.desc("background"))
        .limit(n_words + 1)
        .toArrow()
    )
    return histogram["background"][
        np.searchsorted(np.cumsum(histogram["count"].to_numpy()), n_words, "right")
    ].as_py()


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode the corpus as chunks of token ids, materialized so that chunk ids are stable across task retries.

    The ``rare`` column holds the sorted ids of each chunk's rare words and their counts in both models.
    """
    words = vocabulary.words
    has_rare = vocabulary.rare is not None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded_words = np.append(words, 0)
        for rows, tokens, lengths in _tokenize_batches(batches):
            hashes = tokens.dictionary.to_numpy()
            positions = np.searchsorted(words, hashes)
            ids = np.where(padded_words[positions] == hashes, positions, len(words))
            pending = np.flatnonzero((ids == len(words)) & has_rare)
            ids[pending] += 1 + np.arange(len(pending))
            columns = (hashes[pending], rows["doc_id"], rows["is_target"], lengths)
            lists = [
                pa.ListArray.from_arrays([0, len(column)], column) for column in columns
            ]
            packed = [[_pack(ids[tokens.indices.to_numpy()])], [_pack(np.empty(0))]]
            yield pa.record_batch(
                [*lists, *packed],
                ["pending", "doc_ids", "is_target", "lengths", "tokens", "rare"],
            )

    encoded = texts.mapInArrow(encode_batches, f"pending array<long>, {_CHUNK_SCHEMA}")
    chunks = materialize(encoded.withColumn("chunk", F.monotonically_increasing_id()))
    return (
        _resolve_rare_token_ids(chunks, vocabulary.rare, len(words))
        if has_rare
        else chunks.drop("pending")
    )


def _resolve_rare_token_ids(
    chunks: DataFrame, rare_words: DataFrame, oov_id: int
) -> DataFrame:
    """Replace placeholder ids above ``oov_id``, which index each chunk's ``pending`` hashes, with vocabulary ids.

    Each word is looked up once per chunk and frequent words are excluded, so the join has no hot keys.
    """

    def resolve_chunk(row: pa.Table, matches: pa.Table) -> pa.Table:
        matches = matches.sort_by("id")
        resolved_ids = np.full(len(row["pending"][0]), oov_id)
        resolved_ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
        (ids,) = _unpack(row["tokens"][0], 1)
        is_pending = ids > oov_id
        ids[is_pending] = resolved_ids[ids[is_pending] - oov_id - 1]
        counts = _pack(
            *(matches[name].to_numpy() for name in ("id", "target", "background"))
        )
        passthrough_cols = {
            name: row[name] for name in ("chunk", "doc_ids", "is_target", "lengths")
        }
        return pa.table({**passthrough_cols, "tokens": [_pack(ids)], "rare": [counts]})

    lookups = chunks.select(
        F.col("chunk").alias("sender"), F.posexplode("pending").alias("place", "word")
    )
    matched_words = lookups.join(rare_words.hint("merge"), "word").drop("word")
    cogrouped = chunks.groupBy("chunk").cogroup(matched_words.groupBy("sender"))
    return materialize(
        cogrouped.applyInArrow(resolve_chunk, f"chunk long, {_CHUNK_SCHEMA}")
    )


class _Chunk:
    """A chunk's tokens, with its distinct bigrams hashed to sorted, evenly distributed ``keys`` below 2 ** key_bits."""

    def __init__(self, row: pa.RecordBatch | pa.Table, key_bits: int):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.in_target = np.repeat(
            row["is_target"][0].values.to_numpy(zero_copy_only=False), self.lengths
        )
        (self.ids,) = _unpack(row["tokens"][0], 1)
        bigrams = ((np.roll(self.ids, 1) << key_bits // 2) | self.ids).view(np.uint64)
        hashes = (bigrams * GOLDEN & np.uint64(2**key_bits - 1)).view(np.int64)
        self.keys, self.bigram = np.unique(hashes, return_inverse=True)


def _build_shard_messages(
    sender: int, keys: np.ndarray, counts: Sequence[np.ndarray], shard_bits: int
) -> pa.Table:
    """Partition sorted ``keys`` and their counts into one message per shard of 2 ** shard_bits keys."""
    shard_ids = keys >> shard_bits
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    parts = map(slice, starts, [*starts[1:], None])
    packed = [
        _pack(np.diff(keys[part], prepend=0), *(row[part] for row in counts))
        for part in parts
    ]
    return pa.table(
        {
            "shard": shard_ids[starts],
            "sender": np.full(len(starts), sender),
            "packed": packed,
        }
    )


def _concat_replies(replies: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_unpack(packed, 2) for packed in replies.sort_by("shard")["packed"]], axis=1
    )


class _ShardCounts:
    """Distinct ``keys`` and summed ``counts`` for a group of messages sent to one shard."""

    def __init__(self, messages: pa.Table):
        parts = [_unpack(packed, 3) for packed in messages["packed"]]
        self.messages = messages
        self.keys, key_indices = np.unique(
            np.concatenate([np.cumsum(part[0]) for part in parts]), return_inverse=True
        )
        self.counts = [
            np.bincount(key_indices, np.concatenate([part[model] for part in parts]))
            for model in (1, 2)
        ]
        self.asked = np.split(
            key_indices, sizes_to_offsets([part.shape[1] for part in parts])[1:-1]
        )

    def pass_on(self, shard_bits: int) -> pa.Table:
        return _build_shard_messages(
            self.messages["group"][0].as_py(), self.keys, self.counts, shard_bits
        )

    def reply(self, parent_replies: pa.Table | None = None) -> pa.Table:
        totals = (
            self.counts if parent_replies is None else _concat_replies(parent_replies)
        )
        packed = [
            _pack(*(row[key_indices] for row in totals)) for key_indices in self.asked
        ]
        return self.messages.select(["shard", "sender"]).append_column(
            "packed", pa.array(packed)
        )


def _all_reduce_counts(
    build_messages: Callable[[int], DataFrame], n_senders: int, sender_bits: int
) -> DataFrame:
    """Reply to each message with its keys' totals across all senders; ``parent`` identifies the source shard.

    ``build_messages`` partitions the senders' keys from shards of ``sender_bits`` bits into messages for finer shards.
    """
    n_groups = max(ceil(n_senders / FAN_IN), 1)
    shard_bits = max(
        sender_bits - (n_senders // (n_groups * CHUNKS_PER_TASK)).bit_length(), 0
    )
    group_id = F.pmod(F.xxhash64("sender"), F.lit(n_groups))
    grouped = (
        build_messages(shard_bits)
        .withColumn("group", group_id)
        .groupBy("shard", "group")
    )

    def forward_counts(next_bits: int) -> DataFrame:
        return grouped.applyInArrow(
            lambda messages: _ShardCounts(messages).pass_on(next_bits), _MESSAGE_SCHEMA
        )

    if n_groups == 1:
        replies = grouped.applyInArrow(
            lambda messages: _ShardCounts(messages).reply(), _MESSAGE_SCHEMA
        )
    else:
        cogrouped = grouped.cogroup(
            _all_reduce_counts(forward_counts, n_groups, shard_bits).groupBy(
                "parent", "sender"
            )
        )
        replies = cogrouped.applyInArrow(
            lambda messages, totals: _ShardCounts(messages).reply(totals),
            _MESSAGE_SCHEMA,
        )
    return replies.withColumn("parent", F.shiftright("shard", sender_bits - shard_bits))


def _aggregate_bigram_counts(chunks: DataFrame, key_bits: int) -> DataFrame:
    """Return corpus-wide (target, background) counts of each chunk's bigrams, by chunk (``sender``) and shard."""

    def build_messages(shard_bits: int) -> DataFrame:
        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[index : index + 1]
                for batch in batches
                for index in range(len(batch))
            ):
                chunk = _Chunk(row, key_bits)
                counts = [
                    np.bincount(chunk.bigram, weights)
                    for weights in (chunk.in_target, None)
                ]
                yield from _build_shard_messages(
                    row["chunk"][0].as_py(), chunk.keys, counts, shard_bits
                ).to_batches()

        return chunks.drop("doc_ids").mapInArrow(count_bigrams, _MESSAGE_SCHEMA)

    return _all_reduce_counts(build_messages, chunks.count(), key_bits)


def _count_within_document(doc_index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the within-document frequency of each element of ``values``."""
    codes = (
        pa.array(doc_index * (values.max() + 1) + values)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes)[codes]


def _lookup_word_counts(
    ids: np.ndarray, frequent: np.ndarray, rare: np.ndarray
) -> np.ndarray:
    """Look up each model's counts for ``ids``. The first row of ``rare`` lists the ids not covered by ``frequent``."""
    counts = frequent.take(ids, axis=1, mode="clip")
    rare_positions = np.flatnonzero(ids >= frequent.shape[1])
    counts[:, rare_positions] = rare[1:, np.searchsorted(rare[0], ids[rare_positions])]
    return counts


def _score_chunk(
    row: pa.Table,
    replies: pa.Table,
    frequent: np.ndarray,
    sizes: np.ndarray,
    n_ids: int,
    key_bits: int,
    prior: float,
) -> pa.Table:
    chunk = _Chunk(row, key_bits)
    bigram_counts = _concat_replies(replies)
    doc_index = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
    word_tf = _count_within_document(doc_index, chunk.ids)
    bigram_tf = _count_within_document(doc_index, chunk.bigram)
    word_counts = _lookup_word_counts(chunk.ids, frequent, _unpack(row["rare"][0], 3))
    losses = []
    for model, in_model in enumerate((chunk.in_target, True)):
        scale = sizes[0] / max(sizes[model], 1)
        unigrams = scale * (word_counts[model] - word_tf * in_model)
        bigrams = scale * (bigram_counts[model][chunk.bigram] - bigram_tf * in_model)
        p_unigram = (unigrams + 1) / (
            scale * (sizes[model] - chunk.lengths[doc_index] * in_model) + n_ids
        )
        contexts = np.roll(unigrams, 1)
        offsets = sizes_to_offsets(chunk.lengths)
        contexts[offsets[:-1]] = unigrams[offsets[1:] - 1]
        losses.append(
            np.bincount(
                doc_index, np.log2((contexts + prior) / (bigrams + prior * p_unigram))
            )
            / chunk.lengths
        )
    columns = [
        row["doc_ids"][0].values,
        row["is_target"][0].values,
        chunk.lengths - 1,
        *losses,
    ]
    return pa.table(
        columns, ["doc_id", "is_target", "n_tokens", "target_loss", "background_loss"]
    )


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    max_words: int = 1_000_000,
    min_count: int = 2,
    prior: float = 500.0,
) -> DataFrame:
    """Return (doc_id, is_target, n_tokens, target_loss, background_loss, score) for each row of ``docs``.

    Losses are in bits per token over the full text, including the end-of-text token. ``score`` is the target loss minus
    the background loss, so lower means more similar to the target. Scoring is leave-one-out: a document's own counts
    are excluded from the models, so target documents get no advantage.

    Tokens are lowercased words and runs of punctuation. The vocabulary is uncapped and contains every token that occurs
    at least ``min_count`` times in the target; all others share one OOV id. At most ``max_words`` entries are held in
    memory and the rest are joined, which affects performance but not scores.

    Null or empty text is scored on the end-of-text token alone. A null ``is_target`` is treated as false, and with no
    target documents every score is 0. Duplicate rows and rows with null ids are counted and scored like any other.
    Other columns are ignored.
    """
    if prior <= 0 or min_count < 1 or not 0 <= max_words < 2**31 - 1:
        raise ValueError(
            "The prior and the least count must be positive, and word ids must fit in 31 bits"
        )
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    texts = docs.select(F.col("doc_id").cast("long"), target_flag, sanitized_text())
    vocabulary = _Vocabulary.learn(texts, max_words, min_count)
    key_bits = 2 * (vocabulary.n_ids - 1).bit_length()
    unigram_stats = vocabulary.counts, vocabulary.sizes, vocabulary.n_ids
    chunks = _encode(texts, vocabulary)
    cogrouped = chunks.groupBy("chunk").cogroup(
        _aggregate_bigram_counts(chunks, key_bits).groupBy("sender")
    )
    losses = cogrouped.applyInArrow(
        lambda row, replies: _score_chunk(
            row, replies, *unigram_stats, key_bits, prior
        ),
        _SCORE_SCHEMA,
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
