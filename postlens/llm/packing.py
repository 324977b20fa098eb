"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each task keeps a fixed number of open windows (bins). A piece goes into the fullest window that has room for it; if
none does, the fullest window is emitted and a new one is opened (best fit, as in Csirik and Johnson, 2001). Windows
still open when the tasks finish are repacked across tasks. Only those leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.tokenizer import Tokenizer
from postlens.llm.words import slice_by_bytes, sanitized_text
from postlens.sources.scratch import materialize

ID_BYTES = 4
# A sequence id holds the partition or merge group number in its high 32 bits and a counter in its low 32 bits.
# Merge group counters start at 2**31 to avoid collisions with task counters.
_TASK_SHIFT, _FIRST_MERGED = 32, 2**31
_PIECES_PER_BATCH = 1024
_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """An item to pack that occupies ``length`` positions in a window."""

    length: int
    content: Any


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Pack with best fit, yielding each window's pieces and whether it was still open at the end of the input."""
    windows: list[tuple[int, int, list[Piece]]] = []
    window_ids = count()
    for piece in pieces:
        index = bisect_left(windows, (piece.length,))
        remaining, window_id, items = (
            windows.pop(index)
            if index < len(windows)
            else (capacity, next(window_ids), [])
        )
        items.append(piece)
        if remaining == piece.length:
            yield items, False
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)[2], False
        insort(windows, (remaining - piece.length, window_id, items))
    for _, _, items in windows:
        yield items, True


def _iter_placements(
    windows: Iterable[tuple[list[Piece], bool]], first_id: int
) -> Iterator[tuple[Any, int, int, bool]]:
    """Yield (content, sequence_id, offset, is_leftover) for each piece, numbering sequences from ``first_id``."""
    for sequence_id, (items, is_leftover) in enumerate(windows, first_id):
        for piece, offset in zip(
            items, accumulate((piece.length for piece in items), initial=0)
        ):
            yield piece.content, sequence_id, offset, is_leftover


def _merge_leftovers(
    leftovers: DataFrame, capacity: int, merged_windows: int
) -> DataFrame:
    def repack_group(key: tuple, group: pa.Table) -> pa.Table:
        ordered = group.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        windows = pack_best_fit(
            map(Piece, ordered["length"].to_pylist(), count()), capacity, len(ordered)
        )
        indices, sequence_ids, offsets, _ = zip(
            *_iter_placements(windows, (key[0].as_py() << _TASK_SHIFT) + _FIRST_MERGED)
        )
        repacked = ordered.take(list(indices)).drop_columns(
            ["sequence_id", "offset", "merge_group"]
        )
        return repacked.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    n_groups = leftovers.filter(F.col("offset") == 0).count() // merged_windows + 1
    grouped = leftovers.withColumn(
        "merge_group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    )
    return grouped.groupBy("merge_group").applyInArrow(repack_group, leftovers.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    end_id: int = 1,
    open_windows: int = 128,
    merged_windows: int = 256,
    carry: Sequence[Column | str] = ("token_ids",),
) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row (doc_id, start, length, doc_tokens, sequence_id, offset) per piece.

    The ``carry`` columns are appended. They are computed from ``token_ids``, the piece's token ids as little-endian
    uint32 values; ``start`` is the piece's token offset in its document. Each document is terminated with ``end_id``
    and is split only if it is longer than a sequence. Leftover windows from all tasks are hash-partitioned into groups
    of about ``merged_windows``, and each group is repacked, longest piece first. Sequence ids are unique but not
    consecutive. Ties between equally full windows go to the oldest.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed like any other, and
    other columns are ignored. Placements are materialized to shared storage, so losing an executor cannot change them.
    """
    if min(sequence_length, open_windows, merged_windows) < 1:
        raise ValueError(
            "The sequence length and the numbers of windows must be positive"
        )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = tokenizer.encoder()
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        for rows in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            for doc_id, text in zip(
                rows["doc_id"].to_pylist(), rows["text"].to_pylist()
            ):
                token_bytes = (
                    encode(text).astype("<u4", copy=False).tobytes() + end_bytes
                )
                n_tokens = len(token_bytes) // ID_BYTES
                for start in range(0, n_tokens, sequence_length):
                    length = min(sequence_length, n_tokens - start)
                    piece_bytes = token_bytes[
                        ID_BYTES * start : ID_BYTES * (start + length)
                    ]
                    yield Piece(length, (doc_id, start, length, n_tokens, piece_bytes))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            tokenize_and_split(batches), sequence_length, open_windows
        )
        placements = _iter_placements(
            windows, TaskContext.get().partitionId() << _TASK_SHIFT
        )
        while rows := [
            (*content, *placement)
            for content, *placement in islice(placements, _PIECES_PER_BATCH)
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PLACEMENT_SCHEMA)

    packed = docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA)
    )
    pieces = materialize(packed.select(*packed.drop("token_ids").columns, *carry))
    merged = _merge_leftovers(
        pieces.filter("leftover"), sequence_length, merged_windows
    )
    return pieces.filter(~F.col("leftover")).unionByName(merged).drop("leftover")


def ids_checksum() -> Column:
    """Return a CRC32 column to pass in ``carry`` so that readers can verify a piece's token ids."""
    return F.crc32("token_ids").alias("ids_crc32")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row (sequence_id, n_tokens, doc_ids, offsets, token_ids) per sequence from :func:`pack_documents`.

    ``token_ids`` is padded to ``sequence_length``, unless ``n_tokens`` is already a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded = F.rpad(
        token_ids,
        ID_BYTES * sequence_length,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded)
        .alias("token_ids"),
    )
