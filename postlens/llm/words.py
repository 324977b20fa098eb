"""Vectorized word tokenization of Arrow text batches, using NumPy arrays to avoid creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

BLANK, WORD, SYMBOL = 0, 1, 2
_BYTE_CLASSES = np.array(
    [
        WORD if b > 127 or chr(b).isalnum() else SYMBOL if b > 32 else BLANK
        for b in range(256)
    ],
    np.uint8,
)
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``sizes``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each; an oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a single UTF-8 byte array, along with their offsets.

    Each text is followed by a newline, and the array is padded with eight zero bytes. Non-ASCII whitespace and
    punctuation (U+0080 to U+00BF, U+2000 to U+207F, U+3000 to U+303F) are replaced with spaces, so that all remaining
    bytes above 127 can be treated as word characters.
    """
    lowercased = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n"
    )
    offsets = sizes_to_offsets(pc.binary_length(lowercased).to_numpy())
    data = np.zeros(offsets[-1] + 8, np.uint8)
    data[:-8] = np.frombuffer(lowercased.buffers()[2], np.uint8, offsets[-1])
    lead_idx = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    two_byte_starts = lead_idx[data[lead_idx] == 0xC2]
    three_byte_starts = lead_idx[
        np.isin(
            data[lead_idx].astype(np.int32) * 256 + data[lead_idx + 1],
            (0xE280, 0xE281, 0xE380),
        )
    ]
    data[two_byte_starts[:, None] + np.arange(2)] = data[
        three_byte_starts[:, None] + np.arange(3)
    ] = ord(" ")
    return data, offsets


@dataclass(frozen=True)
class Words:
    """Lowercased words stored as byte spans in ``data``. The words of text i are at ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_symbols: bool = False) -> "Words":
        """Tokenize ``texts`` into alphanumeric runs, plus runs of ASCII punctuation if ``with_symbols`` is set."""
        data, offsets = lower_bytes(texts)
        byte_classes = (
            _BYTE_CLASSES[data] if with_symbols else _BYTE_CLASSES[data] & WORD
        )
        boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(BLANK)) != 0)
        start_idx = np.flatnonzero(byte_classes[boundaries] != BLANK)
        starts = boundaries[start_idx]
        return cls(
            data,
            starts,
            boundaries[start_idx + 1] - starts,
            np.searchsorted(starts, offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def read(self, positions: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read ``n_bytes`` bytes (at most eight) at each of ``positions`` as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[positions] & _LOW_BYTES[np.minimum(n_bytes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.read(self.starts, self.lengths))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = sizes_to_offsets(n_extra_chunks)[:-1]
        byte_offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(chunk_offsets, n_extra_chunks) + 1
        )
        chunks = self.read(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN), chunk_offsets
        )
        return hashes
