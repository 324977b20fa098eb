"""Incremental token counts that stay up to date under edits without re-tokenizing whole documents.

Byte-level BPE never merges across a boundary where whitespace follows a non-whitespace character, regardless of context.
Each text is split at such boundaries into short segments of whole pre-tokens, and a segment tree sums their character
and token counts. An edit re-encodes the segments it overlaps, with one character of context on each side, and updates
their ancestors. The tree is serialized to a column, so it can be stored with the document between batches of edits.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.tokenizer import Tokenizer
from postlens.llm.words import slice_by_bytes, sanitized_text
from postlens.operators.relational import with_rank
from postlens.sources.scratch import materialize

SEGMENT_CHARS = 64
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_SEGMENT = re.compile(rf".{{{SEGMENT_CHARS - 1}}}.*?\S(?=[ \t\r\n])|.+", re.DOTALL)
_INDEXED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_tree": pa.binary(),
    }
)
_EDITED_SCHEMA = pa.schema(
    [
        *_INDEXED_SCHEMA,
        *(pa.field(name, pa.int64()) for name in ("token_change", "reencoded_chars")),
    ]
)

Encoder = Callable[[str], Sequence[int]]


def _measure_segments(text: str, encode: Encoder) -> np.ndarray:
    """Return one (character count, token count) row per segment of ``text``."""
    sizes = [(len(segment), len(encode(segment))) for segment in _SEGMENT.findall(text)]
    return np.array(sizes, "<i4").reshape(-1, 2)


class TokenTree:
    """Segment tree of (characters, tokens). Node i sums nodes 2i and 2i + 1; leaves fill the second half of ``sums``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from (character count, token count) rows."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree._set(capacity, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialize a tree from the output of ``sums.tobytes()``."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.sums.item(1, 1)

    def _set(self, start: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves beginning at node ``start`` and recompute their ancestors."""
        stop = start + len(leaves)
        self.sums[start:stop] = leaves
        while start > 1:
            start, stop = start // 2, (stop + 1) // 2
            self.sums[start:stop] = (
                self.sums[2 * start : 2 * stop : 2]
                + self.sums[2 * start + 1 : 2 * stop : 2]
            )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character ``position``, clamped to the text."""
        position = max(min(position, self.sums.item(1, 0) - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= start + self.sums.item(node, 0):
                start = start + self.sums.item(node, 0)
                node = node + 1
        return node, start

    def replace(
        self, text: str, start: int, end: int, replacement: str, encode: Encoder
    ) -> int:
        """Update the counts for replacing ``text[start:end]`` and return the number of characters re-encoded."""
        (first_leaf, first_offset), (last_leaf, last_offset) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + self.sums.item(last_leaf, 0)]
        )
        segments = _measure_segments(region, encode)
        n_leaves = last_leaf + 1 - first_leaf
        if len(segments) <= 4 * n_leaves:
            leaves = np.zeros((n_leaves, 2), "<i4")
            np.add.at(
                leaves,
                np.arange(len(segments)) * n_leaves // max(len(segments), 1),
                segments,
            )
            self._set(first_leaf, leaves)
        else:
            leaves = np.concatenate(
                [
                    self.sums[len(self.sums) // 2 : first_leaf],
                    segments,
                    self.sums[last_leaf + 1 :],
                ]
            )
            self.sums = TokenTree.over(leaves[leaves[:, 0] > 0]).sums
        return len(region)


def _map_rows(
    df: DataFrame, tokenizer: Tokenizer, row_fn: Callable[..., tuple], schema: pa.Schema
) -> DataFrame:
    if not tokenizer.is_byte_bpe:
        raise ValueError("Counting by segments needs a byte-level BPE tokenizer")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder(special_as_text=True)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            output_rows = [
                row_fn(encode, *row)
                for row in zip(*(column.to_pylist() for column in chunk.columns))
            ]
            yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def index_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one (doc_id, text, n_tokens, token_tree) row per row of ``docs``.

    Null text becomes an empty string with no tokens. Special token strings are encoded as ordinary text. Duplicate
    rows and null ids are indexed like any other row; other columns are ignored.
    """

    def index_row(encode: Encoder, doc_id: int | None, text: str) -> tuple:
        tree = TokenTree.over(_measure_segments(text, encode))
        return doc_id, text, tree.n_tokens, tree.sums.tobytes()

    return _map_rows(
        docs.select(F.col("doc_id").cast("long"), sanitized_text()),
        tokenizer,
        index_row,
        _INDEXED_SCHEMA,
    )


def apply_edits(
    indexed_df: DataFrame, tokenizer: Tokenizer, edits_col: str = "edits"
) -> DataFrame:
    """Apply each row's edits and return the :func:`index_tokens` columns plus token_change and reencoded_chars.

    ``edits_col`` names an array of (start, length, replacement), applied in order. Offsets are zero-based character
    positions in the text after the previous edit, and ranges are clamped to the text. Null arrays, null edits and edits
    with a null start are no-ops; a null length defaults to 0 and a null replacement to an empty string. Rows without
    a tree are indexed first. No shuffle is required.
    """

    def edit_row(
        encode: Encoder,
        doc_id: int | None,
        text: str,
        tree_bytes: bytes | None,
        edits: list | None,
    ) -> tuple:
        tree = (
            TokenTree.from_bytes(tree_bytes)
            if tree_bytes
            else TokenTree.over(_measure_segments(text, encode))
        )
        tokens_before, reencoded_chars = tree.n_tokens, 0
        for edit in edits or ():
            if edit is not None and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                replacement = edit["replacement"] or ""
                end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
                reencoded_chars += tree.replace(text, start, end, replacement, encode)
                text = text[:start] + replacement + text[end:]
        return (
            doc_id,
            text,
            tree.n_tokens,
            tree.sums.tobytes(),
            tree.n_tokens - tokens_before,
            reencoded_chars,
        )

    input_df = indexed_df.select(
        F.col("doc_id").cast("long"),
        sanitized_text(),
        "token_tree",
        F.col(edits_col).cast(EDITS_TYPE),
    )
    return _map_rows(input_df, tokenizer, edit_row, _EDITED_SCHEMA)


def apply_edit_log(
    indexed_df: DataFrame,
    edit_log: DataFrame,
    tokenizer: Tokenizer,
    edits_at_once: int = 100_000,
) -> DataFrame:
    """Apply ``edit_log`` (doc_id, edit_no, start, length, replacement) to the output of :func:`index_tokens`.

    Edits are deduplicated and ordered by these columns, nulls first. Edits with unknown or null ids are ignored.
    Documents with more than ``edits_at_once`` edits are processed in multiple batches to bound task memory.
    """
    order_cols = ["edit_no", "start", "length", "replacement"]
    distinct_edits = (
        edit_log.select("doc_id", *order_cols)
        .filter(F.col("doc_id").isNotNull())
        .distinct()
    )
    ranked_edits = with_rank(distinct_edits, "no", order_cols, ["doc_id"])
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("no", F.struct(*order_cols[1:]).alias("edit")))
    )["edit"]
    batch_col = F.floor((F.col("no") - 1) / edits_at_once).alias("wave")
    edit_batches = materialize(
        ranked_edits.groupBy("doc_id", batch_col).agg(sorted_edits.alias("edits"))
    )
    pending_df = indexed_df.select(*_INDEXED_SCHEMA.names)
    completed_df = pending_df.limit(0)
    for batch_id in range(edit_batches.agg(F.max("wave") + 1).first()[0] or 0):
        joined_df = materialize(
            pending_df.join(
                edit_batches.filter(F.col("wave") == batch_id), "doc_id", "left"
            )
        )
        completed_df = completed_df.union(
            joined_df.filter(F.col("wave").isNull()).select(*_INDEXED_SCHEMA.names)
        )
        pending_df = apply_edits(
            joined_df.filter(F.col("wave").isNotNull()), tokenizer
        ).select(*_INDEXED_SCHEMA.names)
    return completed_df.union(pending_df)
