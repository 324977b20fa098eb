"""Exact top-k search by inner product, using the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Each dimension of a block of vectors is a sorted list, scanned from both ends since weights may be negative. Unread
entries lie between the two cursors, which gives a lower and an upper bound on every vector's score. A query stops
scanning once no vector outside its top k can outscore them; only then are exact scores computed for those k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.scratch import materialize

_QUERIES_PER_BATCH = 128
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector) with floor(scale * x) per component, dropping vectors with null or non-finite values."""
    is_finite = F.forall(
        column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    quantized = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(is_finite).select("vec_id", quantized.alias("vector"))


def _iter_sorted_access_bounds(
    vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists from both ends, yielding lower and upper bounds for every entry after each round."""
    size = len(vectors)
    order = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, order, axis=0)
    known = np.zeros_like(vectors)
    is_read = np.zeros(vectors.shape, bool)
    low, high = 0, size
    while low < high:
        step = ceil((high - low) * 3 / 8)
        for part in (slice(low, low + step), slice(high - step, high)):
            np.put_along_axis(known, order[part], values[part], axis=0)
            np.put_along_axis(is_read, order[part], True, axis=0)
        low, high = low + step, high - step
        yield np.where(is_read, known, values[min(low, size - 1)]), np.where(
            is_read, known, values[max(high - 1, 0)]
        )


def top_k_no_random_access(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` vector indices and its number of scan rounds. Ties go to the lower index."""
    size = len(vectors)
    tie_breaker = np.arange(size - 1, -1, -1).astype(vectors.dtype)
    top_indices = np.empty((len(queries), k), np.int64)
    n_rounds = np.zeros(len(queries), np.int64)
    batches = np.array_split(
        np.arange(len(queries)), ceil(len(queries) / _QUERIES_PER_BATCH)
    )
    pending = [(batch, np.arange(size)) for batch in batches]
    for lower, upper in _iter_sorted_access_bounds(vectors):
        # Double the scores and scale by the vector count so they stay integers and leave room for the tie-breaker.
        midpoint = (upper + lower) * size
        radius = (upper - lower) * size
        next_pending = []
        for batch, candidates in pending:
            n_rounds[batch] += 1
            estimate = queries[batch] @ midpoint[candidates].T + tie_breaker[candidates]
            error_bound = np.abs(queries[batch]) @ radius[candidates].T
            kth_lower = np.partition(estimate - error_bound, -k, axis=1)[:, -k]
            is_candidate = estimate + error_bound >= kth_lower[:, None]
            is_resolved = is_candidate.sum(axis=1) == k
            top_indices[batch[is_resolved]] = candidates[
                np.nonzero(is_candidate[is_resolved])[1]
            ].reshape(-1, k)
            if not is_resolved.all():
                next_pending.append(
                    (
                        batch[~is_resolved],
                        candidates[is_candidate[~is_resolved].any(axis=0)],
                    )
                )
        pending = next_pending
        if not pending:
            break
    return top_indices, n_rounds


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    block = block.sort_by("vec_id")
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, block)
        )
    )
    weights, vectors = _to_matrix(queries["vector"], width), _to_matrix(
        block["vector"], width
    )
    score_bound = (
        np.abs(weights, dtype=float).sum(axis=1).max()
        * np.abs(vectors, dtype=float).max()
    )
    exact_dtype = np.float64 if 8 * (score_bound + 1) * len(block) < 2**53 else object
    weights, vectors = weights.astype(exact_dtype), vectors.astype(exact_dtype)
    top_indices, _ = top_k_no_random_access(vectors, weights, min(k, len(block)))
    scores = np.stack(
        [(vectors[indices] * weights).sum(axis=1) for indices in top_indices.T], axis=1
    )
    columns = [
        np.repeat(queries["vec_id"].to_numpy(), top_indices.shape[1]),
        block["vec_id"].to_numpy()[top_indices].ravel(),
        np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64).ravel(),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one valid vector per id and return the result with its total component count, including ids."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    typed = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    deduped = materialize(typed.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    return deduped, deduped.agg(F.sum(F.size("vector") + 1)).first()[0] or 1


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = 2**19,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` inner products, or all if there are fewer.

    Both inputs are (vec_id, vector) with integer components, as produced by :func:`quantize`. Both are hash-partitioned
    by id into blocks of about ``block_components`` values, and each pair of blocks is searched independently, so
    neither input has to fit in memory and identical vectors do not cause skew. The per-block results are then merged.

    Ties go to the smaller id. Rows with a null id, vector or component are excluded. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded. Scores beyond 64 bits are
    clamped. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (query_df, query_components), (corpus_df, corpus_components) = _deduplicate_vectors(
        queries
    ), _deduplicate_vectors(vectors)
    n_rows = ceil(query_components / block_components)
    n_columns = ceil(corpus_components / block_components)

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    left = query_df.select(
        "*",
        assign_block(n_rows).alias("row"),
        explode_blocks(n_columns).alias("column"),
    ).groupBy("row", "column")
    right = corpus_df.select(
        "*",
        explode_blocks(n_rows).alias("row"),
        assign_block(n_columns).alias("column"),
    ).groupBy("row", "column")
    block_results = left.cogroup(right).applyInArrow(
        lambda query_block, block: _search_block(query_block, block, k + exclude_self),
        "query_id long, vec_id long, score long",
    )
    candidates = (
        block_results.filter(F.col("query_id") != F.col("vec_id"))
        if exclude_self
        else block_results
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
