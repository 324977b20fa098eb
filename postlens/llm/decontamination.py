"""Detect and remove benchmark contamination in training text, using only built-in expressions.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each sliding
window of words (n-gram) in a benchmark item is hashed, and the set is broadcast. Document windows are joined on the
hash, then compared word by word to rule out collisions. Only verified matches are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import compute_once, join_null_safe
from postlens.sources.scratch import materialize
from postlens.sources.small import materialize_with_join_hint

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 10
BROADCAST_BYTES = 64 * 2**20
_DOCUMENT_KEY = ("doc_id", "text_hash")


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into normalised words. Null text gives an empty array."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, UPPER_CASE, UPPER_CASE.lower())
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0)


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct windows (window, window_hash, items). A short, non-empty item forms a single window."""
    items = compute_once(
        benchmark.select("item_id", "text"), {"words": tokenize_words(F.col("text"))}
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).select(
        "item_id", "words", F.explode(starts).alias("start")
    )
    grouped = exploded.groupBy(
        F.slice("words", F.col("start"), window_words).alias("window")
    )
    windows = grouped.agg(
        F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias(
            "items"
        )
    )
    return windows.withColumn("window_hash", F.xxhash64(_hash_words("window")))


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per window match, plus rows with a null ``span`` so that every document appears."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    tokenized = (
        compute_once(texts, {"words": tokenize_words(F.col("text"))})
        .drop("text")
        .withColumn("hashes", _hash_words("words"))
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - F.col("width") + 1, F.lit(1))
    )
    exploded = tokenized.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "start", F.explode(starts)
    )
    words, hashes = (
        F.slice(column, F.col("start"), F.col("width"))
        for column in ("words", "hashes")
    )
    # An equality would become part of the join key. With array_contains, words are compared only when hashes match.
    words_match = F.array_contains(F.array("window"), words)
    joined = exploded.join(
        F.broadcast(windows),
        (F.xxhash64(hashes) == F.col("window_hash")) & words_match,
        "left",
    )
    is_match = F.col("window_hash").isNotNull()
    span = F.struct(
        (F.col("start") - 1).alias("start"),
        (F.col("start") - 1 + F.size("window")).alias("end"),
    )
    return joined.filter(is_match | (F.col("start") == 1)).select(
        *_DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        F.when(is_match, span).alias("span"),
        "items",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``, which must already be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        preceding = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(
            span["start"] <= last["end"], F.array_append(preceding, extended)
        ).otherwise(F.array_append(acc, span))

    return F.aggregate(
        spans, F.array().cast("array<struct<start: int, end: int>>"), merge_span
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return (doc_id, text_hash, n_words, n_hit, spans, item_ids) for each document.

    ``spans`` are the 0-based [start, end) word ranges covered by matching windows of ``benchmark`` (item_id, text), and
    ``n_hit`` is their total length. ``item_ids`` lists the matched items as sorted strings; a null item id becomes the
    empty string. Null text has no words, and an empty benchmark matches nothing. Rows with the same id and text
    (compared null-safely) count as one document. Other columns are ignored.

    The size of the windows is estimated first. If it exceeds the broadcast limit, they are hash-partitioned into parts
    that fit, and the documents are scanned once per part.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    strings = F.concat("window", "items")
    row_bytes = 64 + 16 * F.size(strings) + F.octet_length(F.concat_ws("", strings))
    total_bytes, widths = windows.agg(
        F.sum(row_bytes), F.collect_set(F.size("window"))
    ).first()
    widths = sorted(widths) or [window_words]
    n_parts = (total_bytes or 0) // BROADCAST_BYTES + 1
    if n_parts == 1:
        matches = _find_window_matches(docs, windows, widths)
    else:
        parts = (
            windows.filter(F.pmod("window_hash", F.lit(n_parts)) == part)
            for part in range(n_parts)
        )
        matches = reduce(
            DataFrame.union,
            (materialize(_find_window_matches(docs, part, widths)) for part in parts),
        )
    matches_by_doc = matches.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        _merge_spans(F.sort_array(F.collect_set("span"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return matches_by_doc.select(
        *_DOCUMENT_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated = (
        find_contamination(docs, benchmark, window_words)
        .filter(F.size("item_ids") > 0)
        .select(*_DOCUMENT_KEY)
    )
    return join_null_safe(
        _with_document_key(docs),
        materialize_with_join_hint(contaminated),
        _DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping every row of ``docs``.

    Texts with no match (including nulls) and all other columns are unchanged.
    """
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.size("item_ids") > 0
    )
    with_spans = join_null_safe(
        _with_document_key(docs),
        contaminated.select(*_DOCUMENT_KEY, "spans"),
        _DOCUMENT_KEY,
        "left",
    )
    text = F.col("row.text")
    tokens = F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    clean_tokens = F.filter(
        tokens,
        lambda _, i: ~F.exists(
            "spans", lambda span: (span["start"] <= i) & (i < span["end"])
        ),
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), F.array_join(clean_tokens, "")
    )
    row = F.col("row").withField(
        "text", F.when(F.col("spans").isNull(), text).otherwise(clean_text)
    )
    return with_spans.select(row.alias("row")).select("row.*")
