"""Small test corpora and helpers. All texts are synthetic."""

import random

from postlens.llm.tables import TABLES
from postlens.sources.small import create_local_df

LONG_TEXT = " ".join(f"word{i % 7919}x{i % 13}." for i in range(40_000))
# Covers null and empty text, text without words, non-ASCII text, very long text, duplicate rows and texts, a null ID.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t?! "),
    (4, "12 345"),
    (5, "Grüße, ÉTÉ — 日本語。 İ 🙂"),
    (6, LONG_TEXT),
    (7, "said twice over"),
    (7, "said twice over"),
    (8, "said twice over"),
    (None, "nobody's text"),
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score found row key size shard words start spans text_hash class_id _salt".split()
)


def documents(spark, rows, num_partitions=None):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    docs = create_local_df(
        spark, [(*row, None, None, None)[:5] for row in rows], TABLES["documents"]
    )
    return docs.repartition(num_partitions, "doc_id") if num_partitions else docs


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))


def collect_sorted_ids(df):
    """Collect the ``doc_id`` values in ascending order, nulls last."""
    return [
        row.doc_id
        for row in df.select("doc_id").orderBy(df["doc_id"].asc_nulls_last()).collect()
    ]


def generate_random_words(
    rng: random.Random,
    count,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du"),
):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]
