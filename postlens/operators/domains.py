"""Membership checks against a set of strings whose cardinality is not known in advance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import compute_once, join_broadcast_or_salted
from postlens.sources.small import collect_if_small, pin

MAX_INLINE_VALUES = 2_000
MAX_INLINE_CHARACTERS = 200_000


@dataclass(frozen=True)
class InlineDomain:
    """A small set of values, inlined into the query plan as a hash set so that lookups need no shuffle."""

    values: Sequence[str]

    def holds(self, name: str) -> str:
        """Build a SQL ``IN`` predicate for column or variable ``name``. Values are hex-encoded to avoid escaping."""
        literals = ", ".join(
            f"CAST(X'{value.encode().hex()}' AS STRING)" for value in self.values
        )
        return f"(({name} IN ({literals})) IS TRUE)" if literals else "false"

    def flag(self, df: DataFrame, flag_to_column: Mapping[str, str]) -> DataFrame:
        """Add a boolean membership flag for each ``flag: column`` pair. Nulls yield false."""
        return df.withColumns(
            {
                flag: F.expr(self.holds(f"`{column}`"))
                for flag, column in flag_to_column.items()
            }
        )

    def first_member(
        self, df: DataFrame, output_col: str, candidates: Column
    ) -> DataFrame:
        """Add ``output_col`` with the first element of the ``candidates`` array that is in the domain, or null."""
        first_match = F.expr(
            f"get(filter(_candidates, candidate -> {self.holds('candidate')}), 0)"
        )
        return compute_once(
            df.withColumn("_candidates", candidates), {output_col: first_match}
        ).drop("_candidates")


@dataclass(frozen=True)
class TableDomain:
    """A set of any size, checked by joining a materialized table of ``_member`` and ``_is_member`` (always true)."""

    members: DataFrame

    def flag(self, df: DataFrame, flag_to_column: Mapping[str, str]) -> DataFrame:
        """Add a boolean membership flag for each ``flag: column`` pair. Nulls yield false."""
        for flag, column in flag_to_column.items():
            df = join_broadcast_or_salted(
                df.withColumn("_member", F.col(column)),
                self.members,
                ["_member"],
                "left",
            )
            df = df.withColumn(flag, F.isnotnull("_is_member")).drop(
                "_member", "_is_member"
            )
        return df

    def first_member(
        self, df: DataFrame, output_col: str, candidates: Column
    ) -> DataFrame:
        """Add ``output_col`` with the first element of the ``candidates`` array that is in the domain, or null.

        Each distinct array is resolved once.
        """
        df = df.withColumn("_candidates", candidates)
        exploded_df = (
            df.select("_candidates")
            .distinct()
            .select("*", F.posexplode("_candidates").alias("_at", "_member"))
        )
        matched_df = join_broadcast_or_salted(exploded_df, self.members, ["_member"])
        first_matches_df = pin(
            matched_df.groupBy("_candidates").agg(
                F.min_by("_member", "_at").alias(output_col)
            )
        )
        return join_broadcast_or_salted(
            df, first_matches_df, ["_candidates"], "left"
        ).drop("_candidates")


Domain = InlineDomain | TableDomain


def build_domain(df: DataFrame, column: str) -> Domain:
    """Build a domain from a column's distinct non-null values, inline or table-backed depending on their size."""
    return build_domain_from_keys(
        pin(df.select(column).filter(F.isnotnull(column)).distinct()), column
    )


def build_domain_from_keys(materialized_df: DataFrame, key: str) -> Domain:
    """Build a domain from ``key``, a unique, non-null column of a DataFrame materialized by :func:`pin`."""
    collected_rows = collect_if_small(materialized_df.select(key), MAX_INLINE_VALUES)
    if (
        collected_rows is None
        or sum(len(value) for (value,) in collected_rows) > MAX_INLINE_CHARACTERS
    ):
        return TableDomain(
            pin(
                materialized_df.select(
                    F.col(key).alias("_member"), F.lit(True).alias("_is_member")
                )
            )
        )
    return InlineDomain(sorted(value for (value,) in collected_rows))
