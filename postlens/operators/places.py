"""Map free-text places to countries and regions using two manually maintained lookup tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.postings import (
    MULTI_LOCATION,
    headquarter_place,
    extract_job_location,
    extract_first_city,
)
from postlens.functions.text import trim, words
from postlens.operators.domains import Domain, build_domain_from_keys
from postlens.operators.relational import compute_once, join_broadcast_or_salted
from postlens.session import run_in_parallel
from postlens.sources.small import pin

UNRECOGNIZED = "Unrecognized"
PLACE_COLUMNS = ("location", "headquarter")


@dataclass(frozen=True)
class Gazetteer:
    """Lookup tables prepared for joining, with one country per place and one region per country."""

    countries: DataFrame
    regions: DataFrame
    places: Domain

    @classmethod
    def of(cls, place_countries: DataFrame, country_regions: DataFrame) -> Gazetteer:
        """Build the lookup tables. Places are deduplicated, keeping the last entry, to prevent join fan-out."""
        deduplicated_df = place_countries.groupBy("place").agg(
            F.max_by("country", "entry_no").alias("country")
        )
        lookups = (
            deduplicated_df.toDF("_entry", "_country"),
            country_regions.select("country", "region_name").toDF(
                "_country", "_region_name"
            ),
        )
        countries, regions = run_in_parallel(
            place_countries.sparkSession, [partial(pin, df) for df in lookups]
        )
        return cls(countries, regions, build_domain_from_keys(countries, "_entry"))

    def resolve(self, df: DataFrame, place: Column, output_column: str) -> DataFrame:
        """Set ``output_column`` to a struct of ``place``, ``country`` and ``region_name``.

        Text from the first opening parenthesis onward is ignored. The full string is looked up first, then each word
        from left to right unless the string indicates multiple locations. A null place yields null in every field.
        """
        raw_place, text = F.col("_place"), F.col("_text")
        cleaned = F.when(
            raw_place.contains("("), trim(F.substring_index(raw_place, "(", 1))
        ).otherwise(raw_place)
        is_multi_location = F.lower(text).contains(MULTI_LOCATION)
        candidates = F.when(is_multi_location, F.array(text)).otherwise(
            F.concat(F.array(text), words(text))
        )
        fallback_country = F.when(is_multi_location, MULTI_LOCATION).when(
            ~is_multi_location, UNRECOGNIZED
        )

        df = compute_once(compute_once(df, {"_place": place}), {"_text": cleaned})
        joined_df = join_broadcast_or_salted(
            self.places.first_member(df, "_entry", candidates),
            self.countries,
            ["_entry"],
            "left",
        )
        with_country_df = joined_df.withColumn(
            "_country", F.coalesce("_country", fallback_country)
        )
        resolved_df = join_broadcast_or_salted(
            with_country_df, self.regions, ["_country"], "left"
        )
        fields = (
            F.col(f"_{field}").alias(field)
            for field in ("place", "country", "region_name")
        )
        return resolved_df.withColumn(output_column, F.struct(*fields)).drop(
            "_place", "_text", "_entry", "_country", "_region_name"
        )

    def resolve_location(self, raw_df: DataFrame) -> DataFrame:
        """Resolve ``location``. The raw ``headquarter`` text is used as a fallback, so it must not be resolved yet."""
        return self.resolve(
            raw_df,
            extract_job_location(F.col("location"), F.col("headquarter")),
            "location",
        )

    def resolve_headquarter(self, raw_df: DataFrame) -> DataFrame:
        """Resolve ``headquarter``."""
        return self.resolve(
            raw_df, headquarter_place(F.col("headquarter")), "headquarter"
        )

    def with_regions(self, raw_df: DataFrame) -> DataFrame:
        """Replace both place columns with their regions and list countries without one in ``unmapped_countries``."""
        resolved_df = self.resolve_headquarter(self.resolve_location(raw_df))
        unmapped = (
            F.when(F.col(name)["region_name"].isNull(), F.col(name)["country"])
            for name in PLACE_COLUMNS
        )
        regions = {name: F.col(name)["region_name"] for name in PLACE_COLUMNS}
        return resolved_df.withColumns(
            {
                **regions,
                "unmapped_countries": F.array_except(F.array(*unmapped), F.lit([None])),
            }
        )

    def gaps(self, raw_df: DataFrame) -> DataFrame:
        """Return the countries and headquarter cities missing from the lookups, with counts of affected postings.

        Postings are pre-aggregated by both place columns, so each distinct pair is resolved only once.
        """
        pair_counts = (
            raw_df.groupBy(*PLACE_COLUMNS)
            .count()
            .withColumn("town", extract_first_city(F.col("headquarter")))
        )
        resolved_df = self.with_regions(
            self.places.flag(pair_counts, {"is_known": "town"})
        )
        unmapped_city = F.array_compact(
            F.array(F.when(~F.col("is_known"), F.col("town")))
        )
        unmapped_df = resolved_df.select(
            "count",
            unmapped_city.alias("place"),
            F.col("unmapped_countries").alias("country"),
        )
        exploded_df = unmapped_df.unpivot(
            "count", ["place", "country"], "kind", "name"
        ).withColumn("name", F.explode("name"))
        return exploded_df.groupBy("kind", "name").agg(
            F.sum("count").alias("n_postings")
        )
