"""Fit feature encoders on a training set of postings and apply them to other datasets.

An encoded posting has scaled numeric columns, ``seniority_rank`` and ``active_features``, the names of the indicator
features equal to 1. This sparse format stays narrow regardless of cardinality, and encoding is a simple projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions.numbers import finite, has_variation
from postlens.functions.postings import seniority_rank
from postlens.operators.domains import Domain, InlineDomain, build_domain_from_keys
from postlens.operators.quantiles import compute_quantiles
from postlens.operators.relational import with_rank
from postlens.operators.skills import VOCABULARY_SIZE, get_top_skills, skills_as_array
from postlens.roles import MODE_IMPUTED_COLUMNS, SKILL_PREFIX, Roles, number_column
from postlens.schemas import require_columns
from postlens.session import run_in_parallel
from postlens.sources.files import join_path, read_json, write_json
from postlens.sources.small import collect_bounded, create_local_df, pin
from postlens.sources.tables import read_parquet, table_path, write_table

MISSING_CATEGORY = "nan"
POOLED_SKILL = "other"
MAX_MODEL_FEATURES = 1_000_000
STATE_TABLE = "preprocessor"
STATE_COLUMNS = "kind string, name string, text_value string, number_value double"
ROLES_FILE = "column_roles.json"


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with the training mode for string columns and the median for numeric columns."""

    modes: dict[str, str | None]
    medians: dict[str, float | None]

    @classmethod
    def fit(cls, training: DataFrame) -> Imputer:
        """Compute fill values for the default columns. A column with no values gets None and is not imputed."""
        tasks = [partial(learn_modes, training), partial(learn_medians, training)]
        return cls(*run_in_parallel(training.sparkSession, tasks))

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute null strings and missing or non-finite numbers."""
        imputed_columns = {
            name: F.coalesce(finite(name), F.lit(median))
            for name, median in self.medians.items()
        }
        return fill_nulls_with_modes(df, self.modes).withColumns(imputed_columns)


def learn_modes(
    training: DataFrame, columns: Sequence[str] = MODE_IMPUTED_COLUMNS
) -> dict[str, str | None]:
    """Return the mode of each string column, breaking ties by the smallest value."""
    unpivoted_df = training.unpivot([], list(columns), "name", "value").filter(
        F.col("value").isNotNull()
    )
    counts = unpivoted_df.groupBy("name", "value").count()
    modes = counts.groupBy("name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value"))
    )
    return dict.fromkeys(columns) | dict(modes.take(len(columns)))


def learn_medians(
    training: DataFrame, columns: Sequence[str] = Roles.numeric
) -> dict[str, float | None]:
    """Return the median of each numeric column's finite values."""
    return {name: compute_quantiles(training, name, [0.5])[0] for name in columns}


def fill_nulls_with_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Fill nulls with the given modes. Empty strings are not treated as missing."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(mode)) for name, mode in modes.items()}
    )


@dataclass(frozen=True)
class NumberEncoder:
    """Standardises each numeric column using its (mean, standard deviation) and ordinal-encodes seniority."""

    scales: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, imputed_df: DataFrame, columns: Sequence[str] = Roles.numeric
    ) -> NumberEncoder:
        """Compute each column's mean and population standard deviation. Constant columns are centred but not scaled."""

        def build_scaler_stats(name: str) -> Column:
            mean = F.when(has_variation(name), F.avg(name)).otherwise(F.min(name))
            return F.array(
                mean,
                F.when(has_variation(name), F.stddev_pop(name)).when(
                    ~has_variation(name), 1.0
                ),
            )

        return cls(
            dict(
                zip(
                    columns,
                    map(
                        tuple,
                        (
                            imputed_df.agg(*map(build_scaler_stats, columns)).first()
                            if columns
                            else ()
                        ),
                    ),
                )
            )
        )

    def transform(self, imputed_df: DataFrame) -> DataFrame:
        """Add the scaled columns, such as ``size_scaled``, and ``seniority_rank``."""
        scaled_columns = {
            number_column(name): (F.col(name) - F.lit(mean)) / F.lit(stddev)
            for name, (mean, stddev) in self.scales.items()
        }
        return imputed_df.withColumns(
            {
                **scaled_columns,
                "seniority_rank": seniority_rank(F.col("seniority_level")),
            }
        )


def _scaler_state_names(column: str) -> list[str]:
    """Return the state keys for a column's mean and standard deviation. The ``company_size`` keys have no prefix."""
    return [
        stat if column == "company_size" else f"{column}_{stat}"
        for stat in ("center", "spread")
    ]


def _category_order() -> list[Column]:
    """Return sort keys that order a column's categories by code point, with the missing-value category last."""
    return [
        (F.col("category") == MISSING_CATEGORY).alias("is_missing"),
        F.col("category"),
    ]


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encodes the categories seen in training, dropping each column's first category as the baseline.

    ``categories`` has ``source_column``, ``category`` and ``is_baseline``. It is kept as a DataFrame because its
    cardinality is unbounded.
    """

    columns: tuple[str, ...]
    categories: DataFrame

    @classmethod
    def fit(
        cls, imputed_df: DataFrame, columns: Sequence[str] = Roles.categorical
    ) -> CategoryEncoder:
        """Find the distinct categories of all ``columns`` in a single pass."""
        string_values = F.array(*(F.col(name).cast("string") for name in columns)).cast(
            "array<string>"
        )
        values_by_column = F.map_from_arrays(
            F.lit(list(columns)).cast("array<string>"), string_values
        )
        unpivoted_df = imputed_df.select(
            F.explode(values_by_column).alias("source_column", "category")
        )
        distinct_df = unpivoted_df.fillna(MISSING_CATEGORY, "category").distinct()
        baseline = F.min_by("category", F.struct(*_category_order())).alias("baseline")
        baselines_df = distinct_df.groupBy("source_column").agg(baseline)
        joined_df = distinct_df.join(F.broadcast(baselines_df), "source_column")
        categories = joined_df.selectExpr(
            "source_column", "category", "category = baseline AS is_baseline"
        )
        return cls(tuple(columns), pin(categories))

    @cached_property
    def features(self) -> DataFrame:
        """The one-hot features. The columns preceding ``feature`` are the sort keys that define model order."""
        columns = F.lit(list(self.columns)).cast("array<string>")
        column_position = F.array_position(columns, F.col("source_column")).alias(
            "column_no"
        )
        feature = F.concat_ws("_", "source_column", "category").alias("feature")
        return pin(
            self.categories.filter("NOT is_baseline").select(
                column_position, *_category_order(), feature
            )
        )

    @cached_property
    def _known(self) -> Domain:
        return build_domain_from_keys(self.features, "feature")

    def transform(self, imputed_df: DataFrame) -> DataFrame:
        """Add the ``category_features`` array, omitting baseline and unseen categories."""
        values = {
            column: F.coalesce(F.col(column).cast("string"), F.lit(MISSING_CATEGORY))
            for column in self.columns
        }
        feature_columns = {
            f"_feature_{column}": F.concat(F.lit(f"{column}_"), value)
            for column, value in values.items()
        }
        flag_columns = {f"_is_known{name}": name for name in feature_columns}
        active_features = F.array_compact(
            F.array(
                *(
                    F.when(F.col(flag), F.col(name))
                    for flag, name in flag_columns.items()
                )
            )
        )
        flagged_df = self._known.flag(
            imputed_df.withColumns(feature_columns), flag_columns
        )
        return flagged_df.withColumn(
            "category_features", active_features.cast("array<string>")
        ).drop(*feature_columns, *flag_columns)


@dataclass(frozen=True)
class SkillEncoder:
    """Multi-hot encodes the most frequent training skills and groups the rest into a single 'other' feature."""

    skills: tuple[str, ...]

    @classmethod
    def fit(
        cls, training: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
    ) -> SkillEncoder:
        """Build the vocabulary. The 'other' feature is added only if the training set has out-of-vocabulary skills."""
        top_skills = list(get_top_skills(training, vocabulary_size + 1))
        oov_tokens = [POOLED_SKILL] if len(top_skills) > vocabulary_size else []
        return cls(tuple(sorted({*top_skills[:vocabulary_size], *oov_tokens})))

    @property
    def features(self) -> list[str]:
        """The skill feature names, in model order."""
        return [SKILL_PREFIX + skill for skill in self.skills]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the deduplicated ``skill_features`` array."""
        oov_sql = f"'{POOLED_SKILL}'" if POOLED_SKILL in self.skills else "NULL"
        feature_sql = f"'{SKILL_PREFIX}' || if({InlineDomain(self.skills).holds('skill')}, skill, {oov_sql})"
        features = F.array_distinct(
            F.array_compact(
                F.expr(f"transform(skill_features, skill -> {feature_sql})")
            )
        )
        return df.withColumn("skill_features", skills_as_array(df)).withColumn(
            "skill_features", features
        )


@dataclass(frozen=True)
class Preprocessor:
    """The fitted imputer and encoders that convert postings into model features."""

    roles: Roles
    imputer: Imputer
    numbers: NumberEncoder
    categories: CategoryEncoder
    skills: SkillEncoder

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
        roles: Roles = Roles(),
    ) -> Preprocessor:
        """Fit on all rows of ``training``, labelled or not. Each stage reads only the columns it needs."""
        require_columns(training, roles.inputs, "the training set")

        def fit_categorical() -> tuple[dict[str, str | None], CategoryEncoder]:
            modes = learn_modes(training, roles.mode_filled)
            return modes, CategoryEncoder.fit(
                fill_nulls_with_modes(training, modes), roles.categorical
            )

        def fit_numeric() -> tuple[dict[str, float | None], NumberEncoder]:
            medians = learn_medians(training, roles.numeric)
            return medians, NumberEncoder.fit(
                Imputer({}, medians).transform(training), roles.numeric
            )

        (modes, category_encoder), (medians, number_encoder), skill_encoder = (
            run_in_parallel(
                training.sparkSession,
                [
                    fit_categorical,
                    fit_numeric,
                    partial(SkillEncoder.fit, training, vocabulary_size),
                ],
            )
        )
        return cls(
            roles,
            Imputer(modes, medians),
            number_encoder,
            category_encoder,
            skill_encoder,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add the encoded columns. Rows are encoded independently using the fitted state."""
        require_columns(df, self.roles.inputs)
        for stage in (self.imputer, self.numbers, self.categories, self.skills):
            df = stage.transform(df)
        active_features = F.sort_array(F.concat("category_features", "skill_features"))
        return df.withColumn("active_features", active_features).drop(
            "category_features", "skill_features"
        )

    def feature_names(self) -> list[str]:
        """Return all feature names in model order: numeric, categorical, then skills."""
        category_rows = collect_bounded(
            self.categories.features, MAX_MODEL_FEATURES, "features for one model"
        )
        return [
            *self.roles.numeric_features,
            *(row.feature for row in sorted(category_rows)),
            *self.skills.features,
        ]

    def state(self) -> DataFrame:
        """Return the fitted state with one row per fill value, scaler parameter, baseline and feature index."""
        categories = self.categories.categories
        features = self.categories.features
        numeric_features = self.roles.numeric_features
        skill_offset = len(numeric_features) + features.count()
        scaler_params = (
            pair
            for name, stats in self.numbers.scales.items()
            for pair in zip(_scaler_state_names(name), stats)
        )
        state_rows = [
            *(("fill", name, mode, None) for name, mode in self.imputer.modes.items()),
            *(
                ("fill", name, None, median)
                for name, median in self.imputer.medians.items()
            ),
            *(("scale", name, None, value) for name, value in scaler_params),
            *(
                ("feature", name, None, float(index))
                for index, name in enumerate(numeric_features)
            ),
            *(
                ("feature", name, None, float(index))
                for index, name in enumerate(self.skills.features, skill_offset)
            ),
        ]
        baselines_df = categories.filter("is_baseline").selectExpr(
            "'baseline'", "source_column", "category", "NULL"
        )
        one_hot_df = with_rank(features, "rank", features.columns).selectExpr(
            "'feature'",
            "feature",
            "NULL",
            f"double(rank + {len(numeric_features) - 1})",
        )
        return (
            create_local_df(categories.sparkSession, state_rows, STATE_COLUMNS)
            .union(baselines_df)
            .union(one_hot_df)
        )

    @classmethod
    def from_state(cls, state_df: DataFrame, roles: Roles) -> Preprocessor:
        """Rebuild a preprocessor from its column roles and the DataFrame returned by :meth:`state`."""
        kind, name = F.col("kind"), F.col("name")
        column_matches = (
            F.when((name == column) | name.startswith(f"{column}_"), column)
            for column in roles.categorical
        )
        source_column = F.coalesce(*column_matches, F.lit(None).cast("string"))
        is_category = kind.isin("baseline", "feature") & source_column.isNotNull()
        categories = state_df.filter(is_category).select(
            source_column.alias("source_column"),
            F.coalesce("text_value", F.substr(name, F.length(source_column) + 2)).alias(
                "category"
            ),
            (kind == "baseline").alias("is_baseline"),
        )
        state_by_key = {
            (row.kind, row.name): row
            for row in collect_bounded(
                state_df.filter(~is_category), MAX_MODEL_FEATURES, "skills"
            )
        }
        modes = {
            column: state_by_key["fill", column].text_value
            for column in roles.mode_filled
        }
        medians = {
            column: state_by_key["fill", column].number_value
            for column in roles.numeric
        }
        scales = {
            column: tuple(
                state_by_key["scale", stat].number_value
                for stat in _scaler_state_names(column)
            )
            for column in roles.numeric
        }
        skills = (
            name.removeprefix(SKILL_PREFIX)
            for _, name in state_by_key
            if name.startswith(SKILL_PREFIX)
        )
        return cls(
            roles,
            Imputer(modes, medians),
            NumberEncoder(scales),
            CategoryEncoder(roles.categorical, pin(categories)),
            SkillEncoder(tuple(sorted(skills))),
        )


def save_preprocessor(preprocessor: Preprocessor | None, folder: str) -> DataFrame:
    """Write the column roles and fitted state to the artifact ``folder`` and return the state as read back."""
    if preprocessor is None:
        raise ValueError("Refusing to save preprocessing state that was never fitted")
    state_df = preprocessor.state()
    write_json(
        state_df.sparkSession, join_path(folder, ROLES_FILE), asdict(preprocessor.roles)
    )
    return write_table(state_df.hint("rebalance"), folder, STATE_TABLE)


def load_roles(spark: SparkSession, folder: str) -> Roles:
    """Load the column roles used to fit the preprocessor in the artifact ``folder``."""
    return Roles.of(**read_json(spark, join_path(folder, ROLES_FILE), "column roles"))


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load a fitted preprocessor from the artifact ``folder``."""
    path = table_path(folder, STATE_TABLE)
    state_df = read_parquet(
        spark, path, StructType.fromDDL(STATE_COLUMNS), "preprocessing state"
    )
    return Preprocessor.from_state(state_df, load_roles(spark, folder))
