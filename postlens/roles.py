"""Column roles, which define how a model uses each posting column."""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql.types import StructField, StructType

from postlens.schemas import DOUBLE, ONE_HOT_COLUMNS, TEXT

# The roles of these columns are not configurable.
FIXED_COLUMNS = ("posting_id", "seniority_level", "skills", "mean_salary")
MODE_IMPUTED_COLUMNS = ("seniority_level", "status", "ownership")
SKILL_PREFIX = "skill_"


def number_column(feature: str) -> str:
    """Return the encoded column name for a numeric ``feature``."""
    return {"company_size": "size_scaled", "seniority_level": "seniority_rank"}.get(
        feature, f"{feature}_scaled"
    )


@dataclass(frozen=True)
class Roles:
    """Defines which columns are scaled, which are one-hot encoded, and whether the salary target is log-transformed.

    Seniority is always ordinal encoded and skills are always multi-hot encoded. Unlisted columns are dropped.
    """

    numeric: tuple[str, ...] = ("company_size",)
    categorical: tuple[str, ...] = ONE_HOT_COLUMNS
    transform_target: bool = True

    @classmethod
    def of(
        cls, numeric: list[str], categorical: list[str], transform_target: bool
    ) -> "Roles":
        """Build the roles from values loaded from a settings file or saved artifact."""
        return cls(tuple(numeric), tuple(categorical), transform_target)

    def __post_init__(self) -> None:
        for name, other_name in permutations(
            (*self.numeric, *self.categorical, *FIXED_COLUMNS), 2
        ):
            if name == other_name:
                raise ValueError(f"The column {name} cannot play two parts")
            if name in self.categorical and other_name.startswith(f"{name}_"):
                raise ValueError(
                    f"The features of {name} could not be told from those of {other_name}; rename one of them"
                )
            if f"{name}_".startswith(SKILL_PREFIX):
                raise ValueError(
                    f"The features of {name} could not be told from skills; rename it"
                )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns required to encode a posting."""
        return ("seniority_level", *self.categorical, *self.numeric, "skills")

    @property
    def mode_filled(self) -> tuple[str, ...]:
        """The string columns whose nulls are imputed with the mode; the others treat null as a separate category."""
        return tuple(name for name in MODE_IMPUTED_COLUMNS if name in self.inputs)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The numeric features, in model order."""
        return (*self.numeric, "seniority_level")

    @property
    def encoded_columns(self) -> tuple[str, ...]:
        """The feature columns of an encoded posting."""
        return (*map(number_column, self.numeric_features), "active_features")

    def widened(self, schema: StructType) -> StructType:
        """Return ``schema`` extended with any missing input columns."""
        missing = (name for name in self.inputs if name not in schema.names)
        return StructType(
            [
                *schema,
                *(
                    StructField(name, DOUBLE if name in self.numeric else TEXT)
                    for name in missing
                ),
            ]
        )
