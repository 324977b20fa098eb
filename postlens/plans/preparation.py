"""Preparation: splitting cleaned postings and encoding them with a preprocessor fitted on the training set only."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import Settings, load_settings
from postlens.functions.numbers import finite, to_log_scale
from postlens.operators.outliers import trim_in_sequence
from postlens.operators.preprocessing import (
    CategoryEncoder,
    Imputer,
    NumberEncoder,
    Preprocessor,
    SkillEncoder,
    fill_nulls_with_modes,
    learn_modes,
    load_preprocessor,
    save_preprocessor,
)
from postlens.operators.sampling import with_split
from postlens.roles import MODE_IMPUTED_COLUMNS
from postlens.schemas import POSTINGS, require_columns
from postlens.session import run_in_parallel
from postlens.sources.files import join_path, require_path
from postlens.sources.scratch import new_output_folder
from postlens.sources.tables import load, table_path, write_table

SPLITS = ("train", "test")
OUTLIER_QUANTILE = 0.99


@dataclass(frozen=True)
class PreparedData:
    """The encoded train and test sets, keyed by split name, and the fitted preprocessor."""

    encoded: dict[str, DataFrame]
    preprocessor: Preprocessor


def artifact_folder(output: str) -> str:
    """Return the path for fitted state and models within a job's output folder."""
    return join_path(output, "artifacts")


def encode(
    postings: DataFrame, preprocessor: Preprocessor, for_training: bool
) -> DataFrame:
    """Encode postings and add a ``target`` column.

    For training, the target is the non-negative salary on the model's scale. For testing, it is the salary in euros.
    """
    roles = preprocessor.roles
    salary = finite("mean_salary")
    training_target = (
        to_log_scale(salary) if roles.transform_target else F.when(salary >= 0, salary)
    )
    target = training_target if for_training else salary
    encoded = preprocessor.transform(postings)
    return encoded.select(
        "posting_id",
        *roles.encoded_columns,
        salary.alias("mean_salary"),
        target.alias("target"),
    )


def split_postings(
    postings: DataFrame, train_share: float, seed: int
) -> dict[str, DataFrame]:
    """Split postings into train and test sets, keyed by split name."""
    assigned = with_split(postings, train_share, seed)
    return {
        split: assigned.filter(F.col("split") == split).drop("split")
        for split in SPLITS
    }


def _write_split_tables(
    splits: dict[str, DataFrame], output: str, name: str
) -> dict[str, DataFrame]:
    writes = [
        partial(write_table, df, output, name, prefix=split)
        for split, df in splits.items()
    ]
    return dict(zip(splits, run_in_parallel(splits["train"].sparkSession, writes)))


def _union_splits(splits: dict[str, DataFrame]) -> DataFrame:
    train, test = (df.withColumn("split", F.lit(split)) for split, df in splits.items())
    return train.unionByName(test).select(
        "posting_id", "split", *splits["train"].drop("posting_id").columns
    )


def run_preparation(
    postings: DataFrame, output: str, settings: Settings, save: bool = True
) -> PreparedData:
    """Split by the configured train share and seed, fit on the training set only, and encode both splits.

    If ``save`` is true, writes the unencoded ``train_postings`` and ``test_postings``, ``train_encoded`` and
    ``test_encoded``, and saves the fitted preprocessor in the artifact folder.
    """
    require_columns(postings, POSTINGS.names, "the cleaned postings")
    splits = split_postings(postings, settings.preparation.train_share, settings.seed)
    preprocessor = Preprocessor.fit(
        splits["train"], settings.preparation.vocabulary_size, settings.columns
    )
    encoded = {
        split: encode(df, preprocessor, for_training=split == "train")
        for split, df in splits.items()
    }
    if save:
        writes = [
            partial(_write_split_tables, encoded, output, "encoded"),
            partial(_write_split_tables, splits, output, "postings"),
            partial(save_preprocessor, preprocessor, artifact_folder(output)),
        ]
        encoded, *_ = run_in_parallel(postings.sparkSession, writes)
    return PreparedData(encoded, preprocessor)


def load_encoded(spark: SparkSession, output: str, split: str) -> DataFrame:
    """Load an encoded split saved by :func:`run_preparation`."""
    path = table_path(output, "encoded", split)
    require_path(spark, path, f"encoded {split} set")
    return spark.read.parquet(path)


def run_encoding(postings: DataFrame, artifact_dir: str, output: str) -> DataFrame:
    """Encode postings with the preprocessor saved in ``artifact_dir`` and write them as ``encoded_postings``."""
    require_columns(postings, ["posting_id", "mean_salary"])
    encoded = encode(
        postings,
        load_preprocessor(postings.sparkSession, artifact_dir),
        for_training=False,
    )
    return write_table(encoded.drop("target"), output, "encoded_postings")


def _load_training_and_holdout(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "postings", spread), load(
        spark, data_dir, "holdout_postings", spread
    )


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job and return each posting with its split, encoded features and target."""
    postings = load(spark, data_dir, "postings", spread=True)
    return _union_splits(
        run_preparation(
            postings, new_output_folder(spark, "preparation"), load_settings()
        ).encoded
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make an exact, reproducible 80/20 random split, write both sets and return each posting's assignment."""
    settings = load_settings()
    splits = split_postings(
        load(spark, data_dir, "postings"),
        settings.preparation.train_share,
        settings.seed,
    )
    return _union_splits(
        _write_split_tables(splits, new_output_folder(spark, "split"), "postings")
    ).select("posting_id", "split")


def trim_outliers_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the top 1% of training rows by company size, then the top 1% of the remaining rows by salary."""
    postings = load(spark, data_dir, "postings").select(
        "posting_id", "company_size", "mean_salary"
    )
    return trim_in_sequence(
        postings,
        {"company_size": "size_bound", "mean_salary": "salary_bound"},
        OUTLIER_QUANTILE,
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the holdout postings using training set statistics."""
    training, holdout = _load_training_and_holdout(spark, data_dir)
    return (
        Imputer.fit(training)
        .transform(holdout)
        .select("posting_id", *MODE_IMPUTED_COLUMNS, "company_size")
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the holdout categories and return one row per posting and active feature."""
    training, holdout = _load_training_and_holdout(spark, data_dir)
    modes = learn_modes(training)
    encoded = CategoryEncoder.fit(fill_nulls_with_modes(training, modes)).transform(
        fill_nulls_with_modes(holdout, modes)
    )
    features = encoded.select(
        "posting_id", F.explode_outer("category_features").alias("feature")
    ).dropna()
    return features.withColumn("source_column", F.substring_index("feature", "_", 1))


def multi_hot_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the holdout skills and return one row per posting and active feature."""
    training, holdout = _load_training_and_holdout(spark, data_dir, spread=True)
    encoded = SkillEncoder.fit(training).transform(holdout)
    return encoded.select(
        "posting_id", F.explode_outer("skill_features").alias("feature")
    ).dropna()


def encode_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout posting's standardised company size, seniority rank, and log-transformed size and salary."""
    training, holdout = _load_training_and_holdout(spark, data_dir)
    imputer = Imputer.fit(training)
    encoded = NumberEncoder.fit(imputer.transform(training)).transform(
        imputer.transform(holdout)
    )
    return encoded.select(
        "posting_id",
        "size_scaled",
        "seniority_rank",
        to_log_scale(F.col("company_size")).alias("log_size"),
        to_log_scale(F.col("mean_salary")).alias("log_salary"),
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessing state learned from all postings, saved and read back."""
    preprocessor = Preprocessor.fit(load(spark, data_dir, "postings", spread=True))
    return save_preprocessor(preprocessor, new_output_folder(spark, "preprocessor"))


def apply_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout postings using only the saved preprocessor state, keeping salaries in euros."""
    training, holdout = _load_training_and_holdout(spark, data_dir, spread=True)
    output = new_output_folder(spark, "encoding")
    save_preprocessor(Preprocessor.fit(training), artifact_folder(output))
    return run_encoding(holdout, artifact_folder(output), output)
