"""Validate and parse delivered CSV files of cleaned postings, stored as rows of ``file_id`` and ``content``.

Column order varies by file, so the positions of the required columns are resolved once per file and carried on each of
its records. No join or shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import csv_text
from postlens.functions.numbers import DECIMAL, finite
from postlens.operators.relational import compute_once
from postlens.schemas import CLEANED_COLUMNS, MODEL_INPUTS, NUMBER_COLUMNS

# Strings that export tools use to represent null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, its missing training and scoring columns, and a ``verdict``.

    The verdict is 'empty' if there are no data records, else 'training', 'scoring_only' or 'rejected' based on the header.
    """
    content = F.coalesce("content", F.lit(""))
    header = F.transform(
        csv_text.fields(csv_text.extract_header(content)), csv_text.unquote
    )
    missing = {
        "missing_training": F.array_except(F.lit(sorted(CLEANED_COLUMNS)), "header"),
        "missing_scoring": F.array_except(F.lit(sorted(MODEL_INPUTS)), "header"),
    }
    verdict = (
        F.when(~csv_text.has_data_records(content), "empty")
        .when(F.size("missing_training") == 0, "training")
        .when(F.size("missing_scoring") == 0, "scoring_only")
        .otherwise("rejected")
    )
    return (
        compute_once(files_df, {"header": header})
        .withColumns(missing)
        .withColumn("verdict", verdict)
    )


def parse_records(validated_df: DataFrame) -> DataFrame:
    """Parse the files that :func:`validate_files` accepted for training into one row per record.

    Returns ``file_id``, ``record_no`` and the typed columns. Malformed records also have an error description in
    ``reason`` and their raw text in ``record``.
    """
    positions = F.transform(
        F.lit(list(CLEANED_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    files_df = compute_once(
        validated_df.filter(F.col("verdict") == "training"), {"positions": positions}
    )
    exploded = F.posexplode(csv_text.split_records(F.col("content"))).alias(
        "record_no", "record"
    )
    df = files_df.select(
        "file_id", F.size("header").alias("width"), "positions", exploded
    ).filter("record_no > 0")
    df = compute_once(df, {"fields": csv_text.fields(F.col("record"))})

    raw_values = F.transform(
        "positions", lambda position: csv_text.unquote(F.get("fields", position))
    )
    df = compute_once(
        df,
        {
            "texts": F.transform(
                raw_values, lambda text: F.when(~text.isin(*NULL_TOKENS), text)
            )
        },
    )
    text_columns = {
        name: F.get("texts", index) for index, name in enumerate(CLEANED_COLUMNS)
    }
    df = compute_once(
        df, {name: _parse_decimal(text_columns[name]) for name in NUMBER_COLUMNS}
    )

    numeric_errors = (
        F.when(
            text_columns[name].isNotNull() & finite(name).isNull(),
            f"{name} is not a number",
        )
        for name in NUMBER_COLUMNS
    )
    reason = F.coalesce(
        F.when(
            csv_text.has_unclosed_quote(F.element_at("fields", -1)), "unclosed quote"
        ),
        F.when(F.size("fields") > F.col("width"), "more fields than the header"),
        *numeric_errors,
    )
    typed_columns = (
        name if name in NUMBER_COLUMNS else text.alias(name)
        for name, text in text_columns.items()
    )
    parsed_df = df.select(
        "file_id", "record_no", "record", *typed_columns, reason.alias("reason")
    )
    return parsed_df.withColumn(
        "record", F.when(F.isnotnull("reason"), F.col("record"))
    )


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(rf"\A{DECIMAL}\z"), text.try_cast("double"))
