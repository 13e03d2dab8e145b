"""Type casting, filtering and data quality checks for payment tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id
from pyspark.sql.types import StringType, StructType

from cardsieve.functions.columns import Names, any_of, as_expression, as_names, holds
from cardsieve.functions.parsing import parse_as
from cardsieve.functions.times import in_lookback

# Predicates that flag a stored payment as a bad record.
QUALITY_RULES = {
    "bad_amount": "amount <= 0",
    "missing_card_type": "card_type IS NULL",
    "missing_merchant": "merchant IS NULL",
}

HIGH_AMOUNT_THRESHOLD = 500
PREVIEW_COLUMNS = ("transaction_id", "amount", "card_type", "merchant", "is_fraud")


def normalize_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types. Values that fail to convert become null."""
    casts = {}
    for field in schema:
        current_type = df.schema[field.name].dataType
        if isinstance(current_type, StringType):
            casts[field.name] = parse_as(field.name, field.dataType)
        elif current_type != field.dataType:
            casts[field.name] = col(field.name).try_cast(field.dataType)
    return df.withColumns(casts)


def feature_columns(df: DataFrame, exclude: Names) -> list[str]:
    """Return column names in schema order, omitting the IDs, label and other non-features in ``exclude``."""
    excluded = set(as_names(exclude))
    return [name for name in df.columns if name not in excluded]


def lookback(
    df: DataFrame, as_of: date, days: int, date_col: str = "transaction_date"
) -> DataFrame:
    """Keep rows dated from ``days`` days before ``as_of`` through ``as_of``. Later and null dates are excluded."""
    return df.filter(in_lookback(date_col, as_of, days))


def filter_by_cutoff(
    df: DataFrame, cutoff: date, date_col: str = "transaction_date"
) -> DataFrame:
    """Keep rows dated on or before ``cutoff``. Labels have their current values, not those as of the cutoff."""
    return df.filter(col(date_col) <= cutoff)


def find_bad_records(
    df: DataFrame, rules: Mapping[str, Column | str] = QUALITY_RULES
) -> DataFrame:
    """Return rows flagged by at least one rule, with a boolean column per rule."""
    invalid_df = df.filter(any_of(as_expression(rule) for rule in rules.values()))
    return invalid_df.withColumns({name: holds(rule) for name, rule in rules.items()})


def count_bad_records(
    df: DataFrame, rules: Mapping[str, Column | str] = QUALITY_RULES
) -> DataFrame:
    """Return a single row with the total row count, bad record count and failure count per rule."""
    conditions = {name: as_expression(rule) for name, rule in rules.items()}
    return df.agg(
        count("*").alias("row_count"),
        count_if(any_of(conditions.values())).alias("bad_count"),
        *[
            count_if(condition).alias(f"{name}_count")
            for name, condition in conditions.items()
        ],
    )


def with_high_amount(
    df: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Add ``high_amount``: 1 above the threshold, else 0. Training and live scoring both use this."""
    return df.withColumn("high_amount", holds(col("amount") > threshold).cast("int"))


def with_surrogate_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Prepend a unique, non-consecutive surrogate key. It is stable only once the rows have been written."""
    return df.select(monotonically_increasing_id().alias(id_col), "*")


def preview(
    df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows, sorted by the selected columns so the preview is deterministic."""
    return df.select(*columns).orderBy(*columns).limit(limit)
