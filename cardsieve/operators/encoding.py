"""Encode numeric columns and categorical columns of any cardinality as one feature vector per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StringType

from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import running_totals

# Smoothing pseudo-count: each category is treated as having this many extra payments at the overall fraud rate.
PRIOR_PAYMENTS = 20


def infer_feature_kinds(
    df: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()
) -> dict[str, str]:
    """Classify string columns and those listed in ``categorical`` as 'categorical', and the rest as 'continuous'."""
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return {
        name: (
            "categorical"
            if name in string_cols or name in categorical
            else "continuous"
        )
        for name in features
    }


def category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``feature`` and ``value`` rows, dropping nulls."""
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    return strings_df.unpivot([], list(columns), "feature", "value").filter(
        "value IS NOT NULL"
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based ordinal ``code`` to each column's distinct values, in code point order."""
    ranked_df = running_totals(
        category_values(df, columns), "value", {"values": lit(1)}, by="feature"
    )
    return ranked_df.select("feature", "value", col("values_before").alias("code"))


def smoothed_fraud_rates(
    df: DataFrame, columns: Sequence[str], overall_rate: float
) -> DataFrame:
    """Compute the smoothed fraud ``rate`` per ``feature`` and ``value`` from labelled rows weighted by ``weight``."""
    strings_df = df.select(
        "is_fraud", "weight", *[col(name).cast("string") for name in columns]
    )
    smoothed_frauds = (
        F.sum(col("is_fraud") * col("weight")) + PRIOR_PAYMENTS * overall_rate
    )
    values_df = strings_df.unpivot(
        ["is_fraud", "weight"], list(columns), "feature", "value"
    )
    return values_df.groupBy("feature", "value").agg(
        (smoothed_frauds / (F.sum("weight") + PRIOR_PAYMENTS)).alias("rate")
    )


def with_feature_vector(
    df: DataFrame, kinds: dict[str, str], codes: DataFrame
) -> DataFrame:
    """Add a ``features`` array in the order of ``kinds``. Categories missing from ``codes`` are encoded as null."""
    encoded_df, feature_cols = df, []
    for name, kind in kinds.items():
        if kind == "categorical":
            value = col("value").try_cast(df.schema[name].dataType).alias(name)
            lookup_df = codes.filter(col("feature") == name).select(
                value, col("code").alias(f"_code_{name}")
            )
            encoded_df = lookup_join(encoded_df, lookup_df, name, key_source=df)
        feature_cols.append(
            col(f"_code_{name}" if kind == "categorical" else name).cast("double")
        )
    return encoded_df.select(*df.columns, array(*feature_cols).alias("features"))
