"""Mergeable relative-error quantile sketches, stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts non-negative values in logarithmic buckets. Sketches are merged by summing their counts, so results
are independent of partitioning and row order, and sketches of earlier batches can be saved and merged with new
ones. Each group has at most a few thousand buckets, regardless of its size.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, when

# Quantiles are overestimated by at most this factor and never underestimated. Values below EPSILON are clamped to it.
BUCKET_GROWTH_FACTOR = 1.01
EPSILON = 1e-9


def build_sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the count ``n`` of non-null values per group and ``bucket``."""
    bucket = floor(
        F.log(greatest(value, lit(EPSILON))) / log(BUCKET_GROWTH_FACTOR)
    ).alias("bucket")
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from different batches or finer-grained groups into one sketch per group."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one column per named quantile in ``levels``."""
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError("quantile levels lie between 0 and 1")
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("n").over(group_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(group_window)
    upper_bound = F.pow(lit(BUCKET_GROWTH_FACTOR), col("bucket") + 1)
    quantile_exprs = [
        F.min(when(col("share") >= level, upper_bound)).alias(name)
        for name, level in levels.items()
    ]
    return (
        sketches_df.withColumn("share", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), *quantile_exprs)
    )
