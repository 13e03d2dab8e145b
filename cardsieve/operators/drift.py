"""Feature drift against a baseline period. Needs no labels, so it can warn weeks before they arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cardsieve.cluster import materialize
from cardsieve.functions.numbers import null_to_zero
from cardsieve.functions.times import utc_date, utc_week_start
from cardsieve.operators.encoding import infer_feature_kinds
from cardsieve.operators.ordering import running_totals


def _value_counts(
    df: DataFrame, features: Sequence[str], baseline_end: date
) -> DataFrame:
    """Count rows as ``n`` per week (null for the baseline), feature and value.

    Continuous values go in ``number`` and categorical values in ``text``. Both are null for a missing value.
    """
    kinds = infer_feature_kinds(df, features)
    value_structs = [
        struct(
            lit(name).alias("feature"),
            (col(name) if kind == "continuous" else lit(None))
            .cast("double")
            .alias("number"),
            (col(name) if kind == "categorical" else lit(None))
            .cast("string")
            .alias("text"),
        )
        for name, kind in kinds.items()
    ]
    week = when(utc_date("ts") > baseline_end, utc_week_start("ts")).alias("week_start")
    unpivoted_df = df.filter("ts IS NOT NULL").select(
        week, inline(array(*value_structs))
    )
    return materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("n"))
    )


def weekly_drift(
    df: DataFrame, features: Sequence[str], baseline_end: date
) -> DataFrame:
    """Compute each feature's exact weekly ``distance`` from its distribution up to and including ``baseline_end``.

    Continuous features use the Kolmogorov-Smirnov statistic and categorical features use total variation
    distance. The distance is null if either the week or the baseline has no non-null values.

    Both are evaluated only at the values seen in the week, so the cost per week does not depend on baseline size.
    """
    counts_df = _value_counts(df, features, baseline_end)
    has_value = expr("number IS NOT NULL OR text IS NOT NULL")
    in_baseline = isnull("week_start")
    values_df = counts_df.filter(has_value).withColumn(
        "value", struct("number", "text")
    )
    baseline_df = running_totals(
        values_df,
        "value",
        {"base": null_to_zero(F.sum(when(in_baseline, col("n"))))},
        "feature",
    )
    weekly_df = running_totals(
        values_df.filter(~in_baseline),
        "value",
        {"now": F.sum("n")},
        ["feature", "week_start"],
    )
    cdf_diff_before = expr(
        "now_before / now_total - try_divide(base_before, base_total)"
    )
    cdf_diff_at = expr(
        "(now_before + now) / now_total - try_divide(base_before + base, base_total)"
    )
    excess_mass = expr("greatest(now / now_total - try_divide(base, base_total), 0)")
    ks_statistic = F.max(
        when(
            isnotnull("value.number"),
            greatest(F.abs(cdf_diff_before), F.abs(cdf_diff_at)),
        )
    )
    distances_df = (
        weekly_df.join(baseline_df.filter("base_total > 0"), ["feature", "value"])
        .groupBy("week_start", "feature")
        .agg(
            coalesce(ks_statistic, least(F.sum(excess_mass), lit(1.0))).alias(
                "distance"
            )
        )
    )
    sizes_df = counts_df.groupBy("week_start", "feature").agg(
        null_to_zero(F.sum(when(has_value, col("n")))).alias("week_count"),
        null_to_zero(F.sum(when(~has_value, col("n")))).alias("null_count"),
    )
    baseline_sizes_df = sizes_df.filter(in_baseline).select(
        "feature", col("week_count").alias("baseline_count")
    )
    return (
        sizes_df.filter(~in_baseline)
        .join(baseline_sizes_df, "feature", "left")
        .join(distances_df, ["week_start", "feature"], "left")
        .fillna({"baseline_count": 0})
        .select(
            "week_start",
            "feature",
            "baseline_count",
            "week_count",
            "null_count",
            "distance",
        )
    )
