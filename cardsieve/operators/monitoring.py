"""Monitoring reports for a score log: alert volumes, detection metrics and score distributions.

Scores range from 0 to 1000; higher is riskier. A null or NaN score is neither above nor below any threshold.
Reports that use a single aggregation also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    when,
    width_bucket,
)

from cardsieve.cluster import materialize_for_join
from cardsieve.functions.columns import Names, as_names, alias_columns
from cardsieve.functions.numbers import cents, null_to_zero, share, nan_to_null
from cardsieve.functions.times import utc_date
from cardsieve.operators.ordering import latest_per_key

# Score thresholds: the set compared in reports, the alerting threshold, and the score below which
# a fraud counts as missed.
THRESHOLDS = (900, 850, 800, 750, 700)
ALERT_THRESHOLD = 800
MISSED_BELOW = 500

SWEEP_COLUMNS = (
    "threshold",
    "flagged_count",
    "detected_count",
    "detected_value",
    "fraud_detection_rate",
    "fraud_value_detection_rate",
)
MONITOR_COLUMNS = (
    "threshold",
    "flagged_count",
    "fraud_detection_rate",
    "fraud_value_detection_rate",
    "total_count",
    "fraud_count",
    "missed_count",
)


def with_clean_score(log: DataFrame) -> DataFrame:
    """Replace NaN scores with null."""
    return log.withColumn("score", nan_to_null("score"))


def filter_scored(log: DataFrame, score_col: str = "score") -> DataFrame:
    return log.filter(isnotnull(score_col) & ~isnan(score_col))


def count_labels(rows: DataFrame, by: Names = ()) -> DataFrame:
    """Return ``tx_count`` per segment and label. Null segments and labels form their own groups."""
    return rows.groupBy(*as_names(by), "is_fraud").agg(count("*").alias("tx_count"))


def _summary_aggregates(missed_below: float) -> list[Column]:
    return [
        expr("count(*) AS total_count"),
        expr("count_if(is_fraud = 1) AS fraud_count"),
        expr("count(*) - count_if(is_fraud = 1) AS genuine_count"),
        expr("count(score) AS scored_count"),
        count_if((col("is_fraud") == 1) & (col("score") < missed_below)).alias(
            "missed_count"
        ),
    ]


def summary_counts(log: DataFrame, missed_below: float = MISSED_BELOW) -> DataFrame:
    """Return a single row of summary counts. Unlabelled payments count as genuine."""
    return with_clean_score(log).agg(*_summary_aggregates(missed_below))


def detection_report(
    log: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    by: Names = (),
    missed_below: float = MISSED_BELOW,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return summary counts, alert counts and fraud detection metrics per group and threshold.

    All thresholds and any ``extra`` aggregates are computed in a single aggregation. Unscored frauds are included
    in the denominators of both detection rates.
    """
    by = as_names(by)
    threshold_structs = ", ".join(
        f"""struct(
            {threshold} AS threshold,
            count_if(score > {threshold}) AS flagged_count,
            count_if(score > {threshold} AND is_fraud = 1) AS detected_count,
            count_if(score > {threshold} AND is_fraud = 0) AS false_alert_count,
            coalesce(sum(_fraud_cents) FILTER (WHERE score > {threshold}), 0) AS _detected_cents)"""
        for threshold in [
            f"{value:d}" if isinstance(value, int) else f"{float(value)!r}D"
            for value in thresholds
        ]
    )
    totals = (
        with_clean_score(log)
        .withColumn("_fraud_cents", when(col("is_fraud") == 1, cents("amount")))
        .groupBy(*by)
        .agg(
            *_summary_aggregates(missed_below),
            *extra,
            expr("coalesce(sum(_fraud_cents), 0) AS _fraud_cents"),
            expr(f"array({threshold_structs}) AS _thresholds"),
        )
    )
    return (
        totals.select("*", inline("_thresholds"))
        .withColumns(
            {
                "detected_value": expr("_detected_cents / 100"),
                "missed_value": expr("(_fraud_cents - _detected_cents) / 100"),
                "fraud_detection_rate": share("detected_count", "fraud_count"),
                "fraud_value_detection_rate": share("_detected_cents", "_fraud_cents"),
            }
        )
        .drop("_thresholds", "_fraud_cents", "_detected_cents")
    )


def segment_detection(
    log: DataFrame, dimensions: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return the detection report per ``dimension`` and ``segment``, including null segments.

    Adds ``precision_rate`` and ``genuine_decline_rate`` (false positive rate). Both exclude unlabelled payments.
    """
    base_cols = ["score", "amount", "is_fraud"]
    cast_df = log.select(*base_cols, *[col(name).cast("string") for name in dimensions])
    segments = cast_df.unpivot(base_cols, list(dimensions), "dimension", "segment")
    genuine_count = expr("count_if(is_fraud = 0) AS _genuine")
    rates = {
        "precision_rate": share(
            "detected_count", expr("detected_count + false_alert_count")
        ),
        "genuine_decline_rate": share("false_alert_count", "_genuine"),
    }
    report = detection_report(
        segments, thresholds, ["dimension", "segment"], extra=[genuine_count]
    )
    return report.withColumns(rates).drop("_genuine")


def daily_workload(
    log: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return alert metrics per UTC date and threshold, zero-filling missing days in the log's date range."""
    daily = materialize_for_join(
        detection_report(
            log.withColumn("alert_date", utc_date("ts")), thresholds, by="alert_date"
        )
    )
    date_spine = (
        daily.agg(sequence(F.min("alert_date"), F.max("alert_date")).alias("dates"))
        .select(explode("dates").alias("alert_date"))
        .withColumn("threshold", explode(lit(list(thresholds))))
    )
    metric_sources = {
        "tx_count": "total_count",
        "alert_count": "flagged_count",
        "true_alerts": "detected_count",
        "false_alerts": "false_alert_count",
        "caught_value": "detected_value",
        "missed_value": "missed_value",
    }
    return date_spine.join(daily, date_spine.columns, "left").select(
        *date_spine.columns,
        *[null_to_zero(source).alias(name) for name, source in metric_sources.items()],
    )


def _equal_width_histogram(
    values: DataFrame, bins: int, by: Sequence[str]
) -> DataFrame:
    """Count ``value`` in equal-width bins bounded by each row's ``low`` and ``high`` columns."""
    with_bounds = values.selectExpr(
        *by,
        "value",
        "IF(low = high, low - 0.5D, low) AS bottom",
        "IF(low = high, high + 0.5D, high) AS top",
    )
    bin_no = expr(
        f"int(least(1 + floor({bins} * (value - bottom) / (top - bottom)), {bins})) AS bin_no"
    )
    return (
        with_bounds.groupBy(*by, "bottom", "top", bin_no)
        .count()
        .groupBy(*by, "bottom", "top")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .selectExpr(
            *by,
            "bin_no",
            f"bottom + (bin_no - 1) * (top - bottom) / {bins} AS bin_low",
            f"bottom + bin_no * (top - bottom) / {bins} AS bin_high",
            "coalesce(try_element_at(counts, bin_no), 0) AS tx_count",
        )
    )


def histogram(rows: DataFrame, column: str = "score", bins: int = 50) -> DataFrame:
    """Return an equal-width histogram from the column's minimum to its maximum, including empty bins.

    The last bin includes the maximum. If all values are equal, the range is widened by 0.5 on each side.
    """
    values = filter_scored(rows, column).select(
        col(column).cast("double").alias("value")
    )
    bounds = values.agg(
        struct(F.min("value").alias("low"), F.max("value").alias("high"))
    ).scalar()
    return _equal_width_histogram(
        values.withColumn("bounds", bounds).select("value", "bounds.*"), bins, by=[]
    )


def recent_histograms(
    recent_df: DataFrame, sizes: Sequence[int] = (1000, 200), bins: int = 20
) -> DataFrame:
    """Return a score histogram of the latest ``window_size`` rows per size. Expects ``ordering.newest`` output."""
    exploded = filter_scored(recent_df).withColumn(
        "window_size", explode(lit(sorted(set(sizes))))
    )
    size_window = Window.partitionBy("window_size")
    values = exploded.filter("recency <= window_size").select(
        "window_size",
        col("score").alias("value"),
        F.min("score").over(size_window).alias("low"),
        F.max("score").over(size_window).alias("high"),
    )
    return _equal_width_histogram(values, bins, by=["window_size"])


def fixed_histogram(
    rows: DataFrame,
    column: str = "amount",
    low: float = 0,
    high: float = 1000,
    bins: int = 20,
) -> DataFrame:
    """Return a fixed-range histogram without empty bins. Bin 0 is underflow and bin ``bins + 1`` is overflow."""
    value = col(column)
    bin_no = when(value == high, bins).otherwise(
        width_bucket(value, lit(low), lit(high), bins)
    )
    return (
        filter_scored(rows, column)
        .groupBy(bin_no.cast("int").alias("bin_no"))
        .agg(count("*").alias("tx_count"))
    )


def score_quantiles(
    log: DataFrame,
    by: Names,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2500,
) -> DataFrame:
    """Summarize scores per segment: exact count, min, max and mean, and percentiles within n / ``accuracy`` ranks."""
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in percentiles], accuracy
    )
    exact_stats = {
        "scored_count": count("*"),
        "min_score": F.min("score"),
        "max_score": F.max("score"),
        "avg_score": avg("score"),
    }
    approx_stats = {
        f"p{percent}_score": quantiles[i] for i, percent in enumerate(percentiles)
    }
    return (
        filter_scored(log)
        .groupBy(*as_names(by))
        .agg(*alias_columns(exact_stats | approx_stats))
    )


def find_misclassified(log: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return false positives and false negatives by each payment's latest score, tagged with ``error_type``."""
    is_alert = col("score") > threshold
    latest = latest_per_key(filter_scored(log), "transaction_id", "ts")
    misclassified = latest.filter(col("is_fraud") == when(is_alert, 0).otherwise(1))
    return misclassified.withColumn(
        "error_type", when(is_alert, "false_positive").otherwise("false_negative")
    )
