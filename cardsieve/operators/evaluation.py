"""Exact evaluation metrics for how well a score separates fraud from genuine payments.

Scores are never binned or sampled. Ranks come from ``ordering.running_totals``, which avoids a single-task
bottleneck on large tables and on skewed scores, such as one value shared by a third of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    when,
)

from cardsieve.cluster import materialize
from cardsieve.functions.columns import Names, as_names, holds, alias_columns
from cardsieve.functions.numbers import (
    cents,
    null_to_zero,
    share,
    fraction_to_count,
    nan_to_null,
)
from cardsieve.functions.times import utc_week_start
from cardsieve.operators.monitoring import filter_scored
from cardsieve.operators.ordering import running_totals

DECLINE_RATE = 0.05

CONFUSION_COUNTS = {
    "true_positives": "_alert AND is_fraud = 1",
    "false_positives": "_alert AND is_fraud = 0",
    "true_negatives": "NOT _alert AND is_fraud = 0",
    "false_negatives": "NOT _alert AND is_fraud = 1",
}

# Accuracy passed to percentile_approx when finding the score band that contains the cutoff.
BAND_ACCURACY = 2500


def labelled_scores(log: DataFrame, score: str = "score") -> DataFrame:
    return filter_scored(log, score).filter("is_fraud IS NOT NULL")


def _count(condition: str, weight: str | None = None) -> Column:
    return expr(f"coalesce(sum({weight or 1}) FILTER (WHERE {condition}), 0)")


def _class_counts(weight: str | None = None) -> dict[str, Column]:
    return {
        "frauds": _count("is_fraud = 1", weight),
        "genuine": _count("is_fraud = 0", weight),
    }


def _fraud_cents() -> Column:
    return null_to_zero(F.sum(when(col("is_fraud") == 1, cents("amount"))))


def confusion(
    log: DataFrame, score: str = "score", cutoff: float = 500, weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall, predicting fraud for scores above ``cutoff``.

    ``weight`` names an optional sample weight column.
    """
    predictions_df = labelled_scores(log, score).withColumn(
        "_alert", col(score) > cutoff
    )
    counts = [
        _count(condition, weight).alias(name)
        for name, condition in CONFUSION_COUNTS.items()
    ]
    return with_confusion_rates(predictions_df.agg(*counts))


def with_confusion_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall, computed from the ``CONFUSION_COUNTS`` columns."""
    return counts.withColumns(
        {
            "accuracy": share(
                expr("true_positives + true_negatives"),
                expr(" + ".join(CONFUSION_COUNTS)),
            ),
            "precision_rate": share(
                "true_positives", expr("true_positives + false_positives")
            ),
            "recall_rate": share(
                "true_positives", expr("true_positives + false_negatives")
            ),
        }
    )


def area_under_roc(
    log: DataFrame, score: str = "score", by: Names = (), weight: str | None = None
) -> DataFrame:
    """Compute ROC AUC: the fraction of fraud/genuine pairs where the fraud scores higher, counting ties as half.

    ``roc_auc`` is null if either class is missing. ``weight`` names an optional sample weight column.
    """
    cumulative_df = running_totals(
        labelled_scores(log, score), score, _class_counts(weight), by
    )
    return cumulative_df.groupBy(*as_names(by)).agg(
        expr("coalesce(sum(frauds), 0) AS fraud_count"),
        expr("coalesce(sum(genuine), 0) AS genuine_count"),
        expr(
            "try_divide(sum(frauds * (genuine_before + genuine / 2)), double(sum(frauds)) * sum(genuine)) roc_auc"
        ),
    )


def precision_recall(log: DataFrame, score: str = "score") -> DataFrame:
    """Compute the precision-recall curve. Each distinct score is a ``threshold`` that flags rows strictly above it."""
    labelled_df = labelled_scores(log, score).withColumn("_falling", -col(score))
    cumulative_df = running_totals(
        labelled_df, "_falling", _class_counts() | {"cents": _fraud_cents()}
    )
    flagged_count = expr("frauds_before + genuine_before")
    return cumulative_df.select(
        expr("0 - _falling AS threshold"),
        flagged_count.alias("flagged_count"),
        col("frauds_before").alias("detected_count"),
        share("frauds_before", flagged_count).alias("precision_rate"),
        share("frauds_before", "frauds_total").alias("recall_rate"),
        share("cents_before", "cents_total").alias("fraud_value_detection_rate"),
    )


def _decline_groups(
    log: DataFrame, rate: float, score: str, ties: Sequence[str]
) -> DataFrame:
    """Group rows in decline order. ``taken`` is the number of each group's ``payments`` that are declined.

    Approximate percentiles have bounded error, so they give a narrow score band that contains the cutoff. Rows
    above and below the band collapse into one group each, so only the band is shuffled and ranked.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"a decline rate lies from 0 to 1, not at {rate}")
    scored_df = filter_scored(log, score)
    quantiles = [
        max(0.0, 1 - rate - 2 / BAND_ACCURACY),
        min(1.0, 1 - rate + 2 / BAND_ACCURACY),
    ]
    row_count, band = scored_df.agg(
        count("*"), percentile_approx(score, quantiles, BAND_ACCURACY)
    ).first()
    low, high = band or (0.0, 0.0)
    decline_count = int(row_count * rate)

    score_col = col(score)
    sort_keys = {
        "_falling": when(score_col > high, float("-inf"))
        .when(score_col < low, float("inf"))
        .otherwise(-score_col)
    }
    sort_keys |= {
        f"_{name}": when(score_col.between(low, high), col(name)) for name in ties
    }
    measures = {
        "payments": count("*"),
        "frauds": _count("is_fraud = 1"),
        "cents": _fraud_cents(),
    }
    groups_df = running_totals(
        scored_df.withColumns(sort_keys),
        list(sort_keys),
        measures | {"lowest_score": F.min(score_col)},
    )
    return groups_df.withColumn(
        "taken",
        expr(f"greatest(0, least(payments, {decline_count}L - payments_before))"),
    )


def with_declined(
    df: DataFrame,
    eligible: Column,
    rate: float = DECLINE_RATE,
    score: str = "score",
    tiebreaker: str = "transaction_id",
) -> DataFrame:
    """Add a ``declined`` flag that is true only for the ``eligible`` rows that ``decline_detection`` declines."""
    groups_df = _decline_groups(df.filter(eligible), rate, score, [tiebreaker])
    cutoff_group = (
        groups_df.filter("taken > 0").orderBy(desc("payments_before")).first()
    )
    if cutoff_group is None:
        return df.withColumn("declined", lit(False))
    score_col = nan_to_null(score)
    cutoff_id = cutoff_group[f"_{tiebreaker}"]
    declined_on_tie = lit(True) if cutoff_id is None else col(tiebreaker) <= cutoff_id
    is_declined = eligible & (
        (score_col > cutoff_group.lowest_score)
        | (score_col == cutoff_group.lowest_score) & declined_on_tie
    )
    flagged_df = df.withColumn("declined", holds(is_declined))
    if cutoff_group.taken == cutoff_group.payments:
        return flagged_df
    at_cutoff = holds(
        col("declined")
        & (score_col == cutoff_group.lowest_score)
        & (col(tiebreaker) == cutoff_id)
    )
    duplicates_df = materialize(
        flagged_df.filter(at_cutoff).withColumn("_copy", monotonically_increasing_id())
    )
    ranked_df = running_totals(duplicates_df, "_copy", {"copies": count("*")})
    first_approved_id = ranked_df.filter(
        col("copies_before") == cutoff_group.taken
    ).first()["_copy"]
    return flagged_df.filter(~at_cutoff).union(
        duplicates_df.withColumn("declined", col("_copy") < first_approved_id).drop(
            "_copy"
        )
    )


def decline_detection(
    log: DataFrame,
    rate: float = DECLINE_RATE,
    score: str = "score",
    ties: Sequence[str] = ("transaction_id",),
) -> DataFrame:
    """Compute the fraud count and value detected by declining the top ``rate`` fraction of rows by score.

    The number of declines is rounded down, and the ``ties`` columns break ties between equal scores. Rows that
    still tie must be duplicates; the cutoff may fall among them.
    """
    groups_df = _decline_groups(log, rate, score, ties)
    detected = {
        name: expr(
            f"coalesce(sum(IF(taken = payments, {name}, {name} / payments * taken)), 0)"
        )
        for name in ("frauds", "cents")
    }
    metrics = {
        "scored_count": null_to_zero(F.sum("payments")),
        "declined_count": null_to_zero(F.sum("taken")),
        "cutoff_score": expr("min(lowest_score) FILTER (WHERE taken > 0)"),
        "fraud_count": null_to_zero(F.sum("frauds")),
        "detected_count": detected["frauds"].cast("bigint"),
        "fraud_detection_rate": share(detected["frauds"], F.sum("frauds")),
        "fraud_value_detection_rate": share(detected["cents"], F.sum("cents")),
    }
    return groups_df.agg(*alias_columns(metrics))


def weekly_thresholds(log: DataFrame, rate: float = DECLINE_RATE) -> DataFrame:
    """Find the lowest threshold per week that declines at most ``rate`` of the genuine payments.

    ``previous_decline_rate`` is the genuine decline rate that the previous week's threshold would have produced.
    """
    labelled_df = labelled_scores(log).select(
        utc_week_start("ts").alias("week_start"), "score", "is_fraud"
    )
    cumulative_df = running_totals(
        labelled_df.withColumn("_falling", -col("score")),
        "_falling",
        _class_counts(),
        "week_start",
    )
    candidates_df = cumulative_df.filter(
        (col("genuine") > 0)
        & (col("genuine_before") <= fraction_to_count("genuine_total", rate))
    )
    thresholds_df = materialize(
        candidates_df.groupBy("week_start").agg(
            F.max("genuine_total").alias("genuine_count"),
            F.max("frauds_total").alias("fraud_count"),
            expr("0 - max(_falling) AS threshold"),
            share(F.max("genuine_before"), F.max("genuine_total")).alias(
                "genuine_decline_rate"
            ),
            share(F.max("frauds_before"), F.max("frauds_total")).alias(
                "fraud_detection_rate"
            ),
        )
    )
    # Safe to broadcast: this table has only one row per week.
    previous_thresholds_df = broadcast(
        thresholds_df.selectExpr(
            "date_add(week_start, 7) AS week_start", "threshold AS previous_threshold"
        )
    )
    previous_rates_df = (
        labelled_df.filter("is_fraud = 0")
        .join(previous_thresholds_df, "week_start")
        .groupBy("week_start", "previous_threshold")
        .agg(
            expr(
                "count_if(score > previous_threshold) / count(*) AS previous_decline_rate"
            )
        )
    )
    return thresholds_df.join(previous_rates_df, "week_start", "left")
