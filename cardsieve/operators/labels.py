"""Late-arriving fraud labels and how they change across table versions.

A *timeline* is the payment table with one ``is_fraud_v<N>`` column per version. Building it takes a single join,
after which any comparison of versions is an aggregation.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from cardsieve.functions.columns import Names, as_names, alias_columns
from cardsieve.functions.numbers import money_sum, money_sum_if, percentage
from cardsieve.operators.joins import lookup_join, union_tables
from cardsieve.operators.monitoring import THRESHOLDS, detection_report

# Days after the initial load on which batches of label reports are merged.
LABEL_DAYS = (30, 60, 90)


def label_at(version: int) -> str:
    return f"is_fraud_v{version}"


def timeline_versions(timeline: DataFrame) -> list[int]:
    return [
        int(match[1])
        for name in timeline.columns
        if (match := re.fullmatch(r"is_fraud_v(\d+)", name))
    ]


def latest_reports(reports: DataFrame, by: Names = ()) -> DataFrame:
    """Return each payment's latest label by ``update_id``, along with its ``report_count``."""
    return reports.groupBy("transaction_id", *as_names(by)).agg(
        max_by("is_fraud", "update_id").alias("is_fraud"),
        count("*").alias("report_count"),
    )


def changes_from_reports(
    reports: DataFrame, label_days: Sequence[int] = LABEL_DAYS
) -> DataFrame:
    """Return the latest report per payment and batch, with ``version`` as the 1-based index into ``label_days``."""
    batches = reports.filter(col("label_day").isin(*label_days))
    version = array_position(lit(list(label_days)), col("label_day")).cast("int")
    return latest_reports(batches.withColumn("version", version), by="version")


def _pivot_changes(changes: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Pivot changes to one row per payment, with a ``_reported<N>`` flag and ``_label<N>`` value per version."""
    return changes.groupBy("transaction_id").agg(
        count("*").alias("_changes"),
        *[
            expr(f"bool_or(version = {version}) AS _reported{version}")
            for version in versions
        ],
        *[
            expr(f"max(is_fraud) FILTER (WHERE version = {version}) AS _label{version}")
            for version in versions
        ],
    )


def _effective_labels(versions: Sequence[int]) -> list[Column]:
    base_version, *later_versions = versions
    labels = [col("is_fraud").alias(label_at(base_version))]
    when_clauses = ""
    for version in later_versions:
        when_clauses = f"WHEN _reported{version} THEN _label{version} {when_clauses}"
        labels.append(
            expr(f"CASE {when_clauses} ELSE is_fraud END AS {label_at(version)}")
        )
    return labels


def label_timeline(
    payments: DataFrame, changes: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Add a label column for each version. ``payments`` is the snapshot at the first of ``versions``.

    ``changes`` has one row per ``transaction_id`` and ``version``. Each change overwrites the previous label,
    even if the new label is null.
    """
    joined = lookup_join(
        payments, _pivot_changes(changes, versions[1:]), "transaction_id"
    )
    return joined.select(*payments.columns, *_effective_labels(versions))


def _aggregate_to_rows(
    table: DataFrame, key_col: str, metrics: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass and return a row per set, even for an empty table."""
    rows = [
        struct(lit(key).alias(key_col), *alias_columns(aggregates))
        for key, aggregates in metrics.items()
    ]
    return table.agg(array(*rows).alias("rows")).select(inline("rows"))


def label_maturity(timeline: DataFrame) -> DataFrame:
    """Return the count and percentage of payments labelled as fraud in each version."""
    counts = {
        version: {"total_count": count("*"), "fraud_count": count_if(label_at(version))}
        for version in timeline_versions(timeline)
    }
    fraud_pct = percentage("fraud_count", "total_count")
    return _aggregate_to_rows(timeline, "version", counts).withColumn(
        "pct_fraud_known", fraud_pct
    )


def transitions(timeline: DataFrame, old: int, new: int) -> DataFrame:
    """Return the payment count and total amount per (old, new) label pair, including unchanged labels."""
    grouped = timeline.groupBy(
        col(label_at(old)).alias("old_label"), col(label_at(new)).alias("new_label")
    )
    return grouped.agg(
        count("*").alias("tx_count"), money_sum("amount").alias("total_amount")
    )


def _label_aggregates(condition: Column, label: Column) -> dict[str, Column]:
    """Build summary aggregates for a nullable boolean label over the rows matching ``condition``."""
    return {
        "row_count": count_if(condition),
        "fraud_count": count_if(condition & label),
        "unlabelled_count": count_if(condition & label.isNull()),
        "fraud_amount": money_sum_if(condition & label, "amount"),
    }


def compare_labels_at_cutoff(
    timeline: DataFrame, cutoff: date, version: int
) -> DataFrame:
    """Compare label counts up to ``cutoff`` between the latest version and the point-in-time ``version``.

    The difference is the label leakage in a training set built with only a date filter.
    """
    within_cutoff = col("transaction_date") <= cutoff
    as_of_label = col(label_at(version))
    latest_label = col(label_at(max(timeline_versions(timeline))))
    views = {
        "latest_until_cutoff": _label_aggregates(within_cutoff, latest_label),
        f"version_{version}_until_cutoff": _label_aggregates(
            within_cutoff, as_of_label
        ),
        f"version_{version}": _label_aggregates(lit(True), as_of_label),
    }
    return _aggregate_to_rows(timeline, "view_name", views)


def detection_by_version(
    log: DataFrame, timeline: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute detection metrics against each version's labels, for logged payments present in ``timeline``."""
    versions = timeline_versions(timeline)
    labels = timeline.select("transaction_id", *map(label_at, versions)).distinct()
    scores = lookup_join(
        log.select("transaction_id", "score", "amount"),
        labels,
        "transaction_id",
        "inner",
    )
    stack_args = ", ".join(
        f"{version}, int({label_at(version)})" for version in versions
    )
    stacked = scores.selectExpr(
        "score",
        "amount",
        f"stack({len(versions)}, {stack_args}) AS (version, is_fraud)",
    )
    # Unscored, unlabelled placeholder rows keep versions without scores in the report and affect no detection metric.
    placeholders = log.sparkSession.range(1).select(
        explode(lit(versions)).alias("version")
    )
    report = detection_report(
        stacked.unionByName(placeholders, allowMissingColumns=True),
        thresholds,
        by="version",
    )
    return report.select(
        "version",
        "threshold",
        "fraud_count",
        "detected_count",
        "fraud_detection_rate",
        "fraud_value_detection_rate",
    )


def label_merge_stats(
    payments: DataFrame, changes: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Return merge metrics per version: total rows, unmatched report ids, matched rows and changed rows."""
    distinct_payments = payments.groupBy("transaction_id").agg(
        count("*").alias("copies"), F.max("is_fraud").alias("is_fraud")
    )
    joined = distinct_payments.join(
        _pivot_changes(changes, versions), "transaction_id", "full"
    )

    def count_rows_where(condition: str) -> Column:
        return expr(f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)")

    metrics = {
        version: {
            "row_count": count_rows_where("true"),
            "unknown_ids": expr(f"count_if(_reported{version} AND copies IS NULL)"),
            "matched_rows": count_rows_where(f"_reported{version}"),
            "changed_rows": count_rows_where(
                f"{label_at(version)} IS DISTINCT FROM {label_at(previous)}"
            ),
        }
        for previous, version in zip([versions[0], *versions], versions)
    }
    return _aggregate_to_rows(
        joined.select("*", *_effective_labels(versions)), "version", metrics
    )


def compare_versions(
    tables: Mapping[int, DataFrame], extra: Sequence[Column] = ()
) -> DataFrame:
    """Return a single row with the total, fraud and unlabelled row counts of each version.

    Schemas may differ between versions. ``extra`` aggregates run over their union, which has a ``version`` column.
    """
    label = col("is_fraud").cast("int")
    unioned = union_tables(
        {
            version: table.withColumn("is_fraud", label)
            for version, table in tables.items()
        },
        "version",
    )
    conditions = {
        "rows": "true",
        "frauds": "is_fraud = 1",
        "unlabelled": "is_fraud IS NULL",
    }
    counts = [
        expr(f"count_if(version = {version} AND {condition}) AS {name}_v{version}")
        for name, condition in conditions.items()
        for version in tables
    ]
    return unioned.agg(*counts, *extra)
