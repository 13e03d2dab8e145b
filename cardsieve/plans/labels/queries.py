"""Late-arriving fraud labels and the table versions they create.

Version 0 is the initial load of payments. Versions 1 to 3 apply the label reports from days 30, 60 and 90.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsieve.jobs import labels as jobs
from cardsieve.operators import labels
from cardsieve.operators.joins import flag_members
from cardsieve.operators.rules import RELABEL_RULE
from cardsieve.plans import FIRST_CUTOFF
from cardsieve.sources.tables import load
from cardsieve.sources.versioned import VersionedTable
from cardsieve.workspace import Workspace

OUTPUT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_type",
    "merchant",
    "is_fraud",
)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "daily_transactions"), load(
        spark, data_dir, "label_updates"
    )


def _store_versions(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = Workspace.scratch(spark).table("payments")
    jobs.write_label_versions(table, *_load_inputs(spark, data_dir))
    return table


def _build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_label_timeline(_store_versions(spark, data_dir))


def merge_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments, merge in the day-30 reports, and flag the matched rows."""
    payments, reports = _load_inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    table = workspace.table("payments")
    table.write(payments)
    jobs.apply_label_batch(workspace, reports.filter("label_day = 30"), "payments")
    return table.read(changed_in="changed_in").select(
        *OUTPUT_COLUMNS, expr("changed_in = 1 AS matched")
    )


def flag_confirmed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel each payment according to whether any report confirms it as fraud."""
    payments, reports = _load_inputs(spark, data_dir)
    original_labels = payments.selectExpr(
        "transaction_id", "amount", "is_fraud AS was_fraud"
    )
    return flag_members(
        original_labels, reports.filter("is_fraud"), "transaction_id", "is_fraud"
    )


def snapshot_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four versions and read the snapshot at version 2, with the version that last set each label."""
    return (
        _store_versions(spark, data_dir)
        .read(2, changed_in="label_version")
        .select(*OUTPUT_COLUMNS, "label_version")
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four versions and return the audit history of each version's changes."""
    return jobs.build_audit_history(_store_versions(spark, data_dir))


def label_maturity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four versions and report the fraud known as of each version."""
    return jobs.report_label_maturity(
        Workspace.scratch(spark), *_load_inputs(spark, data_dir)
    )["curve"]


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount for each label transition from day 0 to day 90."""
    return labels.transitions(_build_timeline(spark, data_dir), old=0, new=3)


def cutoff_versus_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current table, filtered through the end of January, with the snapshot from that date."""
    return labels.compare_labels_at_cutoff(
        _build_timeline(spark, data_dir), FIRST_CUTOFF, version=0
    )


def detection_by_label_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorer's detection rates against each version's labels."""
    payments, reports = _load_inputs(spark, data_dir)
    timeline = labels.label_timeline(
        payments,
        labels.changes_from_reports(reports),
        range(len(labels.LABEL_DAYS) + 1),
    )
    return labels.detection_by_version(
        load(spark, data_dir, "scored_transactions"), timeline
    )


def relabel_and_compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shop payments, overwrite them with a version relabelled by rule, and compare the label counts."""
    table = jobs.write_and_relabel(
        Workspace.scratch(spark), load(spark, data_dir, "web_transactions")
    )
    rule_match_count = expr(
        f"count_if(version = 1 AND {RELABEL_RULE}) AS over_900_count"
    )
    return labels.compare_versions(
        {0: table.read(0), 1: table.read(1)}, extra=[rule_match_count]
    )
