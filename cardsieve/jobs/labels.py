"""Jobs that version payments as their labels mature and audit the changes in each version."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import StructType

from cardsieve.functions.numbers import null_to_zero
from cardsieve.jobs.reports import Tables, deliver
from cardsieve.operators import labels
from cardsieve.operators.cleaning import count_bad_records, normalize_types, preview
from cardsieve.operators.rules import relabel_by_rule
from cardsieve.sources.versioned import Step, Version, VersionedTable
from cardsieve.workspace import Workspace

log = logging.getLogger(__name__)


def merge_label_batch(
    table: VersionedTable,
    reports: DataFrame,
    step: Step | None = None,
    rewrite: bool = False,
) -> Version:
    """Merge a batch of reports as a new version, updating each payment's label from its latest report.

    Logs the number of payments with duplicate reports in the batch; ``get_duplicate_reports`` lists them.
    If ``rewrite`` is set, writes the full merged table instead of only the changed labels.
    """
    if table.has_committed(step):
        return table.describe()
    observation = Observation()
    latest_reports = labels.latest_reports(reports).observe(
        observation, expr("count_if(report_count > 1) AS repeated")
    )
    commit = table.merge(
        latest_reports,
        "transaction_id",
        step,
        columns=["is_fraud"],
        check_keys=False,
        rewrite=rewrite,
    )
    log.info(
        "version %d: %d payments were reported more than once",
        commit.version,
        observation.get["repeated"],
    )
    return commit


def get_duplicate_reports(table: VersionedTable, version: int) -> DataFrame:
    """Return the ids and report counts of payments with duplicate reports in the batch merged as ``version``."""
    return (
        table.changes([version])
        .filter("report_count > 1")
        .select("transaction_id", "report_count")
    )


def apply_label_batch(
    workspace: Workspace, reports: DataFrame, name: str = "payments"
) -> DataFrame:
    """Merge one batch into the payments table with a full rewrite, then write and return its duplicate ids."""
    table = workspace.table(name)
    version = merge_label_batch(table, reports, rewrite=True).version
    report = {"repeated_ids": get_duplicate_reports(table, version)}
    return deliver(report, workspace.path(f"reports/{name}_merge_{version}"))[
        "repeated_ids"
    ]


def write_label_versions(
    table: VersionedTable,
    payments: DataFrame,
    reports: DataFrame,
    label_days: Sequence[int] = labels.LABEL_DAYS,
) -> None:
    """Write the day-0 load, then merge each day's reports. Committed steps are skipped on restart."""
    table.write(
        normalize_types(payments, StructType().add("is_fraud", "boolean")),
        ("label day", 0),
    )
    for day in sorted(label_days):
        merge_label_batch(
            table, reports.filter(col("label_day") == day), ("label day", day)
        )


def _get_changes_since_last_write(
    table: VersionedTable,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the snapshot at the last full write, the label changes merged since, and their version numbers."""
    latest = table.describe()
    versions = list(range(latest.last_write, latest.version + 1))
    payments = table.read(versions[0])
    if len(versions) > 1:
        return payments, table.changes(versions[1:]), versions
    empty_changes = payments.limit(0).selectExpr(
        "transaction_id", "is_fraud", "0L AS report_count", "0 AS version"
    )
    return payments, empty_changes, versions


def read_label_timeline(table: VersionedTable) -> DataFrame:
    """Return each payment with its label at every version since the last full write."""
    return labels.label_timeline(*_get_changes_since_last_write(table))


def build_audit_history(table: VersionedTable) -> DataFrame:
    """Return the table history since the last full write, with received, matched and changed counts per merge."""
    payments, changes, versions = _get_changes_since_last_write(table)
    update_counts = changes.groupBy("version").agg(
        F.sum("report_count").alias("update_count")
    )
    merge_stats = labels.label_merge_stats(payments, changes, versions).join(
        update_counts, "version", "left"
    )
    return (
        table.history()
        .join(merge_stats, "version")
        .select(
            "version",
            "operation",
            "committed_at",
            "row_count",
            null_to_zero("update_count").alias("update_count"),
            "unknown_ids",
            "matched_rows",
            "changed_rows",
        )
    )


def build_maturity_tables(
    table: VersionedTable, label_days: Sequence[int] = labels.LABEL_DAYS
) -> Tables:
    """Build the label maturity report tables. Only the curve joins all payments to their changes.

    Merges only update labels, so the bad record counts and preview ids come from the initial load.
    """
    payments, changes, versions = _get_changes_since_last_write(table)
    curve = labels.label_maturity(labels.label_timeline(payments, changes, versions))
    label_day = get(lit([0, *sorted(label_days)]), "version").alias("label_day")
    in_preview = col("transaction_id").isin(
        [row[0] for row in preview(payments, ["transaction_id"]).collect()]
    )
    preview_timeline = labels.label_timeline(
        payments.filter(in_preview), changes.filter(in_preview), versions
    )
    return {
        "curve": curve.select("version", label_day, *curve.columns[1:]),
        "history": table.history(),
        "bad_records": count_bad_records(payments),
        "preview": preview(
            preview_timeline.withColumn("is_fraud", col(labels.label_at(versions[-1])))
        ),
    }


def report_label_maturity(
    workspace: Workspace,
    payments: DataFrame,
    reports: DataFrame,
    label_days: Sequence[int] = labels.LABEL_DAYS,
    name: str = "payments",
) -> Tables:
    """Write the label versions, then the maturity report: ``curve``, ``history``, ``bad_records`` and ``preview``."""
    table = workspace.table(name)
    write_label_versions(table, payments, reports, label_days)
    return deliver(
        build_maturity_tables(table, label_days),
        workspace.path(f"reports/{name}_maturity"),
    )


def write_and_relabel(
    workspace: Workspace, payments: DataFrame, name: str = "shop_payments"
) -> VersionedTable:
    """Write payments, then a version relabelled by rule. The catalog entry points to the latest version."""
    table = workspace.table(name)
    catalog_name = workspace.catalog_name(name)
    table.write(payments, ("relabel", 0))
    table.register(catalog_name)
    table.write(relabel_by_rule(workspace.spark.table(catalog_name)), ("relabel", 1))
    table.register(catalog_name)
    return table
