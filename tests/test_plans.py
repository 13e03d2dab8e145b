"""Physical plan checks that ensure queries scale to large tables."""

import re

import pytest
from pyspark.sql.functions import input_file_name

from cardsieve.jobs import labels
from cardsieve.operators.card_features import filter_complete_payments, summarize_cards
from cardsieve.operators.cleaning import count_bad_records, preview
from cardsieve.plans import all_queries
from cardsieve.sources import keyed
from cardsieve.sources.tables import load
from cardsieve.sources.versioned import VersionedTable
from tests.support import assert_same_rows, get_physical_plan

# Maximum (table scans, shuffles) per query with broadcast joins disabled.
PLAN_BUDGETS = {
    "threshold_sweep": (1, 1),
    "monitor_kpis": (1, 1),
    "classification_metrics": (1, 1),
    "most_recent_scores": (1, 0),
    "recent_detection_summary": (1, 0),
    "recent_score_histograms": (1, 0),
    "rule_risk_scores": (1, 0),
    "any_rule_flags": (1, 0),
    "stratified_split": (1, 0),
    "pca_coordinates": (1, 0),
    "category_fraud_rates": (1, 1),
    "card_latest_snapshot": (1, 1),
    "customer_30d_features": (1, 2),
    "customer_last_transactions": (1, 1),
    "shapley_contributions": (1, 1),
    "flag_confirmed_frauds": (2, 2),
    "label_transitions": (4, 3),
    "cutoff_versus_snapshot": (4, 3),
}


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(all_queries()[name](session, data_dir))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_stay_within_budget(plan_of, name):
    plan, (max_scans, max_shuffles) = plan_of(name), PLAN_BUDGETS[name]
    assert (
        0 < plan.count("FileScan") <= max_scans
        and plan.count("Exchange") <= max_shuffles
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "customer_30d_features",
            "customer_id amount merchant transaction_date",
            "OrEqual(transaction_date",
        ),
        (
            "missed_frauds",
            "transaction_id ts score amount is_fraud",
            "EqualTo(is_fraud,1)",
        ),
        (
            "category_fraud_rates",
            "ts amount mcc card_number is_fraud",
            "IsNotNull(card_number)",
        ),
        (
            "bad_records",
            "transaction_id card_type amount merchant",
            "LessThanOrEqual(amount,0.0)",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan_of, name, columns, pushed):
    filters, schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan_of(name)
    ).groups()
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize("name", ["label_transitions", "cutoff_versus_snapshot"])
def test_version_comparisons_read_stored_snapshots(spark, data_dir, name):
    files = all_queries()[name](spark, data_dir).inputFiles()
    assert files and all("/tables/payments/" in path for path in files)


def test_only_maturity_curve_joins_all_payments(shuffling_spark, data_dir, tmp_path):
    table = VersionedTable(shuffling_spark, str(tmp_path))
    inputs = [
        load(shuffling_spark, data_dir, name)
        for name in ("daily_transactions", "label_updates")
    ]
    labels.write_label_versions(table, *inputs)
    report = labels.build_maturity_tables(table)
    plans = {name: get_physical_plan(df) for name, df in report.items()}
    assert plans["curve"].count("Join") == 1 and "Join" not in plans["bad_records"]
    assert plans["preview"].count("FileScan") == plans["preview"].count(
        "PushedFilters: [In(transaction_id"
    )
    assert_same_rows(report["preview"], preview(table.read()))
    assert_same_rows(report["bad_records"], count_bad_records(table.read()))


def test_card_features_scan_payments_twice(shuffling_spark, data_dir):
    rows_read = shuffling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payments_df = filter_complete_payments(
        load(shuffling_spark, data_dir, "card_transactions")
    )
    summarize_cards(payments_df.mapInArrow(count_rows, payments_df.schema)).collect()
    assert rows_read.value == 2 * payments_df.count()


def test_key_lookup_prunes_bucket_files(shuffling_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 50)
    df = shuffling_spark.range(1000).selectExpr("string(id) AS key", "id")
    table = keyed.KeyedTable.write(df, "key", f"{tmp_path}/ids", 1000)
    lookup_df = df.filter("id < 2")
    file_counts = [
        scan.select(input_file_name()).distinct().count()
        for scan in (table.rows, table.files_for(lookup_df))
    ]
    assert file_counts[0] == 21 and file_counts[1] <= 2
    assert_same_rows(table.attach(lookup_df.select("key")), lookup_df)
