"""Customer feature backfills: each as-of date matches a single-date run, and overlapping windows share shuffle records."""

from datetime import date, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsieve.cluster import half_size_tasks
from cardsieve.jobs.features import backfill_customer_features
from cardsieve.operators.customer_features import (
    METRICS,
    STANDARD_FEATURES,
    Metric,
    window_features,
    window_features_by_date,
)
from tests.support import assert_same_rows, to_tuples

AS_OF = date(2025, 4, 29)


def get_dates_days_ago(ages):
    return [AS_OF - timedelta(age) for age in ages]


def make_payments(spark, rows):
    dated_rows = [
        (*row, None if age is None else AS_OF - timedelta(age)) for *row, age in rows
    ]
    return spark.createDataFrame(
        dated_rows,
        "customer_id string, merchant string, amount double, transaction_date date",
    )


WEEKLY_DATES = get_dates_days_ago(range(0, 91, 7))

# Synthetic test rows: (customer, merchant, amount, age in days).
EDGE_CASE_PAYMENTS = [
    *[("regular", f"shop {age % 11}", age + 0.25, age) for age in range(-2, 200, 3)],
    *[(f"edge {age}", "shop", 1.5, age) for age in (-1, 0, 7, 30, 31, 114, 115)],
    *[("copies", "shop", 2.0, 10)] * 3,
    *[
        ("spelling", merchant, 1.0, 40)
        for merchant in ("shop", "Shop", "shop ", "", None)
    ],
    ("refunded", "shop", 9.75, 20),
    ("refunded", "shop", -9.75, 5),
    ("no amount", "shop", None, 3),
    ("no amount", "other", 4.0, 80),
    ("no merchant", None, 3.0, 50),
    ("no date", "shop", 3.0, None),
    ("", "shop", 0.0, 1),
    (None, "shop", 3.0, 1),
    (None, None, None, None),
]


def compute_expected_month_features(payments, as_of):
    window_rows = [
        row
        for row in payments
        if row.transaction_date and 0 <= (as_of - row.transaction_date).days <= 30
    ]
    for customer_id in {row.customer_id for row in window_rows} - {None}:
        customer_rows = [row for row in window_rows if row.customer_id == customer_id]
        amounts = [row.amount for row in customer_rows if row.amount is not None]
        mean, total = (
            (sum(amounts) / len(amounts), sum(amounts)) if amounts else (None, None)
        )
        yield as_of, customer_id, mean, len(customer_rows), len(
            {row.merchant for row in customer_rows} - {None}
        ), total


def get_shuffle_exchanges(df):
    """Yield the Exchange nodes of a join-free physical plan in reverse execution order."""
    node = df._jdf.queryExecution().executedPlan()
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            yield node
        node = node.children().head()


@pytest.fixture(scope="module")
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize(
    "ages",
    [
        [0],
        range(0, 91, 7),
        range(0, 175, 7),
        range(35),
        range(0, 200, 45),
        [7, 0, 7, 1, 2, 3, 150, 151, 900],
    ],
    ids=["single", "quarter", "half year", "daily", "far apart", "irregular"],
)
def test_backfill_computes_window_features_for_each_date(spark, tmp_path, ages):
    payments_df = make_payments(spark, EDGE_CASE_PAYMENTS)
    dates = get_dates_days_ago(ages)
    rows = payments_df.collect()
    expected = [
        features
        for as_of in set(dates)
        for features in compute_expected_month_features(rows, as_of)
    ]
    assert_same_rows(
        backfill_customer_features(payments_df, dates, str(tmp_path)), expected
    )


@pytest.mark.parametrize(
    "features",
    [
        STANDARD_FEATURES,
        [("avg_amount", 30)],
        [("tx_count", 0)],
        [("fewest_visits", 30), ("merchant_groups", 30)],
    ],
    ids=["several windows", "no count", "one day", "own metrics"],
)
def test_multi_date_features_match_single_date_runs(spark, features):
    custom_metrics = {
        "fewest_visits": Metric(("count(*)",), "min({0})"),
        "merchant_groups": Metric((), "count(*)"),
    }
    payments_df = make_payments(spark, EDGE_CASE_PAYMENTS)
    dates = get_dates_days_ago([0, 7, 14])
    metrics = METRICS | custom_metrics
    single_date_dfs = [
        window_features(payments_df, as_of, features, metrics).select(
            lit(as_of).alias("as_of"), "*"
        )
        for as_of in dates
    ]
    multi_date_df = window_features_by_date(payments_df, dates, features, metrics)
    assert multi_date_df.dtypes == single_date_dfs[0].dtypes
    assert_same_rows(multi_date_df, reduce(DataFrame.union, single_date_dfs))


@pytest.mark.parametrize("amount", ["nan", "inf"])
def test_non_finite_amount_only_affects_windows_containing_it(spark, amount):
    payments_df = make_payments(
        spark, [("a", "shop", 2.0, 14), ("a", "shop", float(amount), 40)]
    )
    features_df = window_features_by_date(
        payments_df, get_dates_days_ago([0, 7, 14])
    ).orderBy("as_of")
    assert [str(row.total_amount_30d) for row in features_df.collect()] == [
        amount,
        "2.0",
        "2.0",
    ]


def test_rerun_with_empty_input_clears_only_requested_dates(spark, tmp_path):
    payments_df = make_payments(spark, EDGE_CASE_PAYMENTS)
    initial_rows = to_tuples(
        backfill_customer_features(payments_df, WEEKLY_DATES, str(tmp_path))
    )
    rerun_df = backfill_customer_features(
        payments_df.limit(0), WEEKLY_DATES[:2], str(tmp_path)
    )
    assert_same_rows(
        rerun_df, [row for row in initial_rows if row[0] not in WEEKLY_DATES[:2]]
    )


def test_overlapping_windows_share_shuffle_records_for_hot_key(fixed_plans):
    num_partitions, num_merchants = 2, 3
    payments_df = fixed_plans.range(10_000, numPartitions=num_partitions).selectExpr(
        "'busy' AS customer_id",
        f"string(id % {num_merchants}) AS merchant",
        "double(id) AS amount",
        f"DATE '{AS_OF}' - int(id % 113) AS transaction_date",
    )
    features_df = window_features_by_date(payments_df, WEEKLY_DATES)
    assert len(features_df.collect()) == len(WEEKLY_DATES)
    customer_shuffle_records, merchant_shuffle_records = (
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_shuffle_exchanges(features_df)
    )
    assert (
        merchant_shuffle_records == num_partitions * num_merchants
        and 0 < customer_shuffle_records <= num_merchants
    )


def test_shuffle_row_width_is_bounded_for_many_or_sparse_dates(fixed_plans):
    def get_shuffle_column_counts(ages):
        features_df = window_features_by_date(
            make_payments(fixed_plans, EDGE_CASE_PAYMENTS), get_dates_days_ago(ages)
        )
        return [node.output().size() for node in get_shuffle_exchanges(features_df)]

    assert (
        get_shuffle_column_counts(range(0, 365, 31))
        == get_shuffle_column_counts([0])
        != []
    )
    assert get_shuffle_column_counts(range(365)) == get_shuffle_column_counts(
        range(100)
    )


def test_advisory_partition_size_is_halved_then_restored_even_on_failure(
    spark, tmp_path
):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(config_key, "2k")
    with half_size_tasks(session):
        assert session.conf.get(config_key) == "1024"
    assert session.conf.get(config_key) == "2k"
    with pytest.raises(ValueError, match="at least one as-of date"):
        backfill_customer_features(
            make_payments(session, EDGE_CASE_PAYMENTS), [], str(tmp_path)
        )
    assert session.conf.get(config_key) == "2k"
