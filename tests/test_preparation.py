"""Tests for cleaning, sampling, encoding, rules and customer features with custom settings."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col
from pyspark.sql.types import StructType

from cardsieve.operators import cleaning, encoding, rules, sampling, trials
from cardsieve.operators.customer_features import (
    METRICS,
    Metric,
    feature_grid,
    window_features,
)
from cardsieve.sources.tables import load
from tests.support import assert_same_rows, make_table, to_tuples

AS_OF = date(2025, 4, 29)


def test_normalize_types_casts_invalid_values_to_null(spark):
    raw_rows = [("2025-01-01T10:00:00", True, "0742"), ("soon", None, "x")]
    df = spark.createDataFrame(raw_rows, "ts string, label boolean, mcc string")
    typed_df = cleaning.normalize_types(
        df, StructType.fromDDL("ts timestamp, label int")
    )
    assert typed_df.collect() == [
        (datetime(2025, 1, 1, 10), 1, "0742"),
        (None, None, "x"),
    ]


def test_custom_quality_rules(spark):
    df = spark.createDataFrame([(1,), (50,), (None,)], "age int")
    custom_rules = {"minor": col("age") < 18, "unknown": "age IS NULL"}
    assert_same_rows(
        cleaning.find_bad_records(df, custom_rules),
        [(1, True, False), (None, False, True)],
    )
    assert to_tuples(cleaning.count_bad_records(df, custom_rules)) == [(3, 2, 1, 1)]


def test_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id AS transaction_id")
    half_sample = set(to_tuples(sampling.sample_rows(df, 0.5)))
    assert set(to_tuples(sampling.sample_rows(df, 0.1))) < half_sample
    assert half_sample == set(to_tuples(sampling.sample_rows(df.repartition(5), 0.5)))
    assert half_sample != set(to_tuples(sampling.sample_rows(df, 0.5, seed=1)))
    with pytest.raises(ValueError):
        sampling.sample_rows(df, 50)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1001).selectExpr(
        "id AS transaction_id", "int(id % 100 = 7) AS is_fraud"
    )
    split_df = sampling.with_stratified_split(df, 0.2)
    assert_same_rows(
        split_df.filter("split = 'test'").groupBy("is_fraud").count(),
        [(0, 199), (1, 2)],
    )
    assert_same_rows(
        sampling.with_stratified_split(df.union(df).repartition(3), 0.2).distinct(),
        split_df,
    )


def test_category_codes_use_code_point_order_and_apply_to_new_rows(spark):
    texts = ["", " ", "B", "a", "～", "😀"]
    df = spark.createDataFrame(
        [(text, 7, 0.5) for text in reversed(texts * 2)],
        "text string, shop int, size double",
    )
    kinds = encoding.infer_feature_kinds(df, df.columns, categorical=["shop"])
    assert kinds == {"text": "categorical", "shop": "categorical", "size": "continuous"}
    codes_df = encoding.category_codes(df, ["text", "shop"])
    assert_same_rows(
        codes_df,
        [("shop", "7", 0), *[("text", text, code) for code, text in enumerate(texts)]],
    )
    new_df = spark.createDataFrame([("a", 8, 2.0)], df.schema)
    assert encoding.with_feature_vector(new_df, kinds, codes_df).first().features == [
        3.0,
        None,
        2.0,
    ]


def test_custom_scorecard_is_capped_and_skips_nulls(spark):
    df = spark.createDataFrame([(None,), (5,), (50,)], "attempts int")
    scorecard = rules.Scorecard(
        0.1, [("attempts > 1", 0.2), (col("attempts") > 10, 0.5)], cap=0.75
    )
    assert [
        row.risk_own for row in rules.with_risk_scores(df, {"own": scorecard}).collect()
    ] == [0.1, 0.3, 0.75]


def test_flags_are_sampled_at_configured_rates(spark):
    df = spark.range(100_000).selectExpr(
        "id AS transaction_id", "IF(id % 2 = 0, 'debit', 'credit') AS card_type"
    )
    rate = avg(col("flagged").cast("int"))
    assert rules.with_rule_flags(df, {"all": ("true", 0.2)}).agg(rate).first()[
        0
    ] == pytest.approx(0.2, abs=0.005)
    rates_by_type = dict(
        rules.with_profile_flags(df, "true").groupBy("card_type").agg(rate).collect()
    )
    assert rates_by_type == pytest.approx({"debit": 0.01, "credit": 0.02}, abs=0.002)


def make_payments_by_age(spark, ages_in_days):
    rows = [
        {
            "customer_id": str(age),
            "transaction_date": AS_OF - timedelta(age),
            "amount": amount,
            "merchant": merchant,
        }
        for age in ages_in_days
        for amount, merchant in ((5.0, "a"), (9.0, None))
    ]
    return make_table(spark, "daily_transactions", rows)


def test_empty_windows_are_null_and_inactive_customers_are_excluded(spark):
    features_df = window_features(
        make_payments_by_age(spark, [-1, 7, 8, 90, 91]),
        AS_OF,
        feature_grid([7, 90], ["tx_count"]),
    )
    assert_same_rows(features_df, [("7", 2, 2), ("8", None, 2), ("90", None, 2)])


def test_custom_customer_metric(spark):
    metrics = METRICS | {"max_amount": Metric(("max(amount)",), "max({0})")}
    features_df = window_features(
        make_payments_by_age(spark, [0]),
        AS_OF,
        [("max_amount", 3), ("unique_merchants", 3)],
        metrics,
    )
    assert features_df.first().asDict() == {
        "customer_id": "0",
        "max_amount_3d": 9.0,
        "unique_merchants_3d": 1,
    }


@pytest.mark.parametrize("features", [[], [("tx_count", 7)] * 2, [("median", 7)]])
def test_invalid_feature_lists_are_rejected(spark, features):
    with pytest.raises(ValueError):
        window_features(make_payments_by_age(spark, [0]), AS_OF, features)


def test_full_trial_ranking_matches_leaderboard(spark, awkward_dir):
    trials_df = load(spark, awkward_dir, "tuning_trials")
    ranked_df = trials.rank_trials(trials_df)
    assert_same_rows(
        ranked_df, trials.best_trials(trials_df, 1000).select(*ranked_df.columns)
    )
