"""Queries for rule-based risk scores and flags."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import rules
from cardsieve.operators.joins import lookup_join
from cardsieve.sources.tables import load


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shop payment with each of the four preset risk scorecards."""
    scored_df = rules.with_risk_scores(load(spark, data_dir, "web_transactions"))
    return scored_df.select(
        "transaction_id", *[f"risk_{name}" for name in rules.SCORECARDS]
    )


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the extended scorecard against known labels."""
    return rules.backtest(
        load(spark, data_dir, "web_transactions"), rules.SCORECARDS["extended"]
    )


def any_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag card payments that match a hard rule or are sampled from the watchlisted city."""
    flagged_df = rules.with_rule_flags(load(spark, data_dir, "card_transactions"))
    return flagged_df.select("transaction_id", *rules.CARD_FLAG_RULES, "flagged")


def risk_profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a sample of the payments whose category, amount and customer age match the high-risk profile."""
    ages = load(spark, data_dir, "cardholders").select("customer_id", "age")
    payments = lookup_join(
        load(spark, data_dir, "daily_transactions"), ages, "customer_id"
    )
    return rules.with_profile_flags(payments).select(
        "transaction_id", "in_profile", "flag_rate", "flagged"
    )
