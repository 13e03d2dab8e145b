"""Rule-based risk scoring: additive scorecards, hard flags and risk profiles.

A rule is a Column or a SQL expression string. A rule that evaluates to null is treated as false.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    least,
    lit,
    rint,
    try_element_at,
    when,
)

from cardsieve.functions.columns import any_of, as_expression, holds
from cardsieve.functions.draws import DEFAULT_SEED, random_uniform
from cardsieve.functions.numbers import share

Rule = Column | str


@dataclass(frozen=True)
class Scorecard:
    """An additive risk score: a base rate plus the weight of each matching rule, up to a cap."""

    base: float
    rules: Sequence[tuple[Rule, float]]
    cap: float = 0.99

    def score(self) -> Column:
        """Build the score column. Weights are scaled to whole numbers so equal sums give exactly equal scores."""
        weights = [
            Fraction(value).limit_denominator(10**12)
            for value in (self.base, *(w for _, w in self.rules))
        ]
        scale = lcm(*(weight.denominator for weight in weights))
        points = lit(float(weights[0] * scale))
        for (rule, _), weight in zip(self.rules, weights[1:]):
            points += when(as_expression(rule), float(weight * scale)).otherwise(0.0)
        return least(points / float(scale), lit(self.cap))


# Preset scorecards for shop payments: a base rate followed by (rule, weight) pairs.
LISTED_MERCHANT = "merchant_id IN (101, 202, 303)"
SCORECARDS = {
    "basic": Scorecard(
        0.04,
        [(LISTED_MERCHANT, 0.05), ("amount > 800", 0.02), ("channel = 'online'", 0.01)],
    ),
    "extended": Scorecard(
        0.04,
        [
            (LISTED_MERCHANT, 0.05),
            ("amount > 800", 0.02),
            ("channel = 'online'", 0.01),
            ("country = 'US'", 0.02),
            ("customer_segment = 'vip'", 0.01),
        ],
    ),
    "realistic": Scorecard(
        0.05,
        [
            (LISTED_MERCHANT, 0.05),
            ("amount > 1000", 0.02),
            ("channel = 'online'", 0.01),
        ],
    ),
    "enhanced": Scorecard(
        0.03,
        [
            (LISTED_MERCHANT, 0.04),
            ("amount > 1000", 0.02),
            ("card_type = 'debit'", 0.03),
            ("attempts > 3", 0.03),
        ],
    ),
}

# Flag rules for card payments, each with the fraction of matching payments to flag.
CARD_FLAG_RULES = {
    "manual_entry": ("entry_mode = 'manual'", 1.0),
    "large_amount": ("amount > 300", 1.0),
    "unusual_mcc": ("mcc NOT IN ('5411', '5812')", 1.0),
    "watched_city": ("city = 'London'", 0.2),
}

# The high-risk profile, and the fraction of matching payments to flag for each card type.
HIGH_RISK_PROFILE = "mcc IN ('5732', '5812', '5094') AND amount > 100 AND amount < 500 AND age BETWEEN 20 AND 30"
PROFILE_FLAG_RATES = {"debit": 0.01, "credit": 0.02}

# The relabelling rule, and the fraction of non-matching payments also labelled as fraud.
RELABEL_RULE = "amount > 900"
RELABEL_RATE = 0.03


def with_risk_scores(
    payments: DataFrame, scorecards: Mapping[str, Scorecard] = SCORECARDS
) -> DataFrame:
    """Add ``risk_<name>`` for each scorecard."""
    return payments.withColumns(
        {f"risk_{name}": scorecard.score() for name, scorecard in scorecards.items()}
    )


def with_rule_flags(
    payments: DataFrame,
    rules: Mapping[str, tuple[Rule, float]] = CARD_FLAG_RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a boolean column per rule, and set ``flagged`` if a payment matches any rule and is sampled at its rate."""
    flagged = any_of(
        (
            col(name)
            if rate >= 1
            else col(name) & (random_uniform("transaction_id", name, seed) < rate)
        )
        for name, (_, rate) in rules.items()
    )
    return payments.withColumns(
        {name: holds(rule) for name, (rule, _) in rules.items()}
    ).withColumn("flagged", flagged)


def with_profile_flags(
    payments: DataFrame,
    profile: Rule = HIGH_RISK_PROFILE,
    rates: Mapping[str, float] = PROFILE_FLAG_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``in_profile``, ``flag_rate`` and ``flagged``, sampling profile matches at their card type's rate."""
    rate_map = create_map(*[lit(item) for entry in rates.items() for item in entry])
    rate = coalesce(
        when(col("in_profile"), try_element_at(rate_map, "card_type")), lit(0.0)
    )
    return payments.withColumn("in_profile", holds(profile)).withColumns(
        {
            "flag_rate": rate,
            "flagged": random_uniform("transaction_id", "profile", seed) < rate,
        }
    )


def relabel_by_rule(
    payments: DataFrame,
    rule: Rule = RELABEL_RULE,
    rate: float = RELABEL_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite ``is_fraud`` with 1 for rule matches and a random fraction ``rate`` of the rest, otherwise 0."""
    is_sampled = random_uniform("transaction_id", "relabel", seed) < rate
    return payments.withColumn("is_fraud", (holds(rule) | is_sampled).cast("int"))


def backtest(payments: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the fraud rate per whole-percent score, and the detection rate when flagging at or above that score."""
    score_buckets = (
        payments.filter("is_fraud IS NOT NULL")
        .groupBy(rint(scorecard.score() * 100).cast("int").alias("risk_points"))
        .agg(
            count("*").alias("tx_count"), expr("count_if(is_fraud = 1) AS fraud_count")
        )
    )
    # An unpartitioned window is safe here because there is only one row per whole percent.
    running_window = Window.orderBy(desc("risk_points"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_buckets.withColumns(
        {
            "fraud_rate": share("fraud_count", "tx_count"),
            "flagged_count": F.sum("tx_count").over(running_window),
            "fraud_detection_rate": share(
                F.sum("fraud_count").over(running_window),
                F.sum("fraud_count").over(full_window),
            ),
        }
    )
