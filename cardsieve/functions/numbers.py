"""Numeric expressions for monetary amounts, ratios and scores.

Amounts are summed in cents. Integers add exactly in a double (up to 2**53), so totals do not depend
on partitioning, and a payment and its refund sum to exactly zero.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from cardsieve.functions.columns import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents: a whole number if it has at most two decimals, and unrounded otherwise."""
    amount = as_column(amount).cast("double")
    scaled = amount * 100
    rounded = rint(scaled)
    return when(rounded / 100 == amount, rounded).otherwise(scaled)


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(cents(amount)) / 100


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return avg(cents(amount)) / 100


def money_sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts in rows matching ``condition``, or 0 if there are none."""
    return null_to_zero(F.sum(when(condition, cents(amount))) / 100)


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise exceed every threshold."""
    return nanvl(value, lit(None))


def fraction_to_count(
    count: ColumnOrName, fraction: float, round_up: bool = False
) -> Column:
    """Return ``fraction`` of ``count`` as an integer, using rational arithmetic to avoid floating-point error."""
    rational = Fraction(fraction).limit_denominator(1_000_000)
    scaled = as_column(count).cast("bigint") * rational.numerator + (
        rational.denominator - 1 if round_up else 0
    )
    return call_function("div", scaled, lit(rational.denominator))


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * count / total`` for integers, rounded half-even to two decimals without floating-point error."""
    scaled = as_column(count).cast("bigint") * 10_000
    total = as_column(total)
    quotient = call_function("div", scaled, total)
    should_round_up = 2 * (scaled % total) + quotient % 2 > total
    return when(total > 0, (quotient + should_round_up.cast("int")) / 100).otherwise(
        0.0
    )
