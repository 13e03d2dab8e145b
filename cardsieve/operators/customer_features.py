"""Customer spending features over lookback windows.

All windows and metrics are computed in one scan and two aggregations: by customer and merchant, then by
customer. The first stage spreads high-volume customers across tasks and avoids a distinct count of merchants.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    exists,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)

from cardsieve.functions.numbers import cents, money_mean, money_sum
from cardsieve.operators.cleaning import lookback
from cardsieve.operators.joins import lookup_join, require_distinct_names


@dataclass(frozen=True)
class Metric:
    """A customer feature defined as a two-stage SQL aggregation.

    ``per_merchant`` aggregates the payments in the window by customer and merchant, and can use ``cents`` in
    addition to the input columns. ``per_customer`` combines these partial aggregates, referenced as ``{0}``,
    ``{1}``, ..., and can also use ``merchant``.
    """

    per_merchant: tuple[str, ...]
    per_customer: str


METRICS = {
    "avg_amount": Metric(
        ("sum(cents)", "count(amount)"), "try_divide(sum({0}), sum({1})) / 100"
    ),
    "tx_count": Metric(("count(*)",), "sum({0})"),
    "unique_merchants": Metric(("count(*)",), "count(merchant) FILTER (WHERE {0} > 0)"),
    "total_amount": Metric(("sum(cents)",), "sum({0}) / 100"),
    "avg_tx_per_merchant": Metric(("count(*)",), "avg({0}) FILTER (WHERE {0} > 0)"),
    "total_amount_all_merchants": Metric(("sum(cents)",), "sum({0}) / 100"),
}

# A (metric name, window in days) pair. The output column is named <metric>_<days>d.
Feature = tuple[str, int]


def feature_grid(windows: Iterable[int], metrics: Sequence[str]) -> list[Feature]:
    """Return every combination of metric and window."""
    return [(metric, days) for days in windows for metric in metrics]


SPENDING_METRICS = ("avg_amount", "tx_count", "unique_merchants", "total_amount")
MONTH_FEATURES = tuple(feature_grid([30], SPENDING_METRICS))
MERCHANT_ROLLUP_FEATURES = tuple(
    feature_grid([30], ["avg_tx_per_merchant", "total_amount_all_merchants"])
)
STANDARD_FEATURES = (
    *feature_grid([7, 14, 30], ["avg_amount", "tx_count"]),
    *feature_grid([60, 90], SPENDING_METRICS),
    *MERCHANT_ROLLUP_FEATURES,
)

# Columns of the customer model's input that are not features.
NON_FEATURE_COLUMNS = ("transaction_id", "customer_id", "is_fraud", "amount")

# The grouping keys and Spark's per-group overhead use about as much memory as this many numeric columns.
KEY_COLUMNS = 16
MAX_DATES_PER_ROW = 16


def _max_window_days(features: Sequence[Feature]) -> int:
    if not features:
        raise ValueError("name at least one metric and window")
    return max(days for _, days in features)


def _dates_per_row(
    dates: Sequence[date], features: Sequence[Feature], metrics: Mapping[str, Metric]
) -> int:
    """Return how many of the sorted dates fit in one row no larger than the single-date rows it replaces."""
    # Batching exposes each date to merchants from other dates. Only the built-in metrics are known to ignore them.
    if any(metrics.get(name) not in METRICS.values() for name, _ in features):
        return 1
    window_size = _max_window_days(features) + 1
    covered_days = window_size + sum(
        min((later - earlier).days, window_size) for earlier, later in pairwise(dates)
    )
    windows_per_day = len(dates) * window_size / covered_days
    num_partials = len(
        {
            (expr, days)
            for name, days in features
            for expr in (*metrics[name].per_merchant, "count(*)")
        }
    )
    column_budget = windows_per_day * (KEY_COLUMNS + num_partials) - KEY_COLUMNS
    return min(int(column_budget / num_partials), len(dates), MAX_DATES_PER_ROW)


def _aggregate(
    payments: DataFrame,
    as_of: Mapping[str, Column],
    keys: Sequence[str],
    features: Sequence[Feature],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Compute features for one or more dates in wide format. ``as_of`` maps each column suffix to its date."""
    unknown = sorted({name for name, _ in features} - set(metrics))
    if unknown:
        raise ValueError(f"unknown metrics: {', '.join(unknown)}")
    require_distinct_names(f"{name}_{days}d" for name, days in features)
    partials: dict[str, str] = {}

    def make_partial_registrar(days: int, suffix: str) -> Callable[[str], str]:
        window_filter = f"FILTER (WHERE _age{suffix} BETWEEN 0 AND {days})"
        return lambda aggregate: partials.setdefault(
            f"{aggregate} {window_filter}", f"_p{len(partials)}"
        )

    columns = []
    for suffix, (name, days) in product(as_of, features):
        register_partial = make_partial_registrar(days, suffix)
        column_name = f"{name}_{days}d{suffix}"
        value = metrics[name].per_customer.format(
            *map(register_partial, metrics[name].per_merchant)
        )
        columns.append(
            F.expr(
                f"CASE WHEN sum({register_partial('count(*)')}) > 0 THEN {value} END"
            ).alias(column_name)
        )
    ages = {
        f"_age{suffix}": datediff(day, "transaction_date")
        for suffix, day in as_of.items()
    }
    return (
        payments.filter("customer_id IS NOT NULL")
        .withColumns({"cents": cents("amount"), **ages})
        .groupBy(*keys, "merchant")
        .agg(
            *[
                F.expr(f"{aggregate} AS {alias}")
                for aggregate, alias in partials.items()
            ]
        )
        .groupBy(*keys)
        .agg(*columns)
    )


def window_features(
    payments: DataFrame,
    as_of: date,
    features: Sequence[Feature] = MONTH_FEATURES,
    metrics: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Return one feature row per customer with a payment in the longest window ending on ``as_of``.

    An N-day window covers N + 1 dates. If a window has no payments, all its columns are null, including counts.
    """
    lookback_df = lookback(payments, as_of, _max_window_days(features))
    return _aggregate(lookback_df, {"": lit(as_of)}, ["customer_id"], features, metrics)


def window_features_by_date(
    payments: DataFrame,
    as_of_dates: Iterable[date],
    features: Sequence[Feature] = MONTH_FEATURES,
    metrics: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Compute ``window_features`` for multiple dates in one scan, with the date in column ``as_of``.

    The windows of nearby dates mostly overlap, so each batch of dates is aggregated into one wide row and
    exploded into one row per date only after the shuffles.
    """
    dates = sorted(set(as_of_dates))
    max_days = _max_window_days(features)
    if not dates:
        raise ValueError("name at least one as-of date")
    lookback_df = payments.filter(
        col("transaction_date").between(dates[0] - timedelta(max_days), dates[-1])
    )
    date_array = lit(dates)
    batch_size = _dates_per_row(dates, features, metrics)

    def in_batch_window(batch_start: Column) -> Column:
        batch = F.slice(date_array, batch_start + 1, batch_size)
        return exists(
            batch, lambda day: datediff(day, "transaction_date").between(0, max_days)
        )

    # Identify each batch by the index of its first date in date_array.
    batched_df = lookback_df.withColumn(
        "_first",
        explode(F.filter(lit(list(range(0, len(dates), batch_size))), in_batch_window)),
    )
    as_of = {
        f"_{offset}": get(date_array, col("_first") + offset)
        for offset in range(batch_size)
    }
    all_features = [*features, ("_payments", max_days)]
    all_metrics = {**metrics, "_payments": METRICS["tx_count"]}
    wide_df = _aggregate(
        batched_df, as_of, ["_first", "customer_id"], all_features, all_metrics
    )

    def build_row_struct(suffix: str) -> Column:
        values = [
            col(f"`{name}_{days}d{suffix}`").alias(f"{name}_{days}d")
            for name, days in features
        ]
        has_payments = col(f"`_payments_{max_days}d{suffix}`") > 0
        return when(
            has_payments, struct(as_of[suffix].alias("as_of"), "customer_id", *values)
        )

    return wide_df.select(inline(array_compact(array(*map(build_row_struct, as_of)))))


def merchant_features(payments: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Compute payment count, total and mean per customer and merchant. Null merchants form one group."""
    return (
        lookback(payments, as_of, days)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "merchant")
        .agg(
            count("*").alias(f"merchant_tx_count_{days}d"),
            money_sum("amount").alias(f"merchant_total_amount_{days}d"),
            money_mean("amount").alias(f"merchant_avg_amount_{days}d"),
        )
    )


def build_model_input(payments: DataFrame, as_of: date) -> DataFrame:
    """Join labelled payments to 30-day customer features, dropping rows with missing values."""
    labelled_df = payments.select(
        "transaction_id",
        "customer_id",
        col("is_fraud").cast("int"),
        "amount",
        "card_type",
        "entry_type",
    ).dropna()
    features_df = window_features(payments, as_of).dropna()
    return lookup_join(labelled_df, features_df, "customer_id", "inner").select(
        *labelled_df.columns, *features_df.columns[1:]
    )
