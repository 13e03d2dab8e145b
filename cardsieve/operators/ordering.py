"""Ranks, running totals and top-N queries that avoid processing a whole table or a skewed key in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cardsieve.cluster import materialize
from cardsieve.functions.columns import (
    ColumnOrName,
    Names,
    any_of,
    as_names,
    alias_columns,
)
from cardsieve.functions.numbers import null_to_zero, fraction_to_count

# Accuracy of the percentile sketch used to narrow the candidate range for each exact quantile.
SKETCH_ACCURACY = 2500


def _sum_before(name: str, window: WindowSpec) -> Column:
    return null_to_zero(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _running_total_columns(names: Iterable[str], window: WindowSpec) -> list[Column]:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {f"{name}_before": _sum_before(name, window) for name in names}
    return alias_columns(
        prefix_sums
        | {
            f"{name}_total": null_to_zero(F.sum(name).over(full_window))
            for name in names
        }
    )


def running_totals(
    rows: DataFrame, order_by: Names, measures: Mapping[str, Column], by: Names = ()
) -> DataFrame:
    """Aggregate ``rows`` per ``order_by`` value and compute running totals in ascending order.

    Returns one row per ``by`` group and ``order_by`` value. Each additive aggregate in ``measures`` produces three
    columns: ``<name>`` for that value, ``<name>_before`` for all lower values in the group and
    ``<name>_total`` for the whole group.

    The input is scanned once, and ties are pre-aggregated before the shuffle. The distinct values are then
    range-partitioned and summed per partition; only a group's partition totals are combined in a single task.
    """
    order_by, by = as_names(order_by), as_names(by)
    aggregated = rows.groupBy(*by, *order_by).agg(*alias_columns(measures))
    # Spark samples the range boundaries, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        aggregated.repartitionByRange(*by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    blocks = partitioned.select(
        *aggregated.columns, struct(*by, "_range").alias("_block")
    )
    group_window = Window.partitionBy(*[col("_block")[name] for name in by]).orderBy(
        "_block._range"
    )
    offsets = (
        blocks.groupBy("_block")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select("_block", *_running_total_columns(measures, group_window))
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + _sum_before(name, block_window)
        for name in measures
    }
    # The window needs this shuffle anyway. Without the hint, Spark may broadcast blocks to the single offsets task.
    return (
        blocks.join(offsets.hint("shuffle_hash"), "_block")
        .withColumns(prefix_sums)
        .drop("_block")
    )


def _order_keys_at_quantiles(
    rows: DataFrame, order_by: list[str], quantiles: Sequence[float]
) -> list:
    totals = running_totals(rows, order_by, {"rows": F.count("*")})
    conditions = [
        col("rows_before") < fraction_to_count("rows_total", q, round_up=True)
        for q in quantiles
    ]
    return list(
        totals.agg(
            *[F.max(when(condition, struct(*order_by))) for condition in conditions]
        ).first()
    )


def exact_quantiles(rows: DataFrame, value: Column, quantiles: Sequence[float]) -> list:
    """Return exact quantiles of the non-null values, rounding ranks up. Each is ``None`` if there are no values.

    For numeric values, a percentile sketch gives a narrow range around each quantile. Each gap between ranges is
    aggregated into one bucket, so only values within the ranges are shuffled and ranked. Falls back to ranking all
    values if a quantile lies outside the ranges.
    """
    non_null_df, value = rows.select(value.alias("value")).filter(
        "value IS NOT NULL"
    ), col("value")
    probabilities = [
        min(1.0, max(0.0, q + margin / SKETCH_ACCURACY))
        for q in sorted(quantiles)
        for margin in (-3, 3)
    ]
    is_numeric = isinstance(non_null_df.schema["value"].dataType, NumericType)
    if is_numeric and (
        boundaries := non_null_df.agg(
            percentile_approx(value, probabilities, SKETCH_ACCURACY)
        ).first()[0]
    ):
        ranges = list(zip(boundaries[::2], boundaries[1::2]))
        range_idx = sum((value > high).cast("int") for _, high in ranges)
        candidate = when(any_of(value.between(*bounds) for bounds in ranges), value)
        results = _order_keys_at_quantiles(
            non_null_df.withColumns({"passed": range_idx, "value": candidate}),
            ["passed", "value"],
            quantiles,
        )
        if all(row and row.value is not None for row in results):
            return [row.value for row in results]
    return [
        row and row.value
        for row in _order_keys_at_quantiles(non_null_df, ["value"], quantiles)
    ]


def top_n_per_key(
    rows: DataFrame,
    keys: Names,
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the limit before
    the shuffle, so each task shuffles at most ``count`` rows for a skewed key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_names(keys)).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def last_n_per_key(
    rows: DataFrame, keys: Names, order_by: Names, count: int
) -> DataFrame:
    """Return the latest ``count`` rows per key by ``order_by``, ranked in ``recency`` (1 is the latest)."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in as_names(order_by)], count, "recency"
    )


def latest_per_key(rows: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order_by``."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in as_names(order_by)], 1, "_rank"
    ).drop("_rank")


def newest(
    rows: DataFrame, count: int, order_by: Names = ("ts", "transaction_id")
) -> DataFrame:
    """Return the latest ``count`` rows overall by ``order_by``, ranked in ``recency`` (1 is the latest)."""
    descending = [desc(name) for name in as_names(order_by)]
    top_rows = rows.orderBy(*descending).limit(count)
    ranked = top_rows.select(
        F.row_number().over(Window.orderBy(*descending)).alias("recency"), *rows.columns
    )
    # The filter stops later projections from being pushed between the sort and limit, which would force a full sort.
    return ranked.filter(col("recency") <= count)
