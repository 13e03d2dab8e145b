"""Exact historical aggregates per key, with skew handling for hot keys.

A trailing sum is the difference of two running totals, so its cost per row does not depend on the window size.
All rows go through one shuffle and one window. A hot key would create a straggler task, so it is partitioned
into slices by *time of day*. Lookback periods are whole days, so both bounds of a row's window fall in the
row's own slice, and each day of any other slice is either fully inside or fully outside the window. The
contribution of the other slices is computed from aggregates per slice and day, and passed to each slice in
one synthetic row at the start of each day.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    last,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cardsieve.cluster import fits_one_task, materialize, get_shuffle_partitions
from cardsieve.functions.columns import alias_columns
from cardsieve.functions.numbers import null_to_zero
from cardsieve.functions.times import MICROS_PER_DAY, micros_since_midnight
from cardsieve.operators import skew
from cardsieve.operators.joins import lookup_join

MAX_SLICES = 4096


def _range_up_to(window: WindowSpec, offset_micros: int) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, -offset_micros)


@dataclass(frozen=True)
class HistoricalSum:
    """Sum of ``column`` over the last ``days`` days, or all history if ``days`` is None; 0 if there are no values.

    The window start is inclusive. Rows at the current timestamp are included only if ``include_now`` is set.
    """

    column: str
    days: int | None = None
    include_now: bool = True

    aggregate = "sum"

    def over(self, window: WindowSpec) -> Column:
        total = null_to_zero(
            F.sum(self.column).over(_range_up_to(window, 0 if self.include_now else 1))
        )
        if self.days is None:
            return total
        return total - null_to_zero(
            F.sum(self.column).over(
                _range_up_to(window, self.days * MICROS_PER_DAY + 1)
            )
        )

    def elsewhere(self, key_window: WindowSpec, slice_window: WindowSpec) -> Column:
        return self.over(key_window) - self.over(slice_window)

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return current_slice + null_to_zero(other_slices)


@dataclass(frozen=True)
class HistoricalMax:
    """Running maximum of ``column``; null if there are no values."""

    column: str
    include_now: bool = True

    aggregate = "max"

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(
            _range_up_to(window, 0 if self.include_now else 1)
        )

    def elsewhere(self, key_window: WindowSpec, slice_window: WindowSpec) -> Column:
        return replace(self, include_now=False).over(key_window)

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return greatest(current_slice, other_slices)


Measures = Mapping[str, HistoricalSum | HistoricalMax]


def _pre_aggregate(
    df: DataFrame, keys: list[str], measures: Measures
) -> tuple[DataFrame, Measures]:
    """Aggregate the measures' input columns by ``keys``, and remap the measures to the aggregated columns."""
    remapped = {
        name: replace(m, column=f"_{m.aggregate}_{m.column}")
        for name, m in measures.items()
    }
    aggregates = {
        remapped[name].column: call_function(m.aggregate, m.column)
        for name, m in measures.items()
    }
    return df.groupBy(*keys).agg(*alias_columns(aggregates)), remapped


def _with_history_by_key(
    df: DataFrame, key: str, time_col: str, measures: Measures
) -> DataFrame:
    window = Window.partitionBy(key).orderBy("_micros")
    aggregates = {name: measure.over(window) for name, measure in measures.items()}
    return df.withColumn("_micros", unix_micros(time_col)).select(
        *df.columns, *alias_columns(aggregates)
    )


def _with_history_by_time_slice(
    df: DataFrame,
    source: DataFrame,
    key: str,
    time_col: str,
    measures: Measures,
    is_hot: Column,
    splits: np.ndarray,
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-np.inf, *splits.tolist(), np.inf],
        inputCol="_clock",
        outputCol="_slice",
    )

    def assign_slices(input_df: DataFrame, micros: Column) -> DataFrame:
        time_of_day = when(is_hot, micros_since_midnight(time_col)).otherwise(0)
        return bucketizer.transform(
            input_df.withColumns({"_clock": time_of_day, "_micros": micros})
        ).drop("_clock")

    key_window = Window.partitionBy(key).orderBy("_turn")
    slice_window = Window.partitionBy(key, "_slice").orderBy("_micros")

    # Pre-aggregate each hot key to one row per slice and day, regardless of its payment volume.
    hot_df = assign_slices(
        source.filter(is_hot), unix_micros(time_col) - micros_since_midnight(time_col)
    )
    daily_df, daily_measures = _pre_aggregate(
        hot_df, [key, "_slice", "_micros"], measures
    )
    other_slices = struct(
        *alias_columns(
            {
                name: m.elsewhere(key_window, slice_window)
                for name, m in daily_measures.items()
            }
        )
    )
    # Within each day, order the slices by time of day.
    synthetic_df = daily_df.withColumn(
        "_turn", expr("_micros + bigint(_slice)")
    ).select(key, "_slice", "_micros", other_slices.alias("_elsewhere"))

    forward_filled = (
        last("_elsewhere", ignorenulls=True)
        .over(_range_up_to(slice_window, 0))
        .alias("_today")
    )
    return (
        assign_slices(df, unix_micros(time_col))
        .unionByName(synthetic_df, allowMissingColumns=True)
        .select(
            "*",
            forward_filled,
            *alias_columns(
                {name: m.over(slice_window) for name, m in measures.items()}
            ),
        )
        .filter("_elsewhere IS NULL")
        .select(
            *df.columns,
            *alias_columns(
                {n: m.combine(col(n), col("_today")[n]) for n, m in measures.items()}
            ),
        )
    )


def with_history(
    df: DataFrame,
    key: str,
    time_col: str,
    measures: Measures,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the given measures to each row, computed over its key's history. ``key`` and ``time_col`` must not be null.

    ``source`` has the same keys, timestamps and measure input columns as ``df`` but is cheaper to compute.
    """
    source = df if source is None else source
    if fits_one_task(source):
        return _with_history_by_key(df, key, time_col, measures)
    hash_sql = skew.key_hash_sql(source, key)
    time_of_day = micros_since_midnight(time_col)
    sample = skew.row_sample(
        source,
        {
            "key": expr(hash_sql),
            "clock": time_of_day,
            "both": xxhash64(key, time_of_day),
        },
    )
    hot_keys = skew.find_hot_key_hashes(source, sample["key"])
    if not len(hot_keys):
        return _with_history_by_key(df, key, time_col, measures)

    is_hot = skew.hash_in(hash_sql, hot_keys)
    num_slices = min(2 * get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    sampled_times = np.unique(sample["clock"][np.isin(sample["key"], hot_keys)])
    splits = np.unique(
        sampled_times[np.arange(1, num_slices) * len(sampled_times) // num_slices]
    )
    if not len(skew.find_hot_key_hashes(source, sample["both"], share_of_task=1)):
        return _with_history_by_time_slice(
            df, source, key, time_col, measures, is_hot, splits
        )

    # Slicing cannot fix skew at a single time of day, so compute once per key and timestamp, then join back.
    agg_df, agg_measures = _pre_aggregate(source, [key, time_col], measures)
    agg_df = materialize(agg_df)
    history_df = _with_history_by_time_slice(
        agg_df, agg_df, key, time_col, agg_measures, is_hot, splits
    ).select(key, time_col, *measures)
    return lookup_join(df, history_df, [key, time_col], key_source=source).select(
        *df.columns, *measures
    )
