"""Deterministic sampling and train/test splits that keep duplicates of a payment together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    shiftright,
    unix_micros,
    when,
)

from cardsieve.functions.columns import any_of, holds
from cardsieve.functions.draws import DEFAULT_SEED, random_int64, random_uniform
from cardsieve.functions.numbers import fraction_to_count
from cardsieve.operators.ordering import exact_quantiles

MAX_CLASSES = 100
BITS_PER_PASS = 16


def _require_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies from 0 to 1, not at {fraction}")


def in_sample(
    fraction: float, seed: int = DEFAULT_SEED, key: str = "transaction_id"
) -> Column:
    """Return a predicate that samples each key with probability ``fraction``. A smaller fraction gives a subset."""
    _require_fraction(fraction)
    return random_uniform(key, "sample", seed) < fraction


def sample_rows(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    key: str = "transaction_id",
) -> DataFrame:
    """Sample rows by key, keeping all columns."""
    return df.filter(in_sample(fraction, seed, key))


def sample_n_rows(
    df: DataFrame, count: int, seed: int = DEFAULT_SEED, key: str = "transaction_id"
) -> DataFrame:
    """Return exactly ``count`` random rows, or all rows if there are fewer."""
    return df.orderBy(random_int64(key, "draw", seed), key).limit(count)


def _stratified_hash_cutoffs(
    hashed_keys: DataFrame, fraction: float
) -> dict[object, int]:
    """Return the inclusive cutoff on the hash column ``number`` that selects ``fraction`` of each label's distinct keys.

    Uses radix selection to avoid a sort. Each pass counts keys by hash prefix and finds the prefix containing
    the cutoff. The next pass considers only that prefix, about 1/65536 of the rows.
    """
    running_window = Window.partitionBy("label").orderBy("prefix")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_count = fraction_to_count(
        F.sum("keys").over(full_window), fraction, round_up=True
    )
    cutoffs = {}
    for shift in range(64 - BITS_PER_PASS, -1, -BITS_PER_PASS):
        cutoff_rows = (
            hashed_keys.groupBy("label", shiftright("number", shift).alias("prefix"))
            .agg(count_distinct("key").alias("keys"))
            .withColumn(
                "taken", target_count - F.sum("keys").over(running_window) + col("keys")
            )
            .filter("taken BETWEEN 1 AND keys")
            .orderBy("label")
            .take(MAX_CLASSES + 1)
        )
        if len(cutoff_rows) > MAX_CLASSES:
            raise ValueError(f"a class label has at most {MAX_CLASSES} values")
        cutoffs |= {row.label: ((row.prefix + 1) << shift) - 1 for row in cutoff_rows}
        unresolved = [
            (col("label").eqNullSafe(row.label), row)
            for row in cutoff_rows
            if row.taken < row["keys"]
        ]
        if not unresolved:
            break
        hashed_keys = hashed_keys.filter(
            any_of(
                in_class & (shiftright("number", shift) == row.prefix)
                for in_class, row in unresolved
            )
        )
        target_count = coalesce(
            *[when(in_class, row.taken) for in_class, row in unresolved]
        )
    return cutoffs


def with_stratified_split(
    df: DataFrame,
    test_fraction: float,
    seed: int = DEFAULT_SEED,
    label: str = "is_fraud",
    key: str = "transaction_id",
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of each label's distinct keys (rounded up), otherwise 'train'.

    Keys are ranked by a seeded hash, and only the cutoff hash for each label is collected. Each row is then
    compared with its cutoff, so the full rows are never shuffled.
    """
    _require_fraction(test_fraction)
    key_hash = random_int64(key, "split", seed)
    hashed_keys = df.select(
        col(label).alias("label"), key_hash.alias("number"), col(key).alias("key")
    )
    cutoffs = _stratified_hash_cutoffs(hashed_keys, test_fraction)
    is_test = any_of(
        col(label).eqNullSafe(value) & (key_hash <= cutoff)
        for value, cutoff in cutoffs.items()
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def time_quantile_conditions(df: DataFrame, *quantiles: float) -> list[Column]:
    """Return one predicate per quantile, true when ``ts`` is at or before it and false when ``ts`` is null.

    Cutoffs are based on row counts rather than the time span, so outlier timestamps do not skew them.
    """
    micros = unix_micros("ts")
    return [
        holds(micros <= lit(cutoff))
        for cutoff in exact_quantiles(df, micros, quantiles)
    ]


def with_time_split(df: DataFrame, train: float, valid: float) -> DataFrame:
    """Add a chronological ``split``: 'train' up to quantile ``train``, 'valid' up to ``valid``, then 'test'."""
    within_train, within_valid = time_quantile_conditions(df, train, valid)
    return df.withColumn(
        "split",
        when(within_train, "train").when(within_valid, "valid").otherwise("test"),
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames based on the ``split`` column."""
    return df.filter("split = 'train'"), df.filter("split = 'test'")
