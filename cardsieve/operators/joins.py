"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cardsieve.cluster import fits_broadcast, materialize, get_shuffle_partitions
from cardsieve.functions.columns import Names, any_of, as_names
from cardsieve.operators.skew import (
    hot_key_condition_from_counts,
    hot_key_condition,
    key_hash_sql,
)

MAX_SALTS = 4096

# Keys are broadcast as hashes, so this many take 16 MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Names,
    how: str = "left",
    key_source: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    A table within the broadcast limit is broadcast. A larger one uses a shuffle join, with hot keys (including
    null) salted across tasks and their lookup rows replicated for each salt. The salt is a hash of the source
    partition ID and, if present, the transaction ID. This spreads even identical rows, and is deterministic
    across task retries.

    ``key_source`` replaces ``df`` for hot key detection, which helps when ``df`` is expensive to compute.
    ``key_counts`` provides a precomputed ``row_count`` per key, so detection does not need to scan either.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = as_names(keys)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    source_df = df if key_source is None else key_source
    is_hot = (
        hot_key_condition(source_df, keys)
        if key_counts is None
        else hot_key_condition_from_counts(key_counts, keys)
    )
    if is_hot is None:
        return df.join(table, keys, how)
    num_salts = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    salt_hash = F.hash(
        spark_partition_id(),
        *(["transaction_id"] if "transaction_id" in df.columns else []),
    )
    salted_df = df.withColumn(
        "_salt", when(is_hot, pmod(salt_hash, num_salts)).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, keys: Names) -> DataFrame:
    """Filter a large table to the keys in ``keys_df`` with a broadcast semi join, before any shuffle.

    This is only an optimization and may leave unmatched rows. The table is returned unfiltered if it is
    small, or if ``keys_df`` has too many rows to broadcast.
    """
    if fits_broadcast(table) or keys_df.count() > MAX_BROADCAST_KEYS:
        return table
    key_hash = expr(key_hash_sql(table, keys))
    return table.join(
        broadcast(keys_df.select(key_hash.alias("_wanted"))),
        key_hash == col("_wanted"),
        "left_semi",
    )


def flag_members(
    df: DataFrame, members: DataFrame, keys: Names, flag_col: str
) -> DataFrame:
    """Set ``flag_col`` to whether each row's key exists in ``members``, which can be of any size."""
    member_keys_df = (
        members.select(*as_names(keys)).distinct().withColumn("_listed", lit(True))
    )
    return (
        lookup_join(df, member_keys_df, keys)
        .withColumn(flag_col, isnotnull("_listed"))
        .drop("_listed")
    )


def union_tables(tables: Mapping[int, DataFrame], id_col: str) -> DataFrame:
    """Union the tables by column name, recording each table's ID in ``id_col``. Missing columns are null."""
    tagged_dfs = [
        table.withColumn(id_col, lit(table_id)) for table_id, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"repeated column names: {', '.join(duplicates)}")


def _require_valid_keys(grouped_df: DataFrame, keys: list[str]) -> None:
    """Raise on null or duplicate keys. ``grouped_df`` has one row per key, with duplicates flagged in ``_repeated``."""
    invalid_df = grouped_df.filter(any_of([col("_repeated"), *map(isnull, keys)]))
    if example := invalid_df.select(*keys).orderBy(*keys).first():
        raise ValueError(f"null or repeated keys, such as {example.asDict()}")


def require_primary_key(table: DataFrame, keys: Names) -> None:
    """Raise ``ValueError`` if the table has null or duplicate keys."""
    keys = as_names(keys)
    _require_valid_keys(
        table.groupBy(*keys).agg(expr("count(*) > 1 AS _repeated")), keys
    )


def merge_features(tables: Sequence[DataFrame], keys: Names) -> DataFrame:
    """Merge feature tables into one wide row per key, with nulls where a table lacks the key.

    Raises ``ValueError`` on null or duplicate keys and on conflicting feature names. Chained full outer joins would
    reshuffle every intermediate result, so the tables are unioned instead, then merged and validated in one shuffle.
    """
    keys = as_names(keys)
    if not tables:
        raise ValueError("there are no feature tables to merge")
    features = [name for table in tables for name in table.columns if name not in keys]
    require_distinct_names(features)
    unioned_df = union_tables(dict(enumerate(tables)), "_table")
    has_duplicates = any_of(
        expr(f"count_if(_table = {table_id}) > 1") for table_id in range(len(tables))
    )
    feature_cols = [any_value(name, True).alias(name) for name in features]
    merged_df = materialize(
        unioned_df.groupBy(*keys).agg(*feature_cols, has_duplicates.alias("_repeated"))
    )
    _require_valid_keys(merged_df, keys)
    return merged_df.drop("_repeated")
