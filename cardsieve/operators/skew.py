"""Skew detection: find hot keys that have too many rows for a single task.

The sample only affects how rows are partitioned across tasks. Results never depend on its contents.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardsieve.cluster import fits_one_task, get_shuffle_partitions
from cardsieve.functions.columns import Names, as_names, alias_columns

SAMPLES_PER_TASK = 128
MAX_SAMPLE_ROWS = 1 << 18
SLOTS_PER_SPLIT = 1024
THINNING = 0.05

# A key is hot if it has at least this fraction of a task's expected row count.
HOT_SHARE_OF_TASK = 0.25


def row_sample(rows: DataFrame, columns: Mapping[str, Column]) -> dict[str, np.ndarray]:
    """Sample integer columns from at most ``MAX_SAMPLE_ROWS`` random rows, in one pass and without a count.

    Rows are hashed into a fixed number of buckets, and each bucket keeps the row with the lowest hash. An input
    split uses only a subset of the buckets, so its shuffle output stays small regardless of its row count.
    """
    num_buckets = min(
        SAMPLES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SAMPLE_ROWS
    )
    sample = (
        rows.sample(THINNING, seed=0)
        .select(
            *alias_columns(columns),
            expr("xxhash64(monotonically_increasing_id()) AS _ticket"),
        )
        .withColumn(
            "_slot",
            expr(
                f"pmod(hash(spark_partition_id()) + pmod(_ticket, {SLOTS_PER_SPLIT}), {num_buckets})"
            ),
        )
        .groupBy("_slot")
        .agg(*[expr(f"min_by({name}, _ticket) AS {name}") for name in columns])
        .toArrow()
    )
    return {name: sample[name].to_numpy() for name in columns}


def key_hash_sql(rows: DataFrame, keys: Names) -> str:
    """Return SQL for a null-safe hash of the join keys that is consistent across joinable tables."""
    dtypes = dict(rows.dtypes)
    return "xxhash64({})".format(
        ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in as_names(keys))
    )


def _num_tasks(rows: DataFrame) -> int:
    return min(
        get_shuffle_partitions(rows.sparkSession), MAX_SAMPLE_ROWS // SAMPLES_PER_TASK
    )


def find_hot_key_hashes(
    rows: DataFrame,
    sampled_hashes: np.ndarray,
    share_of_task: float = HOT_SHARE_OF_TASK,
) -> np.ndarray:
    """Return the hashes of the hot keys in the sample (at most 8192 at the default threshold)."""
    values, counts = np.unique(sampled_hashes, return_counts=True)
    return values[
        counts >= max(3, share_of_task * len(sampled_hashes) / _num_tasks(rows))
    ]


def hash_in(hashed: str, values: np.ndarray) -> Column:
    return expr(f"{hashed} IN ({', '.join(f'{value}L' for value in values)})")


def hot_key_condition(rows: DataFrame, keys: Names) -> Column | None:
    """Return a condition matching the hot keys in ``rows``, or ``None`` if there are none."""
    if fits_one_task(rows):
        return None
    hash_sql = key_hash_sql(rows, keys)
    hot_hashes = find_hot_key_hashes(
        rows, row_sample(rows, {"hashed": expr(hash_sql)})["hashed"]
    )
    return hash_in(hash_sql, hot_hashes) if len(hot_hashes) else None


def hot_key_condition_from_counts(counts: DataFrame, keys: Names) -> Column | None:
    """Like ``hot_key_condition``, but use a precomputed ``row_count`` per key instead of sampling."""
    total_rows = counts.agg(F.sum("row_count")).first()[0] or 0
    hash_sql = key_hash_sql(counts, keys)
    hot_keys = counts.filter(
        col("row_count") >= max(3, HOT_SHARE_OF_TASK * total_rows / _num_tasks(counts))
    )
    hot_hashes = (
        hot_keys.selectExpr(f"{hash_sql} AS hashed").toArrow()["hashed"].to_numpy()
    )
    return hash_in(hash_sql, hot_hashes) if len(hot_hashes) else None
