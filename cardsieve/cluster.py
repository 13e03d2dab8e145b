"""Cluster utilities for checkpointing, caching, size estimation, partitioning and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Adaptive query execution (AQE) also keeps data below this size in a single task.
SINGLE_TASK_MAX_BYTES = 1 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. On a cluster that would lose
    data together with the machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, avoiding recomputation on reuse or executor loss.

    Using Parquet gives downstream steps column pruning and accurate size statistics.
    """
    path = f"{get_shared_dir(rows.sparkSession)}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Unlike ``materialize``, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is used to size salts and key ranges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def half_size_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the session's AQE advisory size for coalescing shuffle partitions.

    AQE measures compressed bytes, so rows that compress twice as well would otherwise use twice the memory per task.
    """
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_value
    )
    spark.conf.set(conf_key, max(1, size_bytes // 2))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the size of ``rows``, estimated from its input files, is within the broadcast threshold."""
    return _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that the overhead of partitioning it would outweigh the benefit."""
    return _estimate_size_bytes(rows) <= min(
        SINGLE_TASK_MAX_BYTES, _get_broadcast_threshold(rows.sparkSession)
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from the size of ``rows``, capped at the number of shuffle partitions."""
    return min(
        _estimate_size_bytes(rows) // SINGLE_TASK_MAX_BYTES + 1,
        get_shuffle_partitions(rows.sparkSession),
    )


def repartition_if_single_split(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if its input fits in a single split, to parallelize expensive per-row work."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if (
        not SINGLE_TASK_MAX_BYTES
        < size_bytes
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return rows
    return rows.repartition(
        min(size_bytes // SINGLE_TASK_MAX_BYTES + 1, get_shuffle_partitions(spark))
    )


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate, unless already broadcastable, so that its actual size determines the join strategy.

    Spark estimates an aggregate to be as large as its input, and would shuffle a whole table to join a few rows.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 16,
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
