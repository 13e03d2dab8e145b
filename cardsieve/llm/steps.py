"""Shared helpers for corpus jobs: materialization, row keys, joins and text replacement."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from cardsieve.cluster import get_shared_dir
from cardsieve.operators.joins import lookup_join, prefilter_by_keys

# Parquet options that keep reader and writer buffers small when rows are around 1 MB.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_active_writers: Counter = Counter()
_saved_settings: dict[SparkSession, str] = {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for completed queries. The last thread to exit restores the original setting."""
    with _lock:
        _saved_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        _active_writers[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings.pop(spark))


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so executor loss does not trigger recomputation.

    Upstream shuffle files are deleted immediately. If left to the garbage collector, shuffle files from every step
    of a job would accumulate on the executors' disks.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/step-{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def row_key() -> Column:
    """Return the composite ``key`` column that identifies a document: its ``doc_id`` and a hash of its ``text``.

    This join key is null-safe and distinguishes different texts with the same id. Rows that match on both fields
    are duplicates of one document and always get the same result.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, avoiding name collisions with columns a job adds."""
    return docs.select(
        row_key() if key is None else key.alias("key"), struct("*").alias("row")
    )


def merge_join(
    rows: DataFrame, table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``rows`` to a materialized ``table`` that has one row per key and grows with the corpus.

    The table is never broadcast, so a test run on a small corpus uses the same plan as a full run. Adaptive query
    execution splits skewed partitions.
    """
    return rows.join(table.hint("merge"), join_key, how)


def anti_join(
    docs: DataFrame, rejected_df: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose join key is not in the ``key`` column of ``rejected_df``, preserving all columns."""
    rejected_keys = materialize(rejected_df.select("key").distinct())
    return merge_join(
        to_keyed_rows(docs, join_key), rejected_keys, "key", "left_anti"
    ).select("row.*")


def selective_join(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join wide ``rows`` to a ``lookup_df`` that few of them match, prefiltering before the shuffle if possible."""
    return lookup_join(
        prefilter_by_keys(rows, lookup_df, join_key), lookup_df, join_key, "inner"
    )


def replace_text(docs: DataFrame, rewritten_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct of ``rewritten_df`` with its new ``text``, updating ``n_chars`` if ``docs`` has it."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("text") != row_text(), length).otherwise(col("row.n_chars")),
        )
    return rewritten_df.select(row.alias("row")).select("row.*")


def row_text() -> Column:
    """Return the ``text`` field of the ``row`` struct produced by ``to_keyed_rows``."""
    return col("row.text")
