"""Streaming sources for directories and tables. Each reads existing data first, then new data as it arrives."""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.cluster import estimate_num_partitions
from cardsieve.functions.draws import random_uniform
from cardsieve.sources.feeds import as_lines

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

# By default, Spark silently skips late files last modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


def create_small_state_session(
    spark: SparkSession, num_partitions: int = 2
) -> SparkSession:
    """Clone the session with fewer shuffle partitions, for reading streams that keep little state.

    A stream keeps one state store per shuffle partition and commits each of them in every batch. The rows
    are still read and pre-aggregated with one task per input split.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _build_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    return _build_stream_reader(spark, max_files).schema(schema).parquet(path)


def stream_backfill(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_path: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an existing Parquet table in about ``num_batches`` micro-batches to backfill a job's output.

    Files are read in place. A file cannot be split across batches, so a table with too few files is first
    repartitioned and written to ``staging_path``.
    """
    source_df = spark.read.schema(schema).parquet(path)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        path = staging_path
        num_files = num_batches * estimate_num_partitions(source_df)
        source_df.repartition(num_files).write.parquet(path)
    return stream_folder(spark, path, schema, ceil(num_files / num_batches))


def stream_table(
    spark: SparkSession, name: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    return _build_stream_reader(spark, max_files).table(name)


def stream_lines(
    spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files as rows with ``file_name`` and ``raw_line`` columns."""
    return as_lines(_build_stream_reader(spark, max_files).text(path))


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Assign each row to exactly one batch, using a pseudorandom value derived from the first column."""
    batch_index = floor(random_uniform(df.columns[0], "batch") * num_batches)
    return [df.filter(batch_index == index) for index in range(num_batches)]


def replay(
    df: DataFrame,
    input_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Simulate scheduled runs of a streaming job, with one run per input batch.

    ``df`` is appended to ``input_path`` one batch at a time. After each write, ``start_query`` receives a stream over
    that path and must return a query that stops once it has caught up. The next run resumes from its checkpoint.
    """
    replay_multiple_streams({input_path: df}, start_query, num_batches)


def replay_multiple_streams(
    inputs: Mapping[str, DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Like ``replay``, but for a job that reads multiple streams. ``inputs`` maps each input path to its DataFrame."""
    for batch_dfs in zip(
        *(split_into_batches(df, num_batches) for df in inputs.values())
    ):
        for input_path, batch_df in zip(inputs, batch_dfs):
            batch_df.write.mode("append").parquet(input_path)
        streams = [
            stream_folder(df.sparkSession, input_path, df.schema)
            for input_path, df in inputs.items()
        ]
        start_query(*streams).awaitTermination()
