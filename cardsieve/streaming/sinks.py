"""Streaming sinks with exactly-once semantics. Readers never see partially written files.

``every`` is the trigger interval. Pass ``AVAILABLE_NOW`` to process all available data and then stop.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.functions.times import utc_date
from cardsieve.sources import files
from cardsieve.sources.versioned import Step, VersionedTable

DEFAULT_TRIGGER_INTERVAL = "10 seconds"
AVAILABLE_NOW = None


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(availableNow=True)
        if every is AVAILABLE_NOW
        else writer.trigger(processingTime=every)
    )


def append_rows(
    stream_df: DataFrame,
    folder: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to a Parquet directory. The stream must be the directory's only writer."""
    writer = _build_stream_writer(stream_df, f"{folder}/_progress", every).format(
        "parquet"
    )
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(folder)


def commit_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    commit_fn: Callable[[DataFrame, Step], object],
    output_mode: str = "append",
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Call ``commit_fn`` with each micro-batch and the step that ``VersionedTable`` uses to detect replays.

    The step includes the query ID from the checkpoint. That ID is stable across restarts, and changes
    when the stream starts from a new checkpoint and batch IDs reset to 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(batch_df.sparkSession, f"{checkpoint_path}/metadata")
        )["id"]
        commit_fn(batch_df, (query_id, batch_id))

    return (
        _build_stream_writer(stream_df, checkpoint_path, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def commit_aggregate(
    aggregate_df: DataFrame,
    table: VersionedTable,
    commit_fn: Callable[[DataFrame, Step], object] | None = None,
    output_mode: str = "complete",
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write a streaming aggregate to ``table``, overwriting it on each batch unless ``commit_fn`` handles the write."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        if table.has_committed(step):
            # The table will skip this replayed batch, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        (commit_fn or table.write)(batch_df, step)

    return commit_batches(
        aggregate_df, f"{table.folder}/progress", process_batch, output_mode, every
    )


def append_once(df: DataFrame, folder: str, step: Step) -> None:
    """Append ``df`` to a Parquet directory idempotently, skipping the write if ``step`` is already committed."""
    writer_id, batch_id = step
    spark = df.sparkSession
    target_path = f"{folder}/batch-{batch_id:010d}-{writer_id}"
    if not files.exists(spark, target_path):
        staging_path = files.staging_path(target_path)
        df.write.parquet(staging_path)
        files.publish(spark, staging_path, target_path)


def append_new_rows(df: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append only the rows whose ``keys`` are not already in ``folder``. ``keys`` must include ``ts``.

    The output is partitioned by the UTC date of ``ts``, and only partitions for dates in ``df`` are read. A batch is
    published one partition at a time; if it is interrupted, the replay appends only the missing rows.
    """
    spark = df.sparkSession
    day_col = coalesce(utc_date("ts").cast("string"), lit("unknown"))
    # Write an empty batch so the schema is available before any rows arrive.
    append_once(df.limit(0), folder, ("columns", 0))
    partition_paths = {
        row[0]: f"{folder}/day-{row[0]}"
        for row in df.select(day_col).distinct().collect()
    }
    if existing_paths := [
        path for path in partition_paths.values() if files.exists(spark, path)
    ]:
        existing_df = (
            spark.read.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(*existing_paths)
        )
        df = df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in keys],
            "left_anti",
        )
    write_id = uuid.uuid4().hex
    staging_path = f"{folder}/_drafts/{write_id}"
    df.withColumn("day", day_col).hint("rebalance", "day").write.partitionBy(
        "day"
    ).parquet(staging_path)
    for date, path in partition_paths.items():
        if files.exists(spark, f"{staging_path}/day={date}"):
            files.publish(spark, f"{staging_path}/day={date}", f"{path}/{write_id}")


def get_appended_batches_glob(folder: str) -> str:
    """Return a glob matching the batches committed by ``append_once``, for use as a streaming source."""
    return f"{folder}/batch-*"


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).parquet(folder)
