"""Partition-level overwrites for date-partitioned Parquet tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import assert_true, col, collect_set


def overwrite_date_partitions(
    df: DataFrame, path: str, partition_col: str, dates: Iterable[date]
) -> DataFrame:
    """Overwrite only the partitions for ``dates`` with ``df``, and return the full table.

    A row with a date outside ``dates`` fails the write before any partition is replaced.
    """
    dates, observation = set(dates), Observation()
    date_check = assert_true(
        col(partition_col).isin(dates),
        "the rows have a date that is not to be replaced",
    )
    validated_df = df.filter(date_check.isNull()).observe(
        observation, collect_set(partition_col).alias("dates")
    )
    validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_col).parquet(path)
    # Dynamic partition overwrite only replaces partitions present in the input, so clear the other requested dates.
    for day in dates - set(observation.get["dates"]):
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={day}"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
