"""Helpers shared by the tests."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def create_local_session(folder: Path) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def to_tuples(table) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, list):
        return [tuple(row) for row in table]
    return [tuple(row.values()) for row in table.to_pylist()]


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a small tolerance for floats."""
    actual, expected = (
        sorted(to_tuples(table), key=_row_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def make_table(spark, schema_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named standard schema; columns missing from a row are null."""
    return spark.createDataFrame(rows, SCHEMAS[schema_name])


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(scores_and_labels) -> float:
    """Compute ROC AUC as the fraction of fraud/genuine pairs where the fraud scores higher; ties count as half."""
    fraud_scores = [score for score, label in scores_and_labels if label == 1]
    genuine_scores = np.array(
        [score for score, label in scores_and_labels if label == 0]
    )
    u_statistic = sum(
        (score > genuine_scores).sum() + (score == genuine_scores).sum() / 2
        for score in fraud_scores
    )
    return u_statistic / (len(fraud_scores) * len(genuine_scores))
