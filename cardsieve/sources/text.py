"""Lossless readers and writers for Parquet, CSV (with headers) and JSON Lines directories."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from cardsieve.sources.files import require_safe_target

ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
CSV_ROWS_PER_FILE = 500_000


def _writer(df: DataFrame, path: str, mode: str) -> DataFrameWriter:
    require_safe_target(df, path, mode)
    return df.write.mode(mode)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the output directory."""
    _writer(df, path, mode).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header in each file. Nulls become empty fields, and empty strings are quoted."""
    _writer(df, path, mode).options(
        **RFC_4180_OPTIONS, **ISO_TIMESTAMP_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV whose header matches the column names and order of ``schema``, or as all strings if it is omitted.

    Only unquoted empty fields represent null. Values that cannot be parsed as the column type also become null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Spark reads any field equal to ``nullValue`` as null, so use a sentinel that never appears in the data.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "timeZone": "UTC",
    }
    return reader.options(**RFC_4180_OPTIONS, **options).csv(path)


def write_jsonl(
    df: DataFrame,
    path: str,
    mode: str = "append",
    keys: Mapping[str, str] | None = None,
) -> None:
    """Write one JSON object per line. ``keys`` maps column names to JSON keys where they differ."""
    _writer(df.withColumnsRenamed(dict(keys or {})), path, mode).options(
        **ISO_TIMESTAMP_OPTIONS
    ).json(path)


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``write_jsonl`` output. For external files, use ``feeds.parse_json_lines`` to report malformed lines."""
    json_schema = StructType(
        [
            StructField((keys or {}).get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    return (
        spark.read.schema(json_schema)
        .options(timeZone="UTC", mode="FAILFAST")
        .json(path)
        .toDF(*schema.names)
    )
