"""Schema inference for a CSV feed, based on all of its values.

Spark's built-in inference reads ``0742`` as the number 742. Here, digits with a leading zero are classified as a
*code*, and any column containing a code stays a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from cardsieve.functions.parsing import (
    split_csv_fields,
    csv_value,
    matches,
    parse_timestamp,
)
from cardsieve.operators.cleaning import normalize_types

VALUE_CLASSES = ("empty", "code", "integer", "decimal", "timestamp", "text")

INFERRED_TYPE = """CASE
    WHEN code_count + text_count > 0 THEN 'string'
    WHEN timestamp_count > 0 THEN IF(integer_count + decimal_count = 0, 'timestamp', 'string')
    WHEN decimal_count > 0 THEN 'double'
    WHEN integer_count > 0 THEN 'bigint'
    ELSE 'string' END"""


def classify_value(column: str) -> Column:
    """Classify each value as the first matching entry in ``VALUE_CLASSES``."""
    return (
        when(isnull(column), "empty")
        .when(matches(column, "0[0-9]+"), "code")
        .when(matches(column, "-?[0-9]{1,18}"), "integer")
        .when(matches(column, r"-?[0-9]++\.[0-9]++"), "decimal")
        .when(parse_timestamp(column).isNotNull(), "timestamp")
        .otherwise("text")
    )


def _profile(records: DataFrame, header: Sequence[str]) -> DataFrame:
    values = records.select(posexplode("values").alias("place", "value"))
    counts = (
        values.groupBy("place", classify_value("value").alias("class"))
        .count()
        .groupBy("place")
        .agg(
            *[
                expr(f"sum(IF(class = '{name}', count, 0)) AS {name}_count")
                for name in VALUE_CLASSES
            ]
        )
    )
    return counts.select(
        expr("place + 1 AS position"),
        get(lit(list(header)), "place").alias("column_name"),
        expr(INFERRED_TYPE).alias("inferred_type"),
        *counts.columns[1:],
    )


def profile_csv(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return each field's value class counts and inferred type, using the complete records in ``raw_line``."""
    fields = lines.select(
        explode(array(split_csv_fields("raw_line", len(header)))).alias("fields")
    )
    records = fields.filter(~csv_value(get("fields", 0)).eqNullSafe(header[0]))
    return _profile(
        records.select(transform("fields", csv_value).alias("values")), header
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame, such as a CSV read without a schema, to its inferred type."""
    records = raw_df.select(
        array(*[nullif(name, lit("")) for name in raw_df.columns]).alias("values")
    )
    inferred = (
        _profile(records, raw_df.columns)
        .select("column_name", "inferred_type")
        .collect()
    )
    return normalize_types(
        raw_df,
        StructType(
            [StructField(name, DataType.fromDDL(dtype)) for name, dtype in inferred]
        ),
    )
