"""Spark catalog helpers for Parquet tables. The tables are external, so replacing one does not delete its data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.sources import files


def _name(name: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name.split("."))


def _sql_string_literal(value: str) -> str:
    return "'{}'".format(
        value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_name(name)} LOCATION {_sql_string_literal(files.qualify_path(spark, location))}"
    )


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_name(name)}").collect())


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    description: str = "",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register a Parquet directory as table ``name``. An existing table is dropped only if the schema changes."""
    quoted_name = _name(name)
    location_sql = _sql_string_literal(files.qualify_path(spark, location))
    nullable_schema = schema.toNullable()
    properties_sql = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in (properties or {}).items()
    )
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it could delete its data"
            )
        if spark.table(name).schema == nullable_schema:
            spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION {location_sql}")
            spark.sql(
                f"COMMENT ON TABLE {quoted_name} IS {_sql_string_literal(description)}"
            )
            if properties_sql:
                spark.sql(
                    f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ({properties_sql})"
                )
            if stale_keys := set(table_properties(spark, name)) - set(properties or {}):
                spark.sql(
                    f"ALTER TABLE {quoted_name} UNSET TBLPROPERTIES ({', '.join(map(_sql_string_literal, stale_keys))})"
                )
            return
        spark.sql(f"DROP TABLE {quoted_name}")
    spark.sql(
        f"CREATE TABLE {quoted_name} ({nullable_schema.toDDL()}) USING parquet LOCATION {location_sql} COMMENT {_sql_string_literal(description)}"
        + (f" TBLPROPERTIES ({properties_sql})" if properties_sql else "")
    )


def create_empty_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create or replace a table with the given schema and no rows. ``location`` must not already exist."""
    spark.createDataFrame([], schema).limit(0).write.parquet(location)
    register_table(spark, name, location, schema)


def append_to_table(df: DataFrame, name: str) -> None:
    """Append a batch without deduplicating. Column names and types must match the table's, in any order."""
    expected_dtypes = df.sparkSession.table(name).dtypes
    if sorted(df.dtypes) != sorted(expected_dtypes):
        mismatches = sorted(set(df.dtypes) ^ set(expected_dtypes))
        raise ValueError(f"the batch does not match the schema of {name}: {mismatches}")
    df.select(*[column for column, _ in expected_dtypes]).write.insertInto(name)


def append_records(spark: SparkSession, records: Iterable, name: str) -> None:
    """Append tuples, dicts or a pandas DataFrame using the table's schema."""
    append_to_table(spark.createDataFrame(records, spark.table(name).schema), name)


def select_where(df: DataFrame, view_name: str, condition: str) -> DataFrame:
    """Register ``df`` as a temporary view and filter it with the SQL predicate ``condition``."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name).where(condition)
