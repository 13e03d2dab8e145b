"""Parse raw feed lines into typed rows with a ``status``. Bad records never fail a job or get silently dropped.

The parsers accept any batch or streaming DataFrame with a ``raw_line`` column and preserve its other columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    get_json_object,
    isnotnull,
    isnull,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from cardsieve.functions.columns import any_of, holds
from cardsieve.functions.parsing import (
    split_csv_fields,
    csv_value,
    parse_json_object,
    cast_json_value,
    parse_as,
)
from cardsieve.operators.card_features import REQUIRED_COLUMNS
from cardsieve.sources.tables import load, schema_of

# Fields of the CSV score log, in file order.
SCORE_LOG_FIELDS = (
    "transaction_id string, score double, amount double, is_fraud string, ts timestamp"
)

# Columns of the shop's JSON feed. The legacy schema ends at is_fraud.
WEB_FEED_COLUMNS = (
    "transaction_id",
    "ts",
    "merchant_id",
    "amount",
    "channel",
    "currency",
    "is_fraud",
    "customer_id",
    "merchant_category",
    "country",
    "device_type",
    "card_type",
    "customer_segment",
)

# Mappings from column name to source field name, where the two differ.
CSV_FEED_NAMES = {"ts": "timestamp"}
WEB_FEED_KEYS = {"ts": "timestamp", "is_fraud": "fraud"}


def card_feed_schema() -> StructType:
    return schema_of("card_transactions")


def score_log_schema() -> StructType:
    return StructType.fromDDL(SCORE_LOG_FIELDS)


def web_feed_schema() -> StructType:
    return StructType(
        [schema_of("web_transactions")[name] for name in WEB_FEED_COLUMNS]
    )


def csv_header(schema: StructType) -> list[str]:
    return [CSV_FEED_NAMES.get(name, name) for name in schema.names]


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``raw_line`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_name", "value AS raw_line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return as_lines(spark.read.text(path))


def load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load one feed's raw lines from the ``feed_lines`` landing table."""
    return load(spark, data_dir, "feed_lines").filter(col("feed") == feed).drop("feed")


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark would otherwise inline it in every filter on its result."""
    return explode_outer(array(expr))


def parse_csv_lines(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each line as one RFC 4180 record; empty lines and headers are skipped.

    ``status`` is 'malformed' (with all fields null) unless the line is a complete record with the schema's field count,
    'incomplete' if a ``required`` field is empty or fails to parse, and 'ok' otherwise.
    """
    line = col("raw_line")
    is_header = line.rlike(rf'\A("?)\Q{schema.names[0]}\E\1(?:,|\z)')
    fields_df = lines.filter((line != "") & ~is_header).withColumn(
        "_fields", _evaluate_once(split_csv_fields(line, len(schema)))
    )
    values_df = fields_df.select("*", transform("_fields", csv_value).alias("_values"))
    typed_df = values_df.select(
        *lines.columns,
        isnull("_values").alias("_malformed"),
        *[
            parse_as(get("_values", index), field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ],
    )
    is_incomplete = any_of(isnull(name) for name in required)
    status = (
        when(col("_malformed"), "malformed")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
    )
    return typed_df.select(*lines.columns, status.alias("status"), *schema.names)


def parse_json_lines(
    lines: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
    key_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each non-empty line as one JSON object. Missing keys become null and unknown keys are ignored.

    ``status`` is 'malformed' unless the line is a single object, 'invalid' if a ``required`` key is missing or null
    or a numeric field has a type mismatch, and 'ok' otherwise. Parsed fields are populated only for 'ok' rows.
    """
    json_keys = {name: (key_overrides or {}).get(name, name) for name in schema.names}
    raw_values = {name: col("_object")[key] for name, key in json_keys.items()}
    json_object = parse_json_object(
        "raw_line", {json_keys[field.name]: field.dataType for field in schema}
    )
    typed_df = (
        lines.filter("raw_line != ''")
        .withColumn("_object", _evaluate_once(json_object))
        .select(
            "*",
            *[
                cast_json_value(raw_values[field.name], field.dataType).alias(
                    field.name
                )
                for field in schema
            ],
        )
    )
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    type_mismatches = [
        isnull(name) & holds(schema_of_variant(raw_values[name]) != "VOID")
        for name in numeric_cols
    ]
    # A value that cannot be parsed as a variant, such as an object with duplicate keys, looks like a missing key.
    maybe_nested = col("raw_line").like("%{%{%")
    variant_errors = [
        isnull(raw_values[name])
        & maybe_nested
        & isnotnull(get_json_object("raw_line", f"$['{json_keys[name]}']"))
        for name in numeric_cols
    ]
    is_invalid = any_of([*map(isnull, required), *type_mismatches, *variant_errors])
    status = (
        when(isnull("_object"), "malformed").when(is_invalid, "invalid").otherwise("ok")
    )
    return typed_df.withColumn("status", status).selectExpr(
        *lines.columns,
        "status",
        *[f"IF(status = 'ok', `{name}`, NULL) AS `{name}`" for name in schema.names],
    )


def clear_accepted_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for accepted records, keeping it on rejected records for inspection."""
    return parsed_df.withColumn("raw_line", F.expr("IF(status = 'ok', NULL, raw_line)"))


def parse_card_feed(lines: DataFrame) -> DataFrame:
    return parse_csv_lines(lines, card_feed_schema(), REQUIRED_COLUMNS)


def parse_score_log(lines: DataFrame) -> DataFrame:
    """Parse the CSV score log. Labels other than 1 or 0 are treated as unknown and become null."""
    label = F.expr("CASE is_fraud WHEN '1' THEN 1 WHEN '0' THEN 0 END")
    return parse_csv_lines(lines, score_log_schema()).withColumn("is_fraud", label)


def parse_web_feed(lines: DataFrame) -> DataFrame:
    return parse_json_lines(lines, web_feed_schema(), ["transaction_id"], WEB_FEED_KEYS)
