"""The standard payment tables and their declared schemas."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cardsieve.operators.cleaning import normalize_types
from cardsieve.operators.profiling import with_inferred_types
from cardsieve.sources.text import read_csv

SCHEMAS = {
    "card_transactions": """
        transaction_id bigint, ts timestamp, amount double, currency string, mcc string, merchant_name string,
        merchant_location string, entry_mode string, auth_code string, card_number string, card_expiry string,
        card_type string, issuer_country string, email string, ip_address string, device_type string,
        is_fraud int, city string, lat_lon string""",
    "daily_transactions": """
        transaction_id string, customer_id string, card_id string, card_type string, entry_type string,
        amount double, txn_lat double, txn_lon double, merchant string, mcc string, transaction_date date,
        ts timestamp, is_fraud boolean""",
    "label_updates": "update_id bigint, transaction_id string, label_day int, is_fraud boolean",
    "scored_transactions": "transaction_id string, ts timestamp, score double, amount double, is_fraud int",
    "web_transactions": """
        transaction_id string, ts timestamp, merchant_id bigint, amount double, channel string, currency string,
        is_fraud int, customer_id string, merchant_category string, country string, device_type string,
        card_type string, customer_segment string, session_id string, browser string, ip_address string,
        email_domain string, product_id string, auth_method string, shipping_speed string, referrer string,
        promo_code string, latitude double, longitude double, login_duration double, cart_value double,
        attempts int, items_in_cart int, loyalty_points int, coupon_used int, mobile_app int""",
    "feed_lines": "line_id bigint, feed string, file_name string, raw_line string",
    "case_transactions": """
        transaction_id string, customer_id string, amount double, merchant_category string, feature1 double,
        feature2 double, feature3 double, feature4 double, feature5 double, is_fraud int, under_review boolean""",
    "cardholders": """
        customer_id string, first_name string, last_name string, age int, city string,
        home struct<lat: double, lon: double>, postcode string, num_products int, customer_since date""",
    "cards": "card_id string, customer_id string, card_type string",
    "tuning_trials": """
        trial_id bigint, search_id bigint, started_at timestamp, learning_rate double, num_leaves int,
        max_depth int, min_child_weight double, subsample double, colsample_bytree double, val_auc double""",
    "cities": "city string, lat double, lon double",
    "merchant_categories": "mcc string, merchant_category string",
}

# Maps standard column names to their aliases in external feeds.
FEED_NAMES = {"ts": "timestamp", "is_fraud": "fraud", "transaction_date": "date"}


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table, which may be a file or a directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_source(
    spark: SparkSession, source: str, reference_table: str | None = None
) -> DataFrame:
    """Read a DataFrame from ``table:<name>``, ``csv:<path>`` or a Parquet path.

    CSV columns are matched by header name and use the declared types of the standard table ``reference_table``.
    If it is omitted, types are inferred from all values. Numeric codes remain strings in both cases.
    """
    source_type, _, location = source.partition(":")
    if source_type == "table":
        return spark.table(location)
    if source_type != "csv":
        return spark.read.parquet(source)
    raw_df = read_csv(spark, location)
    if reference_table is None:
        return with_inferred_types(raw_df)
    aliases = {
        alias: name for name, alias in FEED_NAMES.items() if name not in raw_df.columns
    }
    column_names = {header: aliases.get(header, header) for header in raw_df.columns}
    declared_fields = [
        field
        for field in schema_of(reference_table)
        if field.name in column_names.values()
    ]
    # The CSV reader only parses "true" and "false" as booleans, but labels are often encoded as 1 and 0.
    boolean_fields = [
        field for field in declared_fields if isinstance(field.dataType, BooleanType)
    ]
    types = {
        field.name: field.dataType
        for field in declared_fields
        if field not in boolean_fields
    }
    schema = StructType(
        [
            StructField(header, types.get(name, StringType()))
            for header, name in column_names.items()
        ]
    )
    return normalize_types(
        read_csv(spark, location, schema).toDF(*column_names.values()),
        StructType(boolean_fields),
    )
