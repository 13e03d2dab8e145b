"""JSON request payloads for a model server, in the records and split formats."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from cardsieve.functions.columns import ColumnOrName

# The top-level key of each request format.
RECORDS_KEY = "dataframe_records"
SPLIT_KEY = "dataframe_split"

KEEP_NULLS = {"ignoreNullFields": "false"}


def build_records_request(feature_cols: Sequence[str]) -> Column:
    """Serialize the row in records format: an array containing one object keyed by feature name."""
    return to_json(struct(array(struct(*feature_cols)).alias(RECORDS_KEY)), KEEP_NULLS)


def build_split_request(feature_cols: Sequence[str]) -> Column:
    """Serialize the row in split format: column names plus one array of values.

    Values are cast to variant because a plain array would widen integers to doubles and lose precision on large IDs.
    """
    values = array(*[col(name).cast("variant") for name in feature_cols])
    body = struct(lit(list(feature_cols)).alias("columns"), array(values).alias("data"))
    return to_json(struct(body.alias(SPLIT_KEY)), KEEP_NULLS)


def parse_records_request(request: ColumnOrName, feature_schema: StructType) -> Column:
    """Parse a records-format request into an array of feature rows."""
    return from_json(request, StructType().add(RECORDS_KEY, ArrayType(feature_schema)))[
        RECORDS_KEY
    ]
