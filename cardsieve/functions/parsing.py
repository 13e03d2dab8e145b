"""Strict parsers for external text input. Malformed values become null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    schema_of_variant,
    split,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from cardsieve.functions.columns import ColumnOrName, as_column

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
ISO_TIMESTAMP = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z?"
)

# Matches one RFC 4180 field; quotes are literal unless the field starts with one. Possessive
# quantifiers keep matching linear and prevent stack overflows on very long lines.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double; return null for non-numeric text, ``NaN`` and decimal commas."""
    number = as_column(text).try_cast("double")
    return when(matches(text, DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC timestamp with optional fractional seconds and ``Z``; return null for invalid dates."""
    utc_text = concat(rtrim(text, lit("Z")), lit("Z"))
    return when(matches(text, ISO_TIMESTAMP), utc_text.try_cast("timestamp"))


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as the given data type."""
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(matches(text, INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return parse_decimal(text).try_cast(data_type)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    return text.try_cast(data_type)


def split_csv_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split an RFC 4180 record of ``num_fields`` fields, preserving quotes; return null for any other line.

    ``from_csv`` accepts unclosed quotes and pads short lines, which would let truncated records pass as valid.
    """
    line = as_column(line)
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD}),"))
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    return when(
        matches(line, f"{CSV_FIELD}(?:,{CSV_FIELD}){{{num_fields - 1}}}"), fields
    )


def csv_value(field: ColumnOrName) -> Column:
    """Unquote a field from ``split_csv_fields`` without trimming it; return null if it is empty."""
    field = as_column(field)
    length = F.length(field)
    unquoted = replace(substring(field, lit(2), length - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), when(length > 2, unquoted)).when(
        length > 0, field
    )


def parse_json_object(
    line: ColumnOrName, field_types: Mapping[str, DataType]
) -> Column:
    """Parse the given fields into a struct for ``cast_json_value``; null unless the line is exactly one JSON object.

    Spark ignores anything after the first JSON value. To detect trailing text, the line is wrapped in an array
    that ends with a sentinel containing the line's hash; trailing text displaces or corrupts the sentinel.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped_json = concat(lit("["), line, lit(',{"_seal":"'), sentinel, lit('"}]'))
    # Only the variant type distinguishes the number 1 from the string "1".
    fields = [
        f"`{name}` {'variant' if isinstance(data_type, NumericType) else 'string'}"
        for name, data_type in field_types.items()
    ]
    parsed = from_json(
        wrapped_json, f"array<struct<{', '.join(fields)}, _seal string>>", STRICT_JSON
    )

    def extract_valid_record(items: Column) -> Column:
        return when(get(items, 1)["_seal"] == sentinel, get(items, 0))

    return get(transform(array(parsed), extract_valid_record), 0)


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a field from ``parse_json_object`` to ``data_type``.

    Numeric types require a JSON number, and integral types require one without a fractional part.
    """
    if not isinstance(data_type, NumericType):
        return parse_as(value, data_type)
    type_pattern = (
        "^BIGINT" if isinstance(data_type, IntegralType) else "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return when(schema_of_variant(value).rlike(type_pattern), value.try_cast(data_type))
