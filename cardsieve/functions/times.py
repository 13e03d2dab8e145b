"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

from cardsieve.functions.columns import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01, negative for earlier timestamps."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)


def micros_since_midnight(timestamp: ColumnOrName) -> Column:
    return pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def in_lookback(date_col: ColumnOrName, as_of: date, lookback_days: int) -> Column:
    """Return whether a date is between ``as_of - lookback_days`` and ``as_of``, inclusive."""
    return as_column(date_col).between(as_of - timedelta(lookback_days), as_of)
