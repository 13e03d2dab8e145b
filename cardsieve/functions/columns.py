"""Helpers for normalizing column arguments and combining conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnOrName = Column | str
Names = str | Iterable[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_expression(expression: Column | str) -> Column:
    """Parse a SQL expression string into a Column, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def holds(condition: Column | str) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(as_expression(condition), lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
