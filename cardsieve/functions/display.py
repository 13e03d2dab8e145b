"""Display formatting for monetary amounts, percentages and one-line payment summaries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit

from cardsieve.functions.columns import ColumnOrName, as_column


def format_money(
    amount: ColumnOrName, symbol: str = "£", grouped: bool = False
) -> Column:
    """Format an amount with two decimals, such as ``£1250.50``, or ``£1,250.50`` if ``grouped``."""
    decimal_amount = as_column(amount).try_cast("decimal(38,2)")
    return concat(
        lit(symbol),
        format_number(decimal_amount, 2) if grouped else decimal_amount.cast("string"),
    )


def format_percent(ratio: ColumnOrName, decimals: int = 2) -> Column:
    """Format a ratio as a percentage, such as ``12.50%``."""
    return concat(format_number(as_column(ratio) * 100, decimals), lit("%"))


def format_payment(
    payment_id: ColumnOrName, amount: ColumnOrName, category: ColumnOrName
) -> Column:
    """Format a payment summary, such as ``TXN7 - £1250.50 - Tea rooms``; return null if any input is null."""
    separator = lit(" - ")
    return concat(payment_id, separator, format_money(amount), separator, category)
