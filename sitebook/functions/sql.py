"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in `agg` and `observe`."""
    return [expr(expression) for expression in expressions]


def all_not_null(*values: str) -> str:
    """Build a predicate that is true when all values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty iterable yields false."""
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def total(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported totals."""
    return f"CAST({amount} AS DECIMAL(28, 2))"


def sum_or_zero(amount: str) -> str:
    """Like `total`, but coalesce null (such as a sum over no rows) to 0."""
    return total(f"coalesce({amount}, 0)")


def day(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def month_start(value: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({value}, 'month')"


def months(start: str, end: str) -> str:
    """Return an array of month starts from `start`'s month through `end`'s, or null if reversed."""
    start, end = month_start(start), month_start(end)
    return f"IF({start} <= {end}, sequence({start}, {end}, INTERVAL 1 MONTH), NULL)"
