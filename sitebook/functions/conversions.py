"""Strict parsing of user-entered strings. Invalid input yields null instead of an error."""

from sitebook.functions.text import empty_to_null, matches
from sitebook.schema import Field

NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
DAY_PATTERN = r"\A[1-9][0-9]{3}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"
MONTH_PATTERN = r"\A[1-9][0-9]{3}[-/][0-9]{1,2}\z"


def parse_decimal(text: str, decimal_type: str) -> str:
    """Parse a plain signed number, rounding half away from zero to the type's scale."""
    return (
        f"IF({matches(text, NUMBER_PATTERN)}, try_cast({text} AS {decimal_type}), NULL)"
    )


def parse_integer(text: str, integer_type: str) -> str:
    """Parse an integer via `parse_decimal`, so that fractions are rounded (7.5 becomes 8)."""
    return f"try_cast({parse_decimal(text, 'decimal(38,0)')} AS {integer_type})"


def parse_day(text: str) -> str:
    """Parse a year-month-day date separated by hyphens or slashes."""
    return _parse_date(text, DAY_PATTERN)


def parse_month(text: str) -> str:
    """Parse a year-month string as the first day of that month."""
    return _parse_date(text, MONTH_PATTERN)


def _parse_date(text: str, pattern: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast(replace({text}, '/', '-') AS DATE), NULL)"


def parse_as(text: str, field: Field) -> str:
    """Parse a string as the data type of the given schema field."""
    if field.is_text:
        return empty_to_null(text)
    if field.is_date:
        return parse_month(text) if field.monthly else parse_day(text)
    if field.is_integer:
        return parse_integer(text, field.type)
    return parse_decimal(text, field.type)
