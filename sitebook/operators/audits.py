"""Check-digit audits that report why a value is invalid. They add columns without a shuffle."""

from pyspark.sql import DataFrame

from sitebook.functions import checksums
from sitebook.functions.checksums import ACCOUNT_PATTERN, COMPANY_ID_PATTERN


def audit_accounts(df: DataFrame, column: str) -> DataFrame:
    """Add `account_prefix`, `account_number`, `valid` and `reason` for a bank account column."""
    return df.selectExpr(
        "*",
        f"{checksums.account_prefix(column)} AS account_prefix",
        f"{checksums.account_number(column)} AS account_number",
        f"{checksums.account_valid(column)} AS valid",
    ).selectExpr("*", f"{checksums.reason(column, ACCOUNT_PATTERN, 'valid')} AS reason")


def audit_company_id(df: DataFrame, column: str) -> DataFrame:
    """Add `expected_digit`, `valid` and `reason` for a company id column."""
    return df.selectExpr(
        "*",
        f"{checksums.expected_digit(column)} AS expected_digit",
        f"{checksums.company_id_valid(column)} AS valid",
    ).selectExpr(
        "*", f"{checksums.reason(column, COMPANY_ID_PATTERN, 'valid')} AS reason"
    )
