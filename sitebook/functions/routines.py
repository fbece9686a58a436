"""Checksum validation exposed as SQL UDFs.

Spark inlines the function bodies into the calling query, so they use codegen and need no Python.
"""

from pyspark.sql import SparkSession

from sitebook.functions import checksums

# (name, return type, body builder, description). Each function takes one STRING argument.
SQL_FUNCTIONS = (
    (
        "bank_account_valid",
        "INT",
        checksums.account_valid,
        "1 if the account is sound, else 0",
    ),
    (
        "bank_account_reason",
        "STRING",
        checksums.account_reason,
        "ok, null, format or checksum",
    ),
    (
        "bank_account_prefix",
        "STRING",
        checksums.account_prefix,
        "Ten digits; null if malformed",
    ),
    (
        "bank_account_number",
        "STRING",
        checksums.account_number,
        "Ten digits; null if malformed",
    ),
    (
        "company_id_valid",
        "INT",
        checksums.company_id_valid,
        "1 if the id is sound, else 0",
    ),
    (
        "company_id_reason",
        "STRING",
        checksums.company_id_reason,
        "ok, null, format or checksum",
    ),
    (
        "company_id_digit",
        "INT",
        checksums.expected_digit,
        "The due last digit; null if malformed",
    ),
    (
        "company_vat_id",
        "STRING",
        checksums.vat_id_of,
        "The VAT id that belongs to a company id",
    ),
)


def create_functions(spark: SparkSession, schema: str | None = None) -> None:
    """Register `SQL_FUNCTIONS` as temporary functions, or as permanent ones in `schema`."""
    function_kind, prefix = (
        ("FUNCTION", f"{schema}.") if schema else ("TEMPORARY FUNCTION", "")
    )
    for name, return_type, build_body, description in SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE {function_kind} {prefix}{name}(given STRING) RETURNS {return_type} "
            f"DETERMINISTIC COMMENT '{description}' RETURN {build_body('given')}"
        )
