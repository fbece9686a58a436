"""Read and write CSV files losslessly, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.schema import Table

# RFC 4180 quoting. Spark's defaults would trim spaces and treat backslashes as escapes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so write many small files to keep reads parallel.
ROWS_PER_FILE = 500_000


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV files with headers."""
    options = {
        **CSV_OPTIONS,
        "lineSep": "\n",
        "quoteAll": True,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**options).csv(path, mode="errorifexists")


def read_delimited(
    spark: SparkSession, path: str, table: Table, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files using a table's declared schema; a mismatched header is an error.

    Malformed records are kept, with their raw text in the added `unreadable` column. Setting the
    line separator explicitly, instead of auto-detecting it, preserves line breaks inside values.
    """
    options = {
        **CSV_OPTIONS,
        "lineSep": line_separator,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "unreadable",
    }
    return (
        spark.read.schema(f"{table.ddl}, unreadable string")
        .options(**options)
        .csv(path)
    )
