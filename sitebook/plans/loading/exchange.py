"""Import and export tables as CSV files, for partners who cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.model import get_table
from sitebook.sources.database import Database, uniqueness_marker
from sitebook.sources.delimited import read_delimited, write_delimited
from sitebook.sources.files import Folder, fingerprint, list_files
from sitebook.sources.run import Run
from sitebook.sources.steps import ACCEPTED_PARTITION


def export_files(
    spark: SparkSession, data_dir: str, *, table_name: str, delivery_dir: str
) -> DataFrame:
    """Write one table to the new directory `delivery_dir` as UTF-8 CSV files with headers.

    Returns the rows that were written.
    """
    df = Database(spark, data_dir)[table_name]
    write_delimited(df, delivery_dir)
    return df


def import_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str,
    delivery_dir: str,
    line_end: str = "\n",
) -> DataFrame:
    """Replace one table with the files in `delivery_dir`, parsed using its declared schema.

    Malformed records go to "quarantine/<table>" with their raw text. Declared rules are not
    enforced; run a load on the output to validate them. Returns the successfully parsed rows.
    """
    table = get_table(table_name)
    files = list_files(spark, {delivery_dir: [Folder(spark, delivery_dir).path]})
    fingerprints = {delivery_dir: fingerprint(files[delivery_dir])}
    parameters = {"table": table.name, "delivery": fingerprints, "line_end": line_end}
    with Run(
        spark, data_dir, output_dir, "import_files", reads=[], **parameters
    ) as run:
        records = read_delimited(spark, delivery_dir, table, line_end)
        violations_expr = "IF(unreadable IS NULL, '', 'unreadable') AS violations"
        step = run.write_judged(table.name, records.selectExpr("*", violations_expr))
        run.replace(table, step.partition(ACCEPTED_PARTITION))
        run.marks.pop(uniqueness_marker(table.name), None)
    return step.read().where("accepted").selectExpr(*table.columns)
