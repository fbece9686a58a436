"""Load jobs with row-level validation.

Each job writes the accepted rows of its tables and their parent tables, converting empty strings
to null. Rejected rows are written in full to "quarantine/<table>" with the rules they violate.
Single-table jobs return one validation result per raw row, including duplicates, and pass the
other tables through without validation.
"""

from pyspark.sql import DataFrame, SparkSession

from sitebook import model
from sitebook.operators.joins import union_all
from sitebook.plans.loading.loader import LoadResult, load_tables


def load_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_load: str | None = None,
) -> DataFrame:
    """Validate and load all ten tables, returning accepted and rejected row counts per table."""
    results = load_tables(
        spark, data_dir, output_dir, *model.TABLES, earlier_load=earlier_load
    )
    counts = ", ".join(
        f"('{name}', {accepted + rejected}L, {accepted}L, {rejected}L)"
        for name, (_, accepted, rejected) in results.items()
    )
    return spark.sql(
        f"VALUES {counts} AS counts (table_name, rows_read, accepted, refused)"
    )


def load_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers, rejecting missing, oversized or malformed names, contacts and addresses."""
    results = load_tables(spark, data_dir, output_dir, model.FIRM_CLIENT)
    return _verdicts(results["firm_client"], "client_id")


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load construction orders. Each order must reference an accepted customer."""
    results = load_tables(spark, data_dir, output_dir, model.JOB_ORDER)
    return _verdicts(results["job_order"], "order_id", "client_id")


def load_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_load: str | None = None,
) -> DataFrame:
    """Load employees, filling in accepted rows' missing payment symbols sequentially by id."""
    results = load_tables(
        spark, data_dir, output_dir, model.EMPLOYEE, earlier_load=earlier_load
    )
    return _verdicts(
        results["employee"], "employee_id", "account_valid", "payment_symbol"
    )


def load_contractors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load contractors: one row per accepted employee, with valid company and VAT ids."""
    results = load_tables(spark, data_dir, output_dir, model.CONTRACTOR)
    return _verdicts(
        results["contractor"], *model.CONTRACTOR.columns, "company_id_valid"
    )


def load_staff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load in-house staff. Rejection cascades to all subordinates; cycles are allowed."""
    results = load_tables(spark, data_dir, output_dir, model.STAFF)
    return _verdicts(results["staff"], "employee_id", "supervisor_id", "hourly_rate")


def load_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load assignments: one row per accepted order and accepted employee."""
    results = load_tables(spark, data_dir, output_dir, model.WORK_ASSIGNMENT)
    return _verdicts(
        results["work_assignment"], "order_id", "employee_id", "date_from", "date_to"
    )


def load_payslips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_load: str | None = None,
) -> DataFrame:
    """Load payslips, including open ones: one row per accepted employee and date."""
    results = load_tables(
        spark, data_dir, output_dir, model.PAYSLIP, earlier_load=earlier_load
    )
    return _verdicts(
        results["payslip"], "employee_id", "pay_month", "hours", "wage", "bonus"
    )


def load_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load buyers, equipment and material. Purchases must reference accepted buyers and orders."""
    tables = (model.BUYER, model.EQUIPMENT, model.MATERIAL)
    results = load_tables(spark, data_dir, output_dir, *tables)
    return union_all(
        _verdicts(
            results[t.name], f"'{t.name}' AS table_name", f"{t.id_column} AS row_id"
        )
        for t in tables
    )


def _verdicts(result: LoadResult, *columns: str) -> DataFrame:
    return result.rows.selectExpr(*columns, "accepted", "violations")
