"""Denormalised views across tables, and record search."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitebook.model import TABLE_GROUPS_BY_KEY, TABLES, get_table, with_ancestors
from sitebook.operators.joins import natural_join, union_all
from sitebook.plans.reports.standard import people
from sitebook.sources.buckets import run_co_partitioned
from sitebook.sources.database import Database

SAVED_SEARCHES = {
    "firm_client": {"city": "Brno", "title": "Bc."},
    "job_order": {"city": "Brno", "status": "running"},
    "material": {"kind": "rebar", "unit": "tonne"},
    "employee": {"specialty": "mason"},
    "equipment": {"kind": "cordless drill", "state": "in use"},
}


def search(db: Database, table_name: str, conditions: Mapping[str, Any]) -> DataFrame:
    """Return the raw rows that match all the equality conditions. Null never matches.

    The predicates are pushed down to the Parquet scan, where a loaded table's sort order and Bloom
    filters prune most row groups. Raises `ValueError` for an unknown table or column.
    """
    table = get_table(table_name)
    df = db[table.name]
    for column, value in conditions.items():
        df = df.where(col(table.field(column).name) == value)
    return df


def search_records(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Mapping[str, Any]] = SAVED_SEARCHES,
) -> DataFrame:
    """Run one search per table and return the ids of the matching records."""
    db = Database(spark, data_dir)
    return union_all(
        search(db, name, conditions).selectExpr(
            f"'{name}' AS table_name", f"{get_table(name).key[0]} AS row_id"
        )
        for name, conditions in searches.items()
    ).distinct()


def search_everywhere(spark: SparkSession, data_dir: str, *, text: str) -> DataFrame:
    """Look up records in all tables by an identifier such as an email, phone, account or card.

    `text` is matched exactly against every text column that the tables declare as `searched`.
    Returns the table, id and column of each distinct match.
    """
    db = Database(spark, data_dir)
    return union_all(
        search(db, table.name, {column: text}).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS row_id",
            f"'{column}' column_name",
        )
        for table in TABLES
        for column in table.searched
        if table.field(column).is_text
    ).distinct()


def natural_join_home_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose site address is the client's own address.

    The two tables share the client id and the three address columns, so a natural join uses exactly
    those join keys.
    """
    db = Database(spark, data_dir)
    return natural_join(db["job_order"], db["firm_client"]).selectExpr(
        "order_id",
        "client_id",
        "street",
        "city",
        "postcode",
        "last_name",
        "first_name",
        "start_date",
        "status",
    )


def crew_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's distinct assignments and sites, or one row with nulls if unassigned."""
    db = Database(spark, data_dir)
    sites = db.records("job_order", "city", "status")
    employees = people(db)
    # Spark can split skewed partitions only on the preserved side of an outer join. The hot keys
    # are in the assignments, so put them on the left and union in unassigned employees afterwards.
    assignments = natural_join(db["work_assignment"].distinct(), sites, how="left")
    assigned_ids = db["work_assignment"].selectExpr("employee_id").distinct()
    return employees.join(assigned_ids, "employee_id", "left_anti").unionByName(
        natural_join(assignments, employees), allowMissingColumns=True
    )


def join_records(db: Database, *table_names: str, how: str = "inner") -> DataFrame:
    """Natural-join the records of the given tables, bucket by bucket if they are co-bucketed."""

    def join_tables(partition_db: Database) -> DataFrame:
        return natural_join(
            *map(partition_db.records, table_names),
            how=how,
            co_located=partition_db.co_located,
        )

    for key_column, table_group in TABLE_GROUPS_BY_KEY.items():
        if all(get_table(name) in table_group for name in table_names):
            return run_co_partitioned(db, key_column, table_names, join_tables)
    return join_tables(db)


def subtype_view(db: Database, table_name: str) -> DataFrame:
    """Join a subtype table (contractor, staff or buyer) with all of its supertypes."""
    hierarchy = with_ancestors(get_table(table_name))
    if any(table.key != hierarchy[0].key for table in hierarchy):
        raise ValueError(
            f"{table_name} is not a subtype: it does not share its parents' key"
        )
    return join_records(db, *(table.name for table in hierarchy))


def buyer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact details and employment dates of each authorised buyer."""
    return subtype_view(Database(spark, data_dir), "buyer").selectExpr(
        "employee_id",
        "first_name",
        "last_name",
        "phone",
        "email",
        "hired_on",
        "left_on",
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee with role flags and role-specific columns.

    An employee can be a contractor, staff, both or neither. Only staff can be buyers.
    """
    tables = ["employee", "contractor", "staff", "buyer"]
    return run_co_partitioned(
        Database(spark, data_dir), "employee_id", tables, _build_directory
    )


def _build_directory(db: Database) -> DataFrame:
    contractor_columns = ("company_id", "company_name")
    staff_columns = ("city", "hourly_rate", "hired_on", "left_on", "supervisor_id")
    directory = db.records("employee", "first_name", "last_name", "specialty")
    employee_columns = directory.columns
    for role, role_columns in {
        "contractor": contractor_columns,
        "staff": staff_columns,
        "buyer": (),
    }.items():
        role_df = db.records(role, *role_columns).selectExpr("*", f"true AS in_{role}")
        directory = directory.join(role_df, "employee_id", "left")
    return directory.selectExpr(
        *employee_columns,
        "in_contractor IS TRUE AS is_contractor",
        "in_staff IS TRUE AS is_staff",
        "(in_staff AND in_buyer) IS TRUE AS is_buyer",
        *contractor_columns,
        *staff_columns,
    )
