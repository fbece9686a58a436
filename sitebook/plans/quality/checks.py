"""Violation reports for each type of declared rule. Duplicate rows are reported separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs, total
from sitebook.model import TABLES, get_referencing_tables
from sitebook.operators import constraints
from sitebook.operators.joins import union_all
from sitebook.operators.rules import size_expr, row_rules
from sitebook.parallel import map_concurrently
from sitebook.plans.quality import tallies
from sitebook.schema import Field, Table
from sitebook.sources.database import Database


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required values that are null or empty."""
    return _collect_rule_failures(Database(spark, data_dir), "required", _row_key_expr)


def check_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed their column's size limit, with the limit and the actual size."""

    def build_size_exprs(field: Field) -> list[str]:
        return [f"{field.size} AS size_limit", f"{size_expr(field)} AS actual_size"]

    return _collect_rule_failures(
        Database(spark, data_dir), "size", _row_key_expr, build_size_exprs
    )


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed email addresses, postcodes, and phone, ID card and health card numbers."""
    db = Database(spark, data_dir)
    return _collect_rule_failures(
        db, "format", _row_id_expr, lambda field: [f"{field.name} AS bad_value"]
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-positive hourly rates and negative leave allowances or prices."""
    db = Database(spark, data_dir)
    return _collect_rule_failures(
        db, "range", _row_id_expr, lambda field: [f"{total(field.name)} AS bad_value"]
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys. One variant means exact duplicates; more mean a conflict."""
    db = Database(spark, data_dir)

    def find_duplicate_keys(table: Table) -> DataFrame:
        return constraints.count_key_variants(db[table.name], table.key).selectExpr(
            f"'{table.name}' AS table_name",
            _row_key_expr(table),
            "row_count",
            "variants",
        )

    return union_all(map_concurrently(spark, find_duplicate_keys, TABLES).values())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values missing from their parent table, with the orphan row count."""
    db = Database(spark, data_dir)

    def find_orphan_keys(parent: Table) -> DataFrame:
        child_keys = {
            t.name: db[t.name].selectExpr(fk.column)
            for t, fk in get_referencing_tables(parent).items()
        }
        orphan_keys = constraints.find_missing_parents(
            db[parent.name].selectExpr(*parent.key), child_keys
        )
        return orphan_keys.selectExpr(
            "* EXCEPT (row_count)", f"'{parent.name}' AS parent_table", "row_count"
        )

    return union_all(
        find_orphan_keys(table) for table in TABLES if get_referencing_tables(table)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each declared rule of each table, including rules with no violations.

    Among rows that share a key, all but one count as duplicates. Each table is scanned once, and a
    single aggregation counts row rule results, primary key occurrences and foreign key references.
    """
    db = Database(spark, data_dir)
    occurrences = union_all(tallies.mentions(db[table.name], table) for table in TABLES)
    count_exprs = (
        f"count_if(role = {role}) AS {name}"
        for role, name in enumerate(tallies.COUNT_COLUMNS)
    )
    findings = tallies.aggregate_findings(
        occurrences.groupBy(*tallies.GROUP_COLUMNS).agg(*exprs(*count_exprs))
    )
    return tallies.report(spark, findings)


def _collect_rule_failures(
    db: Database,
    kind: str,
    build_id_expr: Callable[[Table], str],
    build_detail_exprs: Callable[[Field], Sequence[str]] = lambda field: (),
) -> DataFrame:
    return union_all(
        constraints.find_rule_violations(
            db[table.name], table, kind, build_id_expr(table), build_detail_exprs
        )
        for table in TABLES
        if any(rule.kind == kind for rule in row_rules(table))
    )


def _row_key_expr(table: Table) -> str:
    return f"{constraints.row_key(table)} AS row_key"


def _row_id_expr(table: Table) -> str:
    return f"{table.id_column} AS row_id"
