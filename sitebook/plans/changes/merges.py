"""Jobs that merge the edit feed into a single table.

An update overwrites the columns it specifies, including with null, and is rejected entirely if any
of them violates a rule; violations in the row's other columns are ignored. In tables with
generated ids, updates and deletes apply only to rows that existed before the merge.
`replay_changes` processes all tables and has no such restriction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs
from sitebook.model import EMPLOYEE, EQUIPMENT, FIRM_CLIENT, JOB_ORDER, PAYSLIP
from sitebook.operators import counters
from sitebook.operators.edits import (
    DELETE,
    FEED_ORDER,
    FEED_POSITION,
    INSERT,
    IS_DELETE,
    IS_INSERT,
    UPDATE,
    apply_edits,
    key_existence_violations,
)
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import number_rows
from sitebook.plans.changes import editing
from sitebook.plans.changes.deletions import defer_cascades
from sitebook.plans.payroll.slips import rewrite_payslips
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.rewrites import rewrite_affected_files, make_key_filter
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize


def correct_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply updates to employee records and recompute `account_valid`."""
    merged = _merge(spark, data_dir, output_dir, EMPLOYEE, [UPDATE])
    return merged.selectExpr(
        *EMPLOYEE.columns, "account_valid", "edits_applied AS updates_applied"
    )


def merge_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new clients and update existing ones. Deletes are handled by `settle_deletions`."""
    merged = _merge(spark, data_dir, output_dir, FIRM_CLIENT, [INSERT, UPDATE])
    return merged.drop("edits_applied")


def merge_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete orders.

    Only this table changes. Deleted orders are recorded, and the cascade to their assignments and
    material is deferred to the next `delete_orders`, `settle_deletions` or `replay_changes`.
    """
    merged = _merge(spark, data_dir, output_dir, JOB_ORDER, [INSERT, UPDATE, DELETE])
    return merged.selectExpr(
        "order_id",
        "client_id",
        "* EXCEPT (order_id, client_id, spec_path, edits_applied)",
    )


def merge_equipment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete equipment. Only buyers can add equipment."""
    merged = _merge(spark, data_dir, output_dir, EQUIPMENT, [INSERT, UPDATE, DELETE])
    return merged.selectExpr(
        "equipment_id", "employee_id", "kind", "price", "state", "bought_on", "origin"
    )


def merge_payslips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and update payslips. A payslip can be inserted once, and updated only after that.

    The new state has one row per payslip. If stored rows conflict, the one that sorts first is kept.
    """
    kinds = [INSERT, UPDATE]
    with Run(
        spark, data_dir, output_dir, "merge_payslip", editing.required_tables(PAYSLIP)
    ) as run:
        edits = editing.record_edits(
            run, PAYSLIP, kinds, lambda: _validate_payslip_edits(run.db, kinds)
        )
        accepted = edits.where("accepted")
        merged = rewrite_payslips(
            run, accepted, lambda payslips: apply_edits(payslips, accepted, PAYSLIP)
        )
    payslips = merged.rows("0L AS edits_applied")
    return payslips.selectExpr(*PAYSLIP.key, "* EXCEPT (employee_id, pay_month)")


def _validate_payslip_edits(db: Database, kinds: Sequence[str]) -> DataFrame:
    """Validate payslip edits. A payslip exists if already stored, or after its first valid insert."""
    edits = materialize(editing.validate_pending_edits(db, PAYSLIP, kinds))
    first_inserts = (
        edits.where(f"violations = '' AND {IS_INSERT}")
        .groupBy(*PAYSLIP.key)
        .agg(*exprs(f"min({FEED_POSITION}) AS opened"))
    )
    stored_keys = db.keys("payslip").selectExpr("*", "true AS stored")
    joined = lookup_join(
        lookup_join(edits, stored_keys, PAYSLIP.key), first_inserts, PAYSLIP.key
    )
    violations_expr = key_existence_violations(
        PAYSLIP, exists=f"stored OR opened < {FEED_POSITION}"
    )
    return joined.selectExpr(*editing.edit_columns(PAYSLIP), violations_expr)


def _merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: Table,
    kinds: Sequence[str],
) -> DataFrame:
    """Merge edits into a table with generated ids, then write and return its new state."""
    with Run(
        spark,
        data_dir,
        output_dir,
        f"merge_{table.name}",
        editing.required_tables(table),
    ) as run:
        edits = editing.record_edits(
            run, table, kinds, editing.validate_pending_edits(run.db, table, kinds)
        )
        accepted = edits.where(f"accepted AND NOT {IS_INSERT}")
        key_filter = make_key_filter(table, accepted)
        if INSERT in kinds:
            inserts = edits.where(f"accepted AND {IS_INSERT}")
            accepted = accepted.unionByName(_assign_ids(run, table, inserts))

        def apply_changes(df: DataFrame) -> DataFrame:
            return apply_edits(df, accepted, table).selectExpr(
                "*", *table.computed_columns
            )

        merged = rewrite_affected_files(run, table, key_filter, apply_changes)
        if table is JOB_ORDER:
            defer_cascades(
                run, edits.where(f"accepted AND {IS_DELETE}").select("order_id")
            )
    return merged.rows(
        "'kept' AS origin", "0L AS edits_applied", *table.computed_columns
    )


def _assign_ids(run: Run, table: Table, inserts: DataFrame) -> DataFrame:
    """Assign sequential ids to inserts. The counter also covers stored ids that the merge deletes."""
    last_id = counters.last_id(run.db, table)
    numbered = number_rows(inserts, FEED_ORDER, table.id_column, last_id + 1)
    counters.advance_counters(
        run.marks, table, {table.id_column: last_id + numbered.count()}
    )
    return numbered
