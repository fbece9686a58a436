"""Workforce maintenance jobs: backfill assignments from booked hours and offboard leavers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sitebook.functions.sql import day, exprs
from sitebook.model import (
    BUYER,
    EMPLOYEE,
    EQUIPMENT,
    HOUR_ENTRY,
    JOB_ORDER,
    STAFF,
    WORK_ASSIGNMENT,
)
from sitebook.operators.hierarchy import resolve_parent_chains
from sitebook.operators.joins import lookup_join, union_all
from sitebook.operators.rules import mark_parents_found, parent_rules, with_violations
from sitebook.parallel import map_concurrently
from sitebook.plans.workforce.assignments import (
    ASSIGNMENT_KEY,
    hours_without_assignment,
)
from sitebook.plans.workforce.organisation import reassign_supervisors
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.rewrites import matching, rewrite_affected_files, make_key_filter
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize

# Per table: the join keys to its handovers, the column to update, and the new value's expression.
_HANDOVER_SPECS = {
    STAFF: (
        {"employee_id": "row_id"},
        "supervisor_id",
        "IF(leaver_id IS NULL, supervisor_id, successor_id)",
    ),
    EQUIPMENT: (
        {"equipment_id": "row_id"},
        "employee_id",
        "coalesce(successor_id, employee_id)",
    ),
    WORK_ASSIGNMENT: (
        {"order_id": "row_id", "employee_id": "leaver_id"},
        "date_to",
        "IF(date_to IS NULL AND date_from <= ended_on, ended_on, date_to)",
    ),
}


def backfill_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    work_kind: str = "booked hours",
) -> DataFrame:
    """Upsert assignments so that they cover every day on which hours were booked.

    For each worker and order with uncovered hours, an assignment is 'added' or the existing one is
    'widened'. If the worker or the order is unknown, the pair is 'refused' and written to
    "quarantine/backfill". Returns the resulting assignment for each pair.
    """
    input_tables = [HOUR_ENTRY, WORK_ASSIGNMENT, JOB_ORDER, EMPLOYEE]
    with Run(
        spark, data_dir, output_dir, "backfill", input_tables, work_kind=work_kind
    ) as run:
        plan_df = run.write_judged(
            "backfill", lambda: _build_backfill_plan(run.db, work_kind)
        ).read()
        updates_df = plan_df.where("outcome = 'widened'").selectExpr(
            *ASSIGNMENT_KEY, "old", "struct(date_from, date_to, work_kind) AS new"
        )

        def upsert_assignments(df: DataFrame) -> DataFrame:
            existing_df = df.selectExpr(
                *ASSIGNMENT_KEY, "struct(date_from, date_to, work_kind) AS row"
            )
            return (
                lookup_join(existing_df, updates_df, ASSIGNMENT_KEY)
                .selectExpr(*ASSIGNMENT_KEY, "IF(row = old, new, row) AS row")
                .select(*ASSIGNMENT_KEY, "row.*")
                .union(
                    plan_df.where("outcome = 'added'").select(*WORK_ASSIGNMENT.columns)
                )
            )

        rewrite_affected_files(
            run,
            WORK_ASSIGNMENT,
            make_key_filter(WORK_ASSIGNMENT, updates_df),
            upsert_assignments,
        )
    return plan_df.select(*WORK_ASSIGNMENT.columns, "entry_count", "outcome")


def _build_backfill_plan(db: Database, work_kind: str) -> DataFrame:
    gaps_df = (
        hours_without_assignment(db.spark, db.folder.path)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            *exprs(
                "min(work_date) AS first",
                "max(work_date) AS last",
                "count(*) AS entry_count",
            )
        )
    )
    parent_keys = {fk.parent: db.keys(fk.parent) for fk in WORK_ASSIGNMENT.parent_links}
    flagged_df = mark_parents_found(gaps_df, WORK_ASSIGNMENT, parent_keys)
    validated_df = with_violations(
        flagged_df, parent_rules(WORK_ASSIGNMENT), gaps_df.columns
    )
    existing_df = db.records("work_assignment").selectExpr(
        *ASSIGNMENT_KEY, "struct(date_from, date_to, work_kind) AS old"
    )
    column_exprs = {
        "date_from": "least(old.date_from, first)",
        "date_to": "IF(old IS NULL OR old.date_to < last, last, old.date_to)",
        "work_kind": "IF(old IS NULL, new_kind, old.work_kind)",
    }
    return (
        validated_df.join(existing_df, list(ASSIGNMENT_KEY), "left")
        .withColumn("new_kind", lit(work_kind))
        .selectExpr(
            "* EXCEPT (new_kind)",
            *(
                f"IF(violations = '', {expr}, NULL) AS {name}"
                for name, expr in column_exprs.items()
            ),
            "IF(violations = '', IF(old IS NULL, 'added', 'widened'), 'refused') AS outcome",
        )
    )


def offboard_leavers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 12, 31),
) -> DataFrame:
    """Offboard the workers who left before `as_of` and return all handovers.

    Their direct reports get the supervisor found by `reassign_supervisors`. Their equipment moves
    to the nearest active buyer above them; if there is none, it is left unchanged and listed in the
    "unclaimed_equipment" dataset. Their open assignments are closed on their last day.
    """
    input_tables = [STAFF, BUYER, EQUIPMENT, WORK_ASSIGNMENT]
    with Run(
        spark, data_dir, output_dir, "offboard_leavers", input_tables, as_of=as_of
    ) as run:
        handovers_df = run.write(
            "handovers", lambda: _build_handovers(run.db, as_of)
        ).read()

        def update_table(table: Table) -> None:
            table_handovers_df = handovers_df.where(f"table_name = '{table.name}'")
            join_keys, column, value_expr = _HANDOVER_SPECS[table]

            def apply_handovers(df: DataFrame) -> DataFrame:
                return (
                    lookup_join(df, table_handovers_df, join_keys)
                    .withColumn(column, F.expr(value_expr))
                    .select(table.columns)
                )

            rewrite_affected_files(
                run, table, matching(table_handovers_df, join_keys), apply_handovers
            )

        map_concurrently(spark, update_table, _HANDOVER_SPECS)
        unclaimed_df = handovers_df.where(
            "table_name = 'equipment' AND successor_id IS NULL"
        )
        run.write(
            "unclaimed_equipment",
            unclaimed_df.selectExpr("row_id equipment_id", "leaver_id"),
        )
    return handovers_df


def _build_handovers(db: Database, as_of: date) -> DataFrame:
    staff_df = materialize(
        db.records("staff", "supervisor_id", "left_on")
        .join(db.keys("buyer").selectExpr("*", "true AS buys"), "employee_id", "left")
        .selectExpr(
            "*",
            f"(left_on < {day(as_of)}) IS TRUE AS gone",
            "buys AND NOT gone AS takes",
        )
    )
    leavers_df = staff_df.where("gone").select("employee_id", "left_on")
    # Remove the parent edges of active buyers, so that each chain stops at the nearest one.
    edges_df = staff_df.selectExpr(
        "employee_id AS node", "IF(takes, NULL, supervisor_id) AS parent"
    )
    active_buyers_df = staff_df.where("takes").selectExpr(
        "employee_id AS last", "employee_id AS successor_id"
    )
    successors_df = lookup_join(
        lookup_join(
            leavers_df, resolve_parent_chains(edges_df), {"employee_id": "node"}
        ),
        active_buyers_df,
        "last",
    )
    open_assignments_df = db["work_assignment"].where(
        "date_to IS NULL AND order_id IS NOT NULL"
    )
    handovers_by_table = {
        STAFF: reassign_supervisors(db.spark, db.folder.path, as_of).selectExpr(
            "employee_id", "old_supervisor_id", "new_supervisor_id", "NULL"
        ),
        EQUIPMENT: lookup_join(
            db["equipment"], successors_df, "employee_id", "inner"
        ).selectExpr("equipment_id", "employee_id", "successor_id", "NULL"),
        WORK_ASSIGNMENT: lookup_join(
            open_assignments_df, leavers_df, "employee_id", "inner"
        )
        .where("date_from <= left_on")
        .selectExpr("order_id", "employee_id", "bigint(NULL)", "left_on")
        .distinct(),
    }
    columns = ("table_name", "row_id", "leaver_id", "successor_id", "ended_on")
    return union_all(
        df.selectExpr(f"'{table.name}'", "*").toDF(*columns)
        for table, df in handovers_by_table.items()
    )
