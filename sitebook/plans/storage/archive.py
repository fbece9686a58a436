"""Archival of ended orders from the live tables into a self-contained archive."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import day, exprs
from sitebook.model import (
    BUYER,
    EMPLOYEE,
    FIRM_CLIENT,
    JOB_ORDER,
    MATERIAL,
    STAFF,
    WORK_ASSIGNMENT,
)
from sitebook.operators.constraints import row_key
from sitebook.operators.hierarchy import find_nodes_and_ancestors
from sitebook.operators.joins import lookup_join, union_all
from sitebook.parallel import map_concurrently
from sitebook.plans.changes.deletions import apply_deletes
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.rewrites import REMOVED
from sitebook.sources.run import Run

MOVED_TABLES = (JOB_ORDER, WORK_ASSIGNMENT, MATERIAL)
COPIED_TABLES = (FIRM_CLIENT, EMPLOYEE, STAFF, BUYER)

# The archive's subdirectory, and the key in `marks` that points later snapshots to the latest archive.
ARCHIVE = "archive"


def archive_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive the orders that ended before `ended_before`, with their assignments and material.

    Every client, employee, buyer and supervisor that the archived rows reference, directly or
    transitively, is also copied, so any job can use `<output_dir>/archive` as its input. The archive
    is committed atomically with the live tables in `output_dir`. Runs on later snapshots append to
    that archive and never update records that were already copied.

    Returns each key in the archive with its action ('moved' or 'copied') and row count.
    """
    input_tables = MOVED_TABLES + COPIED_TABLES
    with Run(
        spark, data_dir, output_dir, "archive_orders", input_tables, before=ended_before
    ) as run:
        previous_archive = (
            Database(spark, run.marks[ARCHIVE]) if ARCHIVE in run.marks else None
        )
        ended_order_ids = (
            run.db["job_order"]
            .where(f"end_date < {day(ended_before)}")
            .select("order_id")
        )
        steps = apply_deletes(run, {"job_order": ended_order_ids})
        new_paths = {table: step.partition(REMOVED) for table, step in steps.items()}
        moved_dfs = {
            table: run.db.read(table.name, [path]) for table, path in new_paths.items()
        }
        get_referenced_ids = cache(lambda: _find_referenced_ids(run.db, moved_dfs))

        def select_rows_to_copy(table: Table) -> DataFrame:
            keys = get_referenced_ids()[table].distinct()
            if previous_archive:
                keys = keys.join(
                    previous_archive.keys(table.name), table.id_column, "left_anti"
                )
            return lookup_join(run.db[table.name], keys, table.id_column, "left_semi")

        def copy_referenced_rows(table: Table) -> str:
            name = f"copied/{table.name}"
            layout = run.layout(table)
            return run.write(
                name, lambda: select_rows_to_copy(table), layout=layout
            ).data.path

        new_paths[STAFF] = copy_referenced_rows(STAFF)
        new_paths |= map_concurrently(
            spark, copy_referenced_rows, set(COPIED_TABLES) - {STAFF}
        )
        existing_paths = previous_archive.tables if previous_archive else {}
        table_paths = {
            table.name: [*existing_paths.get(table.name, []), path]
            for table, path in new_paths.items()
        }
        run.marks[ARCHIVE] = run.publish_beside(ARCHIVE, table_paths)
    archive = Database(spark, run.marks[ARCHIVE])
    return union_all(
        count_rows_per_key(
            archive[table.name], table, "moved" if table in MOVED_TABLES else "copied"
        )
        for table in input_tables
    )


def _find_referenced_ids(
    db: Database, moved_dfs: dict[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return the ids in each table that the moved rows reference, directly or transitively."""
    purchaser_ids = moved_dfs[MATERIAL].select("employee_id").distinct()
    buyer_ids = db.keys("buyer").join(purchaser_ids, "employee_id", "left_semi")
    edges = db["staff"].selectExpr("employee_id AS node", "supervisor_id AS parent")
    staff_ids = find_nodes_and_ancestors(buyer_ids.toDF("node"), edges).toDF(
        "employee_id"
    )
    return {
        FIRM_CLIENT: moved_dfs[JOB_ORDER].select("client_id"),
        EMPLOYEE: moved_dfs[WORK_ASSIGNMENT].select("employee_id").union(staff_ids),
        STAFF: staff_ids,
        BUYER: buyer_ids,
    }


def count_rows_per_key(df: DataFrame, table: Table, action: str) -> DataFrame:
    """Count the rows per primary key, labelled with the table name and `action`."""
    key_counts = df.groupBy(*table.key).agg(*exprs("count(*) AS row_count"))
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"{row_key(table)} AS row_key",
        f"'{action}' AS action",
        "row_count",
    )
