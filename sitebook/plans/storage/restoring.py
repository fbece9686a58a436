"""Restore archived orders to the live tables, along with any parent records deleted since."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import day
from sitebook.model import (
    BUYER,
    EMPLOYEE,
    FIRM_CLIENT,
    JOB_ORDER,
    MATERIAL,
    STAFF,
    WORK_ASSIGNMENT,
)
from sitebook.operators.hierarchy import find_nodes_and_ancestors
from sitebook.operators.joins import lookup_join, union_all
from sitebook.parallel import map_concurrently
from sitebook.plans.storage.archive import (
    ARCHIVE,
    COPIED_TABLES,
    MOVED_TABLES,
    count_rows_per_key,
)
from sitebook.schema import Table
from sitebook.sources.database import Database, uniqueness_marker
from sitebook.sources.rewrites import matching, split_files
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize

RESTORED = "restored=true"
STAYING = "restored=false"


def restore_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended_since: date | None = None,
    order_id: int | None = None,
    client_id: int | None = None,
) -> DataFrame:
    """Move archived orders, with their assignments and material, back into the live tables.

    `data_dir` is the output of `archive_orders`, or any later snapshot. Orders that match all given
    filters are restored; with no filters, all are. An order whose id is live again stays archived.

    Referenced customers, workers and buyers that have since been deleted are recreated from their
    archived copies, as are their deleted supervisors up to the first live one. Live records are
    never overwritten, and other rows removed by those deletes are not restored. The remaining
    archive is published to `<output_dir>/archive` atomically with the live tables. No live file is
    rewritten, and an archive file is rewritten only if it contained a restored row.

    Returns each recovered key with its row count and its status: 'restored' for order data, or
    'revived' for a recreated parent.
    """
    markers = Database(spark, data_dir).marks
    if ARCHIVE not in markers:
        raise ValueError(
            f"no orders were archived from {data_dir} or a state before it"
        )
    archive = Database(spark, markers[ARCHIVE])
    input_tables = MOVED_TABLES + COPIED_TABLES
    order_filter = _condition(ended_since, order_id=order_id, client_id=client_id)
    run_params = {"archive": markers[ARCHIVE], "orders": order_filter}
    with Run(
        spark, data_dir, output_dir, "restore_orders", input_tables, **run_params
    ) as run:
        archive_files = archive.files(*(table.name for table in input_tables)).values()
        run.incoming_bytes += sum(
            size for files in archive_files for size, _ in files.values()
        )
        order_ids_df = materialize(
            _ids_missing_from_live(
                run.db, JOB_ORDER, archive["job_order"].where(order_filter)
            )
        )
        restore_results = map_concurrently(
            spark, partial(_restore_rows, run, archive, order_ids_df), MOVED_TABLES
        )
        restored_dfs = {table: df for table, (df, _) in restore_results.items()}
        get_missing_parents = cache(
            partial(_find_missing_parents, run.db, archive, dict(restored_dfs))
        )

        def restore_parents(table: Table) -> DataFrame:
            def read_archived_copies() -> DataFrame:
                return lookup_join(
                    archive[table.name],
                    get_missing_parents()[table],
                    table.id_column,
                    "left_semi",
                )

            dataset_name = f"revived/{table.name}"
            layout = run.layout(table, appended=True)
            step = run.write(
                dataset_name,
                read_archived_copies,
                measures={"size": "count(*)"},
                layout=layout,
            )
            return _append_to_live(run, table, step.data.path, step.measured["size"])

        restored_dfs[STAFF] = restore_parents(STAFF)
        restored_dfs |= map_concurrently(
            spark, restore_parents, set(COPIED_TABLES) - {STAFF}
        )
        remaining_paths = {
            table.name: paths for table, (_, paths) in restore_results.items()
        }
        run.marks[ARCHIVE] = run.publish_beside(
            ARCHIVE, archive.tables | remaining_paths
        )
    return union_all(
        count_rows_per_key(
            restored_dfs[table],
            table,
            "restored" if table in MOVED_TABLES else "revived",
        )
        for table in input_tables
    )


def _condition(ended_since: date | None, **ids: int | None) -> str:
    predicates = [
        f"{column} = {value:d}L" for column, value in ids.items() if value is not None
    ]
    if ended_since:
        predicates.append(f"end_date >= {day(ended_since)}")
    return " AND ".join(predicates) or "true"


def _restore_rows(
    run: Run, archive: Database, orders: DataFrame, table: Table
) -> tuple[DataFrame, list[str]]:
    """Restore a table's rows for `orders`. Return those rows and the remaining archive paths."""
    affected_paths, remaining_paths = split_files(
        archive, table, matching(orders, {"order_id": "order_id"})
    )
    restore_flags_df = orders.selectExpr("order_id", "true AS restored")
    flagged_df = lookup_join(
        archive.read(table.name, affected_paths), restore_flags_df, "order_id"
    )
    step = run.write(
        f"restored/{table.name}",
        flagged_df.selectExpr(*table.columns, "restored IS TRUE AS restored"),
        partition_by=["restored"],
        measures={"size": "count_if(restored)", "staying": "count_if(NOT restored)"},
        layout=run.layout(table, appended=True),
    )
    if step.measured["staying"] or not remaining_paths:
        remaining_paths.append(step.partition(STAYING))
    return (
        _append_to_live(run, table, step.partition(RESTORED), step.measured["size"]),
        remaining_paths,
    )


def _append_to_live(run: Run, table: Table, path: str, row_count: int) -> DataFrame:
    """Append the rows written at `path` to a live table and return them.

    Rows archived before a load were never deduplicated by it, so they may have duplicate keys.
    """
    if row_count:
        run.extend(table, path)
    df = run.db.read(table.name, [path])
    unique_marker = uniqueness_marker(table.name)
    if (
        row_count
        and unique_marker in run.marks
        and df.select(*table.key).dropna().distinct().count() < row_count
    ):
        del run.marks[unique_marker]
    return df


def _find_missing_parents(
    live: Database, archive: Database, back: dict[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return the non-live parent ids that restored rows reference, directly or transitively."""
    missing_buyer_ids_df = _ids_missing_from_live(live, BUYER, back[MATERIAL])
    buyer_ids_df = materialize(
        archive.keys("buyer").join(missing_buyer_ids_df, "employee_id", "left_semi")
    )
    deleted_staff_df = lookup_join(
        archive["staff"], live.keys("staff"), "employee_id", "left_anti"
    )
    edges_df = deleted_staff_df.selectExpr(
        "employee_id AS node", "supervisor_id AS parent"
    )
    staff_ids_df = find_nodes_and_ancestors(buyer_ids_df.toDF("node"), edges_df).toDF(
        "employee_id"
    )
    employee_ids_df = back[WORK_ASSIGNMENT].select("employee_id").union(staff_ids_df)
    return {
        FIRM_CLIENT: _ids_missing_from_live(live, FIRM_CLIENT, back[JOB_ORDER]),
        EMPLOYEE: _ids_missing_from_live(live, EMPLOYEE, employee_ids_df),
        STAFF: staff_ids_df,
        BUYER: buyer_ids_df,
    }


def _ids_missing_from_live(
    live: Database, table: Table, referencing_df: DataFrame
) -> DataFrame:
    """Return the distinct ids in `referencing_df` that are missing from the live table."""
    ids_df = referencing_df.select(table.id_column).distinct()
    return ids_df.join(live.keys(table.name), table.id_column, "left_anti")
