"""Apply the feed's delete requests, cascading through foreign keys.

Only files that contain a deleted or updated row are rewritten. Deleted rows are kept as tombstones
in the `removed=true` partition of the dataset named after their table.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitebook import model
from sitebook.functions.sql import any_of, exprs
from sitebook.model import (
    EMPLOYEE,
    EQUIPMENT,
    FIRM_CLIENT,
    JOB_ORDER,
    MATERIAL,
    RECORD_CHANGE,
)
from sitebook.operators import counters, deletes
from sitebook.operators.edits import DELETE, FEED_POSITION
from sitebook.operators.joins import lookup_join, union_all
from sitebook.operators.keysets import KeySet
from sitebook.parallel import map_concurrently
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.feeds import (
    LAST_CHANGE_METRIC,
    advance_feed_position,
    pending_edits,
)
from sitebook.sources.rewrites import RewriteResult, Transform, rewrite_affected_files
from sitebook.sources.run import DataFrameSource, Run
from sitebook.sources.scratch import materialize
from sitebook.sources.steps import Step

DELETABLE_TABLES = (FIRM_CLIENT, JOB_ORDER, EMPLOYEE, EQUIPMENT, MATERIAL)
BLOCKABLE_TABLES = (FIRM_CLIENT, EMPLOYEE)
TARGET_COLUMNS = ["target_table", "target_id"]
AFFECTED_CONDITION = "removed OR cleared"

# Orders deleted by a merge whose assignments and material have not been deleted yet.
PENDING_CASCADES = "pending_cascades"


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and equipment that block pending client or employee deletes."""
    db = Database(spark, data_dir)
    return union_all(
        _find_request_blockers(db, table, _pending_delete_requests(db, [table]))
        for table in BLOCKABLE_TABLES
    )


def delete_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested orders with their assignments and material; return the deleted rows."""
    input_tables = [RECORD_CHANGE, JOB_ORDER, model.WORK_ASSIGNMENT, MATERIAL]
    with Run(spark, data_dir, output_dir, "delete_orders", input_tables) as run:
        requests = _record_requests(
            run, [JOB_ORDER], _pending_delete_requests(run.db, [JOB_ORDER])
        )
        delete_keys = {"job_order": _find_existing_targets(run.db, JOB_ORDER, requests)}
        steps = apply_deletes(run, with_pending_cascades(run, delete_keys))
    id_columns = ("order_id", "employee_id", "material_id")
    return union_all(
        step.read()
        .where("removed")
        .selectExpr(
            f"'{table.name}' AS table_name",
            *(
                c if c in table.columns else f"CAST(NULL AS BIGINT) AS {c}"
                for c in id_columns
            ),
        )
        for table, step in steps.items()
    )


def delete_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested employees and their dependent rows; return affected row counts.

    Their subordinates are kept, with the supervisor set to null. Buyers who hold equipment are not
    deleted, and are listed with that equipment in the "blocked" dataset before any table is written.
    """
    input_tables = [
        RECORD_CHANGE,
        *(t for t in model.TABLES if "employee_id" in t.columns),
    ]
    with Run(spark, data_dir, output_dir, "delete_employees", input_tables) as run:
        requests = _record_requests(
            run, [EMPLOYEE], _pending_delete_requests(run.db, [EMPLOYEE])
        )
        blocked = run.write(
            "blocked", _find_request_blockers(run.db, EMPLOYEE, requests)
        ).read()
        allowed = lookup_join(
            requests,
            blocked.selectExpr(*TARGET_COLUMNS).distinct(),
            TARGET_COLUMNS,
            "left_anti",
        )
        steps = apply_deletes(
            run, {"employee": _find_existing_targets(run.db, EMPLOYEE, allowed)}
        )
    affected = union_all(
        step.read()
        .where(AFFECTED_CONDITION if table.self_link else "removed")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "employee_id",
            "IF(removed, 'removed', 'supervisor_cleared') AS effect",
        )
        for table, step in steps.items()
    )
    return affected.groupBy(*affected.columns).agg(*exprs("count(*) AS row_count"))


def settle_deletions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all delete requests as if run sequentially, and return the outcome of each.

    A request is 'missing' if its row does not exist at that point, 'blocked' while a client has an
    order or a buyer has equipment, and otherwise 'deleted'. The feed is not replayed: since rows
    are only ever removed, it is enough to compute the feed position at which each one is deleted.
    """
    input_tables = [RECORD_CHANGE, *model.TABLES]
    with Run(spark, data_dir, output_dir, "settle_deletions", input_tables) as run:
        outcomes = _record_requests(
            run, DELETABLE_TABLES, lambda: _resolve_delete_outcomes(run.db)
        )
        successful_requests = outcomes.where("outcome = 'deleted'")
        delete_keys = {
            table.name: _targets(table, successful_requests)
            for table in DELETABLE_TABLES
        }
        apply_deletes(run, with_pending_cascades(run, delete_keys))
    return outcomes


def defer_cascades(run: Run, order_ids: DataFrame) -> None:
    """Record deleted order ids so the next job that deletes orders removes their dependent rows."""
    if PENDING_CASCADES in run.db.datasets:
        order_ids = order_ids.union(run.db.dataset(PENDING_CASCADES))
    run.write(PENDING_CASCADES, order_ids.distinct())


def with_pending_cascades(
    run: Run, delete_keys: deletes.KeysByTable
) -> deletes.KeysByTable:
    """Add the order ids recorded by `defer_cascades` to the keys that this run deletes."""
    if PENDING_CASCADES not in run.db.datasets:
        return delete_keys
    run.unlist_datasets(PENDING_CASCADES)
    order_ids = delete_keys["job_order"].union(run.db.dataset(PENDING_CASCADES))
    return {**delete_keys, "job_order": order_ids.distinct()}


def apply_deletes(
    run: Run,
    delete_keys: deletes.KeysByTable,
    conditions: Mapping[str, str] | None = None,
) -> dict[Table, Step]:
    """Delete existing keys with cascades; return the step that wrote each table's flagged rows.

    Rows that match their table's predicate in `conditions` are also deleted, without cascading.
    """
    cascade_keys = materialize_cascade_keys(run.db, delete_keys)

    def rewrite_table(table: Table) -> Step:
        extra_condition = (conditions or {}).get(table.name, "false")
        mark_rows = partial(
            deletes.mark_deletes,
            table=table,
            doomed=cascade_keys,
            also=f"({extra_condition}) IS TRUE",
        )
        prefilter = any_of(
            [extra_condition, deletes.affected_range_predicate(table, cascade_keys)]
        )

        def find_affected(df: DataFrame) -> DataFrame:
            return mark_rows(df.where(prefilter)).where(AFFECTED_CONDITION)

        return rewrite_with_tombstones(run, table, find_affected, mark_rows).step

    return map_concurrently(
        run.spark, rewrite_table, deletes.get_affected_tables(cascade_keys)
    )


def materialize_cascade_keys(
    db: Database, delete_keys: deletes.KeysByTable
) -> dict[str, KeySet]:
    """Cascade the deletes through foreign keys and materialize each table's keys."""
    cascade_keys = deletes.cascade_deletes(db, delete_keys)
    return map_concurrently(
        db.spark, lambda name: KeySet.of(cascade_keys[name]), cascade_keys
    )


def rewrite_with_tombstones(
    run: Run, table: Table, find_affected: Transform, mark_rows: Transform
) -> RewriteResult:
    """Run `rewrite_affected_files` for a change that flags rows as `removed`.

    The id counter is advanced so that deleted ids are not reused.
    """
    result = rewrite_affected_files(
        run, table, find_affected, mark_rows, counters.id_counter_aggregate(table)
    )
    counters.advance_counters(run.marks, table, result.step.measured)
    return result


def _pending_delete_requests(db: Database, tables: Sequence[Table]) -> DataFrame:
    """Return the `change_id`, target and feed `position` of each pending delete request."""
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {table.id_column}" for table in tables
    )
    return (
        pending_edits(db, tables, [DELETE])
        .selectExpr(
            "change_id",
            "target_table",
            f"CASE target_table {when_clauses} END AS target_id",
            f"{FEED_POSITION} AS position",
        )
        .distinct()
    )


def _record_requests(
    run: Run, tables: Sequence[Table], requests: DataFrameSource
) -> DataFrame:
    """Write the requests that a job processes, and advance the feed position past them."""
    step = run.write("requests", requests, measures=LAST_CHANGE_METRIC)
    advance_feed_position(run.marks, tables, [DELETE], step.measured["last_change"])
    return step.read()


def _targets(table: Table, requests: DataFrame, *columns: str) -> DataFrame:
    """Select the requests for one table, with `target_id` renamed to its id column."""
    table_requests = requests.where(f"target_table = '{table.name}'")
    return table_requests.selectExpr(f"target_id AS {table.id_column}", *columns)


def _find_existing_targets(
    db: Database, table: Table, requests: DataFrame, *columns: str
) -> DataFrame:
    """Return the key and `columns` of the existing rows targeted by a request."""
    existing = db.records(table.name, table.id_column, *columns)
    return existing.join(
        _targets(table, requests).distinct(), table.id_column, "left_semi"
    )


def _find_request_blockers(
    db: Database, table: Table, requests: DataFrame
) -> DataFrame:
    return deletes.find_blocking_rows(
        db, table, _find_existing_targets(db, table, requests)
    )


def _resolve_delete_outcomes(db: Database) -> DataFrame:
    requests = materialize(_pending_delete_requests(db, DELETABLE_TABLES))
    existing_targets = union_all(
        _find_existing_targets(db, table, requests).selectExpr(
            f"'{table.name}' AS target_table",
            f"{table.id_column} AS target_id",
            "true AS stored",
        )
        for table in DELETABLE_TABLES
    )
    target_status = existing_targets.join(
        _blocked_until(db, requests), TARGET_COLUMNS, "left"
    )
    flagged_requests = materialize(
        lookup_join(requests, target_status, TARGET_COLUMNS).selectExpr(
            *requests.columns,
            "stored",
            "(held_for_good OR position < held_until) IS TRUE AS held",
        )
    )
    direct_deletes = _first_positions(flagged_requests.where("stored AND NOT held"))
    first_deletes = _first_positions(
        direct_deletes.unionByName(_material_cascades(db, requests, direct_deletes))
    )
    return lookup_join(
        flagged_requests,
        first_deletes.withColumnRenamed("position", "gone"),
        TARGET_COLUMNS,
    ).selectExpr(
        "change_id",
        *TARGET_COLUMNS,
        "CASE WHEN held THEN 'blocked' WHEN position = gone THEN 'deleted' ELSE 'missing' END"
        " AS outcome",
    )


def _first_positions(events: DataFrame) -> DataFrame:
    return events.groupBy(*TARGET_COLUMNS).agg(*exprs("min(position) AS position"))


def _blocked_until(db: Database, requests: DataFrame) -> DataFrame:
    """Return the feed position until which each requested row is blocked.

    A blocking row is deleted by the first request that targets it.
    """
    blockers = union_all(
        _find_request_blockers(db, table, requests) for table in BLOCKABLE_TABLES
    )
    blocker_deletes = _first_positions(requests).toDF(
        "blocker_table", "blocker_id", "lifted"
    )
    return (
        blockers.join(blocker_deletes, ["blocker_table", "blocker_id"], "left")
        .groupBy(*TARGET_COLUMNS)
        .agg(
            *exprs(
                "bool_or(lifted IS NULL) AS held_for_good", "max(lifted) AS held_until"
            )
        )
    )


def _material_cascades(
    db: Database, requests: DataFrame, direct_deletes: DataFrame
) -> DataFrame:
    """Return the position at which an order or buyer delete cascades to each requested purchase."""
    purchases = _find_existing_targets(
        db, MATERIAL, requests, "order_id", "employee_id"
    )
    orders = _targets(JOB_ORDER, direct_deletes, "position AS with_order")
    buyers = _targets(EMPLOYEE, direct_deletes, "position AS with_buyer")
    for role in ("staff", "buyer"):
        buyers = buyers.join(db.keys(role), "employee_id", "left_semi")
    return lookup_join(
        lookup_join(purchases, orders, "order_id"), buyers, "employee_id"
    ).selectExpr(
        "'material' AS target_table",
        "material_id AS target_id",
        "least(with_order, with_buyer) AS position",
    )
