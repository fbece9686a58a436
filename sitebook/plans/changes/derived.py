"""Derived tables maintained from the edit feed without modifying the ten base tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitebook.functions.sql import exprs, total, sum_or_zero
from sitebook.functions.text import empty_to_null
from sitebook.model import JOB_ORDER, MATERIAL, RECORD_CHANGE
from sitebook.operators import edits as edit
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import OrderedGroups
from sitebook.plans.changes import editing
from sitebook.sources.database import Database
from sitebook.sources.feeds import LAST_CHANGE_METRIC, feed_position_key, pending_edits
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize_with_metrics

STORED_TOTALS = "stored_material_costs"
COSTS_STEP = "material_costs"
EDITED_PURCHASES = "edited_purchases"

_EDIT_KINDS = (edit.INSERT, edit.UPDATE, edit.DELETE)


def refresh_material_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order's material cost before and after the pending material edits.

    The result is stored as "material_costs" with its feed position, and the latest state of each
    edited purchase as "edited_purchases". Later refreshes are incremental: they validate only newly
    arrived edits, regardless of event time, and merge the deltas into the stored costs. A full
    recompute happens only if the material, the orders or the buyers have changed.
    """
    input_tables = editing.required_tables(MATERIAL)
    with Run(
        spark, data_dir, output_dir, "refresh_material_costs", input_tables
    ) as run:
        db, position = run.db, _resume_position(run)
        new_edits = pending_edits(db, [MATERIAL], _EDIT_KINDS)
        if position is None:
            costs, previous_state = _unedited_costs(run), None
        else:
            new_edits = new_edits.where(f"change_id > {position}")
            costs, previous_state = db.dataset(COSTS_STEP), db.dataset(EDITED_PURCHASES)
        validated = editing.validate_edits(
            db, MATERIAL, new_edits.distinct(), find_targets=False
        )
        step = run.write_judged("cost_edits", validated, LAST_CHANGE_METRIC)
        known_positions = {position, step.measured["last_change"]} - {None}
        run.marks[f"position:{COSTS_STEP}"] = max(known_positions, default=None)

        accepted = step.read().where("accepted")
        purchases_step = run.write(
            EDITED_PURCHASES, lambda: _edited_purchases(db, previous_state, accepted)
        )
        insert_deltas = accepted.where(edit.IS_INSERT).selectExpr(
            "order_id", "price AS change"
        )
        deltas_by_order = insert_deltas.union(
            purchases_step.read().select("order_id", "change")
        ).groupBy("order_id")
        merged = costs.join(
            deltas_by_order.agg(*exprs("sum(change) AS change")), "order_id", "left"
        )
        cost_after_expr = f"{total('cost_after + coalesce(change, 0)')} AS cost_after"
        return run.write(
            COSTS_STEP, merged.selectExpr("order_id", "cost_before", cost_after_expr)
        ).read()


def _resume_position(run: Run) -> int | None:
    """Record the current inputs; return the stored costs' feed position if they are unchanged."""
    db, inputs_key = run.db, f"basis:{COSTS_STEP}"
    run.marks[inputs_key] = {
        "files": db.fingerprints("material", "job_order", "buyer"),
        "applied": [
            db.marks.get(feed_position_key(MATERIAL, kind)) for kind in _EDIT_KINDS
        ],
    }
    return (
        db.marks.get(f"position:{COSTS_STEP}")
        if db.marks.get(inputs_key) == run.marks[inputs_key]
        else None
    )


def _unedited_costs(run: Run) -> DataFrame:
    costs = run.db.keys("job_order").join(_write_stored_totals(run), "order_id", "left")
    cost_expr = sum_or_zero("cost")
    return costs.selectExpr(
        "order_id", f"{cost_expr} AS cost_before", f"{cost_expr} AS cost_after"
    )


def _write_stored_totals(run: Run) -> DataFrame:
    inputs_key = f"basis:{STORED_TOTALS}"
    run.marks[inputs_key] = run.db.fingerprints("material")
    if run.db.marks.get(inputs_key) == run.marks[inputs_key]:
        return run.db.dataset(STORED_TOTALS)
    purchases = run.db.records("material", "order_id", "price")
    totals = purchases.groupBy("order_id").agg(*exprs("sum(price) AS cost"))
    return run.write(STORED_TOTALS, totals).read()


def _edited_purchases(
    db: Database, previous_state: DataFrame | None, edits: DataFrame
) -> DataFrame:
    """Return all stored purchases edited so far, with the cost `change` caused by the new `edits`.

    Only purchases edited for the first time are looked up in the material table, and the scan is
    limited to their id range.
    """
    price_update = (
        f"IF({edit.names('price')}, struct(changed_at, change_id, price), NULL)"
    )
    latest_changes = (
        edits.where(f"NOT {edit.IS_INSERT}")
        .groupBy("material_id")
        .agg(
            *exprs(
                f"bool_or({edit.IS_DELETE}) AS new_delete",
                f"max({price_update}) AS new_price",
            )
        )
    )
    unseen = (
        latest_changes
        if previous_state is None
        else latest_changes.join(previous_state, "material_id", "left_anti")
    )
    unseen, id_range = materialize_with_metrics(
        unseen.select("material_id"), low="min(material_id)", high="max(material_id)"
    )
    in_range = db["material"].where(
        col("material_id").between(id_range["low"], id_range["high"])
    )
    # Treat the stored price as an edit that sorts before all others.
    null_sort_key = (
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at, bigint(NULL) AS change_id"
    )
    stored_price = f"struct({null_sort_key}, price) AS priced"
    purchases = (
        lookup_join(in_range, unseen, "material_id", "left_semi")
        .selectExpr("material_id", "order_id", "false AS deleted", stored_price)
        .distinct()
    )
    if previous_state is not None:
        purchases = purchases.union(previous_state.drop("change"))
    cost_expr = "IF(deleted, 0, coalesce(priced.price, 0))"
    return (
        purchases.join(latest_changes, "material_id", "left")
        .selectExpr(
            "material_id",
            "order_id",
            "deleted OR new_delete IS TRUE AS deleted",
            "greatest(priced, new_price) AS priced",
            f"{cost_expr} AS before",
        )
        .selectExpr(*purchases.columns, f"{cost_expr} - before AS change")
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each order's status history (SCD Type 2) and write it as "order_status_history".

    Version 1 is the stored status. Every valid update that changes the status opens a new version.
    """
    input_tables = [RECORD_CHANGE, JOB_ORDER]
    with Run(spark, data_dir, output_dir, "order_status_history", input_tables) as run:
        return run.write(
            "order_status_history", lambda: _status_versions(run.db)
        ).read()


def _status_versions(db: Database) -> DataFrame:
    orders = db["job_order"].selectExpr(
        "order_id", f"{empty_to_null('status')} AS stored_status"
    )
    updates = (
        edit.get_valid_edits(pending_edits(db, [JOB_ORDER], [edit.UPDATE]), JOB_ORDER)
        .where(edit.names("status"))
        .selectExpr("order_id", *edit.FEED_ORDER, "status")
        .distinct()
    )
    matched_updates = lookup_join(updates, orders, "order_id", "inner")
    changes = (
        OrderedGroups.of(matched_updates, ["order_id"], edit.FEED_ORDER)
        .with_previous("previous", "status")
        .where("NOT status <=> IF(previous IS NULL, stored_status, previous.status)")
        .with_running_sums(change_no="1")
        .rows
    )
    # Change n closes version n and opens version n + 1.
    version_boundaries = changes.selectExpr(
        "order_id",
        """stack(2, int(change_no), NULL, NULL, changed_at,
                    int(change_no + 1), status, changed_at, NULL)
           AS (version_no, status, valid_from, valid_to)""",
    )
    initial_versions = orders.selectExpr(
        "order_id", "1 AS version_no", "stored_status AS status"
    )
    return (
        version_boundaries.unionByName(initial_versions, allowMissingColumns=True)
        .groupBy("order_id", "version_no")
        .agg(
            *exprs(*(f"max({c}) AS {c}" for c in ("status", "valid_from", "valid_to")))
        )
    )
