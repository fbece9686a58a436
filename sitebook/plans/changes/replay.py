"""Replay the full edit feed against all ten tables."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import any_of
from sitebook.model import CONTRACTOR, EDITABLE_TABLES, EMPLOYEE, RECORD_CHANGE, TABLES
from sitebook.operators import counters, deletes
from sitebook.operators.dedupe import drop_exact_duplicates
from sitebook.operators.edits import (
    DELETE,
    INSERT,
    IS_DELETE,
    IS_INSERT,
    DEFAULT_EDIT_METADATA,
    UPDATE,
    apply_edits,
)
from sitebook.operators.joins import lookup_join, union_all
from sitebook.operators.keysets import KeySet
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.parallel import map_concurrently
from sitebook.plans.changes import editing
from sitebook.plans.changes.deletions import (
    AFFECTED_CONDITION,
    materialize_cascade_keys,
    with_pending_cascades,
    rewrite_with_tombstones,
)
from sitebook.plans.changes.timeline import Timeline
from sitebook.schema import Table
from sitebook.sources.feeds import pending_edits
from sitebook.sources.run import Run

EDIT_KINDS = (INSERT, UPDATE, DELETE)


def replay_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all edits as if sequentially, with all rules, id generation and ON DELETE actions.

    Each edit sees the effects of earlier ones: a new order can reference a newly inserted client,
    a new row can be updated or deleted, and a deleted parent can no longer be referenced. Stored
    rows are not revalidated, and an update or delete applies to all rows with its key.

    Returns one validation result per edit. `row_id` is the first key column of the target row,
    which for an accepted insert is the generated id. Besides the declared rules, `violations` may
    contain `unknown:<column>` for a row that does not exist at that point in the feed, or
    `blocked` for a restricted delete.
    """
    with Run(
        spark, data_dir, output_dir, "replay_changes", [RECORD_CHANGE, *TABLES]
    ) as run:
        pending = drop_exact_duplicates(
            pending_edits(run.db, EDITABLE_TABLES, EDIT_KINDS), RECORD_CHANGE.key
        )
        timeline = Timeline(run.db, pending)

        def record_table_edits(table: Table) -> DataFrame:
            return editing.record_edits(
                run, table, EDIT_KINDS, lambda: timeline.verdicts(table)
            )

        validated_edits = map_concurrently(spark, record_table_edits, EDITABLE_TABLES)
        _write_tables(
            run,
            {
                table: edits.where("accepted")
                for table, edits in validated_edits.items()
            },
        )
    return union_all(
        edits.selectExpr(
            "change_id",
            "target_table",
            "change_kind",
            f"{table.key[0]} AS row_id",
            "accepted",
            "violations",
        )
        for table, edits in validated_edits.items()
    )


def _write_tables(run: Run, accepted_edits: dict[Table, DataFrame]) -> None:
    """Apply inserts and updates, then deletes, since accepted children predate a parent's delete.

    Only rows that pass a Bloom filter on the edited and deleted keys take part in the joins.
    """
    deleted_ids = {
        table.name: edits.where(IS_DELETE).select(table.id_column)
        for table, edits in accepted_edits.items()
        if table.issues_key
    }
    cascade_keys = materialize_cascade_keys(
        run.db, with_pending_cascades(run, deleted_ids)
    )
    new_employees = accepted_edits[EMPLOYEE].where(IS_INSERT)

    def write_table(table: Table) -> None:
        edits = accepted_edits.get(table)
        if edits is not None and table.issues_key:
            edits = edits.where(f"NOT {IS_DELETE}")
        affected_keys = deletes.get_affected_keys(table, cascade_keys)
        if edits is not None:
            edited_keys = KeySet.of(
                edits.selectExpr(*table.key, "true AS _edited").distinct()
            )
            affected_keys.append(edited_keys.rows.select(*table.key))

        def filter_affected(df: DataFrame) -> DataFrame:
            df = split_by_bloom_filter(df, *affected_keys).candidates
            in_range = deletes.affected_range_predicate(table, cascade_keys)
            is_edited = "false"
            if edits is not None:
                in_range = any_of([in_range, edited_keys.spans(table.key[0])])
                is_edited = "_edited"
                df = lookup_join(df, edited_keys.rows, table.key)
            marked = deletes.mark_deletes(df.where(in_range), table, cascade_keys)
            return marked.where(f"{AFFECTED_CONDITION} OR {is_edited}")

        def apply_changes(df: DataFrame) -> DataFrame:
            df, unaffected = split_by_bloom_filter(df, *affected_keys)
            if edits is not None:
                df = apply_edits(df, edits, table, sifted=True)
                unaffected = unaffected.selectExpr("*", *DEFAULT_EDIT_METADATA)
            if table is CONTRACTOR:
                df = df.unionByName(_new_contractors(run, new_employees))
            df = df.selectExpr("*", *table.computed_columns)
            unaffected = unaffected.selectExpr(
                "*", *table.computed_columns, *deletes.DEFAULT_DELETE_FLAGS
            )
            return deletes.mark_deletes(df, table, cascade_keys).unionByName(unaffected)

        rewrite_with_tombstones(run, table, filter_affected, apply_changes)

    map_concurrently(run.spark, write_table, TABLES)
    counter_exprs = (
        f"{value} AS {column}"
        for column, value in counters.counter_aggregates(EMPLOYEE).items()
    )
    counters.advance_counters(
        run.marks, EMPLOYEE, new_employees.selectExpr(*counter_exprs).first().asDict()
    )


def _new_contractors(run: Run, new_employees: DataFrame) -> DataFrame:
    step = run.write_judged(
        "contractor_edits", editing.validate_contractors(new_employees)
    )
    return step.read().where("accepted").selectExpr(*CONTRACTOR.columns)
