"""Shared steps for jobs that process the edit feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import any_of
from sitebook.model import CONTRACTOR, EMPLOYEE, RECORD_CHANGE, get_table
from sitebook.operators import counters
from sitebook.operators.edits import (
    FEED_ORDER,
    INSERT,
    IS_INSERT,
    convert_feed_rows,
    edit_rules,
    names,
    target_exists_rule,
)
from sitebook.operators.rules import (
    mark_found,
    mark_parents_found,
    row_rules,
    with_violations,
)
from sitebook.schema import Field, Table
from sitebook.sources.database import Database
from sitebook.sources.feeds import (
    LAST_CHANGE_METRIC,
    advance_feed_position,
    pending_edits,
)
from sitebook.sources.run import DataFrameSource, Run


def required_tables(table: Table) -> list[Table]:
    """Return the tables that a job must read in order to edit `table`."""
    return [RECORD_CHANGE, table, *(get_table(fk.parent) for fk in table.parent_links)]


def supplied_fields(table: Table) -> list[Field]:
    """Return the fields an edit can set. Employee inserts may also set contractor fields."""
    return table.value_fields + (CONTRACTOR.value_fields if table is EMPLOYEE else [])


def edit_columns(table: Table) -> list[str]:
    """Return the columns kept for a validated edit: the feed row and its converted values."""
    return [
        *RECORD_CHANGE.columns,
        "named",
        *(field.name for field in supplied_fields(table)),
    ]


def validate_pending_edits(
    db: Database, table: Table, kinds: Sequence[str]
) -> DataFrame:
    """Validate a table's pending edits against the stored rows, adding `violations`."""
    feed_rows = pending_edits(db, [table], kinds).distinct()
    return validate_edits(
        db, table, feed_rows, find_targets=table.issues_key and set(kinds) != {INSERT}
    )


def validate_edits(
    db: Database, table: Table, feed_rows: DataFrame, find_targets: bool
) -> DataFrame:
    """Add `violations` to a table's edits. The table itself is read only with `find_targets`."""
    edits = convert_feed_rows(feed_rows, supplied_fields(table))
    parent_keys = {fk.parent: db.keys(fk.parent) for fk in table.parent_links}
    flagged = mark_parents_found(edits, table, parent_keys)
    rules = edit_rules(table)
    if find_targets:
        flagged = mark_found(flagged, db.keys(table.name), table.id_column)
        rules.append(target_exists_rule(table))
    return with_violations(flagged, rules, edit_columns(table))


def record_edits(
    run: Run, table: Table, kinds: Sequence[str], validated: DataFrameSource
) -> DataFrame:
    """Write validated edits, quarantine rejected ones, and advance the feed position past them."""
    step = run.write_judged(f"{table.name}_edits", validated, LAST_CHANGE_METRIC)
    advance_feed_position(run.marks, [table], kinds, step.measured["last_change"])
    return step.read()


def fill_defaults(db: Database, table: Table, edits: DataFrame) -> DataFrame:
    """Fill sequence defaults where an accepted insert omits the column. Explicit nulls are kept."""

    def needs_default(column: str) -> str:
        return f"violations = '' AND {IS_INSERT} AND NOT {names(column)}"

    return counters.fill_sequence_defaults(
        edits, table, needs_default, FEED_ORDER, db.marks
    )


def validate_contractors(new_employees: DataFrame) -> DataFrame:
    """Derive contractor rows from accepted employee inserts and add their `violations`."""
    contractors = new_employees.where(
        any_of(names(field.name) for field in CONTRACTOR.value_fields)
    )
    keep_columns = [*CONTRACTOR.columns, *CONTRACTOR.computed_columns, "change_id"]
    return with_violations(contractors, row_rules(CONTRACTOR), keep_columns)
