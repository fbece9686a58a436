"""Delete propagation along foreign keys: cascade, set null, or block.

`deleted` always maps table names to the distinct keys of existing rows requested for deletion.
`doomed` maps table names to the keys to delete after `cascade_deletes` has been applied.
"""

from collections.abc import Container, Mapping

from pyspark.sql import DataFrame

from sitebook.functions.sql import any_of
from sitebook.model import TABLES
from sitebook.operators.joins import lookup_join, no_rows, union_all
from sitebook.operators.keysets import KeySet
from sitebook.operators.rules import mark_found, not_found
from sitebook.schema import ForeignKey, OnDelete, Table
from sitebook.sources.database import Database

KeysByTable = Mapping[str, DataFrame]

# The flags that `mark_deletes` adds to a row unaffected by any delete.
DEFAULT_DELETE_FLAGS = ("false AS cleared", "false AS removed")

_PARENT_TABLES = {fk.parent for table in TABLES for fk in table.foreign_keys}


def cascade_deletes(db: Database, deleted: KeysByTable) -> KeysByTable:
    """Extend `deleted` with the keys deleted by cascade from tables that have child tables."""
    delete_keys = dict(deleted)
    for table in TABLES:
        fks = _get_affected_foreign_keys(table, OnDelete.CASCADE, delete_keys)
        if table.name in _PARENT_TABLES and fks:
            cascaded_keys = [
                _find_child_rows(db[table.name], fk, delete_keys).selectExpr(
                    table.id_column
                )
                for fk in fks
            ]
            requested_keys = [deleted[table.name]] if table.name in deleted else []
            delete_keys[table.name] = union_all(
                cascaded_keys + requested_keys
            ).distinct()
    return delete_keys


def get_affected_tables(doomed: Container[str]) -> list[Table]:
    """Return the tables in which the cascaded deletes remove or update rows."""
    return [
        table
        for table in TABLES
        if table.name in doomed
        or _get_affected_foreign_keys(table, OnDelete.CASCADE, doomed)
        or _get_affected_foreign_keys(table, OnDelete.SET_NULL, doomed)
    ]


def affected_range_predicate(table: Table, doomed: Mapping[str, KeySet]) -> str:
    """Return an id range predicate matching every row the cascaded deletes remove or update."""
    fks = _get_affected_foreign_keys(
        table, OnDelete.CASCADE, doomed
    ) + _get_affected_foreign_keys(table, OnDelete.SET_NULL, doomed)
    pk_predicates = (
        [doomed[table.name].spans(table.key[0])] if table.name in doomed else []
    )
    return any_of([*pk_predicates, *(doomed[fk.parent].spans(fk.column) for fk in fks)])


def get_affected_keys(table: Table, doomed: Mapping[str, KeySet]) -> list[DataFrame]:
    """Return the keys that match rows to remove or update, using the table's column names."""
    fks = _get_affected_foreign_keys(
        table, OnDelete.CASCADE, doomed
    ) + _get_affected_foreign_keys(table, OnDelete.SET_NULL, doomed)
    primary_keys = [doomed[table.name].rows] if table.name in doomed else []
    return [*primary_keys, *(doomed[fk.parent].rows.toDF(fk.column) for fk in fks)]


def mark_deletes(
    rows: DataFrame, table: Table, doomed: Mapping[str, KeySet], also: str = "false"
) -> DataFrame:
    """Add the `removed` and `cleared` flags to a table's rows, given the cascaded deletes.

    Rows matching the predicate `also` are removed regardless of their key. `cleared` rows are
    retained, with their foreign key to a deleted parent set to null.
    """
    # A parent table's keys in `doomed` already include the deletes that cascade into it.
    cascade_fks = (
        []
        if table.name in _PARENT_TABLES
        else _get_affected_foreign_keys(table, OnDelete.CASCADE, doomed)
    )
    set_null_fks = _get_affected_foreign_keys(table, OnDelete.SET_NULL, doomed)
    marked_df = rows
    for fk in cascade_fks + set_null_fks:
        marked_df = mark_found(marked_df, doomed[fk.parent].rows, fk.column)
    delete_conditions = [also, *(f"NOT {not_found(fk.column)}" for fk in cascade_fks)]
    if table.name in doomed:
        keys_df = doomed[table.name].rows.selectExpr("*", "true AS _doomed")
        marked_df = lookup_join(marked_df, keys_df, table.key)
        delete_conditions.append("_doomed IS NOT NULL")
    is_removed = any_of(delete_conditions)
    is_cleared = {
        fk.column: f"NOT ({is_removed} OR {not_found(fk.column)})"
        for fk in set_null_fks
    }
    return marked_df.selectExpr(
        *(
            f"IF({is_cleared[c]}, NULL, {c}) AS {c}" if c in is_cleared else c
            for c in rows.columns
        ),
        f"{any_of(is_cleared.values())} AS cleared",
        f"{is_removed} AS removed",
    )


def find_blocking_rows(db: Database, table: Table, keys_df: DataFrame) -> DataFrame:
    """Find the rows that block deleting the existing keys in `keys_df`, including via cascades.

    Returns `target_table`, `target_id`, `blocker_table` and `blocker_id`. Cascades between parent
    tables only run from a supertype to its subtypes, so a blocker's foreign key is the target id.
    """
    delete_keys = cascade_deletes(db, {table.name: keys_df})
    blocker_dfs = [
        _find_child_rows(db[child.name], fk, delete_keys).selectExpr(
            f"'{table.name}' AS target_table",
            f"{fk.column} AS target_id",
            f"'{child.name}' AS blocker_table",
            f"{child.id_column} AS blocker_id",
        )
        for child in TABLES
        for fk in _get_affected_foreign_keys(child, OnDelete.BLOCK, delete_keys)
    ]
    if not blocker_dfs:
        schema = "target_table string, target_id bigint, blocker_table string, blocker_id bigint"
        return no_rows(db.spark, schema)
    return union_all(blocker_dfs)


def _get_affected_foreign_keys(
    table: Table, action: OnDelete, doomed: Container[str]
) -> list[ForeignKey]:
    return [
        fk
        for fk in table.foreign_keys
        if fk.on_delete is action and fk.parent in doomed
    ]


def _find_child_rows(rows: DataFrame, fk: ForeignKey, doomed: KeysByTable) -> DataFrame:
    parent_keys_df = doomed[fk.parent]
    return lookup_join(
        rows, parent_keys_df, {fk.column: parent_keys_df.columns[0]}, "left_semi"
    )
