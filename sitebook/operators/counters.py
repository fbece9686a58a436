"""Surrogate ids and sequence defaults that persist from one table snapshot to the next.

A counter is the last value issued. It is stored in the metadata (`marks`) of a job's output, so a
value is never reused, even after its row has been deleted.
"""

from collections.abc import Callable, Mapping, MutableMapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitebook.operators.ordering import number_rows
from sitebook.schema import Table
from sitebook.sources.database import Database

_COUNTER_PREFIX = "issued:"


def counter_name(table: Table, column: str) -> str:
    return f"{_COUNTER_PREFIX}{table.name}.{column}"


def merge_counters(
    marks: MutableMapping[str, Any], previous_marks: Mapping[str, Any]
) -> None:
    """Merge another snapshot's counters into `marks`, keeping the higher value of each."""
    for name, value in previous_marks.items():
        if name.startswith(_COUNTER_PREFIX):
            marks[name] = max(value, marks.get(name, value))


def last_id(db: Database, table: Table) -> int:
    """Return the highest id that is stored or was ever issued, or 0 if there is none."""
    (max_stored,) = (
        find_ids_above_counter(db, table).selectExpr(f"max({table.id_column})").first()
    )
    return max(
        {max_stored, db.marks.get(counter_name(table, table.id_column))} - {None},
        default=0,
    )


def find_ids_above_counter(db: Database, table: Table) -> DataFrame:
    """Return stored ids above the table's counter, which newly delivered files may contain.

    Parquet statistics let the scan skip all other files without reading any rows.
    """
    ids = db[table.name].select(table.id_column)
    last_issued = db.marks.get(counter_name(table, table.id_column))
    return (
        ids if last_issued is None else ids.where(f"{table.id_column} > {last_issued}")
    )


def assign_ids(
    db: Database, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign the table's next sequential ids to new rows."""
    return number_rows(df, order_by, table.id_column, last_id(db, table) + 1)


def fill_sequence_defaults(
    df: DataFrame,
    table: Table,
    needs_value: Callable[[str], str],
    order_by: Sequence[str],
    marks: Mapping[str, Any],
) -> DataFrame:
    """Fill each sequence-backed column in the rows where `needs_value(column)` is true.

    Adds a `<column>_drawn` flag to distinguish generated values from supplied ones, which do not
    advance the sequence. The job fails if a sequence is exhausted.
    """
    for field in table.defaulted_fields:
        name, sequence = field.name, field.default
        last_issued = marks.get(counter_name(table, name), sequence.first - 1)
        flagged_df = df.selectExpr(
            "*", f"({needs_value(name)}) IS TRUE AS {name}_drawn"
        )
        filled_df = number_rows(
            flagged_df.where(f"{name}_drawn"), order_by, name, last_issued + 1
        )
        error_expr = f"raise_error('the sequence for {table.name}.{name} ends at {sequence.last}')"
        checked_value = expr(f"IF({name} > {sequence.last}, {error_expr}, {name})")
        df = filled_df.withColumn(name, checked_value).unionByName(
            flagged_df.where(f"NOT {name}_drawn")
        )
    return df


def id_counter_aggregate(table: Table) -> dict[str, str]:
    """Return the aggregate that observes the table's id counter, if any, during a write."""
    return {table.id_column: f"max({table.id_column})"} if table.issues_key else {}


def counter_aggregates(table: Table) -> dict[str, str]:
    """Like `id_counter_aggregate`, but also include the sequence counters.

    The rows must have been processed by `fill_sequence_defaults`.
    """
    sequence_aggs = {
        f.name: f"max(IF({f.name}_drawn, {f.name}, NULL))"
        for f in table.defaulted_fields
    }
    return id_counter_aggregate(table) | sequence_aggs


def advance_counters(
    marks: MutableMapping[str, Any], table: Table, metrics: Mapping[str, Any]
) -> None:
    """Advance a table's counters to the per-column values in `metrics`, never decreasing them."""
    for column in counter_aggregates(table):
        if (value := metrics.get(column)) is not None:
            name = counter_name(table, column)
            marks[name] = max(value, marks.get(name, value))
