"""Incremental reads of the feed rows that have not yet been applied to a snapshot.

Feed ids are assigned on arrival, so the highest id that a job has seen serves as a feed offset.
Jobs record it in the `marks` of their output. Rerunning a job on its own output is therefore a
no-op, and running it after more rows have arrived applies only the new rows.
"""

from collections.abc import Iterable, MutableMapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from sitebook.functions.sql import any_of
from sitebook.model import RECORD_CHANGE
from sitebook.schema import Table
from sitebook.sources.database import Database

HOURS_POSITION = "applied:hour_entry"

# The aggregate that yields the offset to record, observed while validated edits are written.
LAST_CHANGE_METRIC = {"last_change": "max(change_id)"}


def pending_edits(
    db: Database,
    tables: Iterable[Table],
    change_kinds: Sequence[str],
    feed: Table = RECORD_CHANGE,
) -> DataFrame:
    """Return the unapplied edits of the given kinds for the given tables, including duplicates."""
    predicates = (
        f"target_table = '{table.name}' AND change_kind = '{kind}' AND "
        + _after("change_id", db.marks.get(feed_position_key(table, kind, feed)))
        for table in tables
        for kind in change_kinds
    )
    return db[feed.name].where(any_of(predicates))


def pending_hours(db: Database) -> DataFrame:
    """Return the hour entries not yet added to payslips, including duplicates."""
    return db["hour_entry"].where(_after("entry_id", db.marks.get(HOURS_POSITION)))


def advance_feed_position(
    marks: MutableMapping[str, Any],
    tables: Iterable[Table],
    change_kinds: Sequence[str],
    last_change_id: int | None,
    feed: Table = RECORD_CHANGE,
) -> None:
    """Advance the feed offset for each table and change kind. Do nothing if there were no edits."""
    if last_change_id is None:
        return
    for key in (
        feed_position_key(table, kind, feed)
        for table in tables
        for kind in change_kinds
    ):
        marks[key] = max(last_change_id, marks.get(key, last_change_id))


def feed_position_key(
    table: Table, change_kind: str, feed: Table = RECORD_CHANGE
) -> str:
    """Return the `marks` key that stores the feed offset for a table and change kind."""
    return f"applied:{feed.name}.{table.name}.{change_kind}"


def _after(id_column: str, offset: int | None) -> str:
    return "true" if offset is None else f"{id_column} > {offset}"
