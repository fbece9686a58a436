"""Use joins to compute the state each edit would see if the feed were applied sequentially."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from sitebook import model
from sitebook.functions.sql import any_of
from sitebook.model import EDITABLE_TABLES, get_table
from sitebook.operators import edits as edit
from sitebook.operators.counters import last_id
from sitebook.operators.deletes import cascade_deletes
from sitebook.operators.joins import lookup_join
from sitebook.operators.lifetimes import (
    with_deletion_step,
    mark_exists_at_step,
    filter_unblocked_deletes,
)
from sitebook.operators.ordering import OrderedGroups, number_rows
from sitebook.operators.rules import not_found, reject_if, violations, with_violations
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.parallel import map_concurrently
from sitebook.plans.changes import editing
from sitebook.schema import OnDelete, Table
from sitebook.sources.database import Database
from sitebook.sources.scratch import materialize

# Maps each table whose deletes can be blocked to the table whose rows block them.
BLOCKED_BY = {model.FIRM_CLIENT: model.JOB_ORDER, model.EMPLOYEE: model.EQUIPMENT}


@dataclass(frozen=True)
class TableFeed:
    """One table's feed `rows`, numbered by `step`, and a narrow projection (`outline`) for joins.

    The projection holds only an edit's step, kind, key and foreign keys, plus a `sound` flag that
    is true if its values are valid.
    """

    table: Table
    rows: DataFrame
    outline: DataFrame

    @classmethod
    def of(cls, feed: DataFrame, table: Table) -> "TableFeed":
        rows = feed.where(f"target_table = '{table.name}'")
        converted = edit.convert_feed_rows(rows, editing.supplied_fields(table))
        is_valid_expr = f"{violations(edit.value_rules(table))} = '' AS sound"
        key_columns = dict.fromkeys([*table.key, *_foreign_key_columns(table)])
        outline = converted.selectExpr(
            "step", "change_kind", *key_columns, is_valid_expr
        )
        return cls(table, rows, materialize(outline))

    def converted_with(self, marked: DataFrame) -> DataFrame:
        """Return the full converted edits, joined with the columns `marked` adds to `outline`."""
        annotations = marked.drop(*self.outline.drop("step").columns)
        joined = self.rows.join(annotations, "step", "left")
        return edit.convert_feed_rows(joined, editing.supplied_fields(self.table))

    @property
    def sound_inserts(self) -> DataFrame:
        inserts = self.outline.where(f"sound AND {edit.IS_INSERT}")
        return inserts.selectExpr("step", *_foreign_key_columns(self.table))

    @property
    def deletes(self) -> DataFrame:
        deletes = self.outline.where(edit.IS_DELETE)
        return deletes.selectExpr(f"{self.table.id_column} AS id", "step")


class Timeline:
    """Computes the lifetime of each row the feed references, and validates edits against them."""

    def __init__(self, db: Database, feed_rows: DataFrame):
        spark = db.spark
        auto_id_tables = [table for table in EDITABLE_TABLES if table.issues_key]
        feed = number_rows(feed_rows, edit.FEED_ORDER, "step")
        self._db = db
        self._feeds = map_concurrently(
            spark, lambda table: TableFeed.of(feed, table), EDITABLE_TABLES
        )
        self._stored = map_concurrently(
            spark, lambda table: _stored(db, table, feed), auto_id_tables
        )
        self._lives: dict[Table, DataFrame] = {}
        map_concurrently(spark, self._settle_blocking, BLOCKED_BY)
        self._admit(model.MATERIAL, self._inserted(model.MATERIAL))

    def verdicts(self, table: Table) -> DataFrame:
        """Return a table's edits with their `violations`. Accepted inserts get generated values."""
        feed = self._feeds[table]
        rules = edit.edit_rules(table)
        marked = self._mark_parents(feed.outline, table)
        output_columns = [*editing.edit_columns(table), "step"]
        if not table.issues_key:
            edits = feed.converted_with(self._mark_taken(marked, table))
            validated = with_violations(edits, rules, [*output_columns, "taken"])
            return validated.selectExpr(
                *output_columns, edit.key_existence_violations(table, "taken")
            )
        id_column = table.id_column
        edits = feed.converted_with(self._mark_life_events(marked, table))
        # An insert gets the id created at its step. A valid delete that removes no row was blocked.
        validated = with_violations(
            edits, [*rules, edit.target_exists_rule(table)], [*output_columns, "id"]
        )
        validated = validated.selectExpr(
            *(column for column in output_columns if column != id_column),
            f"coalesce(id, {id_column}) AS {id_column}",
            reject_if(f"{edit.IS_DELETE} AND id IS NULL", "blocked"),
        )
        if not table.defaulted_fields:
            return validated
        return editing.fill_defaults(self._db, table, materialize(validated))

    def _settle_blocking(self, parent: Table) -> None:
        """Iterate the interdependent row lifetimes of a table and its blockers to a fixed point.

        Deleting a parent rejects later child inserts. That shifts the ids of subsequent children,
        which changes the children that later deletes remove and the parents those deletes unblock.
        An edit only affects later ones, so each iteration resolves a longer prefix of the feed, and
        the next re-evaluates child inserts only from there. One or two iterations usually suffice.
        """
        child = BLOCKED_BY[parent]
        deletes = self._feeds[parent].deletes
        (foreign_key,) = child.parent_links
        requested_ids = deletes.selectExpr(f"id AS {parent.id_column}").distinct()
        blockable_ids = cascade_deletes(self._db, {parent.name: requested_ids})[
            foreign_key.parent
        ]

        def find_blockers(creations: DataFrame) -> DataFrame:
            blockers = lookup_join(
                creations,
                blockable_ids,
                {foreign_key.column: parent.id_column},
                "left_semi",
            )
            return blockers.selectExpr("id", "born", f"{foreign_key.column} AS held")

        stored_blockers = materialize(
            find_blockers(_as_creation_events(self._db[child.name], child))
        )
        creations = self._stored[parent].births.unionByName(self._inserted(parent))
        self._lives[parent] = creations.selectExpr("*", "bigint(NULL) AS died")
        inserted, start_step = self._inserted(child), 0
        while True:
            blockers = stored_blockers.unionByName(find_blockers(inserted))
            unblocked = filter_unblocked_deletes(
                deletes, with_deletion_step(blockers, self._feeds[child].deletes)
            )
            self._lives[parent] = materialize(with_deletion_step(creations, unblocked))
            accepted_steps = inserted.where(f"born >= {start_step}").select("born")
            start_step = _first_difference(
                self._admissible(child, start_step).select("step"), accepted_steps
            )
            if start_step is None:
                return self._admit(child, inserted)
            resolved = inserted.where(f"born < {start_step}")
            inserted = resolved.unionByName(
                self._inserted(child, start_step, resolved.count())
            )

    def _admit(self, table: Table, inserted: DataFrame) -> None:
        """Finalize row lifetimes for a table whose deletes are never blocked, including cascades."""
        creations = self._stored[table].births.unionByName(inserted)
        deletes = self._feeds[table].deletes
        for foreign_key in table.parent_links:
            if foreign_key.on_delete is OnDelete.CASCADE:
                parent_deletes = self._lives_of(
                    get_table(foreign_key.parent)
                ).selectExpr("id", "died AS step")
                cascaded = lookup_join(
                    creations, parent_deletes, {foreign_key.column: "id"}, "inner"
                )
                deletes = deletes.unionByName(cascaded.selectExpr("id", "step"))
        self._lives[table] = materialize(with_deletion_step(creations, deletes))

    def _inserted(
        self, table: Table, start_step: int = 0, id_offset: int = 0
    ) -> DataFrame:
        """Return creation events for eligible inserts from `start_step`, skipping `id_offset` ids."""
        first_id = self._stored[table].last_id + id_offset + 1
        numbered = number_rows(
            self._admissible(table, start_step), ["step"], "id", first_id
        )
        return numbered.withColumnRenamed("step", "born")

    def _admissible(self, table: Table, start_step: int) -> DataFrame:
        """Return valid inserts from `start_step` whose parents exist, given the lifetimes so far."""
        inserts = self._feeds[table].sound_inserts.where(f"step >= {start_step}")
        is_orphan = any_of(map(not_found, _foreign_key_columns(table)))
        return (
            self._mark_parents(inserts, table)
            .where(f"NOT ({is_orphan})")
            .select(inserts.columns)
        )

    def _mark_parents(self, edits: DataFrame, table: Table) -> DataFrame:
        for foreign_key in table.parent_links:
            edits = mark_exists_at_step(
                edits, self._lives_of(get_table(foreign_key.parent)), foreign_key.column
            )
        return edits

    def _lives_of(self, table: Table) -> DataFrame:
        """Return a table's row lifetimes.

        The feed cannot target a subtype, so its rows are already stored and are deleted along with
        their supertype row.
        """
        if table in EDITABLE_TABLES:
            return self._lives[table]
        (foreign_key,) = table.parent_links
        parent_deletes = self._lives_of(get_table(foreign_key.parent)).selectExpr(
            "id", "died"
        )
        stored = self._db.keys(table.name).selectExpr(
            f"{table.id_column} AS id", "0L AS born"
        )
        return stored.join(parent_deletes, "id", "left")

    def _mark_life_events(self, edits: DataFrame, table: Table) -> DataFrame:
        """Flag edits whose target row exists, and add the `id` created or deleted at each step."""
        lifetimes = self._lives[table]
        events = lifetimes.selectExpr("id", "explode(array(born, died)) AS step").where(
            "step > 0"
        )
        return mark_exists_at_step(edits, lifetimes, table.id_column).join(
            events, "step", "left"
        )

    def _mark_taken(self, edits: DataFrame, table: Table) -> DataFrame:
        """Add a `taken` flag for whether an edit's key exists. Deleted keys can be reinserted.

        Whether accepted or not, a valid insert leaves its key present and a valid delete leaves it
        absent, so the latest of them determines whether the key exists.
        """
        candidates = split_by_bloom_filter(
            self._db[table.name], self._feeds[table].outline.select(*table.key)
        ).candidates
        keys = self._db.records_among(candidates, table.name, *table.key)
        stored_keys = keys.selectExpr("*", "true AS stored")
        sets_existence = f"sound AND {violations(edit.foreign_key_rules(table))} = '' AND NOT {edit.IS_UPDATE}"
        ordered = OrderedGroups.of(
            lookup_join(edits, stored_keys, table.key), table.key, ["step"]
        )
        key_exists_expr = (
            f"coalesce(latest.change_kind = '{edit.INSERT}', stored) AS taken"
        )
        with_latest = ordered.with_previous(
            "latest", "change_kind", where=sets_existence
        )
        return with_latest.rows.selectExpr(*edits.columns, key_exists_expr)


def _foreign_key_columns(table: Table) -> list[str]:
    return [foreign_key.column for foreign_key in table.parent_links]


def _as_creation_events(stored: DataFrame, table: Table) -> DataFrame:
    return stored.selectExpr(
        f"{table.id_column} AS id", "0L AS born", *_foreign_key_columns(table)
    )


class _StoredRows(NamedTuple):
    """Creation events for the stored rows that the feed references, and the table's last id."""

    births: DataFrame
    last_id: int


def _stored(db: Database, table: Table, feed: DataFrame) -> _StoredRows:
    referenced_ids = feed.selectExpr(f"{table.id_column} AS id").distinct()
    candidates = split_by_bloom_filter(
        _as_creation_events(db[table.name], table), referenced_ids
    ).candidates
    creations = lookup_join(candidates, referenced_ids, "id", "left_semi")
    return _StoredRows(materialize(creations.distinct()), last_id(db, table))


def _first_difference(left: DataFrame, right: DataFrame) -> int | None:
    """Return the minimum of the symmetric difference of two columns of distinct values."""
    value_counts = left.union(right).toDF("value").groupBy("value").count()
    return value_counts.where("count = 1").selectExpr("min(value)").first()[0]
