"""Repair conversation structure: blank, duplicate and truncated turns, and invalid roles.

Rows are range-partitioned, sorted and checked with aggregates, so a long conversation's text stays
distributed across tasks. Only its outline is gathered in a single task: one byte per row, about
the size of its audit string. `edit_paths` plans edits from the outline, and the edits are then
joined back to the rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from sitebook.llm.edit_paths import (
    DELETE,
    FAULT_TYPES,
    INSERT,
    EditCosts,
    RoleGrammar,
    RepairPlanner,
)
from sitebook.llm.expressions import WHITESPACE_CHARS, literal
from sitebook.llm.tables import materialize, store_measured
from sitebook.llm.workers import Chunks, map_batches
from sitebook.operators.joins import lookup_join, with_join_hint

# Maximum rows per segment when pre-aggregating outlines. Must be a power of two.
STRETCH = 1 << 12

_SENTENCE_END_PATTERN = literal(rf"[.!?][{WHITESPACE_CHARS}]*+\z")
_NON_BLANK_PATTERN = literal(f"[^{WHITESPACE_CHARS}]")
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES[1:], "illegal", "cost")


class ConversationRepair:
    """Minimum-cost edits that make conversations (`conv_id`, `turn`, `role`, `text`) valid.

    Rows are ordered by turn (nulls first), role and text. A row's fault is the first that applies:

    - blank: it contains only ASCII whitespace;
    - duplicate: an earlier row in the conversation has the same role and text;
    - truncated: its last non-whitespace character is not one of `.!?`.

    The edits are Keep, Rerole, Delete, and Insert (of a row with empty text). Blank and duplicate
    rows must be deleted. The audit string lists the initials of the edits in order, and ties in
    cost are broken by the lexicographically smallest audit string.

    A null role or text is treated as empty, and rows with a null `conv_id` are dropped. Identical
    rows are handled as ordinary duplicates. Texts and conversations are never truncated. Empty
    input gives empty output. Other columns are ignored.
    """

    def __init__(
        self,
        turns: DataFrame,
        grammar: RoleGrammar = RoleGrammar(),
        costs: EditCosts = EditCosts(),
    ):
        self._roles = grammar.roles
        self._rows = materialize(_order_turns(turns))
        self._originals = materialize(_find_first_occurrences(self._rows))
        count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        schema = (
            f"conv_id long, firsts array<long>, sizes array<long>, {count_fields}, "
            "audit string, roles binary"
        )
        plan_batch = partial(_plan_repairs, RepairPlanner(grammar, costs))
        self._plans, metrics = store_measured(
            map_batches(self._outlines(), plan_batch, schema),
            steps="coalesce(sum(length(audit)), 0)",
        )
        self._n_steps = metrics["steps"]

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with its fault counts and its repair's `cost` and `audit`.

        `gaps` counts the turn numbers missing between the lowest and the highest, and is null if
        that overflows a long. `blank`, `duplicate` and `truncated` count rows. `illegal` counts
        adjacent row pairs whose role transition the grammar never allows.
        """
        return self._plans.select("conv_id", *_COUNT_COLUMNS, "audit")

    def edits(self) -> DataFrame:
        """Return one row per edit: `conv_id`, its `step` in the audit and its letter as `edit`.

        `old_turn`, `old_role` and `fault` describe the row before the edit, and are null for an
        insert. The zero-based `turn` and `role` describe it after the edit, and are null for a
        delete. `text` is the row's original text.
        """
        return self._edits_of(self._judged(), "IF(edit = 'I', NULL, fault) AS fault")

    def repaired(self) -> DataFrame:
        """Return the repaired rows: `conv_id`, zero-based `turn`, `role` and `text`."""
        edits = self._edits_of(self._rows.where("flaw IS DISTINCT FROM 'blank'"))
        return edits.where("edit != 'D'").select("conv_id", "turn", "role", "text")

    def _judged(self) -> DataFrame:
        joined = lookup_join(self._rows, self._originals, ["conv_id", "role", "digest"])
        return joined.selectExpr(
            "*", "IF(place > original, 'duplicate', flaw) AS fault"
        )

    def _outlines(self) -> DataFrame:
        """Aggregate each conversation's fault counts, row codes, and segment starts and sizes."""
        role_index = _index_of("left(role, 1)", [role[0] for role in self._roles])
        code = f"chr({role_index} * {len(FAULT_TYPES)} + {_index_of('fault', FAULT_TYPES)})"
        segments = (
            self._judged()
            .groupBy(*exprs("conv_id", f"place DIV {STRETCH}"))
            .agg(
                *exprs(
                    "min(place) AS first",
                    "count(*) AS size",
                    f"concat_ws('', sort_array(collect_list((place, {code} code))).code) AS codes",
                    "min(turn) AS lowest",
                    "max(turn) AS highest",
                    "size(collect_set(turn)) AS n_turns",
                    *(
                        f"count_if(fault = '{fault}') AS {fault}"
                        for fault in FAULT_TYPES[1:]
                    ),
                )
            )
        )
        # A turn number that spans a segment boundary was counted in both segments.
        double_counted = (
            "size(filter(parts, (part, i) -> part.lowest = get(parts, i - 1).highest))"
        )
        return (
            segments.groupBy("conv_id")
            .agg(
                *exprs(
                    "sort_array(collect_list((first, size, codes, lowest, highest))) AS parts",
                    "CAST(max(highest) AS DECIMAL(20)) - min(lowest) + 1 - sum(n_turns) AS unused",
                    *(f"sum({fault}) AS {fault}" for fault in FAULT_TYPES[1:]),
                )
            )
            .selectExpr(
                "conv_id",
                "parts.first AS firsts",
                "parts.size AS sizes",
                f"try_cast(coalesce(unused + {double_counted}, 0) AS BIGINT) AS gaps",
                *FAULT_TYPES[1:],
                "concat_ws('', parts.codes) AS codes",
            )
        )

    def _edits_of(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        plans = self._plans.select("firsts", "sizes", "audit", "roles")
        schema = "place long, step long, new_turn long, letter int, new_role int"
        steps = map_batches(plans, _explode_edits, schema).selectExpr(
            "*", "chr(letter) AS edit"
        )
        assigned_role = f"array({', '.join(map(literal, self._roles))})[new_role]"
        return rows.join(with_join_hint(steps, self._n_steps), "place").selectExpr(
            "conv_id",
            "step",
            "edit",
            "IF(edit = 'I', NULL, turn) AS old_turn",
            "IF(edit = 'I', NULL, role) AS old_role",
            *extra_exprs,
            "IF(edit = 'D', NULL, new_turn) AS turn",
            f"CASE edit WHEN 'D' THEN NULL WHEN 'K' THEN role ELSE {assigned_role} END AS role",
            "IF(edit = 'I', '', text) AS text",
        )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort the rows and add an increasing row id (`place`), a text `digest` and any text `flaw`.

    Row ids are consecutive within a partition, and each partition starts at a multiple of `STRETCH`.
    """
    # The source partition id acts as a salt, so identical rows can span several range partitions.
    sort_keys = ["conv_id", "turn", "role", "text", "sender"]
    return (
        turns.where("conv_id IS NOT NULL")
        .selectExpr(
            "BIGINT(conv_id) AS conv_id",
            "BIGINT(turn) AS turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
            "spark_partition_id() AS sender",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "* EXCEPT (sender)",
            "monotonically_increasing_id() AS place",
            "unhex(sha2(text, 256)) AS digest",
            f"IF(text RLIKE {_SENTENCE_END_PATTERN}, NULL, IF(text RLIKE {_NON_BLANK_PATTERN}, 'truncated', 'blank')) flaw",
        )
    )


def _find_first_occurrences(rows: DataFrame) -> DataFrame:
    """Return the first row id (`original`) of each role and text duplicated in a conversation."""
    return (
        rows.where("flaw IS DISTINCT FROM 'blank'")
        .groupBy("conv_id", "role", "digest")
        .agg(*exprs("min(place) AS original", "count(*) AS copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _index_of(value: str, choices: list[str] | tuple[str | None, ...]) -> str:
    """Build SQL for the index of `value` in `choices`, or `len(choices)` if it is not found."""
    literals = ("NULL" if choice is None else literal(choice) for choice in choices)
    cases = (
        f"WHEN {value} <=> {choice} THEN {index}"
        for index, choice in enumerate(literals)
    )
    return f"CASE {' '.join(cases)} ELSE {len(choices)} END"


def _plan_repairs(planner: RepairPlanner, outlines: pa.RecordBatch) -> Chunks:
    codes = Ragged.of_binary(outlines["codes"])
    cost, audit, roles = planner.plan(codes)
    passthrough = outlines.drop_columns("codes").columns
    yield *passthrough, planner.illegal_pairs(
        codes
    ), cost, audit.to_binary(), roles.to_binary()


def _explode_edits(plans: pa.RecordBatch) -> Chunks:
    """Explode plans into one row per edit, keyed by row id. Inserts use an adjacent row's id."""
    audits = Ragged.of_binary(plans["audit"])
    row_ids = concat_ranges(
        plans["firsts"].flatten().to_numpy(), plans["sizes"].flatten().to_numpy()
    )
    old_rows, new_rows = (
        lengths_to_offsets(audits.values != op) for op in (INSERT, DELETE)
    )
    last_rows = np.repeat(old_rows[audits.offsets[1:]] - 1, audits.lengths)
    yield (
        row_ids[np.minimum(old_rows[:-1], last_rows)],
        concat_ranges(0, audits.lengths),
        new_rows[:-1] - np.repeat(new_rows[audits.starts], audits.lengths),
        audits.values,
        Ragged.of_binary(plans["roles"]).values,
    )
