"""Test conversation repair against a brute-force search over edit scripts. All turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product

import numpy as np
import pytest

from sitebook.llm import edit_paths, queries, repair
from sitebook.llm.arrays import Ragged
from sitebook.llm.edit_paths import FAULT_TYPES, EditCosts, RoleGrammar, RepairPlanner
from sitebook.llm.repair import ConversationRepair
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# The assistant may call a tool before replying to a user turn, so an edit has two candidate roles.
TOOL_CALL_GRAMMAR = RoleGrammar(
    moves=(
        (0, "user", 1),
        (1, "call", 2),
        (2, "tool", 1),
        (1, "assistant", 0),
        (2, "user", 3),
    ),
    ends=(0, 3),
    assignable=("user", "assistant", "call", "tool"),
)


def brute_force_repair(
    rows: list[tuple],
    grammar: RoleGrammar = RoleGrammar(),
    costs: EditCosts = EditCosts(),
) -> tuple:
    """Return (cost, audit, repaired initials) for (role initial, fault) rows, using uniform-cost search."""
    heap, visited = [(0, "", "", 0, 0)], {}
    while True:
        cost, audit, initials, position, state = heappop(heap)
        if position == len(rows) and state in grammar.ends:
            return cost, audit, initials
        # Of two equal-length paths to a node, the one popped later can never be better, so prune it.
        if visited.setdefault((position, state, len(audit)), (audit, initials)) != (
            audit,
            initials,
        ):
            continue
        initial, fault = rows[position] if position < len(rows) else (None, "blank")
        if position < len(rows):
            heappush(
                heap, (cost + costs.delete, f"{audit}D", initials, position + 1, state)
            )
        penalty = costs.truncated * (fault == "truncated")
        for role, next_state in (
            transition[1:] for transition in grammar.moves if transition[0] == state
        ):
            edits = [("I", costs.insert, 0)] * (role in grammar.assignable)
            if fault in (None, "truncated"):
                edits += [("R", costs.rerole + penalty, 1)] * (
                    role in grammar.assignable
                )
                edits += [("K", penalty, 1)] * (role[0] == initial)
            for op, edit_cost, step in edits:
                candidate = (
                    cost + edit_cost,
                    audit + op,
                    initials + role[0],
                    position + step,
                    next_state,
                )
                heappush(heap, candidate)


def expected_digests(rows: list[tuple], conv_ids: set[int]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    return [
        (conv_id, *_expected_digest(sorted(conversations[conv_id])))
        for conv_id in sorted(conv_ids)
    ]


def _expected_digest(rows: list[tuple]) -> tuple:
    turn_numbers = {row[1] for row in rows} - {None}
    messages = [row[2:] for row in rows]
    faults = []
    for position, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = [
            not last_char,
            (role, text) in messages[:position],
            last_char not in ".!?",
            True,
        ]
        faults.append([*FAULT_TYPES[1:], None][fault_flags.index(True)])
    cost, audit, initials = brute_force_repair(
        [(role[:1], fault) for (role, _), fault in zip(messages, faults)]
    )
    assert re.fullmatch("(s?(ua)+)?", initials)
    lines, remaining = [], iter(messages)
    for op in audit:
        role, text = ("", "") if op == "I" else next(remaining)
        if op in "IR":
            role = {"u": "user", "a": "assistant"}[initials[len(lines)]]
        lines += [f"{role}:{text}"] * (op != "D")
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, FAULT_TYPES[1:]),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def run_repair_planner(
    conversations: list[list[tuple]], grammar: RoleGrammar, costs: EditCosts
) -> list[tuple]:
    initials = [*(role[0] for role in grammar.roles), "x"]
    rows = (row for conversation in conversations for row in conversation)
    codes = [
        initials.index(initial) * len(FAULT_TYPES) + FAULT_TYPES.index(fault)
        for initial, fault in rows
    ]
    encoded_conversations = Ragged.of_lengths(
        np.array(codes, np.uint8), list(map(len, conversations))
    )
    plans = RepairPlanner(grammar, costs).plan(encoded_conversations)
    return list(
        zip(plans.cost.tolist(), map(bytes.decode, plans.audit.to_binary().to_pylist()))
    )


def test_all_short_conversations_match_brute_force():
    turn_types = [*product("suax", (None, "truncated")), ("u", "blank")]
    conversations = [
        rows for n_turns in range(5) for rows in product(turn_types, repeat=n_turns)
    ]
    expected = [brute_force_repair(rows)[:2] for rows in conversations]
    assert run_repair_planner(conversations, RoleGrammar(), EditCosts()) == expected


@pytest.mark.parametrize("rows_at_once", [3, 10_000])
@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(0, 3, 1), EditCosts(2, 9, 1, 0)],
)
@pytest.mark.parametrize("grammar", [RoleGrammar(), TOOL_CALL_GRAMMAR])
def test_ranks_break_ties_between_equal_edit_ops(
    monkeypatch, grammar, costs, rows_at_once
):
    monkeypatch.setattr(edit_paths, "ROWS_AT_ONCE", rows_at_once)
    rng = random.Random(0)
    turn_types = list(
        product(
            [*(role[0] for role in grammar.roles), *"xxx"], [None] * 5 + [*FAULT_TYPES]
        )
    )
    conversations = [rng.choices(turn_types, k=rng.randint(1, 14)) for _ in range(150)]
    expected = [brute_force_repair(rows, grammar, costs)[:2] for rows in conversations]
    assert run_repair_planner(conversations, grammar, costs) == expected


def test_edits_record_the_outcome_of_each_row(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi!\n"),
        (1, 5, "assistant", " \t"),
        (2, 0, "agent", "Anyone there"),
    ]
    result = ConversationRepair(
        make_df(spark, rows, TURNS_SCHEMA), costs=EditCosts(delete=20)
    )
    assert collect_sorted(result.report()) == [
        (1, 2, 1, 1, 0, 2, 41, "KKDRD"),
        (2, 0, 0, 0, 1, 0, 10, "IK"),
    ]
    assert collect_sorted(result.edits()) == [
        (1, 0, "K", 0, "system", None, 0, "system", "Be brief."),
        (1, 1, "K", 1, "user", None, 1, "user", "Hello?"),
        (1, 2, "D", 1, "user", "duplicate", None, None, "Hello?"),
        (1, 3, "R", 4, "user", None, 2, "assistant", "Hi!\n"),
        (1, 4, "D", 5, "assistant", "blank", None, None, " \t"),
        (2, 0, "I", None, None, None, 0, "user", ""),
        (2, 1, "K", 0, "agent", "truncated", 1, "agent", "Anyone there"),
    ]


def test_edge_cases_across_partitions_and_chunks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(repair, "STRETCH", 4)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [None, "", "\v", "\xa0", "é", "ok. \r\n", "ok.\x1c"]
    texts += [f"{n}{punctuation}" for n in range(7) for punctuation in ".!?"]
    turn_numbers = [None, -3, *range(12)]
    rows = [
        (rng.randrange(60), *map(rng.choice, (turn_numbers, roles, texts)))
        for _ in range(500)
    ]
    rows += [
        *rows[:20],
        (60, None, "user", "long " * 500_000 + "."),
        (None, 0, "user", "Lost."),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA),
        "place",
        "fault",
        "audit",
        "sender",
        "digest",
    )
    result_df = queries.repair_digests(turns_df, spark.range(62).toDF("conv_id"))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"] * 2
    assert collect_sorted(result_df) == expected_digests(rows, set(range(62)))


def test_long_conversation_is_split_across_tasks(spark, as_if_large):
    n_turns = 60_000
    role_expr = "IF(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role"
    turns_df = spark.range(n_turns).selectExpr(
        "7 AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    result = ConversationRepair(turns_df)
    expected_audit = "K" * 40_001 + "R" + "K" * (n_turns - 40_002)
    assert collect_sorted(result.report()) == [(7, 0, 0, 0, 0, 2, 1, expected_audit)]
    expected_rows = (
        (7, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(n_turns)
    )
    assert collect_sorted(result.repaired()) == sort_rows(expected_rows)
    assert len(result._rows.inputFiles()) == 3


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted(
        ConversationRepair(make_df(spark, rows, TURNS_SCHEMA)).report()
    ) == [(1, None, 0, 0, 0, 0, 0, "KK")]


def test_empty_table_returns_empty_results(spark):
    result = ConversationRepair(make_df(spark, [], TURNS_SCHEMA))
    assert (
        collect_sorted(result.report())
        == collect_sorted(result.edits())
        == collect_sorted(result.repaired())
        == []
    )


def test_rejects_configs_without_an_optimal_repair():
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="must be an end"):
        RoleGrammar(ends=(3,))
    with pytest.raises(ValueError, match="initial of its own"):
        RoleGrammar(moves=((0, "user", 1), (1, "usher", 0)))
