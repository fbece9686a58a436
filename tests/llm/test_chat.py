"""Tests for reply trees (against leaf-to-root traversal) and template round trips. All turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from sitebook.llm import chat, queries, tables
from sitebook.llm.templates import ChatTemplate
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns
from tests.plans import assert_scalable_plan, get_physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the DataFrames materialized during a test."""
    plans, original_store = [], tables.store_measured

    def store_spy(df, **metrics):
        plans.append(get_physical_plan(df))
        return original_store(df, **metrics)

    monkeypatch.setattr(tables, "store_measured", store_spy)
    return plans


def digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_rows((*row[:3], row[3] or "") for row in turns):
        if conv_id is not None:
            conversations[conv_id].append((role or "", text))
    rows = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        rows.append((conv_id, len(messages), hashes[0], len(loss_text), hashes[1]))
    return rows


def ranked_branches(messages: list[tuple]) -> list[tuple]:
    nodes = {row[:2]: row for row in messages}
    branches = defaultdict(list)
    for conv_id, leaf in set(nodes) - {(row[0], row[2]) for row in messages}:
        path = [nodes[conv_id, leaf]]
        while (conv_id, path[0][2]) in nodes:
            path.insert(0, nodes[conv_id, path[0][2]])
        text = "".join(f"<s>{row[3]}[SAYS]{row[4]}</s>" for row in path)
        branches[conv_id].append(
            (-sum(row[5] for row in path) / len(path), -len(path), leaf, text)
        )
    return sort_rows(
        (conv_id, rank, leaf, -neg_score, text)
        for conv_id, candidates in branches.items()
        for rank, (neg_score, _, leaf, text) in enumerate(sorted(candidates), start=1)
    )


def test_round_trips_sample_and_edge_case_rows(spark, sample_dir):
    turns = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    turns += [
        (-1, n, ("user", "assistant")[n % 2], f"\ufeff😀 </s>{n}") for n in range(33)
    ]
    turns += [(-2, 5, "assistant", None), (-2, None, "user", "last"), (-2, 9, None, "")]
    turns += [(-3, 0, "assistant", "same")] * 2 + [(-3, 0, "<s>[SAYS]", "é" * 300_000)]
    turns += [
        (None, 0, "user", "nowhere"),
        (-4, None, "a", "2nd"),
        (-4, 2**63 - 1, "b", "1st"),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, turns, TURNS_SCHEMA), "message_id", "score", "formatted"
    )
    result_df = queries.conversation_digests(input_df)
    assert [row[:5] for row in collect_sorted(result_df)] == digests(turns)
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("keep", [2, None])
def test_branch_ranking_matches_tree_traversal(spark, keep, monkeypatch, stored_plans):
    monkeypatch.setattr(chat, "SMALL_TREE", 20)
    rng, messages = random.Random(keep or 0), []
    for conv_id in range(12):
        ids = rng.sample(range(99), 1 + 4 * conv_id)
        for n, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(n - 3, 0) : n] or [None, 1000])
            role = rng.choice(["user", "assistant"])
            messages.append(
                (conv_id, message_id, parent_id, role, f"m{n}", rng.randint(0, 2))
            )
    branches_df = chat.format_branches(make_df(spark, messages, MESSAGES_SCHEMA), keep)
    expected = [
        row for row in ranked_branches(messages) if keep is None or row[1] <= keep
    ]
    assert collect_sorted(branches_df.drop("loss_mask")) == expected
    assert keep is None or any("WindowGroupLimit" in plan for plan in stored_plans)


def test_format_log_shuffles_once_and_never_materializes_text(
    spark, as_if_large, stored_plans
):
    turns = [(n % 3, n, "user", f"m{n}") for n in range(12)]
    formatted_df = chat.format_log(make_df(spark, turns, TURNS_SCHEMA))
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    assert stored_plans and not any(
        re.search(r"\btext#", plan) for plan in stored_plans
    )


def test_large_tree_branches_span_multiple_partitions(spark, as_if_large):
    replies = [
        (1, n, 0, "assistant", f"m{n}", n) for n in range(1, chat.SMALL_TREE + 1)
    ]
    messages_df = make_df(
        spark, [(1, 0, None, "user", "m0", 0), *replies], MESSAGES_SCHEMA
    )
    branches_df = chat.format_branches(messages_df, keep=None)
    actual = collect_sorted(branches_df.selectExpr("leaf_id", "spark_partition_id()"))
    assert [leaf for leaf, _ in actual] == [row[1] for row in replies]
    assert len({partition_id for _, partition_id in actual}) > 1


@pytest.mark.parametrize("small_tree", [1, chat.SMALL_TREE])
def test_handles_cycles_duplicates_and_nulls(spark, small_tree, monkeypatch):
    monkeypatch.setattr(chat, "SMALL_TREE", small_tree)
    messages = [
        (1, 1, 2, "user", "a", 9),
        (1, 2, 1, "user", "b", 9),
        (1, 3, 2, "user", "c", 9),
    ]
    messages += [(1, 4, 4, "user", "d", 9), (1, None, 5, "user", "e", 9)]
    messages += [
        (1, 5, None, None, None, float("nan")),
        (1, 6, 5, "assistant", "yes", None),
    ]
    messages += [(1, 6, 5, "assistant", "zzz", 1)]
    input_df = with_conflicting_columns(
        make_df(spark, messages, MESSAGES_SCHEMA), "rank", "above", "branch", "position"
    )
    assert chat.format_branches(input_df, keep=None).collect() == [
        (1, 1, 6, 0.0, "<s>[SAYS]</s><s>assistant[SAYS]yes</s>", [(31, 34)])
    ]


def test_empty_input_returns_no_conversations(spark):
    assert queries.conversation_digests(make_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    template = ChatTemplate()
    fragments = ["<", "[", "\\", "/", "s>", "INST]", "[SAYS]", "</s>", "$1"]
    texts_df = make_df(
        spark,
        [("".join(parts),) for parts in product(fragments, repeat=4)],
        "text string",
    )
    escaped_df = texts_df.selectExpr("text", f"{template.escape('text')} AS safe")
    for text, escaped, restored in collect_sorted(
        escaped_df.selectExpr("*", template.unescape("safe"))
    ):
        assert restored == text
        assert not any(control in escaped for control in template.controls)
        assert escaped == text or any(
            c in text.replace("\\", "") for c in template.controls
        )


def test_rejects_ambiguous_control_tokens():
    with pytest.raises(ValueError, match="<<"):
        ChatTemplate(reserved=("<<SYS>>",))
