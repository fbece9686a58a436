"""Convert reply trees into training conversations using only built-in DataFrame functions.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so depth d
takes about log2(d) joins, and a message leaves the active set once it reaches its root. Branches
are found and ranked using only ids and scores. Texts are then shuffled once, by conversation, for
formatting. Only selected branches are aggregated, each into a single output row.
"""

from pyspark.sql import DataFrame

from sitebook.functions.sql import all_not_null, exprs
from sitebook.llm.expressions import literal, span
from sitebook.llm.tables import materialize, materialize_with_count
from sitebook.llm.templates import ChatTemplate
from sitebook.operators.dedupe import least_rows
from sitebook.operators.joins import lookup_join

# Maximum rows for a tree processed in one task. Larger trees take a second shuffle to avoid skew.
SMALL_TREE = 1024

_MESSAGE_KEY = ["conv_id", "message_id"]
_MAX_TURN = 2**63 - 1


def format_branches(
    messages: DataFrame, keep: int | None = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top `keep` root-to-leaf branches of each conversation, or all if `keep` is None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Branches are
    ranked by mean score, with ties broken by longest branch, then smallest leaf id. Returns
    `conv_id`, `rank`, `leaf_id`, `score`, the `formatted` text and `loss_mask`, the code point
    spans of the assistant's messages.

    A message is a root if its parent is null or missing from its conversation. Messages with a
    null `conv_id` or `message_id`, and those in or descended from a cycle, are excluded. Rows with
    the same key are deduplicated by keeping the minimum row. A null role or text is treated as
    empty, and a null or NaN score as 0. Nothing is truncated. Empty input produces empty output.
    Other columns are ignored.
    """
    rows = messages.where(all_not_null(*_MESSAGE_KEY)).selectExpr(
        *_MESSAGE_KEY,
        "parent_id",
        "coalesce(nanvl(DOUBLE(score), NULL), 0) AS score",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    nodes = materialize(least_rows(rows, _MESSAGE_KEY, ["parent_id", "score"]))
    parents = nodes.selectExpr(*_MESSAGE_KEY, "message_id AS above")
    edges = lookup_join(
        nodes, parents, {"conv_id": "conv_id", "parent_id": "message_id"}
    )
    path = _select_top_branches(edges, keep)

    def format_small_trees(trees: DataFrame, paths: DataFrame) -> DataFrame:
        turns = _join_message_texts(paths, trees, "parent_id NULLS LAST, score")
        return _render_branches(turns.where("copy = 1"), template)

    tree_sizes = rows.groupBy("conv_id").count()
    large_conv_ids, num_large = materialize_with_count(
        tree_sizes.where(f"count > {SMALL_TREE}").select("conv_id")
    )
    if num_large == 0:
        return format_small_trees(rows, path)
    small_branches = format_small_trees(
        *(
            lookup_join(df, large_conv_ids, "conv_id", "left_anti")
            for df in (rows, path)
        )
    )
    rows, path = (
        lookup_join(df, large_conv_ids, "conv_id", "left_semi") for df in (rows, path)
    )
    texts = least_rows(rows, _MESSAGE_KEY, ["parent_id", "score", "role", "text"])
    turns = lookup_join(
        path, texts.selectExpr(*_MESSAGE_KEY, "role", "text", "1 AS copy"), _MESSAGE_KEY
    )
    return small_branches.union(
        _render_branches(turns.repartition("conv_id", "rank"), template)
    )


def format_log(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Like `format_branches`, but for a flat log where each turn replies to the previous one.

    The log has `conv_id`, an integer `turn`, `role` and `text`. Every row with a non-null `conv_id`
    is a turn, including duplicates. Null turns sort last, and ties are broken by role, then text.
    A null role or text is treated as empty. Nothing is truncated, and other columns are ignored.
    """
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(turn, {_MAX_TURN}L) AS message_id",
        "turn IS NULL AS no_turn",
        "role IS NULL AS no_role",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    parent_expr = (
        "lag(message_id) OVER (PARTITION BY conv_id ORDER BY message_id) AS above"
    )
    edges = (
        rows.select(*_MESSAGE_KEY)
        .distinct()
        .selectExpr("*", parent_expr, "0D AS score")
    )
    path = _select_top_branches(edges, keep=1)
    return _render_branches(
        _join_message_texts(path, rows, "no_turn, no_role"), template
    )


def _select_top_branches(edges: DataFrame, keep: int | None) -> DataFrame:
    """Return the messages on the top-ranked branches, with their `position` and branch metadata.

    `edges` has one row per message, with its `score` and its parent id in `above` (null for roots).
    """
    resolved, jump_tables = _compute_root_paths(edges)
    leaves = resolved
    if jump_tables:
        parents = jump_tables[0].selectExpr("conv_id", "above AS message_id").distinct()
        leaves = resolved.join(parents, _MESSAGE_KEY, "left_anti")
    rank_window = (
        "PARTITION BY conv_id ORDER BY total / steps DESC, steps DESC, message_id"
    )
    ranked = leaves.selectExpr(
        *_MESSAGE_KEY,
        "steps - 1 AS position",
        f"row_number() OVER ({rank_window}) AS rank",
        "message_id AS leaf_id",
        "total / steps AS score",
    )
    # Filtering on rank lets each task prune to its local top leaves before the shuffle.
    top_leaves = ranked if keep is None else ranked.where(f"rank <= {keep}")
    return _add_ancestors(materialize(top_leaves), jump_tables)


def _compute_root_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return messages reachable from a root, with path length (`steps`) and `total` score.

    Also returns the jump tables: table k maps each message to its 2^k-th ancestor (`above`), if any.
    """
    initial_paths = edges.selectExpr(
        *_MESSAGE_KEY, "above", "1L AS steps", "score AS total"
    )
    paths, num_pending = materialize_with_count(initial_paths, "above IS NOT NULL")
    resolved = paths.where("above IS NULL")
    jump_tables = []
    prev_num_pending = None
    # Stop if an iteration resolves nothing: the remaining messages all lead into cycles.
    while num_pending not in (0, prev_num_pending):
        pending = paths.where("above IS NOT NULL")
        jump_tables.append(pending.select(*_MESSAGE_KEY, "above"))
        ancestor_paths = pending.union(resolved).selectExpr(
            *_MESSAGE_KEY, "struct(above, steps, total) AS up"
        )
        joined = lookup_join(
            pending,
            ancestor_paths,
            {"conv_id": "conv_id", "above": "message_id"},
            "inner",
        )
        extended_paths = joined.selectExpr(
            *_MESSAGE_KEY,
            "up.above",
            "steps + up.steps AS steps",
            "total + up.total AS total",
        )
        prev_num_pending = num_pending
        paths, num_pending = materialize_with_count(extended_paths, "above IS NOT NULL")
        resolved = resolved.union(paths.where("above IS NULL"))
    return resolved, jump_tables


def _add_ancestors(path: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Add all ancestors of the leaves in `path` using binary lifting.

    Each distance is a unique sum of distinct powers of two, so each ancestor is added once per leaf.
    """
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        descendants = path.where(f"position >= {1 << level}")
        ancestors = lookup_join(
            descendants, jump_table, _MESSAGE_KEY, "inner"
        ).selectExpr(
            "* EXCEPT (message_id, position, above)",
            "above AS message_id",
            f"position - {1 << level} AS position",
        )
        path = path.unionByName(materialize(ancestors))
    return path


def _join_message_texts(path: DataFrame, rows: DataFrame, order_by: str) -> DataFrame:
    """Return each row once per branch containing its message, partitioned by conversation.

    `copy` numbers a message's duplicate rows by `order_by`, role and text. This uses a union and a
    window because a join would partition texts by message, forcing another shuffle by conversation.
    """
    branch_positions = path.selectExpr(
        *_MESSAGE_KEY, "struct(position, rank, leaf_id, score) AS place"
    )
    message_window = f"PARTITION BY conv_id, message_id ORDER BY text IS NULL, {order_by}, role, text"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        rows.unionByName(branch_positions, allowMissingColumns=True)
        .repartition("conv_id")
        .selectExpr(
            "*",
            f"row_number() OVER ({message_window}) AS copy",
            f"collect_list(place) OVER ({message_window} {unbounded_frame}) AS places",
        )
        .where("text IS NOT NULL")
        .selectExpr("conv_id", "role", "text", "copy", "inline(places)")
    )


def _render_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render one row per branch. Expects each branch's turns to already be in one partition."""
    turn_expr = f"concat({template.header('role')}, said, {literal(template.end)})"
    running_window = (
        "PARTITION BY conv_id, rank ORDER BY position, copy ROWS UNBOUNDED PRECEDING"
    )
    content_end = f"sum(length(turn)) OVER ({running_window}) - {len(template.end)}"
    loss_span = f"IF(role = 'assistant', {span('said_end - n_said', 'said_end')}, NULL)"
    return (
        turns.selectExpr("*", f"{template.escape('text')} AS said")
        .selectExpr("*", f"{turn_expr} AS turn", "length(said) AS n_said")
        .selectExpr("*", f"{content_end} AS said_end")
        .groupBy("conv_id", "rank", "leaf_id", "score")
        .agg(
            *exprs(
                "concat_ws('', sort_array(collect_list(struct(said_end, turn))).turn) AS formatted",
                f"sort_array(collect_list({loss_span})) AS loss_mask",
            )
        )
    )
