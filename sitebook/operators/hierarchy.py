"""Traversals of parent-child hierarchies of any depth, including those with cycles.

All traversals use pointer jumping: each iteration joins a node's furthest known ancestor to that
ancestor's own state, which multiplies the distance covered. A chain of a million nodes takes ten
iterations, each with only a few rows per node, so the transitive closure is never built.

`parents_df` always has one row per `node` with its `parent`, which may be null or dangling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize, materialize_with_metrics

# Joins per iteration. Three joins quadruple the distance, halving the number of materializations.
JUMPS = 3


def resolve_parent_chains(parents_df: DataFrame) -> DataFrame:
    """Find where each node's parent chain ends: `node`, `parent`, `ending`, `last` and `steps`.

    `ending` is 'top' if the `last` node has no parent, 'broken' if its parent is not a node, and
    'cycle' if the chain never terminates; `last` and `steps` are then null.
    """
    chains_df = materialize(
        parents_df.selectExpr(
            "node",
            "parent",
            "node AS last",
            "0L AS steps",
            "parent AS next",
            "IF(parent IS NULL, 'top', NULL) AS ending",
        )
    )
    distance = 1
    while True:
        chains_df, metrics = materialize_with_metrics(
            _extend_chains(chains_df),
            unfinished="count_if(ending IS NULL)",
            longest="coalesce(max(IF(ending IS NULL, NULL, steps)), 0)",
        )
        distance *= JUMPS + 1
        # An unresolved acyclic chain would contain a resolved one close to `distance` in length.
        if metrics["unfinished"] == 0 or metrics["longest"] < distance - 2:
            break
    return chains_df.selectExpr(
        "node",
        "parent",
        "coalesce(ending, 'cycle') AS ending",
        "IF(ending IS NULL, NULL, last) AS last",
        "IF(ending IS NULL, NULL, steps) AS steps",
    )


def _extend_chains(chains_df: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the known chains that follow it."""
    successors_df = chains_df.selectExpr(
        "node AS next", "struct(last, steps, next, ending) AS onward"
    )
    extended_df = chains_df.where("ending IS NULL")
    for _ in range(JUMPS):
        extended_df = extended_df.join(successors_df, "next", "left").selectExpr(
            "node",
            "parent",
            "coalesce(onward.last, last) AS last",
            "steps + coalesce(onward.steps + 1, 0) AS steps",
            "onward.next AS next",
            "coalesce(ending, IF(onward IS NULL, 'broken', onward.ending)) AS ending",
        )
    return extended_df.unionByName(chains_df.where("ending IS NOT NULL"))


def find_nodes_reaching_root(edges_df: DataFrame) -> DataFrame:
    """Return the nodes with a path to a null parent. A `node` may have a few parents.

    The graph must be acyclic. Each iteration contracts every non-branching path, of any length,
    to a single edge and prunes dead ends, which leaves fewer branches for the next iteration.
    """
    while True:
        nodes_df, metrics = materialize_with_metrics(
            edges_df.groupBy("node").agg(
                *exprs(
                    "bool_or(parent IS NULL) AS top", "collect_set(parent) AS parents"
                )
            ),
            forks="count_if(NOT top AND size(parents) > 1)",
        )
        single_parent_expr = "IF(top OR size(parents) > 1, NULL, parents[0]) AS parent"
        chain_ends_df = lookup_join(
            resolve_parent_chains(
                nodes_df.selectExpr("node", single_parent_expr)
            ).select("node", "last"),
            nodes_df.selectExpr("node AS last", "IF(top, NULL, node) AS end"),
            "last",
            "inner",
        )
        if metrics["forks"] == 0:
            return chain_ends_df.select("node")
        non_root_edges_df = nodes_df.where("NOT top").selectExpr(
            "node", "explode(parents) AS parent"
        )
        edges_df = (
            lookup_join(non_root_edges_df, chain_ends_df, {"parent": "node"}, "inner")
            .selectExpr("node", "end AS parent")
            .union(nodes_df.where("top").selectExpr("node", "NULL"))
        )


def find_nodes_and_ancestors(
    start_nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return each `node` that is a start node or an ancestor of one. Allows multiple parents.

    Pointer jumping follows each node's minimum parent id. Any parent this misses starts another
    traversal, so the number of traversals depends on branching, not on depth.
    """
    edges_df = materialize(edges_df.where("node IS NOT NULL").distinct())
    state_df = edges_df.groupBy("node").agg(
        *exprs("min(parent) AS next", "false AS reached")
    )
    previous_count = 0
    while True:
        marked_df, reached_count = _mark_reached(state_df, start_nodes_df)
        if reached_count == previous_count:
            return marked_df.where("reached").select("node")
        min_parents_df = marked_df.drop("reached")
        while reached_count > previous_count:
            previous_count = reached_count
            marked_df, reached_count = _mark_reached(*_jump_pointers(marked_df))
        state_df = min_parents_df.join(marked_df.drop("next"), "node")
        start_nodes_df = lookup_join(
            edges_df, marked_df.where("reached"), "node", "left_semi"
        ).select("parent")


def _mark_reached(state_df: DataFrame, nodes_df: DataFrame) -> tuple[DataFrame, int]:
    """Mark the given nodes as `reached`. Return the new state and the total reached count."""
    flags_df = nodes_df.toDF("node").distinct().selectExpr("*", "true AS named")
    joined_df = state_df.join(flags_df, "node", "left")
    new_state_df, metrics = materialize_with_metrics(
        joined_df.selectExpr("node", "next", "reached OR named IS TRUE AS reached"),
        size="count_if(reached)",
    )
    return new_state_df, metrics["size"]


def _jump_pointers(state_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Advance the pointers. Return the new state and the nodes visited from reached nodes."""
    hops_df = state_df.selectExpr("*", "array() AS passed")
    for _ in range(JUMPS):
        hops_df = lookup_join(
            hops_df, state_df.selectExpr("node", "next AS onward"), {"next": "node"}
        )
        hops_df = hops_df.selectExpr(
            "node", "reached", "onward next", "passed || array(next) passed"
        )
    return hops_df.drop("passed"), hops_df.where("reached").selectExpr(
        "explode(passed)"
    )


def find_cycles(parents_df: DataFrame) -> DataFrame:
    """Return each `node` that is its own ancestor, with the minimum id on its cycle as `cycle`."""
    propagated_df = _propagate_to_ancestors(parents_df, weights=[])
    return propagated_df.where("reached").selectExpr("node", "lowest AS cycle")


def descendant_totals(parents_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add `<weight>_below`: the sum of each weight over a node's descendants, excluding itself.

    Each descendant counts once. Every node in or below a cycle is a descendant of all its members.
    """
    parents_df = materialize(parents_df)
    propagated_df = _propagate_to_ancestors(parents_df, weights)
    sum_exprs = [f"sum({weight}) AS {weight}" for weight in weights]
    weights_struct = f"struct({', '.join(weights)})"
    nodes_df = parents_df.join(
        propagated_df.selectExpr(
            "node",
            "up",
            "IF(reached, lowest, NULL) AS cycle",
            f"{weights_struct} AS _subtree",
        ),
        "node",
    )
    cycle_members_df = propagated_df.where("reached").selectExpr(
        "node AS up", "lowest AS cycle"
    )
    cycle_totals_df = (
        nodes_df.where("up IS NOT NULL")
        .groupBy("up")
        .agg(*exprs(*sum_exprs))
        .join(cycle_members_df, "up")
        .groupBy("cycle")
        .agg(*exprs(f"struct({', '.join(sum_exprs)}) AS _component"))
    )
    return lookup_join(nodes_df, cycle_totals_df, "cycle").selectExpr(
        *parents_df.columns,
        *(
            f"coalesce(_component.{w}, _subtree.{w}) - {w} AS {w}_below"
            for w in weights
        ),
    )


def _propagate_to_ancestors(parents_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Propagate weights upward by pointer jumping until only cycle members are still `reached`.

    At distance d, `up` is a node's d-th ancestor, `lowest` is the minimum id of the d nodes before
    that ancestor, and each weight is the sum over the node and its descendants less than d away.
    On convergence, the weights of nodes outside cycles are the totals of their whole subtrees.
    """
    state_df = materialize(
        parents_df.selectExpr("node", "parent AS up", "node AS lowest", *weights)
    )
    previous_count = None
    while True:
        state_df, metrics = materialize_with_metrics(
            _propagate_once(state_df, weights),
            reached="count_if(reached)",
            lowered="count_if(reached AND lowered)",
        )
        if metrics["reached"] in (0, previous_count) and metrics["lowered"] == 0:
            return state_df
        previous_count = metrics["reached"]


def _propagate_once(state_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add each node's weights to the ancestors it jumps through, and flag its destination."""
    ancestors_df = state_df.selectExpr("node AS up", "struct(up, lowest) AS onward")
    initial_df = state_df.selectExpr(
        "node", "up", "lowest", "false AS lowered", "array(node) AS path", *weights
    )
    jumped_df = initial_df.where("up IS NOT NULL")
    for _ in range(JUMPS):
        jumped_df = jumped_df.join(ancestors_df, "up", "left").selectExpr(
            "node",
            "onward.up AS up",
            "least(lowest, onward.lowest) AS lowest",
            "lowered OR (onward.lowest < lowest) IS TRUE AS lowered",
            "array_append(path, up) AS path",
            *weights,
        )
    last_jump = JUMPS + 1
    return (
        jumped_df.unionByName(initial_df.where("up IS NULL"))
        .selectExpr(
            "posexplode(array_append(path, up)) AS (jump, node)",
            "up",
            "lowest",
            "lowered",
            *weights,
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *exprs(
                *(
                    f"max(IF(jump = 0, {c}, NULL)) AS {c}"
                    for c in ("up", "lowest", "lowered")
                ),
                f"max(jump) = {last_jump} AS reached",
                # Sums grow without bound on a cycle. They are unused there, so overflow is safe.
                *(
                    f"try_sum(IF(jump < {last_jump}, {w}, NULL)) AS {w}"
                    for w in weights
                ),
            )
        )
    )
