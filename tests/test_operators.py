"""Test the generic operators against brute-force results, using multi-partition input."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations
from random import Random

import pyarrow as pa
import pytest

from sitebook import Database
from sitebook.operators import cooccurrence
from sitebook.operators.components import connected_components
from sitebook.operators.cooccurrence import find_frequent_pairs
from sitebook.operators.hierarchy import (
    descendant_totals,
    find_cycles,
    resolve_parent_chains,
)
from sitebook.operators.joins import lookup_join, natural_join
from sitebook.operators.medians import exact_medians
from sitebook.operators.ordering import OrderedGroups, number_rows, rank_descending
from sitebook.operators.periods import overlapping_pairs
from sitebook.operators.similarity import find_similar_pairs
from sitebook.session import temporary_settings
from sitebook.sources import scratch
from tests.comparison import sort_rows, collect_sorted
from tests.plans import get_physical_plan, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def frame(spark):
    def create_df(columns: str, rows):
        return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))

    return create_df


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a parent map of chains near iteration boundaries, long cycles and attached subtrees."""
    rng = Random(5)
    node_ids = iter(rng.sample(range(-500, 5000), 1200))
    parent_by_node = {}
    for length in (1, 3, 4, 5, 15, 16, 17, 70):
        for ending in ("top", "broken", "cycle"):
            chain = [next(node_ids) for _ in range(length)]
            last_parent = {"top": None, "broken": 9999, "cycle": chain[0]}[ending]
            parent_by_node.update(zip(chain, [*chain[1:], last_parent]))
    for _ in range(300):
        parent_by_node[next(node_ids)] = rng.choice(list(parent_by_node))
    return parent_by_node


def get_ancestor_chain(node: int, parents: dict) -> list[int]:
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_resolve_parent_chains(frame, parents):
    expected = []
    for node, parent in parents.items():
        chain = get_ancestor_chain(node, parents)
        last_parent = parents[chain[-1]]
        ending = (
            "top"
            if last_parent is None
            else "cycle" if last_parent in parents else "broken"
        )
        root_and_depth = (
            (None, None) if ending == "cycle" else (chain[-1], len(chain) - 1)
        )
        expected.append((node, parent, ending, *root_and_depth))
    assert collect_sorted(
        resolve_parent_chains(frame("node parent", parents.items()))
    ) == sort_rows(expected)


def test_single_long_broken_chain_is_not_reported_as_cycle(frame):
    chains_df = resolve_parent_chains(
        frame("node parent", [(n, n + 1) for n in range(20)])
    )
    assert {row.ending for row in chains_df.collect()} == {"broken"}


def test_find_cycles(frame, parents):
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    expected = [
        (node, min(chain))
        for node, chain in chains.items()
        if parents[chain[-1]] == node
    ]
    assert collect_sorted(find_cycles(frame("node parent", parents.items()))) == sorted(
        expected
    )


def test_descendant_totals(frame, parents):
    expected_totals = Counter()
    for node in parents:
        expected_totals.update(
            dict.fromkeys(get_ancestor_chain(node, parents)[1:], node)
        )
    edges_df = frame(
        "node parent weight", [(node, parent, node) for node, parent in parents.items()]
    )
    totals_df = descendant_totals(edges_df, ["weight"]).select("node", "weight_below")
    assert collect_sorted(totals_df) == sorted(
        (node, expected_totals[node]) for node in parents
    )


def test_connected_components(frame):
    rng = Random(6)
    nodes = rng.sample(range(1000), 400)
    groups = [nodes[:200], nodes[200:203], nodes[203:205]]
    edges = [pair for group in groups for pair in zip(group, group[1:])]
    groups.append(nodes[205:])
    edges += [(node, max(groups[-1])) for node in groups[-1]]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted(connected_components(frame("a b", edges))) == sorted(expected)


def test_row_numbers_and_ranks(frame):
    rng = Random(7)
    rows = [(key, rng.choice([0, 0, key])) for key in rng.sample(range(10**6), 300)]
    numbered_df = number_rows(
        frame("key value", rows).repartition(5), ["key"], "number", first=2**40
    )
    assert collect_sorted(numbered_df) == [
        (*row, 2**40 + n) for n, row in enumerate(sorted(rows))
    ]
    ranked_df = rank_descending(frame("key value", rows), "value", "key", "rank")
    assert collect_sorted(ranked_df) == [
        (k, v, 1 + sum(w > v for _, w in rows)) for k, v in sorted(rows)
    ]


def test_running_sum_and_previous_row_span_blocks_of_skewed_group(frame):
    groups = {None: range(5), 1: range(5, 300), 2: range(300, 310)}
    rows = [(group, step) for group, steps in groups.items() for step in steps]
    ordered = OrderedGroups.of(frame("grp step", rows), ["grp"], ["step"])
    assert ordered.blocks.where("grp = 1").select("_block").distinct().count() == 3
    windowed = ordered.with_running_sums(total="step").with_previous(
        "seen", where="step % 290 = 7"
    )
    assert collect_sorted(
        windowed.rows.select("grp", "step", "total", "seen.step")
    ) == sort_rows(
        (
            group,
            step,
            total,
            max((s for s in steps if s < step and s % 290 == 7), default=None),
        )
        for group, steps in groups.items()
        for step, total in zip(steps, accumulate(steps))
    )


def test_exact_medians(frame):
    rng = Random(8)
    groups = {
        "one": [5.0],
        "far apart": [1e-9, 1e9],
        "tied": [2.0] * 50 + [3.0] * 50,
        "one bucket": [1 + rng.random() * 1e-6 for _ in range(400)],
        "spread": [rng.lognormvariate(0, 1) for _ in range(301)],
    }
    df = frame(
        "grp value", [(group, v) for group, values in groups.items() for v in values]
    )
    expected = sorted(
        (group, statistics.median(values)) for group, values in groups.items()
    )
    assert collect_sorted(exact_medians(df, ["grp"], "value")) == expected


def test_find_similar_pairs(frame, monkeypatch):
    monkeypatch.setattr("sitebook.operators.similarity.SHARD_SIZE", 2)
    rng = Random(9)
    texts = []
    for length in (0, 1, 2, 4, 5, 6, 7, 11, 13, 40):
        base = rng.choices("abč😀", k=length)
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(text))
                text[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
            texts.append("".join(text))
    rows = [(n, n % 10 == 0, text) for n, text in enumerate(texts)]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 2
    ]
    assert collect_sorted(find_similar_pairs(frame("id block text", rows))) == expected


@pytest.mark.parametrize(("at_least", "few_groups"), [(1, 16), (2, 3), (3, 3), (3, 16)])
def test_frequent_pairs_with_large_groups(frame, monkeypatch, at_least, few_groups):
    monkeypatch.setattr(cooccurrence, "FEW_GROUPS", few_groups)
    monkeypatch.setattr("sitebook.operators.joins.SHARD_SIZE", 8)
    rng = Random(10)
    groups_by_member = defaultdict(set)
    for group, size in enumerate([110, 90, 60, 60, 40, *([6] * 60)]):
        for member in rng.sample(range(120), size):
            groups_by_member[member].add(group)
    rows = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    expected = [
        (a, b, len(groups_by_member[a]), len(groups_by_member[b]), shared_count)
        for a, b in combinations(sorted(groups_by_member), 2)
        if (shared_count := len(groups_by_member[a] & groups_by_member[b])) >= at_least
    ]
    memberships_df = frame("member group", rows + rows[:50])
    assert collect_sorted(find_frequent_pairs(memberships_df, at_least)) == expected


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_ignore_nulls_and_duplicates(frame, monkeypatch, at_least):
    monkeypatch.setattr(cooccurrence, "SMALL_GROUP", 4)
    # Groups 1-3 are large. Members 1 and 2 belong only to those; member 7 has many rows but one group.
    groups_by_member = {
        1: {1, 2, 3},
        2: {1, 2, 3},
        3: {1, 2, 3, 4},
        4: {1, 2, 4, 5, 6},
        7: {6},
    }
    groups_by_member |= {5: {1, 2, 3}, 6: {3, 5, 6}, -8: {4, 5, 6}}
    rows = [
        (member, group)
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    rows += [(7, 6), (4, 5), (1, 1), (None, None)] * 9
    rows += [(None, group) for group in range(1, 7)] + [
        (member, None) for member in groups_by_member
    ]
    assert collect_sorted(
        find_frequent_pairs(frame("member group", rows), at_least)
    ) == [
        (a, b, len(groups_by_member[a]), len(groups_by_member[b]), shared_count)
        for a, b in combinations(sorted(groups_by_member), 2)
        if (shared_count := len(groups_by_member[a] & groups_by_member[b])) >= at_least
    ]


def test_frequent_pairs_with_empty_input(frame):
    assert (
        collect_sorted(find_frequent_pairs(frame("member group", [(1, 1)]).limit(0), 1))
        == []
    )


def test_small_group_rows_are_shuffled_only_by_member_and_by_group(spark, monkeypatch):
    written_dfs = []
    original_write = scratch.write_parquet

    def spy_write(df, *args, **kwargs):
        written_dfs.append(df)
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "write_parquet", spy_write)
    range_df = spark.range(0, 1000, numPartitions=2)
    pairs_df = find_frequent_pairs(
        range_df.selectExpr("id % 50 AS member", "id DIV 5 AS group"), 3
    )
    assert [row[2:] for row in collect_sorted(pairs_df)] == [(20, 20, 20)] * 100
    # In addition to the input rows, one count is shuffled for each of the 200 groups.
    assert (
        sum(count_shuffled_rows(df, "group") for df in [*written_dfs, pairs_df])
        <= 2 * 1000 + 200
    )


def test_pair_generation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ROWS_PER_TASK", 10)
    partition_counts = []
    original_pairs = cooccurrence._small_group_meetings

    def spy_pairs(*args):
        pairs_df = original_pairs(*args)
        partition_counts.append(pairs_df.rdd.getNumPartitions())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "_small_group_meetings", spy_pairs)
    cores = spark.sparkContext.defaultParallelism
    find_frequent_pairs(
        spark.range(30 * cores).selectExpr("id % 5 member", "id DIV 5 group"), 3
    )
    assert partition_counts == [3 * cores]


def test_natural_join(frame):
    left = frame("ID city", [(1, "Brno"), (2, ""), (3, None)])
    right = frame("City id size", [("Brno", 1, 5), ("", 2, 6), (None, 3, 7)])
    assert collect_sorted(
        natural_join(left, right, frame("size label", [(5, "five")]))
    ) == [(1, "Brno", 5, "five")]
    left_joined_df = natural_join(left, right, how="left")
    assert left_joined_df.columns == ["ID", "city", "size"]
    assert collect_sorted(left_joined_df) == [
        (1, "Brno", 5),
        (2, "", None),
        (3, None, None),
    ]
    with pytest.raises(ValueError, match="share no column name"):
        natural_join(left, frame("other", [(1,)]))


def test_lookup_join_uses_skew_join_between_aggregations(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    range_df = spark.range(0, 30_000, numPartitions=8)
    skewed_df = range_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS v")
    with temporary_settings(spark, skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        joined_df = lookup_join(joined_df, skewed_df.groupBy("key").min("v"), "key")
        result_df = joined_df.groupBy("key").max("v", "count", "min(v)")
        assert len(result_df.collect()) == 20_001
    assert get_physical_plan(result_df).count("SortMergeJoin(skew=true)") == 2


def test_members_of_few_large_groups_are_joined_on_group_pairs(frame, monkeypatch):
    rng = Random(11)
    candidate_counts = []
    original_candidates = cooccurrence.large_group_candidates
    group_triples = [tuple(sorted(rng.sample(range(60), 3))) for _ in range(8000)]

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(cooccurrence, "large_group_candidates", spy_candidates)
    rows = [
        (member, group)
        for member, groups in enumerate(group_triples)
        for group in groups
    ]
    pairs = collect_sorted(find_frequent_pairs(frame("member group", rows), 3))
    assert all(group_triples[a] == group_triples[b] for a, b, *_ in pairs)
    assert (
        len(set(pairs))
        == len(pairs)
        == sum(n * (n - 1) // 2 for n in Counter(group_triples).values())
    )
    assert candidate_counts[0] < 50_000


def test_overlapping_pairs_splits_hot_key_across_partitions(frame, monkeypatch):
    monkeypatch.setattr("sitebook.operators.joins.SHARD_SIZE", 8)
    rng = Random(12)
    intervals = [
        sorted(date(2024, 3, rng.randint(1, 31)) for _ in range(2)) for _ in range(120)
    ]
    rows = [(1, label, start, end) for label, (start, end) in enumerate(intervals)]
    pairs_df = overlapping_pairs(
        frame("who label date_from date_to", rows), "who", "label"
    )
    actual = collect_sorted(pairs_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:-1] for row in actual] == [
        (1, a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert len({row[-1] for row in actual}) == 3


def test_small_and_large_table_deduplication_strategies_agree(
    spark, hostile_dir, monkeypatch
):
    db = Database(spark, hostile_dir)
    sort_based_rows = collect_sorted(db.records("payslip"))
    monkeypatch.setattr("sitebook.sources.database.LARGE_TABLE_BYTES", 0)
    assert collect_sorted(db.records("payslip")) == sort_based_rows
