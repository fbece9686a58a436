"""Exact co-occurrence counts that avoid generating all pairs within large groups."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitebook.functions.sql import all_not_null, exprs
from sitebook.operators.joins import lookup_join, sharded_join
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.sources.scratch import materialize, materialize_with_metrics

# Groups up to this size are cheap to expand into all pairs, as the fan-out per member is bounded.
SMALL_GROUP = 32
# Members of more large groups than this are high-degree: too many group pairs to enumerate.
FEW_GROUPS = 16
# Target input rows per pairing task. AQE would size tasks by their input, not the pairs they emit.
ROWS_PER_TASK = 200_000


def find_frequent_pairs(memberships: DataFrame, at_least: int) -> DataFrame:
    """Return member pairs that share `at_least` groups, given rows of `member` and `group`.

    The output contains `member_a` < `member_b`, their group counts `groups_a` and `groups_b`, and
    `shared`. Small groups are expanded into all pairs. Large groups only contribute the pairs that
    `large_group_candidates` cannot prune, and are then looked up for every candidate pair.
    Duplicate rows count once, and rows containing a null are ignored.
    """
    if at_least < 1:
        raise ValueError("at_least must be positive")
    small, large = _split_by_group_size(
        memberships.where(all_not_null("member", "group"))
    )
    frequent_members, metrics = materialize_with_metrics(
        _find_frequent_members(small, large, at_least),
        small_rows="coalesce(sum(rows - who.large), 0)",
        most_large="coalesce(max(who.large), 0)",
    )
    raw_pairs = _small_group_meetings(
        lookup_join(small, frequent_members, "member", "inner"), metrics["small_rows"]
    )
    raw_pairs = raw_pairs.selectExpr("a", "b", "1 AS in_small")
    if metrics["most_large"] >= at_least:
        eligible = frequent_members.where(f"who.large >= {at_least}")
        # Take the id from `who` so the large side's shuffle carries it only as the join key.
        eligible_large = lookup_join(large, eligible, "member", "inner").withColumn(
            "member", col("who.member")
        )
        candidates = large_group_candidates(eligible_large, at_least)
        self_pairs = eligible.select("who", "who")
        raw_pairs = raw_pairs.union(
            candidates.union(self_pairs).selectExpr("a", "b", "0")
        )
    pairs = materialize(
        raw_pairs.groupBy(
            *exprs("a.member AS fewer", "a.large AS large", "b.member AS more")
        )
        .agg(*exprs("sum(in_small) AS shared"))
        .where(f"shared + large >= {at_least}")
    )
    frequent_pairs = (
        _add_large_group_counts(
            pairs.where("fewer != more"), large.select("member", "group")
        )
        .where(f"shared >= {at_least}")
        .selectExpr(
            "least(fewer, more) AS member_a",
            "greatest(fewer, more) AS member_b",
            "shared",
        )
    )
    # Self-pairs give each member's group count. Join these totals last, because the raw pairs
    # far outnumber those that remain after filtering.
    totals = pairs.where("fewer = more").selectExpr("fewer", "shared + large")
    for member_col, count_col in (("member_a", "groups_a"), ("member_b", "groups_b")):
        frequent_pairs = lookup_join(
            frequent_pairs, totals.toDF(member_col, count_col), member_col, "inner"
        )
    return frequent_pairs.select(
        "member_a", "member_b", "groups_a", "groups_b", "shared"
    )


def _split_by_group_size(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into small-group rows, which may have duplicates, and distinct large-group rows.

    Large-group rows include their group's member `count`. Only groups with many rows can be large,
    so only rows that pass a Bloom filter of those groups are shuffled for deduplication.
    """
    is_large = f"count > {SMALL_GROUP}"
    candidate_groups = materialize(
        memberships.groupBy("group").count().where(is_large).select("group")
    )
    candidates, small = split_by_bloom_filter(memberships, candidate_groups)
    candidates = candidates.distinct()
    counted_df = materialize(
        lookup_join(candidates, candidates.groupBy("group").count(), "group", "inner")
    )
    return small.unionByName(
        counted_df.where(f"NOT {is_large}").drop("count")
    ), counted_df.where(is_large)


def _find_frequent_members(
    small: DataFrame, large: DataFrame, at_least: int
) -> DataFrame:
    """Return each `member` with `at_least` `rows`, plus a `who` struct (`large` group count, id).

    Ordering a pair by `who` puts the member with fewer large groups first. `rows` includes
    duplicates, which only admits extra members whose pairs are filtered out later.
    """
    return (
        small.selectExpr("member", "false AS is_large")
        .union(large.selectExpr("member", "true"))
        .groupBy("member")
        .agg(*exprs("count(*) AS rows", "count_if(is_large) AS large"))
        .where(f"rows >= {at_least}")
        .selectExpr("member", "rows", "struct(large, member) AS who")
    )


def _small_group_meetings(small: DataFrame, rows: int) -> DataFrame:
    """Emit each pair `a` <= `b` once per group, from `group` and `who` columns.

    `rows` is the estimated input row count, used to choose the number of partitions.
    """
    num_partitions = max(
        small.sparkSession.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK)
    )
    return (
        small.select("group", "who.*")
        .repartition(num_partitions, "group")
        .groupBy("group")
        .agg(expr("sort_array(collect_set(struct(large, member))) AS members"))
        .selectExpr("members", "posexplode(members) AS (place, b)")
        .selectExpr("explode(slice(members, 1, place + 1)) AS a", "b")
    )


def _add_large_group_counts(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """Increase `shared` by the number of `large` groups containing both `fewer` and `more`."""
    joined_df = lookup_join(
        lookup_join(pairs.where("large > 0"), large, {"fewer": "member"}),
        large.selectExpr("*", "true AS found"),
        {"more": "member", "group": "group"},
    )
    return (
        joined_df.groupBy("fewer", "more")
        .agg(*exprs("max(shared) + count(found) AS shared"))
        .unionByName(pairs.where("large = 0").drop("large"))
    )


def large_group_candidates(large: DataFrame, at_least: int) -> DataFrame:
    """Return a superset of the pairs `a` < `b` that share `at_least` large groups.

    Each member's groups are ranked by descending size. For a qualifying pair, the smallest shared
    group has rank >= `at_least` for both members, and the second smallest has rank >=
    `at_least` - 1 (prefix filtering; Bayardo, Ma and Srikant, 2007). Members are therefore joined
    on pairs of such groups, which is highly selective. High-degree members are joined to the
    others on the smallest group alone.
    """
    large = large.where(f"who.large >= {at_least}")
    # Spark pushes the rank limit below the shuffle, so high-degree members do not cause skew.
    rank_expr = (
        "row_number() OVER (PARTITION BY member ORDER BY count DESC, group) AS rank"
    )
    is_high_degree = f"who.large > {FEW_GROUPS if at_least > 1 else 0}"
    ranked_df, metrics = materialize_with_metrics(
        large.selectExpr("*", rank_expr).where(f"rank <= {max(FEW_GROUPS, at_least)}"),
        busy=f"count_if({is_high_degree})",
    )
    low_degree_df = ranked_df.where(f"NOT {is_high_degree} AND rank >= {at_least - 1}")
    group_pairs = (
        low_degree_df.join(
            low_degree_df.selectExpr("member", "group AS smaller", "rank AS later"),
            "member",
        )
        .where("rank < later")
        .selectExpr("who", "struct(group, smaller) AS group")
    )
    candidates = _join_on_group(group_pairs, group_pairs).where("a < b")
    if metrics["busy"]:
        pruned_df = ranked_df.where(f"rank < {at_least}")
        prefix_df = lookup_join(large, pruned_df, ["member", "group"], "left_anti")
        candidates = candidates.union(
            _join_on_group(prefix_df, prefix_df.where(is_high_degree)).where("a != b")
        )
    return candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _join_on_group(left: DataFrame, right: DataFrame) -> DataFrame:
    return sharded_join(
        _alias_join_side(left, "a"), _alias_join_side(right, "b"), ["group"], "b.member"
    ).drop("group")


def _alias_join_side(rows: DataFrame, name: str) -> DataFrame:
    return rows.selectExpr("group", f"who AS {name}")


def association_rules(
    basket_items: DataFrame, min_count: int, min_support: float
) -> DataFrame:
    """Mine association rules `item_a` -> `item_b`, in both directions, from `basket` and `item`.

    A pair must occur `together` in at least `min_count` baskets and a `min_support` fraction of
    all baskets. The output also contains `confidence` and `lift`. Both items of a frequent pair
    must be frequent themselves, so other items are pruned before pairing. At most
    (mean basket size / `min_support`) items remain, which bounds even the largest basket.
    """
    support = Fraction(str(min_support))
    if support <= 0:
        raise ValueError("min_share must be positive")
    basket_items = materialize(basket_items.distinct())
    num_baskets = basket_items.selectExpr("basket").distinct().count()
    threshold = max(min_count, ceil(support * num_baskets))
    frequent_items = materialize(
        basket_items.groupBy("item").count().where(f"count >= {threshold}")
    )
    pairs = (
        lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, one)")
        .selectExpr("one", "explode(slice(items, 1, place)) AS other")
        .groupBy("one", "other")
        .agg(expr("count(*) AS together"))
        .selectExpr("stack(2, one, other, other, one) AS (item_a, item_b)", "together")
    )
    return (
        pairs.where(f"together >= {threshold}")
        .join(frequent_items.toDF("item_a", "count_a"), "item_a")
        .join(frequent_items.toDF("item_b", "count_b"), "item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "together",
            "together / count_a AS confidence",
            f"together / count_a / (count_b / {num_baskets}) AS lift",
        )
    )
