"""K-means clustering of compositions by their ingredient shares.

Each ingredient is a separate dimension. The centroids are a table with one row per ingredient, and
each iteration consists of joins and aggregations, so neither the number of ingredients nor the
size of a composition is limited.
"""

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize, materialize_with_metrics

# Number of candidate compositions sampled for each initial centroid.
INIT_TRIALS = 8

# Clustering has converged once an iteration reassigns at most this fraction of the compositions.
# Every iteration reduces the distances, so only rounding error could exhaust the iteration limit.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 1000

# Products of shares are summed as integers, so that row order cannot affect tie-breaking.
_FIXED_POINT_SCALE = 2**52


def cluster_compositions(
    counts_df: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster rows of `id`, `ingredient` and `count`, returning `total` and `cluster` per `id`.

    Identical compositions share a cluster. Raises `RuntimeError` if k-means does not converge.
    """
    counts_df, metrics = materialize_with_metrics(counts_df, size="count(*)")
    if metrics["size"] == 0:
        return counts_df.selectExpr("id", "count AS total", "0 AS cluster")
    totals_df = counts_df.groupBy("id").agg(*exprs("sum(count) AS total"))
    shares_df = materialize(
        lookup_join(counts_df, totals_df, "id").selectExpr(
            "*", "count / total AS share"
        )
    )
    assignments_df = _init_clusters(shares_df, num_clusters, seed)
    sizes = dict(
        assignments_df.groupBy("cluster").count().collect()
    )  # One row per cluster.
    for _ in range(MAX_ITERATIONS):
        nearest_df = _assign_nearest_centroids(shares_df, assignments_df, sizes).join(
            assignments_df.toDF("id", "before"), "id"
        )
        size_exprs = {f"in_{n}": f"count_if(cluster = {n})" for n in sizes}
        result_df, metrics = materialize_with_metrics(
            nearest_df, moved="avg(int(cluster != before))", **size_exprs
        )
        if metrics["moved"] <= CONVERGENCE_TOLERANCE:
            return result_df.drop("before")
        assignments_df = result_df.select("id", "cluster")
        sizes = {n: metrics[f"in_{n}"] for n in sizes if metrics[f"in_{n}"]}
    raise RuntimeError(f"the clusters have not settled after {MAX_ITERATIONS} passes")


def _assign_nearest_centroids(
    shares_df: DataFrame, assignments_df: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute each cluster's centroid and assign each composition to the nearest one."""
    mean_exprs = (
        f"sum(IF(cluster = {n}, share, 0)) / {size} AS in_{n}"
        for n, size in sizes.items()
    )
    centroids_df, squared_norms = materialize_with_metrics(
        lookup_join(shares_df, assignments_df, "id")
        .groupBy("ingredient")
        .agg(*exprs(*mean_exprs)),
        **{f"in_{n}": f"sum(in_{n} * in_{n}) * {_FIXED_POINT_SCALE}" for n in sizes},
    )
    # Squared distances, omitting the composition's squared norm, which is equal for all centroids.
    distances_sql = ", ".join(
        f"({squared_norms[f'in_{n}']!r}D - 2 * {_dot_product_expr(f'in_{n}')}, {n})"
        for n in sizes
    )
    agg_exprs = exprs(
        "max(total) AS total", f"array_min(array({distances_sql})).col2 AS cluster"
    )
    return (
        lookup_join(shares_df, centroids_df, "ingredient").groupBy("id").agg(*agg_exprs)
    )


def _init_clusters(shares_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each `id` an initial `cluster`, using greedy k-means++ on the full dataset.

    Candidates are sampled with probability proportional to their squared distance from the nearest
    existing centroid. The candidate that minimizes the total distance becomes the next centroid.
    """
    squared_norms_df = shares_df.groupBy("id").agg(
        *exprs(f"{_dot_product_expr('share')} AS square")
    )
    sentinel_distance = f"{4 * _FIXED_POINT_SCALE} AS distance"
    assignments_df = materialize(
        squared_norms_df.selectExpr("*", sentinel_distance, "0 AS cluster")
    )
    for cluster in range(num_clusters):
        uniform_expr = (
            f"(shiftrightunsigned(xxhash64(id, {seed}, {cluster}), 11) + 1) / {2**53}"
        )
        ranked_df = assignments_df.where("distance > 0").orderBy(
            *exprs(f"-ln({uniform_expr}) / distance", "id")
        )
        candidates = ranked_df.limit(INIT_TRIALS).collect()
        if not candidates:
            break
        trials = range(len(candidates))
        centroids_df = (
            shares_df.where(shares_df["id"].isin([row.id for row in candidates]))
            .groupBy("ingredient")
            .pivot("id", [row.id for row in candidates])
            .sum("share")
            .toDF("ingredient", *(f"in_{n}" for n in trials))
        )
        matches_by_id = lookup_join(
            shares_df, centroids_df, "ingredient", "inner"
        ).groupBy("id")
        dot_products_df = matches_by_id.agg(
            *exprs(*(f"{_dot_product_expr(f'in_{n}')} AS with_{n}" for n in trials))
        )
        distance_exprs = (
            f"square + {candidates[n].square} - 2 * nvl(with_{n}, 0) AS to_{n}"
            for n in trials
        )
        distances_df, costs = materialize_with_metrics(
            assignments_df.join(dot_products_df, "id", "left").selectExpr(
                *assignments_df.columns, *distance_exprs
            ),
            **{
                f"to_{n}": f"sum(CAST(least(distance, to_{n}) AS DECIMAL(28)))"
                for n in trials
            },
        )
        best_column = min(sorted(costs), key=costs.get)
        assignments_df = distances_df.selectExpr(
            "id",
            "square",
            f"least(distance, {best_column}) AS distance",
            f"IF({best_column} < distance, {cluster}, cluster) AS cluster",
        )
    return assignments_df.select("id", "cluster")


def _dot_product_expr(column: str) -> str:
    """Return an expression for the fixed-point dot product of `share` and `column`."""
    return f"sum(bigint(share * {column} * {_FIXED_POINT_SCALE}))"
