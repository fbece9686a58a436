"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.hierarchy import resolve_parent_chains
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given edges (`a`, `b`).

    The minimum nodes themselves are omitted. Each iteration links every node to its minimum
    smaller neighbour, contracts the resulting trees into their roots, and continues on the
    contracted graph. The node count at least halves every two iterations, whatever the path length.
    """
    root_mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.where("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct(),
            remaining="count(*)",
        )
        if metrics["remaining"] == 0:
            break
        root_mappings.append(_find_roots(edges))
        edges = relabel(relabel(edges, "a", root_mappings[-1]), "b", root_mappings[-1])
    if not root_mappings:
        return edges.selectExpr("a AS node", "b AS component")
    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        labels = materialize(relabel(mapping, "component", labels).unionByName(labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unlabelled nodes unchanged."""
    labelled_df = lookup_join(
        df, labels.selectExpr("node", "component AS _label"), {column: "node"}
    )
    return labelled_df.selectExpr(
        *(f"coalesce(_label, {c}) AS {c}" if c == column else c for c in df.columns)
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the root reached by following minimum smaller neighbours."""
    parents_df = (
        edges.selectExpr("stack(2, a, b, b, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(*exprs("min(parent) AS parent"))
    )
    return (
        resolve_parent_chains(parents_df)
        .where("steps > 0")
        .selectExpr("node", "last AS component")
    )
