"""Detect and merge duplicate client records."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs
from sitebook.functions.text import ascii_lower, empty_to_null, trim_and_lower
from sitebook.model import FIRM_CLIENT, JOB_ORDER
from sitebook.operators.components import connected_components, relabel
from sitebook.operators.joins import lookup_join
from sitebook.operators.similarity import find_similar_pairs
from sitebook.plans.changes.deletions import rewrite_with_tombstones
from sitebook.sources.database import Database
from sitebook.sources.rewrites import matching, rewrite_affected_files
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize

# The length of a phone number without its country code.
PHONE_DIGITS = 9


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of clients at the same address whose full names are within edit distance 2.

    Matching ignores case and leading or trailing spaces, but is accent-sensitive.
    """
    clients = _prepare_match_candidates(Database(spark, data_dir)["firm_client"])
    return find_similar_pairs(clients).toDF("client_a", "client_b", "distance")


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients that share an email or phone number, directly or transitively.

    A cluster is identified by its lowest client id. Each contact value is represented by the lowest
    client id that has it, and each client adds an edge between the representatives of its email and
    phone. A placeholder value shared by millions of clients is thus one node rather than a clique.
    """
    clients = Database(spark, data_dir)["firm_client"]
    clients = materialize(clients.selectExpr("client_id", *_normalized_contact_keys()))
    edges = clients
    for contact in ("email", "phone"):
        representatives = clients.groupBy(contact).agg(
            *exprs(f"min(client_id) AS first_with_{contact}")
        )
        edges = lookup_join(edges, representatives, contact)
    edges = materialize(
        edges.selectExpr(
            "client_id",
            "coalesce(first_with_email, client_id) AS a",
            "coalesce(first_with_phone, client_id) AS b",
        )
    )
    members = relabel(edges, "a", connected_components(edges)).selectExpr(
        "client_id", "a AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        *exprs("count(*) AS cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id", "inner")


def consolidate_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate clients into the record with the lowest id, and reassign their orders to it.

    Records match if `similar_clients` pairs them and they also share an email or phone number.
    Matching is transitive. The duplicates are kept, with their `survivor_id`, in the partition
    `removed=true` of the dataset "firm_client". Returns each record's order count before and after.
    """
    with Run(
        spark, data_dir, output_dir, "consolidate_clients", [FIRM_CLIENT, JOB_ORDER]
    ) as run:
        clients = run.db["firm_client"]
        orders = run.db["job_order"]
        survivors = run.write(
            "survivors", lambda: connected_components(_build_match_edges(clients))
        ).read()
        duplicate_filter = matching(survivors, {"client_id": "node"})

        def mark_duplicates(df: DataFrame) -> DataFrame:
            self_mapped = df.selectExpr("*", "client_id AS survivor_id")
            relabeled = relabel(self_mapped, "survivor_id", survivors)
            return relabeled.selectExpr("*", "client_id != survivor_id AS removed")

        marked = rewrite_with_tombstones(
            run, FIRM_CLIENT, duplicate_filter, mark_duplicates
        )
        reassigned = rewrite_affected_files(
            run,
            JOB_ORDER,
            duplicate_filter,
            lambda df: relabel(df, "client_id", survivors),
        )
    result = marked.rows("client_id AS survivor_id").select("client_id", "survivor_id")
    for count_column, df in (
        ("orders_before", orders),
        ("orders_after", reassigned.rows()),
    ):
        with_counts = result.join(df.groupBy("client_id").count(), "client_id", "left")
        result = with_counts.selectExpr(
            *result.columns, f"coalesce(count, 0) AS {count_column}"
        )
    return result


def _build_match_edges(clients: DataFrame) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all matching records.

    Records with the same address, contact and name are linked to the one with the lowest id, and
    only that representative is compared with other names. This avoids generating half a million
    pairs from a thousand identical records.
    """
    contacts_expr = "posexplode(array(email, phone)) AS (channel, contact)"
    candidates = materialize(
        _prepare_match_candidates(clients, *_normalized_contact_keys())
        .selectExpr("*", contacts_expr)
        .where("contact IS NOT NULL")
        .selectExpr("id", "struct(block, channel, contact) AS block", "text")
    )
    representatives = candidates.groupBy("block", "text").agg(*exprs("min(id) AS id"))
    exact_matches = lookup_join(
        candidates,
        representatives.withColumnRenamed("id", "b"),
        ["block", "text"],
        "inner",
    )
    return exact_matches.selectExpr("id AS a", "b").union(
        find_similar_pairs(representatives).drop("distance")
    )


def _prepare_match_candidates(clients: DataFrame, *extra_columns: str) -> DataFrame:
    """Return clients with a full name and address, in the schema `find_similar_pairs` expects."""
    is_complete = "first_name != '' AND last_name != '' AND street != '' AND city != ''"
    return clients.where(is_complete).selectExpr(
        "client_id AS id",
        f"struct({trim_and_lower('street')} AS street, {trim_and_lower('city')} AS city) AS block",
        f"{trim_and_lower('first_name')} || ' ' || {trim_and_lower('last_name')} AS text",
        *extra_columns,
    )


def _normalized_contact_keys() -> tuple[str, str]:
    """Return expressions normalizing `email` and `phone`; blank emails and short phones are null."""
    digits = "regexp_replace(phone, '[^0-9]', '')"
    phone_expr = (
        f"IF(length({digits}) >= {PHONE_DIGITS}, right({digits}, {PHONE_DIGITS}), NULL)"
    )
    return (
        f"{ascii_lower(empty_to_null('trim(email)'))} AS email",
        f"{phone_expr} AS phone",
    )
