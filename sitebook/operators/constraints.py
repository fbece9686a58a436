"""Constraint violation checks. Each rule is evaluated independently on the unmodified rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import all_not_null, any_of, exprs
from sitebook.operators.joins import lookup_join, union_all
from sitebook.operators.rules import row_rules
from sitebook.schema import Field, Table
from sitebook.sources.scratch import materialize_with_metrics


def row_key(table: Table) -> str:
    """Return SQL that joins a row's key values with slashes, rendering nulls as empty strings."""
    parts = ", ".join(f"coalesce(CAST({column} AS STRING), '')" for column in table.key)
    return f"concat_ws('/', {parts})"


def find_rule_violations(
    df: DataFrame,
    table: Table,
    kind: str,
    id_expr: str,
    detail_exprs: Callable[[Field], Sequence[str]] = lambda field: (),
) -> DataFrame:
    """Return one row per input row and column that violates a row-level rule of the given kind.

    The output contains `table_name`, `id_expr`, `column_name` and the expressions returned by
    `detail_exprs` for the failing field. All rules are checked in a single scan.
    """
    rules = [rule for rule in row_rules(table) if rule.kind == kind]
    violation_exprs = []
    for rule in rules:
        details = [
            f"'{rule.column}' AS column_name",
            *detail_exprs(table.field(rule.column)),
        ]
        violation_exprs.append(f"IF({rule.broken}, struct({', '.join(details)}), NULL)")
    return (
        df.where(any_of(rule.broken for rule in rules))
        .selectExpr(
            f"'{table.name}' AS table_name",
            id_expr,
            f"inline(array({', '.join(violation_exprs)}))",
        )
        .where("column_name IS NOT NULL")
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return duplicate keys with `row_count` and any `aggregates`, ignoring keys with a null."""
    grouped = df.where(all_not_null(*key)).groupBy(*exprs(*key))
    return grouped.agg(*exprs("count(*) AS row_count", *aggregates)).where(
        "row_count > 1"
    )


def count_key_variants(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `find_duplicate_keys`, but add the number of distinct rows per key as `variants`.

    Full rows are compared only for duplicate keys.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        find_duplicate_keys(df, key), keys="count(*)"
    )
    if metrics["keys"] == 0:
        return duplicate_keys.selectExpr("*", "row_count AS variants")
    return (
        lookup_join(df, duplicate_keys, key, "inner")
        .distinct()
        .groupBy(*exprs(*key, "row_count"))
        .agg(*exprs("count(*) AS variants"))
    )


def find_missing_parents(
    parent_keys: DataFrame, child_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values that are missing from their shared parent table.

    `child_keys` maps each child table's name to a DataFrame of its foreign key column. The output
    contains `table_name`, `column_name`, `missing_id` and the `row_count` of orphaned rows. All
    keys are counted in one aggregation, which avoids a join and combines hot keys map-side.
    """
    sources = [parent_keys, *child_keys.values()]
    tagged_df = union_all(
        ids.selectExpr(f"{ids.columns[0]} AS missing_id", f"{index} AS source")
        for index, ids in enumerate(sources)
    )
    count_exprs = (
        f"count_if(source = {index}) AS in_{index}" for index in range(len(sources))
    )
    stack_args = ", ".join(
        f"'{name}', '{ids.columns[0]}', missing_id, in_{index}"
        for index, (name, ids) in enumerate(child_keys.items(), start=1)
    )
    return (
        tagged_df.where("missing_id IS NOT NULL")
        .groupBy("missing_id")
        .agg(*exprs(*count_exprs))
        .where("in_0 = 0")
        .selectExpr(
            f"stack({len(child_keys)}, {stack_args}) AS (table_name, column_name, missing_id, row_count)"
        )
        .where("row_count > 0")
    )
