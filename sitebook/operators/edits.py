"""Parse, validate and apply inserts, updates and deletes supplied as text by column name.

A converted edit has a `change_kind`, an array `named` of the columns it supplies, and, for each
column, the typed value and the raw text in `<column>_text`.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from sitebook.functions.conversions import parse_as
from sitebook.functions.sql import exprs
from sitebook.functions.text import ascii_lower
from sitebook.operators.joins import lookup_join
from sitebook.operators.rules import (
    DUPLICATE,
    not_found,
    parent_rules,
    row_rules,
    with_violations,
)
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.schema import Field, Rule, Table

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
IS_INSERT = f"change_kind = '{INSERT}'"
IS_UPDATE = f"change_kind = '{UPDATE}'"
IS_DELETE = f"change_kind = '{DELETE}'"

# The order in which edits are applied.
FEED_ORDER = ("changed_at", "change_id")
FEED_POSITION = f"struct({', '.join(FEED_ORDER)})"

# The metadata that `apply_edits` adds to an unedited row.
DEFAULT_EDIT_METADATA = ("'kept' AS origin", "0L AS edits_applied")


def names(column: str) -> str:
    """Return a predicate for converted edits that supply the column, even if only to clear it."""
    return f"array_contains(named, '{column}')"


def add_supplied_fields(feed_df: DataFrame) -> DataFrame:
    """Add the `named` and `_literals` arrays used by `supplied_text`. Names ignore ASCII case."""
    lower_names = (
        f"transform(supplied.column_name, name -> coalesce({ascii_lower('name')}, ''))"
    )
    return feed_df.selectExpr(
        "*",
        f"coalesce(reverse({lower_names}), array()) AS named",
        "reverse(supplied.literal) AS _literals",
    )


def supplied_text(name_expr: str) -> str:
    """Return an expression for the text supplied for a column.

    The arrays are reversed, so the last entry is used if a column is supplied more than once.
    """
    return f"get(_literals, int(array_position(named, {name_expr})) - 1)"


def convert_feed_rows(feed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Convert rows of the edit feed to typed edits."""
    text_exprs = (
        f"{supplied_text(repr(field.name))} AS {field.name}_text" for field in fields
    )
    text_df = add_supplied_fields(feed_df).selectExpr(
        *feed_df.columns, "named", *text_exprs
    )
    return _parse_text_columns(text_df, fields)


def convert_columns(
    df: DataFrame, table: Table, change_kind: str, passthrough: Sequence[str]
) -> DataFrame:
    """Convert a DataFrame with a subset of a table's columns, in any order, case and type.

    The `passthrough` columns are left unchanged; any other unknown column raises `ValueError`.
    """
    input_columns = {name.lower(): name for name in df.columns}
    unknown_columns = (
        set(input_columns) - set(table.columns) - {name.lower() for name in passthrough}
    )
    if unknown_columns:
        raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}")
    supplied_names = ", ".join(
        f"'{name}'" for name in table.columns if name in input_columns
    )
    text_df = df.selectExpr(
        *(name for name in passthrough if name.lower() not in table.columns),
        f"'{change_kind}' AS change_kind",
        f"CAST(array({supplied_names}) AS ARRAY<STRING>) AS named",
        *(
            f"CAST({input_columns.get(name, 'NULL')} AS STRING) AS {name}_text"
            for name in table.columns
        ),
    )
    date_columns = {name.lower() for name, dtype in df.dtypes if dtype == "date"}
    fields = [
        replace(f, monthly=False) if f.name in date_columns else f for f in table.fields
    ]
    return _parse_text_columns(text_df, fields)


def _parse_text_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{parse_as(f'{f.name}_text', f)} AS {f.name}" for f in fields)
    )


def conversion_failed(column: str) -> str:
    """Return a null-safe predicate that is true when a column's non-empty text failed to parse."""
    return f"({column}_text != '' AND {column} IS NULL) IS TRUE"


def value_rules(
    table: Table, parsed_fields: Sequence[Field] | None = None
) -> list[Rule]:
    """Return the row, type and identity rules for converted edits.

    `parsed_fields` are the fields parsed from text, by default the table's value fields. A column
    that fails to parse violates only its type rule.
    """
    typed_columns = [
        field.name for field in parsed_fields or table.value_fields if not field.is_text
    ]
    identity_column = table.id_column if table.issues_key else None
    rules = [
        Rule("type", column, conversion_failed(column)) for column in typed_columns
    ]
    for rule in row_rules(table):
        if rule.column in typed_columns:
            rule = replace(
                rule, broken=f"({rule.broken}) AND NOT {conversion_failed(rule.column)}"
            )
        if rule.column != identity_column:
            rules.append(rule)
    if identity_column:
        rules.append(
            Rule(
                "identity",
                identity_column,
                f"{IS_INSERT} AND {identity_column} IS NOT NULL",
            )
        )
    return [_restrict_to_set_columns(rule, table) for rule in rules]


def get_valid_edits(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return the converted edits that pass all value rules, without reading any other table."""
    edits_df = convert_feed_rows(feed_df, table.value_fields)
    return with_violations(edits_df, value_rules(table), edits_df.columns).where(
        "violations = ''"
    )


def edit_rules(table: Table) -> list[Rule]:
    """Return the value and foreign key rules for edits. Requires the parents' found flags."""
    return value_rules(table) + foreign_key_rules(table)


def foreign_key_rules(table: Table) -> list[Rule]:
    """Return the foreign key rules for edits.

    They require only an edit's change kind, its foreign keys and their found flags.
    """
    return [_restrict_to_set_columns(rule, table) for rule in parent_rules(table)]


def target_exists_rule(table: Table) -> Rule:
    """Return the rule that updates and deletes target an existing id. Requires its found flag."""
    return Rule(
        "unknown", table.id_column, f"NOT {IS_INSERT} AND {not_found(table.id_column)}"
    )


def key_existence_violations(table: Table, exists: str) -> str:
    """Return the `violations` expression for edits that supply their own key.

    `exists` is a predicate for whether the key already exists. An insert requires a new key, and
    an update or delete requires an existing one.
    """
    return f"""
        CASE WHEN violations != '' THEN violations
             WHEN {IS_INSERT} THEN IF({exists}, '{DUPLICATE}', '')
             ELSE IF({exists}, '', 'unknown:{table.key[-1]}')
        END AS violations"""


def _restrict_to_set_columns(rule: Rule, table: Table) -> Rule:
    """Restrict a rule so that an edit is validated only on its key and the columns it sets."""
    if rule.column in table.key:
        return rule
    return replace(rule, broken=f"{_sets(rule.column, table)} AND ({rule.broken})")


def _sets(column: str, table: Table) -> str:
    """Return a predicate for edits that set the column.

    An insert sets every column. An update sets the columns it supplies, but never an id.
    """
    if table.field(column) in table.value_fields:
        return f"({IS_INSERT} OR {IS_UPDATE} AND {names(column)})"
    return IS_INSERT


def apply_edits(
    target_df: DataFrame,
    edits_df: DataFrame,
    table: Table,
    order_by: Sequence[str] = FEED_ORDER,
    sifted: bool = False,
) -> DataFrame:
    """Merge accepted edits into `target_df`. Inserts must already have their keys.

    Adds `origin` ('kept', 'updated' or 'inserted') and `edits_applied`. Edits are aggregated per
    key, so any number of them may target one row. Target rows are prefiltered with a Bloom filter
    of the edited keys before the join; set `sifted` if the caller has already done this.
    """
    if not sifted:
        candidates_df, unchanged_df = split_by_bloom_filter(
            target_df, edits_df.select(*table.key)
        )
        merged_df = apply_edits(candidates_df, edits_df, table, order_by, sifted=True)
        return merged_df.unionByName(
            unchanged_df.selectExpr(*table.columns, *DEFAULT_EDIT_METADATA)
        )
    order_sql = ", ".join(order_by)
    value_columns = [column for column in table.columns if column not in table.key]
    net_edits_df = edits_df.groupBy(*exprs(*table.key)).agg(
        *exprs(
            "count(*) AS _edits",
            f"max(IF({IS_INSERT}, struct({order_sql}), NULL)) AS _inserted",
            f"max(IF({IS_DELETE}, struct({order_sql}), NULL)) AS _deleted",
            *(
                f"max(IF({_sets(c, table)}, struct({order_sql}, {c} AS value), NULL)) AS _new_{c}"
                for c in value_columns
            ),
        )
    )
    retained_df = (
        lookup_join(target_df, net_edits_df, table.key)
        .where("_deleted IS NULL")
        .selectExpr(
            *(
                (
                    f"IF(_new_{c} IS NULL, {c}, _new_{c}.value) AS {c}"
                    if c in value_columns
                    else c
                )
                for c in table.columns
            ),
            "IF(_edits IS NULL, 'kept', 'updated') AS origin",
            "coalesce(_edits, 0) AS edits_applied",
        )
    )
    inserted_df = net_edits_df.where(
        "_inserted IS NOT NULL AND (_inserted < _deleted) IS NOT TRUE"
    )
    return retained_df.unionByName(
        inserted_df.selectExpr(
            *table.key,
            *(f"_new_{c}.value AS {c}" for c in value_columns),
            "'inserted' AS origin",
            "_edits AS edits_applied",
        )
    )
