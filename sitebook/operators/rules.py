"""Derive validation rules from a table's schema and evaluate them on each row."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

from sitebook.functions.text import matches
from sitebook.operators.joins import lookup_join
from sitebook.schema import Field, ForeignKey, Rule, Table

DUPLICATE = "duplicate"


def row_rules(table: Table) -> list[Rule]:
    """Return the rules that depend only on the row itself. Empty strings count as null."""
    return [rule for field in table.fields for rule in _field_rules(field)] + list(
        table.checks
    )


def rule_names(table: Table) -> list[str]:
    """Return the names of all rules that apply to a table."""
    fk_rule_names = [f"parent:{fk.column}" for fk in table.foreign_keys]
    return [*(rule.name for rule in row_rules(table)), *fk_rule_names, DUPLICATE]


def _field_rules(field: Field) -> Iterator[Rule]:
    name = field.name
    if field.required:
        empty_check = f" OR {name} = ''" if field.is_text else ""
        yield Rule("required", name, f"{name} IS NULL{empty_check}")
    if field.size:
        yield Rule("size", name, exceeds_size_expr(field, name))
    if field.pattern:
        yield Rule(
            "format", name, f"{name} != '' AND NOT {matches(name, field.pattern)}"
        )
    if field.bound:
        yield Rule("range", name, f"NOT {name} {field.bound}")


def exceeds_size_expr(field: Field, value: str) -> str:
    """Return a SQL predicate that is true when `value` exceeds the field's declared size."""
    if field.is_text:
        return f"char_length({value}) > {field.size}"
    max_value = 10**field.size - 1
    return f"{value} NOT BETWEEN -{max_value} AND {max_value}"


def size_expr(field: Field) -> str:
    """Return a SQL expression counting the code points of a string or the digits of an integer."""
    text = (
        field.name if field.is_text else f"replace(CAST({field.name} AS STRING), '-')"
    )
    return f"char_length({text})"


def violations(rules: Iterable[Rule]) -> str:
    """Return a SQL expression of violated rule names, sorted and comma-separated; empty if none."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    name_exprs = ", ".join(
        f"IF({rule.broken}, '{rule.name}', NULL)" for rule in sorted_rules
    )
    return f"concat_ws(',', {name_exprs})"


def with_violations(
    df: DataFrame, rules: Iterable[Rule], keep_columns: Iterable[str]
) -> DataFrame:
    """Select `keep_columns` and add a `violations` column.

    The result is exploded from a one-element array to block predicate pushdown. Pushing down a
    later filter on `violations` would re-evaluate every column's expression once per rule.
    """
    validated = df.selectExpr(*keep_columns, f"{violations(rules)} AS _verdict")
    return validated.selectExpr(
        "* EXCEPT (_verdict)", "explode(array(_verdict)) AS violations"
    )


def reject_if(condition: str, rule_name: str) -> str:
    """Return a `violations` expression that applies a further check to rows still valid."""
    return f"IF(violations = '' AND ({condition}), '{rule_name}', violations) AS violations"


def found_flag_column(column: str) -> str:
    """Return the name of the flag column: true where the lookup matched, and null otherwise."""
    return f"_found_{column}"


def mark_found(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Flag rows whose `column` value is in `keys`, for `not_found`. `keys` must be distinct."""
    (key,) = keys.columns
    return lookup_join(
        df, keys.selectExpr(key, f"true AS {found_flag_column(column)}"), {column: key}
    )


def not_found(column: str) -> str:
    """Return a SQL predicate that is true where `mark_found` did not match the column's value."""
    return f"{found_flag_column(column)} IS NULL"


def parent_rule(fk: ForeignKey) -> Rule:
    """Return a foreign key's referential integrity rule. Requires `mark_found` on its column."""
    return Rule(
        "parent", fk.column, f"{fk.column} IS NOT NULL AND {not_found(fk.column)}"
    )


def parent_rules(table: Table) -> list[Rule]:
    """Return the rules for foreign keys to other tables. Requires `mark_parents_found`."""
    return [parent_rule(fk) for fk in table.parent_links]


def mark_parents_found(
    df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each foreign key among the distinct keys given for its parent table."""
    for fk in table.parent_links:
        df = mark_found(df, parent_keys[fk.parent], fk.column)
    return df


def validate_rows(
    df: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `violations` column listing the row-level and foreign key rules each row violates."""
    flagged = mark_parents_found(df, table, parent_keys)
    return with_violations(flagged, row_rules(table) + parent_rules(table), df.columns)
