"""Row-by-row reference implementation of the change feed replay, used as a test oracle."""

import re
from contextlib import suppress
from copy import deepcopy
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from sitebook.functions.checksums import ACCOUNT_WEIGHTS
from sitebook.model import CONTRACTOR, EDITABLE_TABLES, EMPLOYEE, TABLES, get_table
from sitebook.schema import Field, OnDelete, Table

NUMERIC_TYPE_LIMITS = {"int": 2**31, "bigint": 2**63, "decimal(18,2)": 10**16}


class ChangeRejectedError(Exception):
    """Raised when a change is rejected and must have no effect."""


def replay(
    tables: dict[str, list[dict]],
) -> tuple[dict[int, int], dict[str, list[dict]]]:
    """Return a map of accepted change IDs to their row's first key value, and the final tables."""
    state = {table.name: [dict(row) for row in tables[table.name]] for table in TABLES}
    issued = {
        t.name: max(r[t.id_column] for r in state[t.name])
        for t in EDITABLE_TABLES
        if t.issues_key
    }
    issued["symbol"] = 9_999_999
    handlers = {"insert": _insert, "update": _update, "delete": _delete}
    accepted = {}
    feed = {
        (row["changed_at"], row["change_id"]): row for row in tables["record_change"]
    }
    for _, change in sorted(feed.items()):
        table = get_table(change["target_table"])
        handler = handlers.get(change["change_kind"])
        if handler and table in EDITABLE_TABLES:
            staged_state = deepcopy(state) if handler is _delete else state
            try:
                accepted[change["change_id"]] = handler(
                    staged_state, table, change, issued
                )
            except ChangeRejectedError:
                continue
            state = staged_state
    return accepted, state


def apply_linked_inserts(
    tables: dict[str, list[dict]],
) -> tuple[list[int], dict[str, list[dict]]]:
    """Apply the inserts in the link feed and return the accepted change IDs and the final tables."""
    state, accepted_ids = deepcopy(tables), []
    feed = {(row["changed_at"], row["change_id"]): row for row in tables["link_change"]}
    for _, change in sorted(feed.items()):
        table_name = change["target_table"]
        if change["change_kind"] == "insert" and table_name in (
            "staff",
            "buyer",
            "work_assignment",
        ):
            with suppress(ChangeRejectedError):
                _insert(state, get_table(table_name), change, {})
                accepted_ids.append(change["change_id"])
    return sorted(accepted_ids), state


def update(
    state: dict[str, list[dict]], feed_rows: list[dict]
) -> list[tuple[str, dict]]:
    """Apply only the updates, in place and without parent checks; return (table name, row) for each."""
    updated = []
    for _, change in sorted(
        {(r["changed_at"], r["change_id"]): r for r in feed_rows}.items()
    ):
        table = get_table(change["target_table"])
        if change["change_kind"] == "update" and table.name in state:
            with suppress(ChangeRejectedError):
                scoped_state = {"employee": [change], table.name: state[table.name]}
                _update(scoped_state, table, change, {})
                updated.append((table.name, _targets(scoped_state, table, change)[0]))
    return updated


def _insert(state, table: Table, change: dict, issued: dict) -> int:
    supplied_values = _parse_field_values(change, table.value_fields)
    row = {column: change.get(column) for column in table.columns} | supplied_values
    _require(all(_satisfies_constraints(field, row) for field in table.value_fields))
    for fk in table.foreign_keys:
        if fk is table.self_link and row[fk.column] in (None, row[table.id_column]):
            continue
        _require(
            _rows(state[fk.parent], {get_table(fk.parent).id_column: row[fk.column]})
        )
    if table.issues_key:
        _require(row[table.id_column] is None)
        row[table.id_column] = issued[table.name] = issued[table.name] + 1
    _require(
        not _rows(state[table.name], {column: row[column] for column in table.key})
    )
    state[table.name].append(row)
    if table is EMPLOYEE:
        if "payment_symbol" not in supplied_values:
            row["payment_symbol"] = issued["symbol"] = issued["symbol"] + 1
        contractor_row = dict.fromkeys(CONTRACTOR.columns) | _parse_field_values(
            change, CONTRACTOR.value_fields
        )
        if all(
            _satisfies_constraints(field, contractor_row)
            for field in CONTRACTOR.value_fields
        ):
            state["contractor"].append(
                contractor_row | {"employee_id": row["employee_id"]}
            )
    return row[table.key[0]]


def _update(state, table: Table, change: dict, issued: dict) -> int:
    supplied_values = _parse_field_values(change, table.value_fields)
    _require(
        all(
            _satisfies_constraints(table.field(name), supplied_values)
            for name in supplied_values
        )
    )
    for row in _targets(state, table, change):
        row.update(supplied_values)
    return change[table.key[0]]


def _delete(state, table: Table, change: dict, issued: dict) -> int:
    _delete_rows(state, table, _targets(state, table, change))
    return change[table.key[0]]


def _delete_rows(state, table: Table, rows: list[dict]) -> None:
    state[table.name] = [row for row in state[table.name] if row not in rows]
    referencing_fks = [
        (t, fk) for t in TABLES for fk in t.foreign_keys if fk.parent == table.name
    ]
    for child_table, fk in referencing_fks:
        for row in rows:
            child_rows = _rows(
                state[child_table.name], {fk.column: row[table.id_column]}
            )
            _require(not child_rows or fk.on_delete is not OnDelete.BLOCK)
            if fk.on_delete is OnDelete.CASCADE:
                _delete_rows(state, child_table, child_rows)
            else:
                for orphan in child_rows:
                    orphan[fk.column] = None


def _targets(state, table: Table, change: dict) -> list[dict]:
    lookup_values = change | _parse_field_values(
        change, [f for f in table.value_fields if f.name in table.key]
    )
    if not table.issues_key:
        _require(_rows(state["employee"], {"employee_id": change["employee_id"]}))
    rows = _rows(
        state[table.name], {column: lookup_values.get(column) for column in table.key}
    )
    _require(rows)
    return rows


def _rows(rows: list[dict], key: dict) -> list[dict]:
    return (
        []
        if None in key.values()
        else [row for row in rows if key.items() <= row.items()]
    )


def _require(condition) -> None:
    if not condition:
        raise ChangeRejectedError


def _parse_field_values(change: dict, fields: list[Field]) -> dict:
    entries = (
        e for e in change["supplied"] or [] if e and (e["column_name"] or "é").isascii()
    )
    literals = {entry["column_name"].lower(): entry["literal"] for entry in entries}
    return {f.name: _convert(literals[f.name], f) for f in fields if f.name in literals}


def _convert(literal: str | None, field: Field):
    if field.is_text or not literal:
        return literal or None
    if field.is_date:
        literal += "-1" if field.monthly else ""
        _require(re.fullmatch(r"[1-9][0-9]{3}([-/][0-9]{1,2}){2}", literal))
        try:
            return date(*map(int, re.split("[-/]", literal)))
        except ValueError as error:
            raise ChangeRejectedError from error
    _require(re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", literal))
    quantum = Decimal("1" if field.is_integer else "0.01")
    number = Decimal(literal).quantize(quantum, ROUND_HALF_UP, Context(prec=60))
    _require(abs(number) < NUMERIC_TYPE_LIMITS[field.type])
    return int(number) if field.is_integer else number


def _satisfies_constraints(field: Field, row: dict) -> bool:
    value = row[field.name]
    if value is None:
        return not field.required
    if field.size and len(value if field.is_text else str(abs(value))) > field.size:
        return False
    if field.pattern:
        return bool(re.search(field.pattern.replace(r"\z", r"\Z"), value))
    if field.name == "bank_account":
        match = re.fullmatch(r"(?:([0-9]{2,6})-)?([0-9]{1,10})/[0-9]{4}", value)
        parts = [part.zfill(10) for part in match.groups("")] if match else []
        checksums = [
            sum(int(d) * w for d, w in zip(part, ACCOUNT_WEIGHTS)) for part in parts
        ]
        return bool(match) and all(checksum % 11 == 0 for checksum in checksums)
    if field.name == "company_id":
        return value == "00000019"
    if field.name == "vat_id":
        return value == f"CZ{row['company_id']}"
    return not field.bound or value > 0 or (value == 0 and field.bound == ">= 0")
