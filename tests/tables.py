"""Helpers for building small test extracts. All names, contacts and account numbers are fictitious."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sitebook.model import FEEDS, TABLES, get_table

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<column_name:string,literal:string>>": pa.list_(
        pa.struct({"column_name": pa.string(), "literal": pa.string()})
    ),
}

DEFAULT_DATE = date(2024, 3, 4)
FEED_START = datetime(2025, 1, 6, 8)

_PERSON = {
    "last_name": "Dub",
    "first_name": "Ota",
    "phone": "000111222",
    "email": "ota@firm.test",
}
_ADDRESS = {"street": "Lipová 1", "city": "Brno", "postcode": "00100"}

# Defaults that pass all validation rules, for every required column except the ids.
VALID_DEFAULTS = {
    "firm_client": _PERSON | _ADDRESS,
    "job_order": _ADDRESS,
    "employee": _PERSON | {"specialty": "mason", "bank_account": "19/9900"},
    "contractor": {
        "company_id": "00000019",
        "vat_id": "CZ00000019",
        "company_name": "Dub a syn",
    },
    "staff": {
        **_ADDRESS,
        "birth_date": date(1980, 1, 1),
        "hourly_rate": 200,
        "workload": "full time",
        "paid_leave_days": Decimal(25),
        "unpaid_leave_days": Decimal(5),
        "id_card": "QQ000001",
        "hired_on": date(2020, 1, 1),
    },
    "buyer": {},
    "work_assignment": {"date_from": DEFAULT_DATE, "work_kind": "roofing"},
    "payslip": {},
    "equipment": {
        "kind": "crane",
        "price": Decimal(100),
        "state": "in use",
        "bought_on": DEFAULT_DATE,
    },
    "material": {
        "kind": "rebar",
        "quantity": Decimal(1),
        "unit": "tonne",
        "price": Decimal(100),
        "ordered_on": DEFAULT_DATE,
    },
    "hour_entry": {
        "work_date": DEFAULT_DATE,
        "hours": 8,
        "entered_at": datetime(2024, 3, 4, 17),
    },
    "record_change": {},
    "link_change": {},
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file. Omitted columns get a valid default or null."""
    schema = pa.schema(
        {field.name: ARROW_TYPES[field.type] for field in get_table(table_name).fields}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [VALID_DEFAULTS[table_name] | row for row in rows], schema
        ),
        path,
    )


def write_tables(base_dir: Path, **rows: list[dict]) -> str:
    """Write an extract with two Parquet part files per table. Omitted tables are written empty."""
    for table in TABLES + FEEDS:
        for part in (0, 1):
            path = base_dir / f"{table.name}.parquet" / f"part-{part}.parquet"
            write_rows(path, table.name, rows.get(table.name, [])[part::2])
    return str(base_dir)


def deliver(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Append rows as a new part file to a table created by `write_tables`."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table_name, rows
    )


def ids(column: str, *values: int | None) -> list[dict]:
    """Build one row per value, setting only the given id column."""
    return [{column: value} for value in values]


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build rows from space-separated column names and tuples, which may omit trailing columns."""
    return [dict(zip(columns.split(), row)) for row in values]


def purchases(columns: str, *values: tuple) -> list[dict]:
    """Build material rows with ids from 1 and integer amounts. The first row is duplicated."""
    material_rows = [
        {"material_id": n + 1} | row for n, row in enumerate(rows(columns, *values))
    ]
    for row in material_rows:
        row |= {
            c: Decimal(row[c]) for c in ("price", "quantity") if row.get(c) is not None
        }
    return material_rows + material_rows[:1]


def edit(
    change_id: int, kind: str, table: str, values: dict | None = None, **id_columns
) -> dict:
    """Build a change record dated `change_id` minutes after `FEED_START`. Inserts get valid defaults."""
    supplied = (VALID_DEFAULTS[table] if kind == "insert" else {}) | (values or {})
    return {
        "change_id": change_id,
        "changed_at": FEED_START + timedelta(minutes=change_id),
        "target_table": table,
        "change_kind": kind,
        "supplied": [
            {"column_name": name, "literal": None if value is None else str(value)}
            for name, value in supplied.items()
        ],
        **id_columns,
    }
