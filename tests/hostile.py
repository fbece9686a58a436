"""Generator for a small random dataset with many edge cases.

Many rows share a few IDs, values sit on validation boundaries, and edits repeatedly target the same
rows, including newly inserted ones. All data is synthetic and deliberately corrupted for testing.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from sitebook.model import CONTRACTOR, EDITABLE_TABLES, EMPLOYEE, TABLES
from sitebook.schema import Field, DuplicatePolicy, Table
from tests.tables import FEED_START, VALID_DEFAULTS

MAX_IDS = {
    "client_id": 30,
    "order_id": 24,
    "employee_id": 40,
    "equipment_id": 12,
    "material_id": 400,
}
ROW_COUNTS = {
    "contractor": 20,
    "staff": 60,
    "buyer": 40,
    "work_assignment": 300,
    "payslip": 250,
}

# Employee-to-supervisor links that form two cycles, each with subordinates outside the cycle.
CYCLES = {31: 33, 33: 32, 32: 31, 34: 31, 35: 34, 36: 36, 37: 36}

TYPICAL_VALUES = {
    "first_name": ["Ota", "Oto", " ota ", "Óta", "Jan", "J😀n"],
    "last_name": ["Dub", "Dubb", "DUB", "Bud", "Šír"],
    "title": [None, "Bc.", ""],
    "street": ["Lipová 1", " LIPOVÁ 1"],
    "city": ["Brno", "Brno", "brno ", "Plzeň", "Plzen\N{COMBINING CARON}"],
    "description": [
        None,
        'roof, 20 m2, "flat"',
        "a\\b,\n c\r\nd\r",
        " hall, 900 m2 ",
        '"',
        "\\",
    ],
    "status": ["running", "finished", "", None],
    "specialty": ["mason", "tiler"],
    "bank_account": ["19/9900", "0/0000", "19-0000000019/9900"],
    "payment_symbol": [None, None, 10_000_001, -99_999_999],
    "health_card": [None, "0012", "12"],
    "hourly_rate": [1, 200, 99_999_999],
    "hours": [None, 0, 3, 3, 160, 160, 160, 99_999, -8],
    "wage": [
        None,
        None,
        Decimal("1000.01"),
        Decimal("0.8"),
        Decimal(32_000),
        Decimal(-5),
    ],
    "paid_leave": [None, 8, 99],
    "unpaid_leave": [None, 0, -99],
    "bonus": [None, 5, -1000],
    "kind": ["rebar", "rebar", " Rebar", "sand", "cordless drill"],
    "vendor": [None, "Štěrk", "štěrk ", "Alfa", "Beta", "Gama"],
    "quantity": [Decimal(1), Decimal(1), Decimal(1), Decimal("2.5"), Decimal(0)],
    "price": [
        Decimal(v)
        for v in ("100", "100", "100", "100", "300", "0", "10000", "10000.01")
    ],
    "pay_month": [
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2024, 12, 15),
        date(2023, 12, 1),
    ],
    "hired_on": [
        date(2020, 1, 1),
        date(2024, 11, 30),
        date(2024, 12, 10),
        date(2025, 1, 7),
    ],
    "left_on": [
        None,
        None,
        *(date(2024, 12, day) for day in (5, 30, 31)),
        date(2025, 1, 6),
    ],
}
INVALID_VALUES = {
    "email": ["a@b", "a@b.cz\n", "ž@b.cz"],
    "phone": ["00011122", "000-111-222", "x000 111222y", "٠٠٠١١١٢٢٢"],
    "postcode": ["0010", "001000", "001 0"],
    "bank_account": [
        "18/9900",
        "10-9/9900",
        "19/9900\n",
        "0-19/9900",
        "00000000019/9900",
    ],
    "company_id": ["00000018", "00000019X", "X00000019", "0000001"],
    "vat_id": ["CZ", "SK00000019"],
    "id_card": ["qq000001", "QQ0000011"],
    "health_card": ["12\n", "1/2"],
}
EDGE_CASE_NUMBERS = [
    " +7.5 ",
    "-0.005",
    "0.004",
    "1e3",
    ".5",
    "5.",
    "1,5",
    "7\n",
    "\t7",
    "2147483647.5",
]
EDGE_CASE_NUMBERS += [
    "99.5",
    "9223372036854775808",
    "9999999999999999.995",
    "000000000000000000000012",
]
EDGE_CASE_DATES = [
    "2025/1-2",
    "2024-02-29",
    "2025-02-29",
    "0999-01-01",
    "1582-10-10",
    "9999-12-31",
]
EDGE_CASE_DATES += [
    "2025-1",
    "2025/13",
    " 2025-01-02",
    "2025-01-02\n",
    "2025-001-02",
    "1000/1",
]
IGNORED_ENTRIES = [
    None,
    {"column_name": None, "literal": "1"},
    {"column_name": "order_id", "literal": "x"},
    {"column_name": "\N{KELVIN SIGN}ind", "literal": ""},
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables and feeds, with every column specified."""
    rng = Random(seed)
    tables = {table.name: _random_table_rows(rng, table) for table in TABLES}
    tables["staff"] += [_minimal_staff_row(rng, *link) for link in CYCLES.items()]
    entries = [_random_hour_entry(rng, entry_id, tables) for entry_id in range(400)]
    tables["hour_entry"] = _with_duplicates(rng, entries)
    tables["record_change"] = _with_duplicates(
        rng, [_random_edit(rng, n) for n in range(1, 900)]
    )
    tables["link_change"] = _with_duplicates(
        rng, [_random_supervisor_edit(rng, n) for n in range(1, 500)]
    )
    return tables


def _random_table_rows(rng: Random, table: Table) -> list[dict]:
    def make_row() -> dict:
        foreign_keys = {fk.column: _id(rng, fk.column) for fk in table.foreign_keys}
        return {
            field.name: _random_value(rng, table, field) for field in table.value_fields
        } | foreign_keys

    if table.issues_key:
        rows = [
            make_row() | {table.id_column: n + 1}
            for n in range(MAX_IDS[table.id_column])
        ]
    else:
        rows = [make_row() for _ in range(ROW_COUNTS[table.name])]
    return (
        rows if table.repeats is DuplicatePolicy.NEVER else _with_duplicates(rng, rows)
    )


def _minimal_staff_row(rng: Random, employee_id: int, supervisor_id: int) -> dict:
    ids = {"employee_id": employee_id, "supervisor_id": supervisor_id}
    return (
        VALID_DEFAULTS["staff"]
        | ids
        | {"health_card": "0", "left_on": rng.choice(TYPICAL_VALUES["left_on"])}
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _id(rng: Random, column: str, beyond: int = 2) -> int | None:
    if rng.random() < (0.3 if column == "supervisor_id" else 0.03):
        return None
    max_id = MAX_IDS.get(column, MAX_IDS["employee_id"])
    return 1 if rng.random() < 0.15 else rng.randint(1, max_id + beyond)


def _random_date(rng: Random) -> date:
    return date(2024, 11, 20) + timedelta(days=rng.randint(0, 45))


def _random_value(rng: Random, table: Table, field: Field):
    if rng.random() < 0.025:
        return rng.choice([None, *_invalid_values(field)])
    if field.name in TYPICAL_VALUES:
        return rng.choice(TYPICAL_VALUES[field.name])
    if field.name == "email":
        return f"{rng.choice('aA')}{rng.randint(1, 40)}@firm.test"
    if field.name == "phone":
        return f"{rng.choice(['', '+999 '])}000 111 {rng.randint(100, 140)}"
    if field.is_date:
        return _random_date(rng) if field.required or rng.random() < 0.8 else None
    return VALID_DEFAULTS[table.name].get(field.name)


def _invalid_values(field: Field) -> list:
    if field.is_text:
        return [
            "",
            " ",
            "😀" * field.size,
            "x" * (field.size + 1),
            *INVALID_VALUES.get(field.name, []),
        ]
    if field.is_integer:
        return [0, 10**field.size, -(10**field.size)]
    return [] if field.is_date else [Decimal("-0.01")]


def _random_hour_entry(
    rng: Random, entry_id: int, tables: dict[str, list[dict]]
) -> dict:
    worker = rng.choice(tables["staff"])
    work_date = _random_date(rng)
    delay = timedelta(days=rng.randint(0, 9), microseconds=rng.choice([0, -1]))
    entered_by = (
        worker["supervisor_id"] if rng.random() < 0.8 else _id(rng, "entered_by")
    )
    return {
        "entry_id": entry_id,
        "employee_id": worker["employee_id"],
        "entered_by": entered_by,
        "order_id": _id(rng, "order_id"),
        "work_date": work_date if rng.random() < 0.95 else None,
        "hours": rng.choice([8, 8, 8, 8, 8, 1, -2, None, 99_999, 2**31 - 1]),
        "entered_at": datetime.combine(work_date, datetime.min.time()) + delay,
    }


def _random_supervisor_edit(rng: Random, change_id: int) -> dict:
    child_tables = [table for table in TABLES if table.foreign_keys]
    return _random_edit(rng, change_id, child_tables) | {
        "supervisor_id": _id(rng, "supervisor_id")
    }


def _random_edit(
    rng: Random, change_id: int, tables: Sequence[Table] = EDITABLE_TABLES
) -> dict:
    table = rng.choice(tables)
    change_kind = rng.choices(
        ["insert", "update", "delete", "DELETE"], [30, 50, 20, 1]
    )[0]
    id_columns = {column: _id(rng, column, beyond=10) for column in MAX_IDS}
    if change_kind == "insert" and table.issues_key and rng.random() < 0.95:
        id_columns[table.id_column] = None
    if (
        change_kind == "delete"
        and table.issues_key
        and id_columns[table.id_column] == 1
    ):
        change_kind = "update"
    candidate_fields = [(table, field) for field in table.value_fields]
    if table is EMPLOYEE and rng.random() < 0.5:
        candidate_fields += [(CONTRACTOR, field) for field in CONTRACTOR.value_fields]
    supplied = [
        {
            "column_name": rng.choice([field.name, field.name.upper()]),
            "literal": literal,
        }
        for field_table, field in candidate_fields
        if rng.random()
        < (0.98 if field.monthly or change_kind == "insert" and field.required else 0.4)
        for literal in [
            _random_literal(rng, field_table, field)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    ]
    supplied += rng.sample(IGNORED_ENTRIES, k=1)
    rng.shuffle(supplied)
    offset = timedelta(
        minutes=30 * rng.randint(0, 90), microseconds=rng.choice([0, 0, 1])
    )
    return id_columns | {
        "change_id": change_id,
        "changed_at": FEED_START + offset,
        "made_by": _id(rng, "made_by"),
        "target_table": table.name if rng.random() < 0.98 else "staff",
        "change_kind": change_kind,
        "supplied": supplied if rng.random() < 0.97 else None,
    }


def _random_literal(rng: Random, table: Table, field: Field) -> str | None:
    if not field.is_text and rng.random() < 0.12:
        return rng.choice(
            ["", *(EDGE_CASE_DATES if field.is_date else EDGE_CASE_NUMBERS)]
        )
    value = _random_value(rng, table, field)
    if value is None:
        return None
    return f"{value:%Y-%m}" if field.monthly else str(value)
