"""Schemas and constraints for the firm's ten tables and three feeds."""

from sitebook.functions.checksums import account_valid, company_id_valid, vat_id_of
from sitebook.schema import (
    ComputedColumn,
    Field,
    ForeignKey,
    OnDelete,
    DuplicatePolicy,
    Rule,
    Sequence,
    Table,
)

AMOUNT_TYPE = "decimal(18,2)"

# Validation patterns. Unanchored patterns may match anywhere in the value.
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]+\z"
PHONE_PATTERN = r"[0-9]{3} ?[0-9]{3} ?[0-9]{3}"
POSTCODE_PATTERN = r"[0-9]{5}"
ID_CARD_PATTERN = r"[A-Z]{2}[0-9]{6}"
HEALTH_CARD_PATTERN = r"\A[0-9]+\z"

# Eight-digit payment references that identify an employee's bank transfers.
PAYMENT_SYMBOL_SEQUENCE = Sequence(first=10_000_000, last=99_999_999)

FIRM_CLIENT = Table(
    "firm_client",
    fields=(
        Field("client_id", "bigint", required=True),
        Field("last_name", "string", required=True, size=64),
        Field("first_name", "string", required=True, size=64),
        Field("title", "string", size=32),
        Field("phone", "string", required=True, size=16, pattern=PHONE_PATTERN),
        Field("email", "string", required=True, size=64, pattern=EMAIL_PATTERN),
        Field("street", "string", required=True, size=64),
        Field("city", "string", required=True, size=64),
        Field("postcode", "string", required=True, size=5, pattern=POSTCODE_PATTERN),
    ),
    key=("client_id",),
    issues_key=True,
    repeats=DuplicatePolicy.NEVER,
    searched=("phone", "email", "street"),
)

JOB_ORDER = Table(
    "job_order",
    fields=(
        Field("order_id", "bigint", required=True),
        Field("street", "string", required=True, size=64),
        Field("city", "string", required=True, size=64),
        Field("postcode", "string", required=True, size=5, pattern=POSTCODE_PATTERN),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("description", "string", size=500),
        Field("status", "string", size=32),
        Field("last_modified", "date"),
        Field("spec_path", "string", size=255),
        Field("client_id", "bigint", required=True),
    ),
    key=("order_id",),
    issues_key=True,
    repeats=DuplicatePolicy.NEVER,
    foreign_keys=(ForeignKey("client_id", "firm_client", OnDelete.BLOCK),),
    searched=("street", "client_id"),
)

EMPLOYEE = Table(
    "employee",
    fields=(
        Field("employee_id", "bigint", required=True),
        Field("last_name", "string", required=True, size=32),
        Field("first_name", "string", required=True, size=32),
        Field("title", "string", size=32),
        Field("specialty", "string", required=True, size=64),
        Field("phone", "string", required=True, size=16, pattern=PHONE_PATTERN),
        Field("email", "string", required=True, size=32, pattern=EMAIL_PATTERN),
        Field("bank_account", "string", required=True, size=22),
        Field("payment_symbol", "bigint", size=8, default=PAYMENT_SYMBOL_SEQUENCE),
    ),
    key=("employee_id",),
    issues_key=True,
    repeats=DuplicatePolicy.NEVER,
    checks=(Rule("checksum", "bank_account", f"{account_valid('bank_account')} = 0"),),
    computed=(ComputedColumn("account_valid", account_valid("bank_account")),),
    searched=("phone", "email", "bank_account", "payment_symbol"),
)

CONTRACTOR = Table(
    "contractor",
    fields=(
        Field("employee_id", "bigint", required=True),
        Field("company_id", "string", required=True, size=8),
        Field("vat_id", "string", required=True, size=12),
        Field("company_name", "string", required=True, size=64),
    ),
    key=("employee_id",),
    foreign_keys=(ForeignKey("employee_id", "employee"),),
    checks=(
        Rule("checksum", "company_id", f"{company_id_valid('company_id')} = 0"),
        Rule("match", "vat_id", f"vat_id NOT IN ('', {vat_id_of('company_id')})"),
    ),
    computed=(ComputedColumn("company_id_valid", company_id_valid("company_id")),),
    searched=("company_id",),
)

STAFF = Table(
    "staff",
    fields=(
        Field("employee_id", "bigint", required=True),
        Field("health_card", "string", size=32, pattern=HEALTH_CARD_PATTERN),
        Field("birth_date", "date", required=True),
        Field("hourly_rate", "bigint", required=True, size=8, bound="> 0"),
        Field("workload", "string", required=True, size=16),
        Field("paid_leave_days", AMOUNT_TYPE, required=True, bound=">= 0"),
        Field("unpaid_leave_days", AMOUNT_TYPE, required=True, bound=">= 0"),
        Field("street", "string", required=True, size=32),
        Field("city", "string", required=True, size=32),
        Field("postcode", "string", required=True, size=5, pattern=POSTCODE_PATTERN),
        Field("id_card", "string", required=True, size=8, pattern=ID_CARD_PATTERN),
        Field("hired_on", "date", required=True),
        Field("left_on", "date"),
        Field("supervisor_id", "bigint"),
    ),
    key=("employee_id",),
    foreign_keys=(
        ForeignKey("employee_id", "employee"),
        ForeignKey("supervisor_id", "staff", OnDelete.SET_NULL),
    ),
    searched=("health_card", "id_card"),
)

BUYER = Table(
    "buyer",
    fields=(Field("employee_id", "bigint", required=True),),
    key=("employee_id",),
    repeats=DuplicatePolicy.COPIES,
    foreign_keys=(ForeignKey("employee_id", "staff"),),
)

WORK_ASSIGNMENT = Table(
    "work_assignment",
    fields=(
        Field("order_id", "bigint", required=True),
        Field("employee_id", "bigint", required=True),
        Field("date_from", "date", required=True),
        Field("date_to", "date"),
        Field("work_kind", "string", required=True, size=500),
    ),
    key=("order_id", "employee_id"),
    foreign_keys=(
        ForeignKey("order_id", "job_order"),
        ForeignKey("employee_id", "employee"),
    ),
)

PAYSLIP = Table(
    "payslip",
    fields=(
        Field("pay_month", "date", required=True, monthly=True),
        Field("hours", "int", size=5),
        Field("wage", AMOUNT_TYPE),
        Field("paid_leave", "int", size=2),
        Field("unpaid_leave", "int", size=2),
        Field("bonus", "bigint", size=8),
        Field("employee_id", "bigint", required=True),
    ),
    key=("employee_id", "pay_month"),
    foreign_keys=(ForeignKey("employee_id", "employee"),),
)

EQUIPMENT = Table(
    "equipment",
    fields=(
        Field("equipment_id", "bigint", required=True),
        Field("kind", "string", required=True, size=32),
        Field("price", AMOUNT_TYPE, required=True, bound=">= 0"),
        Field("state", "string", required=True, size=500),
        Field("bought_on", "date", required=True),
        Field("contract_path", "string", size=255),
        Field("employee_id", "bigint", required=True),
    ),
    key=("equipment_id",),
    issues_key=True,
    repeats=DuplicatePolicy.NEVER,
    foreign_keys=(ForeignKey("employee_id", "buyer", OnDelete.BLOCK),),
    searched=("contract_path",),
)

MATERIAL = Table(
    "material",
    fields=(
        Field("material_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("employee_id", "bigint", required=True),
        Field("kind", "string", required=True, size=32),
        Field("quantity", AMOUNT_TYPE, required=True),
        Field("unit", "string", required=True, size=16),
        Field("price", AMOUNT_TYPE, required=True, bound=">= 0"),
        Field("vendor", "string", size=32),
        Field("ordered_on", "date", required=True),
        Field("contract_path", "string", size=255),
    ),
    key=("material_id",),
    issues_key=True,
    repeats=DuplicatePolicy.COPIES,
    foreign_keys=(
        ForeignKey("order_id", "job_order"),
        ForeignKey("employee_id", "buyer"),
    ),
    clustered_by=("order_id",),
    searched=("material_id",),
)

HOUR_ENTRY = Table(
    "hour_entry",
    fields=(
        Field("entry_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("entered_by", "bigint"),
        Field("order_id", "bigint"),
        Field("work_date", "date"),
        Field("hours", "int"),
        Field("entered_at", "timestamp_ntz"),
    ),
    key=("entry_id",),
    repeats=DuplicatePolicy.COPIES,
)

RECORD_CHANGE = Table(
    "record_change",
    fields=(
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("made_by", "bigint"),
        Field("target_table", "string"),
        Field("change_kind", "string"),
        Field("client_id", "bigint"),
        Field("order_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("equipment_id", "bigint"),
        Field("material_id", "bigint"),
        Field("supplied", "array<struct<column_name:string,literal:string>>"),
    ),
    key=("change_id",),
    repeats=DuplicatePolicy.COPIES,
)

# Inserts of staff, buyers and assignments, and updates that point a foreign key at a new parent.
LINK_CHANGE = Table(
    "link_change",
    fields=(
        *RECORD_CHANGE.fields[:-1],
        Field("supervisor_id", "bigint"),
        RECORD_CHANGE.fields[-1],
    ),
    key=("change_id",),
    repeats=DuplicatePolicy.COPIES,
)

# Topologically sorted (parents before children), so this is also the load order.
TABLES = (
    FIRM_CLIENT,
    JOB_ORDER,
    EMPLOYEE,
    CONTRACTOR,
    STAFF,
    BUYER,
    WORK_ASSIGNMENT,
    PAYSLIP,
    EQUIPMENT,
    MATERIAL,
)
FEEDS = (HOUR_ENTRY, RECORD_CHANGE, LINK_CHANGE)

# Tables that the edit feed can target.
EDITABLE_TABLES = (FIRM_CLIENT, JOB_ORDER, EMPLOYEE, PAYSLIP, EQUIPMENT, MATERIAL)

# Tables that reports join frequently, grouped by join key.
TABLE_GROUPS_BY_KEY = {
    "order_id": (JOB_ORDER, WORK_ASSIGNMENT, MATERIAL),
    "employee_id": (EMPLOYEE, CONTRACTOR, STAFF, BUYER, EQUIPMENT),
}

_TABLES_BY_NAME = {table.name: table for table in TABLES + FEEDS}


def get_table(name: str) -> Table:
    """Return the definition of the named table or feed."""
    if name not in _TABLES_BY_NAME:
        raise ValueError(
            f"unknown table {name!r}; the tables are {list(_TABLES_BY_NAME)}"
        )
    return _TABLES_BY_NAME[name]


def get_referencing_tables(parent: Table) -> dict[Table, ForeignKey]:
    """Map each table that references `parent` to its foreign key."""
    return {t: fk for t in TABLES for fk in t.foreign_keys if fk.parent == parent.name}


def with_ancestors(*tables: Table) -> list[Table]:
    """Return the given tables and their transitive dependencies, parents first."""
    required_names = {table.name for table in tables}
    for table in reversed(TABLES):
        if table.name in required_names:
            required_names.update(fk.parent for fk in table.foreign_keys)
    return [table for table in TABLES if table.name in required_names]
