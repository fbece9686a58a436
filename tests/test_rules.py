"""Edge-case tests for validation rules. All identifiers are synthetic, some deliberately invalid."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from sitebook import Database
from sitebook.functions.conversions import parse_as
from sitebook.model import MATERIAL, PAYSLIP, TABLES, get_table
from sitebook.operators.audits import audit_accounts, audit_company_id
from sitebook.operators.constraints import find_duplicate_keys
from sitebook.operators.rules import row_rules, rule_names, violations
from tests.tables import write_tables

BANK_ACCOUNT_CASES = {
    "19/9900": "ok",
    "0/0000": "ok",
    "19-0000000019/9900": "ok",
    "18/9900": "checksum",
    "18-19/9900": "checksum",
    "10-9/9900": "checksum",
    "0-19/9900": "format",
    "19/990": "format",
    "00000000019/9900": "format",
    "19/9900\n": "format",
    " 19/9900": "format",
    "١٩/9900": "format",
    "": "null",
    None: "null",
}
COMPANY_ID_CASES = {
    "00000019": (9, "ok"),
    "00000001": (1, "ok"),
    "00000060": (0, "ok"),
    "00000051": (1, "ok"),
    "00000019X": (9, "ok"),
    "00000000": (1, "checksum"),
    "X00000019": (None, "format"),
    "0000001": (None, "format"),
    "": (None, "null"),
    None: (None, "null"),
}
VALIDATION_CASES = {
    "firm_client": [
        ({}, ""),
        ({"city": " ", "title": "", "last_name": "😀" * 64}, ""),
        ({"city": "", "street": None}, "required:city,required:street"),
        ({"last_name": "x" * 65}, "size:last_name"),
        ({"email": "a.b+c@d-e.cz"}, ""),
        ({"email": "a@b"}, "format:email"),
        ({"email": "a@b.cz\n"}, "format:email"),
        ({"phone": "+999 000 111 222"}, ""),
        ({"phone": "+999000111222"}, ""),
        ({"phone": "x000 111 222y"}, ""),
        ({"phone": "000-111-222"}, "format:phone"),
        ({"postcode": "001000"}, "size:postcode"),
        ({"postcode": "001 00"}, "format:postcode,size:postcode"),
    ],
    "employee": [
        ({"payment_symbol": -99_999_999}, ""),
        ({"payment_symbol": -(2**63)}, "size:payment_symbol"),
        ({"bank_account": ""}, "checksum:bank_account,required:bank_account"),
    ],
    "contractor": [
        ({}, ""),
        ({"vat_id": "SK00000019"}, "match:vat_id"),
        ({"vat_id": ""}, "required:vat_id"),
        (
            {"company_id": None, "vat_id": "CZ"},
            "checksum:company_id,required:company_id",
        ),
    ],
    "staff": [
        ({"hourly_rate": 1, "paid_leave_days": Decimal(0), "health_card": "007"}, ""),
        ({"hourly_rate": 0}, "range:hourly_rate"),
        ({"unpaid_leave_days": Decimal("-0.01")}, "range:unpaid_leave_days"),
        (
            {"id_card": "qq000001", "health_card": "1/2"},
            "format:health_card,format:id_card",
        ),
    ],
}
CONVERSION_CASES = [
    (
        MATERIAL.field("price"),
        {
            " +1.005 ": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.00" + "4" * 60: Decimal(1),
            "9999999999999999.994": Decimal("9999999999999999.99"),
            **dict.fromkeys(
                ["9999999999999999.995", "1e3", "1,5", ".5", "5.", "5\n", "NaN", ""]
            ),
        },
    ),
    (
        PAYSLIP.field("hours"),
        {"7.5": 8, "-7.5": -8, "2147483647.4": 2**31 - 1, "2147483648": None},
    ),
    (
        MATERIAL.field("ordered_on"),
        {
            "2024/2-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            **dict.fromkeys(["2025-02-29", "0999-01-01"]),
            **dict.fromkeys(["2025-01", "2025-01-01 08:00", "1.1.2025"]),
        },
    ),
    (
        PAYSLIP.field("pay_month"),
        {"2024/7": date(2024, 7, 1), "2024-07-01": None, "2024-13": None},
    ),
]


def make_text_df(spark, values):
    return spark.createDataFrame(pa.table({"text": list(values)}))


def test_bank_account_reasons(spark):
    audit_rows = audit_accounts(
        make_text_df(spark, BANK_ACCOUNT_CASES), "text"
    ).collect()
    assert {row.text: row.reason for row in audit_rows} == BANK_ACCOUNT_CASES
    assert all(row.valid == (row.reason == "ok") for row in audit_rows)
    account_parts = {
        row.text: (row.account_prefix, row.account_number) for row in audit_rows
    }
    assert account_parts["10-9/9900"] == ("0000000010", "0000000009")
    assert account_parts["19/9900"] == ("0000000000", "0000000019")
    assert account_parts["19/990"] == (None, None)


def test_company_id_reasons(spark):
    audit_rows = audit_company_id(
        make_text_df(spark, COMPANY_ID_CASES), "text"
    ).collect()
    assert {
        row.text: (row.expected_digit, row.reason) for row in audit_rows
    } == COMPANY_ID_CASES
    assert all(row.valid == (row.reason == "ok") for row in audit_rows)


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_row_rules(spark, tmp_path, name):
    table = get_table(name)
    rows = [
        values | {table.id_column: n}
        for n, (values, _) in enumerate(VALIDATION_CASES[name])
    ]
    df = Database(spark, write_tables(tmp_path, **{name: rows}))[name]
    results = df.selectExpr(table.id_column, violations(row_rules(table))).collect()
    assert [actual for _, actual in sorted(results)] == [
        expected for _, expected in VALIDATION_CASES[name]
    ]


@pytest.mark.parametrize(
    ("field", "expected"), CONVERSION_CASES, ids=lambda v: getattr(v, "name", "")
)
def test_text_conversion(spark, field, expected):
    converted_df = make_text_df(spark, expected).selectExpr(
        "text", parse_as("text", field)
    )
    assert dict(converted_df.collect()) == expected


def test_all_rules_are_declared():
    assert sum(len(set(rule_names(table))) for table in TABLES) == 138
    assert sum(len(table.foreign_keys) for table in TABLES) == 11


def test_find_duplicate_keys_accepts_arbitrary_columns(spark, tmp_path):
    month = date(2024, 1, 1)
    payslips = [{"employee_id": n, "pay_month": month} for n in (1, 2)]
    payslip_df = Database(spark, write_tables(tmp_path, payslip=payslips))["payslip"]
    assert find_duplicate_keys(payslip_df, PAYSLIP.key).isEmpty()
    assert find_duplicate_keys(payslip_df, ["pay_month"]).collect() == [(month, 2)]
