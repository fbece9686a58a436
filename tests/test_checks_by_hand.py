"""Test loads and data quality checks against hand-computed results for synthetic edge cases."""

from datetime import date
from decimal import Decimal

from tests.tables import DEFAULT_DATE, edit, ids, purchases, rows

WORKERS = [*ids("employee_id", 1, 2, 3, 4, 5), {"employee_id": 6, "email": "refused"}]
CLIENTS = rows("client_id city", (1, "Aš"), (2, ""))


def test_order_requires_valid_client(result):
    orders = rows(
        "order_id client_id postcode", (1, 1), (2, 2), (3, None), (4, 9, "0010")
    )
    assert result("load_orders", firm_client=CLIENTS, job_order=orders) == [
        (1, 1, True, ""),
        (2, 2, False, "parent:client_id"),
        (3, None, False, "required:client_id"),
        (4, 9, False, "format:postcode,parent:client_id"),
    ]


def test_contractor_deduplication_keeps_first_valid_row_in_sort_order(result):
    contractors = [(1, "B"), (1, "B"), (1, "C"), (1, "A", "00000018"), (6, "A")]
    assert result(
        "load_contractors",
        *("employee_id", "company_name", "company_id_valid", "violations"),
        employee=WORKERS,
        contractor=rows("employee_id company_name company_id", *contractors),
    ) == [
        (1, "A", 0, "checksum:company_id,match:vat_id"),
        (1, "B", 1, ""),
        (1, "B", 1, "duplicate"),
        (1, "C", 1, "duplicate"),
        (6, "A", 1, "parent:employee_id"),
    ]


def test_rejections_cascade_through_supervisor_hierarchy_to_purchases(result):
    staff = rows(
        "employee_id supervisor_id",
        (1, 2),
        (2, 1),
        (3, 6),
        (3, None),
        (4, 3),
        (6, None),
    )
    assert result(
        "load_staff", "employee_id", "violations", employee=WORKERS, staff=staff
    ) == [
        (1, ""),
        (2, ""),
        (3, "duplicate"),
        (3, "parent:supervisor_id"),
        (4, "parent:supervisor_id"),
        (6, "parent:employee_id"),
    ]
    assert result(
        "load_purchases",
        *("table_name", "row_id", "violations"),
        firm_client=CLIENTS,
        job_order=rows("order_id client_id", (1, 1), (2, 2)),
        employee=WORKERS,
        staff=staff,
        buyer=ids("employee_id", 1, 4),
        equipment=rows("equipment_id employee_id", (1, 4)),
        material=purchases("order_id employee_id", (1, 1), (2, 2)),
    ) == [
        ("buyer", 1, ""),
        ("buyer", 4, "parent:employee_id"),
        ("equipment", 1, "parent:employee_id"),
        ("material", 1, ""),
        ("material", 1, "duplicate"),
        ("material", 2, "parent:employee_id,parent:order_id"),
    ]


def test_assignment_deduplication_sorts_null_end_dates_last(result):
    assignments = [(1, 1, None), (1, 1, date(2000, 1, 1)), (1, 6, None), (2, 1, None)]
    assert result(
        "load_assignments",
        *("order_id", "employee_id", "date_to", "violations"),
        firm_client=CLIENTS,
        job_order=rows("order_id client_id", (1, 1), (2, 2)),
        employee=WORKERS,
        work_assignment=rows("order_id employee_id date_to", *assignments),
    ) == [
        (1, 1, date(2000, 1, 1), ""),
        (1, 1, None, "duplicate"),
        (1, 6, None, "parent:employee_id"),
        (2, 1, None, "parent:order_id"),
    ]


def test_required_check_accepts_spaces_and_rejects_empty_strings(result):
    assignments = rows(
        "order_id employee_id work_kind", (1, None, " "), (1, 2, ""), (1, 2, "")
    )
    assert result(
        "check_required",
        work_assignment=assignments,
        payslip=[{"pay_month": DEFAULT_DATE}],
    ) == [
        ("payslip", "/2024-03-04", "employee_id"),
        ("work_assignment", "1/", "employee_id"),
        *[("work_assignment", "1/2", "work_kind")] * 2,
    ]


def test_size_check_counts_code_points_and_digits(result):
    clients = rows(
        "client_id title", (10**15, "😀" * 32), (2, "n\N{COMBINING CARON}" * 16 + " ")
    )
    payslips = rows(
        "employee_id pay_month hours",
        (1, DEFAULT_DATE, -99_999),
        (2, DEFAULT_DATE, -100_000),
    )
    assert result("check_sizes", firm_client=clients, payslip=payslips) == [
        ("firm_client", "2", "title", 32, 33),
        ("payslip", "2/2024-03-04", "hours", 5, 6),
    ]


def test_only_some_formats_require_full_match(result):
    contacts = [
        (1, "call 000 111222!", "", "x00100x"),
        (2, "000  111222", "a@b.c\n", None),
    ]
    assert result(
        "check_formats",
        firm_client=rows("client_id phone email postcode", *contacts),
        staff=rows("employee_id id_card health_card", (None, "xQQ000001", "1 ")),
    ) == [
        ("firm_client", 2, "email", "a@b.c\n"),
        ("firm_client", 2, "phone", "000  111222"),
        ("staff", None, "health_card", "1 "),
    ]


def test_range_check_rejects_zero_only_for_hourly_rate(result):
    cent = Decimal("0.01")
    assert result(
        "check_ranges",
        staff=rows(
            "employee_id hourly_rate paid_leave_days",
            (1, 0, 0 * cent),
            (2, None, -cent),
        ),
        material=purchases("price quantity", (-1, 1), (0, -1)),
    ) == [
        *[("material", 1, "price", -1)] * 2,
        ("staff", 1, "hourly_rate", 0),
        ("staff", 2, "paid_leave_days", -cent),
    ]


def test_key_check_distinguishes_exact_duplicates_from_conflicts(result):
    assignments = [(1, 1, None), (1, 1, None), (1, 1, ""), (1, 2), (None, 1), (None, 1)]
    assert result(
        "check_keys",
        buyer=ids("employee_id", 1, 1, 2, None, None),
        work_assignment=rows("order_id employee_id work_kind", *assignments),
    ) == [("buyer", "1", 2, 1), ("work_assignment", "1/1", 3, 2)]


def test_feed_checksums_are_validated_only_for_columns_an_edit_can_set(result):
    supplied_values = {
        "bank_account": "19/9900",
        "BANK_ACCOUNT": "",
        "company_id": "00000019x",
    }
    feed = [
        edit(1, "insert", "employee", supplied_values),
        edit(2, "update", "employee", supplied_values),
    ] * 2
    feed += [
        edit(3, "delete", "employee", supplied_values),
        edit(4, "update", "firm_client", supplied_values),
    ]
    assert result(
        "checksums_in_sql",
        employee=ids("employee_id", 7),
        contractor=[{"company_id": None}] * 2,
        record_change=feed,
    ) == [
        *[("contractor", None, "company_id", None, 0)] * 2,
        ("employee", 7, "bank_account", "19/9900", 1),
        ("record_change", 1, "bank_account", None, 0),
        ("record_change", 1, "company_id", "00000019x", 1),
        ("record_change", 2, "bank_account", None, 0),
    ]


def test_equipment_blocks_delete_only_for_staff_buyers(result):
    feed = [edit(n, "delete", "employee", employee_id=n % 3) for n in range(6)]
    feed += [edit(n, "delete", "firm_client", client_id=n) for n in (7, 8)]
    assert result(
        "delete_blockers",
        firm_client=ids("client_id", 7),
        job_order=rows("order_id client_id", (1, 7), (2, 8)),
        employee=ids("employee_id", 1, 2),
        staff=ids("employee_id", 0, 1, 1),
        buyer=ids("employee_id", 0, 1, 2),
        equipment=rows("equipment_id employee_id", (10, 0), (11, 1), (12, 2)),
        record_change=feed,
    ) == [("employee", 1, "equipment", 11), ("firm_client", 7, "job_order", 1)]


def test_literal_casts_round_half_away_from_zero_and_fail_independently(result):
    payslip = {
        "Pay_Month": "2024/2",
        "hours": " -7.5 ",
        "wage": "0.005",
        "bonus": "1e3",
    }
    order = {"start_date": "2025-2-29", "end_date": "", "order_id": "1", "city": "1"}
    feed = [
        edit(1, "update", "payslip", payslip),
        edit(2, "update", "job_order", order),
    ]
    assert result("convert_literals", record_change=feed * 2) == [
        (1, "bonus", None, None, "failed"),
        (1, "hours", -8, None, "ok"),
        (1, "pay_month", None, date(2024, 2, 1), "ok"),
        (1, "wage", Decimal("0.01"), None, "ok"),
        (2, "end_date", None, None, "null"),
        (2, "start_date", None, None, "failed"),
    ]
