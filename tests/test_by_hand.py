"""Check job results against hand-computed values, using synthetic rows that cover edge cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.tables import FEED_START, edit, ids


def december_date(day: int | None) -> date | None:
    """Return the date for a day number, where 1 is 1 December 2024 (the last month before the cutoff)."""
    return day and date(2024, 11, 30) + timedelta(days=day)


def make_assignments(*rows: tuple) -> list[dict]:
    return [
        {
            "order_id": order_id,
            "employee_id": employee_id,
            "date_from": december_date(start_day),
            "date_to": december_date(end_day),
        }
        for order_id, employee_id, start_day, end_day in rows
    ]


def make_payslips(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(["employee_id", "pay_month", *columns.split()], row)) for row in rows
    ]


def test_overlap_requires_shared_day_before_cutoff(result):
    rows = make_assignments(
        (2, 1, 1, 10), (2, 1, 1, 30), (1, 1, 10, 20), (3, 1, 21, None), (4, 1, 30, 60)
    )
    rows += make_assignments(
        (5, 1, 32, 40), (6, 1, 9, 8), (None, 1, 1, 31), (7, 2, 1, 31)
    )
    assert result("assignment_overlaps", work_assignment=rows) == [
        (1, 1, 2, december_date(10), december_date(10), 1),
        (1, 3, 4, december_date(30), december_date(31), 2),
    ]


def test_busy_periods_merge_only_when_overlapping_or_adjacent(result):
    rows = make_assignments(
        (1, 1, 1, 9), (2, 1, 2, 3), (1, 1, 10, 12), (3, 1, 14, None), (4, 1, 13, 12)
    )
    assert result("employee_busy_periods", work_assignment=rows * 2) == [
        (1, december_date(1), december_date(12), 2, None),
        (1, december_date(14), december_date(31), 1, 1),
    ]


def test_crew_load_counts_distinct_employees_per_day(result):
    rows = make_assignments(
        (1, 1, 1, 5), (1, 1, 4, 8), (1, 2, 5, 5), (1, 3, 8, 9), (2, 1, 31, None)
    )
    contractors = ids("employee_id", 3, 3)
    assert result(
        "order_crew_load", work_assignment=rows * 2, contractor=contractors
    ) == [
        (1, 2, december_date(5), 11, 2),
        (2, 1, december_date(31), 1, 0),
    ]


@pytest.mark.parametrize(("baskets", "frequent"), [(200, True), (201, False)])
def test_frequent_pairs_require_one_percent_support(result, baskets, frequent):
    basket_items = [
        (1, "lime"),
        (1, "lime"),
        (2, "lime"),
        (3, "tile"),
        (1, ""),
        (2, ""),
        (999, None),
    ]
    basket_items += [(n, "sand" if n <= 4 else "Sand") for n in range(1, baskets + 1)]
    rows = [
        {"material_id": n, "order_id": order_id, "kind": kind}
        for n, (order_id, kind) in enumerate(basket_items)
    ]
    expected = [("lime", "sand", 2, 1.0, 50.0), ("sand", "lime", 2, 0.5, 50.0)]
    assert result("materials_bought_together", material=rows) == (
        expected if frequent else []
    )


def test_history_adds_version_only_when_status_changes(result):
    changed_at = FEED_START + timedelta(minutes=3)
    changes = [
        {"status": None},
        {"status": "lost", "city": ""},
        {"status": "a"},
        {"status": "A"},
    ]
    feed = [
        edit(n, "update", "job_order", c, order_id=1)
        for n, c in enumerate(changes, start=1)
    ]
    feed[3]["changed_at"] = changed_at
    feed += [feed[2], edit(5, "update", "job_order", {"status": "A"}, order_id=1)]
    orders = [{"order_id": 1, "status": ""}]
    assert result("order_status_history", job_order=orders, record_change=feed) == [
        (1, 1, None, None, changed_at),
        (1, 2, "a", changed_at, changed_at),
        (1, 3, "A", changed_at, None),
    ]


def test_update_is_atomic_and_validates_only_supplied_columns(result):
    changes = [
        {"title": "Ing."},
        {"title": "Dr.", "phone": "1"},
        {"bank_account": "0/0000"},
        {},
    ]
    feed = [
        edit(n, "update", "employee", c, employee_id=1) for n, c in enumerate(changes)
    ]
    feed += [edit(9, "update", "employee", {"title": None}, employee_id=2)] * 2
    employees = [
        {"employee_id": n, "title": "Bc.", "bank_account": "1"} for n in (1, 2)
    ]
    columns = ("employee_id", "title", "account_valid", "updates_applied")
    assert result(
        "correct_employees", *columns, employee=employees, record_change=feed
    ) == [
        (1, "Ing.", 1, 3),
        (2, None, 0, 1),
    ]


def test_new_clients_get_ids_in_feed_order_and_ignore_same_batch_updates(result):
    feed = [
        edit(1, "insert", "firm_client", {"title": "later"}),
        edit(2, "insert", "firm_client", {"email": "none"}),
        edit(3, "insert", "firm_client", client_id=50),
        edit(4, "insert", "firm_client", {"title": "earlier"})
        | {"changed_at": FEED_START},
        *(
            edit(n, "update", "firm_client", {"title": "Bc."}, client_id=n)
            for n in (7, 8)
        ),
    ]
    tables = {"firm_client": ids("client_id", 3, 7), "record_change": feed}
    assert result("merge_clients", "client_id", "title", "origin", **tables) == [
        (3, None, "kept"),
        (7, "Bc.", "updated"),
        (8, "earlier", "inserted"),
        (9, "later", "inserted"),
    ]


def test_reassigns_to_nearest_active_supervisor(result):
    hierarchy = [(1, None, 31), (2, 1, 30), (3, 2, 30), (4, 3, None), (5, 1, None)]
    hierarchy += [
        (6, 7, None),
        (7, 6, 1),
        (8, 9, None),
        (9, 9, 1),
        (10, 11, None),
        (11, 99, 1),
    ]
    staff = [
        {
            "employee_id": n,
            "supervisor_id": supervisor_id,
            "left_on": december_date(day),
        }
        for n, supervisor_id, day in hierarchy
    ]
    assert result("reassign_supervisors", staff=staff) == [
        (4, 3, 1, 3),
        (6, 7, None, None),
        (8, 9, None, None),
        (10, 11, None, None),
    ]


def test_headcount_tracks_hires_and_leavers(result):
    october = date(2024, 10, 1)
    november = date(2024, 11, 1)
    employment_periods = [
        (date(2024, 10, 31), date(2024, 11, 30)),
        (november, december_date(1)),
        (december_date(5), december_date(4)),
    ]
    staff = [
        {"employee_id": n, "hired_on": start, "left_on": end}
        for n, (start, end) in enumerate(employment_periods)
    ]
    tables = {
        "staff": staff + ids("employee_id", 9),
        "employee": ids("employee_id", 0, 1, 2),
    }
    assert result("headcount_by_month", **tables) == [
        (october, "mason", 1, 1, 0),
        (november, "mason", 1, 1, 1),
        (december_date(1), "mason", 0, 0, 1),
    ]


def test_leave_is_not_carried_over(result):
    leave_taken = [
        (1, december_date(1), 99, None),
        (1, december_date(1), None, 8),
        (1, december_date(15), 1, 48),
        (1, december_date(32), 8, 0),
    ]
    rows = make_payslips(
        "paid_leave unpaid_leave",
        *leave_taken,
        (2, december_date(1), None, None),
        (3, december_date(1), 8, 8)
    )
    staff = [{"employee_id": 1}, {"employee_id": 2, "paid_leave_days": None}]
    assert result("leave_balance", payslip=rows, staff=staff) == [
        (1, 2024, 100, 48, 100, -8),
        (1, 2025, 8, 0, 192, 40),
        (2, 2024, 0, 0, None, 40),
    ]


def test_rates_are_compared_after_rounding(result):
    payments = [
        (1, 2, "2.01"),
        (2, 1, "1.01"),
        (3, 0, "9"),
        (4, 5, "0"),
        (5, 1000, "1004.99"),
    ]
    rows = make_payslips(
        "hours wage",
        *((1, december_date(n), hours, Decimal(wage)) for n, hours, wage in payments)
    )
    assert result("pay_rate_changes", payslip=rows) == [
        (1, december_date(5), december_date(2), Decimal("1.01"), 1)
    ]


def test_assignment_join_does_not_fan_out_costs(result):
    hour_entries = [(1, 8, 2), (1, 8, 2), (2, -3, 2), (3, 5, 1), (4, None, 2)]
    summary = result(
        "order_cost_summary",
        job_order=ids("order_id", 1, 2),
        staff=[{"employee_id": 1, "supervisor_id": 2}],
        material=[{"material_id": n, "order_id": 1} for n in (1, 1, 2)],
        work_assignment=make_assignments(
            (1, 1, 1, 2), (1, 1, 5, 6), (1, 2, 1, 2), (1, None, 1, 2)
        ),
        hour_entry=[
            {
                "entry_id": n,
                "employee_id": 1,
                "order_id": 1,
                "hours": hours,
                "entered_by": entered_by,
            }
            for n, hours, entered_by in hour_entries
        ],
    )
    assert summary == [(1, 200, 5, 1000, 1200, 2), (2, 0, 0, 0, 0, 0)]


def test_single_day_period_is_valid(result):
    rows = make_assignments((1, 1, 5, 5), (1, None, 5, 4), (1, 3, 5, None))
    expected = [("work_assignment", "1/", december_date(5), december_date(4))]
    assert result("check_periods", work_assignment=rows) == expected


def test_wage_is_valid_with_one_day_of_employment_in_month(result):
    staff = [
        {"employee_id": 1, "hired_on": date(2024, 3, 31), "left_on": date(2024, 4, 1)}
    ]
    rows = make_payslips(
        "wage",
        *((1, date(2024, month, 2), Decimal(month - 1)) for month in range(1, 6))
    )
    assert result("wages_outside_employment", staff=staff, payslip=rows) == [
        (1, date(2024, 2, 2), 1, "before_hiring"),
        (1, date(2024, 5, 2), 4, "after_leaving"),
    ]


def test_equipment_of_leavers_and_buyer_contacts(result):
    staff = [{"employee_id": n, "left_on": december_date(29 + n)} for n in (1, 2, 3)]
    equipment = [
        {"equipment_id": n, "employee_id": employee_id}
        for n, employee_id in enumerate([1, 1, 2])
    ]
    assert result("equipment_of_leavers", staff=staff, equipment=equipment) == [
        (1, december_date(30), 2, 200)
    ]
    tables = {
        "employee": ids("employee_id", 1, 3, 4),
        "buyer": ids("employee_id", 1, 1, 2, 4),
    }
    contacts = result("buyer_contacts", "employee_id", "left_on", staff=staff, **tables)
    assert contacts == [(1, december_date(30))]
