"""Edge-case tests for people and purchase reports, with synthetic rows and hand-computed results."""

from datetime import date, datetime

from sitebook.plans.reports.directory import search_everywhere
from tests.comparison import collect_sorted
from tests.tables import DEFAULT_DATE, edit, ids, purchases, rows, write_tables


def march_date(day: int) -> date:
    return date(2024, 3, day)


def test_direct_reports(result):
    employee = rows("employee_id last_name", (1, "Buk"), (2, "Habr"), (8, "Smrk"))
    edges = [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 2),
        (3, 1),
        (4, 8),
        (5, 3),
        (6, None),
        (6, 9),
        (None, 1),
    ]
    staff = rows("employee_id supervisor_id", *edges)
    assert result("direct_reports", employee=employee, staff=staff) == [
        (1, 1, "Buk", 2),
        (2, 1, "Buk", 0),
        (3, 1, "Buk", 1),
        (4, 8, None, 0),
        (5, 3, None, 0),
        (6, 9, None, 0),
    ]


def test_crew_roster(result):
    assignments = [
        (1, 1, None),
        (1, 1, None),
        (1, 1, DEFAULT_DATE),
        (2, 9, None),
        (2, None, None),
    ]
    assert result(
        "crew_roster",
        *("employee_id", "order_id", "date_to", "work_kind", "city", "status"),
        employee=ids("employee_id", 1, 2, 3),
        job_order=[{"order_id": 1, "status": "halted"}],
        work_assignment=rows(
            "employee_id order_id date_to", *assignments, (9, 1), (None, 1)
        ),
    ) == [
        (1, 1, DEFAULT_DATE, "roofing", "Brno", "halted"),
        (1, 1, None, "roofing", "Brno", "halted"),
        (2, 9, None, "roofing", None, None),
        (2, None, None, "roofing", None, None),
        (3, None, None, None, None, None),
    ]


def test_employee_directory(result):
    assert result(
        "employee_directory",
        *(
            "employee_id",
            "is_contractor",
            "is_staff",
            "is_buyer",
            "company_name",
            "hourly_rate",
        ),
        employee=ids("employee_id", 1, 2, 3),
        contractor=rows(
            "employee_id company_name", (1, None), (1, "Beta"), (1, "Alfa"), (9, "X")
        ),
        staff=rows(
            "employee_id health_card hourly_rate",
            (1, None, 1),
            (1, "7", 2),
            (2, "7", 3),
        ),
        buyer=ids("employee_id", 1, 1, 3),
    ) == [
        (1, True, True, True, "Alfa", 2),
        (2, False, True, False, None, 3),
        (3, False, False, False, None, None),
    ]


def test_shared_identifiers(result):
    accounts = [
        (4, "junk", 7),
        (2, "junk", 7),
        (3, "junk ", None),
        (5, "", None),
        (6, "", 70),
    ]
    cards = [(1, "012", "A"), (1, "012", "A"), (2, "12", "a"), (None, "12", "A")]
    assert result(
        "shared_identifiers",
        employee=rows("employee_id bank_account payment_symbol", *accounts),
        staff=rows("employee_id health_card id_card", *cards),
        contractor=ids("employee_id", 9, 8, 8, 7),
    ) == [
        ("bank_account", "junk", 2, 2),
        ("company_id", "00000019", 3, 7),
        ("payment_symbol", "7", 2, 2),
    ]


def test_unauthorized_changes(result):
    start = datetime(2025, 1, 6)
    end = datetime(2025, 1, 7, 23, 59, 59)
    events = [
        (1, datetime(2025, 1, 5, 23, 59)),
        (1, start),
        (1, end),
        (1, datetime(2025, 1, 8)),
    ]
    events += [(None, start), (2, start), (3, start), (4, start)]
    changes = [
        edit(n, "other", "any", made_by=author, changed_at=ts)
        for n, (author, ts) in enumerate(events)
    ]
    employment_periods = [
        (1, start.date(), end.date()),
        (2, DEFAULT_DATE, DEFAULT_DATE),
        (4, None, None),
    ]
    assert result(
        "unauthorized_changes",
        staff=rows("employee_id hired_on left_on", *employment_periods),
        buyer=ids("employee_id", 1, 1, 3, 4),
        record_change=changes * 2,
    ) == [
        (0, 1, "any", "not_employed"),
        (3, 1, "any", "not_employed"),
        (4, None, "any", "no_author"),
        (5, 2, "any", "not_buyer"),
        (6, 3, "any", "not_buyer"),
    ]


def test_double_entered_purchases(result):
    material = purchases(
        "order_id ordered_on price vendor",
        (1, march_date(8), 5, None),
        (1, march_date(1), 5, None),
        (1, march_date(8), 5, None),
        (1, march_date(16), 5, None),
        (1, march_date(16), 5, ""),
        (2, march_date(16), 5, None),
        *[
            (None, march_date(1), 5, None),
            (1, march_date(1), None, None),
            (1, None, 5, None),
        ]
        * 2,
    )
    actual = result("double_entered_purchases", material=material)
    assert actual == [(1, 2, 1, 5, 7), (3, 1, 1, 5, 0)]


def test_purchases_out_of_period(result):
    purchase_rows = [(1, 1, march_date(day)) for day in (2, 5, 10, 11, 13)]
    purchase_rows += [(2, 9, march_date(1)), (9, 2, march_date(30)), (1, 1, None)]
    assert result(
        "purchases_out_of_period",
        job_order=rows(
            "order_id start_date end_date",
            (1, march_date(5), march_date(10)),
            (2, None, None),
        ),
        staff=rows(
            "employee_id hired_on left_on",
            (1, march_date(3), march_date(11)),
            (2, None, None),
        ),
        material=purchases("order_id employee_id ordered_on", *purchase_rows),
    ) == [
        (1, "before_hiring", 1),
        (1, "before_start", 3),
        (4, "after_end", 1),
        (5, "after_end", 3),
        (5, "after_leaving", 2),
    ]


def test_unit_price_trend(result):
    material = purchases(
        "ordered_on price quantity unit",
        (date(2023, 12, 1), 10, 1, "t"),
        (date(2023, 12, 31), 10, 3, "t"),
        (date(2024, 1, 1), 15, 2, "t"),
        (date(2024, 1, 1), 1, 1, "T"),
        (march_date(1), 9, 1, "t"),
        *(
            (date(2024, 2, 1), *rest)
            for rest in [(0, 1, "t"), (1, 0, "t"), (1, 1, None)]
        ),
    )
    assert [row[1:] for row in result("unit_price_trend", material=material)] == [
        ("T", date(2024, 1, 1), 1, 1.0, None),
        ("t", date(2023, 12, 1), 2, 5.0, None),
        ("t", date(2024, 1, 1), 1, 7.5, 1.5),
        ("t", march_date(1), 1, 9.0, None),
    ]


def test_buyer_spend_by_year(result):
    year_end = date(2023, 12, 31)
    year_start = date(2024, 1, 1)
    purchase_rows = [
        (1, year_end, 5),
        (1, year_end, -7),
        (1, year_start, None),
        (1, None, 9),
        (9, year_end, 9),
    ]
    equipment_rows = [(1, 1, year_start), (2, 2, year_end), (3, None, year_end)]
    assert result(
        "buyer_spend_by_year",
        buyer=ids("employee_id", 1, 1, 2, 3, None),
        material=purchases("employee_id ordered_on price", *purchase_rows),
        equipment=rows("equipment_id employee_id bought_on", *equipment_rows),
    ) == [(1, 2023, 2, -2, 0, 0), (1, 2024, 1, 0, 1, 100), (2, 2023, 0, 0, 1, 100)]


def test_material_spend_rollup(result):
    purchase_rows = [
        (1, DEFAULT_DATE, "sand", 5),
        (1, DEFAULT_DATE, None, 2),
        (2, None, "sand", None),
        (9, DEFAULT_DATE, "sand", 1),
    ]
    assert result(
        "material_spend_rollup",
        job_order=rows("order_id city", (1, "Brno"), (2, None), (3, "Aš")),
        material=purchases("order_id ordered_on kind price", *purchase_rows),
    ) == [
        (0, None, None, None, 3, 7),
        (1, 2024, None, None, 2, 7),
        (1, None, None, None, 1, 0),
        (2, 2024, "Brno", None, 2, 7),
        (2, None, None, None, 1, 0),
        (3, 2024, "Brno", "sand", 1, 5),
        (3, 2024, "Brno", None, 1, 2),
        (3, None, None, "sand", 1, 0),
    ]


def test_top_vendors_per_kind(result):
    sand_rows = [
        (" Sand", "ŠTĚRK ", 2),
        ("sand", "štěrk", 2),
        ("SAND", "Zeta", 4),
        ("sand", "beta", 6),
    ]
    other_rows = [
        ("sand", "alfa", 2),
        ("sand", "beta", -6),
        ("sand", " ", 9),
        ("lime", "alfa", 1),
    ]
    material = purchases(
        "kind vendor price",
        *sand_rows,
        *other_rows,
        (None, "alfa", 1),
        ("tar", "alfa", 0),
    )
    assert result("top_vendors_per_kind", material=material) == [
        ("lime", 1, "alfa", 1, 1.0),
        ("sand", 1, "beta", 6, 0.375),
        ("sand", 2, "zeta", 4, 0.25),
        ("sand", 3, "štěrk", 4, 0.25),
    ]


def test_client_statement(result):
    orders = [
        (1, 1, DEFAULT_DATE),
        (2, 1, None),
        (3, 2, DEFAULT_DATE),
        (4, 3, None),
        (5, 4, DEFAULT_DATE),
        (6, 9, None),
    ]
    purchase_rows = [
        (1, 7, march_date(2)),
        (2, -2, march_date(1)),
        (2, None, march_date(9)),
        (3, 5, None),
        (5, -1, DEFAULT_DATE),
    ]
    assert result(
        "client_statement",
        firm_client=ids("client_id", 1, 2, 3, 4, 5),
        job_order=rows("order_id client_id end_date", *orders),
        material=purchases(
            "order_id price ordered_on", *purchase_rows, (6, 99, DEFAULT_DATE)
        ),
    ) == [
        (1, 2, 1, 5, march_date(9), 1),
        (2, 1, 0, 5, None, 1),
        (3, 1, 1, 0, None, 3),
        (4, 1, 0, -1, DEFAULT_DATE, 5),
        (5, 0, 0, 0, None, 3),
    ]


def test_home_orders(result):
    clients = rows("client_id street", (1, "Lipová 1"), (2, ""), (3, None))
    sites = [
        (1, 1, "Lipová 1"),
        (2, 1, "lipová 1"),
        (3, 2, ""),
        (4, 3, None),
        (5, 2, "Lipová 1"),
    ]
    orders = rows("order_id client_id street", *sites)
    actual = result("natural_join_home_orders", firm_client=clients, job_order=orders)
    assert actual == [(1, 1, "Lipová 1", "Brno", "00100", "Dub", "Ota", None, None)]


def test_overpriced_purchases(result):
    purchase_rows = [(DEFAULT_DATE, price, 1) for price in (1, 2, 2, 4, 9)] + [
        (DEFAULT_DATE, 19, 2)
    ]
    ignored_rows = [
        (date(2023, 3, 4), 99, 1),
        (None, 99, 1),
        (DEFAULT_DATE, 99, 0),
        (DEFAULT_DATE, 0, 1),
    ]
    material = purchases("ordered_on price quantity", *purchase_rows, *ignored_rows)
    assert result("overpriced_purchases", material=material) == [
        (6, None, "rebar", 9.5, 3.0)
    ]


def test_order_running_cost(result):
    purchase_rows = [
        (1, march_date(2), 5),
        (1, march_date(1), None),
        (1, march_date(2), -7),
    ]
    material = purchases(
        "order_id ordered_on price",
        *purchase_rows,
        (1, None, 9),
        (None, DEFAULT_DATE, 9),
    )
    assert result("order_running_cost", material=material) == [
        (1, 1, march_date(2), 2, 5),
        (2, 1, march_date(1), 1, 0),
        (3, 1, march_date(2), 3, -2),
    ]


def test_regular_coworkers(result):
    orders_by_employee = {
        2: [1, 2, 3, 4, None],
        1: [1, 2, 3, 3],
        3: [1, 2, 2, None],
        None: [1, 2, 3],
    }
    assignments = rows(
        "employee_id order_id",
        *(
            (employee_id, order_id)
            for employee_id, order_ids in orders_by_employee.items()
            for order_id in order_ids
        ),
    )
    assert result("regular_coworkers", work_assignment=assignments) == [(1, 2, 3, 0.75)]


def test_supervisor_chains_cycles_and_team_totals(result):
    edges = [
        (1, None),
        (2, 1),
        (2, None),
        (3, 2),
        (4, 99),
        (5, 6),
        (6, 5),
        (7, 6),
        (8, 8),
    ]
    staff = rows("employee_id supervisor_id", *edges)
    assert result("supervisor_chains", staff=staff) == [
        *((employee_id, "top", 1, employee_id - 1) for employee_id in (1, 2, 3)),
        (4, "broken", 4, 0),
        *((employee_id, "cycle", None, None) for employee_id in (5, 6, 7, 8)),
    ]
    assert result("supervisor_cycles", staff=staff) == [(5, 5, 2), (6, 5, 2), (8, 8, 1)]
    wages = [
        (3, DEFAULT_DATE, 10),
        (3, DEFAULT_DATE, 20),
        (3, date(2025, 1, 1), 9),
        (2, DEFAULT_DATE, -1),
        (5, DEFAULT_DATE, 4),
    ]
    payslips = rows("employee_id pay_month wage", *wages)
    assert result("team_totals", staff=staff, payslip=payslips) == [
        (1, 0, 2, 9),
        (2, -1, 1, 10),
        (3, 10, 0, 0),
        (4, 0, 0, 0),
        (5, 4, 2, 0),
        (6, 0, 2, 4),
        (7, 0, 0, 0),
        (8, 0, 0, 0),
    ]


def test_similar_clients(result):
    names = [(1, " DUB "), (2, "D😀b"), (3, "Dubec"), (4, "Dub", "Aš"), (5, "")]
    clients = rows("client_id last_name city", *names)
    assert result("similar_clients", firm_client=clients) == [(1, 2, 1), (1, 3, 2)]


def test_client_clusters(result):
    contacts = [(3, " A@b", "1"), (2, "a@B", "+420 000-111-222"), (1, "", "000111222")]
    contacts += [(4, "", "1"), (5, "É@b", None), (6, "é@b", None)]
    assert result(
        "client_clusters", firm_client=rows("client_id email phone", *contacts)
    ) == [
        *((client_id, 1, 3) for client_id in (1, 2, 3)),
        *((client_id, client_id, 1) for client_id in (4, 5, 6)),
    ]


def test_search_everywhere(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path,
        firm_client=rows("client_id phone street", (1, "19", "19"), (2, "19 ", None)),
        employee=rows("employee_id last_name payment_symbol", (3, "19", 19)),
        staff=rows("employee_id health_card", (4, "19"), (4, "19"), (None, "19")),
    )
    assert collect_sorted(search_everywhere(spark, raw_dir, text="19")) == [
        ("firm_client", 1, "phone"),
        ("firm_client", 1, "street"),
        ("staff", 4, "health_card"),
        ("staff", None, "health_card"),
    ]
