"""Check the state written by jobs that modify tables, including chained and restarted runs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import MATERIAL, TABLES
from sitebook.operators import counters
from sitebook.plans.changes.deletions import (
    delete_employees,
    delete_orders,
    settle_deletions,
)
from sitebook.plans.changes.derived import refresh_material_costs
from sitebook.plans.changes.inserts import append_material, onboard_employees
from sitebook.plans.changes.merges import merge_equipment, merge_orders, merge_payslips
from sitebook.plans.changes.replay import replay_changes
from sitebook.plans.loading.tables import load_payslips
from sitebook.plans.payroll.cycle import (
    close_payslips,
    open_payslips,
    payment_orders,
    record_hours,
    run_payroll,
)
from sitebook.plans.quality.checks import check_foreign_keys
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted
from tests.faults import stopped_at
from tests.plans import get_physical_plan
from tests.tables import FEED_START, deliver, edit, ids, write_rows, write_tables

MARCH = date(2024, 3, 1)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (append_material, "material"),
        (onboard_employees, "contractor"),
        (merge_orders, "job_order"),
        (merge_payslips, "payslip"),
        (delete_orders, "material"),
        (open_payslips, "payslip"),
        (record_hours, "payslip"),
        (close_payslips, "payslip"),
    ],
)
def test_changes_are_applied_exactly_once(spark, hostile_dir, out, job, table):
    with stopped_at(f"/{table}"):
        job(spark, hostile_dir, f"{out}/1")
    with pytest.raises(FileNotFoundError, match="has not finished"):
        Database(spark, f"{out}/1")
    assert_matches_sql(
        job(spark, hostile_dir, f"{out}/1"), expected_sql(job), hostile_dir
    )
    job(spark, f"{out}/1", f"{out}/2")
    before_df, first_run_df, second_run_df = (
        Database(spark, d)[table] for d in (hostile_dir, f"{out}/1", f"{out}/2")
    )
    assert (
        collect_sorted(before_df)
        != collect_sorted(first_run_df)
        == collect_sorted(second_run_df)
    )


def test_last_id_pushes_down_counter_filter_and_detects_new_ids(spark, tmp_path, out):
    raw_dir = write_tables(
        tmp_path / "raw",
        buyer=ids("employee_id", 1),
        job_order=ids("order_id", 1),
        material=ids("material_id", 3, 7),
        record_change=[edit(1, "insert", "material", order_id=1, employee_id=1)],
    )
    append_material(spark, raw_dir, out)
    db = Database(spark, out)
    assert "GreaterThan(material_id,8)" in get_physical_plan(
        counters.find_ids_above_counter(db, MATERIAL)
    )
    assert counters.last_id(db, MATERIAL) == 8
    deliver(raw_dir, "material", ids("material_id", 20))
    assert counters.last_id(db, MATERIAL) == 20


def test_incremental_merge_does_not_reuse_deleted_ids(spark, tmp_path, out):
    raw_dir = write_tables(
        tmp_path / "raw",
        buyer=ids("employee_id", 1),
        equipment=[{"equipment_id": n, "employee_id": 1} for n in (1, 7)],
        record_change=[
            edit(1, "delete", "equipment", equipment_id=7),
            edit(
                2,
                "insert",
                "equipment",
                {"price": "-1", "bought_on": "soon"},
                employee_id=2,
            ),
            edit(3, "update", "equipment", {"state": "worn"}, equipment_id=9),
        ],
    )
    merge_equipment(spark, raw_dir, f"{out}/1")
    rejected_df = Database(spark, f"{out}/1").dataset("quarantine/equipment_edits")
    assert collect_sorted(rejected_df.select("change_id", "violations")) == [
        (2, "parent:employee_id,range:price,type:bought_on"),
        (3, "unknown:equipment_id"),
    ]
    deliver(raw_dir, "record_change", [edit(4, "insert", "equipment", employee_id=1)])
    merged_df = merge_equipment(spark, f"{out}/1", f"{out}/2")
    assert collect_sorted(merged_df.select("equipment_id", "origin")) == [
        (1, "kept"),
        (8, "inserted"),
    ]


def test_append_preserves_existing_rows(spark, hostile_dir, out):
    inserted_df = (
        append_material(spark, hostile_dir, out)
        .where("violations = ''")
        .select("material_id")
    )
    before_df = Database(spark, hostile_dir)["material"]
    after_df = Database(spark, out)["material"]
    assert before_df.exceptAll(after_df).isEmpty()
    assert collect_sorted(
        after_df.exceptAll(before_df).select("material_id")
    ) == collect_sorted(inserted_df)


def test_onboarding_resumes_id_and_payment_symbol_counters(spark, tmp_path, out):
    company = {
        "company_id": "00000019",
        "vat_id": "CZ00000019",
        "company_name": "Made Up",
    }
    feed = [
        edit(1, "insert", "employee"),
        edit(2, "insert", "employee", {"payment_symbol": None}),
    ]
    raw_dir = write_tables(tmp_path / "raw", record_change=feed)
    onboard_employees(spark, raw_dir, f"{out}/1")
    deliver(raw_dir, "record_change", [edit(3, "insert", "employee", company)])
    onboard_employees(spark, f"{out}/1", f"{out}/2")
    db = Database(spark, f"{out}/2")
    generated_columns = ("employee_id", "payment_symbol", "account_valid")
    employees_df = db.with_computed("employee").select(*generated_columns)
    assert collect_sorted(employees_df) == [
        (1, 10_000_000, 1),
        (2, None, 1),
        (3, 10_000_001, 1),
    ]
    assert collect_sorted(db.with_computed("contractor")) == [(3, *company.values(), 1)]


def test_delete_employees_accounts_for_all_rows_and_creates_no_orphans(
    spark, hostile_dir, out
):
    delete_employees(spark, hostile_dir, out)
    before_db = Database(spark, hostile_dir)
    after_db = Database(spark, out)
    for table in TABLES:
        if table.name in after_db.datasets:
            columns = [column for column in table.columns if column != "supervisor_id"]
            removed = collect_sorted(
                after_db.dataset(table.name).where("removed").select(*columns)
            )
            remaining = collect_sorted(after_db[table.name].select(*columns))
            assert sort_rows(removed + remaining) == collect_sorted(
                before_db[table.name].select(*columns)
            )
    orphans_before, orphans_after = (
        collect_sorted(check_foreign_keys(spark, data_dir))
        for data_dir in (hostile_dir, out)
    )
    assert {row[:3] for row in orphans_after} <= {row[:3] for row in orphans_before}
    blocked_ids = collect_sorted(after_db.dataset("blocked").select("target_id"))
    assert blocked_ids and set(blocked_ids) <= set(
        collect_sorted(after_db.keys("employee"))
    )


def test_material_costs_are_refreshed_incrementally(spark, tmp_path, out):
    raw_dir = write_tables(
        tmp_path / "raw",
        job_order=ids("order_id", 1),
        material=[{"material_id": n, "order_id": 1} for n in (1, 1, 2)],
        record_change=[edit(1, "update", "material", {"price": 130}, material_id=1)],
    )
    assert collect_sorted(refresh_material_costs(spark, raw_dir, f"{out}/1")) == [
        (1, 200, 230)
    ]
    deliver(raw_dir, "record_change", [edit(2, "delete", "material", material_id=2)])
    assert collect_sorted(refresh_material_costs(spark, f"{out}/1", f"{out}/2")) == [
        (1, 200, 130)
    ]
    assert not Path(out, "2", "stored_material_costs").exists()
    deliver(raw_dir, "material", [{"material_id": 3, "order_id": 1}])
    assert collect_sorted(refresh_material_costs(spark, f"{out}/2", f"{out}/3")) == [
        (1, 300, 230)
    ]


def test_monthly_payroll_cycle_end_to_end(spark, tmp_path, out):
    entries = [{"hours": 100}, {"hours": -8}, {"entered_by": 2}, {"hours": None}]
    entries += [{"hours": 60_000, "work_date": date(2024, 4, day)} for day in (1, 2)]
    raw_dir = write_tables(
        tmp_path / "raw",
        employee=ids("employee_id", 1, 2),
        staff=[{"employee_id": 1}, {"employee_id": 2, "supervisor_id": 1}],
        payslip=[{"employee_id": 1, "pay_month": MARCH, "wage": Decimal(0)}],
        hour_entry=[
            {"entry_id": entry_id, "employee_id": 2, "entered_by": 1} | entry
            for entry_id, entry in enumerate(entries)
        ],
    )
    assert collect_sorted(open_payslips(spark, raw_dir, f"{out}/1", MARCH, MARCH)) == [
        (2, MARCH)
    ]
    record_hours(spark, f"{out}/1", f"{out}/2")
    assert collect_sorted(close_payslips(spark, f"{out}/2", f"{out}/3")) == [
        (2, MARCH, 92, 200, 18_400)
    ]
    payment_orders(spark, f"{out}/3", f"{out}/4")
    db = Database(spark, f"{out}/4")
    assert collect_sorted(
        db.dataset("quarantine/hour_entry").select("entry_id", "violations")
    ) == [
        (2, "supervisor:entered_by"),
        (3, "required:hours"),
        (4, "size:hours"),
        (5, "size:hours"),
    ]
    transfers_df = spark.read.parquet(
        f"{db.datasets['transfers']['path']}/outcome=pay/month=2024-03"
    )
    assert collect_sorted(transfers_df.select("employee_id", "amount")) == [(2, 18_400)]


def test_refresh_validates_only_new_edits_including_late_arrivals(spark, tmp_path, out):
    def make_price_update(change_id: int, material_id: int, price: int) -> dict:
        return edit(
            change_id, "update", "material", {"price": price}, material_id=material_id
        )

    raw_dir = write_tables(
        tmp_path / "raw",
        job_order=ids("order_id", 1),
        buyer=ids("employee_id", 1),
        material=[{"material_id": n, "order_id": 1} for n in (1, 2, 3)],
        record_change=[
            make_price_update(5, 1, 110),
            edit(6, "delete", "material", material_id=2),
            edit(7, "insert", "material", order_id=1, employee_id=1),
        ],
    )
    assert collect_sorted(refresh_material_costs(spark, raw_dir, f"{out}/1")) == [
        (1, 300, 310)
    ]
    late_edits = [
        make_price_update(7 + n, n, 1000 * n) | {"changed_at": FEED_START}
        for n in (1, 2, 3)
    ]
    deliver(
        raw_dir,
        "record_change",
        [*late_edits, edit(7, "insert", "material", order_id=1, employee_id=1)],
    )
    refreshed_df = refresh_material_costs(spark, f"{out}/1", f"{out}/2")
    assert_matches_sql(refreshed_df, expected_sql(refresh_material_costs), raw_dir)
    validated_df = Database(spark, f"{out}/2").dataset("cost_edits")
    assert collect_sorted(validated_df.select("change_id")) == [(8,), (9,), (10,)]
    assert collect_sorted(refresh_material_costs(spark, f"{out}/2", f"{out}/3")) == [
        (1, 300, 3210)
    ]


def test_detects_overwritten_file_of_same_size(spark, tmp_path, out):
    purchase = {"material_id": 1, "order_id": 1}
    raw_dir = write_tables(
        tmp_path / "raw", job_order=ids("order_id", 1), material=[purchase]
    )
    refresh_material_costs(spark, raw_dir, f"{out}/1")
    part_file = Path(raw_dir, "material.parquet", "part-0.parquet")
    original_size = part_file.stat().st_size
    write_rows(part_file, "material", [purchase | {"price": Decimal(200)}])
    assert part_file.stat().st_size == original_size
    assert collect_sorted(refresh_material_costs(spark, f"{out}/1", f"{out}/2")) == [
        (1, 200, 200)
    ]
    with pytest.raises(FileExistsError):
        refresh_material_costs(spark, raw_dir, f"{out}/1")


@pytest.mark.parametrize("finish", [delete_orders, settle_deletions, replay_changes])
def test_order_deletes_from_merge_cascade_in_later_job(spark, tmp_path, out, finish):
    raw_dir = write_tables(
        tmp_path / "raw",
        job_order=ids("order_id", 1, 2),
        work_assignment=ids("order_id", 1, 2, 9),
        material=[{"material_id": n, "order_id": n} for n in (1, 2, 9)],
        record_change=[edit(n, "delete", "job_order", order_id=n) for n in (1, 9)],
    )
    merge_orders(spark, raw_dir, f"{out}/1")
    finish(spark, f"{out}/1", f"{out}/2")
    db = Database(spark, f"{out}/2")
    for name in ("work_assignment", "material"):
        assert collect_sorted(db[name].select("order_id")) == [(2,), (9,)]
    assert "pending_cascades" not in db.datasets


def get_bank_transfers(spark, data_dir: str) -> list[tuple]:
    transfers_df = (
        Database(spark, data_dir).dataset("transfers").where("outcome = 'pay'")
    )
    return collect_sorted(transfers_df.select("employee_id", "pay_month", "amount"))


def test_transfers_are_issued_exactly_once(spark, tmp_path, out):
    payslip = {"employee_id": 1, "pay_month": MARCH, "wage": Decimal(5)}
    april = date(2024, 4, 1)
    raw_dir = write_tables(
        tmp_path / "raw", employee=ids("employee_id", 1), payslip=[payslip]
    )
    first_run_rows = collect_sorted(payment_orders(spark, raw_dir, f"{out}/1"))
    assert (
        collect_sorted(payment_orders(spark, f"{out}/1", f"{out}/2")) == first_run_rows
    )
    deliver(raw_dir, "payslip", [payslip | {"pay_month": april}])
    third_run_df = payment_orders(spark, f"{out}/2", f"{out}/3")
    assert collect_sorted(third_run_df.select("outcome")) == [("pay",)] * 2
    transfers_per_run = [get_bank_transfers(spark, f"{out}/{n}") for n in (1, 2, 3)]
    assert transfers_per_run == [[(1, MARCH, 5)], [], [(1, april, 5)]]


@pytest.mark.parametrize("pay", [payment_orders, run_payroll])
def test_new_extract_inherits_ledger_from_previous_run(spark, tmp_path, out, pay):
    months = [date(2024, month, 1) for month in (3, 4, 5)]
    payslips = [
        {"employee_id": 1, "pay_month": month, "wage": Decimal(5)} for month in months
    ]
    first_extract, second_extract, third_extract = (
        write_tables(
            tmp_path / str(n), employee=ids("employee_id", 1), payslip=payslips[:n]
        )
        for n in (1, 2, 3)
    )
    payment_orders(spark, first_extract, f"{out}/1")
    load_payslips(spark, second_extract, f"{out}/loaded", earlier_load=f"{out}/1")
    pay(spark, f"{out}/loaded", f"{out}/2")
    assert pay(spark, third_extract, f"{out}/3", earlier_run=f"{out}/2").count() == 3
    assert (
        payment_orders(spark, f"{out}/3", f"{out}/4", earlier_run=f"{out}/2").count()
        == 3
    )
    transfers_per_run = [get_bank_transfers(spark, f"{out}/{n}") for n in (1, 2, 3, 4)]
    assert transfers_per_run == [*([(1, month, 5)] for month in months), []]
    with pytest.raises(FileNotFoundError, match="not the output of a job"):
        payment_orders(spark, third_extract, earlier_run=f"{out}/mistyped")


def test_run_payroll_resumes_after_failure_and_is_idempotent(spark, tmp_path, out):
    month = {"pay_month": "2024-03"}
    raw_dir = write_tables(
        tmp_path / "raw",
        employee=[
            *ids("employee_id", 1, 2, 3),
            {"employee_id": 4, "bank_account": "18/9900"},
        ],
        staff=[{"employee_id": n, "supervisor_id": 1} for n in (1, 2, 3, 4)],
        payslip=[{"employee_id": 9, "pay_month": MARCH, "wage": Decimal(1)}],
        hour_entry=[
            {"entry_id": n, "employee_id": n, "entered_by": 1} for n in (2, 3, 4)
        ],
        record_change=[
            edit(
                1, "update", "payslip", month | {"hours": 10, "bonus": 7}, employee_id=3
            ),
            edit(2, "update", "payslip", month | {"wage": 50}, employee_id=4),
            edit(3, "insert", "payslip", month | {"hours": 1}, employee_id=1),
        ],
    )
    with stopped_at("/closed/payslip"):
        run_payroll(spark, raw_dir, f"{out}/1", MARCH, MARCH)
    for source_dir, target_dir in ((raw_dir, f"{out}/1"), (f"{out}/1", f"{out}/2")):
        assert collect_sorted(
            run_payroll(spark, source_dir, target_dir, MARCH, MARCH)
        ) == [
            (1, MARCH, None, None, None, None, None, None, "open"),
            (2, MARCH, 8, 1600, None, None, None, 1600, "pay"),
            (3, MARCH, 10, 2000, None, None, 7, 2007, "pay"),
            (4, MARCH, 8, 50, None, None, None, 50, "bad_account"),
            (9, MARCH, None, 1, None, None, None, None, "no_employee"),
        ]
    assert get_bank_transfers(spark, f"{out}/1") == [(2, MARCH, 1600), (3, MARCH, 2007)]
    assert get_bank_transfers(spark, f"{out}/2") == []
    rejected_df = Database(spark, f"{out}/1").dataset("quarantine/payslip_edits")
    assert collect_sorted(rejected_df.select("change_id", "violations")) == [
        (3, "duplicate")
    ]
