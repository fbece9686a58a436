"""Test the link change feed and the jobs that repair relationships between tables."""

from datetime import date
from random import Random

from sitebook import Database
from sitebook.model import BUYER, STAFF, WORK_ASSIGNMENT
from sitebook.plans.clients.duplicates import consolidate_clients
from sitebook.plans.workforce.assignments import hours_without_assignment
from sitebook.plans.workforce.upkeep import backfill_assignments, offboard_leavers
from tests.comparison import collect_sorted
from tests.tables import ids, write_tables


def march_date(day: int) -> date:
    return date(2024, 3, day)


def test_backfill_leaves_only_rejected_pairs_unassigned(spark, tmp_path, out):
    assignment_key = {"order_id": 1, "employee_id": 1}
    bookings = [(1, 2), (1, 9), (1, 20), (2, 5), (2, 7), (3, 5)]
    raw_dir = write_tables(
        tmp_path / "raw",
        job_order=ids("order_id", 1),
        employee=ids("employee_id", 1, 2),
        work_assignment=[
            *[assignment_key | {"date_to": march_date(6)}] * 2,
            assignment_key | {"date_from": march_date(20)},
        ],
        hour_entry=[
            {
                "entry_id": n,
                "order_id": 1,
                "employee_id": employee_id,
                "work_date": march_date(day),
            }
            for n, (employee_id, day) in enumerate(bookings)
        ],
    )
    backfill_assignments(spark, raw_dir, f"{out}/1")
    rerun_df = backfill_assignments(spark, f"{out}/1", f"{out}/2")
    assert collect_sorted(rerun_df) == [(1, 3, None, None, None, 1, "refused")]
    assert collect_sorted(Database(spark, f"{out}/2")["work_assignment"]) == [
        *[(1, 1, march_date(2), march_date(9), "roofing")] * 2,
        (1, 1, march_date(20), None, "roofing"),
        (1, 2, march_date(5), march_date(7), "booked hours"),
    ]
    assert collect_sorted(
        hours_without_assignment(spark, f"{out}/2").select("employee_id")
    ) == [(3,)]


def test_offboarding_reassignment_is_idempotent(spark, tmp_path, out):
    supervisors = {1: None, 2: 1, 3: 2, 4: 3, 5: 5}
    raw_dir = write_tables(
        tmp_path / "raw",
        staff=[
            {
                "employee_id": n,
                "supervisor_id": supervisor_id,
                "left_on": march_date(9) if n in (3, 5) else None,
            }
            for n, supervisor_id in supervisors.items()
        ],
        buyer=ids("employee_id", 1, 3, 5),
        equipment=[{"equipment_id": n, "employee_id": n} for n in (3, 5)],
        work_assignment=[
            {"order_id": 1, "employee_id": 3, "date_from": march_date(n)}
            for n in (9, 10)
        ],
    )
    assert offboard_leavers(spark, raw_dir, f"{out}/1").count() == 4
    rerun_df = offboard_leavers(spark, f"{out}/1", f"{out}/2")
    assert collect_sorted(rerun_df) == [("equipment", 5, 5, None, None)]
    db = Database(spark, f"{out}/2")
    assert dict(
        collect_sorted(db["staff"].select("employee_id", "supervisor_id"))
    ) == supervisors | {4: 2}
    assert collect_sorted(db["equipment"].select("equipment_id", "employee_id")) == [
        (3, 1),
        (5, 5),
    ]
    assert collect_sorted(db["work_assignment"].select("date_to")) == [
        (march_date(9),),
        (None,),
    ]
    assert collect_sorted(db.dataset("unclaimed_equipment")) == [(5, 5)]


def test_client_deduplication_requires_similar_name_and_shared_contact(
    spark, tmp_path, out
):
    other_phone = {"phone": "000999888"}
    other_email = {"email": "b@firm.test"}
    clients = {
        1: {},
        2: other_phone | {"last_name": "Dubec"},
        9: other_phone | other_email | {"last_name": "Dubecky"},
        4: {"phone": "1", "email": ""},
        5: {"last_name": "Javor"},
    }
    raw_dir = write_tables(
        tmp_path / "raw",
        firm_client=[{"client_id": n} | overrides for n, overrides in clients.items()],
        job_order=[
            {"order_id": n, "client_id": c}
            for n, c in enumerate([9, 9, 2, 4, 77, None])
        ],
    )
    assert collect_sorted(consolidate_clients(spark, raw_dir, out)) == [
        (1, 1, 0, 3),
        (2, 1, 1, 0),
        (4, 4, 1, 1),
        (5, 5, 0, 0),
        (9, 1, 2, 0),
    ]
    db = Database(spark, out)
    assert collect_sorted(db.keys("firm_client")) == [(1,), (4,), (5,)]
    assert [row[-1] for row in collect_sorted(db["job_order"])] == [
        1,
        1,
        1,
        4,
        77,
        None,
    ]
    removed_df = db.dataset("firm_client").where("removed")
    assert collect_sorted(removed_df.select("last_name", "survivor_id")) == [
        ("Dubec", 1),
        ("Dubecky", 1),
    ]
    assert db.marks["issued:firm_client.client_id"] == 9
