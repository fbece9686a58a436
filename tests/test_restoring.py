"""Order restore tests: rows are live or archived, live records are unchanged, no new orphans."""

from datetime import date

import pytest

from sitebook import Database
from sitebook.model import JOB_ORDER
from sitebook.plans.loading.tables import load_database
from sitebook.plans.storage.archive import COPIED_TABLES, MOVED_TABLES, archive_orders
from sitebook.plans.storage.restoring import restore_orders
from sitebook.sources.run import Run
from tests.comparison import sort_rows, collect_sorted
from tests.tables import ids, purchases, rows, write_tables

ORDERS = rows(
    "order_id client_id end_date",
    (1, 1, date(2021, 5, 1)),
    (2, 2, date(2022, 12, 31)),
    (3, 2, date(2023, 1, 1)),
    (4, 1, date(2023, 6, 1)),
)


def test_incremental_restore_reverses_archiving(spark, data_root, out, as_if_large):
    sample_dir = str(data_root / "sf0.001")
    archived = collect_sorted(archive_orders(spark, sample_dir, f"{out}/1"))
    first_batch = collect_sorted(
        restore_orders(spark, f"{out}/1", f"{out}/2", date(2023, 1, 1))
    )
    second_batch = collect_sorted(restore_orders(spark, f"{out}/2", f"{out}/3"))
    expected = [
        (name, key, "restored", n)
        for name, key, action, n in archived
        if action == "moved"
    ]
    assert (
        first_batch
        and second_batch
        and sort_rows(first_batch + second_batch) == expected
    )
    db_dirs = sample_dir, f"{out}/3", f"{out}/3/archive"
    source_db, live_db, archive_db = (Database(spark, db_dir) for db_dir in db_dirs)
    for name in (table.name for table in MOVED_TABLES):
        assert collect_sorted(live_db[name]) == collect_sorted(source_db[name])
        assert archive_db[name].isEmpty()
    for name in (table.name for table in COPIED_TABLES):
        assert live_db.paths(name) == source_db.paths(name)
    assert collect_sorted(archive_orders(spark, f"{out}/3", f"{out}/4")) == archived


def test_restore_keeps_other_files_and_does_not_mark_duplicate_keys_as_loaded(
    spark, tmp_path, out
):
    raw_dir = write_tables(
        tmp_path / "raw",
        firm_client=ids("client_id", 1, 2),
        job_order=ORDERS,
        employee=ids("employee_id", 1),
        work_assignment=rows("order_id employee_id", (1, 1), (3, 1)),
        material=purchases("order_id", (3,), (1,), (4,)),
    )
    archive_orders(spark, raw_dir, f"{out}/1", date(2022, 1, 1))
    archive_orders(spark, f"{out}/1", f"{out}/2")
    load_database(spark, f"{out}/2", f"{out}/3")
    restore_orders(spark, f"{out}/3", f"{out}/4", order_id=3)
    db_dirs = f"{out}/1/archive", f"{out}/3", f"{out}/4", f"{out}/4/archive"
    first_archive_db, loaded_db, live_db, archive_db = (
        Database(spark, db_dir) for db_dir in db_dirs
    )
    for name in (table.name for table in MOVED_TABLES):
        assert set(first_archive_db.paths(name)) <= set(archive_db.paths(name))
        assert set(loaded_db.paths(name)) < set(live_db.paths(name))
    assert live_db["material"].count() == 2 and live_db.records("material").count() == 1
    assert live_db.is_unique("work_assignment")


def test_restore_skips_order_already_in_live_table(spark, tmp_path, out):
    raw_dir = write_tables(
        tmp_path / "raw", job_order=ORDERS, material=purchases("order_id", (3,))
    )
    archive_orders(spark, raw_dir, f"{out}/1")
    redelivered_dir = write_tables(tmp_path / "again", job_order=ORDERS[2:3])
    with Run(spark, f"{out}/1", f"{out}/2", "deliver", [JOB_ORDER]) as run:
        run.extend(JOB_ORDER, *Database(spark, redelivered_dir).paths("job_order"))
    assert (
        collect_sorted(restore_orders(spark, f"{out}/2", f"{out}/3", order_id=3)) == []
    )
    assert Database(spark, f"{out}/3/archive")["material"].count() == 2


def test_restore_without_archive_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no orders were archived"):
        restore_orders(spark, write_tables(tmp_path / "raw"))
