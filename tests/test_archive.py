"""Check that archiving does not lose, duplicate or orphan rows in the archive or the live tables."""

import random
from datetime import date

import pytest

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import JOB_ORDER, MATERIAL
from sitebook.operators import counters
from sitebook.operators.hierarchy import find_nodes_and_ancestors
from sitebook.plans.quality.checks import check_foreign_keys
from sitebook.plans.storage.archive import COPIED_TABLES, MOVED_TABLES, archive_orders
from sitebook.sources.run import Run
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted
from tests.tables import ids, write_tables

ARCHIVABLE_DATE = date(2023, 12, 31)


def test_copies_only_rows_referenced_by_moved_rows(spark, tmp_path, out, monkeypatch):
    raw_dir = write_tables(
        tmp_path / "raw",
        firm_client=ids("client_id", 1, 2),
        job_order=[
            {"order_id": 9, "client_id": 1, "end_date": ARCHIVABLE_DATE},
            {"order_id": 2, "client_id": 2, "end_date": date(2024, 1, 1)},
            {"order_id": 3, "client_id": 2},
        ],
        employee=ids("employee_id", *range(1, 8)),
        staff=[
            {"employee_id": employee_id, "supervisor_id": supervisor_id}
            for employee_id, supervisor_id in [
                (1, 2),
                (1, 3),
                (2, 1),
                (3, 99),
                (4, 5),
                (5, None),
                (6, 7),
            ]
        ],
        buyer=ids("employee_id", 1, 1, 7),
        work_assignment=[
            {"order_id": 9, "employee_id": employee_id} for employee_id in (4, None)
        ],
        material=[
            {"material_id": n, "order_id": 9, "employee_id": n} for n in (1, 1, 6)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "_manifest", lambda run: 1 / 0)
        archive_orders(spark, raw_dir, out)
    for output_dir in (out, f"{out}/archive"):
        with pytest.raises(FileNotFoundError, match="has not finished"):
            Database(spark, output_dir)
    assert collect_sorted(archive_orders(spark, raw_dir, out)) == [
        ("buyer", "1", "copied", 2),
        *(("employee", employee_id, "copied", 1) for employee_id in "1234"),
        ("firm_client", "1", "copied", 1),
        ("job_order", "9", "moved", 1),
        ("material", "1", "moved", 2),
        ("material", "6", "moved", 1),
        *(
            ("staff", employee_id, "copied", 2 if employee_id == "1" else 1)
            for employee_id in "123"
        ),
        ("work_assignment", "9/", "moved", 1),
        ("work_assignment", "9/4", "moved", 1),
    ]
    live_db = Database(spark, out)
    assert collect_sorted(live_db.keys("job_order")) == [(2,), (3,)]
    assert [counters.last_id(live_db, table) for table in (JOB_ORDER, MATERIAL)] == [
        9,
        6,
    ]


def test_later_cutoff_appends_to_existing_archive(spark, data_root, out):
    sample_dir = str(data_root / "sf0.001")
    assert archive_orders(spark, sample_dir, f"{out}/1", date(2023, 1, 1)).count() > 0
    cumulative_df = archive_orders(spark, f"{out}/1", f"{out}/2")
    assert_matches_sql(cumulative_df, expected_sql(archive_orders), sample_dir)
    data_dirs = sample_dir, f"{out}/2", f"{out}/2/archive"
    source_db, live_db, archive_db = (
        Database(spark, data_dir) for data_dir in data_dirs
    )
    for name in (table.name for table in MOVED_TABLES):
        assert sort_rows(
            collect_sorted(live_db[name]) + collect_sorted(archive_db[name])
        ) == collect_sorted(source_db[name])
    for name in (table.name for table in COPIED_TABLES):
        assert live_db.paths(name) == source_db.paths(name)
        assert set(collect_sorted(archive_db[name])) < set(
            collect_sorted(source_db[name])
        )
    orphans_before, *orphans_after = (
        {row[:3] for row in collect_sorted(check_foreign_keys(spark, d))}
        for d in data_dirs
    )
    assert set().union(*orphans_after) <= orphans_before


@pytest.mark.parametrize("forks", [0, 30])
def test_finds_start_nodes_and_all_ancestors(spark, forks):
    rng = random.Random(forks)
    edges = [(node, node + 1) for node in range(1000, 1700)] + [(1700, 1200), (None, 5)]
    edges += [
        (node, rng.choice([None, *range(120)])) for node in [*range(100), *range(forks)]
    ]
    start_nodes = {3, 4, 5, 1100, 9999}
    visited = set(start_nodes)
    while (
        frontier := {parent for node, parent in edges if node in visited}
        - visited
        - {None}
    ):
        visited |= frontier
    result_df = find_nodes_and_ancestors(
        spark.createDataFrame([(node,) for node in [*start_nodes, None]], "node long"),
        spark.createDataFrame(edges, "node long, parent long"),
    )
    assert collect_sorted(result_df) == [
        (node,) for node in sorted(visited & dict(edges).keys())
    ]
