"""Test the output written by load and import jobs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import EMPLOYEE, JOB_ORDER, TABLES
from sitebook.operators.counters import counter_name, fill_sequence_defaults
from sitebook.plans.loading.exchange import export_files, import_files
from sitebook.plans.loading.tables import load_clients, load_database, load_employees
from sitebook.plans.loading.workload import load_and_report
from sitebook.sources.database import SchemaMismatch
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted
from tests.faults import stopped_at
from tests.tables import deliver, ids, write_tables


def empty_strings_to_null(rows: list[tuple]) -> list[tuple]:
    return sort_rows([None if value == "" else value for value in row] for row in rows)


@pytest.fixture(scope="module")
def resumed(spark, hostile_dir, tmp_path_factory) -> Path:
    """Run the full workload, interrupt it during the buyer load, then resume it."""
    output_dir = tmp_path_factory.mktemp("workload")
    with stopped_at("/buyer"):
        load_and_report(spark, hostile_dir, str(output_dir))
    with pytest.raises(FileNotFoundError, match="has not finished"):
        Database(spark, str(output_dir / "tables"))
    summary = load_and_report(spark, hostile_dir, str(output_dir))
    assert_matches_sql(summary, expected_sql(load_and_report), hostile_dir)
    return output_dir


def test_restart_skips_completed_tables(resumed):
    attempts = {
        t.name: len(list(resumed.glob(f"tables/{t.name}/attempt-*"))) for t in TABLES
    }
    assert attempts == {
        table.name: 2 if table.name == "buyer" else 1 for table in TABLES
    }


def test_every_raw_row_is_loaded_or_quarantined_intact(spark, hostile_dir, resumed):
    raw_db = Database(spark, hostile_dir)
    loaded_db = Database(spark, str(resumed / "tables"))
    for table in TABLES:
        raw_rows, loaded_rows = collect_sorted(raw_db[table.name]), collect_sorted(
            loaded_db[table.name]
        )
        if table is EMPLOYEE:
            ids_with_symbol = {row[0] for row in raw_rows if row[-1] is not None}
            assert None not in {row[-1] for row in loaded_rows}
            loaded_rows = [
                row if row[0] in ids_with_symbol else (*row[:-1], None)
                for row in loaded_rows
            ]
        rejected_rows = collect_sorted(
            loaded_db.dataset(f"quarantine/{table.name}").select(*table.columns)
        )
        assert loaded_rows == empty_strings_to_null(loaded_rows)
        assert set(rejected_rows) <= set(raw_rows)
        assert empty_strings_to_null(
            loaded_rows + rejected_rows
        ) == empty_strings_to_null(raw_rows)


def test_reloading_loaded_tables_rejects_no_rows(spark, resumed):
    counts = load_database(spark, str(resumed / "tables")).collect()
    assert all(row.refused == 0 and row.accepted > 0 for row in counts)


def test_reports_are_written_with_all_columns(spark, resumed):
    costs_df = Database(spark, str(resumed / "reports")).dataset(
        "material_cost_per_order"
    )
    assert costs_df.columns == ["order_id", "city", "end_date", "material_cost"]
    assert not costs_df.isEmpty()


def test_rerun_modifies_no_files(spark, hostile_dir, tmp_path):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    first_result = collect_sorted(load_clients(spark, hostile_dir, str(tmp_path)))
    mtimes = get_mtimes()
    assert (
        collect_sorted(load_clients(spark, hostile_dir, str(tmp_path))) == first_result
    )
    assert get_mtimes() == mtimes


def test_output_dir_cannot_be_reused_for_different_job_or_input(spark, tmp_path, out):
    raw_dir = write_tables(tmp_path / "raw", firm_client=ids("client_id", 1))
    load_clients(spark, raw_dir, out)
    with pytest.raises(FileExistsError):
        load_employees(spark, raw_dir, out)
    with pytest.raises(FileExistsError):
        load_clients(spark, raw_dir, raw_dir)
    deliver(raw_dir, "firm_client", ids("client_id", 2))
    with pytest.raises(FileExistsError):
        load_clients(spark, raw_dir, out)


def test_missing_column_or_wrong_type_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"client_id": ["1"]}), tmp_path / "firm_client.parquet")
    expected_message = "client_id is string, not bigint; last_name is missing"
    with pytest.raises(SchemaMismatch, match=expected_message):
        load_clients(spark, str(tmp_path))


def test_subsequent_load_continues_sequences(spark, tmp_path, out):
    invalid_row = {"employee_id": 50, "email": None}
    row_with_symbol = {"employee_id": 4, "payment_symbol": 70_000_000}
    first_dir = write_tables(
        tmp_path / "1",
        employee=[*ids("employee_id", 9, 3), invalid_row, row_with_symbol],
    )
    load_employees(spark, first_dir, f"{out}/1")
    second_dir = write_tables(tmp_path / "2", employee=ids("employee_id", 10))
    result_df = load_employees(spark, second_dir, f"{out}/2", earlier_load=f"{out}/1")
    assert result_df.first().payment_symbol == 10_000_002
    assert Database(spark, f"{out}/2").marks == {
        "issued:employee.employee_id": 50,
        "issued:employee.payment_symbol": 10_000_002,
    }


def test_sequence_overflow_raises_instead_of_wrapping(spark):
    high_water_marks = {counter_name(EMPLOYEE, "payment_symbol"): 99_999_998}
    df = spark.range(2).selectExpr("id", "bigint(NULL) AS payment_symbol")
    filled_df = fill_sequence_defaults(
        df, EMPLOYEE, lambda column: "id = 0", ["id"], high_water_marks
    )
    assert collect_sorted(filled_df) == [(0, 99_999_999, True), (1, None, False)]
    with pytest.raises(Exception, match="ends at 99999999"):
        fill_sequence_defaults(
            df, EMPLOYEE, lambda column: "true", ["id"], high_water_marks
        ).collect()


@pytest.mark.parametrize("name", ["job_order", "material", "buyer"])
def test_export_import_round_trip_preserves_values(spark, hostile_dir, out, name):
    exported_df = export_files(spark, hostile_dir, table_name=name, delivery_dir=out)
    imported_df = import_files(spark, hostile_dir, table_name=name, delivery_dir=out)
    assert collect_sorted(imported_df) == empty_strings_to_null(
        collect_sorted(exported_df)
    )


def test_malformed_records_are_quarantined(spark, tmp_path, out):
    lines = [
        ",".join(JOB_ORDER.columns),
        '1," Lipová, 1",Brno,00100,2024-01-02,,"two\nlines, ""quoted""",,,,7',
        "2,Lipová,Brno,00100,soon,,,,,,7",
        "3,too short",
    ]
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "orders.csv").write_bytes("\r\n".join(lines).encode())
    raw_dir = write_tables(tmp_path / "raw")
    import_files(
        spark,
        raw_dir,
        out,
        table_name="job_order",
        delivery_dir=str(delivery_dir),
        line_end="\r\n",
    )
    db = Database(spark, out)
    assert collect_sorted(
        db["job_order"].select("street", "postcode", "description", "client_id")
    ) == [(" Lipová, 1", "00100", 'two\nlines, "quoted"', 7)]
    quarantined_rows = db.dataset("quarantine/job_order").collect()
    assert sorted(row.unreadable.strip() for row in quarantined_rows) == lines[2:]
