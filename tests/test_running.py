"""Tests for the CLI, the shared scratch directory, and Parquet scan pushdown."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from sitebook import Database
from sitebook.catalog import jobs
from sitebook.cli import build_parser, main
from sitebook.parallel import map_concurrently
from sitebook.plans.quality.checks import validation_report
from sitebook.plans.reports import standard
from sitebook.sources.scratch import materialize, passing_scratch, shared_folder
from tests.comparison import collect_sorted
from tests.plans import get_physical_plan
from tests.tables import ids, write_tables


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cli_runs_job(spark, tmp_path, out):
    raw_dir = write_tables(tmp_path / "raw", firm_client=ids("client_id", 4))
    main(
        [
            "load_clients",
            raw_dir,
            "--output-dir",
            out,
            "--save",
            str(tmp_path / "verdicts"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "verdicts"))) == [
        (4, True, "")
    ]
    assert collect_sorted(Database(spark, out).keys("firm_client")) == [(4,)]


def test_cli_parses_options_as_job_parameter_types():
    parser = build_parser()
    assert all(name in parser.format_help() for name in jobs())
    for job, option, text, expected in [
        ("suggest_vendors", "cut_off", "2024-02-03", date(2024, 2, 3)),
        ("payslip_report", "employee_id", "7", 7),
        (
            "search_records",
            "searches",
            '{"staff": {"city": "Aš"}}',
            {"staff": {"city": "Aš"}},
        ),
    ]:
        args = parser.parse_args([job, "folder", f"--{option.replace('_', '-')}", text])
        assert getattr(args, option) == expected


def test_cli_error_names_malformed_option(capsys):
    with pytest.raises(SystemExit):
        main(["costly_equipment_buyers", "folder", "--price", "much"])
    assert "--price: 'much' is not a number" in capsys.readouterr().err


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_scratch_context_cleans_up_only_its_own_files(spark):
    def write_scratch_file(_=None) -> Path:
        return Path(
            materialize(spark.range(1).coalesce(1))
            .inputFiles()[0]
            .removeprefix("file:")
        )

    files = [write_scratch_file()]
    with passing_scratch(spark):
        files += map_concurrently(spark, write_scratch_file, [1]).values()
        with passing_scratch(spark):
            files.append(write_scratch_file())
        assert [file.exists() for file in files] == [True, True, False]
    assert [file.exists() for file in [*files, write_scratch_file()]] == [
        True,
        False,
        False,
        True,
    ]


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    assert (
        shared_folder(make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/x"}))
        == "hdfs:/x"
    )
    assert shared_folder(make_stub_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert (
        get_physical_plan(standard.order_materials(spark, sample_dir)).count(
            "EqualTo(order_id,1)"
        )
        == 2
    )
    read_schema = (
        "ReadSchema: struct<material_id:bigint,order_id:bigint,price:decimal(18,2)>"
    )
    assert read_schema in get_physical_plan(
        standard.material_cost_per_order(spark, sample_dir)
    )


def test_validation_report_scans_each_table_once(spark, sample_dir):
    assert (
        get_physical_plan(validation_report(spark, sample_dir)).count("FileScan") == 10
    )
