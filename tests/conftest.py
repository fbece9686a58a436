import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sitebook import build_session
from sitebook.catalog import jobs
from sitebook.session import temporary_settings
from tests.comparison import collect_sorted
from tests.hostile import generate_adversarial_tables
from tests.plans import LARGE_DATA_CONF, CODEGEN_ONLY_CONF
from tests.tables import write_tables

# The tests run thousands of tiny stages, where compilation and large buffers only add overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "64k",
    "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    "spark.driver.memory": "4g",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def generated_code(spark) -> Iterator[None]:
    with temporary_settings(spark, CODEGEN_ONLY_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def result(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a named job on the given tables and collects the sorted rows.

    The helper selects the given columns, or all columns if none are given.
    """

    def run_job(job: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = jobs()[job](spark, write_tables(tmp_path / job, **tables))
        return collect_sorted(result_df.select(*columns or result_df.columns))

    return run_job
