"""Check that every job with reference SQL matches that SQL's result and has a scalable plan.

On small tables, stage scheduling dominates the runtime, so several jobs run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from sitebook.catalog import expected_sql, jobs
from sitebook.session import temporary_settings
from tests.comparison import assert_matches_sql
from tests.plans import LARGE_DATA_CONF, CODEGEN_ONLY_CONF, assert_scalable_plan

JOBS_WITH_EXPECTED_SQL = {
    name: job for name, job in jobs().items() if expected_sql(job)
}


@pytest.fixture(scope="module", autouse=True)
def written_plans_scale() -> Iterator[None]:
    """Assert that every DataFrame a job writes to Parquet has a scalable plan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module", params=["sample", "hostile"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Submit the SQL comparison for each selected job and yield the futures by job name.

    The sample dataset runs with codegen only; the adversarial dataset is split across several tasks.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def check_job(name: str) -> None:
        result_df = JOBS_WITH_EXPECTED_SQL[name](spark, data_dir)
        assert_matches_sql(
            result_df, expected_sql(JOBS_WITH_EXPECTED_SQL[name]), data_dir
        )
        assert_scalable_plan(result_df)

    settings = LARGE_DATA_CONF if request.param == "hostile" else CODEGEN_ONLY_CONF
    with temporary_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(comparisons, name):
    comparisons[name].result()
