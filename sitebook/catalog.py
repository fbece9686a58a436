"""Job discovery and lookup of the reference SQL for each job's expected output."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from sitebook import plans, streaming

Job = Callable[..., DataFrame]

# Common table expressions shared by several SQL files, included with a `${name}` placeholder.
SHARED_SQL = Path(plans.__file__).parent / "shared_sql"


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions `(spark, data_dir, ...) -> DataFrame`."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and _is_job_function(function):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def expected_sql(job: Job) -> str | None:
    """Return DuckDB SQL for a job's expected output with default parameters, or None if absent.

    The query is read from `<job name>.sql` next to the job's module and references tables by name.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _is_job_function(function: Job) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _render_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _render_sql_template(SHARED_SQL / f"{match[1]}.sql"),
        template,
    )
