"""Write a job's output in resumable steps and commit it atomically."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from operator import call
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitebook.model import FEEDS
from sitebook.parallel import map_concurrently
from sitebook.schema import Table
from sitebook.sources.database import MANIFEST, RUN_RECORD, Database
from sitebook.sources.files import Folder, fingerprint
from sitebook.sources.layouts import MONTH, ClusteredLayout
from sitebook.sources.scratch import new_scratch_path, passing_scratch
from sitebook.sources.steps import (
    DEFAULT_LAYOUT,
    REJECTED_PARTITION,
    Layout,
    Step,
    load_finished_step,
    with_accepted_flag,
    write_step,
)

# Up to this size, sorting and writing a table in one task is faster than sampling range bounds.
ONE_FILE_BYTES = 3 << 20

# The data to write. Building some DataFrames already triggers Spark jobs; passing a callable
# instead lets a restart skip those too.
DataFrameSource = DataFrame | Callable[[], DataFrame]


class Run:
    """A job run that produces a new snapshot of the tables without modifying its input.

    Use it as a context manager. The manifest is written when the block exits without an error;
    until then the folder cannot be opened as a `Database`, so readers never see partial output.
    Restarting the same job on the same folder reuses completed steps and runs the rest.
    Without `output_dir`, the output goes to a new folder on the cluster's shared storage.
    Intermediate results are deleted on exit, so only return DataFrames backed by written steps.

    The tables in `reads` must match their declared schemas. Their fingerprints and the `parameters`
    are recorded, so a restart with different inputs fails instead of mixing old and new steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        job: str,
        reads: Collection[Table],
        **parameters: Any,
    ):
        self.spark = spark
        self.adopt(Database(spark, data_dir))
        self.folder = Folder(spark, output_dir or new_scratch_path(spark, job))
        table_names = [table.name for table in reads]
        list_input_files = partial(self.db.files, *table_names)
        schema_checks = (partial(self.db.verify, table) for table in reads)
        self.files = map_concurrently(spark, call, [*schema_checks, list_input_files])[
            list_input_files
        ]
        run_record = {
            "job": job,
            "parameters": {name: str(value) for name, value in parameters.items()},
            "inputs": {
                name: fingerprint(file_stats) for name, file_stats in self.files.items()
            },
        }
        self.folder.claim(RUN_RECORD, run_record)
        # Input size for new rows. Jobs add to it if they also ingest from sources other than feeds.
        self.incoming_bytes = sum(
            self.size_of(feed.name) for feed in FEEDS if feed in reads
        )
        self._scratch = ExitStack()

    def size_of(self, name: str) -> int:
        """Return the size of an input table in bytes."""
        return sum(size for size, _ in self.files[name].values())

    def adopt(self, snapshot: Database) -> None:
        """Continue from a snapshot, such as a nested job's output, inheriting its datasets and marks."""
        self.db = snapshot
        self.marks = dict(snapshot.marks)
        self._tables = snapshot.tables
        self.datasets = snapshot.datasets

    def layout(
        self, table: Table, live_predicate: str = "true", appended: bool = False
    ) -> ClusteredLayout:
        """Return the layout for rewriting an input table, or for only new rows if `appended` is set."""
        existing_bytes = 0 if appended else self.size_of(table.name)
        return ClusteredLayout(
            table,
            live_predicate,
            few=existing_bytes + self.incoming_bytes <= ONE_FILE_BYTES,
        )

    def write(
        self,
        name: str,
        rows: DataFrameSource,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Step:
        """Write the dataset `name`, unless a previous attempt has already completed it."""
        folder = self.folder / name
        step = load_finished_step(folder)
        step = step or write_step(
            folder, _resolve_dataframe(rows), partition_by, measures, layout
        )
        self.list_dataset(name, step.data.path, step.schema)
        return step

    def write_judged(
        self,
        name: str,
        validated_rows: DataFrameSource,
        measures: Mapping[str, str] | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Step:
        """Write accepted rows and route rows with `violations` to "quarantine/<name>" in one pass."""

        def build_flagged_df() -> DataFrame:
            return with_accepted_flag(_resolve_dataframe(validated_rows))

        step = self.write(name, build_flagged_df, ["accepted"], measures, layout)
        self.list_dataset(
            f"quarantine/{name}", step.partition(REJECTED_PARTITION), step.schema[:-1]
        )
        return step

    def list_dataset(self, name: str, path: str, schema: StructType) -> None:
        """Register a written dataset under `name` in this snapshot and later ones."""
        self.datasets[name] = {"path": path, "schema": schema.jsonValue()}

    def unlist_datasets(self, *names: str) -> None:
        """Unregister datasets from this snapshot and later ones without deleting their files."""
        for name in names:
            del self.datasets[name]

    def keep(self, table: Table, paths: Sequence[str]) -> None:
        """Set the table's contents to these existing files and folders, without rewriting them."""
        self._tables[table.name] = list(paths)

    def replace(self, table: Table, path: str) -> None:
        """Replace the table's contents with the data written to `path`."""
        self.keep(table, self._parts(table, path))

    def extend(self, table: Table, path: str) -> None:
        """Append the data written to `path` to the table, keeping its existing files."""
        self.keep(table, [*self._tables[table.name], *self._parts(table, path)])

    def _parts(self, table: Table, path: str) -> list[str]:
        """List month partitions individually, so that a later snapshot can replace a subset."""
        names = Folder(self.spark, path).names() if table.month_column else []
        return [f"{path}/{name}" for name in names if name.startswith(f"{MONTH}=")] or [
            path
        ]

    def publish_beside(
        self, name: str, table_paths: Mapping[str, Sequence[str]]
    ) -> str:
        """Publish the given tables as a secondary snapshot in a subfolder and return its path.

        All other tables are empty in that snapshot. It cannot be opened until this run has
        finished, so both snapshots become visible atomically.
        """
        subfolder = self.folder / name
        empty_table_paths = [(subfolder / "no_rows").create().path]

        def relativize_path(path: str) -> str:
            return (
                path
                if (relative_path := self.folder.relative(path)) == path
                else f"../{relative_path}"
            )

        if subfolder.read_json(MANIFEST) is None:
            manifest_tables = {
                t: list(map(relativize_path, table_paths.get(t, empty_table_paths)))
                for t in self._tables
            }
            subfolder.write_json(
                MANIFEST,
                {"tables": manifest_tables, "marks": {}, "datasets": {}, "with": ".."},
            )
        return subfolder.path

    def __enter__(self) -> "Run":
        self._scratch.enter_context(passing_scratch(self.spark))
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._scratch.close()
        if exc_type is None and self.folder.read_json(MANIFEST) is None:
            self.folder.write_json(MANIFEST, self._manifest())

    def _manifest(self) -> dict[str, Any]:
        relativize_path = self.folder.relative
        return {
            "tables": {
                name: list(map(relativize_path, paths))
                for name, paths in self._tables.items()
            },
            "marks": self.marks,
            "datasets": {
                name: {**entry, "path": relativize_path(entry["path"])}
                for name, entry in sorted(self.datasets.items())
            },
        }


def _resolve_dataframe(rows: DataFrameSource) -> DataFrame:
    return rows if isinstance(rows, DataFrame) else rows()
