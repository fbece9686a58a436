"""Validation and load logic shared by all loading jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sitebook.model import get_table, with_ancestors
from sitebook.operators import admission, counters
from sitebook.operators.rules import validate_rows
from sitebook.parallel import submit
from sitebook.plans.payroll import ledger
from sitebook.schema import DuplicatePolicy, Table
from sitebook.sources.database import open_job_output, uniqueness_marker
from sitebook.sources.run import Run
from sitebook.sources.steps import ACCEPTED_PARTITION, Step

# Prefix of the datasets holding all rows of each table's latest load, `accepted` or not.
# Edits never replace these datasets.
VALIDATION_PREFIX = "verdicts/"


class LoadResult(NamedTuple):
    """A table's raw rows with their validation results, and the accepted and rejected counts."""

    rows: DataFrame
    accepted: int
    refused: int


def load_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *tables: Table,
    earlier_load: str | None = None,
) -> dict[str, LoadResult]:
    """Load tables and their dependencies, and return each table's rows with validation results.

    Source ids are preserved. The counters and the bank transfer ledger are carried over from
    `earlier_load`, the output directory of a previous job.
    """
    required_tables = with_ancestors(*tables)
    with Run(
        spark, data_dir, output_dir, "load", required_tables, earlier_load=earlier_load
    ) as run:
        if earlier_load:
            previous_output = open_job_output(spark, earlier_load)
            counters.merge_counters(run.marks, previous_output.marks)
            ledger.inherit_ledger(run, previous_output)
        run.marks |= {
            uniqueness_marker(t.name): True
            for t in required_tables
            if t.repeats is not DuplicatePolicy.NEVER
        }
        return Loader(run, lambda table: run.db[table.name]).load(required_tables)


class Loader:
    """Validates and stores the rows from `scan`, which must return a Parquet scan for each table.

    Accepted rows overwrite the table. With `on_top` they are appended instead: stored rows then
    count as parents, and `taken` flags a scanned row whose key is already stored.
    """

    def __init__(
        self, run: Run, scan: Callable[[Table], DataFrame], on_top: bool = False
    ):
        self._run = run
        self._scan = scan
        self._on_top = on_top
        self._verdicts: dict[str, Future[Step]] = {}

    def load(self, tables: Sequence[Table]) -> dict[str, LoadResult]:
        """Load tables concurrently. Parents must be listed first; each waits only for its parents."""
        spark = self._run.spark
        with ThreadPoolExecutor(2 * len(tables)) as pool:
            for table in tables:
                self._verdicts[table.name] = submit(spark, pool, self._judge, table)
            futures = {
                table.name: submit(spark, pool, self._store, table) for table in tables
            }
        return {name: future.result() for name, future in futures.items()}

    def _judge(self, table: Table) -> Step:
        """Validate a table's rows and write them, split into accepted and quarantined rows."""

        def apply_row_checks(df: DataFrame) -> DataFrame:
            parent_keys = {
                foreign_key.parent: self._keys(foreign_key.parent)
                for foreign_key in table.parent_links
            }
            validated = validate_rows(df, table, parent_keys)
            return admission.refuse_taken(validated) if self._on_top else validated

        def validate_table() -> DataFrame:
            deduplicated = admission.refuse_duplicates(
                self._scan(table), table, apply_row_checks
            )
            stored_keys = self._run.db.keys(table.name) if self._on_top else None
            return admission.as_stored(
                admission.refuse_broken_chains(deduplicated, table, stored_keys), table
            )

        count_exprs = {
            "accepted": "count_if(accepted)",
            "refused": "count_if(NOT accepted)",
        }
        metrics = counters.id_counter_aggregate(table) | count_exprs
        layout = self._run.layout(table, "accepted")
        return self._run.write_judged(table.name, validate_table, metrics, layout)

    def _keys(self, table_name: str) -> DataFrame:
        """Return the keys that a table will contain after the load."""
        accepted = self._verdicts[table_name].result().read().where("accepted")
        keys = accepted.selectExpr(*get_table(table_name).key)
        return keys.union(self._run.db.keys(table_name)) if self._on_top else keys

    def _store(self, table: Table) -> LoadResult:
        """Publish the accepted rows, first filling in any missing sequence values."""
        run = self._run
        step = self._verdicts[table.name].result()
        run.list_dataset(
            f"{VALIDATION_PREFIX}{table.name}", step.data.path, step.schema
        )
        publish = run.extend if self._on_top else run.replace
        counters.advance_counters(run.marks, table, step.measured)
        validated = step.read()
        counts = (step.measured["accepted"], step.measured["refused"])
        if not table.defaulted_fields:
            publish(table, step.partition(ACCEPTED_PARTITION))
            return LoadResult(validated, *counts)

        def fill_defaults() -> DataFrame:
            accepted = validated.where("accepted")
            return counters.fill_sequence_defaults(
                accepted, table, "{} IS NULL".format, table.key, run.marks
            )

        step_name = f"{table.name}_completed"
        metrics = counters.counter_aggregates(table)
        step = run.write(
            step_name, fill_defaults, measures=metrics, layout=run.layout(table)
        )
        counters.advance_counters(run.marks, table, step.measured)
        publish(table, step.data.path)
        rows = step.read().unionByName(
            validated.where("NOT accepted"), allowMissingColumns=True
        )
        return LoadResult(rows, *counts)
