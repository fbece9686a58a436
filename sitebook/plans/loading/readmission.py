"""Reprocess the rows that a load quarantined."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs
from sitebook.model import EDITABLE_TABLES, RECORD_CHANGE, TABLES
from sitebook.operators.constraints import row_key
from sitebook.operators.edits import IS_UPDATE, apply_edits, get_valid_edits
from sitebook.operators.joins import lookup_join, union_all
from sitebook.parallel import map_concurrently
from sitebook.plans.loading.loader import VALIDATION_PREFIX, Loader, load_tables
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.files import Folder
from sitebook.sources.rewrites import matching
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize


def readmit_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct rejected rows from the edit feed, and load the now-valid rows and their dependents.

    `data_dir` is a completed load, or a later state of it. A raw extract is first loaded into
    `<output_dir>/loaded`. A key counts as rejected if all its rows were rejected. The feed's valid
    updates for such a key are applied to its rows, and then the whole quarantine is reloaded in
    append mode, leaving previously accepted rows unchanged. Rows that still fail form the new
    quarantine, with corrections applied. The updates are idempotent, so the job is safe to rerun.

    Returns each rejected key with its number of `updates_applied`, and whether it was `readmitted`.
    """
    with Run(
        spark, data_dir, output_dir, "readmit_quarantine", [RECORD_CHANGE, *TABLES]
    ) as run:
        validation_datasets = {f"{VALIDATION_PREFIX}{table.name}" for table in TABLES}
        if run.db.is_extract:
            load_tables(spark, data_dir, run.folder.resolve("loaded"), *TABLES)
            run.adopt(Database(spark, run.folder.resolve("loaded")))
        if not run.datasets.keys() >= validation_datasets:
            raise ValueError(f"{data_dir} does not come from a load of all tables")
        run.incoming_bytes += sum(
            Folder(spark, run.datasets[n]["path"]).size() for n in validation_datasets
        )

        def write_corrected(table: Table) -> DataFrame:
            return run.write(
                f"corrected/{table.name}", lambda: _apply_corrections(run.db, table)
            ).read()

        results = Loader(
            run, map_concurrently(spark, write_corrected, TABLES).get, on_top=True
        ).load(TABLES)
    return union_all(
        _summarize_rejected_keys(results[table.name].rows, table) for table in TABLES
    )


def _apply_corrections(db: Database, table: Table) -> DataFrame:
    """Return a table's corrected rejected rows, with `edits_applied` and a `taken` key flag.

    A key that was ever accepted stays `taken`. Otherwise, deleting its row would allow a rejected
    duplicate to be loaded.
    """
    validated = db.dataset(f"{VALIDATION_PREFIX}{table.name}")
    rejected = validated.where("NOT accepted").select(*table.columns)
    ever_accepted = validated.where(
        "accepted OR taken" if "taken" in validated.columns else "accepted"
    )
    existing_keys = ever_accepted.select(*table.key).union(
        db[table.name].select(*table.key)
    )
    conflicting_keys = matching(rejected, {column: column for column in table.key})(
        existing_keys
    )
    taken_keys = materialize(
        conflicting_keys.selectExpr("*", "true AS taken").distinct()
    )
    corrected = rejected.selectExpr("*", "0L AS edits_applied")
    if table in EDITABLE_TABLES:
        feed_rows = db["record_change"].where(
            f"target_table = '{table.name}' AND {IS_UPDATE}"
        )
        updates = lookup_join(
            get_valid_edits(feed_rows.distinct(), table),
            taken_keys,
            table.key,
            "left_anti",
        )
        corrected = apply_edits(rejected, updates, table).drop("origin")
    return lookup_join(corrected, taken_keys, table.key)


def _summarize_rejected_keys(validated: DataFrame, table: Table) -> DataFrame:
    return (
        validated.where(f"taken IS NULL AND {all_not_null(*table.key)}")
        .groupBy(*table.key)
        .agg(
            *exprs(
                "max(edits_applied) AS updates_applied",
                "bool_or(accepted) AS readmitted",
            )
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key(table)} AS row_key",
            "updates_applied",
            "readmitted",
        )
    )
