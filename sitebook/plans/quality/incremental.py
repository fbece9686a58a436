"""Incremental refresh of the validation report, at a cost proportional to the changed data.

Each run writes one delta layer of counts (see `tallies`): the counts for files added since the last
run, minus those for files removed. Summing all layers gives the summary for every file and key.
The report is updated from only the counts that the new layer affects.
"""

from collections.abc import Mapping
from hashlib import sha256
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import any_of, exprs
from sitebook.model import TABLES
from sitebook.operators.joins import lookup_join, no_rows, with_join_hint, union_all
from sitebook.operators.rules import row_rules
from sitebook.plans.quality import tallies
from sitebook.plans.quality.tallies import GROUP_COLUMNS, COUNT_COLUMNS, KEY_COLUMNS
from sitebook.sources.database import Database
from sitebook.sources.files import FileStats, Folder, list_files
from sitebook.sources.layouts import SortedLayout
from sitebook.sources.run import Run
from sitebook.sources.scratch import new_scratch_path
from sitebook.sources.steps import Step

# Layers are compacted into one when their number reaches this limit.
MAX_LAYERS = 16

LAYER = "validation/layer-"
FINDINGS = "validation/findings"
# Key in `marks` for the directory holding the list of files that the layers cover.
_COVERED = "validation:covered"
_FILE_LIST = "_validated_files.json"

_SUMMARY_LAYOUT = SortedLayout(["violations", *KEY_COLUMNS])

FileListing = Mapping[str, FileStats]


def refresh_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute `validation_report` from only the files added or removed since the last run.

    The stored summary carries over to all later snapshots of the tables. Falls back to a full scan
    if there is no summary, the rules have changed, or a processed file was overwritten or deleted.
    """
    source_db = Database(spark, data_dir)
    processed_files = _summarized_files(source_db)
    sized_session = tallies.create_sized_session(source_db, processed_files)
    with Run(sized_session, data_dir, output_dir, "refresh_validation", TABLES) as run:
        db, current_files = run.db, run.files
        layer_names = [name for name in db.datasets if name.startswith(LAYER)]
        if not processed_files or not _are_files_unchanged(
            db, _subtract_listing(processed_files, current_files)
        ):
            run.unlist_datasets(*layer_names)
            processed_files, layer_names = dict.fromkeys(current_files, {}), []
        name = f"{LAYER}{len(layer_names) + 1}"
        delta_step = run.write(
            name,
            _compute_count_deltas(db, processed_files, current_files),
            (),
            {"size": "count(*)"},
            _SUMMARY_LAYOUT,
        )
        previous_layers = [db.dataset(layer_name) for layer_name in layer_names]
        findings = run.write(
            FINDINGS, lambda: _update_findings(db, previous_layers, delta_step)
        ).read()
        if len(layer_names) + 1 >= MAX_LAYERS:
            run.unlist_datasets(*layer_names, name)
            run.write(
                f"{LAYER}1",
                _sum_counts(union_all([*previous_layers, delta_step.read()])),
                layout=_SUMMARY_LAYOUT,
            )
        if run.folder.read_json(_FILE_LIST) is None:
            run.folder.write_json(
                _FILE_LIST, {"rules": _rules_fingerprint(), "files": current_files}
            )
        run.marks[_COVERED] = run.folder.path
    return tallies.report(spark, findings)


def violations_by_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return violation counts per source file and row rule, along with each file's row count.

    Runs `refresh_validation` first, then reads the counts from the stored summary.
    """
    output_dir = output_dir or new_scratch_path(spark, "violations_by_file")
    refresh_validation(spark, data_dir, output_dir)
    db = Database(spark, output_dir)
    table_names = ", ".join(f"'{table.name}'" for table in TABLES)
    summary = union_all(
        db.dataset(name) for name in db.datasets if name.startswith(LAYER)
    )
    # Each file has one summary row per distinct combination of violated rules.
    return (
        _sum_counts(summary.where("violations IS NOT NULL"))
        .selectExpr("*", "sum(in_0) OVER (PARTITION BY subject, file) AS rows_checked")
        .selectExpr("*", "explode(split(violations, ',')) AS rule_name")
        .where("rule_name != ''")
        .groupBy(
            *exprs(
                f"array({table_names})[subject] table_name",
                "file",
                "rows_checked",
                "rule_name",
            )
        )
        .agg(*exprs("sum(in_0) AS violation_count"))
    )


def _summarized_files(db: Database) -> FileListing:
    """Return the files covered by the stored summary, if one exists for the current rules."""
    if _COVERED not in db.marks:
        return {}
    metadata = Folder(db.spark, db.marks[_COVERED]).read_json(_FILE_LIST)
    if metadata is None or metadata["rules"] != _rules_fingerprint():
        return {}
    return metadata["files"]


def _are_files_unchanged(db: Database, removed_files: FileListing) -> bool:
    """Check that files removed from the tables still exist in storage, unchanged since processing."""
    try:
        return (
            list_files(
                db.spark, {name: list(files) for name, files in removed_files.items()}
            )
            == removed_files
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _compute_count_deltas(
    db: Database, processed_files: FileListing, current_files: FileListing
) -> DataFrame:
    """Return counts for added files minus removed files. Row rule results are tracked per file."""
    files_by_sign = {
        1: _subtract_listing(current_files, processed_files),
        -1: _subtract_listing(processed_files, current_files),
    }
    signed_dfs = [no_rows(db.spark, f"{tallies.KEY_OCCURRENCE_SCHEMA}, sign int")]
    for (sign, files), table in product(files_by_sign.items(), TABLES):
        if table_files := files[table.name]:
            df = db.read(table.name, list(table_files))
            num_partitions = tallies.num_key_partitions(df, table_files)
            occurrences = tallies.mentions(
                df, table, "_metadata.file_path", num_partitions
            )
            signed_dfs.append(occurrences.selectExpr("*", f"{sign} AS sign"))
    count_exprs = (
        f"sum(IF(role = {role}, sign, 0)) AS {name}"
        for role, name in enumerate(COUNT_COLUMNS)
    )
    return _filter_nonzero(
        union_all(signed_dfs).groupBy(*GROUP_COLUMNS).agg(*exprs(*count_exprs))
    )


def _update_findings(
    db: Database, previous_layers: list[DataFrame], delta_step: Step
) -> DataFrame:
    """Update the stored findings: subtract the affected keys' old findings and add their new ones."""
    delta_df = delta_step.read()
    if not previous_layers:
        return tallies.aggregate_findings(delta_df)
    changed_keys = with_join_hint(
        delta_df.select(*KEY_COLUMNS), delta_step.measured["size"]
    )
    affected_counts = lookup_join(
        union_all(previous_layers).where(_key_range_predicate(delta_df)),
        changed_keys,
        KEY_COLUMNS,
        "left_semi",
    )
    signed_counts = affected_counts.selectExpr(
        "*", "explode(array(-1, 1)) AS sign"
    ).unionByName(delta_df.selectExpr("*", "1 AS sign"))
    return (
        tallies.aggregate_findings(_sum_counts(signed_counts, "sign"), sign="sign")
        .unionByName(db.dataset(FINDINGS))
        .groupBy("subject", "role", "broken")
        .agg(*exprs("sum(count) AS count"))
    )


def _key_range_predicate(delta_df: DataFrame) -> str:
    """Build a pushdown predicate that lets the sorted summary scan skip unaffected key ranges."""
    keys_by_table = delta_df.where("violations IS NULL").groupBy("subject")
    key_ranges = keys_by_table.agg(
        *exprs("min(first_id)", "max(first_id)")
    ).collect()  # One row per table.
    predicates = (
        f"subject = {subject} AND first_id BETWEEN {low}L AND {high}L"
        for subject, low, high in key_ranges
    )
    return f"violations IS NULL AND ({any_of(predicates)})"


def _sum_counts(counts_df: DataFrame, *extra_group_columns: str) -> DataFrame:
    sums = exprs(*(f"sum({name}) AS {name}" for name in COUNT_COLUMNS))
    return _filter_nonzero(
        counts_df.groupBy(*GROUP_COLUMNS, *extra_group_columns).agg(*sums)
    )


def _filter_nonzero(counts_df: DataFrame) -> DataFrame:
    return counts_df.where(any_of(f"{name} != 0" for name in COUNT_COLUMNS))


def _subtract_listing(files: FileListing, other_files: FileListing) -> FileListing:
    return {
        table: {
            path: stats
            for path, stats in table_files.items()
            if other_files[table].get(path) != stats
        }
        for table, table_files in files.items()
    }


def _rules_fingerprint() -> str:
    rule_definitions = [(t.name, t.key, t.foreign_keys, row_rules(t)) for t in TABLES]
    return sha256(repr(rule_definitions).encode()).hexdigest()
