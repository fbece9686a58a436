"""Snapshot diff: detect changes between two full extracts without an edit feed."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs
from sitebook.functions.text import empty_to_null
from sitebook.model import TABLES
from sitebook.operators.constraints import row_key
from sitebook.operators.dedupe import nulls_last_sort_key
from sitebook.operators.joins import union_all
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.parallel import map_concurrently
from sitebook.schema import Table
from sitebook.sources.database import Database
from sitebook.sources.run import Run


def compare_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, later_dir: str
) -> DataFrame:
    """Return the records 'added', 'removed' or 'changed' between `data_dir` and `later_dir`.

    Each input is an extract or a job's output. Empty strings count as null, duplicate keys resolve
    to the row that sorts first, and rows with a null key column are ignored. `changed_columns`
    lists the columns that differ. The "differences/<table>" dataset holds the full records, as the
    structs `old` and `new`.
    """
    later_db = Database(spark, later_dir)
    map_concurrently(spark, later_db.verify, TABLES)
    fingerprints = later_db.fingerprints(*(table.name for table in TABLES))
    with Run(
        spark, data_dir, output_dir, "compare_extracts", TABLES, later=fingerprints
    ) as run:

        def compare_table(table: Table) -> DataFrame:
            step = run.write(
                f"differences/{table.name}",
                lambda: diff_records(run.db, later_db, table),
            )
            id_exprs = f"'{table.name}' AS table_name", f"{row_key(table)} AS row_key"
            return step.read().selectExpr(*id_exprs, "difference", "changed_columns")

        return union_all(map_concurrently(spark, compare_table, TABLES).values())


def diff_records(old_db: Database, new_db: Database, table: Table) -> DataFrame:
    """Return the key, `old`, `new`, `difference` and `changed_columns` of records that differ.

    A key is a candidate if one of its rows has a 64-bit hash that is missing from the other side.
    Full rows are shuffled only if they pass a Bloom filter of those keys, and are then compared
    exactly.
    """
    normalized_columns = [
        f"{empty_to_null(f.name)} AS {f.name}" if f.is_text else f.name
        for f in table.fields
    ]
    combined = union_all(
        db[table.name]
        .where(all_not_null(*table.key))
        .selectExpr(*normalized_columns, f"{is_new} AS is_new")
        for db, is_new in ((old_db, False), (new_db, True))
    )
    sort_key = nulls_last_sort_key(table.columns)
    candidate_keys = (
        combined.groupBy(*exprs(f"xxhash64({sort_key}) AS digest", *table.key))
        .agg(*exprs("bit_or(IF(is_new, 2, 1)) AS sides"))
        .where("sides != 3")
        .select(*table.key)
    )
    candidates = split_by_bloom_filter(combined, candidate_keys).candidates
    side_predicates = {"old": "NOT is_new", "new": "is_new"}
    changed_exprs = (
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(table.columns)
    )
    return (
        candidates.groupBy(*table.key)
        .agg(
            *exprs(
                *(
                    f"min(IF({predicate}, {sort_key}, NULL)) AS {side}"
                    for side, predicate in side_predicates.items()
                )
            )
        )
        .where("NOT old <=> new")
        .selectExpr(
            *table.key,
            *(
                f"IF({side} IS NULL, NULL, {_fields(side, table)}) AS {side}"
                for side in side_predicates
            ),
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS difference",
            f"IF(difference = 'changed', concat_ws(',', {', '.join(changed_exprs)}), '') changed_columns",
        )
    )


def _fields(struct_column: str, table: Table) -> str:
    return f"struct({', '.join(f'{struct_column}.{column} AS {column}' for column in table.columns)})"
