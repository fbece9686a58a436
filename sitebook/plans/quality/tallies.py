"""Rule violation counting based on additive counts that can be merged or subtracted.

Each input row emits one occurrence for its row rule result, one for its primary key and one per
foreign key. Identical occurrences are aggregated into a count row, which belongs to a `subject`
table and holds either a key's ids or the `violations` of rows in a `file`. `in_0` counts the
subject's own rows; each other count column corresponds to a foreign key that references it.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs
from sitebook.model import TABLES, get_referencing_tables, get_table
from sitebook.operators.rules import DUPLICATE, row_rules, rule_names, violations
from sitebook.schema import ForeignKey, Table
from sitebook.session import clone_session
from sitebook.sources.database import Database
from sitebook.sources.files import FileStats

KEY_OCCURRENCE_SCHEMA = "subject int, role int, first_id long, second_id long, violations string, file string"
KEY_COLUMNS = ("subject", "first_id", "second_id")
GROUP_COLUMNS = (*KEY_COLUMNS, "violations", "file")
COUNT_COLUMNS = tuple(
    f"in_{role}"
    for role in range(1 + max(len(get_referencing_tables(table)) for table in TABLES))
)

# Target compressed bytes per task. A count row takes about ten bytes in a shuffle, and over
# twenty times that during aggregation and sorting.
TASK_BYTES = 8 << 20

# A scan cannot split a row group, so keys from larger ones are repartitioned to about this many rows per task.
TASK_ROWS = 1 << 20
# Rows are shuffled in contiguous blocks, which compress well. Many blocks per task keep tasks balanced.
_BLOCKS_PER_TASK = 256


def create_sized_session(
    db: Database, counted: Mapping[str, FileStats]
) -> SparkSession:
    """Clone the session with settings that scale the task count, not task size, with the input.

    The input includes previously `counted` files that were removed from the tables, since they are
    reread to subtract their counts. An aggregation's own shuffle can only be sized through config.
    Repartitioning instead would send a hot key's occurrences to one task without partial aggregation.
    """
    current_files = db.files(*(table.name for table in TABLES))
    input_files = (
        counted.get(name, {}) | files for name, files in current_files.items()
    )
    total_bytes = sum(size for files in input_files for size, _ in files.values())
    num_partitions = max(
        int(db.spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // TASK_BYTES,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return clone_session(db.spark, settings)


def num_key_partitions(rows: DataFrame, files: FileStats) -> int:
    """Return the partition count for the keys of `rows` in `files`, or 0 to skip repartitioning."""
    if all(size <= TASK_BYTES for size, _ in files.values()):
        return 0
    partition_sizes = rows.groupBy(*exprs("spark_partition_id()")).count()
    max_rows, total_rows = partition_sizes.selectExpr(
        "nvl(max(count), 0)", "sum(count)"
    ).first()
    return ceil(total_rows / TASK_ROWS) if max_rows > TASK_ROWS else 0


def mentions(
    rows: DataFrame, table: Table, file: str = "''", tasks: int = 0
) -> DataFrame:
    """Expand each row into rule result and key occurrences, with `role` as the count column index.

    Rule results are grouped by the SQL expression `file`, whose hash serves as their key.
    If `tasks` is nonzero, keys are repartitioned into that many partitions. Rule results aggregate
    to few rows, so they are not repartitioned.
    """
    id_exprs = [f"unix_date({c})" if table.field(c).is_date else c for c in table.key]
    table_index = TABLES.index(table)
    result_entry = f"{table_index}, 0, xxhash64(file), 0L, violations, file"
    key_entries = [
        f"{table_index}, 0, {id_exprs[0]}, bigint({id_exprs[1] if len(id_exprs) > 1 else 0}), NULL, NULL"
    ]
    for fk in table.foreign_keys:
        key_entries.append(
            "{}, {}, {}, 0L, NULL, NULL".format(
                *_subject_and_role(table, fk), fk.column
            )
        )
    violations_expr = violations(row_rules(table))
    checked_df = rows.selectExpr(
        "*", f"{violations_expr} AS violations", f"{file} AS file"
    )
    if not tasks:
        return _stack_key_occurrences(checked_df, result_entry, *key_entries)
    return _stack_key_occurrences(checked_df, result_entry).unionByName(
        _stack_key_occurrences(
            _repartition_by_position(rows, table, tasks), *key_entries
        )
    )


def aggregate_findings(counts_df: DataFrame, sign: str = "1") -> DataFrame:
    """Return the row `count` per violated foreign key and per combination of violated rules.

    The result is small regardless of table size. Each input count is multiplied by `sign`.
    """
    subject_entry = f"0, nvl(violations, '{DUPLICATE}'), IF(violations IS NULL, greatest(in_0 - 1, 0), in_0)"
    orphan_entries = (
        f"{role}, NULL, IF(in_0 = 0, in_{role}, 0)"
        for role in range(1, len(COUNT_COLUMNS))
    )
    return (
        counts_df.where("violations IS NOT NULL OR in_0 != 1")
        .selectExpr(
            "subject",
            sign,
            f"stack({len(COUNT_COLUMNS)}, {subject_entry}, {', '.join(orphan_entries)})",
        )
        .toDF("subject", "sign", "role", "broken", "count")
        .where("count != 0")
        .groupBy("subject", "role", "broken")
        .agg(*exprs("sum(sign * count) AS count"))
    )


def report(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Return `rows_checked` and `violation_count` per declared rule from `aggregate_findings` output."""
    is_violation = "role > 0 OR array_contains(split(broken, ','), rule_name)"
    is_checked_row = f"role = 0 AND broken != '{DUPLICATE}'"
    return (
        _declared_rules(spark)
        .join(found, ["subject", "role"], "left")
        .groupBy("table_name", "rule_name")
        .agg(
            *exprs(
                *(
                    f"coalesce(sum(IF({predicate}, count, 0)), 0)"
                    for predicate in (is_checked_row, is_violation)
                )
            )
        )
        .toDF("table_name", "rule_name", "size", "violation_count")
        .selectExpr(
            "table_name",
            "rule_name",
            "max(size) OVER (PARTITION BY table_name) AS rows_checked",
            "violation_count",
        )
    )


def _stack_key_occurrences(rows: DataFrame, *entries: str) -> DataFrame:
    return (
        rows.selectExpr(f"stack({len(entries)}, {', '.join(entries)})")
        .toDF("subject", "role", *GROUP_COLUMNS[1:])
        .where(all_not_null("first_id", "second_id"))
    )


def _repartition_by_position(rows: DataFrame, table: Table, tasks: int) -> DataFrame:
    """Select the primary and foreign keys and repartition by file position to avoid hot-key skew."""
    key_columns = dict.fromkeys([*table.key, *(fk.column for fk in table.foreign_keys)])
    block_expr = f"xxhash64(_metadata.file_path, _metadata.row_index DIV {TASK_ROWS // _BLOCKS_PER_TASK})"
    return rows.selectExpr(*key_columns, f"{block_expr} AS _block").repartition(
        tasks, "_block"
    )


def _subject_and_role(child: Table, fk: ForeignKey) -> tuple[int, int]:
    parent = get_table(fk.parent)
    return TABLES.index(parent), 1 + list(get_referencing_tables(parent)).index(child)


def _declared_rules(spark: SparkSession) -> DataFrame:
    """Return every rule with the `subject` and `role` of the occurrences that can violate it."""
    rows = []
    for table_index, table in enumerate(TABLES):
        fk_roles = {
            f"parent:{fk.column}": _subject_and_role(table, fk)
            for fk in table.foreign_keys
        }
        rows += [
            str((table.name, name, *fk_roles.get(name, (table_index, 0))))
            for name in rule_names(table)
        ]
    return spark.sql(
        f"VALUES {', '.join(rows)} AS rules (table_name, rule_name, subject, role)"
    )
