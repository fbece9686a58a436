"""Column-level data profiling for an extract."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs
from sitebook.model import TABLES
from sitebook.operators.joins import union_all
from sitebook.schema import Table
from sitebook.sources.database import Database

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
HLL_LG_CONFIG_K = 14

# Sketches are merged in two stages: first in groups of this many scan tasks, then globally.
MERGE_FAN_IN = 1000


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the ten tables.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    db = Database(spark, data_dir)
    return union_all(_profile_table(db[table.name], table) for table in TABLES)


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    # Hash values first so that one sketch type supports dates, decimals and empty strings.
    partial_aggs = (f"""struct(
            count({column}) AS filled,
            hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K}) AS sketch
        ) AS {column}""" for column in table.columns)
    final_aggs = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            coalesce(sum(_rows), 0) AS row_count,
            coalesce(sum(_rows - {column}.filled), 0) AS null_count,
            hll_sketch_estimate(hll_union_agg({column}.sketch, true)) AS distinct_estimate)"""
        for column in table.columns
    )
    return (
        df.selectExpr("*", f"spark_partition_id() DIV {MERGE_FAN_IN} AS _tasks")
        .groupBy("_tasks")
        .agg(*exprs("count(*) AS _rows", *partial_aggs))
        .selectExpr(f"array({final_aggs}) AS columns")
        .selectExpr(f"'{table.name}' AS table_name", "inline(columns)")
    )
