"""File layouts (sorting, partitioning and bucketing) that enable data skipping on read."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import month_start
from sitebook.schema import Table
from sitebook.sources.files import build_glob_pattern
from sitebook.sources.steps import Layout

# Row groups are the unit that readers skip using statistics, dictionaries and Bloom filters.
ROW_GROUP_BYTES = 8 << 20

# The partition column of month-partitioned tables. Its value is the first day of the month.
MONTH = "month"


@dataclass(frozen=True)
class SortedLayout(Layout):
    """A layout that sorts each file by the `order_by` columns."""

    order_by: Sequence[str]

    def save(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        super().save(
            rows.sortWithinPartitions(*partition_by, *self.order_by), path, partition_by
        )


@dataclass(frozen=True)
class ClusteredLayout(Layout):
    """A layout with sorted, range-partitioned files, month partitions and Bloom filters.

    Only rows that match the `live` predicate belong to the table; the rest are not partitioned by
    month. Set `few` for small data to write one file per partition and skip range sampling.
    """

    table: Table
    live: str = "true"
    few: bool = False

    def distribute(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        if date_column := self.table.month_column:
            rows = rows.selectExpr(
                "*", f"IF({self.live}, {month_start(date_column)}, NULL) AS {MONTH}"
            )
        if self.few:
            num_partitions = rows.sparkSession.sparkContext.defaultParallelism
            return (
                rows.repartition(num_partitions, MONTH)
                if date_column
                else rows.coalesce(1)
            )
        # Salt with the source partition id so duplicates of one row can spread over several ranges.
        range_columns = [
            *self._folders(partition_by),
            *self.table.stored_order,
            "_sender",
        ]
        salted_df = rows.selectExpr("*", "spark_partition_id() AS _sender")
        return salted_df.repartitionByRange(*range_columns).drop("_sender")

    def save(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        partition_columns = self._folders(partition_by)
        sorted_df = rows.sortWithinPartitions(
            *partition_columns, *self.table.stored_order
        )
        writer = sorted_df.write.options(**_parquet_options(self.table))
        writer.parquet(
            path, mode="errorifexists", partitionBy=partition_columns or None
        )

    def _folders(self, partition_by: Sequence[str]) -> list[str]:
        return [*partition_by, MONTH] if self.table.month_column else list(partition_by)


@dataclass(frozen=True)
class Bucketed(Layout):
    """A layout that hashes `column` into `count` buckets, with one sorted file per bucket."""

    table: Table
    column: str
    count: int

    def distribute(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return rows.repartition(self.count, self.column)

    def save(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = rows.write.bucketBy(self.count, self.column).sortBy(self.column)
        with _temporary_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=path, **_parquet_options(self.table)
            )

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read folders written in this layout as one DataFrame that Spark recognizes as bucketed."""
        location = build_glob_pattern(paths).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.table.ddl}) USING parquet "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def _parquet_options(table: Table) -> dict[str, str]:
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in table.searched
    }
    size_options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
    return {
        "parquet.bloom.filter.adaptive.enabled": "true",
        **bloom_options,
        **size_options,
    }


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
    """
    table_name = f"sitebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
