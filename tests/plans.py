"""Test helpers for inspecting Spark physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from sitebook.session import temporary_settings

# Small inputs would be broadcast or coalesced into one task. These settings force large-data plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

CODEGEN_ONLY_CONF = {
    "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.fallback": "false",
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)
UNPARTITIONED_WINDOW = re.compile(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df: DataFrame, table: str) -> dict[str, int]:
    """Execute the DataFrame and return the table scan's `rows` and, if available, `partitions` metrics."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    (metrics,) = (
        s.metrics() for s in scans if f"/{table}" in s.relation().inputFiles()[0]
    )
    metric_names = {"rows": "numOutputRows", "partitions": "numPartitions"}
    return {
        key: metrics.apply(name).value()
        for key, name in metric_names.items()
        if metrics.contains(name)
    }


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", plan.getvalue())
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def count_shuffled_rows(df: DataFrame, *columns: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include any of the columns."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += map(children.apply, range(children.size()))
        if node.nodeName() == "Exchange" and set(columns) & set(
            node.schema().fieldNames()
        ):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross or nested loop joins, Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert [name for name in SLOW_OPERATORS if name in plan] == []
    assert not UNPARTITIONED_WINDOW.search(plan)
