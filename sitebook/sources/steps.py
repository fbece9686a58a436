"""Write-once datasets that serve as resume points for jobs and streams.

Each attempt writes to a new `attempt-N` subfolder, and a completion marker written afterwards
identifies the successful one. No data is overwritten, moved or deleted, which keeps the protocol
safe on object stores and makes partial output from an interrupted attempt harmless.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from sitebook.functions.sql import exprs
from sitebook.sources.files import Folder

COMPLETION_MARKER = "_finished.json"

# Validated rows are split in one pass: `accepted=true` is the table, the rest is quarantined.
ACCEPTED_PARTITION = "accepted=true"
REJECTED_PARTITION = "accepted=false"


@dataclass(frozen=True)
class Step:
    """A completed dataset and the metrics observed while writing it."""

    data: Folder
    schema: StructType
    measured: dict[str, Any]

    def read(self) -> DataFrame:
        df = self.data.spark.read.schema(self.schema).parquet(self.data.path)
        return df.selectExpr(*self.schema.names)

    def partition(self, name: str) -> str:
        """Return a partition's path, creating the folder so that even an empty one can be read."""
        return (self.data / name).create().path


class Layout:
    """A strategy for arranging rows in files. The base class neither repartitions nor sorts."""

    def distribute(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Repartition so that rows destined for the same file are co-located."""
        return rows

    def save(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write the output of `distribute` to a new path without another shuffle."""
        rows.write.parquet(
            path, mode="errorifexists", partitionBy=list(partition_by) or None
        )


DEFAULT_LAYOUT = Layout()


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    measures: Mapping[str, str] | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> dict[str, Any]:
    """Write to a new path and return the observed values of the SQL aggregates in `measures`."""
    rows = layout.distribute(rows, partition_by)
    observation = Observation()
    if measures:
        metric_exprs = (
            f"{aggregate} AS {name}" for name, aggregate in measures.items()
        )
        rows = rows.observe(observation, *exprs(*metric_exprs))
    layout.save(rows, path, partition_by)
    return observation.get if measures else {}


def load_finished_step(folder: Folder) -> Step | None:
    """Return the completed step in a folder, or None if no attempt has completed."""
    marker = folder.read_json(COMPLETION_MARKER)
    if marker is None:
        return None
    schema = StructType.fromJson(marker["schema"])
    return Step(folder / marker["attempt"], schema, marker["measured"])


def next_attempt(folder: Folder) -> str:
    """Return a subfolder name that no previous attempt has used."""
    return f"attempt-{len(folder.names()) + 1}"


def write_step(
    folder: Folder,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    measures: Mapping[str, str] | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> Step:
    """Write rows to the next attempt subfolder, then write the completion marker."""
    attempt = next_attempt(folder)
    attempt_folder = folder / attempt
    metrics = write_parquet(rows, attempt_folder.path, partition_by, measures, layout)
    marker = {
        "attempt": attempt,
        "measured": metrics,
        "schema": rows.schema.jsonValue(),
    }
    folder.write_json(COMPLETION_MARKER, marker)
    return Step(attempt_folder, rows.schema, metrics)


def with_accepted_flag(validated_df: DataFrame) -> DataFrame:
    """Add the `accepted` partition column, which is true for rows with no violations."""
    return validated_df.selectExpr("*", "violations = '' AS accepted")
