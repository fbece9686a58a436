"""Parquet sinks with exactly-once semantics for micro-batches.

Each batch is written as one immutable layer, so write cost is proportional to batch size. Writes
are idempotent: a batch replayed after a restart finds its layer already committed.
"""

from collections.abc import Iterable, Mapping, Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join, no_rows
from sitebook.schema import Table
from sitebook.sources.files import Folder
from sitebook.sources.scratch import materialize_with_metrics
from sitebook.sources.steps import (
    ACCEPTED_PARTITION,
    REJECTED_PARTITION,
    Step,
    load_finished_step,
    with_accepted_flag,
    write_step,
)

# Number of layers between compactions, which write a full snapshot of an upsert table or merge a
# log's IDs into one index. This caps the number of layers that any batch has to read.
COMPACTION_INTERVAL = 16


class LayerStore:
    """A folder of numbered, immutable datasets (layers) that share the schema `columns`."""

    PREFIX = "layer-"

    def __init__(self, folder: Folder, columns: str):
        self._folder = folder
        self._columns = columns
        self._known: dict[int, Step] = {}

    def numbers(self) -> list[int]:
        """Return all layer numbers in order, including those of uncommitted layers."""
        names = (name for name in self._folder.names() if name.startswith(self.PREFIX))
        return [int(name.removeprefix(self.PREFIX)) for name in names]

    def finished(self, numbers: Iterable[int]) -> list[Step]:
        """Return the committed layers among the given layer numbers."""
        return [step for number in numbers if (step := self._step(number))]

    def latest(self, up_to: float = inf) -> int | None:
        """Return the highest committed layer number that is at most `up_to`, or None."""
        candidates = (number for number in reversed(self.numbers()) if number <= up_to)
        return next(filter(self._step, candidates), None)

    def write(
        self,
        number: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
    ) -> Step:
        """Write a layer unless it is already committed."""
        return self._step(number) or write_step(
            self._layer(number), rows, partition_by, measures
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return no_rows(self._folder.spark, self._columns)
        return self._folder.spark.read.schema(self._columns).parquet(*paths)

    def matching(self, paths: Sequence[str], keys: DataFrame) -> DataFrame:
        """Read `paths` and semi-join the rows with `keys`.

        The keys' min/max bounds are pushed down to the scan to skip files outside that range.
        Materializing the keys shows the planner how small they are, so the remaining rows are
        filtered without a shuffle.
        """
        rows = self.read(paths)
        if not paths:
            return rows
        bound_exprs = {
            f"{agg}_{c}": f"{agg}({c})" for c in keys.columns for agg in ("min", "max")
        }
        keys, bounds = materialize_with_metrics(keys.distinct(), **bound_exprs)
        for name in keys.columns:
            rows = rows.where(
                col(name).between(bounds[f"min_{name}"], bounds[f"max_{name}"])
            )
        return lookup_join(rows, keys, keys.columns, "left_semi")

    def _layer(self, number: int) -> Folder:
        return self._folder / f"{self.PREFIX}{number:010d}"

    def _step(self, number: int) -> Step | None:
        if number not in self._known and (
            step := load_finished_step(self._layer(number))
        ):
            self._known[number] = step
        return self._known.get(number)


class IdIndex:
    """A bitmap index of a log's IDs, with one bitmap per range of 64 IDs, in files sorted by range.

    Layer n covers all batches before n. IDs are sequential, so the index uses about one bit per ID.
    """

    def __init__(self, folder: Folder, column: str):
        self._layers = LayerStore(folder, "id_range bigint, bits bigint")
        self._range = f"shiftright({column}, 6)"
        self._bit = f"shiftleft(1L, int({column} & 63))"

    def covered(self, batch_id: int) -> int:
        """Return how many of the batches before `batch_id` are indexed."""
        return self._layers.latest(batch_id) or 0

    def extend(self, num_indexed: int, rows: DataFrame, end_batch_id: int) -> None:
        """Write the index of all batches before `end_batch_id`.

        `rows` holds the rows of the batches that follow the first `num_indexed`.
        """
        new_bits = rows.selectExpr(f"{self._range} AS id_range", f"{self._bit} AS bits")
        by_range = new_bits.union(self._layers.read(self._paths(num_indexed))).groupBy(
            "id_range"
        )
        bitmaps = by_range.agg(*exprs("bit_or(bits) AS bits"))
        self._layers.write(end_batch_id, bitmaps.orderBy("id_range"))

    def among(self, num_indexed: int, ids: DataFrame) -> DataFrame:
        """Return the subset of `ids` that occurs in the first `num_indexed` batches."""
        ranges = ids.selectExpr(f"{self._range} AS id_range")
        bitmaps = self._layers.matching(self._paths(num_indexed), ranges)
        joined_df = lookup_join(
            ids.distinct(), bitmaps, {self._range: "id_range"}, "inner"
        )
        return joined_df.where(f"bits & {self._bit} != 0").drop("bits")

    def _paths(self, num_indexed: int) -> list[str]:
        return [step.data.path for step in self._layers.finished([num_indexed])]


class AppendOnlyLog:
    """An append-only table with unique IDs and a quarantine for rejected rows.

    Stores the table's ID column and the given `columns` (all by default) under the table's name.
    """

    def __init__(self, parent: Folder, table: Table, *columns: str):
        self.columns = [table.id_column, *columns] if columns else table.columns
        schema = ", ".join(f"{name} {table.field(name).type}" for name in self.columns)
        self._layers = LayerStore(parent / table.name, f"{schema}, violations string")
        self._id = table.id_column
        self._index = IdIndex(parent / f"{table.name}_ids", self._id)

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch, both internally and against earlier batches.

        IDs are assigned in arrival order, so only late IDs (at or below the high-water mark) need
        a lookup. They are checked against the index and the few layers written since, skipping
        any whose high-water mark is below the batch's minimum ID.
        """
        distinct_df = batch_df.distinct()
        high_water_mark = self._highest_before(batch_id)
        min_id = (
            None
            if high_water_mark is None
            else batch_df.selectExpr(f"min({self._id})").first()[0]
        )
        if min_id is None or min_id > high_water_mark:
            return distinct_df
        num_indexed = self._index.covered(batch_id)
        unindexed_steps = self._layers.finished(range(num_indexed, batch_id))
        candidate_steps = (
            step
            for step in unindexed_steps
            if _is_at_least(step.measured["highest"], min_id)
        )
        late_ids = batch_df.where(f"{self._id} <= {high_water_mark}").selectExpr(
            self._id
        )
        seen_df = self._layers.matching(
            _partition_paths(candidate_steps, ACCEPTED_PARTITION, REJECTED_PARTITION),
            late_ids,
        )
        if _is_at_least(self._highest_before(num_indexed), min_id):
            seen_df = seen_df.select(self._id).union(
                self._index.among(num_indexed, late_ids)
            )
        return distinct_df.join(seen_df, self._id, "left_anti")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and read them back. Rows with `violations` are quarantined."""
        validated_df = (
            rows
            if "violations" in rows.columns
            else rows.selectExpr("*", "'' AS violations")
        )
        previous_max_id = self._highest_before(batch_id)
        max_id_expr = (
            f"max({self._id})"
            if previous_max_id is None
            else f"greatest(max({self._id}), {previous_max_id}L)"
        )
        measures = {"highest": max_id_expr}
        step = self._layers.write(
            batch_id, with_accepted_flag(validated_df), ["accepted"], measures
        )
        if (batch_id + 1) % COMPACTION_INTERVAL == 0:
            num_indexed = self._index.covered(batch_id)
            unindexed_steps = self._layers.finished(range(num_indexed, batch_id + 1))
            unindexed_df = self._layers.read(
                _partition_paths(
                    unindexed_steps, ACCEPTED_PARTITION, REJECTED_PARTITION
                )
            )
            self._index.extend(num_indexed, unindexed_df, batch_id + 1)
        return step.read()

    def accepted(self) -> DataFrame:
        """Return the accepted rows of all committed batches."""
        return self._layers.read(self.paths(ACCEPTED_PARTITION))

    def quarantine(self) -> DataFrame:
        """Return the rejected rows of all committed batches, with their `violations`."""
        return self._layers.read(self.paths(REJECTED_PARTITION))

    def paths(self, partition: str = ACCEPTED_PARTITION) -> list[str]:
        """Return the path of the given partition for each committed batch."""
        return _partition_paths(
            self._layers.finished(self._layers.numbers()), partition
        )

    def _highest_before(self, batch_id: int) -> int | None:
        """Return the maximum ID of all earlier batches, carried forward in each commit marker."""
        previous = self._layers.finished(range(batch_id)[-1:])
        return previous[0].measured["highest"] if previous else None


class UpsertTable:
    """A keyed table that supports upserts and deletes.

    Layer 0 holds the initial snapshot, and batch n is written to layer n + 1.
    """

    def __init__(self, folder: Folder, columns: str, key: Sequence[str]):
        self._layers = LayerStore(folder, f"{columns}, removed boolean, layer bigint")
        self._key = list(key)

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless it already exists."""
        self._layers.write(0, _with_layer_number(rows, 0))

    def has_taken(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, as it may be on replay after a restart."""
        return bool(self._layers.finished([batch_id + 1]))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, or delete them where the optional `removed` column is true."""
        layer = batch_id + 1
        rows = _with_layer_number(rows, layer)
        if layer % COMPACTION_INTERVAL == 0:
            versions = self._layers.read(self._paths(layer - 1)).unionByName(rows)
            rows = self._newest(versions).where("NOT removed")
        self._layers.write(layer, rows)

    def accumulate(self, rows: DataFrame, batch_id: int, **aggregates: str) -> None:
        """Update the running aggregates for the keys in `rows`, which has the table's columns.

        `aggregates` maps each column to a SQL aggregate over a key's existing row and new rows.
        """
        existing_df = self.before(batch_id, matching=rows.selectExpr(*self._key))
        agg_exprs = exprs(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        self.upsert(
            rows.unionByName(existing_df).groupBy(*exprs(*self._key)).agg(*agg_exprs),
            batch_id,
        )

    def before(self, batch_id: int, matching: DataFrame) -> DataFrame:
        """Return the rows as of the start of a batch for the full or partial keys in `matching`."""
        paths = self._paths(batch_id)
        return self._current(self._layers.matching(paths, matching), len(paths))

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        paths = self._paths(self._layers.latest() or 0)
        return self._current(self._layers.read(paths), len(paths))

    def _paths(self, last_layer: int) -> list[str]:
        """Return the layer paths from the latest full snapshot through `last_layer`."""
        steps = self._layers.finished(
            range(last_layer - last_layer % COMPACTION_INTERVAL, last_layer + 1)
        )
        return [step.data.path for step in steps]

    def _current(self, versions: DataFrame, num_layers: int) -> DataFrame:
        latest_df = self._newest(versions) if num_layers > 1 else versions
        return latest_df.where("NOT removed").drop("removed", "layer")

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_df = versions.groupBy(*self._key).agg(
            *exprs("max_by(struct(*), layer) AS newest")
        )
        return latest_df.selectExpr("newest.*")


def _is_at_least(value: int | None, threshold: int) -> bool:
    return value is not None and value >= threshold


def _partition_paths(steps: Iterable[Step], *partitions: str) -> list[str]:
    return [step.partition(partition) for step in steps for partition in partitions]


def _with_layer_number(rows: DataFrame, layer: int) -> DataFrame:
    default_exprs = [] if "removed" in rows.columns else ["false AS removed"]
    return rows.selectExpr("*", *default_exprs, f"{layer}L AS layer")
