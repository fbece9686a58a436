"""An exact Jaccard similarity self-join on word shingles, using parity sketches (see `sketches`).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by shared sketch block. Each drops as many of its most frequent
   blocks as the pigeonhole principle allows, so boilerplate does not create buckets.
3. Candidate pairs from a bucket are filtered by the Hamming distance of their sketches, then
   verified on their shingle sets.

To find clusters, a bucket's members are first compared with a single pivot, which resolves a group
of near-duplicates in linear time. After that, only members still in different clusters are
compared. Pages generated from one template can fill a bucket without being similar. Those with too
many unique shingles to match each other are identified by counting and are never paired together.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from sitebook.functions.sql import exprs
from sitebook.llm.arrays import Ragged
from sitebook.llm.parcels import shared_records
from sitebook.llm.sketches import ParitySketcher, fingerprints, shingle_sets
from sitebook.llm.tables import (
    materialize,
    materialize_with_count,
    store_measured,
    text_key,
)
from sitebook.llm.workers import Chunks, map_batches
from sitebook.operators.components import connected_components, relabel
from sitebook.operators.joins import lookup_join

# Large buckets are split into tiles of about this many members per side, each its own shuffle key.
TILE = 256
# Smaller buckets mostly yield duplicate pairs, so their sketches are joined after deduplication.
_TILED_SKETCH_THRESHOLD = 24
# Above this many members outside a bucket's largest cluster, counting shingles beats pairing.
CROWDED = 64

# Maximum number of duplicate groups (32 bytes each) broadcast so that tasks skip emitting their
# duplicates' blocks. Blocks from any remaining duplicates are dropped after the shuffle.
LISTED_GROUPS = 1 << 18


class JaccardJoin:
    """Matches documents (`doc_id`, `text`) whose Jaccard similarity is at least `similarity`.

    Shingles are `words` words long and are compared by 64-bit hashes. Texts are never truncated.
    A null text or one without words has an empty shingle set and matches nothing. The threshold is
    inclusive. Rows with a null id are excluded. If several rows share an id, one is chosen by the
    hash of its text. Empty input produces no clusters and no pairs. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, words: int = 5, similarity: float = 0.8):
        if words < 1:
            raise ValueError(f"a shingle has at least one word, not {words}")
        self._words = words
        self._sketcher = ParitySketcher(Fraction(similarity).limit_denominator(10_000))
        keyed = docs.select(text_key(docs).alias("key"), col("text").cast("string"))
        texts = keyed.select("key.*", "text").where("doc_id IS NOT NULL")
        self._members, shingles = self._fold_copies(texts)
        self._buckets = self._fill_buckets(texts, shingles)
        self._sets = self._candidate_sets(texts)

    def classes(self) -> DataFrame:
        """Return one row per document with its `doc_id`, `n_shingles` and cluster assignment.

        `representative_id` is the smallest id with an identical shingle set, and `component_id` is
        the smallest id in the connected component. `variant` is the hash of the text that was used.
        """
        non_pivots = self._buckets.where("doc_id != pivot").selectExpr(
            "*", "doc_id AS class"
        )
        pivot_components = connected_components(
            self._verified(non_pivots.selectExpr("doc_id AS a", "pivot AS b"))
        )
        remaining_edges = self._verified(
            self._across_classes(relabel(non_pivots, "class", pivot_components))
        )
        merged_components = connected_components(
            relabel(
                relabel(remaining_edges, "a", pivot_components), "b", pivot_components
            )
        )
        members = self._members.selectExpr(
            "* EXCEPT (fingerprint, repeated_id)", "representative_id AS component_id"
        )
        return relabel(
            relabel(members, "component_id", pivot_components),
            "component_id",
            merged_components,
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives `a` < `b`.

        `n_common` and `n_either` are the sizes of the intersection and union of their shingle sets.
        A group of near-duplicates yields quadratically many pairs; `classes` does not need them.
        """
        singletons = self._buckets.selectExpr("*", "doc_id AS class")
        return self._verified(self._across_classes(singletons))

    def _fold_copies(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return each document with its representative, and the total shingle count of all rows."""
        schema = "doc_id long, variant long, n_shingles long, fingerprint binary"
        profiles, metrics = store_measured(
            map_batches(texts, partial(_compute_fingerprints, self._words), schema)
            .groupBy("doc_id")
            .agg(
                *exprs(
                    "min(struct(variant, n_shingles, fingerprint)) AS own",
                    "count(*) AS n",
                )
            )
            .selectExpr("doc_id", "own.*", "n"),
            shingles="coalesce(sum(n * n_shingles), 0)",
        )
        min_ids = profiles.groupBy("fingerprint").agg(*exprs("min(doc_id) AS smallest"))
        members = lookup_join(profiles, min_ids, "fingerprint", "inner").selectExpr(
            "doc_id",
            "n_shingles",
            "variant",
            "fingerprint",
            "n > 1 AS repeated_id",
            "IF(n_shingles > 0, smallest, doc_id) AS representative_id",
        )
        return materialize(members), metrics["shingles"]

    def _shared_blocks(self, texts: DataFrame, shingles: int) -> DataFrame:
        """Return the representatives' block `key`s, excluding those unique to one document."""
        duplicates = self._members.where("doc_id != representative_id")
        top_groups = (
            duplicates.groupBy("fingerprint", "representative_id")
            .agg(
                *exprs("sum(n_shingles) AS saved", "bool_or(repeated_id) AS ambiguous")
            )
            .orderBy(desc("saved"))
            .limit(LISTED_GROUPS)
            .toArrow()
        )
        broadcast_groups = texts.sparkSession.sparkContext.broadcast(top_groups)
        build_records = partial(
            _build_block_records, self._words, self._sketcher, broadcast_groups
        )
        blocks_per_shingle = min(1, 3 / self._sketcher.similarity - 3 + Fraction(1, 10))
        remaining_shingles = shingles - sum(top_groups["saved"].to_pylist())
        blocks = shared_records(
            texts, build_records, int(remaining_shingles * blocks_per_shingle)
        ).drop("occurrences")
        if len(top_groups) == LISTED_GROUPS or any(top_groups["ambiguous"].to_pylist()):
            blocks = lookup_join(
                blocks, duplicates.select("doc_id"), "doc_id", "left_anti"
            )
        return materialize(blocks)

    def _fill_buckets(self, texts: DataFrame, shingles: int) -> DataFrame:
        """Return the `doc_id`s of each bucket `key` with multiple members, along with its `pivot`.

        All documents drop blocks in the same global order, so two similar documents both keep the
        rarest block they share. The pivot is the member with the most shared blocks.
        """
        blocks = self._shared_blocks(texts, shingles)
        block_counts = (
            blocks.groupBy("key")
            .agg(*exprs("count(*) AS holders"))
            .where("holders > 1")
        )
        sketch_window = "PARTITION BY doc_id, tag"
        retained_blocks = materialize(
            lookup_join(blocks, block_counts, "key", "inner")
            .selectExpr(
                "*",
                f"dense_rank() OVER ({sketch_window} ORDER BY holders DESC, key) AS place",
                f"count(*) OVER ({sketch_window}) AS n_shared",
            )
            .where("place > tag DIV 2")
            .selectExpr("key", "doc_id", "tag % 2 = 1 AS visiting", "n_shared")
        )
        pivots = retained_blocks.groupBy("key").agg(
            *exprs("max_by(doc_id, struct(n_shared, doc_id)) AS pivot", "count(*) AS n")
        )
        return materialize(
            lookup_join(
                retained_blocks.drop("n_shared"),
                pivots.where("n > 1").drop("n"),
                "key",
                "inner",
            )
        )

    def _candidate_sets(self, texts: DataFrame) -> DataFrame:
        """Compute shingles and sketches for the documents that appear in at least one bucket."""
        candidate_ids = self._buckets.select("doc_id").distinct()
        candidate_keys = materialize(
            self._members.join(candidate_ids, "doc_id").select("doc_id", "variant")
        )
        candidate_texts = lookup_join(
            texts, candidate_keys, candidate_keys.columns, "left_semi"
        )
        schema = (
            "doc_id long, size long, band long, "
            "shingles array<long>, sketch array<long>, next_sketch array<long>"
        )
        compute_features = partial(
            _compute_shingles_and_sketches, self._words, self._sketcher
        )
        return materialize(
            map_batches(
                candidate_texts.dropDuplicates(["doc_id"]), compute_features, schema
            )
        )

    def _across_classes(self, members: DataFrame) -> DataFrame:
        """Generate candidate pairs `a`, `b` that share a bucket `key` but differ in `class`.

        Members of a bucket's largest cluster are never joined with each other, whatever its size.
        """
        members = materialize(members.select("key", "doc_id", "visiting", "class"))
        is_oversized = f"n_others > {CROWDED}"
        unresolved_buckets, n_oversized = materialize_with_count(
            _unsettled(members), where=is_oversized
        )
        if n_oversized:
            members = self._pool_loners(
                members, unresolved_buckets.where(is_oversized).select("key")
            )
            unresolved_buckets = _unsettled(members)
        members = lookup_join(members, unresolved_buckets, "key", "inner")
        members = lookup_join(
            members, self._sets.drop("shingles"), "doc_id", "inner"
        ).selectExpr(
            "key",
            f"n_others DIV {TILE} + 1 AS tile_rows",
            f"n_all DIV {TILE} + 1 AS tile_columns",
            f"""struct(
                doc_id, class, class <=> main AS in_main, size,
                IF(n_all < {_TILED_SKETCH_THRESHOLD}, array(), IF(visiting, next_sketch, sketch))
                    AS sketch
            ) AS doc""",
        )
        left = members.where("NOT doc.in_main").selectExpr(
            "key",
            "doc AS x",
            "pmod(xxhash64(doc.doc_id), tile_rows) AS tile_row",
            "explode(sequence(0, tile_columns - 1)) AS tile_column",
        )
        right = members.selectExpr(
            "key",
            "doc AS y",
            "explode(sequence(0, tile_rows - 1)) AS tile_row",
            "pmod(xxhash64(doc.doc_id), tile_columns) AS tile_column",
        )
        join_keys = ["key", "tile_row", "tile_column"]
        return (
            left.repartition(*join_keys)
            .join(right.repartition(*join_keys), join_keys)
            .where("NOT x.class <=> y.class AND (y.in_main OR x.doc_id < y.doc_id)")
            .where(self._close(_hamming_distance("x.sketch", "y.sketch")))
            .selectExpr("x.doc_id AS a", "y.doc_id AS b")
        )

    def _pool_loners(
        self, members: DataFrame, oversized_buckets: DataFrame
    ) -> DataFrame:
        """Set `class` to null for members of `oversized_buckets` that cannot match each other.

        Two sets from different clusters differ at least in the shingles of each that occur in no
        other cluster. A document is flagged as a `loner` if it has more of those than its share of
        the allowed symmetric difference. The null class is then treated as a single cluster.
        """
        bucket_docs = (
            lookup_join(members, oversized_buckets, "key", "left_semi")
            .select("doc_id", "class")
            .distinct()
        )
        doc_shingles = lookup_join(
            self._sets, materialize(bucket_docs), "doc_id", "inner"
        ).selectExpr("doc_id", "class", "size", "explode(shingles) AS shingle")
        shingle_flags = doc_shingles.groupBy("shingle").agg(
            *exprs("min(class) < max(class) AS common")
        )
        numerator, denominator = self._sketcher.similarity.as_integer_ratio()
        dissimilar_docs = (
            lookup_join(
                doc_shingles,
                materialize(shingle_flags.where("common")),
                "shingle",
                "left_semi",
            )
            .groupBy("doc_id", "size")
            .count()
            .where(
                f"(size - count) * {denominator + numerator} > size * {denominator - numerator}"
            )
            .selectExpr("doc_id", "true AS loner")
        )
        output_cols = "* EXCEPT (class, loner)", "IF(loner, NULL, class) AS class"
        return materialize(
            lookup_join(members, materialize(dissimilar_docs), "doc_id").selectExpr(
                *output_cols
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the matching pairs, joining shingles only to those that pass the sketch filter."""

        def join_features(pairs: DataFrame, *columns: str) -> DataFrame:
            for id_col, alias in (("a", "x"), ("b", "y")):
                features = self._sets.selectExpr(
                    "doc_id", f"struct({', '.join(columns)}) AS {alias}"
                )
                pairs = lookup_join(pairs, features, {id_col: "doc_id"}, "inner")
            return pairs

        distance = _hamming_distance(
            "IF(x.band < y.band, x.next_sketch, x.sketch)",
            "IF(y.band < x.band, y.next_sketch, y.sketch)",
        )
        pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        with_sketches = join_features(pairs, "size", "band", "sketch", "next_sketch")
        return materialize(
            join_features(
                with_sketches.where(self._close(distance)).select("a", "b"),
                "size",
                "shingles",
            )
            .selectExpr(
                "*", "size(array_intersect(x.shingles, y.shingles)) AS n_common"
            )
            .where(self._close("x.size + y.size - 2 * n_common"))
            .selectExpr("a", "b", "n_common", "x.size + y.size - n_common AS n_either")
        )

    def _close(self, distance: str) -> str:
        """Build the similarity predicate for sets `x`, `y` that differ in `distance` shingles."""
        numerator, denominator = self._sketcher.similarity.as_integer_ratio()
        return f"({distance}) * {denominator + numerator} <= (x.size + y.size) * {denominator - numerator}"


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `JaccardJoin` cluster, with all its columns.

    Documents without words form singleton clusters. Rows with a null id pass through unchanged.
    """
    clusters = JaccardJoin(docs, words, similarity).classes()
    rows_per_id = docs.groupBy(col("doc_id").cast("long").alias("doc_id")).count()
    retained_keys, n_duplicate_ids = materialize_with_count(
        clusters.where("doc_id = component_id")
        .join(rows_per_id, "doc_id")
        .selectExpr("struct(doc_id, variant) AS text_key", "count > 1 AS repeated"),
        where="repeated",
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return docs.join(keys, text_key(docs) == keys["text_key"], "left_semi")

    retained_docs = filter_by_keys(retained_keys.where("NOT repeated")).union(
        docs.where("doc_id IS NULL")
    )
    if n_duplicate_ids == 0:
        return retained_docs
    # Only rows with duplicate ids need a second shuffle to deduplicate them.
    duplicate_id_rows = filter_by_keys(retained_keys.where("repeated")).select(
        struct("*").alias("row")
    )
    deduplicated = duplicate_id_rows.groupBy("row.doc_id").agg(
        *exprs("min_by(row, to_json(row)) AS row")
    )
    return retained_docs.union(deduplicated.select("row.*"))


def _unsettled(members: DataFrame) -> DataFrame:
    """Return buckets with multiple clusters, with the largest as `main` and the member counts."""
    return (
        members.groupBy("key", "class")
        .agg(*exprs("count(*) AS n"))
        .groupBy("key")
        .agg(*exprs("max(struct(n, class)) AS largest", "sum(n) AS n_all"))
        .selectExpr(
            "key", "largest.class AS main", "n_all", "n_all - largest.n AS n_others"
        )
        .where("n_others > 0")
    )


def _hamming_distance(left: str, right: str) -> str:
    bit_counts = f"zip_with({left}, {right}, (p, q) -> bit_count(p ^ q))"
    return f"aggregate({bit_counts}, 0L, (total, bits) -> total + bits)"


def _compute_fingerprints(words: int, batch: pa.RecordBatch) -> Chunks:
    sets = shingle_sets(batch["text"], words)
    yield batch["doc_id"], batch["variant"], sets.lengths, fingerprints(sets)


def _build_block_records(
    words: int, sketcher: ParitySketcher, copies: Broadcast, batch: pa.RecordBatch
) -> np.ndarray:
    sets = shingle_sets(batch["text"], words)
    groups = copies.value
    group_indices = pc.index_in(
        fingerprints(sets), groups["fingerprint"].cast(pa.large_binary())
    )
    is_representative = pc.equal(
        groups["representative_id"].take(group_indices), batch["doc_id"]
    )
    emit_indices = np.flatnonzero(is_representative.fill_null(True))
    return sketcher.block_records(
        sets.rows(emit_indices), batch["doc_id"].to_numpy()[emit_indices]
    )


def _compute_shingles_and_sketches(
    words: int, sketcher: ParitySketcher, batch: pa.RecordBatch
) -> Chunks:
    sets = shingle_sets(batch["text"], words)
    bands, _ = sketcher.bands(sets.lengths)
    sketches = (
        sketcher.sketches(sets, band_ids).to_list() for band_ids in (bands, bands + 1)
    )
    shingles = Ragged(sets.values.view(np.int64), sets.offsets).to_list()
    yield batch["doc_id"], sets.lengths, bands, shingles, *sketches
