"""Similarity self-join for strings within edit distance two, without comparing all pairs.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so with
those two masked the rest occurs unchanged in the longer string, shifted by at most one position per
mask. Strings are joined on hashes of the unmasked parts (signatures), and the edit distance is
computed only for those candidates. There are no false negatives, and the number of signatures per
string does not depend on its length.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6

# Possible length differences of the two masked segments in the longer string.
LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1))

# Rows with the same text are salted into shards of about this size, to spread the join over tasks.
SHARD_SIZE = 1000


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Find pairs of rows in the same block whose texts are within `MAX_EDIT_DISTANCE`.

    Expects columns `id`, `block` and `text`. Returns `id_a` < `id_b` and their `distance`.
    """
    multi_row_blocks = df.groupBy("block").count().where("count > 1")
    df = materialize(lookup_join(df, multi_row_blocks, "block", "left_semi"))
    texts = df.groupBy("block", "text").agg(
        *exprs(f"ceil(count(*) / {SHARD_SIZE}) AS shards")
    )
    exact_matches = texts.selectExpr(
        "block", "text", "text AS other", "shards", "0 AS distance"
    )
    matches = _find_similar_texts(texts).unionByName(exact_matches)
    left = lookup_join(df, matches, ["block", "text"], "inner").selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    right = lookup_join(df, texts, ["block", "text"], "inner").selectExpr(
        "block",
        "text AS other",
        "pmod(xxhash64(id), shards) AS shard",
        "id AS other_id",
    )
    return (
        left.join(right, ["block", "other", "shard"])
        .where("distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b", "distance"
        )
    )


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return each similar, non-identical pair once: `text`, `other`, its `shards`, `distance`."""
    shorter = _masked_signatures(texts, LENGTH_DELTAS[:1]).selectExpr(
        "remainder", "block", "text"
    )
    longer = _masked_signatures(texts, LENGTH_DELTAS).selectExpr(
        "remainder", "block", "text AS other", "shards"
    )
    # Force a sort-merge join: the planner underestimates the exploded sides and may broadcast them.
    return (
        longer.join(shorter.hint("merge"), ["remainder", "block"])
        .where("(char_length(text), text) < (char_length(other), other)")
        .selectExpr(
            "block",
            "text",
            "other",
            "shards",
            f"levenshtein(text, other, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .where("distance > 0")
        .distinct()
    )


def _masked_signatures(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Generate one signature per text, pair of masked segments and pair of length deltas."""
    mask_structs = ", ".join(
        f"({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )
    base_length = "(char_length(text) - growth)"

    def segments_expr(start: str, end: str, shift: str) -> str:
        start_pos, end_pos = (
            f"int({base_length} * ({segment}) DIV {NUM_SEGMENTS})"
            for segment in (start, end)
        )
        return f"substr(text, {start_pos} + {shift} + 1, {end_pos} - {start_pos})"

    unmasked_parts = [
        segments_expr("0", "first", "0"),
        segments_expr("first + 1", "second", "shift"),
        segments_expr("second + 1", str(NUM_SEGMENTS), "growth"),
    ]
    return texts.selectExpr(
        "*", f"inline(array({mask_structs})) AS (first, second, shift, growth)"
    ).selectExpr(
        *texts.columns,
        f"xxhash64(block, {base_length}, first, second, {', '.join(unmasked_parts)}) AS remainder",
    )
