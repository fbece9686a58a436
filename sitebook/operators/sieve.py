"""Bloom filter pre-filtering that separates rows a join cannot match, without shuffling them.

A join shuffles a whole table as soon as its other side is too large to broadcast. A Bloom filter
of that side's keys can always be broadcast: more keys only raise the false positive rate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sitebook.functions.sql import exprs
from sitebook.operators.joins import union_all

# Maximum number of blocks (one row each) in the filter, 8 MB of bits in total. With ten million
# keys, the false positive rate is about 5%.
BLOCKS = 1 << 18

# The low bits of a key's hash select its block; the high bits select one bit per word of the block.
_BLOOM_BIT_MASKS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))"
    for n in (40, 46, 52, 58)
}


class BloomSplit(NamedTuple):
    """A disjoint split of all rows: `candidates` may match a key, `others` definitely do not."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(rows: DataFrame, *key_dfs: DataFrame) -> BloomSplit:
    """Split rows by whether they may match a key in any of `key_dfs`.

    Each key DataFrame has a subset of the columns of `rows` and may contain duplicates or nulls.
    Rows that are equal in all key columns end up on the same side of the split.
    """
    # Equal values only have the same hash if they have the same data type.
    casts = {
        column: f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in rows.dtypes
    }
    typed_key_dfs = (
        key_df.selectExpr(*(casts[column] for column in key_df.columns))
        for key_df in key_dfs
    )
    key_hashes = union_all(
        _with_key_hash(key_df, key_df.columns).drop(*key_df.columns)
        for key_df in typed_key_dfs
    )
    word_aggs = (f"bit_or({mask}) AS {word}" for word, mask in _BLOOM_BIT_MASKS.items())
    bloom_filter = broadcast(key_hashes.groupBy("_sieve_block").agg(*exprs(*word_aggs)))
    might_contain = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BLOOM_BIT_MASKS.items()
    )
    flagged = rows.selectExpr("*", "false AS _passed")
    for columns in dict.fromkeys(tuple(key_df.columns) for key_df in key_dfs):
        probed = _with_key_hash(flagged, columns).join(
            bloom_filter, "_sieve_block", "left"
        )
        flagged = probed.selectExpr(
            *rows.columns, f"_passed OR ({might_contain}) IS TRUE AS _passed"
        )
    return BloomSplit(
        *(
            flagged.where(predicate).drop("_passed")
            for predicate in ("_passed", "NOT _passed")
        )
    )


def _with_key_hash(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the key's hash and block index.

    Column names are hashed too, so that equal ids in different columns set different bits.
    """
    column_list = ", ".join(columns)
    hashed = rows.selectExpr("*", f"xxhash64('{column_list}', {column_list}) AS _hash")
    return hashed.selectExpr("*", f"_hash & {BLOCKS - 1} AS _sieve_block")
