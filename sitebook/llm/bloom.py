"""Bloom filter cascades: exact set membership over a known universe, in a few bytes per member.

Level 0 contains the member keys (`listed`). Level 1 contains the false positives of level 0 in the
universe, level 2 the members that are false positives of level 1, and so on until a level has no
false positives. A key is a member if it passes an odd number of consecutive levels from level 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.llm.arrays import Ragged, hash_spans, mix64
from sitebook.llm.tables import materialize_with_count
from sitebook.llm.workers import Chunks, map_batches

# With h hash functions, a level has a false positive rate of about 1 / 2^h.
MIN_HASHES = 6
PREFILTER_HASHES = 10


@dataclass(frozen=True)
class _Shape:
    level: int
    hashes: int
    words: int

    @classmethod
    def holding(cls, num_keys: int, level: int, num_hashes: int) -> "_Shape":
        """Size a filter so that inserting `num_keys` keys sets about half of its bits."""
        return cls(
            level, num_hashes, math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )

    def places(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and bit masks of the keys, once per hash function."""
        key_bytes = Ragged.of_binary(keys)
        state = hash_spans(
            key_bytes.values, key_bytes.starts, key_bytes.lengths, self.level
        )
        for _ in range(self.hashes):
            state = mix64(state + 1)
            word_index, bit_index = np.divmod(
                (state % (64 * self.words)).view(np.int64), 64
            )
            yield word_index, 1 << bit_index


@dataclass(frozen=True)
class BloomFilter:
    shape: _Shape
    bits: np.ndarray

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        might_contain = np.ones(len(keys), bool)
        for word_index, bit_mask in self.shape.places(keys):
            might_contain &= self.bits[word_index] & bit_mask != 0
        return might_contain


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. The result is exact for members and universe keys."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.may_hold(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    listed: DataFrame, universe: DataFrame, universe_size: int
) -> BloomFilterCascade:
    """Build a cascade over the string column `key`. The universe may contain duplicates.

    The universe is scanned once and never shuffled. Level 0 is sized to produce about as many
    false positives as there are members, so each member costs 1.44 log2(universe / listed) bits
    plus about ten more: under 13 bytes for any universe whose size fits in a long.
    """
    include_df, include_count = materialize_with_count(listed.select("key").distinct())
    exclude_df = universe.select("key")
    exclude_count = universe_size
    levels = []
    while include_count:
        num_hashes = max(
            MIN_HASHES, math.ceil(math.log2(exclude_count / include_count + 1))
        )
        levels.append(
            _build_filter(
                _Shape.holding(include_count, len(levels), num_hashes), include_df
            )
        )
        broadcast_filter = listed.sparkSession.sparkContext.broadcast(levels[-1])
        false_positives_df = map_batches(
            exclude_df, partial(_filter_matching_keys, broadcast_filter), "key string"
        )
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                include_df, "key", "left_anti"
            )
        exclude_df = include_df
        exclude_count = include_count
        include_df, include_count = materialize_with_count(false_positives_df)
        broadcast_filter.unpersist()
    return BloomFilterCascade(tuple(levels))


def build_prefilter(listed: DataFrame, num_keys: int) -> BloomFilterCascade:
    """Build a single-level cascade with about 0.1% false positives. No universe is needed."""
    return BloomFilterCascade(
        (_build_filter(_Shape.holding(num_keys, 0, PREFILTER_HASHES), listed),)
    )


def _build_filter(shape: _Shape, keys_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter on the executors, collecting only its 64-bit words to the driver."""
    positions_df = map_batches(
        keys_df, lambda batch: shape.places(batch["key"]), "word long, bit long"
    )
    words = positions_df.groupBy("word").agg(*exprs("bit_or(bit) AS bits")).toArrow()
    bits = np.zeros(shape.words, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return BloomFilter(shape, bits)


def _filter_matching_keys(level: Broadcast, batch: pa.RecordBatch) -> Chunks:
    keys = batch["key"].unique()
    yield [keys.filter(level.value.may_hold(keys))]
