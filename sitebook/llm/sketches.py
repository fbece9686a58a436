"""Executor-side helpers for `jaccard`: shingle sets and their parity sketches."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitebook.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from sitebook.llm.parcels import TAGGED_RECORD_DTYPE, make_records

_BLOCK_BITS = 16
_MIN_BLOCKS = 64
# Blocks per allowed difference. Having more than the pigeonhole principle requires lets a set
# skip its most frequent blocks.
_BLOCKS_PER_DIFFERENCE = 1.5
_BAND_GROWTH_FACTOR = 1.5


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Ragged:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `words_per_shingle` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = _hash_words(Ragged.of_binary(pc.ascii_lower(texts)))
    counts = word_hashes.lengths
    padding = words_per_shingle - 1
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    offsets = lengths_to_offsets(counts + padding)
    padded = np.zeros(offsets[-1] + padding, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes.values
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(words_per_shingle):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(counts - padding, counts > 0)
    shingles = Ragged.of_lengths(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), counts
    )
    for start, end in zip(shingles.starts.tolist(), shingles.offsets[1:].tolist()):
        shingles.values[start:end].sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.starts[counts > 0]] = True
    return Ragged(
        shingles.values[distinct_mask],
        lengths_to_offsets(distinct_mask)[shingles.offsets],
    )


def fingerprints(sets: Ragged) -> pa.Array:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    halves = [
        _segmented_reduce(np.add, values, sets.offsets)
        for values in (sets.values, mix64(sets.values))
    ]
    return Ragged(
        np.column_stack(halves).ravel(), 2 * np.arange(len(sets.offsets))
    ).to_binary()


@dataclass(frozen=True)
class ParitySketcher:
    """Builds parity sketches for finding sets whose Jaccard similarity is at least `similarity`.

    Each shingle flips one bit, so the Hamming distance between two sketches is at most the size
    of their sets' symmetric difference. Sets are grouped into bands by size. A band's sketches
    have more blocks than its similar sets can have differences, so by the pigeonhole principle
    every similar pair has at least one identical block.

    A pair is matched in the band of its larger set, so a set near the upper bound of its band
    also probes the next band.
    """

    similarity: Fraction

    def __post_init__(self) -> None:
        if not Fraction(7, 10) <= self.similarity <= 1:
            raise ValueError(
                "the similarity must be from 0.7 to 1, or no block stays equal"
            )

    def allowed_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference a set of each size can have with a similar set."""
        return self._largest_partner(sizes) - sizes

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band of each size and the band of the largest set that can be similar to it."""
        return self._tops.searchsorted(sizes), self._tops.searchsorted(
            self._largest_partner(sizes)
        )

    def sketches(self, sets: Ragged, bands: np.ndarray) -> Ragged:
        """Return the sketch of each set in its given band, packed into 64-bit words."""
        offsets = lengths_to_offsets(self._blocks[bands] * _BLOCK_BITS // 64)
        word_idx, bit_idx = np.divmod(self._bits(sets, bands), 64)
        words = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(words, offsets[sets.owners] + word_idx, 1 << bit_idx)
        return Ragged(words, offsets)

    def block_records(self, sets: Ragged, doc_ids: np.ndarray) -> np.ndarray:
        """Return a join key record for each non-empty block, in each band that a set probes.

        The key is derived from the XOR of the full hashes of the block's shingles, so blocks
        match when their shingles do, not when a few sketch bits collide. The tag is twice the
        number of keys that the set can safely drop, plus 1 outside the set's own band.
        """
        own_bands, max_bands = self.bands(sets.lengths)
        records = []
        for band_offset, rows in enumerate(
            map(np.flatnonzero, (sets.lengths, max_bands > own_bands))
        ):
            selected_sets = sets.rows(rows)
            set_idx, keys, slack = self._block_keys(
                selected_sets, own_bands[rows] + band_offset
            )
            tags = 2 * slack[set_idx] + band_offset
            records.append(
                make_records(
                    TAGGED_RECORD_DTYPE,
                    key=keys,
                    doc_id=doc_ids[rows][set_idx],
                    tag=tags,
                )
            )
        return np.concatenate(records)

    def _block_keys(self, sets: Ragged, bands: np.ndarray) -> tuple[np.ndarray, ...]:
        is_block_start = run_start_mask(self._bits(sets, bands) // _BLOCK_BITS)
        is_block_start[sets.starts] = True
        block_starts = np.flatnonzero(is_block_start)
        digests = _segmented_reduce(
            np.bitwise_xor, sets.values, np.append(block_starts, len(is_block_start))
        )
        nonempty_blocks = Ragged(digests, block_starts.searchsorted(sets.offsets))
        slack = nonempty_blocks.lengths - self.allowed_differences(sets.lengths) - 1
        # Very rarely, a set fills so few blocks that it may match a similar set only on empty
        # blocks. The same is then true of the other set, so both emit the empty-block key.
        sparse_idx = np.flatnonzero(slack < 0)
        set_idx = np.concatenate([nonempty_blocks.owners, sparse_idx])
        digests = np.concatenate([digests, np.zeros(len(sparse_idx), np.uint64)])
        return set_idx, mix64(digests + mix64(bands)[set_idx]), np.maximum(slack, 0)

    def _bits(self, sets: Ragged, bands: np.ndarray) -> np.ndarray:
        """Return the index of the bit that each shingle flips, which is monotonic in its hash."""
        widths = np.repeat(
            (self._blocks[bands] * _BLOCK_BITS).astype(np.uint64), sets.lengths
        )
        return ((sets.values >> 34) * widths >> 30).view(np.int64)

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.similarity.denominator // self.similarity.numerator

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size of each band. The last exceeds any possible shingle count."""
        return (128 * _BAND_GROWTH_FACTOR ** np.arange(44)).astype(np.int64)

    @cached_property
    def _blocks(self) -> np.ndarray:
        """The number of blocks per sketch in each band, rounded up to whole 64-bit words."""
        num_blocks = (
            np.ceil(self.allowed_differences(self._tops) * _BLOCKS_PER_DIFFERENCE / 4)
            * 4
        )
        return np.maximum(num_blocks.astype(np.int64), _MIN_BLOCKS)


def _hash_words(texts: Ragged) -> Ragged:
    data = texts.values
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Ragged(
        hash_spans(data, starts, ends - starts), starts.searchsorted(texts.offsets)
    )


def _segmented_reduce(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sum or XOR of each segment between consecutive offsets, or 0 if it is empty."""
    cumulative = np.zeros(len(values) + 1, np.uint64)
    operation.accumulate(values, out=cumulative[1:])
    inverse = np.subtract if operation is np.add else operation
    return inverse(cumulative[offsets[1:]], cumulative[offsets[:-1]])
