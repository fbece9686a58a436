"""NumPy helpers for many short sequences that lie end to end in one array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SPELLED_AT_ONCE = 1 << 18


class Ragged(NamedTuple):
    """Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: np.dtype = np.dtype("u1")) -> "Ragged":
        """View Arrow strings or binaries as rows of fixed-width numbers. Nulls are empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets, partial = np.divmod(offsets - offsets[0], dtype.itemsize)
        if partial.any():
            raise ValueError(
                f"a value's length is not a multiple of {dtype.itemsize} bytes"
            )
        return cls(values.view(dtype), offsets)

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts)), self.lengths)

    def rows(self, chosen: np.ndarray) -> "Ragged":
        lengths = self.lengths[chosen]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.starts[chosen], lengths)], lengths
        )

    def where(self, kept: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        dropped_before = np.flatnonzero(~kept).searchsorted(self.offsets)
        return Ragged(self.values[kept], self.offsets - dropped_before)

    def spelled(self, table: "Ragged") -> "Ragged":
        """The same rows with each value replaced by the values of that row of `table`."""
        # Unlike a list of parts that is joined at the end, this never holds the values twice.
        values = bytearray()
        offsets = np.zeros_like(self.offsets)
        for start in range(0, len(self.values), SPELLED_AT_ONCE):
            part = table.rows(self.values[start : start + SPELLED_AT_ONCE])
            offsets += part.offsets[np.clip(self.offsets - start, 0, len(part.starts))]
            values += part.values.data
        return Ragged(np.frombuffer(values, table.values.dtype), offsets)

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def to_binary(self) -> pa.Array:
        buffers = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(len(result))
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def mixed_run_mask(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks the runs, beginning where `first` is set, whose values are not all equal."""
    run = np.cumsum(first)
    mixed = np.zeros(len(run) + 1, bool)
    mixed[run[run_start_mask(values) & ~first]] = True
    return mixed[run]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, beyond: int = 0, order: str = "<") -> np.ndarray:
    """The eight bytes from each position as one integer, with zeros for `beyond` further ones."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, f"{order}u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes."""
    at = sliding_uint64(data)
    salt = mix64(np.array([seed + 1]))[0]
    hashes = mix64((at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt)
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) // 8
        owner = np.repeat(long, counts)
        depth = 8 * concat_ranges(1, counts)
        rest = (
            at[starts[owner] + depth]
            & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - depth, 8)]
        )
        rest ^= depth.astype(np.uint64) * GOLDEN_RATIO_64 + salt
        hashes[long] += np.add.reduceat(mix64(rest), lengths_to_offsets(counts)[:-1])
    return mix64(hashes)
