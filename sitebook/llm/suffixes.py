"""Sorting suffixes to a fixed depth: the part of `repeats` that runs inside a task.

A window is the first `width` bytes of a suffix. Its anchor is the lowest hash among its
substrings of about half that width. Equal windows have equal anchors, and neighbouring windows
mostly do, so a run of them is described by one anchor and shipped as one short string.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sitebook.llm import arrays
from sitebook.llm.arrays import (
    Ragged,
    mixed_run_mask,
    mix64,
    concat_ranges,
    run_start_mask,
)
from sitebook.llm.parcels import HEADER_FIELDS

# Anchors are found for this many windows at a time, which keeps the work in the CPU's cache.
_STRIDE = 1 << 14


class AnchorRuns(NamedTuple):
    """Runs of `count` windows with the anchor `key`, from byte `start` of text number `row`."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class ByteWindows:
    """The windows of `width` bytes."""

    width: int

    def __post_init__(self) -> None:
        if not 8 <= self.width < 1 << 16:
            raise ValueError(f"windows have 8 to 65,535 bytes, not {self.width}")

    @property
    def anchor_bytes(self) -> int:
        return max(self.width // 16, 1) * 8

    @property
    def longest_run(self) -> int:
        """The number of windows that contain one anchor, and of anchors in one window."""
        return self.width - self.anchor_bytes + 1

    @property
    def run_bytes(self) -> int:
        return self.width + self.longest_run - 1

    @property
    def record(self) -> np.dtype:
        """A run with its place and its bytes, padded with zeros."""
        place = [("variant", "<i8"), ("start", "<i4")]
        return np.dtype(
            [
                *HEADER_FIELDS,
                *place,
                ("count", "<u2"),
                ("bytes", "u1", (self.run_bytes,)),
            ]
        )

    def runs(self, texts: Ragged) -> AnchorRuns:
        """Cut the windows of each text into runs. The cuts depend on that text alone."""
        changes, anchors = self._anchor_changes(texts.values)
        last_ends = texts.offsets[1:] - self.width + 1
        begins = texts.starts[texts.starts < last_ends]
        starts = np.sort(np.concatenate([changes, begins]), kind="stable")
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts, len(texts.values))[1:], last_ends[rows])
        keys = mix64(anchors[np.searchsorted(changes, starts, "right") - 1])
        # In periodic text one anchor goes on and on.
        parts = -(-np.maximum(ends - starts, 0) // self.longest_run)
        starts, ends, rows, keys = (
            np.repeat(each, parts) for each in (starts, ends, rows, keys)
        )
        starts += concat_ranges(0, parts) * self.longest_run
        counts = np.minimum(ends - starts, self.longest_run)
        return AnchorRuns(rows, starts - texts.offsets[rows], counts, keys)

    def bytes_of(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """The padded bytes of runs that begin at `starts` in `data`."""
        padded = np.concatenate([data, np.zeros(self.run_bytes, np.uint8)])
        content = sliding_window_view(padded, self.run_bytes)[starts]
        content *= (
            np.arange(self.run_bytes, dtype=np.int32)
            < (counts + self.width - 1)[:, None]
        )
        return content

    def one_by_one(self, runs: np.ndarray) -> np.ndarray:
        """A record for each window of the runs, keyed by all its bytes instead of its anchor."""
        run, shift = self._windows_of(runs)
        data = runs["bytes"].ravel()
        at = run * self.run_bytes + shift
        windows = runs.take(run)
        windows["start"] += shift
        windows["count"] = 1
        windows["bytes"] = self.bytes_of(data, at, windows["count"])
        windows["key"] = arrays.hash_spans(data, at, np.full(len(at), self.width))
        return windows

    def decide_copies(self, runs: np.ndarray) -> np.ndarray:
        """Give weight 0 to runs that an earlier document has whole: all their windows repeat."""
        size = 2 + self.run_bytes
        content = np.ascontiguousarray(
            runs.view(np.uint8).reshape(-1, runs.itemsize)[:, -size:]
        )
        strings = pa.Array.from_buffers(
            pa.binary(size), len(runs), [None, pa.py_buffer(content)]
        )
        kinds = strings.dictionary_encode().indices.to_numpy()
        runs["weight"][_later_doc_mask(kinds, runs["doc_id"])] = 0
        return runs

    def repeated_spans(self, runs: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Document, variant, start and end of the windows that an earlier document has too.

        `runs` are sorted by key and hold all undecided windows of those keys.
        """
        decided = self.decide_copies(runs)["weight"] == 0
        copies = runs.compress(decided)
        yield self._spans(copies, 0, copies["count"].astype(np.int64))
        runs = runs.compress(~decided)
        runs = runs.compress(
            mixed_run_mask(run_start_mask(runs["key"]), runs["doc_id"])
        )
        run, shift = self._windows_of(runs)
        suffixes, docs, groups = sort_suffixes(
            runs["bytes"].ravel(),
            run * self.run_bytes + shift,
            runs["doc_id"][run],
            np.cumsum(run_start_mask(runs["key"]))[run],
            self.width,
        )
        repeated = np.sort(suffixes[_later_doc_mask(groups, docs)])
        first = np.flatnonzero(run_start_mask(repeated - np.arange(len(repeated))))
        run, shift = np.divmod(repeated[first], self.run_bytes)
        yield self._spans(runs.take(run), shift, np.diff(first, append=len(repeated)))

    def _spans(
        self, runs: np.ndarray, shift: np.ndarray | int, counts: np.ndarray
    ) -> list:
        starts = runs["start"] + shift
        ends = starts + counts + self.width - 1
        return [runs["doc_id"].copy(), runs["variant"].copy(), starts, ends]

    def _windows_of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = runs["count"].astype(np.int64)
        return np.repeat(np.arange(len(runs)), counts), concat_ranges(0, counts)

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows whose anchor is not that of the window before, and their anchors."""
        octets = arrays.sliding_uint64(data, beyond=self.width)
        places = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        previous = None
        for first in range(0, len(data), _STRIDE):
            end = min(first + _STRIDE, len(data))
            lowest = self._anchors(octets[first : end + self.width - 8])
            changed = run_start_mask(lowest)
            changed[0], previous = lowest[0] != previous, lowest[-1]
            at = np.flatnonzero(changed)
            places.append(first + at)
            anchors.append(lowest[at])
        return np.concatenate(places), np.concatenate(anchors)

    def _anchors(self, octets: np.ndarray) -> np.ndarray:
        scrambled = octets * arrays.GOLDEN_RATIO_64
        scrambled ^= scrambled >> 32
        hashes = np.zeros(len(octets) - self.anchor_bytes + 8, np.uint64)
        for shift in range(0, self.anchor_bytes, 8):
            hashes += scrambled[shift : shift + len(hashes)]
            hashes *= arrays.GOLDEN_RATIO_64
        covered = 1
        while covered < self.longest_run:
            step = min(covered, self.longest_run - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    docs: np.ndarray,
    groups: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order each group's suffixes by their first `depth` bytes, most significant digit first.

    Every pass splits the groups by the next few bytes and drops those that lie within one
    document. Returns what is left: groups of equal windows that several documents share.
    """
    octets = arrays.sliding_uint64(data, order=">")
    done = 0
    while done < depth and len(suffixes):
        # A digit is as many bytes as fit beside the group's number in one sort key.
        size = min((64 - int(groups[-1]).bit_length()) // 8, depth - done)
        keys = (
            groups.astype(np.uint64) << 8 * size
            | octets[suffixes + done] >> 64 - 8 * size
        )
        order = np.argsort(keys, kind="stable")
        first = run_start_mask(keys[order])
        shared = mixed_run_mask(first, docs[order])
        order = order[shared]
        suffixes = suffixes[order]
        docs = docs[order]
        groups = np.cumsum(first[shared])
        done += size
    return suffixes, docs, groups


def _later_doc_mask(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Marks the members of each group that are not in its earliest document."""
    docs = np.ascontiguousarray(docs)
    earliest = np.full(len(groups) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, groups, docs)
    return docs > earliest[groups]
