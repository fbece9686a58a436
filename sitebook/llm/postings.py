"""Posting segments and MaxScore search over them: the executor-side part of `maxscore`."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from sitebook.llm.arrays import Ragged, concat_ranges

# Maximum postings per segment, unless a single vector exceeds it.
SEGMENT_POSTINGS = 1 << 18
# Thresholds are initialized from this many candidates and updated each time the count doubles.
_INITIAL_CANDIDATES = 64
# A probe costs far more than a traversal step, so non-essential terms are limited to the threshold
# divided by this value. Any divisor of at least 1 gives exact results.
_THRESHOLD_DIVISOR = 2

# Scores that overflow a long are clamped to its range, which is enough to rank them against the rest.
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# The fastest dtype that is exact as long as all partial sums stay within each bound.
_EXACT_DTYPE_BY_BOUND = {
    1 << 23: np.float32,
    1 << 52: np.float64,
    1 << 61: np.int64,
    1 << 200: object,
}


class Segment(NamedTuple):
    """Vectors stored as one `postings` row per term, with per-term bounds `lowest` and `highest`."""

    ids: np.ndarray
    postings: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of_bytes(cls, row: dict[str, bytes]) -> "Segment":
        ids, postings, *bounds = (
            np.frombuffer(row[name], np.int64) for name in cls._fields
        )
        return cls(ids, postings.reshape(-1, len(ids)), *bounds)

    def part(self, start: int, end: int) -> "Segment":
        return self._replace(
            ids=self.ids[start:end], postings=self.postings[:, start:end]
        )


def split_into_segments(
    ids: np.ndarray, vectors: Ragged, max_size: int
) -> Iterator[Segment]:
    """Yield segments of at most `max_size` vectors. Vectors must be sorted by ascending length."""
    start, widths = 0, np.maximum(vectors.lengths, 1)
    while start < len(ids):
        window = widths[start : start + max_size]
        count = max(
            np.count_nonzero(
                window * np.arange(1, len(window) + 1) <= SEGMENT_POSTINGS
            ),
            1,
        )
        chunk = vectors.rows(np.arange(start, start + count))
        postings = np.zeros((window[count - 1], count), np.int64)
        postings[concat_ranges(0, chunk.lengths), chunk.owners] = chunk.values
        yield Segment(
            ids[start : start + count], postings, postings.min(1), postings.max(1)
        )
        start += count


def search(queries: Segment, segments: Iterable[Segment], k: int) -> np.ndarray:
    """Return each query's top `k` non-self matches as a (3, n) array: query id, vector id, score."""
    top_hits = np.zeros((3, 0), np.int64)
    n_scanned = 0
    thresholds = np.full(len(queries.ids), LOWEST)
    for segment in segments:
        start = 0
        while start < len(segment.ids):
            chunk = segment.part(start, start + max(n_scanned, _INITIAL_CANDIDATES))
            hits = np.hstack(
                [
                    top_hits,
                    *_score_above_threshold(queries.postings.T, chunk, thresholds),
                ]
            )
            hits = hits[:, queries.ids[hits[0]] != hits[1]]
            hits = hits[:, np.lexsort([hits[1], ~hits[2], hits[0]])]
            ranks = np.arange(hits.shape[1]) - hits[0].searchsorted(hits[0]) + 1
            top_hits, (query, _, kth_score) = hits[:, ranks <= k], hits[:, ranks == k]
            thresholds[query] = kth_score
            start = start + len(chunk.ids)
            n_scanned = n_scanned + len(chunk.ids)
    return np.stack([queries.ids[top_hits[0]], *top_hits[1:]])


def _score_above_threshold(
    weights: np.ndarray, segment: Segment, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the query index, vector id and score of all pairs that meet the query's threshold.

    Each query is scored in the fastest dtype that is exact for its weights and the segment's bounds.
    """
    weights = weights[:, : len(segment.postings)]
    postings, lowest, highest = (field[: weights.shape[1]] for field in segment[1:])
    max_abs_scores = np.abs(weights.astype(float)) @ np.maximum(
        -lowest.astype(float), highest
    )
    tiers = np.array(list(_EXACT_DTYPE_BY_BOUND), float).searchsorted(max_abs_scores)
    for tier, (limit, dtype) in enumerate(_EXACT_DTYPE_BY_BOUND.items()):
        if len(tier_queries := np.flatnonzero(tiers == tier)):
            min_scores = thresholds[tier_queries].astype(object)
            min_scores[min_scores == LOWEST] = -limit
            args = (
                weights[tier_queries],
                postings,
                lowest,
                highest,
                min_scores.clip(-limit, limit),
            )
            for query, candidate, score in _max_score(
                *(arg.astype(dtype) for arg in args)
            ):
                score = score.clip(LOWEST, HIGHEST).astype(np.int64)
                yield np.stack([tier_queries[query], segment.ids[candidate], score])


def _max_score(
    weights: np.ndarray,
    postings: np.ndarray,
    lowest: np.ndarray,
    highest: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    bounds = np.maximum(weights * highest, weights * lowest)
    active_queries = np.flatnonzero(bounds.sum(axis=1) >= thresholds)
    if len(active_queries) == 0:
        return
    terms = np.argsort(bounds, axis=1)
    # Column n of `cum_bounds` is the most that a query's n lowest-bound terms can add to a score.
    sorted_bounds = np.maximum(np.take_along_axis(bounds, terms, axis=1), 0)
    cum_bounds = np.insert(sorted_bounds, 0, 0, axis=1).cumsum(axis=1)
    n_nonessential = (
        cum_bounds[:, 1:] <= thresholds[:, None] // _THRESHOLD_DIVISOR
    ).sum(axis=1)
    partial_hits = []
    for query in active_queries.tolist():
        essential = terms[query, n_nonessential[query] :]
        scores = weights[query, essential] @ postings[essential]
        (unpruned,) = (
            scores >= thresholds[query] - cum_bounds[query, n_nonessential[query]]
        ).nonzero()
        partial_hits.append((np.full(len(unpruned), query), unpruned, scores[unpruned]))
    query, candidate, score = map(np.concatenate, zip(*partial_hits))
    n_unprobed = n_nonessential[query]
    while len(query):
        viable = score + cum_bounds[query, n_unprobed] >= thresholds[query]
        complete = n_unprobed == 0
        yield query[viable & complete], candidate[viable & complete], score[
            viable & complete
        ]
        (pending,) = (viable & ~complete).nonzero()
        query = query[pending]
        candidate = candidate[pending]
        n_unprobed = n_unprobed[pending] - 1
        term = terms[query, n_unprobed]
        score = score[pending] + weights[query, term] * postings[term, candidate]
