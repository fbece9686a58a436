"""Merging neighbouring tokens in the order of their ranks, through a bucket queue.

The tokens of all words form one linked list. Every pair that can merge waits, by its position, in
the bucket of its rank, and a hierarchy of bitmaps leads to the lowest bucket that is not empty. A
merge makes the entries of its old neighbours stale; they stay where they are and are skipped when
drawn. Nothing ever scans a word again, so a word of a million bytes costs no more than a million
bytes of short words.
"""

import numpy as np

from sitebook.llm.arrays import Ragged, lengths_to_offsets, run_start_mask

_POSITION_DTYPE = np.dtype(np.intp)
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Stands between words, and in the place of a token that has merged into the one before it.
_NO_TOKEN = -1
_FILL_BATCH_SIZE = 1 << 18


class RankQueue:
    """Positions in one bucket for each of `size` ranks."""

    def __init__(self, size: int):
        self._buckets: dict[int, bytearray] = {}
        # A bit of the first level stands for a bucket, and one of the others for 64 bits below.
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = size // 64 + 1
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket of its rank."""
        order = ranks.argsort()
        ranks = ranks[order]
        packed = positions[order].tobytes()
        (firsts,) = run_start_mask(ranks).nonzero()
        starts = (firsts * _POSITION_DTYPE.itemsize).tolist()
        buckets = self._buckets
        for rank, start, end in zip(
            ranks[firsts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in buckets:
                buckets[rank] += packed[start:end]
            else:
                buckets[rank] = bytearray(packed[start:end])
                self._mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """Empty the lowest bucket, giving its rank and its positions in any order."""
        rank = 0
        for level in reversed(self._levels):
            bits = level[rank]
            rank = 64 * rank + (bits & -bits).bit_length() - 1
        self._unmark(rank)
        return rank, np.frombuffer(self._buckets.pop(rank), _POSITION_DTYPE)

    def _mark(self, place: int) -> None:
        for level in self._levels:
            place, bit = divmod(place, 64)
            level[place] |= 1 << bit

    def _unmark(self, place: int) -> None:
        for level in self._levels:
            place, bit = divmod(place, 64)
            level[place] ^= 1 << bit
            if level[place]:
                break


class RankedPairs:
    """The pairs of tokens that merge, with their `ranks`. Rank r makes the token `results[r]`."""

    def __init__(
        self,
        lefts: np.ndarray,
        rights: np.ndarray,
        ranks: np.ndarray,
        results: np.ndarray,
    ):
        keys = lefts << 32 | rights
        order = keys.argsort()
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], _NO_MERGE_RANK)
        self.results = results

    def ranks_of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, given as `left << 32 | right`."""
        places = self._keys.searchsorted(keys)
        places[self._keys[places] != keys] = -1
        return self._ranks[places]

    def merge(self, words: Ragged) -> Ragged:
        """Within each word, keep merging the pair of lowest rank, of equal ones the leftmost."""
        return _TokenLinkedList(self, words).merged()


class _TokenLinkedList:
    """Words as a linked list of tokens. A pair's position is that of its left token."""

    def __init__(self, pairs: RankedPairs, words: Ragged):
        self._pairs = pairs
        self._walls = words.offsets + np.arange(len(words.offsets))
        self._tokens = np.insert(
            np.asarray(words.values, np.int64), words.offsets, _NO_TOKEN
        )
        size = len(self._tokens)
        self._before = np.arange(-1, size - 1)
        self._after = np.arange(1, size + 1)
        self._ranks = np.full(size, _NO_MERGE_RANK, np.int32)
        self._queue = RankQueue(len(pairs.results))
        for start in range(0, size - 1, _FILL_BATCH_SIZE):
            at = np.arange(start, min(start + _FILL_BATCH_SIZE, size - 1))
            self._enter(
                at, pairs.ranks_of(self._tokens[at] << 32 | self._tokens[at + 1])
            )

    def merged(self) -> Ragged:
        while self._queue:
            rank, drawn = self._queue.pop()
            fresh = drawn[self._ranks[drawn] == rank]
            if len(fresh):
                fresh.sort()
                self._merge(rank, fresh)
        alive = self._tokens != _NO_TOKEN
        return Ragged(self._tokens[alive], lengths_to_offsets(alive)[self._walls])

    def _merge(self, rank: int, due: np.ndarray) -> None:
        """Merge the pairs of one bucket, with the result of doing so from left to right."""
        token = self._pairs.results[rank]
        at = self._without_overlaps(due)
        absorbed = self._after[at]
        previous = self._before[at]
        following = self._after[absorbed]
        on_left = self._tokens[previous]
        (touching,) = (following[:-1] == at[1:]).nonzero()
        if len(touching):
            previous[touching + 1], on_left[touching + 1] = at[touching], token
        keys = np.concatenate(
            [token << 32 | self._tokens[following], on_left << 32 | token]
        )
        ranks = self._pairs.ranks_of(keys)
        if ranks.min() < rank:
            # A new pair is due before the rest of its word. Trained ranks never cause this.
            now = self._until_first(at, (ranks < rank).reshape(2, -1).any(axis=0))
            at = at[now]
            absorbed = absorbed[now]
            ranks = ranks[np.tile(now, 2)]
            previous = previous[now]
            following = following[now]
            self._queue.push(np.full(len(due), rank), due)
        self._tokens[at], self._tokens[absorbed] = token, _NO_TOKEN
        self._after[at], self._before[following] = following, at
        self._ranks[absorbed] = _NO_MERGE_RANK
        self._enter(np.concatenate([at, previous]), ranks)

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Queue the pairs at some positions. Of a position given twice, the later rank holds."""
        self._ranks[positions] = ranks
        merging = ranks != _NO_MERGE_RANK
        self._queue.push(ranks[merging], positions[merging])

    def _without_overlaps(self, due: np.ndarray) -> np.ndarray:
        """In a run such as "aaaa" the pairs overlap, and only every second one merges."""
        apart = self._after[due[:-1]] != due[1:]
        if apart.all():
            return due
        places = np.arange(len(due))
        run_start = np.maximum.accumulate(places * np.append(True, apart))
        return due[(places - run_start) % 2 == 0]

    def _until_first(self, at: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Marks each word's positions up to and including its first marked one."""
        earlier = np.cumsum(marked) - marked
        return earlier == np.maximum.accumulate(
            earlier * run_start_mask(self._walls.searchsorted(at))
        )
