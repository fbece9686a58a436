"""Longest common extensions in a sequence of words, from a sample of its suffixes.

The sampled positions form a difference cover: from any two positions, fewer than `PERIOD` steps
lead to two samples at once. A query compares words until then, and reads the rest off the common
prefixes of the sorted samples. Only a seventh of the suffixes is ever sorted or indexed.
"""

import numpy as np

from sitebook.llm.arrays import run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_REMAINDERS = np.arange(PERIOD)
_IS_SAMPLED_AT_SHIFT = np.isin(
    np.add.outer(_REMAINDERS, _REMAINDERS) % PERIOD, DIFFERENCE_COVER
)
# For two remainders, the fewest steps after which both are sampled.
_COVER_SHIFTS = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)


class LCEIndex:
    """An index of `words`, which are numbers from 0 to 2^31. The last must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        samples = np.add.outer(
            np.arange(0, len(words), PERIOD), DIFFERENCE_COVER
        ).ravel()
        self.samples = samples[samples < len(words)]
        order, self._ranks, levels = self._sort_samples()
        self._minima = _build_sparse_table(
            self._common_prefixes(order[:-1], order[1:], levels)
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of different positions, how many words agree from there on."""
        steps = _COVER_SHIFTS[left % PERIOD, right % PERIOD]
        matched = self._compare(left, right, steps)
        (synced,) = (matched == steps).nonzero()
        first, second = (
            self._rank_at(side[synced] + steps[synced]) for side in (left, right)
        )
        low = np.minimum(first, second)
        high = np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        halves = self._minima[level, low], self._minima[level, high - (1 << level)]
        matched[synced] += np.minimum(*halves)
        return matched

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count agreeing words one by one, up to a limit for each pair."""
        matched, step = np.zeros(len(left), np.int64), 0
        (active,) = limits.nonzero()
        while len(active):
            active = active[
                self.words[left[active] + step] == self.words[right[active] + step]
            ]
            step += 1
            matched[active] = step
            active = active[limits[active] > step]
        return matched

    def _sort_samples(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The samples in order, their ranks, and their ranks by the first 1, 2, 4, ... periods.

        The first period is sorted word by word. After that the depth doubles, since whole periods
        further on from a sample there is another one.
        """
        groups = _RankGroups(len(self.samples))
        levels = []
        for depth in range(PERIOD):
            groups.split(self.words[self.samples[groups.tied] + depth])
        while len(tied := groups.tied):
            ahead = len(DIFFERENCE_COVER) << len(levels)
            levels.append(groups.ranks.copy())
            groups.split(levels[-1][tied + ahead])
        return groups.order, groups.ranks, levels

    def _common_prefixes(
        self, first: np.ndarray, second: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """How many words the suffixes of pairs of samples share."""
        periods = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(levels))):
            ahead = periods * len(DIFFERENCE_COVER)
            periods[ranks[first + ahead] == ranks[second + ahead]] += 1 << level
        left, right = (
            self.samples[side] + periods * PERIOD for side in (first, second)
        )
        return periods * PERIOD + self._compare(left, right, np.full(len(left), PERIOD))


class _RankGroups:
    """Members in a growing `order`. Those not yet told apart share the rank of their first."""

    def __init__(self, size: int):
        self.order = np.arange(size)
        self.ranks = np.zeros(size, np.int32)
        self._unsettled = np.arange(size)

    @property
    def tied(self) -> np.ndarray:
        return self.order[self._unsettled]

    def split(self, keys: np.ndarray) -> None:
        """Order each group by the keys, of which there is one for each `tied` member."""
        members, places = self.tied, self._unsettled
        keys = self.ranks[members].astype(np.int64) << 32 | keys
        by_key = keys.argsort()
        members = members[by_key]
        first = run_start_mask(keys[by_key])
        self.order[places] = members
        self.ranks[members] = np.maximum.accumulate(places * first)
        self._unsettled = places[~(first & np.roll(first, -1))]


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Row k has the least of the 2^k values from each place, where there are that many."""
    table = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half, below = 1 << level - 1, table[level - 1]
        np.minimum(below[:-half], below[half:], out=table[level, :-half])
    return table
