"""Vectorized byte-pair encoding (BPE): tokenize greedily, verify, and fall back to exact merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. A cheap speculative encoding can therefore be verified pair
by pair, and only the words that fail need exact merging.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from sitebook.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from sitebook.llm.rank_queue import RankedPairs

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Lockstep merging takes one pass per distinct merge in a word, which is too slow above this length.
_LONG_WORD_THRESHOLD = 200


class MergeTable:
    """Ranked BPE merges (left, right, result) over `tokens`, the byte strings indexed by id."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self._lefts, self._rights, self._results = map(np.array, zip(*merges))
        self._pairs = pd.Index(self._lefts << 32 | self._rights)
        ranks = np.arange(len(merges))
        self._born = np.full(len(tokens), -1)
        self._born[self._results] = ranks
        max_part_rank = np.maximum(self._born[self._lefts], self._born[self._rights])
        if (self._born[self._results] != ranks).any() or (max_part_rank >= ranks).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )
        self._queued = RankedPairs(self._lefts, self._rights, ranks, self._results)
        byte_to_id = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        self._byte_tokens = np.array([byte_to_id[bytes([byte])] for byte in range(256)])
        self.spellings = Ragged.of_lengths(
            np.frombuffer(b"".join(tokens), np.uint8),
            np.array([len(token) for token in tokens]),
        )
        encoded = self.merge_exactly(self.spellings)
        # Speculation may only use tokens that encode to themselves.
        self._trie = _Trie(
            tokens, encoded.values[encoded.starts[encoded.lengths == 1]].tolist()
        )

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids of each word. Words must be non-empty."""
        greedy = self.speculate(words)
        word_ids = greedy.owners
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(
            greedy.values[pair_starts], greedy.values[pair_starts + 1]
        )
        failed_rows = np.unique(word_ids[pair_starts[~is_compatible]])
        return _replace_rows(
            greedy, failed_rows, self.merge_exactly(words.rows(failed_rows))
        )

    def speculate(self, words: Ragged) -> Ragged:
        """Tokenize each word left to right by greedy longest match."""
        ends = np.repeat(words.offsets[1:], words.lengths)
        matches = self._trie.longest_matches(words.values, ends)
        next_pos = np.arange(len(matches)) + self.spellings.lengths[matches]
        is_token_start = np.zeros(len(matches), bool)
        pos = words.starts
        while len(pos):
            is_token_start[pos] = True
            pos = next_pos[pos][next_pos[pos] < ends[pos]]
        return Ragged(
            matches[is_token_start], lengths_to_offsets(is_token_start)[words.offsets]
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges of both tokens in reverse rank order. A pair is incompatible if, at any
        step, a merge across the token boundary would have applied before the one just undone. On
        equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pending):
            crosses = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses]] = False
            active = np.flatnonzero(
                ~crosses & ((self._born[left] >= 0) | (self._born[right] >= 0))
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._rights[left_rank], left)
            right = np.where(undo_left, right, self._lefts[right_rank])
        return is_compatible

    def merge_exactly(self, words: Ragged) -> Ragged:
        """Encode each word from its bytes by repeatedly applying the lowest-ranked merge."""
        tokens = Ragged(self._byte_tokens[words.values], words.offsets)
        long_rows = words.lengths > _LONG_WORD_THRESHOLD
        short_rows = np.flatnonzero(~long_rows & (words.lengths > 1))
        result = _replace_rows(
            tokens, short_rows, self._merge_in_step(tokens.rows(short_rows))
        )
        if long_rows.any():
            long_rows = np.flatnonzero(long_rows)
            result = _replace_rows(
                result, long_rows, self._queued.merge(tokens.rows(long_rows))
            )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        ranks[ranks < 0] = _NO_MERGE_RANK
        return ranks

    def _merge_in_step(self, words: Ragged) -> Ragged:
        tokens = words.values.copy()
        keep_mask = np.ones(len(words.values), bool)
        pos = np.arange(len(tokens))
        word_ids = words.owners
        while len(pos):
            is_start = run_start_mask(word_ids)
            ranks = np.append(
                self._ranks(tokens[pos[:-1]], tokens[pos[1:]]), _NO_MERGE_RANK
            )
            ranks[:-1][is_start[1:]] = _NO_MERGE_RANK
            min_rank = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            active = min_rank < _NO_MERGE_RANK
            to_merge = np.flatnonzero(active & (ranks == min_rank))
            # Pairs overlap in a run such as "aaaa", so only every other pair is merged.
            run_start = np.where(
                run_start_mask(to_merge - np.arange(len(to_merge))), to_merge, 0
            )
            to_merge = to_merge[(to_merge - np.maximum.accumulate(run_start)) % 2 == 0]
            tokens[pos[to_merge]] = self._results[ranks[to_merge]]
            keep_mask[pos[to_merge + 1]] = active[to_merge + 1] = False
            pos, word_ids = pos[active], word_ids[active]
        return Ragged(tokens[keep_mask], lengths_to_offsets(keep_mask)[words.offsets])


class _Trie:
    """Byte trie over the tokens in `token_ids`, for vectorized longest-prefix matching."""

    def __init__(self, tokens: Sequence[bytes], token_ids: Sequence[int]):
        edges: dict[int, int] = {}
        token_by_node = {}
        for token_id in token_ids:
            node = 0
            for byte in tokens[token_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token_id
        self._edges = pd.Index(list(edges))
        self._tokens = np.full(len(edges) + 1, -1)
        self._tokens[list(token_by_node)] = list(token_by_node.values())

    def longest_matches(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position i that does not pass `ends[i]`."""
        matches = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            tokens = self._tokens[nodes]
            matches[starts[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
            active = (nodes > 0) & (starts + depth < ends[starts])
            starts, nodes = starts[active], nodes[active]
        return matches


def _replace_rows(rows: Ragged, indices: np.ndarray, replacements: Ragged) -> Ragged:
    order = np.arange(len(rows.starts))
    order[indices] = len(order) + np.arange(len(indices))
    return rows.followed_by(replacements).rows(order)
