"""The cheapest edits that give conversations a legal order of roles: the task side of `repair`.

A node is a row with a state of the grammar, and an arc is an edit. Three steps choose a path.

1. Dynamic programming gives each node's cost to the end, and so the arcs of all cheapest paths.
2. The nodes of each row are ranked by the least audit that those arcs spell from them: by its first
   letter, and then by its first 2, 4, 8, ... letters, from the ranks of the two halves.
3. Each node takes the arc of the least letter and rank, and doubled pointers follow those arcs.

The conversations of a batch lie end to end, and are worked on in slices of bounded length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sitebook.llm.arrays import Ragged

ROWS_AT_ONCE = 1 << 14

# A row's code is its role's number times the number of faults, plus its fault's number.
FAULT_TYPES = (None, "blank", "duplicate", "truncated")

# The letters of the edits. That of a conversation's end is least, as a shorter audit comes first.
END, DELETE, INSERT, KEEP, REROLE = b"\0DIKR"
_NO_ARC = 255


@dataclass(frozen=True)
class RoleGrammar:
    """The legal orders of roles, as an automaton that starts in state 0.

    `moves` are a state, a role and the next state. A conversation is legal if it is empty or can
    lead to one of the `ends`. Roles are recognised by their initials. Only the `assignable` ones
    are given to inserted and reroled rows. The default is an optional system turn, followed by
    pairs of a user and an assistant turn.
    """

    moves: tuple[tuple[int, str, int], ...] = (
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    )
    ends: tuple[int, ...] = (0, 3)
    assignable: tuple[str, ...] = ("user", "assistant")

    def __post_init__(self) -> None:
        if not len(self.roles) == len({role[:1] for role in self.roles} - {""}) <= 30:
            raise ValueError(
                "a grammar has at most 30 roles, each with an initial of its own"
            )
        if 0 not in self.ends:
            raise ValueError(
                "state 0 must be an end, so that every conversation has a repair"
            )

    @property
    def roles(self) -> list[str]:
        return list(dict.fromkeys(role for _, role, _ in self.moves))

    @property
    def n_states(self) -> int:
        return 1 + max(
            *self.ends, *(max(source, target) for source, _, target in self.moves)
        )


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs, and what a `truncated` row adds unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class RepairPlans(NamedTuple):
    """For each conversation its `cost`, and the letter and the role's number of each edit."""

    cost: np.ndarray
    audit: Ragged
    roles: Ragged


class _Arc(NamedTuple):
    letter: int
    source: int
    target: int
    role: int = 0


class RepairPlanner:
    """Plans repairs from the codes of rows. A role that the grammar lacks has the last number."""

    def __init__(self, grammar: RoleGrammar, costs: EditCosts):
        roles = grammar.roles
        self._states = grammar.n_states
        moves = [
            (source, target, roles.index(role))
            for source, role, target in grammar.moves
        ]
        assigned = [move for move in moves if roles[move[2]] in grammar.assignable]
        self._arcs = [
            *(_Arc(END, state, 0) for state in grammar.ends),
            *(_Arc(DELETE, state, state) for state in range(self._states)),
            *(_Arc(KEEP, *move) for move in moves),
            *(_Arc(letter, *move) for letter in (INSERT, REROLE) for move in assigned),
        ]
        self._letters, _, self._targets, self._roles = np.array(self._arcs, np.uint8).T
        self._end = (len(roles) + 1) * len(FAULT_TYPES)
        self._prices = np.array(
            [
                [self._price(arc, code, costs) for code in range(self._end + 1)]
                for arc in self._arcs
            ]
        )
        self._crossings = self._cheapest_crossings()
        self._may_follow = np.zeros((len(roles) + 1,) * 2, bool)
        for _, between, first in moves:
            self._may_follow[
                first, [role for source, _, role in moves if source == between]
            ] = True

    def illegal_pairs(self, conversations: Ragged) -> np.ndarray:
        """How often, in each conversation, a role follows one that it never may."""
        roles = conversations.values // len(FAULT_TYPES)
        owners = conversations.owners
        illegal = ~self._may_follow[roles[:-1], roles[1:]] & (owners[:-1] == owners[1:])
        return np.bincount(owners[1:][illegal], minlength=len(conversations.starts))

    def plan(self, conversations: Ragged) -> RepairPlans:
        """The cheapest edits of one or more conversations.

        Of equally cheap ones, those with the least audit win, and then the earlier moves.
        """
        codes = np.insert(conversations.values, conversations.offsets[1:], self._end)
        arcs = self._least_path(codes)
        letters = self._letters[arcs]
        (ends,) = (letters == END).nonzero()
        # An insert costs the same at any row.
        edited = np.zeros(len(arcs), np.uint8)
        edited[letters != INSERT] = codes
        cost = np.add.reduceat(self._prices[arcs, edited], np.append(0, ends[:-1] + 1))
        offsets = np.append(0, ends - np.arange(len(ends)))
        edits = letters != END
        audit = Ragged(letters[edits], offsets)
        roles = Ragged(self._roles[arcs[edits]], offsets)
        return RepairPlans(cost.astype(np.int64), audit, roles)

    def _price(self, arc: _Arc, code: int, costs: EditCosts) -> float:
        role = code // len(FAULT_TYPES)
        fault = FAULT_TYPES[code % len(FAULT_TYPES)]
        if arc.letter == INSERT:
            return costs.insert
        if arc.letter == END or code == self._end:
            return 0 if (arc.letter, code) == (END, self._end) else np.inf
        if arc.letter == DELETE:
            return costs.delete
        if fault in ("blank", "duplicate") or (arc.letter == KEEP and arc.role != role):
            return np.inf
        return costs.rerole * (arc.letter == REROLE) + costs.truncated * (
            fault == "truncated"
        )

    def _cheapest_crossings(self) -> np.ndarray:
        """By state before, state after and code: the cost of any inserts and one edit of a row."""
        crossings = np.full((self._states, self._states, self._end + 1), np.inf)
        staying = np.where(np.eye(self._states), 0, np.inf)[:, :, None]
        for _ in range(self._states):
            for arc, prices in zip(self._arcs, self._prices):
                rest = (crossings if arc.letter == INSERT else staying)[arc.target]
                np.minimum(
                    crossings[arc.source], prices + rest, out=crossings[arc.source]
                )
        return crossings

    def _least_path(self, codes: np.ndarray) -> np.ndarray:
        """Choose arcs from the last slice to the first, then follow them from the first on."""
        costs, ranks = np.zeros((self._states, 1)), np.zeros(
            (self._states, 1), np.int32
        )
        choices = []
        for start in reversed(range(0, len(codes), ROWS_AT_ONCE)):
            part = codes[start : start + ROWS_AT_ONCE]
            costs = _compute_suffix_costs(self._crossings[:, :, part], costs[:, :1])
            optimal = [
                (
                    prices[part] + _gather_arc_targets(costs, arc)
                    == costs[arc.source, :-1]
                )
                & np.isfinite(costs[arc.source, :-1])
                for arc, prices in zip(self._arcs, self._prices)
            ]
            ranks = self._rank_nodes(optimal, ranks[:, 0])
            choices.append(self._choose_arcs(optimal, ranks))
        state, path = 0, []
        for chosen in reversed(choices):
            arcs, state = self._follow(chosen, state)
            path.append(arcs)
        return np.concatenate(path)

    def _rank_nodes(self, optimal: list[np.ndarray], beyond: np.ndarray) -> np.ndarray:
        """By state and row, ranks that order the nodes of one row by their least audits.

        The least audit of a given length ends in one row, as its letters say how many rows it
        takes, but perhaps in several states. So a pointer is a row with a set of states. The nodes
        after the slice point at themselves, and have the ranks `beyond`.
        """
        size = len(optimal[0])
        states = np.arange(self._states)
        ranks = np.full((self._states, size + 1), _NO_ARC, np.int32)
        for arc, usable in zip(self._arcs, optimal):
            first_letters = ranks[arc.source, :-1]
            np.minimum(first_letters, arc.letter, out=first_letters, where=usable)
        reached = np.zeros((self._states, *ranks.shape), bool)
        for arc, usable in zip(self._arcs, optimal):
            reached[arc.target, arc.source, :-1] |= usable & (
                ranks[arc.source, :-1] == arc.letter
            )
        rows = np.arange(size + 1) + (ranks != INSERT)
        rows[np.isin(ranks, (END, _NO_ARC))] = size
        reached[states, states, size], ranks[:, size] = True, beyond
        while True:
            second_halves = np.where(reached, ranks[:, rows], _NO_ARC)
            least = second_halves.min(axis=0)
            keys = ranks << 8 | least
            ranks = (keys[:, None] < keys).sum(axis=0, dtype=np.int32)
            if (rows == size).all():
                return ranks
            best = second_halves == least
            reached = np.any(
                [best[via] & reached[:, via, rows] for via in states], axis=0
            )
            rows = rows[best.argmax(axis=0), rows]

    def _choose_arcs(self, optimal: list[np.ndarray], ranks: np.ndarray) -> np.ndarray:
        """By state and row, the optimal arc with the least letter and then the least target."""
        least = np.full(ranks[:, :-1].shape, _NO_ARC << 8)
        chosen = np.zeros(least.shape, np.uint16)
        for number, (arc, usable) in enumerate(zip(self._arcs, optimal)):
            keys = arc.letter << 8 | _gather_arc_targets(ranks, arc)
            better = usable & (keys < least[arc.source])
            least[arc.source, better], chosen[arc.source, better] = keys[better], number
        return chosen

    def _follow(self, chosen: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """The chosen arcs from a state of the first row through the slice, and the last state."""
        arcs = chosen.T.ravel()
        rows = np.arange(len(arcs)) // self._states + (self._letters[arcs] != INSERT)
        outside = len(arcs) + np.arange(self._states)
        pointers = np.append(rows * self._states + self._targets[arcs], outside)
        path = np.array([state])
        while path[-1] < len(arcs):
            path = np.append(path, pointers[path])
            pointers = pointers[pointers]
        return arcs[path[path < len(arcs)]], path[-1] - len(arcs)


def _gather_arc_targets(values: np.ndarray, arc: _Arc) -> np.ndarray:
    """For each row, the value of the node that an arc leads to."""
    return values[arc.target, :-1] if arc.letter == INSERT else values[arc.target, 1:]


def _compute_suffix_costs(crossings: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """By state and row, the least cost of the remaining rows; `beyond` is the last column.

    Rows are joined in pairs, so the passes grow with the logarithm of their number.
    """
    size = crossings.shape[-1]
    if size == 0:
        return beyond
    if size % 2:
        before = (crossings[..., -1:] + beyond).min(axis=1)
        return np.hstack([_compute_suffix_costs(crossings[..., :-1], before), beyond])
    first = crossings[..., 0::2]
    second = crossings[..., 1::2]
    costs = np.empty((len(beyond), size + 1))
    costs[:, 0::2] = _compute_suffix_costs(
        (first[:, :, None] + second).min(axis=1), beyond
    )
    costs[:, 1::2] = (second + costs[:, 2::2]).min(axis=1)
    return costs
