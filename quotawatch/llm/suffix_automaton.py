"""Suffix automaton construction and matching statistics for symbol sequences."""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np

from quotawatch.llm import arrays


class Automaton(NamedTuple):
    """Accepts every substring of a reference sequence. State 0 represents the empty string.

    ``edges`` holds the sorted ``state << 32 | symbol`` keys of all transitions, and ``targets``
    their destination states. Each state stores the length of its longest string, and a suffix link
    to the state of the longest suffix that occurs at more positions.
    """

    edges: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray
    links: np.ndarray

    def to_bytes(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> Automaton:
        return cls(
            *map(np.frombuffer, buffers, [np.int64, np.int32, np.int32, np.int32])
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest reference substring that ends at each symbol.

        All sequences run in lockstep. Each takes a transition or, failing that, a suffix link.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        position, end = offsets[:-1], offsets[1:]
        state = length = np.zeros(len(position), np.int64)
        while len(self.edges) and (is_active := position < end).any():
            position, end, state, length = (
                array[is_active] for array in (position, end, state, length)
            )
            edge = arrays.find_sorted_indices(
                self.edges, state << 32 | symbols[position]
            )
            is_match = edge >= 0
            should_advance = is_match | (state == 0)
            state = np.where(is_match, self.targets[edge], self.links[state]).astype(
                np.int64
            )
            match_lengths[position] = length = np.where(
                is_match, length + 1, self.lengths[state]
            )
            position = position + should_advance
        return match_lengths


def build_automaton(reference: list[int]) -> tuple[Automaton, np.ndarray]:
    """Return the automaton and the reference's matching statistics against its earlier text."""
    transitions: list[dict[int, int]] = [{}]
    lengths = [0]
    links = [-1]
    match_lengths = []
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        links.append(0)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state >= 0 and lengths[target] == lengths[state] + 1:
            links[last] = target
        elif state >= 0:
            # Only the target's shorter strings also end here, so split them into a cloned state.
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        match_lengths.append(lengths[links[last]])

    sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
    edges = sources << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order, links[0] = np.argsort(edges), 0
    states = np.array([lengths, links], np.int32)
    return Automaton(edges[order], targets[order], *states), np.array(
        match_lengths, np.int64
    )
