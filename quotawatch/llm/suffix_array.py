"""Suffix array construction by Lyndon grouping, without recursion or lexicographic renaming.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
Suffixes are first grouped by their longest Lyndon prefix; the order within each group is then
induced from lower groups. Consecutive independent groups are processed in one vectorized step,
which sorts just their members instead of using the paper's buckets.
"""

from __future__ import annotations

import numpy as np

from quotawatch.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    groups = LyndonGroups(symbols)
    groups.refine()
    return groups.emit()[1:] - 1


class LyndonGroups:
    """An ordered partition of suffixes, initially grouped by first symbol.

    Node i + 1 is the suffix at position i. Node 0 and the last node are sentinels before and after
    the text, both smaller than every suffix. A group is a range of slots, identified by its first.
    """

    def __init__(self, symbols: np.ndarray):
        self._count = count = len(symbols) + 1
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(0, arrays.runs(symbols[by_symbol]) + 1)
        self._node_at = np.append(0, by_symbol + 1)
        self._slot, self.group, self._size = np.zeros((3, count + 1), np.int32)
        self._slot[self._node_at] = np.arange(count)
        self.group[self._node_at] = np.repeat(bounds[:-1], np.diff(bounds))
        self._size[bounds[:-1]] = np.diff(bounds)
        # Doubly linked list of the nodes whose group has not been processed yet.
        self._left = np.arange(-1, count, dtype=np.int32)
        self._right = np.arange(1, count + 2, dtype=np.int32)
        # A suffix is its Lyndon prefix, `_again` repeats of it, and a remainder in a lower group.
        self._again, self._rest = np.zeros((2, count), np.int32)

    def refine(self) -> None:
        """Process the groups in descending order. Each is final by the time it is reached."""
        end, lookahead = self._count, 1
        while end > 1:
            start = self._final_from(end, lookahead)
            self._process(np.sort(self._node_at[start:end]))
            end, lookahead = start, 2 * (end - start) + 64

    def _final_from(self, end: int, lookahead: int) -> int:
        """Return the first slot of the next batch, scanning ``lookahead`` slots below ``end``.

        No node in the batch has its previous smaller suffix in a lower group of the same batch.
        """
        members = self._node_at[max(0, end - lookahead) : end]
        groups = self.group[members]
        prev_groups = self.group[self._left[members]]
        pending_group = prev_groups.max(where=prev_groups < groups, initial=groups[0])
        return int(min(pending_group + self._size[pending_group], groups[-1]))

    def _process(self, members: np.ndarray) -> None:
        """Append the members' prefixes to those of their previous smaller suffixes.

        Adjacent members form a chain and share a previous smaller suffix: the node to the left of
        the chain.
        """
        group = self.group[members]
        is_chain_start = np.ones(len(members) + 1, bool)
        is_chain_start[1:-1] = self._left[members[1:]] != members[:-1]
        is_run_start = is_chain_start.copy()
        is_run_start[1:-1] |= group[1:] != group[:-1]
        bounds = is_run_start.nonzero()[0]
        run_ends = bounds[1:] - 1
        lengths = bounds[1:] - bounds[:-1]
        remainders = self._right[members[run_ends]]
        self._rest[members] = remainders.repeat(lengths)
        self._again[members] = run_ends.repeat(lengths) - np.arange(len(members))

        chain_bounds = is_chain_start[bounds].nonzero()[0]
        run, stop = chain_bounds[:-1], chain_bounds[1:]
        prev_smaller = self._left[members[bounds[run]]].astype(np.intp)
        successors = remainders[stop - 1]
        self._right[prev_smaller], self._left[successors] = successors, prev_smaller
        # A run is no longer than its group, so this key orders runs by group, then by length.
        run_keys = group[run_ends] + lengths - 1
        while (
            is_active := (run < stop) & (self._size[self.group[prev_smaller]] > 1)
        ).any():
            prev_smaller = prev_smaller[is_active]
            run = run[is_active]
            stop = stop[is_active]
            self._split_off(prev_smaller, run_keys[run])
            run = run + 1

    def _split_off(self, nodes: np.ndarray, run_keys: np.ndarray) -> None:
        """Move nodes into new groups at the end of their old ones, ordered by the appended run."""
        keys = self.group[nodes].astype(np.int64) << 32 | run_keys
        order = keys.argsort()
        nodes, keys = nodes[order], keys[order]
        bounds = arrays.runs(keys >> 32)
        old_groups = keys[bounds[:-1]] >> 32
        num_moved = bounds[1:] - bounds[:-1]
        self._size[old_groups] = num_remaining = self._size[old_groups] - num_moved
        slots = (old_groups + num_remaining - bounds[:-1]).repeat(
            num_moved
        ) + np.arange(len(nodes))

        free_slots = self._slot[nodes]
        self._node_at[free_slots] = 0
        free_slots = free_slots[
            free_slots < (old_groups + num_remaining).repeat(num_moved)
        ]
        displaced = self._node_at[slots]
        displaced = displaced[displaced > 0]
        self._node_at[free_slots], self._slot[displaced] = displaced, free_slots
        self._node_at[slots], self._slot[nodes] = nodes, slots

        bounds = arrays.runs(keys)
        new_groups = slots[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        self._size[new_groups], self.group[nodes] = sizes, new_groups.repeat(sizes)

    def emit(self) -> np.ndarray:
        """Return all nodes sorted, inducing each group's order bottom-up from its remainders."""
        rank = self.group.copy()
        slots = np.flatnonzero(self._size[self.group[self._node_at]] > 1)
        nodes = self._node_at[slots]
        group = self.group[nodes]
        remainders = self._rest[nodes]
        keys = (group + self._again[nodes]).astype(np.int64) << 32
        max_dependency = np.maximum.accumulate(
            np.where(self._size[rank[remainders]] > 1, rank[remainders], 0)
        )
        low = 0
        while low < len(nodes):
            high = max_dependency.searchsorted(group[low])
            high = group.searchsorted(group[high]) if high < len(nodes) else high
            sorted_nodes = nodes[low:high][
                (keys[low:high] | rank[remainders[low:high]]).argsort()
            ]
            self._node_at[slots[low:high]], rank[sorted_nodes] = (
                sorted_nodes,
                slots[low:high],
            )
            low = high
        return self._node_at
