"""Determine which tokens can be adjacent in a BPE tokenization.

A token sequence is a valid BPE output if and only if each adjacent pair is the BPE output for its
own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A BPE model can
therefore use the same search as a score-based model, with all other pairs excluded.
"""

from __future__ import annotations

import numpy as np

from quotawatch.llm import arrays

_NO_MERGE = np.iinfo(np.int64).max


class MergeOrder:
    """The final merge that produces each token, derived from the vocabulary and token scores."""

    def __init__(self, vocab: dict[str, int], scores: np.ndarray):
        splits = sorted(
            (vocab[token[:split_pos]], vocab[token[split_pos:]], token_id, len(token))
            for token, token_id in vocab.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in vocab and token[split_pos:] in vocab
        )
        left_ids, right_ids, merged_ids, lengths = (
            np.array(splits, np.int64).reshape(-1, 4).T
        )
        ranks = np.unique(-scores, return_inverse=True)[1][merged_ids]
        # Append a sentinel rank so that a failed lookup (index -1) resolves to _NO_MERGE.
        self._pairs = left_ids << 32 | right_ids
        self._ranks = np.append(ranks, _NO_MERGE)
        self._left, self._right, self._made_at = np.full((3, len(scores)), -1)
        self.can_form = np.zeros(len(scores), bool)
        self.can_form[
            [token_id for token, token_id in vocab.items() if len(token) == 1]
        ] = True
        for length in np.unique(lengths):
            parts_reachable = self.can_form[left_ids] & self.can_form[right_ids]
            rows = np.flatnonzero((lengths == length) & parts_reachable)
            rows = rows[self._both_form(left_ids[rows], right_ids[rows])]
            reachable_ids = merged_ids[rows]
            self._left[reachable_ids], self._right[reachable_ids] = (
                left_ids[rows],
                right_ids[rows],
            )
            self._made_at[reachable_ids], self.can_form[reachable_ids] = (
                ranks[rows],
                True,
            )

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two tokens."""
        is_valid_pair = self._rank(left_ids, right_ids) == _NO_MERGE
        is_valid_pair[is_valid_pair] = self._both_form(
            left_ids[is_valid_pair], right_ids[is_valid_pair]
        )
        return is_valid_pair

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._ranks[
            arrays.find_sorted_indices(
                self._pairs, left_ids.astype(np.int64) << 32 | right_ids
            )
        ]

    def _both_form(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether both tokens of each pair form before any merge across their boundary.

        Undoes the merges next to the boundary in reverse order, checking for a cross-boundary merge
        that would apply first. Among merges of equal rank, the leftmost takes priority.
        """
        is_valid = np.ones(len(left_ids), bool)
        rows = np.arange(len(left_ids))
        left_limit = right_limit = np.full(len(left_ids), _NO_MERGE)
        while len(rows):
            left_rank = self._made_at[left_ids]
            right_rank = self._made_at[right_ids]
            undo_left = left_rank > right_rank
            undo_right = ~undo_left & (right_rank >= 0)
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)
            right_ids = np.where(undo_right, self._left[right_ids], right_ids)
            left_limit = np.where(undo_left, left_rank, left_limit)
            right_limit = np.where(undo_right, right_rank, right_limit)
            boundary_rank = self._rank(left_ids, right_ids)
            was_undone = undo_left | undo_right
            is_valid[rows] = ~(
                was_undone
                & (boundary_rank < left_limit)
                & (boundary_rank <= right_limit)
            )
            state, is_active = (
                rows,
                left_ids,
                right_ids,
                left_limit,
                right_limit,
            ), was_undone & is_valid[rows]
            rows, left_ids, right_ids, left_limit, right_limit = (
                values[is_active] for values in state
            )
        return is_valid
