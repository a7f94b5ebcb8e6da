"""Set similarity join over a bounded collection, using prefix filters in multiple token orderings.

If two sets overlap in at least n tokens, their prefixes (all but the last n - 1 tokens) intersect
under any global ordering. Each ordering therefore gives a separate filter, and a pair must pass all
of them (Rong et al., "Efficient and scalable processing of string similarity join", 2013). The
orderings are ascending frequency (the indexed one), hash only, and descending frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from quotawatch.llm import arrays

Link = tuple[int, int, float]


class PrefixFilter:
    """Prefix index over sets of the given ``sizes``, with shared ``tokens`` listed rarest first.

    Tokens unique to one set sort first in every ordering and can be omitted.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._offsets = offsets
        self._sizes = sizes
        self._listed = np.diff(offsets)
        self._overlap_share = threshold / (1 + threshold)
        unique_tokens, by_rarity = np.unique(tokens, return_inverse=True)
        set_ids = arrays.offsets_to_parent_indices(offsets)
        self._to_end = suffix_lengths = offsets[set_ids + 1] - np.arange(len(tokens))
        by_hash = np.sort(set_ids << 32 | by_rarity) & 2**32 - 1
        self._orders = [
            by_rarity,
            by_hash,
            by_rarity[offsets[set_ids] + suffix_lengths - 1],
        ]
        self._marks = np.zeros(len(unique_tokens), np.int32)

        prefix = np.flatnonzero(
            suffix_lengths >= _ceil_fraction(sizes, threshold)[set_ids]
        )
        by_token = np.argsort(by_rarity[prefix], kind="stable")
        postings = prefix[by_token]
        self._posted_sets = set_ids[postings]
        self._posted_to_end = suffix_lengths[postings]
        self._prefix_offsets = np.searchsorted(prefix, offsets)
        self._first_posting = np.searchsorted(by_rarity[postings], by_rarity[prefix])
        self._earlier_postings = np.argsort(by_token) - self._first_posting

    def links(self, sides: np.ndarray) -> Iterator[Link]:
        """Yield similar pairs of sets from different join sides, with their Jaccard similarity."""
        for probe_id in range(1, len(sides)):
            for match_id, similarity in zip(
                *self._verified(probe_id, self._candidates(probe_id, sides))
            ):
                yield probe_id, match_id, similarity

    def joining_links(
        self, sides: np.ndarray, components: np.ndarray
    ) -> Iterator[Link]:
        """Yield only the ``links`` that merge two previously disconnected ``components``.

        A cluster of near-duplicates then needs about one verification per member.
        """
        components = components.copy()
        for probe_id in range(1, len(sides)):
            candidates = self._candidates(probe_id, sides)
            batch_size = 1
            while len(
                candidates := candidates[components[candidates] != components[probe_id]]
            ):
                for match_id, similarity in zip(
                    *self._verified(probe_id, candidates[:batch_size])
                ):
                    if components[match_id] != components[probe_id]:
                        components[components == components[probe_id]] = components[
                            match_id
                        ]
                        yield probe_id, match_id, similarity
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size

    def _needed(self, probe_id: int, candidates: np.ndarray | slice) -> np.ndarray:
        return _ceil_fraction(
            self._sizes[probe_id] + self._sizes[candidates], self._overlap_share
        )

    def _candidates(self, probe_id: int, sides: np.ndarray) -> np.ndarray:
        """Return earlier sets that pass the indexed prefix filter, by descending prefix overlap."""
        entries = slice(*self._prefix_offsets[probe_id : probe_id + 2])
        counts = self._earlier_postings[entries]
        postings = arrays.concat_ranges(self._first_posting[entries], counts)
        candidates = self._posted_sets[postings]
        probe_suffix_lengths = np.repeat(
            self._listed[probe_id] - np.arange(len(counts)), counts
        )
        max_overlap = np.minimum(self._posted_to_end[postings], probe_suffix_lengths)
        hit_counts = np.bincount(
            candidates[
                max_overlap >= self._needed(probe_id, slice(probe_id))[candidates]
            ]
        )
        candidates = np.flatnonzero(
            hit_counts * (sides[: len(hit_counts)] != sides[probe_id])
        )
        return candidates[np.argsort(-hit_counts[candidates], kind="stable")]

    def _verified(
        self, probe_id: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the remaining prefix filters, then verify candidates by their exact overlap."""
        min_overlap = self._needed(probe_id, candidates)
        for order in self._orders[1:]:
            hits, starts = self._look_up(
                order, probe_id, candidates, self._listed[candidates] - min_overlap + 1
            )
            passes = np.maximum.reduceat(hits, starts) >= min_overlap
            candidates = candidates[passes]
            min_overlap = min_overlap[passes]
        hits, starts = self._look_up(
            self._orders[0], probe_id, candidates, self._listed[candidates]
        )
        overlap = np.add.reduceat(hits > 0, starts, dtype=np.int64)
        similarity = overlap / (
            self._sizes[probe_id] + self._sizes[candidates] - overlap
        )
        return candidates[overlap >= min_overlap], similarity[overlap >= min_overlap]

    def _look_up(
        self,
        order: np.ndarray,
        probe_id: int,
        candidates: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate prefix token's distance from the probe set's end (0 if absent)."""
        probe_slice = slice(*self._offsets[probe_id : probe_id + 2])
        self._marks[order[probe_slice]] = self._to_end[probe_slice]
        hits = self._marks[
            order[arrays.concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[order[probe_slice]] = 0
        return hits, lengths.cumsum() - lengths


def _ceil_fraction(counts: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-counts * ratio.numerator // ratio.denominator)
