"""NumPy views of Arrow columns, and array utilities shared by the executor-side kernels.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

ArrowColumn = pa.Array | pa.ChunkedArray


def combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    array = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column containing the raw bytes of each sequence."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, which must not contain nulls."""
    array = combine_chunks(column)
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().to_numpy()
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs over which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def iter_batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices that group whole sequences into batches of about ``batch_size`` values."""
    bounds = runs(offsets[:-1] // batch_size).tolist()
    return map(slice, bounds, bounds[1:])


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed gives a different, well-mixed bijection."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed = (mixed ^ mixed >> 30) * _MIX_A
    mixed = (mixed ^ mixed >> 27) * _MIX_B
    return mixed ^ mixed >> 31


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``window_size``, at most doubling each step."""
    current_size = 1
    while current_size < window_size:
        yield (shift := min(current_size, window_size - current_size))
        current_size += shift


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window. The inputs must already be 64-bit hashes."""
    for shift in _doubling_shifts(window_size):
        mixed = hashes[:-shift] * _MIX_A
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        hashes = mixed
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


class WordSpans(NamedTuple):
    """Byte ranges in ``data`` of the words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> pa.Array:
        bounds = np.append(np.stack([self.begins, self.ends], axis=1), len(self.data))
        return pack_bytes(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def coded(self, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words. Return each word's index and a 64-bit hash per entry."""
        encoded = self.spellings().dictionary_encode()
        hashes = [
            xxhash.xxh3_64_intdigest(word, seed)
            for word in to_python_objects(encoded.dictionary)
        ]
        return encoded.indices.to_numpy(), np.array(hashes, np.uint64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    begins = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return WordSpans(data, begins, ends, np.searchsorted(begins, offsets))


def to_python_objects(column: ArrowColumn) -> list:
    """Convert a string or binary column to a Python list, much faster than ``to_pylist``."""
    return combine_chunks(column).to_numpy(zero_copy_only=False).tolist()
