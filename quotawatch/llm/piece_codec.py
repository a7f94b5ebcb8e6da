"""Encoding and decoding with a SentencePiece vocabulary, using batched Viterbi search.

A unigram model encodes a text as the pieces with the highest total score. A BPE model uses the same
lattice, restricted to the transitions that its merge order would produce. In both cases the ids
match those of the SentencePiece library, except for a literal U+2581, which is encoded as bytes so
that it does not decode to a space. User-defined symbols get no special handling.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotawatch.llm import arrays
from quotawatch.llm.inputs import text_or_empty
from quotawatch.llm.merge_order import MergeOrder
from quotawatch.llm.runtime import MEGABYTE, configure_arrow_batch_size

_SPACE_MARK = "▁"
_FALLBACK_PENALTY = 10.0
_HASH_BASE = 0x9E3779B97F4A7C15

# Text that any non-identity normalization rule would change.
_PROBE_TEXT = "A  \t ﬁéé\n "


class Vocabulary:
    """A model's pieces as bytes, with literal spaces, and a sorted hash index for lookups."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self._normalizes = (
            self._normalized(_PROBE_TEXT) != " " * self.adds_space + _PROBE_TEXT
        )
        self.unknown_id = model.unk_id()
        self.fallback_ids = np.full(256, self.unknown_id, np.int32)
        surfaces, normal_pieces = [], {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.fallback_ids[surfaces[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not model.is_unused(piece_id):
                    normal_pieces[piece] = piece_id
        self.surfaces = pa.array(surfaces, pa.large_binary())
        scores = np.array(model.get_score(list(range(len(surfaces)))))
        self._merges = None
        # Integer scores are BPE merge ranks, not log-probabilities.
        if (scores == scores.round()).all():
            self._merges = MergeOrder(normal_pieces, scores)
            ids = np.flatnonzero(self._merges.can_form)
            scores = np.zeros_like(scores)
        else:
            ids = np.array(list(normal_pieces.values()))
        self._index(ids, scores[ids])

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARK, " ")

    def _index(self, ids: np.ndarray, scores: np.ndarray) -> None:
        data, offsets = arrays.unpack_bytes(self.surfaces.take(ids))
        lengths = np.diff(offsets)
        keys = np.ones(len(ids), np.uint64)
        self.longest = int(lengths.max())
        for position in range(self.longest):
            rows = np.flatnonzero(lengths > position)
            keys[rows] = _extend_hashes(keys[rows], data[offsets[rows] + position])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        # Append a sentinel score for failed lookups, which return index -1.
        self.scores = np.append(scores[order], -np.inf)
        self.fallback_score = scores.min() - _FALLBACK_PENALTY
        pair_starts = np.delete(np.arange(len(data)), offsets[1:] - 1)
        self._unbridged = np.ones(2**16, bool)
        self._unbridged[_byte_pairs(data)[pair_starts]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids of each text.

        Texts are split into words at byte pairs that occur in no piece, which does not affect the
        result. Words are deduplicated per batch of a few megabytes, so each is searched once.
        """
        batches = arrays.iter_batch_slices(arrays.unpack_bytes(texts)[1], 4 * MEGABYTE)
        return pa.concat_arrays([self._encode_part(texts[batch]) for batch in batches])

    def _encode_part(self, texts: pa.Array) -> pa.Array:
        data, offsets = self._prepared(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._unbridged[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.pack_bytes(data, boundaries).dictionary_encode()
        ids, ends = arrays.unpack_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return arrays.pack_lists(
            ids.view(np.int32), ends[np.searchsorted(boundaries, offsets)] // 4
        )

    def _prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._normalizes:
            normalized = map(self._normalized, arrays.to_python_objects(texts))
            return arrays.unpack_bytes(pa.array(normalized, pa.large_string()))
        data, offsets = arrays.unpack_bytes(texts)
        needs_space = (np.diff(offsets) > 0) & self.adds_space
        return np.insert(
            data, offsets[:-1][needs_space], ord(" ")
        ), offsets + arrays.lengths_to_offsets(needs_space)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_bytes(words)
        lengths = np.diff(offsets)
        piece_ids = np.empty(len(data), np.int32)
        for length in np.unique(lengths):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            piece_ids[positions] = self._viterbi(data[positions])
        is_end = piece_ids >= 0
        return arrays.pack_bytes(
            piece_ids[is_end], arrays.lengths_to_offsets(is_end)[offsets]
        )

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each byte of equal-length words, or -1."""
        num_words, length = words.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        hashes = np.ones(words.shape, np.uint64)
        last_piece = np.empty(words.shape, np.int32)
        backpointers = np.empty(words.shape, np.int32)
        for end in range(length):
            starts = slice(max(0, end + 1 - self.longest), end + 1)
            hashes[:, starts] = _extend_hashes(hashes[:, starts], words[:, end, None])
            matches = arrays.find_sorted_indices(self.keys, hashes[:, starts])
            if self._merges:
                self._forbid_steps(matches, last_piece, starts.start)
            scores = self.scores[matches]
            scores[:, -1] = np.maximum(scores[:, -1], self.fallback_score)
            scores += best_scores[:, starts]
            best_idx = scores.argmax(axis=1)
            best_scores[:, end + 1], backpointers[:, end] = (
                scores[rows, best_idx],
                starts.start + best_idx,
            )
            piece_idx = matches[rows, best_idx]
            fallback = self.fallback_ids[words[:, end]]
            last_piece[:, end] = np.where(piece_idx < 0, fallback, self.ids[piece_idx])

        best_path = np.full(words.shape, -1, np.int32)
        ends = np.full(num_words, length - 1)
        while len(rows):
            best_path[rows, ends] = last_piece[rows, ends]
            ends = backpointers[rows, ends] - 1
            rows, ends = rows[ends >= 0], ends[ends >= 0]
        return best_path

    def _forbid_steps(
        self, matches: np.ndarray, last_piece: np.ndarray, first_start: int
    ) -> None:
        """Mask, in place, matched pieces that cannot follow the previous piece under BPE merging."""
        rows, columns = np.nonzero(
            (matches >= 0) & (first_start + np.arange(matches.shape[1]) > 0)
        )
        prev_ids = last_piece[rows, first_start + columns - 1]
        piece_ids = self.ids[matches[rows, columns]]
        is_invalid = ~self._merges.stay_apart(prev_ids, piece_ids)
        matches[rows[is_invalid], columns[is_invalid]] = -1

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = sequences.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, ends = arrays.unpack_bytes(self.surfaces.take(ids))
        offsets = ends[
            arrays.lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        prefix = b" " * self.adds_space
        raw_texts = arrays.to_python_objects(arrays.pack_bytes(data, offsets))
        texts = [raw.removeprefix(prefix).decode(errors="replace") for raw in raw_texts]
        return pa.array(texts, pa.string())


def _extend_hashes(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one byte. The hash of the empty string is 1."""
    return hashes * _HASH_BASE + next_bytes


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def encode(docs: DataFrame, model_path: str, output_col: str = "ids") -> DataFrame:
    """Add the piece ids of each full ``text`` as ``output_col``, replacing any column of that name.

    Null or empty text yields no ids. Bytes not covered by any piece become byte pieces, or one
    unknown id each if the model has no byte fallback. Score ties go to the longer last piece. Rows
    are encoded independently, so other columns and duplicate rows are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    @F.arrow_udf("ARRAY<INT>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts)

    return docs.withColumn(output_col, encode_udf(text_or_empty()))


def decode(
    df: DataFrame,
    model_path: str,
    ids_col: Column | str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Add the decoded text of each id list as ``output_col``, replacing any column of that name.

    For a model with byte fallback and no normalization, this inverts ``encode`` for every text. A
    null list is treated as empty, control ids produce no text, null or out-of-range ids are treated
    as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    @F.arrow_udf("STRING")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        return vocabulary.decode(sequences)

    return df.withColumn(output_col, decode_udf(ids_col))


def round_trip(text: Column, model_path: str) -> Column:
    """Return a struct of the text's ``ids`` and their ``decoded`` text, using a single UDF call."""
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    @F.arrow_udf("ids ARRAY<INT>, decoded STRING")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return round_trip_udf(F.coalesce(text, F.lit("")))
