"""Tokenization with a ``tokenizers`` file, using a per-word cache to avoid repeated encoding."""

from __future__ import annotations

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from quotawatch.llm import arrays

_WORD_CACHE_SIZE = 400_000
_MAX_WORD_LENGTH = 64
_WORDS_PER_CALL = 2_000

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class WordwiseEncoder:
    """A faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the last whitespace before a word, so texts are split
    there and the token ids are cached per word. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._begins_word = _word_start_byte_mask(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and each text's offset."""
        data, offsets = arrays.unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[space_indices[self._begins_word[data[space_indices + 1]]]] = True
        # Whitespace at the end of a text never starts a word, regardless of the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.pack_bytes(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._ids_of(arrays.to_python_objects(words.dictionary)), pa.large_binary()
        )
        ids, byte_offsets = arrays.unpack_bytes(encoded.take(words.indices))
        return ids.view("<u4"), byte_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        token_ids = list(map(self._known.get, words))
        cache_misses = (index for index, ids in enumerate(token_ids) if ids is None)
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for index, ids in zip(
                indices, self._look_up([words[index] for index in indices])
            ):
                token_ids[index] = ids
        return token_ids

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ids = arrays.to_python_objects(
            arrays.pack_bytes(np.array(encoding.ids, "<u4"), offsets)
        )
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(
                pair for pair in zip(words, ids) if len(pair[0]) <= _MAX_WORD_LENGTH
            )
        return ids


def _word_start_byte_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return, per byte value, whether text can be split before whitespace followed by that byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    mask = np.zeros(256, bool)
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    ):
        mask[ord("!") :] = True
        mask[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
    return mask
