"""Test tokenization, document splitting and sequence packing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotawatch.llm import jobs, packing
from quotawatch.llm.tokens import WordwiseEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows

# Synthetic fragments that exercise edge cases in word splitting.
FRAGMENTS = [" ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\0"]
FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "<",
    "é",
    "я",
    "語",
    "«",
    "🙂",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return WordwiseEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["\n\n", "0"])
@example(texts=["", "a\n\n", "", "b", " ", "c"])
def test_wordwise_encoding_matches_full_text_encoding(encoders, texts):
    wordwise, reference = encoders
    ids, offsets = wordwise.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def pack_bins(sizes, capacity):
    counts = np.bincount(sizes, minlength=capacity + 1)
    return [
        contents
        for contents, num_bins in packing.best_two_fit(counts)
        for _ in range(num_bins)
    ]


def test_two_items_replace_smallest_item_when_they_fit_better():
    assert pack_bins([5, 4, 3, 3, 3, 2], capacity=10) == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_every_item_is_packed_once_and_no_bins_can_be_merged(sizes):
    bins = pack_bins(sizes, capacity=20)
    assert Counter(size for contents in bins for size in contents) == Counter(sizes)
    loads = sorted(map(sum, bins))
    assert loads[-1] <= 20 and (len(loads) == 1 or loads[0] + loads[1] > 20)


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence, asserting that they are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_sample_data_is_fully_packed_with_little_padding(
    spark, sample_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        len(validate_and_group_sequences(pieces, 1024))
        < 1.02 * sum(piece.length for piece in pieces) / 1024
    )


def test_edge_case_documents_are_assembled_across_shards(spark, tokenizer_path):
    rows = [
        (1, None),
        (2, ""),
        (None, " a"),
        (3, " a" * 7),
        (3, " a" * 7),
        (4, " a" * 100_001),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = packing.tokenize_and_split(docs, tokenizer_path, capacity=8, end_id=2)
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces, "offset"), 8, shard_pieces=5_000
    )
    first_pieces = sorted_rows(
        packed_df.filter("piece = 0"), "doc_id", "length", "shard"
    )
    expected_lengths = [(None, 2), (1, 1), (2, 1), (3, 8), (3, 8), (4, 2)]
    assert first_pieces == [(*piece, "mine") for piece in expected_lengths]
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in validate_and_group_sequences(
            packed_df.collect(), 8
        ).items()
    }


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = packing.pack_pieces(
        table(spark, [(None,), (0,), (4,), (5,)], "length INT"), 4
    )
    assert sorted_rows(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (4, 0),
        (5, None),
    ]


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    rows = [(1, 1, b"aaaa", 7, 0), (2, 0, b"", None, None), (3, None, None, None, None)]
    packed_df = table(
        spark, rows, "doc_id INT, length INT, ids BINARY, sequence_id INT, offset INT"
    )
    assert sorted_rows(
        packing.assemble_sequences(packed_df), "sequence_id", "doc_ids"
    ) == [(7, [1])]


def test_empty_input_returns_no_pieces(spark):
    assert jobs.packing_manifest(documents(spark, [])).collect() == []
