"""Test Viterbi encoding against the SentencePiece library and decoding by round trip."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quotawatch.llm import jobs, piece_codec
from quotawatch.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "▁",
    "<s>",
    "<0x41>",
    "the",
    "inter",
    "national",
    "é",
    "語",
    "🙂",
    "-",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return piece_codec.Vocabulary(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_any_text_round_trips_and_matches_sentencepiece(vocabulary, library, texts):
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))).to_pylist() == texts
    texts = [text.replace("▁", " " * 9) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_adjacent_piece_merges_match_sentencepiece(vocabulary, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    texts = [rng.choice(pieces) + piece + rng.choice(pieces) for piece in pieces]
    texts += [symbol * count for symbol in " -=.a" for count in range(70)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_pieces():
    def serialize_piece(text, score, piece_type=1):
        """Serialize one model file entry as a protocol buffer. The scores are synthetic."""
        fields = b"\n%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%b" % (len(fields), fields)

    rng = random.Random(2)
    piece_texts = [
        "".join(letters) for n in (1, 2, 3) for letters in product("▁abé", repeat=n)
    ]
    entries = [
        serialize_piece(text.encode(), -rng.randrange(2**12, 2**15) / 2**12)
        for text in piece_texts
    ]
    model = b"".join([serialize_piece(b"<unk>", 0, piece_type=2), *entries])
    texts = ["".join(rng.choices(" abé", k=rng.randrange(40))) for _ in range(300)]
    actual = piece_codec.Vocabulary(model).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_proto=model).encode(texts)


def test_job_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    actual = sorted_rows(
        jobs.piece_ids(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in rows]


def test_edge_case_rows_round_trip(spark, model_path):
    rows = [
        (None, " a "),
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, "a" * 20_000 + " b" * 10**6),
    ]
    encoded = piece_codec.encode(
        with_conflicting_columns(documents(spark, rows), "ids"), model_path
    )
    decoded = piece_codec.decode(encoded.drop("text"), model_path)
    expected = [(doc_id, text or "", "mine") for doc_id, text in rows]
    assert sorted_rows(decoded, "doc_id", "text", "tokens") == expected
    assert piece_codec.encode(documents(spark, []), model_path).collect() == []


def test_invalid_ids_decode_to_fallback_values(spark, model_path, vocabulary):
    incomplete_utf8_id = int(vocabulary.fallback_ids[0xC3])
    ids_df = table(
        spark,
        [(None,), ([1, 2],), ([None, -1, 10**6],), ([incomplete_utf8_id],)],
        "ids ARRAY<INT>",
    )
    texts = [
        text.split()
        for text, in collect_rows(piece_codec.decode(ids_df, model_path), "text")
    ]
    assert texts == [[], [], ["⁇"] * 3, ["\ufffd"]]
