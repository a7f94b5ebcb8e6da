"""Test word- and byte-level substring deduplication against a brute-force sliding window."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotawatch.llm import jobs
from quotawatch.llm.substring_dedup import remove_repeated_words
from quotawatch.llm.suffix_array import LyndonGroups, build_suffix_array
from quotawatch.llm.suffix_automaton import build_automaton
from quotawatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    generate_text,
    generate_corpus_with_duplicates,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows

small_alphabet_lists = st.lists(st.integers(0, 2), max_size=60)


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(as_bytes(text).split())


def brute_force_remove_repeats(rows, tokenize, window_size):
    """Return the removed spans and retained symbols for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        symbols = tokenize(text)
        removed_mask = np.zeros(len(symbols), bool)
        for start in range(len(symbols) - window_size + 1):
            if (window := symbols[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained = [
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        ]
        results[doc_id] = list(zip(boundaries[::2], boundaries[1::2])), retained
    return results


def get_removed_spans(row):
    return [tuple(span) for span in row.removed_spans]


@settings(max_examples=300, deadline=None)
@given(small_alphabet_lists, st.integers(1, 4))
def test_suffix_array_is_lexicographically_sorted(symbols, repetitions):
    symbols = symbols * repetitions
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(small_alphabet_lists)
def test_suffixes_are_grouped_by_lyndon_prefix(symbols):
    def get_lyndon_prefix(start):
        ends = range(start + 1, len(symbols) + 1)
        return symbols[
            start : next(end for end in ends if symbols[end:] < symbols[start:])
        ]

    groups = LyndonGroups(np.array(symbols, np.uint8))
    groups.refine()
    starts = sorted(range(len(symbols)), key=get_lyndon_prefix)
    actual = [
        list(group)
        for _, group in groupby(starts, lambda start: groups.group[start + 1])
    ]
    assert actual == [list(group) for _, group in groupby(starts, get_lyndon_prefix)]


@settings(deadline=None)
@given(small_alphabet_lists, small_alphabet_lists, small_alphabet_lists)
def test_matching_statistics_return_longest_match_lengths(reference, query_a, query_b):
    def longest_suffix_match(text, target):
        return max(
            n
            for n in range(len(text) + 1)
            if bytes(text[len(text) - n :]) in bytes(target)
        )

    automaton, repeat_lengths = build_automaton(reference)
    offsets = np.array([0, len(query_a), len(query_a + query_b)])
    actual = automaton.matching_statistics(
        np.array(query_a + query_b, int), offsets
    ).tolist()
    assert actual == [
        longest_suffix_match(s[: n + 1], reference)
        for s in (query_a, query_b)
        for n in range(len(s))
    ]
    expected_lengths = [
        longest_suffix_match(reference[: n + 1], reference[:n])
        for n in range(len(reference))
    ]
    assert repeat_lengths.tolist() == expected_lengths


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 12_000, "block_bytes": 9_000}])
def test_repeated_bytes_match_brute_force(spark, sizes):
    rows = generate_corpus_with_duplicates(seed=len(sizes))
    result = remove_repeated_bytes(documents(spark, rows), **sizes).collect()
    actual = {
        row.doc_id: (get_removed_spans(row), list(row.kept_bytes)) for row in result
    }
    assert actual == brute_force_remove_repeats(rows, as_bytes, 100)
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in result)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1_000, "block_bytes": 9_000}])
def test_repeated_words_match_brute_force(spark, sizes):
    rows = generate_corpus_with_duplicates(seed=len(sizes))
    result = remove_repeated_words(documents(spark, rows), **sizes).collect()
    actual = {
        row.doc_id: (get_removed_spans(row), list(as_words(row.text))) for row in result
    }
    assert actual == brute_force_remove_repeats(rows, as_words, 20)


def test_word_and_byte_jobs_match_brute_force_on_sample_data(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    sizes = {
        doc_id: (len(as_words(text)), len(as_bytes(text))) for doc_id, text in rows
    }
    assert sorted_rows(jobs.repeated_words(spark, small_dir)) == [
        (
            doc_id,
            sizes[doc_id][0],
            sizes[doc_id][0] - len(retained),
            sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, (_, retained) in brute_force_remove_repeats(
            rows, as_words, 20
        ).items()
    ]
    assert sorted_rows(jobs.repeated_bytes(spark, small_dir)) == [
        (
            doc_id,
            sizes[doc_id][1],
            sizes[doc_id][1] - len(retained),
            len(spans),
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force_remove_repeats(
            rows, as_bytes, 100
        ).items()
    ]


def test_partially_repeated_multibyte_character_is_preserved_in_text(spark):
    shared_text = generate_text(random.Random(1), 40)
    docs = documents(spark, [(1, f"©{shared_text}é"), (2, f"é{shared_text}è")])
    [second_doc] = remove_repeated_bytes(docs).filter("doc_id = 2").collect()
    assert (second_doc.kept_bytes, second_doc.text) == (b"\xc3\xa8", "éè")


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_invalid_ids_long_texts_and_conflicting_columns(spark, remove):
    rng = random.Random(2)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    long_text = generate_text(rng, 60_000)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (2, None),
        (3, text_b),
        (3, text_b + " end"),
    ]
    rows += [(4, f"{long_text}\n{long_text}"), (5, "go " * 100_000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed_spans", "n_removed"
    )
    result = remove(docs)
    assert set(docs.columns) <= set(result.columns)
    actual = sorted_rows(result, "doc_id", "text", "home")
    assert {row[2] for row in actual} == {"mine"}
    texts = [text and text.strip() for _, text, _ in actual]
    assert texts[:4] + texts[6:] == ["", text_a, text_a, None, long_text, "go"]
    assert set(texts[4:6]) in ({text_b, "end"}, {"", text_b + " end"})


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_is_unchanged(spark, remove, rows):
    assert sorted_rows(remove(documents(spark, rows)), "doc_id", "text") == rows
