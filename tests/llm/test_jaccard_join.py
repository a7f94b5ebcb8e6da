"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotawatch.llm import arrays, jobs
from quotawatch.llm.jaccard_join import JaccardJoin
from quotawatch.llm.prefix_filter import PrefixFilter
from quotawatch.operators import skew
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    generate_corpus_with_duplicates,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import reference_connected_components, sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def similar_pairs(sets, threshold=Fraction(3, 4)):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_components(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = reference_connected_components(sets, similar_pairs(sets))
    return [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sorted(sets)]


def generate_near_threshold_corpus():
    """Generate variants of one text, mostly below the threshold, plus a chain of cumulative edits."""
    rng = random.Random(5)
    base = generate_text(rng, 120)
    texts = [apply_random_edits(rng, base, rng.randint(3, 5)) for _ in range(150)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return list(zip(rng.sample(range(1000, 2000), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_filter_finds_all_similar_pairs(sets, threshold):
    tokens = np.array(
        [
            token
            for token_set in sets
            for token in sorted(token_set, key=lambda t: t * 7 % 10)
        ]
    )
    sizes = np.array([len(token_set) for token_set in sets])
    prefix_filter = PrefixFilter(
        tokens, arrays.lengths_to_offsets(sizes), sizes, threshold
    )
    expected = similar_pairs(dict(enumerate(sets)), threshold)
    set_ids = np.arange(len(sets))
    assert (
        sorted((right, left) for left, right, _ in prefix_filter.links(set_ids))
        == expected
    )
    spanning_edges = [
        (left, right)
        for left, right, _ in prefix_filter.joining_links(set_ids, set_ids)
    ]
    components = reference_connected_components(set_ids, expected)
    assert reference_connected_components(set_ids, spanning_edges) == components
    assert len(spanning_edges) == len(sets) - len(set(components.values()))


@pytest.mark.parametrize("sizes", [{}, {"tile_tokens": 8_000, "block_bytes": 20_000}])
def test_components_match_brute_force(spark, sizes):
    rows = generate_corpus_with_duplicates(seed=3) + generate_near_threshold_corpus()
    components_df = JaccardJoin(**sizes).components(documents(spark, rows))
    assert sorted_rows(components_df, *RESULT_COLUMNS) == brute_force_components(rows)


def test_salting_hot_keys_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    rows = generate_near_threshold_corpus()
    rows += [(doc_id, rows[0][1] if doc_id % 4 else None) for doc_id in range(120)]
    components_df = JaccardJoin(tile_tokens=8_000).components(documents(spark, rows))
    assert sorted_rows(components_df, *RESULT_COLUMNS) == brute_force_components(rows)


def test_keeps_one_row_per_component_even_with_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (2, "x y"),
        (None, "a b c"),
        (None, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduplicated_df = JaccardJoin().drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[0], *rows[3:]]
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert sorted_rows(jobs.near_copies(spark, sample_dir)) == brute_force_components(
        rows
    )


def test_links_are_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_corpus_with_duplicates(seed=4)
    pairs = similar_pairs({doc_id: shingles(text) for doc_id, text in rows})
    links, members = JaccardJoin(tile_tokens=4_000).links(documents(spark, rows))
    set_id_by_doc = dict(sorted_rows(members, "doc_id", "set_id"))
    set_pairs = {tuple(sorted(map(set_id_by_doc.get, pair))) for pair in pairs}
    assert sorted_rows(links, "one", "other") == sorted(
        (a, b) for a, b in set_pairs if a != b
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    assert sorted_rows(members, "doc_id", "n_links") == [
        (n, degrees[n]) for n in sorted(set_id_by_doc)
    ]


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    long_text = generate_text(random.Random(6), 100_000)
    rows = [(1, "a b c d e f g"), (2, "A b c d e f g h"), (3, "a b c d e f")]
    rows += [(4, "É x"), (5, "é x"), (6, "é\n X"), (6, "é\n X"), (None, "é x")]
    rows += [(7, None), (8, " "), (9, long_text), (10, long_text + " more")]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    components_df = JaccardJoin().components(docs)
    expected = [None, 1, 1, 3, 4, 5, 5, 5, 7, 8, 9, 9]
    actual = sorted_rows(components_df, "doc_id", "component_id", "group")
    assert [row[1:] for row in actual] == [
        (component, "mine") for component in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
