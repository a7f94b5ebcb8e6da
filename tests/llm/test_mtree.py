"""Test M-tree top-k search against brute-force scoring of every pair."""

import math
from operator import mul

import numpy as np
import pytest

from quotawatch.llm import jobs, mtree
from tests.llm.corpora import write_data_dir, table, with_conflicting_columns
from tests.support import sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(vectors, queries, k):
    hits = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("width, reach", [(2, 2), (16, 1000), (3, 10**9)])
def test_search_matches_brute_force_across_shards_and_blocks(spark, width, reach):
    rng = np.random.default_rng(width)
    matrix = rng.integers(-reach, reach + 1, (900, width))
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    index = mtree.build_index(vectors, shard_values=300 * width, page_entries=5)
    actual = mtree.search(
        index, table(spark, rows[:40], VECTORS_SCHEMA), k=7, block_values=15 * width
    )
    assert sorted_rows(actual) == brute_force_knn(rows, rows[:40], 7)


def test_search_prunes_most_vectors_in_other_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 8)).repeat(100, 0) + rng.integers(
        -9, 9, (4000, 8)
    )
    pages, sphere = mtree.bulk_load(np.arange(4000), vectors, page_entries=16)
    assert max(len(page.targets) for page in pages) <= 16
    search = mtree.BestFirstSearch(np.array([0]), vectors[:1], sphere, k=10)
    search.run(pages)
    rows = list(enumerate(vectors.tolist()))
    assert search.ids[0].tolist() == [
        hit[2] for hit in brute_force_knn(rows, rows[:1], 10)
    ]
    assert search.num_products < 1000


def test_excludes_invalid_vectors_and_keeps_valid_edge_cases(spark, tmp_path):
    valid = [
        (0, [0.5, -0.25]),
        (-100, [2**-11, -(2**-11)]),
        (1, [1.0]),
        (2, []),
        (3, [1, 1, 9]),
    ]
    valid += [valid[2], valid[0]]
    invalid = [
        (100, None),
        (200, [None, 1]),
        (4, [math.nan, 1]),
        (5, [-math.inf, 1]),
        (None, [1]),
    ]
    actual = jobs.nearest_vectors(
        spark, write_data_dir(spark, tmp_path, embeddings=valid + invalid)
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in valid
    ]
    assert sorted_rows(actual) == brute_force_knn(
        rows, [r for r in rows if r[0] % 100 == 0], 10
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    for vectors, queries in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert mtree.search(mtree.build_index(vectors), queries, k=3).collect() == []
