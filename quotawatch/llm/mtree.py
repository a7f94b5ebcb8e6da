"""Exact top-k maximum inner product search using M-trees.

Each vector is augmented with an extra coordinate that places it on a sphere whose radius is the
largest vector norm; queries use 0 for that coordinate. A larger inner product then corresponds to a
smaller Euclidean distance, so a metric tree applies (Ciaccia, Patella and Zezula, "M-tree", 1997).
Vectors are hash-partitioned into shards of bounded size, each with one tree stored as a page table.
"""

from __future__ import annotations

import heapq
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.runtime import (
    explode_partition_ids,
    required_partitions,
    hash_partition_id,
    stage_to_disk,
    total,
)
from quotawatch.sources.scratch import materialize_result

SHARD_VALUES = 2**20
BLOCK_VALUES = 2**19
PAGE_ENTRIES = 64

_QUERIES_PER_TRAVERSAL = 256
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PAGE_SCHEMA = (
    "shard BIGINT, page BIGINT, sphere DOUBLE, is_leaf BOOLEAN, targets ARRAY<BIGINT>,"
    " vectors ARRAY<BIGINT>, radii ARRAY<DOUBLE>, parent_distances ARRAY<DOUBLE>"
)
_HIT_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


class Page(NamedTuple):
    """An M-tree node. Targets are ``vec_id`` values in a leaf and child page numbers otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows without nulls, each with a unique row id, and their total value count."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    valid_df = stage_to_disk(
        vectors.filter(is_valid).select(
            F.col("vec_id").cast("bigint"),
            F.col("vector").cast("array<bigint>"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    return valid_df, total(valid_df, F.size("vector") + 1)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    values, offsets = arrays.unpack_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def build_index(
    vectors: DataFrame,
    shard_values: int = SHARD_VALUES,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Build an index from ``vec_id`` and integer ``vector`` columns, with one row per page.

    The result can be saved and reused for later searches. Rows with a null id, vector or component
    are skipped. Short vectors are zero-padded, duplicate rows are all indexed, and other columns
    are ignored.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        matrix = _to_matrix(shard["vector"])
        pages, sphere = bulk_load(ids, matrix, page_entries)
        records = [
            page._replace(vectors=page.vectors.ravel())._asdict() for page in pages
        ]
        header = {"shard": shard["shard"][0].as_py(), "sphere": sphere}
        return pa.Table.from_pylist(
            [
                {**header, "page": page_id, **page}
                for page_id, page in enumerate(records)
            ]
        )

    def build_pages() -> DataFrame:
        valid_df, num_values = _filter_valid_vectors(vectors)
        sharded_df = valid_df.withColumn(
            "shard",
            hash_partition_id(required_partitions(num_values, shard_values), "row"),
        )
        return sharded_df.groupBy("shard").applyInArrow(build_shard_index, _PAGE_SCHEMA)

    return materialize_result(build_pages)


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int
) -> tuple[list[Page], float]:
    """Build a balanced tree and return its pages (root last) and the sphere radius."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page] = []

    def distances_to(members: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[members] - point, axis=1)

    def cluster(members: np.ndarray, num_groups: int) -> list[np.ndarray]:
        """Form balanced groups by recursively bisecting along the axis between two distant pivots."""
        if num_groups == 1:
            return [members]
        pivot_a = points[members[distances_to(members, points[members[0]]).argmax()]]
        pivot_b = points[members[distances_to(members, pivot_a).argmax()]]
        ordered = members[np.argsort(points[members] @ (pivot_a - pivot_b))]
        num_left = num_groups // 2
        split_pos = len(members) * (num_groups // 2) // num_groups
        return cluster(ordered[:split_pos], num_left) + cluster(
            ordered[split_pos:], num_groups - num_left
        )

    def add_page(members: np.ndarray, parent: int | None, subtree_size: int) -> int:
        entries = members
        targets = ids[members]
        radii = np.zeros(len(members))
        if subtree_size > 1:
            groups = cluster(members, -(-len(members) // subtree_size))
            entries = np.array(
                [g[distances_to(g, points[g].mean(axis=0)).argmin()] for g in groups]
            )
            children = list(zip(groups, entries))
            radii = np.array(
                [distances_to(group, points[entry]).max() for group, entry in children]
            )
            targets = np.array(
                [add_page(*child, subtree_size // page_entries) for child in children]
            )
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else distances_to(entries, points[parent])
        )
        pages.append(
            Page(subtree_size == 1, targets, vectors[entries], radii, parent_distances)
        )
        return len(pages) - 1

    subtree_size = 1
    while subtree_size * page_entries < len(ids):
        subtree_size *= page_entries
    add_page(np.arange(len(ids)), None, subtree_size)
    return pages, float(np.sqrt(squared_norms.max()))


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries that share each page visit."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, sphere: float, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._squares = np.square(queries, dtype=float).sum(axis=1) + sphere**2
        # Per-query search radius: the maximum distance at which a better match can still exist.
        self._reach = np.full(len(queries), np.inf)
        self.is_found = np.zeros((len(queries), k), bool)
        self.ids, self.scores = np.zeros((2, len(queries), k), np.int64)
        self.num_products = 0

    def run(self, pages: list[Page]) -> None:
        zeros = np.zeros(len(self._queries))
        heap = [(0.0, len(pages) - 1, np.arange(len(zeros)), zeros, zeros)]
        while heap:
            _, page_id, query_indices, parent_distances, page_lower_bounds = (
                heapq.heappop(heap)
            )
            page = pages[page_id]
            search_radii = self._reach[query_indices, None]
            # The triangle inequality gives lower bounds using only stored distances.
            lower_bounds = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = (lower_bounds <= search_radii) & (
                page_lower_bounds[:, None] <= search_radii
            )
            query_indices = query_indices[is_candidate.any(axis=1)]
            entry_mask = is_candidate.any(axis=0)
            if not len(query_indices):
                continue
            scores = _inner_products(
                self._queries[query_indices], page.vectors[entry_mask]
            )
            self.num_products += scores.size
            if page.is_leaf:
                self._take(query_indices, page.targets[entry_mask], scores)
                continue
            distances = self._distances(query_indices, scores).T
            for target, radius, entry_distances in zip(
                page.targets[entry_mask], page.radii[entry_mask], distances
            ):
                if (
                    in_range := entry_distances - radius <= self._reach[query_indices]
                ).any():
                    entry_distances = entry_distances[in_range]
                    heap_item = (
                        entry_distances.min() - radius,
                        target,
                        query_indices[in_range],
                        entry_distances,
                        entry_distances - radius,
                    )
                    heapq.heappush(heap, heap_item)

    def _distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_indices, None] - 2.0 * scores, 0))

    def _take(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        can_improve = ~self.is_found[query_indices, -1] | (
            scores.max(axis=1) >= self.scores[query_indices, -1]
        )
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        is_found = np.hstack(
            [self.is_found[query_indices], ids != self._query_ids[query_indices, None]]
        )
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort([ids, ~scores, ~is_found])[:, : self._k]
        for results, candidates in (
            (self.is_found, is_found),
            (self.ids, ids),
            (self.scores, scores),
        ):
            results[query_indices] = np.take_along_axis(candidates, top_k, axis=1)
        filled_indices = query_indices[self.is_found[query_indices, -1]]
        # Allow for floating-point error in the distances so that ties are never pruned.
        tolerance = 1e-6 * np.sqrt(self._squares[filled_indices])
        self._reach[filled_indices] = (
            self._distances(filled_indices, self.scores[filled_indices, -1:])[:, 0]
            + tolerance
        )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if every partial sum fits, else in Python ints."""
    left = queries.astype(float)
    right = vectors.astype(float).T
    if np.abs(left).max() * np.abs(right).max() * len(right) < 2**53:
        return (left @ right).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(_LOWEST, _HIGHEST).astype(np.int64)


def _read_pages(table: pa.Table) -> list[Page]:
    table = table.sort_by("page")
    list_columns = (arrays.unpack_lists(table[name]) for name in Page._fields[1:])
    columns = [np.split(values, offsets[1:-1]) for values, offsets in list_columns]
    return [
        Page(is_leaf, targets, vectors.reshape(len(targets), -1), *distances)
        for is_leaf, targets, vectors, *distances in zip(
            table["is_leaf"].to_pylist(), *columns
        )
    ]


def search(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Queries use the same schema as the input to ``build_index``, and each row is searched
    independently. Vectors with the query's own id are excluded. Ties are broken by ascending
    ``vec_id``, and scores are clamped to the int64 range. If there are fewer than ``k`` candidates,
    all are returned.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.empty((4, 0), np.int64)]
        if shard.num_rows and query_block.num_rows:
            pages = _read_pages(shard)
            width = pages[0].vectors.shape[1]
            vectors = _to_matrix(query_block["vector"], width)[:, :width]
            row_ids = query_block["row"].to_numpy()
            query_ids = query_block["vec_id"].to_numpy()
            for batch in map(
                np.array, batched(range(len(query_ids)), _QUERIES_PER_TRAVERSAL)
            ):
                searcher = BestFirstSearch(
                    query_ids[batch], vectors[batch], shard["sphere"][0].as_py(), k
                )
                searcher.run(pages)
                query_indices = batch[searcher.is_found.nonzero()[0]]
                is_found = searcher.is_found
                hits.append(
                    [
                        row_ids[query_indices],
                        query_ids[query_indices],
                        searcher.ids[is_found],
                        searcher.scores[is_found],
                    ]
                )
        return pa.table(list(np.hstack(hits)), ["query", "query_id", "vec_id", "score"])

    valid_df, num_values = _filter_valid_vectors(queries)
    num_blocks = required_partitions(num_values, block_values)
    num_shards = index.agg(F.max("shard") + 1).first()[0] or 1
    pages_df = index.withColumn("block", explode_partition_ids(num_blocks))
    blocks_df = valid_df.withColumns(
        {
            "shard": explode_partition_ids(num_shards),
            "block": hash_partition_id(num_blocks, "row"),
        }
    )
    cogrouped = pages_df.groupBy("shard", "block").cogroup(
        blocks_df.groupBy("shard", "block")
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    hits_df = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA).withColumn("rank", rank)
    return hits_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
