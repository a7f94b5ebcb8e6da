"""Approximate nearest neighbour search over a sector's share trajectories, without a cross join.

Each sector is partitioned into boxes with a bounded number of companies, as in a k-d tree. A
company first searches its own box, which gives an upper bound on the distance to its peers. It then
searches every other box closer than that bound divided by ``1 + tolerance``. Each reported peer is
therefore at most ``1 + tolerance`` times as far as the true peer of its rank, and a tolerance of 0
is exact (Arya et al., "An Optimal Algorithm for Approximate Nearest Neighbor Searching in Fixed
Dimensions", JACM 45(6), 1998).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import div
from quotawatch.functions.vectors import dot
from quotawatch.models.trajectories import MONTHS_IN_YEAR
from quotawatch.operators.skew import salted_join
from quotawatch.sources.scratch import materialize, materialize_counting

BOX_SIZE = 2048

_FANOUT = 8
_DIMENSIONS = range(MONTHS_IN_YEAR)
_BOX_KEY = ["sector_id", "box"]


def find_nearest_peers(
    trajectories: DataFrame, count: int, tolerance: float, box_size: int = BOX_SIZE
) -> DataFrame:
    """Return ``company_id, peer_rank, peer_id, distance`` for up to ``count`` peers per company."""
    if box_size < 4 * (count + 1):
        raise ValueError("a box must have room for several times the peers asked for")
    capped, duplicate_pairs = _cap_duplicate_trajectories(trajectories, count)
    points = capped.select(
        "company_id", "sector_id", _cosine_transform().alias("point")
    )
    members, levels = _partition_into_boxes(points, box_size)

    pairs = _search_boxes(members, members.withColumn("radius", F.lit(math.inf)), count)
    if len(levels) > 1:
        pairs = materialize(pairs)
        radius = F.when(F.count("*") == count, F.max("distance")).otherwise(math.inf)
        radii = pairs.groupBy("company_id").agg(radius.alias("radius"))
        queries = _find_candidate_boxes(
            members.join(radii, "company_id"), levels, tolerance
        )
        pairs = pairs.unionByName(_search_boxes(members, queries, count))

    rank_window = Window.partitionBy("company_id").orderBy("distance", "peer_id")
    return (
        pairs.unionByName(duplicate_pairs)
        .withColumn("peer_rank", F.row_number().over(rank_window))
        .filter(F.col("peer_rank") <= count)
        .select("company_id", F.col("peer_rank").cast("bigint"), "peer_id", "distance")
    )


def _cosine_transform() -> Column:
    """Apply the orthonormal discrete cosine transform (DCT-II) to a trajectory.

    This preserves distances but concentrates the variance in a few axes, on which boxes are split.
    """
    n = MONTHS_IN_YEAR
    basis = [
        [
            math.sqrt((2 if k else 1) / n) * math.cos(math.pi * k * (m + 0.5) / n)
            for m in _DIMENSIONS
        ]
        for k in _DIMENSIONS
    ]
    return F.transform(
        F.lit(basis), lambda basis_vector: dot(basis_vector, F.col("course"))
    )


def _cap_duplicate_trajectories(
    trajectories: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``count + 1`` companies per identical trajectory, and peer pairs for the rest.

    A trajectory such as "no Saudi staff all year" can be shared by a third of a sector. A search
    never needs more than ``count + 1`` of them, and the rest get those as peers at distance 0.
    """
    # A 128-bit digest is much cheaper to sort and shuffle than the full trajectory.
    digest = [F.xxhash64(F.lit(seed), "sector_id", "course") for seed in (1, 2)]
    keyed = materialize(trajectories.withColumn("twins", F.concat_ws(" ", *digest)))
    row_number = F.row_number().over(Window.partitionBy("twins").orderBy("company_id"))
    capped = keyed.withColumn("place", row_number).filter(F.col("place") <= count + 1)
    duplicate_groups = (
        capped.groupBy("twins")
        .agg(F.collect_list("company_id").alias("kept"))
        .filter(F.size("kept") > count)
    )
    duplicate_pairs = (
        salted_join(keyed, duplicate_groups, "twins", "inner")
        .filter(~F.array_contains("kept", F.col("company_id")))
        .select(
            "company_id",
            F.explode("kept").alias("peer_id"),
            F.lit(0.0).alias("distance"),
        )
    )
    return capped, duplicate_pairs


def _partition_into_boxes(
    points: DataFrame, box_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign every point to a ``box`` of at most ``box_size`` points.

    Also returns the box bounds for each tree level. Box 1 is the root and covers a whole sector;
    the children of box ``b`` are numbered from ``b * _FANOUT``.
    """
    points = points.withColumn("box", F.lit(1).cast("bigint"))
    is_oversized = F.col("size") > box_size
    leaf_points: list[DataFrame] = []
    levels: list[DataFrame] = []
    while True:
        points = materialize(points)
        boxes, num_oversized = materialize_counting(
            _compute_box_bounds(points), is_oversized
        )
        levels.append(boxes)
        if not num_oversized:
            return reduce(DataFrame.unionByName, leaf_points, points), levels
        oversized_boxes = boxes.filter(is_oversized).select(
            *_BOX_KEY, "size", "widest_axis"
        )
        leaf_points.append(points.join(oversized_boxes, _BOX_KEY, "left_anti"))
        points = _split_boxes(points.join(oversized_boxes, _BOX_KEY), box_size)


def _compute_box_bounds(points: DataFrame) -> DataFrame:
    coordinates = [F.col("point")[axis] for axis in _DIMENSIONS]
    variances = F.array([F.var_pop(x) for x in coordinates])
    return points.groupBy(_BOX_KEY).agg(
        F.count("*").alias("size"),
        F.array([F.min(x) for x in coordinates]).alias("low"),
        F.array([F.max(x) for x in coordinates]).alias("high"),
        (F.array_position(variances, F.array_max(variances)) - 1).alias("widest_axis"),
    )


def _split_boxes(points: DataFrame, box_size: int) -> DataFrame:
    """Split each box on its highest-variance axis into two, four or eight equal-count children."""
    # The jitter breaks ties between equal coordinates. Bounds are computed later, without it.
    position = F.col("point")[F.col("widest_axis")] + F.hash("company_id") * 1e-15
    quantiles = [i / _FANOUT for i in range(1, _FANOUT)]
    points = points.withColumn("position", position)
    splits = points.groupBy(_BOX_KEY).agg(
        F.percentile_approx("position", quantiles, 500).alias("cuts")
    )
    bucket = F.size(F.filter("cuts", lambda split: split < F.col("position")))
    size_ratio = F.col("size") / box_size
    buckets_per_child = (
        F.when(size_ratio < 1.9, 4).when(size_ratio < 3.8, 2).otherwise(1)
    )
    box = F.col("box") * _FANOUT + bucket - bucket % buckets_per_child
    # Large boxes are few, so Spark broadcasts the split points once it knows their size.
    return points.join(materialize(splits), _BOX_KEY).select(
        "company_id", "sector_id", "point", box.alias("box")
    )


def _find_candidate_boxes(
    queries: DataFrame, levels: list[DataFrame], tolerance: float
) -> DataFrame:
    """Return one row per query point and box that it must search, excluding its own box.

    While descending the tree, ``bound`` is a lower bound on the squared distance to the box. It
    increases by the difference in squared distance to child and parent on the parent's split axis.
    """

    def squared_axis_distance(low_col: str, high_col: str) -> Column:
        x, lower, upper = (
            F.col(name)[F.col("widest_axis")] for name in ("point", low_col, high_col)
        )
        return F.greatest(lower - x, x - upper, F.lit(0.0)) ** 2

    bound_increment = squared_axis_distance(
        "part_low", "part_high"
    ) - squared_axis_distance("low", "high")
    candidates = queries.withColumns(
        {"home": F.col("box"), "box": F.lit(1).cast("bigint"), "bound": F.lit(0.0)}
    )
    for parents, boxes in pairwise(levels):
        children = boxes.select(
            "sector_id",
            div(F.col("box"), _FANOUT).alias("box"),
            F.col("box").alias("part"),
            F.col("low").alias("part_low"),
            F.col("high").alias("part_high"),
        )
        candidates = (
            candidates.join(parents, _BOX_KEY, "left")
            .join(children, _BOX_KEY, "left")
            .withColumn("bound", F.col("bound") + F.zeroifnull(bound_increment))
            .filter(F.sqrt("bound") * (1 + tolerance) < F.col("radius"))
            .withColumn("box", F.coalesce("part", "box"))
            .select(candidates.columns)
        )
    return candidates.filter(F.col("box") != F.col("home")).drop("home", "bound")


def _search_boxes(members: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """For each query, find the nearest ``count`` other members of the box within its ``radius``.

    A box's members are sorted before its queries, so a task buffers only one box at a time and
    streams the queries against it.
    """

    def find_nearest(
        query_ids, points, radii, member_ids, member_points
    ) -> pa.RecordBatch:
        origin = member_points[0]
        centred = member_points - origin
        scores = (points - origin) @ (-2 * centred.T)
        scores += (centred * centred).sum(axis=1)
        # Take one extra neighbour, since a query point may match itself.
        k = min(count + 1, len(member_ids))
        top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
        distances = np.linalg.norm(member_points[top_k] - points[:, None, :], axis=2)
        distances[member_ids[top_k] == query_ids[:, None]] = np.inf
        is_among_nearest = distances.argsort(axis=1).argsort(axis=1) < count
        row, column = np.nonzero(is_among_nearest & (distances < radii[:, None]))
        matches = [
            query_ids[row],
            member_ids[top_k[row, column]],
            distances[row, column],
        ]
        return pa.record_batch(matches, names=["company_id", "peer_id", "distance"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_box = None
        member_ids = None
        member_points = None
        for batch in batches:
            sectors, boxes, ids, radii = (
                batch[name].to_numpy()
                for name in ("sector_id", "box", "company_id", "radius")
            )
            points = batch["point"].flatten().to_numpy().reshape(len(ids), -1)
            # Small chunks keep the distance matrix in the CPU cache.
            chunk_keys = np.stack(
                [sectors, boxes, radii < 0, np.arange(len(ids)) // 128]
            )
            chunk_starts = (
                np.flatnonzero((chunk_keys[:, 1:] != chunk_keys[:, :-1]).any(axis=0))
                + 1
            )
            for chunk in np.split(np.arange(len(ids)), chunk_starts):
                box = (sectors[chunk[0]], boxes[chunk[0]])
                if box != current_box:
                    current_box = box
                    member_ids = ids[chunk]
                    member_points = points[chunk]
                elif radii[chunk[0]] < 0:
                    member_ids = np.concatenate([member_ids, ids[chunk]])
                    member_points = np.concatenate([member_points, points[chunk]])
                else:
                    yield find_nearest(
                        ids[chunk],
                        points[chunk],
                        radii[chunk],
                        member_ids,
                        member_points,
                    )

    return (
        members.withColumn("radius", F.lit(-1.0))
        .unionByName(queries)
        .repartition(*_BOX_KEY)
        .sortWithinPartitions(*_BOX_KEY, "radius")
        .mapInArrow(
            search_partition, "company_id BIGINT, peer_id BIGINT, distance DOUBLE"
        )
    )
