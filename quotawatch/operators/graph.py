"""Graph traversal over linked ids, in a number of iterations logarithmic in the chain length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.operators import skew
from quotawatch.sources.scratch import materialize_counting


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its ``parent`` pointers.

    ``links`` must have at most one row per node and no self-loops. Returns ``node, top, depth,
    on_ring`` for each node. A chain that leads into a cycle has the cycle's lowest id as ``top``
    and a null depth.

    Uses pointer jumping: each iteration doubles a node's path length by appending the path of its
    furthest known ancestor. Resolved nodes leave the working set, so later iterations write
    progressively less data.
    """
    nodes_with_parent = links.select(
        F.col("node").alias("parent"), F.lit(True).alias("goes_on")
    )
    initial_paths = skew.salted_join(links, nodes_with_parent, "parent").select(
        "node",
        F.col("parent").alias("top"),
        F.lit(1).cast("bigint").alias("depth"),
        F.col("parent").alias("lowest"),
        F.col("goes_on").isNull().alias("settled"),
    )
    is_resolved = F.col("settled")
    paths, num_unresolved = materialize_counting(initial_paths, ~is_resolved)
    resolved_batches: list[DataFrame] = []
    while num_unresolved:
        all_paths = reduce(DataFrame.unionByName, resolved_batches, paths)
        resolved_batches.append(paths.filter(is_resolved))
        extended_paths = _double_pointers(
            paths.filter(~is_resolved), num_unresolved, all_paths
        )
        paths, num_unresolved = materialize_counting(extended_paths, ~is_resolved)
    return reduce(DataFrame.unionByName, resolved_batches, paths).select(
        "node", "top", "depth", F.col("depth").isNull().alias("on_ring")
    )


def _double_pointers(
    paths: DataFrame, num_paths: int, all_paths: DataFrame
) -> DataFrame:
    ancestor_paths = all_paths.select(
        F.col("node").alias("top"), F.struct("*").alias("onward")
    )
    # If both halves of a path have the same lowest id, that node was visited twice. The path
    # completed a cycle between the visits, and the cycle contains no lower id.
    closes_cycle = ~F.col("onward.settled") & (
        F.col("lowest") == F.col("onward.lowest")
    )
    return _skew_aware_lookup(paths, num_paths, ancestor_paths, "top", "inner").select(
        "node",
        F.when(closes_cycle, F.col("lowest"))
        .otherwise(F.col("onward.top"))
        .alias("top"),
        F.when(~closes_cycle, F.col("depth") + F.col("onward.depth")).alias("depth"),
        F.least("lowest", "onward.lowest").alias("lowest"),
        (F.col("onward.settled") | closes_cycle).alias("settled"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id in the undirected ``edges`` (``one``, ``other``) to its component's lowest id.

    Returns ``node, top``; the lowest id of a component has no row. Each iteration links every node
    to its lowest neighbour, contracts each resulting tree to its root, and keeps only the edges
    between different trees.
    """
    parent_links = edges.select(
        F.col("one").alias("node"), F.col("other").alias("parent")
    ).limit(0)
    edges, num_edges = materialize_counting(_canonicalize_edges(edges))
    while num_edges:
        min_neighbours = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        roots = find_chain_roots(min_neighbours).select(
            "node", F.col("top").alias("parent")
        )
        parent_links = parent_links.unionByName(roots)
        for endpoint in ("one", "other"):
            edges_with_roots = _skew_aware_lookup(
                edges,
                num_edges,
                roots.withColumnRenamed("node", endpoint),
                endpoint,
                "left",
            )
            edges = edges_with_roots.withColumn(
                endpoint, F.coalesce("parent", endpoint)
            ).drop("parent")
        edges, num_edges = materialize_counting(_canonicalize_edges(edges))
    return find_chain_roots(parent_links).select("node", "top")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its higher to its lower id, and deduplicate."""
    return (
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        .distinct()
    )


def _skew_aware_lookup(
    df: DataFrame, num_rows: int, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a salted join, skipping hot key detection when ``df`` is too small to have hot keys."""
    return skew.salted_join(
        df, lookup_df, key, how, {} if num_rows < skew.HOT_KEY_ROWS else None
    )
