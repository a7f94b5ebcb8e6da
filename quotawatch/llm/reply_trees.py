"""Selecting conversation branches from message reply trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.llm.runtime import stage_to_disk
from quotawatch.sources.scratch import materialize_result

SEGMENT_TURNS = 1024


def link_turns(turns: DataFrame, stretch_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages, each replying to the previous row.

    Null turns sort last. Rows with the same turn are all kept, ordered by role and text.

    Each bucket of ``stretch_turns`` turn numbers is sorted independently, then offset by the number
    of preceding rows. This spreads a very long conversation over many tasks.
    """
    bucket = F.struct("conv_id", F.floor(F.col("turn") / stretch_turns).alias("place"))
    bucketed_df = turns.select(
        "conv_id", "turn", "role", "text", bucket.alias("stretch")
    )
    cumulative_window = Window.partitionBy("stretch.conv_id").orderBy(
        F.asc_nulls_last("stretch.place")
    )
    row_offset = (F.sum("count").over(cumulative_window) - F.col("count")).alias(
        "before"
    )
    offsets_df = stage_to_disk(
        bucketed_df.groupBy("stretch")
        .count()
        .select("stretch", row_offset)
        .filter("before > 0")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("turn", "role", "text")
    )
    numbered_df = bucketed_df.join(offsets_df, "stretch", "left").withColumn(
        "n", F.zeroifnull("before") + bucket_row_number
    )
    return numbered_df.selectExpr(
        "conv_id",
        "n AS message_id",
        "nullif(n - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_branches(
    messages: DataFrame, per_tree: int = 1, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the best root-to-leaf paths as ``conv_id, branch, score, segment, segments, turns``.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``; other columns are
    ignored. Branches are ranked from 1 by descending mean score; ties go to the longer branch, then
    to the smaller leaf id. ``turns`` lists ``role`` and ``text`` from root to leaf.

    Each branch is one row, unless it has more than ``segment_turns`` turns. It is then split into
    ``segments`` rows, numbered from 0, so that no task has to hold the entire branch.

    A message whose parent is null or missing is a root. Messages without an id, and those whose
    ancestors form a cycle, are dropped. Rows with the same id are deduplicated, keeping the highest
    score. Null scores are excluded from the mean, null roles and texts become empty strings, and
    rows with a null ``conv_id`` form one conversation.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    staged_df = stage_to_disk(
        messages.filter(F.col("message_id").isNotNull())
        .select("conv_id", "message_id", "parent_id", "score", *content_cols)
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Wrap the conversation id in a struct to make the join key null-safe.
    keys = F.struct("conv_id").alias("tree"), F.col("message_id").alias("node")
    best_row = F.max(F.struct("score", "parent_id", F.xxhash64("role", "text"), "row"))
    nodes = staged_df.groupBy(*keys).agg(
        *[best_row[n].alias(n) for n in ("score", "parent_id", "row")]
    )
    branch_nodes = materialize_result(
        lambda: _select_branch_nodes(stage_to_disk(nodes), per_tree, segment_turns)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("height", "role", "text")), asc=False
    )
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("height"))
    return (
        branch_nodes.join(staged_df.select("row", "role", "text"), "row")
        .groupBy("tree.conv_id", "branch", "score", "segment", "segments")
        .agg(turns.alias("turns"))
    )


def _select_branch_nodes(
    nodes: DataFrame, per_tree: int, segment_turns: int
) -> DataFrame:
    """Return the best branches' nodes with their ``height`` above the leaf. No text is shuffled."""
    node_ids = nodes.select("tree", F.col("node").alias("above"))
    edges = nodes.select("tree", "node", F.col("parent_id").alias("above"))
    edges = stage_to_disk(edges.join(node_ids, ["tree", "above"], "semi"))
    parents = edges.select("tree", F.col("above").alias("node")).distinct()
    leaves = nodes.join(parents, ["tree", "node"], "anti")
    node_attrs = nodes.join(edges, ["tree", "node"], "left")
    paths = stage_to_disk(
        _build_ancestor_paths(leaves, edges).join(
            stage_to_disk(node_attrs), ["tree", "node"]
        )
    )

    branches = paths.groupBy("tree", "leaf").agg(
        # Round so that floating-point summation order cannot break a tie.
        F.round(F.avg("score"), 9).alias("score"),
        F.count("*").alias("length"),
        F.bool_or(F.col("above").isNull()).alias("has_root"),
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf"
    )
    ranked_branches = branches.filter("has_root").withColumn(
        "branch", F.row_number().over(rank_window)
    )
    segment = F.floor((F.col("length") - 1 - F.col("height")) / segment_turns).alias(
        "segment"
    )
    num_segments = F.ceil(F.col("length") / segment_turns).alias("segments")
    return (
        paths.drop("score")
        .join(ranked_branches.filter(F.col("branch") <= per_tree), ["tree", "leaf"])
        .select("tree", "branch", "score", segment, num_segments, "row", "height")
    )


def _build_ancestor_paths(leaves: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with its ``height``.

    Uses pointer jumping: each self-join doubles the jump distance, and with it the known part of
    each path, so the number of joins is logarithmic in the maximum depth. A path that has reached
    its root is excluded from later iterations and adds no cost, however deep the others are.
    """
    max_edges = edges.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    active_paths = leaves.select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height")
    )
    all_paths = active_paths
    jumps = edges
    distance = 1
    while distance <= max_edges and not jumps.isEmpty():
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("height") + distance).alias("height")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "height"), ancestor))
        unfinished = active_paths.join(
            jumps.withColumnRenamed("node", "leaf"), ["tree", "leaf"], "semi"
        )
        extended = unfinished.join(jumps, ["tree", "node"], "left").select(
            "tree", "leaf", node_and_ancestor
        )
        active_paths = stage_to_disk(extended.filter(F.col("node").isNotNull()))
        all_paths = all_paths.union(active_paths.filter(F.col("height") >= distance))
        next_jumps = jumps.withColumnRenamed("node", "middle")
        doubled_jumps = jumps.withColumnRenamed("above", "middle").join(
            next_jumps, ["tree", "middle"]
        )
        jumps = stage_to_disk(doubled_jumps.drop("middle"))
        distance = 2 * distance
    return all_paths
