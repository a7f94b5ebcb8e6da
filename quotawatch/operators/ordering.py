"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.session import estimate_sort_tasks
from quotawatch.sources.scratch import materialize

RANGE_ID_COLUMN = "_stretch"


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally like ``orderBy``, scaling the partition count to the input size."""
    if num_partitions := estimate_sort_tasks(rows):
        return rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
    return rows.orderBy(*order)


def assign_range_ids(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows by ``order`` and add each row's partition id.

    Spark picks the range boundaries by sampling, so the result is materialized to keep the ids
    stable across downstream reads and task retries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each amount, and its group total as ``<name>_final``.

    Totals accumulate in ``order``, which must break all ties, and reset for each group of the
    non-null columns ``within``. An amount of 1 gives a rank. A plain window would process a whole
    group in one task, so each range partition is summed independently and then offset by the
    subtotals of the preceding ranges.
    """
    rows = assign_range_ids(rows, *within, *order).withColumns(dict(amounts))
    range_keys = [*within, RANGE_ID_COLUMN]

    group_window = Window.partitionBy(*within).orderBy(RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = (
        rows.groupBy(range_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *range_keys,
            *[F.sum(name).over(full_window).alias(f"{name}_final") for name in amounts],
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
            ).alias("_carry"),
        )
    )

    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .join(range_offsets, range_keys)
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_carry")[name])
                for name in amounts
            }
        )
        .drop(RANGE_ID_COLUMN, "_carry")
    )


def with_row_numbers(
    rows: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Add row numbers 1..N as ``output_col``, following ``order``, which must break all ties.

    The rows are shuffled once and returned in sorted range partitions. Only the per-partition
    row counts go through ``with_running_totals``.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids are consecutive within a partition.
    id_columns = {
        "_part": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns), "zstd")
    partition_sizes = indexed_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    cumulative_sizes = with_running_totals(
        partition_sizes, {"end": F.col("size")}, ["_part"]
    )
    offsets = cumulative_sizes.select(
        "_part", (F.col("end") - F.col("last")).alias("_shift")
    )
    joined_df = indexed_df.join(F.broadcast(offsets), "_part")
    return joined_df.select(
        *rows.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )
