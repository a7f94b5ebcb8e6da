"""Resolve ownership hierarchies into company groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import staff_totals
from quotawatch.functions.quota import compliance_floor, required_saudi_headcount
from quotawatch.operators.graph import find_chain_roots
from quotawatch.operators.snapshots import filter_months


def with_ultimate_owner(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``group_id``, ``depth`` and ``reaches_ring`` to rows that have a ``company_id``.

    The root of an ownership chain is an id that has no owner or owns itself, registered or not.
    If the chain reaches a cycle instead, ``group_id`` is the cycle's lowest id and ``depth`` is null.
    """
    edges = owners.filter(F.col("owner_id") != F.col("company_id")).select(
        F.col("company_id").alias("node"), F.col("owner_id").alias("parent")
    )
    roots = find_chain_roots(edges).withColumnsRenamed(
        {"node": "company_id", "top": "group_id", "on_ring": "reaches_ring"}
    )
    is_root = F.col("group_id").isNull()
    return df.join(roots, "company_id", "left").withColumns(
        {
            "group_id": F.coalesce("group_id", "company_id"),
            "depth": F.when(is_root, 0).otherwise(F.col("depth")),
            "reaches_ring": F.coalesce("reaches_ring", F.lit(False)),
        }
    )


def group_hire_gap(snapshots: DataFrame, owners: DataFrame, month: date) -> DataFrame:
    """Return the separate and pooled hire gaps for each group of two or more companies."""
    signed_shortfall = required_saudi_headcount(compliance_floor()) - F.col(
        "saudi_headcount"
    )
    members = filter_months(snapshots, month).withColumn("lacking", signed_shortfall)
    return (
        with_ultimate_owner(members, owners)
        .groupBy("group_id")
        .agg(
            F.count("*").alias("num_companies"),
            *staff_totals(),
            F.sum(F.greatest("lacking", F.lit(0))).alias("separate_gap"),
            F.greatest(F.sum("lacking"), F.lit(0)).alias("pooled_gap"),
        )
        .filter(F.col("num_companies") >= 2)
    )
