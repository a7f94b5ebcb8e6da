"""State management helpers shared by the streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import start_of_month
from quotawatch.operators.latest import get_latest_per_key
from quotawatch.sources.store import Store, Table


def accumulate_totals(
    key: str, deltas_df: DataFrame, *previous_totals: DataFrame
) -> DataFrame:
    """Sum the non-key columns of ``deltas_df`` by ``key``, adding any previous totals."""
    combined_df = reduce(
        DataFrame.union,
        [df.select(deltas_df.columns) for df in previous_totals],
        deltas_df,
    )
    sums = [F.sum(name).alias(name) for name in deltas_df.columns if name != key]
    return combined_df.groupBy(key).agg(*sums)


def deduplicate_filings(
    store: Store, seen_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Deduplicate a batch by ``filing_id``, drop ids in ``seen_table`` and add ``filed_month``.

    A duplicate has the same ``filed_at`` as its original however late it arrives, so only the
    month partitions present in the batch are scanned.
    """
    filings_df = batch_df.withColumn("filed_month", start_of_month(F.col("filed_at")))
    months = store.partitions_touched(seen_table, filings_df)
    # Nearly all ids are distinct, so sorting uses less memory than a hash aggregate.
    deduplicated_df = get_latest_per_key(filings_df, ["filing_id"], ["filed_at"])
    return deduplicated_df.join(
        store.read(seen_table, months), "filing_id", "left_anti"
    )
