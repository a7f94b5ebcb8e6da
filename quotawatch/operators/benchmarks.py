"""Peer benchmarks for companies by sector, size and city."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import staff_totals, has_variation
from quotawatch.functions.arithmetic import BASIS_POINTS_PER_UNIT, to_basis_points
from quotawatch.functions.quota import exact_percent, is_compliant, saudi_ratio
from quotawatch.operators.skew import broadcast_if_small
from quotawatch.operators.snapshots import filter_months

PROFILE_COLUMNS = ["city", "sector_id", "size_cat"]


def peer_benchmark(snapshots: DataFrame, sectors: DataFrame, month: date) -> DataFrame:
    """Return each company's Saudi share and sector rank, with the sector mean and exact median.

    A share has only 10,001 possible values. Ranks and medians are computed from each sector's
    histogram, so a sector's companies are never sorted or shuffled into one partition.
    """
    shares = filter_months(snapshots, month).select(
        "company_id", "sector_id", to_basis_points(F.col("saudi_pct")).alias("share_bp")
    )
    share = F.col("share_bp")
    num_tied = F.col("count")
    num_below = F.col("below")
    num_peers = F.col("num_peers")
    sector_window = Window.partitionBy("sector_id")

    def get_share_at(position: Column) -> Column:
        return F.max(F.when(num_below < position, share)).over(sector_window)

    midpoint = (num_peers + 1) / 2
    peer_stats = (
        shares.groupBy("sector_id", "share_bp")
        .count()
        .withColumn(
            "below", F.sum(num_tied).over(sector_window.orderBy(share)) - num_tied
        )
        .withColumn("num_peers", F.sum(num_tied).over(sector_window))
        .select(
            "sector_id",
            "share_bp",
            (share / 100).alias("saudi_pct"),
            "num_peers",
            (F.sum(share * num_tied).over(sector_window) / (num_peers * 100)).alias(
                "peer_avg_pct"
            ),
            (
                (get_share_at(F.floor(midpoint)) + get_share_at(F.ceil(midpoint))) / 200
            ).alias("peer_median_pct"),
            (num_peers - num_below - num_tied + 1).alias("peer_rank"),
            (num_below * 100 / num_peers).alias("peers_below_pct"),
        )
    )
    peer_stats = broadcast_if_small(
        peer_stats, max_rows=sectors.count() * (BASIS_POINTS_PER_UNIT + 1)
    )
    ranked = shares.join(peer_stats, ["sector_id", "share_bp"])
    return ranked.select("company_id", *peer_stats.columns).drop("share_bp")


def employer_extremes_by_sector(
    snapshots: DataFrame, month: date, places: int
) -> DataFrame:
    """Return the largest and smallest employers in each sector, breaking ties by lowest id.

    Each task keeps only its local top ``places`` rows per list before the shuffle.
    """
    total = F.col("total_headcount")
    sort_key = F.when(F.col("list_name") == "largest", -total).otherwise(total)
    rank_window = Window.partitionBy("sector_id", "list_name").orderBy(
        sort_key, "company_id"
    )
    return (
        filter_months(snapshots, month)
        .withColumn("list_name", F.explode(F.lit(["largest", "smallest"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .withColumn("place", F.col("place").cast("bigint"))
        .select(
            "sector_id", "list_name", "place", "company_id", "total_headcount", "band"
        )
    )


def sector_vs_size_effect(snapshots: DataFrame, month: date) -> DataFrame:
    """Compute the fraction of variance in Saudi share explained by each of city, sector and size.

    Always returns three rows. The fraction is null unless at least two shares differ.
    """
    group_stats = (
        filter_months(snapshots, month)
        .select(
            saudi_ratio().alias("ratio"),
            *[F.col(name).cast("string") for name in PROFILE_COLUMNS],
        )
        .unpivot("ratio", PROFILE_COLUMNS, "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("members"),
            F.avg("ratio").alias("mean"),
            F.var_pop("ratio").alias("variance"),
            F.min("ratio").alias("lowest"),
            F.max("ratio").alias("highest"),
        )
    )
    group_size, mean = F.col("members"), F.col("mean")
    ss_between = F.sum(group_size * mean * mean) - F.sum(
        group_size * mean
    ) ** 2 / F.sum(group_size)
    ss_between = F.greatest(ss_between, F.lit(0.0))
    variance_explained = F.try_divide(
        ss_between, ss_between + F.sum(group_size * F.col("variance"))
    )
    empty_groups = snapshots.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(PROFILE_COLUMNS)).alias("factor"), F.lit(0).alias("members")
    )
    return (
        group_stats.unionByName(empty_groups, allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            F.sum(group_size).alias("num_companies"),
            F.count_if(group_size > 0).alias("num_groups"),
            F.when(F.max("highest") > F.min("lowest"), variance_explained).alias(
                "variance_explained"
            ),
        )
    )


def size_share_correlation(snapshots: DataFrame, month: date) -> DataFrame:
    """Compute the correlation and slope of Saudi percentage against log2 headcount per sector."""
    log_size = F.log2("total_headcount")
    share = exact_percent()
    is_defined = (F.count("*") >= 3) & has_variation(log_size) & has_variation(share)
    covariance = F.covar_pop(log_size, share)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(log_size) * F.var_pop(share))
    )
    return (
        filter_months(snapshots, month)
        .groupBy("sector_id")
        .agg(
            F.count("*").alias("num_companies"),
            F.when(is_defined, correlation).alias("correlation"),
            F.when(is_defined, F.try_divide(covariance, F.var_pop(log_size))).alias(
                "pp_per_doubling"
            ),
        )
    )


def compliance_cube(snapshots: DataFrame) -> DataFrame:
    """Aggregate monthly headcount and compliance by city, sector and size, with all subtotals.

    ``subtotal_level`` is a bitmask of the rolled-up dimensions (4 for city, 2 for sector, 1 for
    size), which distinguishes a subtotal from a real null. Snapshots are pre-aggregated, so only
    the finest-grain cells are expanded into the eight grouping sets.
    """
    base_cells = snapshots.groupBy("snapshot_month", *PROFILE_COLUMNS).agg(
        F.count("*").alias("num_companies"),
        F.count_if(is_compliant()).alias("num_compliant"),
        *staff_totals(),
    )
    measures = ["num_companies", "num_compliant", "total_workers", "saudi_workers"]
    grouping_sets = [
        ["snapshot_month", *dimensions]
        for num_dimensions in range(len(PROFILE_COLUMNS) + 1)
        for dimensions in combinations(PROFILE_COLUMNS, num_dimensions)
    ]
    return (
        base_cells.groupingSets(grouping_sets, "snapshot_month", *PROFILE_COLUMNS)
        .agg(
            F.grouping_id().alias("subtotal_level"),
            *[F.sum(m).alias(m) for m in measures],
        )
        .select("snapshot_month", "subtotal_level", *PROFILE_COLUMNS, *measures)
        .withColumn(
            "saudi_pct", F.col("saudi_workers") * 100.0 / F.col("total_workers")
        )
    )
