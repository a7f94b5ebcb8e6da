"""Build each company's yearly Saudi share trajectory and cluster the trajectories by shape."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import has_variation
from quotawatch.functions.quota import exact_percent
from quotawatch.functions.vectors import squared_distance, array_sum
from quotawatch.operators.snapshots import filter_months
from quotawatch.sources.scratch import materialize

MONTHS_IN_YEAR = 12

# k-means stops once no centroid moves by more than this many percentage points.
_CENTRE_TOLERANCE_PP = 0.02
_MAX_ITERATIONS = 100


def build_yearly_trajectories(snapshots: DataFrame, year: int) -> DataFrame:
    """Return ``company_id, sector_id, course`` (12 monthly percentages) for full-year filers."""
    months = [date(year, number, 1) for number in range(1, MONTHS_IN_YEAR + 1)]
    monthly_pcts = [
        F.max(F.when(F.month("snapshot_month") == m.month, exact_percent()))
        for m in months
    ]
    return (
        filter_months(snapshots, *months)
        .groupBy("company_id", "sector_id")
        .agg(F.array(monthly_pcts).alias("course"), F.count("*").alias("months"))
        .filter(F.col("months") == MONTHS_IN_YEAR)
        .drop("months")
    )


def cluster_trajectories(
    trajectories: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster companies by k-means on mean-centred trajectories, so that only the shape matters.

    Returns the members (``company_id, mean_pct, cluster_id, distance`` to their centroid) and the
    clusters (``cluster_id, num_companies, centre``). Each centroid is the mean of its members.
    """
    shapes = materialize(
        trajectories.withColumn(
            "mean_pct", array_sum(F.col("course")) / MONTHS_IN_YEAR
        ).select(
            "company_id",
            "mean_pct",
            F.transform("course", lambda pct: pct - F.col("mean_pct")).alias("shape"),
        )
    )
    # Spark's k-means requires at least two distinct points.
    if shapes.agg(has_variation(F.xxhash64("shape"))).first()[0]:
        vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
        k_means = KMeans(
            k=num_clusters, seed=seed, tol=_CENTRE_TOLERANCE_PP, maxIter=_MAX_ITERATIONS
        )
        assigned = k_means.fit(vectors).transform(vectors)
    else:
        assigned = shapes.withColumn("prediction", F.lit(0))
    assigned = assigned.withColumn("cluster_id", F.col("prediction").cast("bigint"))

    centroid = F.array(
        [F.avg(F.col("shape")[month]) for month in range(MONTHS_IN_YEAR)]
    )
    centroids = materialize(
        assigned.groupBy("cluster_id").agg(
            F.count("*").alias("num_companies"), centroid.alias("centre")
        )
    )
    distance = F.sqrt(squared_distance(F.col("shape"), F.col("centre")))
    members = assigned.join(centroids, "cluster_id").select(
        "company_id", "mean_pct", "cluster_id", distance.alias("distance")
    )
    return members, centroids
