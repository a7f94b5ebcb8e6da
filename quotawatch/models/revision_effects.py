"""Difference-in-differences estimates of each threshold revision's effect on Saudi hiring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import percentage_point_change
from quotawatch.functions.quota import exact_percent
from quotawatch.operators.rebanding import with_effective_revision
from quotawatch.operators.snapshots import company_month_window
from quotawatch.sources.scratch import materialize


def estimate_effects(
    snapshots: DataFrame, revisions: DataFrame, window_months: int
) -> DataFrame:
    """Return one row per revision with its estimated effect on the companies it applied to.

    A company's change is its mean Saudi percentage over ``window_months`` months from the effective
    month, minus its mean over the same number of months before. ``effect_pp`` is the mean change of
    the treated companies minus that of the controls: companies with the same size label for which
    no revision took effect in that period. ``effect_saudi_staff`` is the same effect in headcount.
    The standard error assumes independent companies, so it ignores sector-wide shocks. ``overlaps``
    flags that another revision affected the treated companies in the same period.

    Estimates are null and company counts are 0 if a revision cannot be evaluated: it was superseded
    before taking effect, lacks snapshots before or after, or has no control group.
    """
    cells = materialize(
        _with_exposure(
            _aggregate_changes_by_cell(snapshots, window_months),
            revisions,
            window_months,
        )
    )
    stratum_keys = [F.col("snapshot_month"), F.struct("size_cat").alias("size")]
    treated = (
        cells.dropna(subset="revision_id")
        .groupBy("revision_id", *stratum_keys)
        .agg(
            _moments().alias("governed"),
            F.sum("staff").alias("staff"),
            F.sum("staff_change").alias("staff_change"),
            F.max("floor_change_pp").alias("floor_change_pp"),
            F.bool_or("overlaps").alias("overlaps"),
        )
    )
    untreated = cells.filter(F.col("revision_id").isNull() & ~F.col("overlaps"))
    controls = untreated.groupBy(*stratum_keys).agg(_moments().alias("control"))

    weight = F.col("governed.companies").cast("double")
    baseline = F.col("control.mean")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    stratum_variance = F.col("governed.variance_of_mean") + F.col(
        "control.variance_of_mean"
    )
    # Variance cannot be estimated from a single treated company, so use that of its controls.
    fallback_variance = F.col("control.variance_of_mean") * (
        F.col("control.companies") + 1
    )
    variance = F.sum(weight * weight * F.coalesce(stratum_variance, fallback_variance))
    effects = (
        treated.join(controls, ["snapshot_month", "size"])
        .groupBy("revision_id")
        .agg(
            weighted_mean(F.col("floor_change_pp")).alias("floor_change_pp"),
            F.sum("governed.companies").alias("num_governed"),
            F.sum("control.companies").alias("num_controls"),
            weighted_mean(F.col("governed.mean")).alias("governed_change_pp"),
            weighted_mean(baseline).alias("control_change_pp"),
            weighted_mean(F.col("governed.mean") - baseline).alias("effect_pp"),
            (F.sqrt(variance) / F.sum(weight)).alias("std_error_pp"),
            (F.sum(F.col("staff_change") - F.col("staff") * baseline) / 100).alias(
                "effect_saudi_staff"
            ),
            F.bool_or("overlaps").alias("overlaps"),
        )
    )
    return (
        revisions.select("revision_id", "sector_id", "size_cat", "effective_month")
        .join(effects, "revision_id", "left")
        .fillna(0, ["num_governed", "num_controls"])
    )


def _aggregate_changes_by_cell(snapshots: DataFrame, window_months: int) -> DataFrame:
    """Aggregate pre/post changes by sector, size and month, so later steps run on small data."""
    window = company_month_window()
    post_mean = F.avg(exact_percent()).over(window.rangeBetween(0, window_months - 1))
    pre_mean = F.avg(exact_percent()).over(window.rangeBetween(-window_months, -1))
    change = F.col("change")
    headcount = F.col("total_headcount").cast("double")
    return (
        snapshots.withColumn("change", post_mean - pre_mean)
        .dropna(subset="change")
        .groupBy("sector_id", "size_cat", "snapshot_month")
        .agg(
            F.max("green_threshold").alias("green_threshold"),
            F.count("*").alias("companies"),
            F.sum(change).alias("change"),
            F.sum(change * change).alias("squared_change"),
            F.sum(headcount).alias("staff"),
            F.sum(headcount * change).alias("staff_change"),
        )
    )


def _with_exposure(
    cells: DataFrame, revisions: DataFrame, window_months: int
) -> DataFrame:
    """Add the revision that takes effect in each cell's month, and flag others in its window."""
    month = F.col("snapshot_month")
    offset = F.col("offset")
    revision = F.col("revision")
    offset_month = F.add_months(month, offset)
    exploded = cells.withColumn(
        "offset", F.explode(F.sequence(F.lit(-window_months), F.lit(window_months - 1)))
    )
    takes_effect = revision["effective_month"].eqNullSafe(offset_month)
    new_revision = F.when(takes_effect & (offset == 0), revision["revision_id"])

    def floor_at(target_offset: int) -> Column:
        floor = F.coalesce(revision["green_threshold"], "green_threshold")
        return F.max(F.when(offset == target_offset, floor))

    return (
        with_effective_revision(exploded, revisions, offset_month)
        .groupBy(cells.columns)
        .agg(
            F.max(new_revision).alias("revision_id"),
            F.bool_or(takes_effect & ~offset.isin(0, -window_months)).alias("overlaps"),
            percentage_point_change(floor_at(-1), floor_at(0)).alias("floor_change_pp"),
        )
    )


def _moments() -> Column:
    """Aggregate cells into a struct of company count, mean change and variance of that mean."""
    num_companies = F.sum("companies")
    mean = F.sum("change") / num_companies
    variance = F.greatest(
        F.sum("squared_change") / num_companies - mean * mean, F.lit(0.0)
    )
    return F.struct(
        num_companies.alias("companies"),
        mean.alias("mean"),
        F.try_divide(variance, num_companies - 1).alias("variance_of_mean"),
    )
