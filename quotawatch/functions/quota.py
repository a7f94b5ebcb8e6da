"""Quota business rules: Saudi shares, bands, thresholds and size classes.

By default, the expressions read the standard columns: ``total_headcount``, ``saudi_headcount``,
``band`` and the three ``*_threshold`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import (
    BASIS_POINTS_PER_UNIT,
    to_basis_points,
    rounded_ratio,
    scaled_ceil,
)

# Bands ordered from best to worst. A band's rank is its 1-based position.
BANDS = ("Platinum", "High Green", "Green", "Yellow", "Red")
PLATINUM, HIGH_GREEN, GREEN, YELLOW, RED = BANDS

# Minimum Saudi share for Platinum, regardless of sector.
PLATINUM_FLOOR = 0.40

# Columns holding a sector's minimum shares for High Green, Green and Yellow.
THRESHOLDS = ("high_green_threshold", "green_threshold", "yellow_threshold")

# Size labels and the minimum headcounts for Medium and Large.
SIZES = ("Small", "Medium", "Large")
MEDIUM_MIN_HEADCOUNT = 50
LARGE_MIN_HEADCOUNT = 500


def saudi_ratio() -> Column:
    """Return the unrounded fraction of Saudi staff."""
    return F.try_divide("saudi_headcount", "total_headcount")


def exact_percent() -> Column:
    """Return the unrounded percentage of Saudi staff. Equal ratios produce identical doubles."""
    return F.try_divide(F.col("saudi_headcount") * 100.0, "total_headcount")


def saudi_share() -> Column:
    """Return the fraction of Saudi staff as stored, rounded to four decimal places."""
    return (
        rounded_ratio(
            F.col("saudi_headcount"), F.col("total_headcount"), BASIS_POINTS_PER_UNIT
        )
        / BASIS_POINTS_PER_UNIT
    )


def band_floors(
    thresholds: Column | None = None, platinum: float = PLATINUM_FLOOR
) -> list[Column]:
    """Return the minimum share for each band from Platinum to Yellow.

    Sector values come from the ``thresholds`` struct if given, otherwise from the row's columns.
    """
    sector_floors = [
        F.col(name) if thresholds is None else thresholds[name] for name in THRESHOLDS
    ]
    return [F.lit(platinum), *sector_floors]


def classify_band(
    ratio: Column, thresholds: Column | None = None, platinum: float = PLATINUM_FLOOR
) -> Column:
    """Return the best band whose threshold ``ratio`` meets; null if ratio or thresholds are null.

    Pass the unrounded ratio: a share that rounds up to the Green threshold is still Yellow.
    Platinum is checked first, so a sector threshold above it has no effect.
    """
    floors = band_floors(thresholds, platinum)
    band = F.when(ratio.isNull() | floors[-1].isNull(), None)
    for name, floor in zip(BANDS, floors):
        band = band.when(ratio >= floor, name)
    return band.otherwise(RED)


def band_rank(band: Column | str = "band") -> Column:
    """Map a band to its rank, from 1 (Platinum) to 5 (Red). Unknown labels map to null."""
    ranks = F.sequence(F.lit(1), F.lit(len(BANDS)).cast("bigint"))
    return F.map_from_arrays(F.lit(list(BANDS)), ranks)[_to_column(band)]


def band_from_rank(rank: Column) -> Column:
    """Map a rank to its band name."""
    return F.get(F.lit(list(BANDS)), rank - 1)


def is_compliant(band: Column | str = "band") -> Column:
    """Return whether the band is Green or better."""
    return _to_column(band).isin(PLATINUM, HIGH_GREEN, GREEN)


def is_below_green(band: Column | str = "band") -> Column:
    """Return whether the band is Yellow or Red."""
    return _to_column(band).isin(YELLOW, RED)


def compliance_status(band: Column | str = "band") -> Column:
    """``Compliant`` from Green up; ``Non-Compliant`` for anything else, a missing band too."""
    return F.when(is_compliant(band), "Compliant").otherwise("Non-Compliant")


def current_band_floor() -> Column:
    """Return the minimum share for the row's band, or 0 for Red, which has no minimum."""
    return F.get(F.array(*band_floors(), F.lit(0.0)), band_rank() - 1)


def compliance_floor() -> Column:
    """Return the lower of the Green and Platinum thresholds."""
    return F.least("green_threshold", F.lit(PLATINUM_FLOOR))


def required_saudi_headcount(threshold: Column | str = "green_threshold") -> Column:
    """Return the minimum Saudi headcount that meets ``threshold`` at the row's total headcount."""
    return scaled_ceil(
        F.col("total_headcount"),
        to_basis_points(_to_column(threshold)),
        BASIS_POINTS_PER_UNIT,
    )


def saudi_shortfall(threshold: Column | str = "green_threshold") -> Column:
    """Return how many more Saudi staff are needed to meet ``threshold``, at a fixed total."""
    return F.greatest(
        required_saudi_headcount(threshold) - F.col("saudi_headcount"), F.lit(0)
    )


def measured_size() -> Column:
    """Derive the size label from the row's total headcount."""
    small, medium, large = SIZES
    total = F.col("total_headcount")
    return (
        F.when(total < MEDIUM_MIN_HEADCOUNT, small)
        .when(total < LARGE_MIN_HEADCOUNT, medium)
        .otherwise(large)
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
