"""Exact arithmetic on non-negative integers.

About one share in ten falls exactly on a rounding boundary, where floating-point error changes the
result: ``100 * 0.07`` is slightly above 7, so its ceiling is 8. These expressions therefore use
integer arithmetic and convert to double only in the last step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS_PER_UNIT = 10_000
_LONG_MAX = 2**63 - 1


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Compute ``scale * numerator / denominator``, rounded half up to an integer.

    Returns null if the denominator is zero. Slower decimal arithmetic is used only for operands
    that would overflow 64 bits.
    """

    def divide_half_up(dividend: Column, divisor: Column) -> Column:
        return div(dividend * (2 * scale) + divisor, divisor * 2)

    would_overflow = F.greatest(numerator, denominator) > _LONG_MAX // (2 * scale + 1)
    decimal_result = divide_half_up(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    long_result = divide_half_up(numerator, denominator)
    return (
        F.when(denominator == 0, None)
        .when(would_overflow, decimal_result)
        .otherwise(long_result)
    )


def percent(part: Column, total: Column, decimal_places: int) -> Column:
    """Compute ``100 * part / total``, rounded to ``decimal_places``."""
    return rounded_ratio(part, total, 100 * 10**decimal_places) / 10**decimal_places


def scaled_floor(
    value: Column, multiplier: Column | int, divisor: Column | int
) -> Column:
    """Compute ``floor(value * multiplier / divisor)`` without overflowing on the product.

    ``multiplier`` and ``divisor`` must be small.
    """
    return div(value, divisor) * multiplier + div(value % divisor * multiplier, divisor)


def scaled_ceil(
    value: Column, multiplier: Column | int, divisor: Column | int
) -> Column:
    """Compute ``ceil(value * multiplier / divisor)`` without overflowing on the product.

    ``multiplier`` and ``divisor`` must be small.
    """
    return div(value, divisor) * multiplier + div(
        value % divisor * multiplier + (divisor - 1), divisor
    )


def to_basis_points(fraction: Column) -> Column:
    """Convert a fraction with up to four decimal places to integer basis points."""
    return F.rint(fraction * BASIS_POINTS_PER_UNIT).cast("bigint")


def to_display_percent(fraction: Column) -> Column:
    """Convert a four-decimal fraction to the one-decimal percentage shown in reports."""
    return div(to_basis_points(fraction) + 5, 10) / 10


def percentage_point_change(earlier: Column, later: Column) -> Column:
    """Compute the change between two four-decimal fractions, in percentage points."""
    return (to_basis_points(later) - to_basis_points(earlier)) / 100
