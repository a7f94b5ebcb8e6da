"""Test the rounding, band, month and text functions against exact Python reference results."""

import math
import random
import unicodedata
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotawatch.functions import arithmetic, months, quota, text
from tests.support import make_df, collect_rows

LONG_MAX = 2**63 - 1


def round_half_up(value):
    return math.floor(value + Fraction(1, 2))


def test_rounded_ratio_is_exact_at_any_magnitude(spark):
    rng = random.Random(1)
    totals = [rng.randint(1, 10 ** rng.randint(1, 18)) for _ in range(3000)]
    pairs = [(rng.randint(0, total), total) for total in totals]
    overflow_limit = LONG_MAX // 20_001
    pairs += [
        (57, 800),
        (overflow_limit, overflow_limit),
        (overflow_limit + 1, overflow_limit + 1),
        (LONG_MAX, LONG_MAX),
        (1, 20_000),
    ]
    result = make_df(spark, pairs, "n BIGINT, d BIGINT").select(
        arithmetic.rounded_ratio(F.col("n"), F.col("d"), 10_000)
    )
    assert collect_rows(result) == [
        (round_half_up(Fraction(10_000 * n, d)),) for n, d in pairs
    ]


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    df = make_df(spark, [(0, 0), (None, 5), (5, None)], "n BIGINT, d BIGINT")
    assert (
        collect_rows(df, arithmetic.percent(F.col("n"), F.col("d"), 1)) == [(None,)] * 3
    )


def test_display_percent_rounds_half_up(spark):
    result = spark.range(10_001).select(
        arithmetic.to_display_percent(F.col("id") / 10_000)
    )
    assert collect_rows(result) == [
        (round_half_up(Fraction(bp, 10)) / 10,) for bp in range(10_001)
    ]


def test_scaling_is_exact_and_does_not_overflow(spark):
    rng = random.Random(2)
    cases = [
        (rng.randint(0, 10 ** rng.randint(1, 18)), rng.randint(0, 10_000))
        for _ in range(999)
    ]
    cases += [(100, 700), (LONG_MAX, 10_000)]
    value, multiplier = F.col("value"), F.col("times")
    result = make_df(spark, cases, "value BIGINT, times BIGINT").select(
        arithmetic.scaled_floor(value, multiplier, 10_000),
        arithmetic.scaled_ceil(value, multiplier, 10_000),
    )
    exact = [Fraction(value * multiplier, 10_000) for value, multiplier in cases]
    assert collect_rows(result) == [(math.floor(x), math.ceil(x)) for x in exact]


def test_unknown_band_has_null_rank_and_is_noncompliant(spark):
    bands_df = make_df(
        spark, [(band,) for band in (*quota.BANDS, "Purple", None)], "band STRING"
    )
    ranked_df = bands_df.select(
        quota.band_rank(), quota.compliance_status(), quota.is_below_green()
    )
    assert collect_rows(ranked_df) == [
        (1, "Compliant", False),
        (2, "Compliant", False),
        (3, "Compliant", False),
        (4, "Non-Compliant", True),
        (5, "Non-Compliant", True),
        (None, "Non-Compliant", False),
        (None, "Non-Compliant", None),
    ]


def test_shift_month_crosses_years():
    assert months.shift_month(date(2023, 12, 1), 1) == date(2024, 1, 1)
    assert months.shift_month(date(2023, 1, 1), -13) == date(2021, 12, 1)


def test_month_literal_requires_first_day_of_month(spark):
    with pytest.raises(ValueError, match="first day"):
        months.month_literal(date(2023, 12, 31))


def test_tidy_matches_python_nfc_normalization(spark):
    samples = ["Café", "CAFÉ", "Ångström", "가", "q̣̇", "ﬁn"]
    result = make_df(spark, [(s,) for s in samples], "s STRING").select(
        text.tidy(F.col("s"))
    )
    assert collect_rows(result) == [
        (unicodedata.normalize("NFC", s).lower(),) for s in samples
    ]


def test_text_normalization(spark):
    samples = [" A \t\r\n B ", "Café & Sons, Ltd.", "a b", " \n", "...", None]
    names_df = make_df(spark, [(s,) for s in samples], "s STRING")
    assert collect_rows(
        names_df, text.tidy(F.col("s")), text.bare_words(F.col("s"))
    ) == [
        ("a b", "a b"),
        ("café & sons, ltd.", "cafe sons ltd"),
        ("a b", "a b"),
        (None, None),
        ("...", None),
        (None, None),
    ]
