"""Tests for company time-series jobs, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from quotawatch.plans import audits, rules, trends
from tests.support import (
    CONSTRUCTION,
    DEC,
    JAN,
    RETAIL,
    company,
    make_filing,
    collect_rows,
    sorted_rows,
    write_inputs,
)


def month(number):
    return date(2023, number, 1)


def history(company_id, *saudi_counts):
    """Build monthly filings from January with a total headcount of 100; None skips a month."""
    monthly_counts = enumerate(saudi_counts, start=1)
    return [
        make_filing(company_id, month(n), 100, saudi)
        for n, saudi in monthly_counts
        if saudi is not None
    ]


@pytest.fixture(scope="module")
def ups_and_downs(tmp_path_factory):
    """One company with bands Green, Yellow, Red, Green, Red, two missing months, then Yellow."""
    filings = history(1, 12, 8, 2, 10, 3, None, None, 7)
    return write_inputs(
        tmp_path_factory.mktemp("ups"), companies=[company(1)], headcounts=filings
    )


def test_missing_month_ends_noncompliance_spell_without_recovery(spark, ups_and_downs):
    assert sorted_rows(trends.noncompliance_spells(spark, ups_and_downs)) == [
        (1, month(2), month(3), 2, 1, True, True),
        (1, month(5), month(5), 1, 1, True, False),
        (1, month(8), month(8), 1, 0, False, False),
    ]
    assert sorted_rows(trends.recovery_curve(spark, ups_and_downs)) == [
        (CONSTRUCTION, 1, 3, 0, 1.0),
        (CONSTRUCTION, 2, 1, 1, 0.0),
    ]


def test_missing_months_are_forward_filled_but_excluded_from_rolling_window(
    spark, ups_and_downs
):
    assert sorted_rows(trends.fill_missing_months(spark, ups_and_downs)) == [
        (1, month(6), month(5), 1, 100, 3, "Red"),
        (1, month(7), month(5), 2, 100, 3, "Red"),
    ]
    august_row = sorted_rows(trends.rolling_band(spark, ups_and_downs))[-1]
    assert august_row == (1, month(8), "Yellow", 4, 5.5, "Red")


def test_scorecard_counts_band_transitions_across_missing_months(spark, ups_and_downs):
    assert collect_rows(trends.company_year_scorecard(spark, ups_and_downs)) == [
        (1, 2023, 6, 0, 0, 2, 2, 2, "Green", "Yellow", 2, 3, "Mixed")
    ]


def test_band_outlook_uses_historical_transitions(spark, ups_and_downs):
    outlook_df = trends.band_outlook(spark, ups_and_downs, month(8), months_ahead=3)
    assert sorted_rows(
        outlook_df.filter("expected_companies > 0").drop("sector_id")
    ) == [
        (1, "Red", 1.0),
        (2, "Green", 1.0),
        (3, "Red", 0.5),
        (3, "Yellow", 0.5),
    ]


def test_decomposition_components_sum_to_overall_change(spark, tmp_path):
    filings = [make_filing(1, JAN, 100, 10), make_filing(2, JAN, 100, 30)]
    filings += [make_filing(1, DEC, 300, 60), make_filing(3, DEC, 100, 40)]
    data_dir = write_inputs(
        tmp_path, companies=map(company, (1, 2, 3)), headcounts=filings
    )
    [(_, *components)] = collect_rows(trends.trend_decomposition(spark, data_dir))
    assert components == pytest.approx([6.25, 3.75, 10.0, -15.0])
    assert sum(components) == pytest.approx(25.0 - 20.0)


def test_point_in_time_trend_excludes_filing_at_cutoff(spark, tmp_path):
    filings = [
        make_filing(1, DEC, 100, 10, datetime(2024, 1, 6)),
        make_filing(1, DEC, 200, 50, datetime(2024, 1, 30, 23, 59, 59)),
    ]
    data_dir = write_inputs(tmp_path, companies=[company(1)], headcounts=filings)
    assert sorted_rows(
        trends.trend_as_known(spark, data_dir, days_after=[5, 15, 30])
    ) == [
        (DEC, 5, 0, 0, 0, None),
        (DEC, 15, 1, 100, 10, 10.0),
        (DEC, 30, 1, 200, 50, 25.0),
    ]


def test_outlier_thresholds_are_inclusive(spark, tmp_path):
    totals = [10, 11, 29, 31, 89, 90]
    filings = [
        make_filing(1, month(n), total, 0) for n, total in enumerate(totals, start=1)
    ]
    data_dir = write_inputs(tmp_path, companies=[company(1)], headcounts=filings)
    assert sorted_rows(audits.headcount_outliers(spark, data_dir)) == [
        (1, month(1), 10, 30.0, "low"),
        (1, month(6), 90, 30.0, "high"),
    ]


def test_band_change_causes_and_job_flows(spark, tmp_path):
    # Every company starts Green, with 11 Saudi and 89 expatriate staff.
    feb_counts = {1: (9, 89), 2: (11, 100), 3: (9, 100), 4: (10, 95), 5: (14, 87)}
    filings = [make_filing(i, month(1), 100, 11) for i in feb_counts]
    filings += [
        make_filing(i, month(2), saudi + expat, saudi)
        for i, (saudi, expat) in feb_counts.items()
    ]
    data_dir = write_inputs(
        tmp_path, companies=map(company, feb_counts), headcounts=filings
    )
    causes = sorted_rows(
        trends.band_change_causes(spark, data_dir), "company_id", "cause"
    )
    assert causes == [(1, "saudi"), (2, "expat"), (3, "either"), (4, "both")]
    assert collect_rows(trends.job_flows(spark, data_dir)) == [
        (CONSTRUCTION, month(2), 5, 3, 5, 28, 2, 2)
    ]


def test_reband_uses_latest_applicable_revision(spark, tmp_path):
    strict_thresholds = (0.2, 0.3, 0.35)
    data_dir = write_inputs(
        tmp_path,
        companies=[company(1, size="Small")],
        headcounts=history(1, *[12] * 5),
        threshold_revisions=[
            (9, CONSTRUCTION, "Small", month(2), *strict_thresholds),
            (2, CONSTRUCTION, None, month(3), *strict_thresholds),
            (3, CONSTRUCTION, "Large", month(4), *strict_thresholds),
            (4, CONSTRUCTION, "Small", month(5), *strict_thresholds),
            (5, CONSTRUCTION, None, month(5), *strict_thresholds),
        ],
    )
    rebanded_df = rules.reband_under_revisions(spark, data_dir)
    assert sorted_rows(rebanded_df, "snapshot_month", "revision_id") == [
        (month(2), 9),
        (month(3), 2),
        (month(4), 2),
        (month(5), 5),
    ]


def test_sector_change_takes_effect_in_same_month(spark, tmp_path):
    def make_sector_update(update_id, sector_id, changed_at):
        return update_id, *company(1, sector_id), "upsert", changed_at

    data_dir = write_inputs(
        tmp_path,
        companies=[company(1)],
        headcounts=history(1, *[12] * 4),
        company_updates=[
            make_sector_update(1, RETAIL, datetime(2023, 2, 28, 23, 59, 59)),
            make_sector_update(2, 99, datetime(2023, 3, 5)),
            make_sector_update(3, CONSTRUCTION, datetime(2023, 4, 1)),
        ],
    )
    assert sorted_rows(rules.reband_by_sector_history(spark, data_dir)) == [
        (1, month(n), CONSTRUCTION, RETAIL, "Green", "Red") for n in (2, 3)
    ]
