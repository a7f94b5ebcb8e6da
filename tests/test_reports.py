"""Test the standard reports: hand-computed cases, sort order and cross-report reconciliation."""

from datetime import date, datetime

import pytest

from quotawatch.functions.quota import BANDS
from quotawatch.plans import preparation, reports
from tests.support import (
    CONSTRUCTION,
    DEC,
    FINANCE,
    HEALTHCARE,
    JAN,
    JUN,
    MANUFACTURING,
    NARROW,
    NOV,
    OCT,
    PAVING,
    RETAIL,
    company,
    make_filing,
    collect_rows,
    sorted_rows,
    write_inputs,
)

# Inputs: sector, total and Saudi headcount. Expected: stored share, reported %, band, hire gap.
ONE_MONTH_CASES = [
    (CONSTRUCTION, 100, 40, 0.4, 40.0, "Platinum", None),
    (CONSTRUCTION, 100, 18, 0.18, 18.0, "High Green", None),
    (CONSTRUCTION, 100, 10, 0.1, 10.0, "Green", None),
    (CONSTRUCTION, 100, 6, 0.06, 6.0, "Yellow", 4),
    (CONSTRUCTION, 100, 0, 0.0, 0.0, "Red", 10),
    # Platinum takes precedence, so High Green is unreachable in these two sectors.
    (FINANCE, 100, 42, 0.42, 42.0, "Platinum", None),
    (RETAIL, 100, 39, 0.39, 39.0, "Green", None),
    # Rounds to the Green threshold, but the exact share is just below it.
    (CONSTRUCTION, 25001, 2500, 0.1, 10.0, "Yellow", 1),
    # Rounding ties at four decimal places and at one, and a share that is rounded up twice.
    (CONSTRUCTION, 800, 57, 0.0713, 7.1, "Yellow", 23),
    (CONSTRUCTION, 2000, 143, 0.0715, 7.2, "Yellow", 57),
    (CONSTRUCTION, 22, 1, 0.0455, 4.6, "Red", 2),
    # In binary floating point, 100 * 0.07 is greater than 7.
    (PAVING, 100, 5, 0.05, 5.0, "Yellow", 2),
    (CONSTRUCTION, 758, 48, 0.0633, 6.3, "Yellow", 28),
    (CONSTRUCTION, 1042, 85, 0.0816, 8.2, "Yellow", 20),
    (MANUFACTURING, 1169, 98, 0.0838, 8.4, "Yellow", 19),
    (HEALTHCARE, 50, 3, 0.06, 6.0, "Red", 5),
]

# Inputs: sector, November and December Saudi headcount (of 1,000). Expected: band, change, flag.
TWO_MONTH_CASES = [
    (CONSTRUCTION, 80, 65, "Yellow", -1.5, "At risk: near Red"),
    (CONSTRUCTION, 120, 101, "Green", -1.9, "Stable"),
    (NARROW, 120, 105, "Green", -1.5, "At risk: near Yellow"),
    # Both are exactly one point above the threshold, so floating-point error decides the flag.
    (MANUFACTURING, 80, 60, "Yellow", -2.0, "At risk: near Red"),
    (CONSTRUCTION, 80, 70, "Yellow", -1.0, "Stable"),
    (CONSTRUCTION, 50, 40, "Red", -1.0, "Stable"),
]


def write_one_month_inputs(base_dir, cases):
    return write_inputs(
        base_dir,
        companies=[company(i, case[0]) for i, case in enumerate(cases)],
        headcounts=[make_filing(i, DEC, *case[1:3]) for i, case in enumerate(cases)],
    )


def test_share_band_and_hire_gap(spark, tmp_path):
    data_dir = write_one_month_inputs(tmp_path, ONE_MONTH_CASES)
    cases = list(enumerate(ONE_MONTH_CASES))
    shares = sorted_rows(
        preparation.derive_saudi_pct(spark, data_dir), "company_id", "saudi_pct"
    )
    assert shares == [(i, case[3]) for i, case in cases]
    bands = sorted_rows(
        reports.company_bands(spark, data_dir), "company_id", "saudi_pct", "band"
    )
    assert bands == [(i, *case[4:6]) for i, case in cases]
    gaps = sorted_rows(reports.hire_gap(spark, data_dir), "company_id", "hire_gap")
    assert gaps == [(i, case[6]) for i, case in cases if case[6]]


def test_platinum_threshold_is_configurable(spark, tmp_path):
    data_dir = write_one_month_inputs(
        tmp_path, [(FINANCE, 100, 42), (FINANCE, 100, 47), (FINANCE, 100, 50)]
    )
    classified = preparation.classify_bands(spark, data_dir, platinum=0.5).orderBy(
        "company_id"
    )
    assert collect_rows(classified, "band") == [
        ("Green",),
        ("High Green",),
        ("Platinum",),
    ]


def test_downgrade_flags(spark, tmp_path):
    cases = [*TWO_MONTH_CASES, (CONSTRUCTION, 65, 65), (CONSTRUCTION, 61, 62)]
    data_dir = write_inputs(
        tmp_path,
        companies=[company(i, case[0]) for i, case in enumerate(cases)],
        headcounts=[
            make_filing(i, month, 1000, saudi)
            for i, case in enumerate(cases)
            for month, saudi in zip((NOV, DEC), case[1:3])
        ],
    )
    risks = reports.downgrade_risk(spark, data_dir)
    assert sorted_rows(
        risks, "company_id", "cur_band", "mom_change_pp", "risk_flag"
    ) == [(i, *case[3:]) for i, case in enumerate(TWO_MONTH_CASES)]


def test_rounded_percentages_need_not_sum_to_100(spark, tmp_path):
    saudi_counts = [40] * 4 + [18] * 3 + [10] * 5 + [6] * 5 + [0]
    data_dir = write_one_month_inputs(
        tmp_path, [(CONSTRUCTION, 100, count) for count in saudi_counts]
    )
    assert collect_rows(reports.band_distribution(spark, data_dir)) == list(
        zip(BANDS, [4, 3, 5, 5, 1], [22.2, 16.7, 27.8, 27.8, 5.6])
    )
    assert sorted_rows(reports.compliance_summary(spark, data_dir)) == [
        ("Compliant", 12, 66.7),
        ("Non-Compliant", 6, 33.3),
    ]


def test_unweighted_and_weighted_mean_shares_differ(spark, tmp_path):
    data_dir = write_one_month_inputs(
        tmp_path, [(CONSTRUCTION, 10, 5), (CONSTRUCTION, 1000, 100)]
    )
    assert collect_rows(reports.sector_benchmark(spark, data_dir)) == [
        ("Construction", 2, 30.0, 10.0, 50.0)
    ]
    workforce = reports.workforce_by_sector(spark, data_dir)
    assert collect_rows(workforce) == [("Construction", 1010, 105, 905, 10.4)]
    assert collect_rows(reports.sector_noncompliance(spark, data_dir)) == []
    assert collect_rows(reports.sector_compliance_rate(spark, data_dir)) == [
        ("Construction", 2, 2, 100.0)
    ]


def test_largest_employers_breaks_ties_by_lowest_id(spark, tmp_path):
    data_dir = write_one_month_inputs(
        tmp_path, [(CONSTRUCTION, total, 0) for total in (5, 5, 9, 8, 7, 6)]
    )
    assert collect_rows(reports.largest_employers(spark, data_dir), "company_id") == [
        (i,) for i in (2, 3, 4, 5, 0)
    ]


def test_keeps_latest_valid_filing(spark, tmp_path):
    noon = datetime(2024, 1, 3, 12)
    later = datetime(2024, 2, 1)
    latest_valid = make_filing(1, DEC, 100, 12, noon, filing_id=7)
    data_dir = write_inputs(
        tmp_path,
        companies=[company(1)],
        headcounts=[
            latest_valid,
            make_filing(1, DEC, 100, 11, noon, filing_id=6),
            make_filing(1, DEC, 100, 10, datetime(2024, 1, 2), filing_id=9),
            make_filing(1, DEC, 100, 101, later),
            make_filing(1, date(2023, 12, 2), 100, 50, later),
            latest_valid,
        ],
    )
    assert collect_rows(
        reports.headcount_snapshot(spark, data_dir), "saudi_headcount"
    ) == [(12,)]


def test_histories_with_gaps_ties_and_duplicate_names(spark, tmp_path):
    histories = {1: {JAN: 12, JUN: 2, OCT: 12, DEC: 11}, 2: {NOV: 7}}
    data_dir = write_inputs(
        tmp_path,
        companies=[company(1, name="Twin"), company(2, name="Twin")],
        headcounts=[
            make_filing(i, m, 100, saudi)
            for i in histories
            for m, saudi in histories[i].items()
        ],
    )
    assert collect_rows(reports.downgrade_risk(spark, data_dir)) == []
    assert collect_rows(reports.band_movement(spark, data_dir), "band_movement") == [
        ("Unchanged",)
    ]
    assert collect_rows(
        reports.band_movement(spark, data_dir, JUN, OCT), "band_movement"
    ) == [("Improved",)]
    assert collect_rows(
        reports.company_mom_change(spark, data_dir), "company_id", "mom_change_pp"
    ) == [
        (1, None),
        (1, -10.0),
        (1, 10.0),
        (2, None),
        (1, -1.0),
    ]
    assert collect_rows(reports.best_worst_month(spark, data_dir)) == [
        (1, "Twin", JAN, 12.0, JUN, 2.0),
        (2, "Twin", NOV, 7.0, NOV, 7.0),
    ]


def by_name(row):
    return row.company_name is not None, row.company_name


@pytest.mark.parametrize(
    "report, sort_key",
    [
        (reports.headcount_snapshot, lambda row: -row.total_headcount),
        (reports.workforce_by_city, lambda row: -row.total_workers),
        (reports.company_bands, lambda row: BANDS.index(row.band)),
        (reports.sector_benchmark, lambda row: -row.avg_saudi_pct),
        (reports.hire_gap, lambda row: -row.hire_gap),
        (reports.downgrade_risk, lambda row: row.mom_change_pp),
        (reports.workforce_by_sector, lambda row: -row.sector_saudi_pct),
        (reports.sector_noncompliance, lambda row: -row.non_compliant_appearances),
        (reports.sector_compliance_rate, lambda row: -row.compliance_rate_pct),
        (reports.monthly_trend, lambda row: row.snapshot_month),
        (reports.company_mom_change, lambda row: (by_name(row), row.snapshot_month)),
        (reports.band_movement, lambda row: (row.band_movement, by_name(row))),
        (reports.best_worst_month, by_name),
    ],
)
def test_row_order(spark, awkward_dir, report, sort_key):
    keys = [sort_key(row) for row in report(spark, awkward_dir).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


def test_totals_reconcile_across_reports(spark, sample_dir):
    def run_report(report):
        return report(spark, sample_dir).toPandas()

    companies = run_report(reports.headcount_snapshot)
    trend = run_report(reports.monthly_trend)
    assert (
        companies.total_headcount.sum()
        == run_report(reports.workforce_by_city).total_workers.sum()
        == run_report(reports.workforce_by_sector).total_workers.sum()
        == trend.set_index("snapshot_month").total_workers[DEC]
    )
    assert run_report(reports.band_distribution).num_companies.sum() == len(companies)
    assert run_report(reports.compliance_summary).num_companies.sum() == len(companies)
    sectors = run_report(reports.sector_compliance_rate).merge(
        run_report(reports.sector_noncompliance), "left"
    )
    non_compliant_months = sectors.non_compliant_appearances.fillna(0)
    assert (
        sectors.compliant_months + non_compliant_months == sectors.total_observations
    ).all()
