"""Job tests on small synthetic datasets, with hand-computed expected values."""

from datetime import date, datetime

import pytest
from pytest import approx

from quotawatch.plans import (
    audits,
    benchmarks,
    gaps,
    loading,
    publishing,
    quality,
    register,
    trends,
)
from tests.support import (
    CONSTRUCTION,
    DEC,
    JAN,
    NOV,
    OCT,
    RETAIL,
    SECTORS,
    SEP,
    TECHNOLOGY,
    company,
    make_filing,
    sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Inputs with December Saudi shares of 5, 5, 10 and 20% (construction) and 25 and 50% (retail).

    Yellow, Green and High Green start at 6, 10 and 18% in construction; 20, 30 and 40% in retail.
    """
    companies = [
        company(1, size="Medium"),
        company(2, size="Medium", city=None),
        company(3, size="medium"),
        company(4, size=None),
        company(5, RETAIL, city=None),
        company(6, RETAIL),
        company(7, sector_id=99),
    ]
    dec_counts = [
        (100, 5),
        (200, 10),
        (400, 40),
        (800, 160),
        (40, 10),
        (40, 20),
        (10, 1),
    ]
    filings = [make_filing(n, DEC, *counts) for n, counts in enumerate(dec_counts, 1)]
    filings += [
        filings[0],
        make_filing(4, NOV, 500, 150),
        make_filing(4, JAN, 499, 0),
        make_filing(1, NOV, 0, 0),
    ]
    owners = [(1, 4), (2, 1), (5, 6), (6, 5), (3, 3)]
    data_dir = tmp_path_factory.mktemp("town")
    return write_inputs(
        data_dir, companies=companies, headcounts=filings, company_owners=owners
    )


def approx_rows(rows):
    return [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_load_summary(spark, town):
    assert sorted_rows(loading.load_summary(spark, town)) == [
        ("companies", 7, 7),
        ("monthly_snapshots", 11, 8),
        ("sectors", 9, 9),
    ]


def test_report_pack(spark, town):
    counts = dict(
        sorted_rows(publishing.run_report_pack(spark, town), "report_id", "row_count")
    )
    assert counts == {
        **{"1a": 6, "1b": 2, "1c": 5},
        **{"2a": 6, "2b": 5, "2c": 2},
        **{"3a": 3, "3b": 1, "3c": 2},
        **{"4a": 2, "4b": 2, "4c": 2},
        **{"5a": 3, "5b": 8, "5c": 1, "5d": 6},
    }


def test_gap_concentration_breaks_ties_by_id(spark, tmp_path):
    filings = [
        make_filing(1, DEC, 41, 3),
        make_filing(2, DEC, 60, 0),
        make_filing(3, DEC, 20, 0),
    ]
    data_dir = write_inputs(
        tmp_path, companies=map(company, range(5)), headcounts=filings
    )
    assert sorted_rows(gaps.gap_concentration(spark, data_dir)) == [
        (1, 2, 2, 8, 80.0),
        (2, 6, 1, 6, 60.0),
        (3, 2, 3, 10, 100.0),
    ]


def test_threshold_sensitivity(spark, town):
    scenarios_df = gaps.threshold_sensitivity(spark, town)
    assert scenarios_df.count() == 22
    assert sorted_rows(scenarios_df.filter("shift_pp IN (-5, 0, 1)")) == [
        (CONSTRUCTION, -5, 4, 0, 0),
        (CONSTRUCTION, 0, 4, 2, 5 + 10),
        (CONSTRUCTION, 1, 4, 3, 6 + 12 + 4),
        (RETAIL, -5, 2, 0, 0),
        (RETAIL, 0, 2, 1, 2),
        (RETAIL, 1, 2, 1, 3),
    ]


def test_group_hire_gap_aggregates_ownership_chains_and_cycles(spark, town):
    assert sorted_rows(gaps.group_hire_gap(spark, town)) == [
        (4, 3, 1100, 175, 15, 0),
        (5, 2, 80, 30, 2, 0),
    ]


def test_peer_benchmark_with_ties_and_even_sized_groups(spark, town):
    assert sorted_rows(benchmarks.peer_benchmark(spark, town)) == approx_rows(
        [
            (1, CONSTRUCTION, 5.0, 4, 10.0, 7.5, 3, 0.0),
            (2, CONSTRUCTION, 5.0, 4, 10.0, 7.5, 3, 0.0),
            (3, CONSTRUCTION, 10.0, 4, 10.0, 7.5, 2, 50.0),
            (4, CONSTRUCTION, 20.0, 4, 10.0, 7.5, 1, 75.0),
            (5, RETAIL, 25.0, 2, 37.5, 37.5, 2, 0.0),
            (6, RETAIL, 50.0, 2, 37.5, 37.5, 1, 50.0),
        ]
    )


def test_employer_extremes_break_ties_by_lowest_id_in_both_rankings(spark, town):
    extremes_df = benchmarks.employer_extremes_by_sector(spark, town, places=3)
    ranked_rows = sorted_rows(
        extremes_df, "sector_id", "list_name", "place", "company_id"
    )
    assert [row[-1] for row in ranked_rows] == [4, 3, 2] + [1, 2, 3] + [5, 6] + [5, 6]


def test_variance_explained_treats_null_and_case_variants_as_separate_groups(
    spark, town
):
    def variance_explained(*sums_and_sizes):
        # The six shares sum to 115 percentage points, and their squares sum to 3,675.
        return (sum(s * s / n for s, n in sums_and_sizes) - 115**2 / 6) / (
            3675 - 115**2 / 6
        )

    assert sorted_rows(benchmarks.sector_vs_size_effect(spark, town)) == approx_rows(
        [
            ("city", 6, 2, variance_explained((85, 4), (30, 2))),
            ("sector_id", 6, 2, variance_explained((40, 4), (75, 2))),
            ("size_cat", 6, 4, variance_explained((10, 2), (10, 1), (20, 1), (75, 2))),
        ]
    )


def test_size_share_correlation_requires_three_companies(spark, town):
    # Mean-centered log2 headcounts are -1.5, -0.5, 0.5 and 1.5; shares are -5, -5, 0 and 10 pp.
    assert sorted_rows(benchmarks.size_share_correlation(spark, town)) == approx_rows(
        [(CONSTRUCTION, 4, 25 / (5 * 150) ** 0.5, 5.0), (RETAIL, 2, None, None)]
    )


def test_cube_distinguishes_null_city_from_subtotal(spark, town):
    cube_df = benchmarks.compliance_cube(spark, town).filter(
        f"snapshot_month = '{DEC}'"
    )
    level_counts = sorted_rows(cube_df.groupBy("subtotal_level").count())
    assert level_counts == list(enumerate([6, 4, 6, 2, 4, 2, 4, 1]))
    by_city_df = cube_df.filter("subtotal_level IN (3, 7)").drop(
        "snapshot_month", "sector_id", "size_cat"
    )
    assert sorted_rows(by_city_df) == approx_rows(
        [
            (3, None, 2, 0, 240, 20, 2000 / 240),
            (3, "Harbour", 4, 3, 1340, 225, 22500 / 1340),
            (7, None, 6, 3, 1580, 245, 24500 / 1580),
        ]
    )


def test_size_label_audit(spark, town):
    assert sorted_rows(audits.size_label_audit(spark, town)) == [
        (3, "medium", "Medium", 400, 1),
        (4, None, "Large", 800, 2),
    ]


def test_watchlist_requires_declining_share_and_margin_under_two_points(
    spark, tmp_path
):
    saudi_counts = [
        (1300, 1199),
        (1300, 1200),
        (1100, 1100),
        (700, 590),
        (5000, 4000),
        (None, 1000),
    ]
    filings = [
        make_filing(n, month, 10_000, saudi)
        for n, monthly_counts in enumerate(saudi_counts)
        for month, saudi in zip((NOV, DEC), monthly_counts)
    ]
    data_dir = write_inputs(
        tmp_path, companies=map(company, range(6)), headcounts=filings
    )
    assert sorted_rows(gaps.downgrade_watchlist(spark, data_dir)) == approx_rows(
        [
            (0, "Green", 11.99, 10.0, 1.99, -1.01),
            (4, "Platinum", 40.0, 40.0, 0.0, -10.0),
        ]
    )


@pytest.fixture(scope="module")
def autumn(tmp_path_factory):
    """Two construction companies, one missing November, and two others with sparse histories."""
    shares = {
        1: {SEP: 7, OCT: 11, DEC: 12},
        2: {SEP: 7, OCT: 7, NOV: 7},
        3: {date(2022, 12, 1): 30, DEC: 12},
        4: {OCT: 1, DEC: 2},
    }
    return write_inputs(
        tmp_path_factory.mktemp("autumn"),
        companies=[company(1), company(2), company(3, RETAIL), company(4, TECHNOLOGY)],
        headcounts=[
            make_filing(n, month, 100, shares[n][month])
            for n in shares
            for month in shares[n]
        ],
    )


def test_trend_lines_preserve_gaps_for_missing_months(spark, autumn):
    # Centered sums of squares: 14/3 for months -3, -2 and 0; 14 for shares. Cross-product sum: 7.
    assert sorted_rows(trends.company_trend_lines(spark, autumn)) == approx_rows(
        [(1, 3, 1.5, 12.5, 0.75), (2, 3, 0.0, 7.0, None)]
    )


def test_transition_matrix_counts_only_consecutive_months(spark, autumn):
    assert sorted_rows(trends.band_transition_matrix(spark, autumn)) == approx_rows(
        [
            (CONSTRUCTION, "Yellow", "Green", 1, 1 / 3),
            (CONSTRUCTION, "Yellow", "Yellow", 2, 2 / 3),
        ]
    )


def test_sector_trend_compares_calendar_months_and_ranks_ties_equally(spark, autumn):
    assert sorted_rows(trends.sector_monthly_trend(spark, autumn)) == [
        (CONSTRUCTION, SEP, 200, 14, 7.0, None, None, 1),
        (CONSTRUCTION, OCT, 200, 18, 9.0, 2.0, None, 1),
        (CONSTRUCTION, NOV, 100, 7, 7.0, -2.0, None, 1),
        (CONSTRUCTION, DEC, 100, 12, 12.0, 5.0, None, 1),
        (RETAIL, date(2022, 12, 1), 100, 30, 30.0, None, None, 1),
        (RETAIL, DEC, 100, 12, 12.0, None, -18.0, 1),
        (TECHNOLOGY, OCT, 100, 1, 1.0, None, None, 2),
        (TECHNOLOGY, DEC, 100, 2, 2.0, None, None, 3),
    ]


def test_restatement_audit_compares_first_and_last_valid_filings(spark, tmp_path):
    versions = {1: [7, 50, 10], 2: [20, 12], 3: [None, 5], 4: [0, 6], 5: [9, 9]}
    filings = [
        make_filing(n, DEC, 100, saudi, datetime(2024, 1, day))
        for n in versions
        for day, saudi in enumerate(versions[n], 1)
    ]
    data_dir = write_inputs(
        tmp_path, companies=map(company, versions), headcounts=filings * 2
    )
    assert sorted_rows(audits.restatement_audit(spark, data_dir)) == [
        (DEC, 5, 4, 2, 1, 1, 3 - 8 + 6)
    ]


def test_classification_includes_filings_without_band(spark, tmp_path):
    cases = [
        (1, 100_001, 10_000),
        (1, 800, 57),
        (1, 5, 2),
        (1, 5, 6),
        (2, 4, 1),
        (None, 4, 1),
    ]
    filings = [make_filing(n, date(2023, 12, 9), *counts) for n, *counts in cases]
    data_dir = write_inputs(
        tmp_path, companies=[company(1), company(2, 99)], headcounts=filings * 2
    )
    assert [
        row[3:] for row in sorted_rows(quality.classify_filings(spark, data_dir))
    ] == [
        (0.1, "Yellow", 4, "Non-Compliant"),
        (0.0713, "Yellow", 4, "Non-Compliant"),
        (0.4, "Platinum", 1, "Compliant"),
        (None, None, None, "Non-Compliant"),
        (0.25, None, None, "Non-Compliant"),
        (0.25, None, None, "Non-Compliant"),
    ]


def test_name_matching_normalizes_case_whitespace_and_unicode_but_not_accents(
    spark, tmp_path
):
    entries = [
        ("Caf\u00e9 Sol", "Oasis"),
        (" CAFE\u0301\t\nsol ", "oasis "),
        ("Cafe Sol", "Oasis"),
    ]
    entries += [("Caf\u00e9 Sol", "Harbour"), *[(" ", "Oasis"), ("Tor", None)] * 2]
    companies = [company(n, n, name, city) for n, (name, city) in enumerate(entries)]
    data_dir = write_inputs(tmp_path, companies=companies)
    assert sorted_rows(register.namesake_companies(spark, data_dir)) == [
        (0, 0, 2),
        (1, 0, 2),
    ]


def test_validate_tables_counts_violations_for_all_rules(spark, tmp_path):
    valid_filing = make_filing(1, DEC, 10, 1)
    filed_at = datetime(2024, 1, 2)
    filings = [valid_filing] * 3 + [
        make_filing(None, DEC, 10, None),
        make_filing(None, DEC, None, -1),
    ]
    filings += [
        make_filing(9, None, 0, 0, filed_at),
        make_filing(9, None, -1, 0, filed_at),
        make_filing(9, filed_at.date(), 5, 6),
    ]
    companies = [company(1), company(1, 99, size="small"), company(2, 99), (None,) * 5]
    sectors = [SECTORS[0]] * 4 + [(None,) * 6] * 2
    data_dir = write_inputs(
        tmp_path, sectors=sectors, companies=companies, headcounts=filings
    )
    sector_cols = ["sector_id", "sector_name", "sector_code"]
    threshold_cols = [f"{band}_threshold" for band in ("yellow", "green", "high_green")]
    company_cols = ["company_id", "company_name", "city", "sector_id", "size_cat"]
    expected = {
        "sectors": {
            **{f"not_null:{name}": 2 for name in sector_cols + threshold_cols},
            "unique:sector_id": 3,
        },
        "companies": {
            **{f"not_null:{name}": 1 for name in company_cols},
            "unique:company_id": 1,
            "domain:size_cat": 1,
            "foreign_key:sector_id": 2,
        },
        "headcounts": {
            "not_null:company_id": 2,
            "not_null:snapshot_month": 2,
            "not_null:total_headcount": 1,
            "not_null:saudi_headcount": 1,
            "unique:filing_id": 2,
            "unique_grain": 2,
            "foreign_key:company_id": 3,
            "first_of_month": 1,
            "total_positive": 2,
            "saudi_range": 2,
        },
    }
    assert sorted_rows(quality.validate_tables(spark, data_dir)) == sorted(
        (table, *rule_count)
        for table, counts in expected.items()
        for rule_count in counts.items()
    )
