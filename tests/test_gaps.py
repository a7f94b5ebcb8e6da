"""Test the closed-form band margins and routes to Green against a brute-force headcount search."""

import pytest

from quotawatch.functions.quota import BANDS
from quotawatch.plans import gaps
from tests.awkward import SECTORS
from tests.support import (
    DEC,
    company,
    make_filing,
    collect_rows,
    sorted_rows,
    write_inputs,
)

# Minimum share for each band in basis points, highest band first.
FLOORS = {
    sector_id: [round(floor * 10_000) for floor in (0.4, high_green, green, yellow, 0)]
    for sector_id, _, _, yellow, green, high_green in SECTORS
}
CASES = [
    (sector_id, total, saudi)
    for sector_id in FLOORS
    for total in (1, 2, 3, 7, 10, 25, 100)
    for saudi in range(total + 1)
]
SEARCH_LIMIT = 3000


@pytest.fixture(scope="module")
def every_case(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("cases"),
        sectors=SECTORS,
        companies=[company(i, case[0]) for i, case in enumerate(CASES)],
        headcounts=[make_filing(i, DEC, *case[1:]) for i, case in enumerate(CASES)],
    )


def meets_floor(floor, total, saudi):
    return saudi * 10_000 >= floor * total


def band(sector_id, total, saudi):
    return next(
        b
        for b, floor in zip(BANDS, FLOORS[sector_id])
        if meets_floor(floor, total, saudi)
    )


def find_min_satisfying(predicate, below=SEARCH_LIMIT):
    return next(filter(predicate, range(below)), None)


def expected_margins(sector_id, total, saudi):
    current_band = band(sector_id, total, saudi)
    min_gain = find_min_satisfying(
        lambda k: band(sector_id, total, saudi + k) != current_band,
        below=total - saudi + 1,
    )
    min_loss = find_min_satisfying(
        lambda k: k > saudi or band(sector_id, total, saudi - k) != current_band
    )
    min_growth = find_min_satisfying(
        lambda k: band(sector_id, total + k, saudi) != current_band
    )
    return (
        current_band,
        min_gain and band(sector_id, total, saudi + min_gain),
        min_gain,
        min_loss - 1,
        min_growth and min_growth - 1,
    )


def expected_routes(sector_id, total, saudi):
    green_floor = FLOORS[sector_id][2]
    return (
        find_min_satisfying(lambda k: meets_floor(green_floor, total, saudi + k)),
        find_min_satisfying(lambda k: meets_floor(green_floor, total + k, saudi + k)),
        find_min_satisfying(
            lambda k: meets_floor(green_floor, total - k, saudi),
            below=min(total, total - saudi + 1),
        ),
    )


def test_band_margins(spark, every_case):
    expected = [(i, *expected_margins(*case)) for i, case in enumerate(CASES)]
    assert sorted_rows(gaps.band_margins(spark, every_case)) == expected


def test_routes_to_green(spark, every_case):
    assert sorted_rows(gaps.routes_to_green(spark, every_case)) == [
        (i, band(*case), *expected_routes(*case))
        for i, case in enumerate(CASES)
        if band(*case) in ("Yellow", "Red")
    ]


def test_hire_budget_fully_funds_smallest_gaps_first(spark, tmp_path):
    gap_by_company = {1: 5, 2: 2, 3: 2, 4: 1, 5: 10}
    data_dir = write_inputs(
        tmp_path,
        companies=[company(i) for i in gap_by_company],
        headcounts=[
            make_filing(i, DEC, 100, 10 - gap) for i, gap in gap_by_company.items()
        ],
    )
    plan = gaps.hire_budget_plan(spark, data_dir, budget_share=0.2).orderBy(
        "hires_spent"
    )
    assert collect_rows(plan, "company_id", "hires_spent", "sector_budget") == [
        (4, 1, 4),
        (2, 3, 4),
    ]
