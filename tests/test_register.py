"""Test register history and employer deduplication. All names and typos are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from quotawatch.plans import register
from quotawatch.statements import get_job_sql
from tests.support import (
    DEC,
    assert_same_table,
    company,
    make_filing,
    reference_connected_components,
    run_sql,
    sorted_rows,
    write_inputs,
)


def day(offset):
    return datetime(2023, 1, 1) + timedelta(days=offset)


def upsert(update_id, company_row, changed_at):
    return update_id, *company_row, "upsert", changed_at


def delete(update_id, company_id, changed_at):
    return update_id, company_id, None, None, None, None, "delete", changed_at


def test_history_tracks_update_delete_and_reinsert(spark, tmp_path):
    original = company(1)
    relocated = company(1, city="Oasis")
    updates = [
        upsert(1, original, day(1)),
        delete(2, 1, day(2)),
        upsert(3, relocated, day(2)),
        delete(4, 1, day(3)),
        delete(5, 1, day(4)),
        upsert(6, relocated, day(5)),
        delete(7, 2, day(1)),
    ]
    data_dir = write_inputs(
        tmp_path, companies=[original], company_updates=updates[::-1] * 2
    )
    history = register.build_company_history(spark, data_dir)
    assert sorted_rows(
        history, "company_id", "version_no", "city", "valid_from", "valid_to"
    ) == [
        (1, 1, "Harbour", None, day(2)),
        (1, 2, "Oasis", day(2), day(3)),
        (1, 3, "Oasis", day(5), None),
    ]


@pytest.mark.parametrize("chance_of_change", [0.02, 0.5])
def test_history_of_companies_spanning_many_partitions(
    spark, tmp_path, configure, chance_of_change
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng, updates = random.Random(4), []
    for company_id, num_updates in enumerate([3, 250, 1, 0, 20, 150, 2]):
        city = None
        for offset in range(num_updates):
            if rng.random() < chance_of_change:
                city = rng.choice([None, "Harbour", "Oasis"])
            if city:
                updates.append(
                    upsert(len(updates), company(company_id, city=city), day(offset))
                )
            else:
                updates.append(delete(len(updates), company_id, day(offset)))
    data_dir = write_inputs(
        tmp_path, companies=map(company, range(4)), company_updates=updates
    )
    job = register.build_company_history
    assert_same_table(
        job(spark, data_dir).toArrow(), run_sql(data_dir, get_job_sql(job))
    )


def match_employers(spark, base_dir, companies, updates=(), **options):
    data_dir = write_inputs(base_dir, companies=companies, company_updates=updates)
    matched = register.match_duplicate_employers(spark, data_dir, **options).toPandas()
    assert matched.company_id.is_unique
    assert (matched.is_duplicate == (matched.company_id != matched.employer_id)).all()
    assert (
        matched.matched_by.notna() == matched.employer_id.duplicated(keep=False)
    ).all()
    return matched.set_index("company_id").to_dict()


def test_employer_matching_rules(spark, tmp_path):
    long_name = "Amber Kitchens " * 130
    # Each case is (name, city, sector ID, expected employer ID after deduplication).
    cases = [
        ("Café Marlow & Sons", "Harbour", 1, 0),
        ("CAFE  MARLOW, SONS", " harbour", 2, 0),
        ("Cafe Marlw & Sons", "Harbour", 3, 0),
        ("Cafe Malrow & Sons", "Harbour", None, 0),
        ("Cafe Marlow & Sons", "Oasis", 1, 4),
        ("Cafe Barlow & Sons", "Harbour", 1, 0),
        ("Cafe Marlon & Sons", "Harbour", 7, 6),
        ("Dune Depot, Branch 2", "Harbour", 1, 7),
        ("Dune Depot, Branch 3", "Harbour", 1, 8),
        ("Dune Depot, Branch 23", "Harbour", 1, 9),
        ("Tor", "Harbour", 1, 10),
        ("Tour", "Harbour", 1, 10),
        (" ", "Harbour", 1, 12),
        (" ", "Harbour", 1, 13),
        ("Nowhere Trading", None, 1, 14),
        ("Nowhere Trading", None, 1, 15),
        (long_name + "East", "Harbour", 1, 16),
        (long_name + "Est", "Harbour", 2, 16),
        (long_name + "North", "Harbour", 1, 18),
    ]
    companies = [
        company(i, sector, name, city)
        for i, (name, city, sector, _) in enumerate(cases)
    ]
    matched = match_employers(spark, tmp_path, companies)
    assert matched["employer_id"] == {i: case[3] for i, case in enumerate(cases)}


def test_rename_links_companies_matching_old_and_new_names(spark, tmp_path):
    companies = [
        company(1, name="Old Mill Works"),
        company(2, name="Old Mil Works"),
        company(4),
    ]
    updates = [
        upsert(1, company(2, name="New Dawn Makers"), day(1)),
        upsert(2, company(3, name="New Dawn Makers"), day(2)),
        (3, *company(4, name="New Dawn Makers"), "draft", day(3)),
        delete(4, 5, day(4)),
    ]
    matched = match_employers(spark, tmp_path, companies, updates)
    assert matched["employer_id"] == {1: 1, 2: 1, 3: 1, 4: 4}
    assert matched["matched_by"] == {1: "typo", 2: "same name", 3: "same name", 4: None}


def test_typo_in_short_name_scores_low_and_is_filtered_by_min_score(spark, tmp_path):
    names = ["Tor", "Tour", "Dune Depot", "Dune Dpeot", "Mill", "MILL"]
    companies = [company(i, name=name) for i, name in enumerate(names)]
    scores = match_employers(spark, tmp_path, companies)["match_score"]
    assert [scores[i] for i in range(6)] == [0.75, 0.75, 0.9, 0.9, 1, 1]
    employer_ids = match_employers(spark, tmp_path, companies, min_score=0.9)[
        "employer_id"
    ]
    assert [employer_ids[i] for i in range(6)] == [0, 1, 2, 2, 4, 4]


def test_duplicates_are_consolidated_only_when_filings_agree(spark, tmp_path):
    cases = [
        ("Old Mill Works", 0, 0),
        ("Old Mil Works", 100, 10),
        ("OLD MILL WORKS", 98, 10),
        ("Dune Depot", 1334, 20),
        ("Dune Depot", 8, 4),
        ("Amber Kitchens", 100, 10),
        ("Amber Kitchens", 98, 9),
        ("Silent Traders", 7, 0),
    ]
    data_dir = write_inputs(
        tmp_path,
        companies=[company(i, name=case[0]) for i, case in enumerate(cases)],
        headcounts=[make_filing(i, DEC, *case[1:]) for i, case in enumerate(cases)] * 2,
    )
    assert sorted_rows(register.consolidate_employers(spark, data_dir)) == [
        (0, 2, 1, 100, 10, "Green", 98, False),
        (3, 1, 3, 1334, 20, "Red", 0, True),
        (3, 1, 4, 8, 4, "Platinum", 0, True),
        (5, 1, 5, 100, 10, "Green", 0, True),
        (5, 1, 6, 98, 9, "Yellow", 0, True),
        (7, 1, 7, 7, 0, "Red", 0, False),
    ]


def is_fuzzy_match(left, right):
    (_, a, city_a, sector_a, _), (_, b, city_b, sector_b, _) = left, right
    a, b = sorted((a, b), key=len)
    if city_a != city_b:
        return False
    splits = [(b[:i], b[i], b[i + 1 :]) for i in range(len(b))]
    variants = {head + tail for head, _, tail in splits}
    variants |= {head + tail[:1] + char + tail[1:] for head, char, tail in splits}
    is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a in variants or (
        is_substitution and sector_a is not None and sector_a == sector_b
    )


def test_matching_agrees_with_brute_force(spark, tmp_path):
    rng = random.Random(5)
    names = ["".join(rng.choices("abc", k=rng.randint(7, 9))) for _ in range(700)]
    names += ["aaaabbbb"] * 300
    names += ["".join(rng.choices("defghijk", k=rng.randint(1, 4))) for _ in range(120)]
    companies = [
        company(i, rng.choice([1, 2, None]), name, rng.choice("xy"))
        for i, name in enumerate(names)
    ]
    edges = [
        (a[0], b[0]) for a, b in combinations(companies, 2) if is_fuzzy_match(a, b)
    ]
    expected = reference_connected_components(range(len(names)), edges)
    assert 300 < len(set(expected.values())) < 680
    assert match_employers(spark, tmp_path, companies)["employer_id"] == expected
