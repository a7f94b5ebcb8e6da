"""A small synthetic input dataset that is dense with edge cases."""

import random
from datetime import date, datetime, timedelta

from quotawatch.functions.months import shift_month
from tests.support import write_inputs

SECTORS = [
    (1, "Ordinary", "A", 0.06, 0.10, 0.18),
    (2, "Ordinary", "B", 0.04, 0.07, 0.1625),
    (3, "No floors", "C", 0.0, 0.0, 0.11),
    (4, "Above Platinum", "D", 0.31, 0.44, 0.56),
    (5, 'Narrow, "very"', "E", 0.27, 0.28, 0.28),
    (6, "Out of order", "F", 0.25, 0.30, 0.20),
    (7, "All or nothing", "G", 0.05, 1.0, 1.0),
    (-8, "", "H", 0.1125, 0.1735, 0.2665),
    (9, "Unused", "I", 0.1, 0.2, 0.3),
]

# Edge-case strings for normalization, quoting and escaping.
NAMES = [
    None,
    "",
    "  ",
    "Café Nord",
    "café  nord ",
    "CAFÉ\tNORD",
    "Cafe Nord",
    'Quote " and, comma',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "#hash",
    "شركة النور",
    "null",
    "x" * 3000,
]
CITIES = [None, "", "Harbour", "Harbour", "Harbour", "harbour ", "Oasis"]
SIZES = [None, "Small", "Small", "Medium", "Large", "small", "Giant"]
MONTHS = [shift_month(date(2022, 9, 1), offset) for offset in range(18)]

# Upload field values, many of them deliberately malformed.
NUMBERS = [
    "0",
    "007",
    "12",
    " 40\t",
    "-1",
    "+5",
    "2.5",
    "",
    "٣",
    "9" * 18,
    "9" * 19,
    "3\n",
]
DATES = [
    "2024-01-01",
    "2024-01-31",
    " 2023-12-05",
    "2024-02-29",
    "2023-02-29",
    "2024-1-1",
]
DATES += ["0000-01-01", "1500-03-09", "9999-12-31", "2024-01-01 00:00", "01/01/2024"]


def write_edge_case_inputs(directory, seed=7):
    rng = random.Random(seed)
    ids = [-(2**63), -3, 0, *range(1, 110), 2**63 - 1]
    return write_inputs(
        directory,
        sectors=SECTORS,
        companies=[(company_id, *_random_attributes(rng)) for company_id in ids],
        headcounts=_filings(rng, [*ids[:-6], ids[-1], 500, 501, None]),
        headcount_uploads=_generate_uploads(rng),
        company_updates=_generate_updates(rng, [*ids[:50], *[7] * 25, 500, 502, None]),
        threshold_revisions=_generate_revisions(rng),
        company_owners=_generate_owners(rng),
    )


def _random_attributes(rng):
    sector_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -8, 99, None])
    return rng.choice(NAMES), rng.choice(CITIES), sector_id, rng.choice(SIZES)


def _random_timestamp(rng, month):
    """Return a random timestamp biased towards cutoffs, ties, half-hour gaps and DST changes."""
    start = datetime.combine(shift_month(month, 1), datetime.min.time())
    day = start + timedelta(
        days=rng.choice([-3, 0, 0, 4, 4, 5, 15, 30, 31, 60, 90, 200])
    )
    day = rng.choice([day] * 9 + [datetime(2023, 3, 12, 2), datetime(2023, 11, 5, 1)])
    return day + timedelta(
        seconds=rng.choice([0, 0, -1, -1800, 1800, 1800.000001, 3600, 40000])
    )


def _filings(rng, company_ids):
    rows = []
    for company_id in company_ids:
        base_total = rng.choice(
            [1, 3, 10, 22, 49, 50, 100, 100, 499, 500, 800, 2000, 25001, 10**15]
        )
        base_share = rng.choice([0, 0.06, 0.1, 0.2, 0.28, 0.4])
        noise = rng.choice([0, 0.01, 0.05])
        skip_rate = rng.choice([0, 0, 0.15, 0.6])
        for month in MONTHS:
            for attempt in range(
                0 if rng.random() < skip_rate else rng.choice([1, 1, 1, 2, 4])
            ):
                total = (
                    base_total
                    if not noise
                    else rng.choice([base_total] * 6 + [base_total + 1, base_total * 3])
                )
                share = max(0, base_share + noise * rng.randint(-2, 2))
                values = [company_id, month, total, round(total * share)]
                if (attempt or skip_rate) and rng.random() < 0.15:
                    corruptions = [
                        (1, None),
                        (1, month.replace(day=15)),
                        (2, None),
                        (2, 0),
                        (2, -4),
                    ]
                    position, invalid_value = rng.choice(
                        [*corruptions, (3, None), (3, -1), (3, total + 1)]
                    )
                    values[position] = invalid_value
                rows.append(
                    (
                        *values,
                        _random_timestamp(rng, month),
                        rng.choice([None, None, "note"]),
                    )
                )
    rows.append((1, MONTHS[0], None, -1, datetime(2022, 10, 2), None))
    rows.append((1, date(2021, 5, 9), 5, 1, datetime(2022, 10, 2), None))
    # Year-end corrections that leave a falling share just above, or exactly on, a floor or margin.
    for company_id in company_ids[10:50]:
        december_saudi = rng.choice([600, 700, 799, 800, 1000, 1199, 2800, 4000, 4200])
        for month, saudi in [
            (date(2023, 11, 1), december_saudi + 1),
            (date(2023, 12, 1), december_saudi),
        ]:
            rows.append((company_id, month, 10_000, saudi, datetime(2024, 9, 1), None))
    return _assign_ids_with_duplicates(rng, rows)


def _generate_updates(rng, company_ids):
    attribute_options = {
        company_id: [_random_attributes(rng), _random_attributes(rng)]
        for company_id in company_ids
    }
    rows = []
    for _ in range(400):
        company_id = rng.choice(company_ids)
        operation = rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None])
        nulls = (None,) * 4
        values = (
            nulls
            if operation == "delete"
            else rng.choice([*attribute_options[company_id] * 4, nulls])
        )
        rows.append(
            (
                company_id,
                *values,
                operation,
                _random_timestamp(rng, rng.choice(MONTHS[::3])),
            )
        )
    return _assign_ids_with_duplicates(rng, rows)


def _assign_ids_with_duplicates(rng, rows):
    rng.shuffle(rows)
    rows_with_ids = [(index - 20, *row) for index, row in enumerate(rows)]
    rows_with_ids += rng.choices(rows_with_ids, k=len(rows) // 8)
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_uploads(rng):
    lines = [
        None,
        "",
        " \t",
        "\n",
        ",",
        ",,,",
        "company_id",
        " company_id ,x",
        "Company_ID,a,b,c",
    ]
    lines += [
        "1;2024-01-01;5;2",
        "1,2024-01-01,5",
        '"1",2024-01-01,5,2',
        "1,2024-01-01,5,2\r",
    ]
    for _ in range(500):
        fields = [
            rng.choice([str(rng.randint(0, 20))] * 8 + ["500", rng.choice(NUMBERS)]),
            rng.choice(DATES[:4] * 3 + DATES),
            rng.choice(["100"] * 24 + NUMBERS),
            rng.choice([str(rng.randint(0, 45))] * 24 + NUMBERS),
        ]
        lines.append(",".join(fields + rng.choice([[], [], ["surplus", ""]])))
    rows = [(index, f"bureau{index % 3}.csv", line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _generate_revisions(rng):
    rows = []
    for revision_id in range(60):
        floors = sorted(
            rng.choice([0, 0.05, 0.0625, 0.1, 0.2, 0.3, 0.45]) for _ in range(3)
        )
        month = rng.choice(MONTHS[::4] + [date(2023, 6, 15), date(2030, 1, 1)])
        size = rng.choice([None, None, "Small", "Large", "small"])
        rows.append((revision_id, rng.choice([1, 1, 2, 5, 99]), size, month, *floors))
    return rows


def _generate_owners(rng):
    owners = {company_id: company_id + 1 for company_id in range(1, 40)}
    owners |= {40: 700, 700: 701, 41: 41, 42: None, 43: 42}
    owners |= {50: 51, 51: 50, 0: 55, 55: 56, 56: 57, 57: 702, 702: 56, -3: 0}
    owners |= {company_id: rng.randint(1, 109) for company_id in range(60, 100)}
    return list(owners.items())
