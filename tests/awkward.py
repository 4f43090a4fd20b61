"""Small input tables that cover edge cases. The malformed text is synthetic test data."""

import random
from datetime import date, datetime, timedelta

from tests.builders import calendar_rows, date_id

_EDGE_CASE_LABELS = [
    *(
        "Run",
        "RUN",
        " run ",
        "A_B",
        "A",
        "B",
        "UNKNOWN",
        "Épée",
        "ÉPÉE",
        'say "hi", \\',
        "a/b=c%",
    ),
    *("two\nlines", "two\r\nlines\r", "\ttab", "😀", "long " * 90, "", "  ", None),
]
_EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "-0.00",
        "1.005",
        "-1.005",
        ".5",
        "5.",
        "+3.20",
        " 7.10\t",
        "8.00\n",
        "1995E-2",
        "1e2",
        "2500000.00",
    ),
    *(
        "",
        " ",
        None,
        "n/a",
        "12,50",
        "NaN",
        "Infinity",
        "1_0",
        "٣",
        "\x001",
        "1e17",
        "99999999999999999",
        '"5"',
    ),
]
_EDGE_CASE_UNITS = [
    "0",
    "+2",
    " 3 ",
    "007",
    "2147483647",
    "-2147483648",
    "2147483648",
    "2.5",
    "3.0",
    "1e1",
    "",
    None,
    "x",
]
_HEADER = "saleId,netSales,salesUnits,storeId,dateId,productId"
_HEADER_VARIANTS = [
    *[_HEADER] * 4,
    "\N{ZERO WIDTH NO-BREAK SPACE}" + _HEADER.upper(),
    '"productId","dateId",storeId,salesUnits,netSales,"saleId"',
    _HEADER + ',"a, ""remark"""',
    *(_HEADER + ",SALEID", " " + _HEADER, '"' + _HEADER, "saleId,netSales", ""),
]
_EDGE_CASE_CSV_LINES = [
    *(
        "1,9.99,1,10,5,001",
        '2," 1.50 ",-1,,5,"0""1"',
        '"3","1,5","x","","a,b",""',
        "4,1e1,2,10,5,001,note",
    ),
    *(
        ",,,,,",
        "",
        " ",
        "5,1.00",
        '6,1"0,1,10,5,001',
        '7,"1.00"x,1,10,5,001',
        '8,1.00,1,10,5,"001',
        "9,1,1,1,1,a\rb",
    ),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables. Sales are skewed: one store and one product each account for a third."""
    rng = random.Random(seed)
    calendar = _generate_calendar(rng)
    products = [(f"{n:03}", *_random_labels(rng, 3)) for n in range(30)] + [
        ("", "A", "B", "A"),
        (" 001", "A_B", "A", None),
    ]
    products[1:3] = [("001", "A_B", "A", "B"), ("002", "A", "B_A", "B")]
    stores = [(str(n), *_random_labels(rng, 2)) for n in range(10, 22)]

    def random_sale_fields() -> tuple:
        units = rng.choice([1, 1, 2, 3, -1])
        return (
            (
                rng.choice(_EDGE_CASE_AMOUNTS)
                if rng.random() < 0.2
                else f"{units * rng.choice([1.25, 10, 10, 10, 12.5, 80]):.2f}"
            ),
            rng.choice(_EDGE_CASE_UNITS) if rng.random() < 0.1 else str(units),
            _random_foreign_key(rng, stores),
            (
                rng.choice([None, "", " 400", "x", "junk"])
                if rng.random() < 0.05
                else rng.choice(calendar)[0]
            ),
            _random_foreign_key(rng, products),
        )

    def random_timestamp(num_steps: int) -> datetime:
        return datetime(2018, 11, 1) + timedelta(hours=12 * rng.randrange(num_steps))

    sales = [
        (str(rng.randrange(4000)), *random_sale_fields(), random_timestamp(2500))
        for _ in range(1500)
    ]
    sales += [
        ("", *random_sale_fields(), random_timestamp(9)),
        ("no number", *random_sale_fields(), random_timestamp(9)),
    ]
    sales += rng.choices(sales, k=80) + [sales[0]] * 150
    amendments = [
        (
            n,
            rng.choice([*sales[:80], ("new",)])[0],
            *random_sale_fields(),
            n % 4 == 0,
            random_timestamp(3),
        )
        for n in range(150)
    ]
    revisions = [
        (
            n,
            f"{rng.randrange(15, 36):03}",
            *_random_labels(rng, 3),
            date(2019, 1, 1) + timedelta(90 * rng.randrange(9)),
        )
        for n in range(70)
    ]
    return {
        "pos_sales": sales,
        "calendar_days": calendar,
        "product_master": products,
        "store_master": [*stores, ("never sells", "Run", "A")],
        "sales_files": [
            (
                n,
                f"file-{rng.randrange(25)}.csv",
                random_timestamp(3),
                _random_csv_text(rng),
            )
            for n in range(-5, 60)
        ],
        "sale_amendments": amendments + rng.choices(amendments, k=10),
        "product_revisions": revisions,
    }


def _generate_calendar(rng: random.Random) -> list[tuple]:
    """Generate the last days of 2018, three years with a missing week, a one-year gap, and a January with invalid rows."""
    missing_week = {date_id(date(2020, 3, day)) for day in range(9, 16)}
    rows = [
        row for row in calendar_rows(2018, 2021)[360:] if row[0] not in missing_week
    ]
    rows += calendar_rows(2023, 2023)[:20]
    rows = [
        (key, rng.choice([day, day.zfill(2), f" {day}"]), year, week)
        for key, day, year, week in rows
    ]
    rows += [
        ("9000", "20", "2023", "?"),
        ("9001", "32", "2023", "1"),
        ("9002", "0", "2023", "1"),
    ]
    rows += [
        ("junk", "1", "2020", "1"),
        ("0", "1.0", "2020", "1"),
        ("-1", "1", "soon", "1"),
    ]
    rng.shuffle(rows)
    return rows


def _random_labels(rng: random.Random, count: int) -> list[str | None]:
    return [
        rng.choice(_EDGE_CASE_LABELS if rng.random() < 0.5 else _EDGE_CASE_LABELS[:3])
        for _ in range(count)
    ]


def _random_foreign_key(rng: random.Random, dimension: list[tuple]) -> str | None:
    return rng.choices(
        [dimension[0][0], rng.choice(dimension)[0], rng.choice([None, "", "1", "035"])],
        [5, 9, 1],
    )[0]


def _random_csv_text(rng: random.Random) -> str:
    lines = [
        rng.choice(_HEADER_VARIANTS),
        *rng.choices(_EDGE_CASE_CSV_LINES, k=rng.randrange(12)),
    ]
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r\n", "\r"])
