"""Generate small, low-cardinality source tables covering combinations of nulls, ties and duplicates.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from datetime import date, datetime, timedelta
from random import Random

from fareledger.sources.csv import CUSTOMERS_CSV, SALES_CSV
from tests.support import APPROVED, CANCELED, PENDING, Sale, make_sale

SKEWED_CUSTOMER_ID = 7

_DAYS = [
    None,
    date(1970, 1, 1),
    date(2042, 3, 15),
    date(2024, 12, 31),
    *(date(2023, 1, 3) + timedelta(days=45 * step) for step in range(16)),
    *(
        date(2023, 12, 25) + timedelta(days=days)
        for days in (0, 6, 7, 14, 15, 27, 28, 66)
    ),
]
_PLACES = [None, "", " ", "Não Informado"]
_PLACES += ["São Luís", "SAO  LUIS ", "Rio, Norte", "Ávila", "Zé", "Mar"]
_STATUSES = [*[APPROVED] * 7, *[CANCELED] * 3, PENDING, "sale_approved", None]
_AGES = [None, None, -1, 0, 17, 18, 29, 30, 39, 40, 49, 50, 60, 61, 999]
_FEED_START = datetime(2025, 3, 8, 22)

_ID_TEXTS = [
    "1",
    "2",
    "3",
    "7",
    "+7",
    "007",
    "-0",
    '"3"',
    "",
    "3.0",
    "N/D",
    " 3",
    "9" * 19,
]
_DAY_TEXTS = [
    "2024-02-29",
    "2024-05-01",
    "2023-12-31",
    "",
    "2023-02-29",
    "01/05/2024",
    "2024-5-1",
]
_PLACE_TEXTS = [
    "Mar",
    '"Rio, Norte"',
    "Rio, Norte",
    '" "',
    '""',
    "",
    " São Luís",
    '"C:\\"',
    "#1",
]


def random_sale(rng, customers=40):
    day = rng.choice(_DAYS)
    return Sale(
        rng.choice([None, *range(1, 300, rng.choice([1, 7]))]),
        rng.choice([None, *[SKEWED_CUSTOMER_ID] * (customers // 2), *range(customers)]),
        rng.choice([None, "A", "a", "A ", "007", "É", "B", "C"]),
        day,
        rng.choice([None, "2024-01", *[day and f"{day:%m/%Y}"] * 8]),
        rng.choice([None, "BACK", *["OUT"] * 4]),
        rng.choice([*_PLACES, *["Mar"] * 5]),
        rng.choice(_STATUSES),
    )


def _random_customer(rng):
    day = rng.choice(_DAYS)
    customer_id = rng.choice([None, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, *range(45)])
    return customer_id, day, day and f"{day:%m/%Y}", rng.choice(_AGES)


def random_feed(rng, records):
    """Generate feed rows with frequent timestamp ties and late arrivals, duplicating 10% of records."""
    offsets = [0, 1, 1800.5, 3600, 3600.5, 3601, 4.5 * 3600, 5 * 3600, 26 * 3600]
    versions = [
        (_FEED_START + timedelta(seconds=rng.choice(offsets)), r) for r in records
    ]
    versions += rng.sample(versions, len(versions) // 10)
    rng.shuffle(versions)
    return [
        (
            delivery_id,
            recorded_at + timedelta(hours=rng.choice([0, 0, 0, 7, 8, 30, 90])),
            recorded_at,
            *record,
        )
        for delivery_id, (recorded_at, record) in enumerate(versions, start=1)
    ]


def _random_csv_lines(rng, layout, field_choices):
    def generate_line():
        fields = [rng.choice(values) for values in field_choices]
        malformed_lines = [
            "",
            "  ",
            "\t",
            layout.header_line,
            ",".join(fields[:2]),
            ",".join([*fields, "x"]),
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else ",".join(fields)

    files = {
        "plain.csv": [layout.header_line, *(generate_line() for _ in range(120))],
        "sem cabeçalho+100%.csv": ["5", *(generate_line() for _ in range(40))],
        "tidy.csv": [
            layout.header_line,
            ",".join(values[0] for values in field_choices),
        ],
        "_only_header.csv": [layout.header_line],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def build_tables(seed=1):
    """Return rows for all six source tables, keyed by table name."""
    rng = Random(seed)
    sales = [random_sale(rng) for _ in range(500)]
    sales += [random_sale(rng)._replace(customer_id=100 + i // 2) for i in range(200)]
    sales += rng.sample(sales, 30)
    sales += [make_sale(5, SKEWED_CUSTOMER_ID, "B", "2024-01-08", to="Mar")] * 40
    sales += [
        make_sale(400 + i, SKEWED_CUSTOMER_ID, "B", "2024-01-09", CANCELED, "Mar")
        for i in range(9)
    ] * 5
    rng.shuffle(sales)
    sale_fields = [
        _ID_TEXTS,
        _ID_TEXTS,
        ["A", "007", ""],
        _DAY_TEXTS,
        ["02/2024", "2024-02"],
    ]
    sale_fields += [
        ["OUT", "OUT", ""],
        _PLACE_TEXTS,
        [APPROVED, APPROVED, CANCELED, ""],
    ]
    age_texts = ["30", "61", "", "17.5", "40 anos", "2147483648"]
    return {
        "ticket_sales": sales,
        "buyers": [_random_customer(rng) for _ in range(75)],
        "ticket_feed": random_feed(rng, [random_sale(rng) for _ in range(200)]),
        "buyer_feed": random_feed(rng, [_random_customer(rng) for _ in range(120)]),
        "ticket_csv_lines": _random_csv_lines(rng, SALES_CSV, sale_fields),
        "buyer_csv_lines": _random_csv_lines(
            rng, CUSTOMERS_CSV, [_ID_TEXTS, _DAY_TEXTS, ["02/2024", ""], age_texts]
        ),
    }
