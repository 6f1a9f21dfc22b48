"""A small retail dataset dominated by edge cases. All names and records are synthetic.

The feeds are skewed by a hot customer id, a hot order id and a large set of exact duplicates.
Timestamps tie, amounts fall on half cents, and some CSV lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

_WHITESPACE_PADDING = [""] * 4 + [
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1f",
]
_CUSTOMER_IDS = ["7", "007", "7a", "7A", "0", "abc", "é1", *map(str, range(8, 60))]
_NAMES = [
    *(
        "Guest",
        "GUEST",
        "guests",
        "Ana Roka",
        "ana  roka",
        "Ana Roko",
        "Ana Rok",
        "Ana Orka",
    ),
    *(
        'Lum "Bo" Tesk',
        "Tesk, Lum",
        "Tesk\\Lum\\",
        "Two\nLines",
        "Two\r\nLines",
        "Жуко",
        "Жука",
    ),
    *(
        "Cart 🛒",
        "Cart 🛍",
        "Cart ｶ",
        "#1",
        "x",
        "y",
        "note " * 300 + "a",
        "note " * 300 + "b",
    ),
]
_COUNTRIES = ["us", "US", "Us", "de", "DE", "UK", "gb", "NA", "n/a", "españa"]
_AMOUNTS = [
    *(
        "10",
        "10.00",
        "20",
        "25.05",
        "50",
        "0.125",
        "0.135",
        "0.05",
        "45.455",
        "200",
        "33.3333",
    ),
    *(
        "10",
        "20",
        "30",
        "0",
        "-5",
        "-40.005",
        "+.5",
        "5.",
        "1.2e2",
        "0.00005",
        "150000",
    ),
    *("n/a", "NaN", "12,00", "7d", "1e14"),
]
_CURRENCIES = ["USD", "USD", "usd", "EUR", "EUR", "eur", "GBP", "GBP", "JPY", "$"]
_STATUSES = [
    "PAID",
    "PAID",
    "paid",
    "Paid",
    "FAILED",
    "failed",
    "REFUNDED",
    "PENDING",
    "payed",
]
_DATE_FORMATS = [
    "{y}-{m:02}-{d:02}",
    "{y}/{m}/{d}",
    "{d:02}-{m:02}-{y}",
    "{d}/{m}/{y}",
    "{m}/{d}/{y}",
]
_EDGE_CASE_DATES = [
    "31-04-2025",
    "2025-02-29",
    "1/2/25",
    "2025-01-05 10:00",
    "1970-01-01",
    "2052-6-1",
]
# Two of these days are daylight saving time transitions in the test session's time zone.
_HIGH_VOLUME_DAYS = [
    *(datetime(2024, 1, 1), datetime(2024, 3, 10), datetime(2024, 11, 3)),
    *(datetime(2025, 9, 30), datetime(2025, 12, 1), datetime(2025, 12, 31)),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)

    def dirty_value(values: list[str]) -> str | None:
        if rng.random() < 0.06:
            return rng.choice([None, "", " \t"])
        return (
            rng.choice(_WHITESPACE_PADDING)
            + rng.choice(values)
            + rng.choice(_WHITESPACE_PADDING)
        )

    def skewed_key(hot_key: str, values: list[str]) -> str | None:
        return dirty_value([hot_key] if rng.random() < 1 / 3 else values)

    def arrival_time() -> datetime:
        random_day = datetime(2024, 1, 1) + timedelta(days=rng.randrange(731))
        day = rng.choice(_HIGH_VOLUME_DAYS) if rng.random() < 0.4 else random_day
        return day + timedelta(
            minutes=15 * rng.randrange(16), seconds=rng.choice([0, 0, 1])
        )

    order_ids = [str(number) for number in range(100, 400)]

    def generate_customer() -> tuple:
        name = dirty_value(
            _NAMES if rng.random() < 0.7 else [f"Buyer {rng.randrange(200)}"]
        )
        return (
            skewed_key("7", _CUSTOMER_IDS),
            name,
            dirty_value(_COUNTRIES),
            arrival_time(),
        )

    def generate_order() -> tuple:
        ts = arrival_time()
        date_strings = [
            fmt.format(y=ts.year, m=ts.month, d=ts.day) for fmt in _DATE_FORMATS
        ]
        order_date = dirty_value(
            date_strings if rng.random() < 0.93 else _EDGE_CASE_DATES
        )
        order_id = dirty_value(["100"] if rng.random() < 0.1 else order_ids)
        return (
            order_id,
            skewed_key("7", _CUSTOMER_IDS),
            order_date,
            dirty_value(_AMOUNTS),
            dirty_value(_CURRENCIES),
            ts,
        )

    def generate_payment() -> tuple:
        ids = dirty_value([f"P{rng.randrange(500)}"]), skewed_key("100", order_ids)
        return (
            *ids,
            dirty_value(_AMOUNTS),
            dirty_value(_CURRENCIES),
            dirty_value(_STATUSES),
            arrival_time(),
        )

    customers = [generate_customer() for _ in range(170)] + [
        ("99", "No Country", None, arrival_time())
    ]
    orders = [generate_order() for _ in range(500)] + [
        ("900", "99", "2025-1-1", "5", "EUR", arrival_time())
    ]
    orders += [("901", "8", "2025-3-3", "19.99", "EUR", datetime(2025, 3, 3))] * 60
    payments = [generate_payment() for _ in range(800)]
    payments += [("P-again", "101", "1.05", "GBP", "PAID", datetime(2025, 3, 4))] * 200
    line_numbers = rng.sample(range(-50, 10**6), len(customers))
    rates = [Decimal("1.050505"), Decimal("0.007"), Decimal(0), None] * 15
    quotes = [
        (quote_id, arrival_time().date(), dirty_value(["EUR", "gbp", "JPY"]), rate)
        for quote_id, rate in enumerate(rates)
    ]
    return {
        "raw_customers": [
            (line_no, *row) for line_no, row in zip(line_numbers, customers)
        ],
        "raw_orders": rng.sample(orders, len(orders)),
        "raw_payments": rng.sample(payments, len(payments)),
        "rate_quotes": [row for row in quotes if row[1] > date(2024, 1, 1)],
        "csv_lines": _generate_csv_lines(rng, customers, orders, payments),
    }


def _generate_csv_lines(
    rng: random.Random, customers: list, orders: list, payments: list
) -> list[tuple]:
    def format_field(value: str | None) -> str:
        value = (value or "").replace("\r", "").replace("\n", " ")
        needs_quotes = '"' in value or "," in value or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def maybe_corrupt(line: str, header: str) -> str:
        corrupt_lines = [
            "",
            " ",
            header,
            line + ",extra",
            line + ",",
            '"' + line,
            line + '"x',
            line[:3],
        ]
        return rng.choice(corrupt_lines) if rng.random() < 0.15 else line

    feeds = {
        "customers": ("customer_id,name,country", customers),
        "orders": ("order_id,customer_id,order_date,amount,currency", orders),
        "payments": ("payment_id,order_id,paid_amount,currency,status", payments),
    }
    lines_by_path = {"notes.txt": ["anything", "a,b"], "orders/blank.csv": ["", ""]}
    for feed, (standard_header, rows) in feeds.items():
        columns = standard_header.split(",")
        layouts = {
            "a": columns,
            "B": columns[::-1],
            "10": ["channel", *columns, columns[0]],
            "9": columns,
            "short": columns[:-1],
        }
        for index, (file_name, layout) in enumerate(layouts.items()):
            header = ",".join(map(format_field, layout))
            records = (
                dict(zip(columns, row), channel="web")
                for row in rows[index :: len(layouts)]
            )
            lines = [
                ",".join(format_field(record[name]) for name in layout)
                for record in records
            ]
            header_lines = (
                ["", "\N{BYTE ORDER MARK}" + header] if index % 2 else [header]
            )
            lines_by_path[f"{feed}/{file_name}.csv"] = header_lines + [
                maybe_corrupt(line, header) for line in lines
            ]
        lines_by_path[f"{feed}/only header.csv"] = [standard_header]
        lines_by_path[f"{feed}/misquoted.csv"] = ['"' + standard_header, "1,2,3"]
    return [
        (path, line_no, text)
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]
