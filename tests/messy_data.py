"""Generate a small dataset with frequent invalid values, ties and duplicates.

All data is synthetic, including the names, contact details and malformed CSV lines.
Values are drawn from small pools so that rows often collide on any combination of columns.
"""

import random
from datetime import date, datetime, timedelta

from feedmill.functions.csv import BYTE_ORDER_MARK
from feedmill.sources.feeds import CUSTOMERS, FEEDS, INVENTORY, SALES, Feed
from tests.support import archive_rows

PRODUCTS = [f"PRD-{i}" for i in range(9)] * 2
BUYERS = [f"C{i}" for i in range(6)] * 2
DAYS = [
    date(2024, 6, 30) - timedelta(days_ago)
    for days_ago in (-1, 0, 6, 7, 13, 14, 27, 28, 89, 90, 200)
]
BAD_DATES = [
    None,
    "",
    "02/30/2024",
    "1/7/2024",
    "Jun 3 2024",
    "JUN 03 2024",
    "June 03 2024",
    " 2024-06-03",
    "2024-06-03 00:00:00",
    "2024-06-03\n",
    "0000-00-00",
    "0000-01-01",
    "2034-06-03",
    "9999-12-31",
]
DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%b %d %Y", "%Y/%m/%d")
DATES = [
    day.strftime(date_format) for day in DAYS for date_format in DATE_FORMATS
] + BAD_DATES
INTEGERS = ["0", "0", "1", "1", "2", "3", "+2", "002", " 2\t", "-1", "10", "15", "16"]
BAD_INTEGERS = [None, "", "2 pcs", "2.0", "1e1", "2000000418273", "２"]
PRICES = [
    "4.50",
    "4.5",
    " 4.504",
    "45e-1",
    "1.005",
    "-1.005",
    "0",
    ".5",
    "5.",
    "13.50",
    "45.00",
]
BAD_PRICES = [None, "$4.50", "4,50", "NaN", "1e30", "4.5d"]
INGESTION_TIMES = [
    datetime(2023, 12, 31, 23, 59),
    datetime(2024, 1, 1),
    datetime(2024, 4, 1, 6),
] + [datetime(2024, 7, 1, hour) for hour in (0, 5, 18)]

COLUMN_VALUE_POOLS = {
    SALES: {
        "sale_id": [None] * 9 + [""] + [f"S{i}" for i in range(400)],
        "product_id": PRODUCTS + [None, " ", " prd-1 ", "PRD-1\t", "PRD2", "PRD-404"],
        "customer_id": BUYERS + [None, " ", "c1", "C2 ", "C404"],
        "sale_date": DATES,
        "quantity": ["1"] * 30 + INTEGERS + BAD_INTEGERS,
        "unit_price": ["4.50"] * 15 + PRICES + BAD_PRICES,
        "store_id": ["ST1"] * 5 + ["ST2", "st2", None],
        "notes": [None, None, 'a "big", dented box', "包装", " "],
    },
    INVENTORY: {
        "product_id": PRODUCTS
        + [None, "prd-1", "PRD-2 "]
        + [f"P{i}" for i in range(30)],
        "product_name": [None, "", " Oak Ladle ", 'Rake, 12"', "RAKE L", "Écuelle"],
        "category": [
            None,
            " ",
            " kitchen WARE ",
            "Kitchen  Ware",
            "CAFÉ supplies",
            "do-it",
        ],
        "stock_qty": ["0"] * 5 + INTEGERS + BAD_INTEGERS[:3],
        "reorder_level": ["10", "10", "2", "-1", "auto", None],
        "unit_cost": PRICES + BAD_PRICES[:3],
        "last_updated": DATES,
        "supplier": [
            None,
            "",
            "  ",
            "Unknown",
            "unknown",
            " Norvik ",
            "NORVIK",
            "Nörvik",
            "Nörvi",
        ]
        + ["Nrovik", "Nörvi k", "A", "B", "AB", "Lund, Ltd", "Lund Ltd", "Lund  Ltd."],
    },
    CUSTOMERS: {
        "customer_id": BUYERS
        + [None, "c2", "C-1"]
        + [f"C{i}" for i in range(100, 190)],
        "full_name": [
            None,
            "",
            " ADA lind ",
            "ada lind",
            "o'VEL-dor  jr",
            "élan\xa0berg",
            "ЛЕВ",
        ],
        "email": [
            None,
            "a@b",
            "a@@b.example",
            "@b.example",
            "a@.x",
            "a@b. ",
            " Ada@Shop.example ",
        ]
        + ["nobody@unknown.invalid"] * 25
        + [f"user{i}@shop.example" for i in range(30)],
        "phone": [
            None,
            "555-0101",
            "5550101",
            "tel: 555.0102",
            "(212) 555-0101",
            "５５５-０１０１",
        ],
        "city": [None, "Oslo", "OSLO", "Oslo ", "Bergen, North"],
        "signup_date": [
            None,
            "2023-12-31",
            "2024-04-30",
            "2024-06-01",
            "06/01/2024",
            "0000-00-00",
        ],
        "loyalty_tier": [None, "Plus", "PLUS", " plus", "inner circle"],
    },
}


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for feed, num_rows in zip(FEEDS, (2500, 400, 300)):
        rows = [_generate_bronze_row(feed, rng) for _ in range(num_rows)]
        tables[feed.table] = rows + rng.choices(rows, k=num_rows // 10)
        tables[f"landed_{feed.name}"] = _generate_landed_files(feed, rng)
    return tables


def _generate_bronze_row(feed: Feed, rng: random.Random) -> dict:
    return {
        **{
            column: rng.choice(pool)
            for column, pool in COLUMN_VALUE_POOLS[feed].items()
        },
        "_ingested_at": rng.choice(INGESTION_TIMES),
        "_source_file": rng.choice(
            ["v01_a.csv", "v01_b.csv", "v02_a.csv", "loose.csv"]
        ),
    }


def _generate_landed_files(feed: Feed, rng: random.Random) -> list[dict]:
    feed_columns = list(feed.columns)
    columns_by_file = {
        "v01_usual.csv": feed_columns,
        "v02 spaced+100%.csv": feed_columns[::-1],
        "_v03/extra.csv": [*feed_columns[:2], "channel", *feed_columns[2:]],
        "v04_short.csv": feed_columns[:-1],
        "v05_twice.csv": [*feed_columns, feed_columns[0]],
    }
    rows = []
    for (file_name, columns), landed_at in zip(
        columns_by_file.items(), INGESTION_TIMES[2:] + [datetime(2024, 8, 15)]
    ):
        header = BYTE_ORDER_MARK + ",".join(
            f'"{c.upper().replace("_", " ")}"' for c in columns
        )
        records = [_generate_csv_line(feed, columns, rng) for _ in range(120)]
        rows += archive_rows(
            file_name,
            header,
            *records,
            "",
            "  ",
            "\t",
            header[1:],
            "*** end",
            at=landed_at,
        )
    return [
        *rows,
        *archive_rows("v06_header_only.csv", ",".join(feed_columns)),
        *archive_rows(
            "v07_no_header.csv",
            "lonely",
            _generate_csv_line(feed, feed_columns, rng),
            first_line_no=2,
        ),
        *archive_rows("vö_a:b=c#[x]*😀.csv.gz", ",".join(feed_columns), "odd name"),
        *archive_rows("", ",".join(feed_columns), "no name"),
        *archive_rows("v08_empty_header.csv", "", "lonely", ",".join(feed_columns)),
        *archive_rows(
            "v09_types.csv",
            "a,b,c,d,,f",
            "1,1,1,2024-01-01,x,",
            "+2,3000000000,.5e3,,1,",
        ),
    ]


def _generate_csv_line(feed: Feed, columns: list[str], rng: random.Random) -> str:
    def generate_field(column: str) -> str:
        value = (
            rng.choice(COLUMN_VALUE_POOLS[feed].get(column, ["web"])) or ""
        ).replace("\n", "")
        quoted = '"' + value.replace('"', '""') + '"'
        return quoted if "," in value or '"' in value or rng.random() < 0.1 else value

    fields = [generate_field(column) for column in columns]
    unclosed_quote = [*fields[:-1], '"open, to the end']
    malformed_rows = [
        fields[:3],
        fields + ["", "x"],
        unclosed_quote,
        [""] * len(fields),
    ]
    return ",".join(rng.choice(malformed_rows) if rng.random() < 0.1 else fields)
