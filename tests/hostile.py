"""Small adversarial tables of edge-case values. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tallyshelf.schemas import BOOKS, SALES
from tests.support import (
    TRUNCATED_LINE,
    batch,
    book,
    drop,
    build_file_lines,
    sale,
    stored,
)

NAMES = [
    *[
        "Shop",
        "shop",
        "Shops",
        "Shp",
        "Sohp",
        "S hop",
        " Shop",
        "Żółw & <Syn>",
        "ŻÓŁW & <SYN>",
        "Zółw & <Syn>",
    ],
    *[
        'say "hi"',
        "it's",
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "NULL",
        "#1",
        "back\\slash",
        "]]>",
        "&amp;",
        "\x01\x1f",
    ],
    *[
        "\N{BOOKS}",
        "\N{BOOKS}\N{BOOKS}",
        "\N{FULLWIDTH TILDE}",
        chr(0xFFFF),
        "</Sale>",
        "<Client x>",
        "x" * 50,
    ],
]
TAX_IDS = [
    "1000000001",
    "100-000-00-01",
    "PL1000000002",
    "1000000002",
    "1000000003",
    "-",
    "NULL",
    "12345",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "12,5",
    "1e2",
    ".5",
    "5.",
    "NaN",
    " 5",
    "5\n",
    "1d",
    "1234567890123",
    "0.1234567",
]
EDGE_CASE_NUMBERS = [
    "-0",
    "+5",
    "007",
    "999999999999.999999",
    "-0.005",
    "10.0 ",
    "\N{ARABIC-INDIC DIGIT FIVE}",
]
INVALID_IDS = [
    None,
    "",
    "  ",
    "-1",
    "1.0",
    "abc",
    "2147483648",
    " 1",
    "01",
    "1 ",
    "#7",
    "9" * 51,
    "1" + " " * 50,
]
INVALID_DATES = [
    None,
    "",
    "2024-13-45",
    "2023-02-29",
    "0000-01-01",
    "31.12.2020",
    "2024",
    "2024-1-2",
    "2025-01-03 ",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2024-02-29",
    "9999-12-31",
    "2025-01-08",
    "2025-01-15",
]
INVALID_TEXT = [None, "", "   ", "y" * 101, "ż" * 100, " " * 101]

FAULT_VALUES_BY_COLUMN = {
    "sales_id": INVALID_IDS,
    "book_id": INVALID_IDS,
    "sale_date": INVALID_DATES + EDGE_CASE_DATES,
    **dict.fromkeys(
        ["quantity_sold", "unit_price", "netto_value", "brutto_value", "vat"],
        INVALID_NUMBERS + EDGE_CASE_NUMBERS,
    ),
}


def _compute_gross(net, vat_rate):
    return str(
        (Decimal(net) * (1 + Decimal(vat_rate))).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    )


def _generate_books(rng, batch_id):
    books = []
    for book_id in rng.sample(range(10), 8):
        price = rng.choice(["16.5", "16.5", "16.50", "8.25"])
        vat_rate = rng.choice(["0.23", "0.23", "0.055"])
        books.append(
            book(
                str(book_id),
                batch_id,
                author=f"Author {book_id % 3}",
                genre=rng.choice(["", "poems", "Poems", "poems "]),
                country=["PL", "DE ", 'A&"B'][book_id % 3],
                netto_value=price,
                vat=vat_rate,
                brutto_value=_compute_gross(price, vat_rate),
            )
        )
    return books


def _sales(rng, batch_id, books, client_names):
    sales = []
    for sales_id in rng.sample(range(40), 20):
        book_row = rng.choice(books)
        quantity = rng.choice([1, 1, 3, -2])
        net = str(quantity * Decimal(book_row["netto_value"]))
        sales.append(
            sale(
                str(sales_id) + rng.choice(["", "", " "]),
                batch_id,
                sale_date=str(
                    batch(batch_id)["delivered_at"].date()
                    - timedelta(rng.choice([1, 7, 8, 365, 366]))
                ),
                client_name=rng.choice(client_names),
                client_nip=rng.choice(TAX_IDS),
                book_id=book_row["book_id"],
                quantity_sold=str(quantity),
                unit_price=book_row["netto_value"],
                netto_value=net,
                brutto_value=_compute_gross(net, book_row["vat"]),
            )
        )
    return sales


def _generate_faulty_rows(rng, feed, valid_rows):
    return [
        {**rng.choice(valid_rows), column: value}
        for column in feed.columns
        for value in FAULT_VALUES_BY_COLUMN.get(column, INVALID_TEXT)
    ]


def _generate_feed_tables(rng):
    books = {batch_id: _generate_books(rng, batch_id) for batch_id in range(-1, 17)}
    sales = {
        batch_id: _sales(rng, batch_id, books[batch_id], NAMES) for batch_id in books
    }

    sales[2] += [{**row, "batch_id": 2} for row in sales[1][:3]]
    books[3], sales[3] = (
        [{**row, "batch_id": 3} for row in rows[1]] for rows in (books, sales)
    )
    books[4] += _generate_faulty_rows(rng, BOOKS, books[4])
    sales[4] += _generate_faulty_rows(rng, SALES, sales[4])
    sales[5] += [{**row, "book_id": "77"} for row in sales[5][:3]] + [
        sale("41", 5, book_id=None)
    ] * 2
    books[6], sales[7] = [], []
    sales[8][0]["sales_id"] = "-8"
    for row, sale_date in zip(sales[9], EDGE_CASE_DATES):
        row["sale_date"] = sale_date
    sales[10][0]["unit_price"] += "0"
    sales[11][0]["netto_value"] = "999999999999.999999"
    sales[12][0]["brutto_value"] += "4"
    books[12].append(book("-3", 12))
    sales[13][0]["sale_date"] = "2024-13-45"
    books[14] += [book("50", 14), book("50", 14, title="Other")]
    books[16] += [book("60", 16, title="b"), book("60 ", 16, title="B"), book("50", 16)]
    return {
        "feed_batches": [batch(batch_id) for batch_id in [*range(-1, 15), 16, 17]],
        "books_feed": [row for rows in books.values() for row in rows],
        "sales_feed": [row for rows in sales.values() for row in rows],
    }


def _files(rng):
    client_names = ["Żółw & <Syn>", '"quoted', "NULL", "back\\slash ", "ż" * 50]
    books = {drop_id: _generate_books(rng, drop_id) for drop_id in range(1, 12)}
    sales = {
        drop_id: _sales(rng, drop_id, books[drop_id], client_names) for drop_id in books
    }

    valid_line = "\t".join(
        sale("90", client_name="@")[column] for column in SALES.columns
    ).encode()
    sales[1] += [
        b"",
        b"\r",
        valid_line.replace(b"@", b"\x81\x83\x88\x90\x98\x80\xff") + b"\r\r",
    ]
    books[2] += [
        b" ",
        b"1\t2",
        b"\t" * 8,
        book(title="t" * 101),
        book(genre=" " * 101),
        book(country=" "),
    ]
    sales[3] += [
        b"\r\r",
        valid_line + b"\t",
        sale(client_name="ż" * 51, book_id=""),
        sale(sale_date="2025-01-03 "),
    ]
    sales[4] += [SALES.header.encode()]
    sales[5] += [valid_line.replace(b"@", "Żółw".encode())]
    books[6], sales[7] = [], []
    books[8].append(book("x"))
    sales[10] += [TRUNCATED_LINE]

    sale_lines = [
        line
        for drop_id in sales
        for line in build_file_lines(SALES, drop_id, sales[drop_id][:20], "a.txt")
    ]
    sale_lines += [
        line
        for drop_id in sales
        for line in build_file_lines(SALES, drop_id, sales[drop_id][20:], "b.txt")
    ]
    book_lines = [
        line
        for drop_id in books
        for line in build_file_lines(BOOKS, drop_id, books[drop_id])
    ]
    book_lines[0]["line_bytes"] = b"\xef\xbb\xbf" + book_lines[0]["line_bytes"]
    for index, content in enumerate(
        [
            b"\xed\xa0\x80",
            b"\xc0\x80",
            b"\xf4\x90\x80\x80",
            b"\xf0\x9f\x93\x9a",
            b"\xc5",
        ]
    ):
        book_lines += build_file_lines(BOOKS, 99, [content], f"bytes-{index}.txt")[1:]
    return {
        "file_drops": [drop(drop_id) for drop_id in range(11)],
        "books_file_lines": book_lines,
        "sales_file_lines": sale_lines,
    }


def _generate_fact_rows(rng):
    base_rows = [
        stored(
            str(sales_id),
            date(2024, rng.choice([3, 8, 11]), rng.choice([1, 2])),
            country=rng.choice(["PL", "PL", "DE", "", " "]),
            client_name=(
                NAMES[sales_id % len(NAMES)]
                if sales_id % 2
                else rng.choice(["Shop", "", "  ", "Shop "])
            ),
            client_nip=rng.choice(TAX_IDS[4:] if sales_id % 7 else TAX_IDS),
            book_id=str(rng.randrange(14)),
            quantity_sold=rng.choice(["2", "2", "+2", "2.0", "2 ", "2 szt", "-1", ""]),
            unit_price=rng.choice(["10", "10", "15", "15.01", "4.99", "0", "-10"]),
        )
        for sales_id in range(20, 320)
    ]
    max_amount = "9999999999999999.99"
    return base_rows + [
        stored("7 ", date(1, 1, 1)),
        stored("", date(9999, 12, 31), book_id='"<&>\t'),
        stored("007", sale_month=""),
        stored("5", sale_month="../ż %"),
        stored("6", date(2020, 2, 2)),
        stored(
            "\N{BOOKS}",
            country="XX",
            unit_price=max_amount,
            netto_value=max_amount,
            brutto_value=max_amount,
            vat="99.99",
        ),
        stored(
            "\N{FULLWIDTH TILDE}",
            netto_value="-0.05",
            brutto_value="-12.50",
            client_nip="1000000001\n",
        ),
    ]


def _generate_log_tables(rng):
    timestamps = {
        3: datetime(2023, 12, 31, 23, 59),
        5: datetime(2024, 1, 1),
        9: datetime(2023, 5, 1),
        20: datetime.max,
    }
    headers = [
        {
            "error_log_id": log_id,
            "error_description": "failed",
            "error_date": timestamp,
            "username": "u",
            "hostname": "h",
        }
        for log_id, timestamp in timestamps.items()
    ]
    details = [
        {
            "error_log_id": rng.choice([3, 5, 5, 9, 7, 21]),
            "error_description": rng.choice(NAMES[:9] + [""]),
        }
        for _ in range(40)
    ]
    return {"error_logs": headers, "error_log_details": details}


def generate_adversarial_tables(seed=1):
    rng = random.Random(seed)
    return {
        **_generate_feed_tables(rng),
        **_files(rng),
        **_generate_log_tables(rng),
        "sales_fact": _generate_fact_rows(rng),
    }
