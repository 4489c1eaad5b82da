"""Synthetic edge-case rows for each feed table. Malformed values are intentional."""

from __future__ import annotations

import csv

from orderlake.schema import SALES_COLUMNS
from tests.builders import (
    HEADER,
    INF,
    NAN,
    csv_bytes,
    line,
    moment,
    make_upload_event,
    upload,
)

DATE_TEXTS = [
    *(
        "1/2/2022",
        "01/02/2022",
        "2/29/2020",
        "12/31/2022",
        "1/1/2023",
        "1/1/0001",
        "12/31/9999",
    ),
    *(
        "10/10/1582",
        "2/29/2021",
        "13/1/2022",
        "001/2/2022",
        "1/2/22",
        "1/1/0000",
        "1/2/+2022",
    ),
    *(
        " 1/2/2022",
        "1/2/2022 ",
        "1/2/2022\n",
        "1/2/2022 0:00",
        "١/٢/٢٠٢٢",
        "",
        " ",
        "44927",
    ),
    *("01-02-2022", "1-2-2022", "02-30-2022", "2019-07-04", "2022-1-2", "0000-01-01"),
]
LABELS = [
    *("north", " North", "Ｎorth", "", " ", "null", "N/A"),
    *("\uffff", "😀", "x" * 2000, 'a,"b"'),
]

# Constructed to collide under XXH64 for any seed.
HASH_COLLISION_STRINGS = [
    "!!!~~~~!xxxxxxxxxxxxxxxxxxxxxxxx!!!!~!~~xxxxxxxxxxxxxxxxxxxxxxxx",
    '5#j^"SK"xxxxxxxxxxxxxxxxxxxxxxxx!!!!81>gxxxxxxxxxxxxxxxxxxxxxxxx',
]

PROCESSED = [
    *(line(100, order_date=text) for text in DATE_TEXTS),
    *(line(101, region=label) for label in LABELS),
    *(line(102, product_category=label, order_date="8/1/2022") for label in LABELS),
    *(line(103, payment_method=label) for label in LABELS),
    *(line(104, delivery_days=days) for days in (-(2**31), -1, 0, 2, 5, 6, 2**31 - 1)),
    *(line(105, discount=discount) for discount in (-0.1, -0.0, 0.25, 0.26, 1.0, 1.5)),
    *(
        line(106, quantity=1, unit_price=price)
        for price in (0.001, 0.005, 1.005, 1.25, 2.675)
    ),
    *(
        line(107, revenue=revenue)
        for revenue in (0.0, 0.004, 0.005, 0.1 + 0.2, 17.99, 18.02)
    ),
    *(line(108, region="Ties", customer_rating=rating) for rating in (1.0, 1.01)),
    *(
        line(109, region="Early", delivery_days=-(n == 0), quantity=n + 1)
        for n in range(8)
    ),
    line(
        110,
        region="Large",
        quantity=2**31 - 1,
        unit_price=99.99,
        revenue=123456789012.345,
    ),
    line(110, region="Large", quantity=2**31 - 1, customer_id=8),
    line(2**63 - 1, customer_id=2**63 - 1),
    line(-(2**63), customer_id=-(2**63), region="Free", revenue=0.0),
    line(111, region="Free", revenue=0.0, order_date="4/1/2022"),
    *(
        line(112, order_date="11/5/2022", delivery_days=9, payment_method=method)
        for method in "ab"
    ),
]

RAW = [
    *PROCESSED[::2],
    *(line(200, order_date=text) for text in DATE_TEXTS),
    *(line(201, region=label) for label in LABELS),
    *(line(202) | {name: None} for name in SALES_COLUMNS * 2),
    *(
        line() | dict.fromkeys(SALES_COLUMNS) | {"source_file": "raw/nulls.csv"}
        for _ in range(3)
    ),
    *(
        line(203, quantity=None, delivery_days=2),
        line(203, quantity=2, delivery_days=None),
    ),
    *(line(204, discount=value) for value in (NAN, -NAN, 0.0, -0.0)),
    *(line(205, customer_rating=rating) for rating in (-0.1, 0.0, 5.0, 5.1, INF, NAN)),
    *(line(206, revenue=revenue) for revenue in (-INF, -0.01, -0.0)),
    *(
        line(207, quantity=0, revenue=-1.0, unit_price=0.0),
        line(207, unit_price=-1.0, revenue=NAN),
    ),
    *(
        line(208, source_file=f"raw/{name}.csv")
        for name in ("a", "a", "B", "\uffff", "😀")
    ),
    *(
        line(209, loaded_at=moment(seconds=offset), revenue=20.0 + offset)
        for offset in (-0.000001, 0, 1, 1)
    ),
    *(line(210, loaded_at=moment(days=day)) for day in (-40, 0, 0, 0.99, 7)),
    line(210, loaded_at=moment(days=9), quantity=0),
    *(
        line(300 + n // 2, source_file=f"raw/chain{(n + 1) // 2 * 7 % 31}.csv")
        for n in range(60)
    ),
    *(line(2**63 - 1 - n, customer_id=2**53 + n) for n in range(3)),
    line(104, loaded_at=moment(days=3), quantity=5),
    *(line(211, product_category=name) for name in HASH_COLLISION_STRINGS),
    *(
        line(212, product_category=name, source_file=f"raw/{name[0]}.csv")
        for name in HASH_COLLISION_STRINGS
    ),
    *(
        line(213, loaded_at=moment(days=day), quantity=1 + day % 2)
        for day in (0, 1, 2, 4)
    ),
]

VALID_CSV = csv_bytes(line(1), line(2))
NUMBER_TEXTS = [
    *(
        "7",
        "+7",
        " 7 ",
        "007",
        "7.",
        "7.0",
        "0.7e1",
        "70E-1",
        "-0",
        "2.5",
        ".5",
        "2147483648",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        " ",
        "\t7",
        "n/a",
        "NaN",
        "Infinity",
        "7d",
    ),
    *("0x7", "7 7", "1,000", "٧", ".", "e1", "1e"),
]
_REORDERED_COLUMNS = sorted(SALES_COLUMNS)
_COLUMNS_WITH_EXTRAS = ["note", *SALES_COLUMNS, "region", ""]
_ROWS_WITH_NOTES = [line(6, note=note) | {"": 1} for note in "aab"]

UPLOADS = [
    upload(-1, VALID_CSV, "Landing/a.csv"),
    upload(-2, b"", "landing/a.json"),
    upload(-3, VALID_CSV, "landing/a.csv "),
    upload(-4, b""),
    upload(-5, VALID_CSV + b"\xff"),
    upload(-6, VALID_CSV + b"\xed\xa0\x80"),
    upload(-7, VALID_CSV.decode().encode("utf-16")),
    upload(-8, b"\xef\xbb\xbf" + VALID_CSV),
    upload(-9, b"\n"),
    upload(-10, b"\r\n" + VALID_CSV),
    upload(-11, VALID_CSV.replace(b"region", b" Region")),
    upload(-12, VALID_CSV.replace(b",", b";")),
    upload(-13, HEADER + "\r"),
    upload(-14, HEADER, "landing/_hidden.csv"),
    upload(-15, HEADER + "\r\n\r\n\n", "landing/.csv"),
    upload(-16, VALID_CSV, "landing/x/A+%20é.CSV", at=10),
    upload(-17, VALID_CSV, "landing/y/A+%20é.CSV", at=10),
    upload(-18, b"", "landing/x/A+%20é.CSV", at=20.5),
    upload(-19, VALID_CSV, "landing/x/A+%20é.CSV", at=10),
    upload(
        -20,
        csv_bytes(
            line(3, region='a,"b"'), quoting=csv.QUOTE_ALL, lineterminator="\r\n"
        ),
    ),
    upload(
        -21,
        csv_bytes(
            *(line(4, region=label) for label in LABELS), columns=_REORDERED_COLUMNS
        ),
    ),
    upload(-22, csv_bytes(*(line(5, quantity=text) for text in NUMBER_TEXTS))),
    upload(
        -23, csv_bytes(*(line(text, customer_rating=text) for text in NUMBER_TEXTS))
    ),
    upload(-24, csv_bytes(*_ROWS_WITH_NOTES, line(7), columns=_COLUMNS_WITH_EXTRAS)),
    upload(
        -25, VALID_CSV + b"\n \n1,2\n" + VALID_CSV.replace(b"18.0", b"18.0,,x").rstrip()
    ),
    upload(
        -26,
        csv_bytes(line(8, order_date="2022-02-28", region="2022-02-30", discount=None)),
    ),
    upload(
        -27, csv_bytes(line(9, order_date="2022-02-28"), line(9, order_date="5")), at=99
    ),
    upload(-28, VALID_CSV.partition(b"\n")[2]),
]

_UPLOADS_BY_ID = {row["upload_id"]: row for row in UPLOADS}

EVENTS = [
    *(
        make_upload_event(upload_id, 1, _UPLOADS_BY_ID[upload_id])
        for upload_id in range(-10, 0)
    ),
    *(
        make_upload_event(-11, received_at, _UPLOADS_BY_ID[-16])
        for received_at in (30, 10, 10)
    ),
    make_upload_event(-12, 9.999999, _UPLOADS_BY_ID[-17]),
    make_upload_event(-13, 21, _UPLOADS_BY_ID[-19]),
    make_upload_event(-14, 1, _UPLOADS_BY_ID[-20], _UPLOADS_BY_ID[-21]),
    make_upload_event(-15, 1),
    make_upload_event(-16, 1) | {"records": None},
    make_upload_event(-16, 2, _UPLOADS_BY_ID[-22]),
    make_upload_event(-17, 1) | {"records": [None]},
    make_upload_event(
        -18, 1, _UPLOADS_BY_ID[-23] | {"bucket": None}, _UPLOADS_BY_ID[-24]
    ),
    make_upload_event(-19, 1, _UPLOADS_BY_ID[-23] | {"object_key": None}),
    make_upload_event(-20, 1, _UPLOADS_BY_ID[-23] | {"bucket": "another"}),
]

# Valid rows with amounts that cannot be represented as decimals.
EXTREME_VALUE_ROWS = [
    line(order_id, order_date=order_date, customer_id=order_id, **{name: value})
    for order_id, (order_date, name, value) in enumerate(
        (order_date, name, value)
        for order_date in ("10/14/2021", "3/14/2022", "11/14/2022")
        for name in ("unit_price", "discount", "revenue")
        for value in (INF, 1.7e308, 9.9e17, 9.8e17, 1e15, 5e-324)
    )
] + [line(1, discount=-INF, delivery_days=9, customer_rating=1.0)]
