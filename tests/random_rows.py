"""Random rows drawn from low-cardinality value sets to produce many ties and key collisions."""

from __future__ import annotations

import csv
import random

from orderlake.schema import SALES_COLUMNS
from tests.builders import NAN, csv_bytes, line, moment, make_upload_event, upload

_rng = random.Random(7)
_choice = _rng.choice

# Start above the sample data's IDs, since these rows are combined with that data.
_FIRST_ID = 10**15

_COLUMN_VALUES = {
    "order_id": [1000] * 100 + list(range(1000, 1200)),
    "order_date": [
        template.format(month=month, year=year)
        for template in (
            "{month}/1/{year}",
            "{month}/31/{year}",
            "{month:02}-01-{year}",
        )
        for month in (1, 2, 6, 7, 11, 12)
        for year in (2021, 2022)
    ],
    "customer_id": [0] * 40 + list(range(80)),
    "product_category": ["a", "b", "C", "é", ""],
    "region": ["N", "S", "n "],
    "quantity": [1, 2, 3],
    "unit_price": [0.001, 0.005, 0.125, 1.005, 2.5, 50.0, 19999.99],
    "discount": [-0.5, 0.0, 0.1, 0.25, 1.0, 1.005],
    "payment_method": ["x", "y"],
    "delivery_days": [-1, 2, 3, 5, 6, 100_000],
    "customer_rating": [0.0, 1.005, 2.345, 5.0],
    "revenue": [0.0, 1e-9, 0.005, 0.01, 1.0, 10_000.0, 12_345.675],
}
_INVALID_OVERRIDES = [
    {"quantity": 0},
    {"revenue": -1.0},
    {"unit_price": NAN},
    {"region": None},
]
_EXTRAS = ["x", "a,b", 'q"']
_OBJECT_KEYS = ["landing/a.csv", "landing/b/a.csv", "landing/c.CSV", "other/a.csv"]


def _make_random_lines(count: int) -> list[dict]:
    distinct_rows = dict.fromkeys(
        tuple(map(_choice, _COLUMN_VALUES.values())) for _ in range(count)
    )
    return [
        line(**dict(zip(_COLUMN_VALUES, values, strict=True)))
        for values in distinct_rows
    ]


def _make_random_upload(index: int) -> dict:
    columns = [*SALES_COLUMNS, *_rng.sample(_EXTRAS, _rng.randrange(3))]
    _rng.shuffle(columns)
    rows = [
        _choice(_RAW_ROW_POOL)
        | {name: _choice(["1", "2.5", "2024-02-29", "", " "]) for name in _EXTRAS}
        for _ in range(_rng.randrange(6))
    ]
    quoting = _choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = _choice(["\n", "\r\n"])
    content = csv_bytes(
        *rows, *rows[:1], columns=columns, quoting=quoting, lineterminator=line_ending
    )
    content = _choice(
        [content, content, content.rstrip(b"\r\n"), content + b'\n,\n""\n', b""]
    )
    return upload(
        _FIRST_ID + index, content, _choice(_OBJECT_KEYS), at=_rng.randrange(12)
    )


PROCESSED = _make_random_lines(500)

_RAW_ROW_POOL = [
    *PROCESSED[:50],
    *_make_random_lines(200),
    *(row | _choice(_INVALID_OVERRIDES) for row in _make_random_lines(40)),
]

RAW = [
    _choice(_RAW_ROW_POOL)
    | {"source_file": f"raw/{_rng.randrange(60)}", "loaded_at": moment(days)}
    for days in _rng.choices([-1247, -1200, 0, 0.5, 1, 30], k=600)
]

UPLOADS = [_make_random_upload(index) for index in range(80)]

EVENTS = [
    make_upload_event(
        _FIRST_ID + index, received_at, *_rng.choices(UPLOADS, k=_choice([0, 1, 1, 3]))
    )
    for index in range(70)
    for received_at in _rng.sample(range(14), _choice([1, 1, 2]))
]
