from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

from orderlake import schema
from orderlake.audits.raw_rows import find_label_variants
from orderlake.sources.feed import RAW_ORDERS
from tests import odd_rows
from tests.builders import to_multiset, make_df, line, read_table_rows

SPELLINGS = [
    "Décor",
    "De\u0301cor",
    "DÉCOR",
    "a b",
    " A  b ",
    "a\tb",
    "ﬁt",
    "FIT",
    "ΟΔΟΣ",
    "οδος",
]


def test_label_variants_match_python_reference(spark, data_root):
    rows = [
        *read_table_rows(data_root / "sf0.001", RAW_ORDERS),
        *odd_rows.RAW,
        *(line(payment_method=spelling) for spelling in SPELLINGS),
    ]
    expected = []
    for column in schema.LABEL_COLUMNS:
        label_groups = defaultdict(list)
        for label, count in Counter(
            row[column] for row in rows if row[column] is not None
        ).items():
            normalized = unicodedata.normalize("NFKC", label).lower().strip(" ")
            label_groups[re.sub(" +", " ", normalized)].append((label, count))
        for group in label_groups.values():
            canonical, *variants = sorted(
                group, key=lambda spelling: (-spelling[1], spelling[0])
            )
            expected += [(column, *variant, *canonical) for variant in variants]
    assert to_multiset(
        find_label_variants(make_df(spark, rows, schema.RAW_ORDERS))
    ) == Counter(expected)
