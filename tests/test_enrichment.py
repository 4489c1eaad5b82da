from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq

from orderlake import schema
from orderlake.operators.enrichment import Terms, enrich
from orderlake.operators.summary import summarize
from orderlake.plans import stages
from tests.builders import to_multiset, list_data_files, make_df, line

INPUT_COLUMNS = ("quantity", "unit_price", "discount", "delivery_days", "revenue")
OUTPUT_COLUMNS = schema.CURATED.names[12:19]

# Known invoices, mapping INPUT_COLUMNS values to the expected OUTPUT_COLUMNS values.
INVOICES = {
    (7, 373.65, 0.28, 10, 1883.2): (
        2615.55,
        732.35,
        1883.2,
        338.98,
        2222.18,
        72.0,
        "Slow",
    ),
    (3, 311.28, 0.31, 6, 644.35): (
        933.84,
        289.49,
        644.35,
        115.98,
        760.33,
        69.0,
        "Slow",
    ),
    (2, 264.44, 0.2, 3, 423.1): (528.88, 105.78, 423.1, 76.16, 499.26, 80.0, "Medium"),
    (6, 265.71, 0.13, 2, 1387.01): (
        1594.26,
        207.25,
        1387.01,
        249.66,
        1636.67,
        87.0,
        "Fast",
    ),
    (4, 493.23, 0.18, 9, 1617.79): (
        1972.92,
        355.13,
        1617.79,
        291.2,
        1908.99,
        82.0,
        "Slow",
    ),
    (4, 408.95, 0.13, 4, 1423.15): (
        1635.8,
        212.65,
        1423.15,
        256.17,
        1679.32,
        87.0,
        "Medium",
    ),
    (7, 457.07, 0.2, 1, 2559.59): (
        3199.49,
        639.9,
        2559.59,
        460.73,
        3020.32,
        80.0,
        "Fast",
    ),
    (7, 170.23, 0.14, 8, 1024.78): (
        1191.61,
        166.83,
        1024.78,
        184.46,
        1209.24,
        86.0,
        "Slow",
    ),
    (6, 196.36, 0.11, 5, 1048.56): (
        1178.16,
        129.6,
        1048.56,
        188.74,
        1237.3,
        89.0,
        "Medium",
    ),
    (6, 141.32, 0.2, 1, 678.34): (847.92, 169.58, 678.34, 122.1, 800.44, 80.0, "Fast"),
    (1, 1.25, 0.0, -1, 1.25): (1.25, 0.0, 1.25, 0.22, 1.47, 100.0, "Fast"),
    (1, 0.001, 0.0, 0, 5.0): (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "Fast"),
    (1, 10.0, 1.5, None, 0.0): (10.0, 15.0, -5.0, -0.9, -5.9, 0.0, "Slow"),
}


def priced(inputs: tuple, order_id: int = 1, **changes: object) -> dict:
    return line(order_id, **dict(zip(INPUT_COLUMNS, inputs, strict=True)), **changes)


def test_enrich_matches_known_invoices(spark):
    curated_df = enrich(make_df(spark, map(priced, INVOICES)))
    assert curated_df.dtypes == make_df(spark, [], schema.CURATED).dtypes
    assert set(to_multiset(curated_df, *INPUT_COLUMNS, *OUTPUT_COLUMNS)) == {
        inputs + expected for inputs, expected in INVOICES.items()
    }


def test_summarize_returns_expected_aggregates(spark):
    order_lines = [
        priced((7, 170.23, 0.14, 8, 1024.78), 1, customer_rating=4.6),
        priced((6, 141.32, 0.2, 1, 678.34), 2, customer_rating=1.7),
    ]
    (row,) = summarize(enrich(make_df(spark, order_lines))).collect()
    assert row[:4] == ("North", "Toys", 2022, 3)
    assert row[4:] == (
        2,
        13,
        1703.12,
        3.15,
        4.5,
        2039.53,
        336.41,
        1703.12,
        306.56,
        2009.68,
        83.0,
    )


def test_enrich_keeps_rows_with_unparseable_dates(spark):
    curated_df = enrich(make_df(spark, [line(), line(order_date="03-14-2022")]))
    assert to_multiset(curated_df, "order_date", "year", "month") == {
        (date(2022, 3, 14), 2022, 3): 1,
        (None, None, None): 1,
    }


def test_business_terms_are_configurable(spark):
    terms = Terms(date_formats=("d.M.yyyy",), tax_rate=0.05, fast_days=3)
    row = enrich(make_df(spark, [line(order_date="1.2.2022")]), terms).first()
    assert (row.month, row.gst, row.delivery_category) == (2, 0.9, "Fast")


def test_summary_is_written_sorted_with_null_dates_first(spark, lake, many_partitions):
    year_month_by_date = {
        "pending": (None, None),
        "12/1/2021": (2021, 12),
        "2/1/2022": (2022, 2),
    }
    groups = [
        (order_date, region, category)
        for order_date in year_month_by_date
        for region in "Ba"
        for category in "XY"
    ]
    order_lines = [
        line(order_date=d, region=r, product_category=c) for d, r, c in reversed(groups)
    ]
    assert stages.write_summary(lake, enrich(make_df(spark, order_lines))) == len(
        groups
    )

    files = sorted(list_data_files(lake.aggregated.path))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [
        (r["year"], r["month"], r["region"], r["product_category"])
        for r in written_rows
    ] == [
        (*year_month_by_date[order_date], region, category)
        for order_date, region, category in groups
    ]
