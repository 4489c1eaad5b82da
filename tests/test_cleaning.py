from __future__ import annotations

import json
from pathlib import Path

import pytest

from orderlake import schema
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.plans import stages
from orderlake.queries.quality import clean_orders
from orderlake.sources.feed import RAW_ORDERS
from tests.builders import NAN, to_multiset, make_df, line, moment

ROWS = [
    *(line(1), line(1), line(1, source_file="raw/b.csv")),
    *(line(1, order_date="03/14/2022"), line(2, region=" ")),
    *(
        line(3, revenue=0.0, customer_rating=0.0),
        line(4, customer_rating=5.0, discount=1.5),
    ),
    *(line(5, region=None), line(5, region=None), line(6, discount=NAN, quantity=0)),
    line(7, quantity=0, revenue=-1.0),
    line(8, revenue=-0.01, unit_price=0.0),
    line(9, unit_price=0.0, customer_rating=9.0),
    *(line(10, customer_rating=-0.1), line(11, customer_rating=5.1)),
]
EXPECTED_REPORT = {
    "Rows Read": 15,
    "Duplicate Rows Removed": 3,
    "Null Rows Removed": 2,
    "Invalid Quantity Removed": 1,
    "Invalid Revenue Removed": 1,
    "Invalid Unit Price Removed": 1,
    "Invalid Rating Removed": 2,
    "Rows Written": 5,
}


@pytest.fixture
def raw(spark):
    return make_df(spark, ROWS, schema.RAW_ORDERS)


@pytest.mark.parametrize("job", [stages.clean, stages.report_quality])
def test_report_is_overwritten_with_one_json_object_in_one_file(lake, raw, job):
    job(lake, raw.limit(1))
    job(lake, raw)
    (report_file,) = Path(lake.report_path).glob("part-*")
    assert list(json.loads(report_file.read_text()).items()) == list(
        EXPECTED_REPORT.items()
    )


def test_cleaning_keeps_boundary_values_and_is_idempotent(lake, raw):
    counters = stages.clean(lake, raw)
    processed_df = lake.processed.read_as_stored()
    assert list(counters.values()) == list(EXPECTED_REPORT.values())
    assert processed_df.schema == schema.SALES
    assert to_multiset(processed_df, "order_id") == {1: 2, 2: 1, 3: 1, 4: 1}
    assert to_multiset(cleaning.clean(processed_df)) == to_multiset(processed_df)


def test_report_counts_are_correct_for_empty_write_to_bucketed_zone(
    incremental_lake, raw
):
    counters = stages.clean(incremental_lake, raw.filter("order_id > 4"))
    assert (counters["rows_read"], counters["rows_written"]) == (8, 0)


def test_rejects_feed_table_with_missing_sales_column(spark, raw, tmp_path):
    raw.drop("discount").write.parquet(RAW_ORDERS.path(str(tmp_path)))
    with pytest.raises(ValueError, match="discount"):
        clean_orders(spark, str(tmp_path))


def test_extra_columns_are_preserved_and_used_in_duplicate_and_null_checks(spark, lake):
    rows = [
        line() | {"ship.to": destination}
        for destination in ("home", "home", "work", None)
    ]
    extended_schema = schema.struct(schema.SALES, **{"ship.to": schema.STRING})
    stages.clean(lake, make_df(spark, rows, extended_schema))
    stages.curate(lake, lake.processed.read_as_stored())
    assert to_multiset(lake.curated.read_as_stored(), "`ship.to`") == {
        "home": 1,
        "work": 1,
    }


def test_custom_rule_gets_its_own_counter(raw):
    rules = [*RULES, Rule("discount", "discount BETWEEN 0 AND 1")]
    sales_df = raw.select(*schema.SALES_COLUMNS)
    report = cleaning.quality_report(sales_df, rules=rules).first()
    assert (report.invalid_discount_removed, report.rows_written) == (1, 4)
    assert cleaning.clean(sales_df, rules).count() == 4


def test_missing_sales_columns_raise_and_leave_zone_unchanged(lake, raw):
    stages.clean(lake, raw)
    with pytest.raises(ValueError, match="region, revenue"):
        stages.clean(lake, raw.drop("revenue", "region"))
    assert lake.processed.read().count() == 5


def test_quarantined_and_clean_rows_reconcile_with_input(lake, raw):
    quarantined_df = stages.clean_with_quarantine(lake, raw)
    reason_counts = to_multiset(quarantined_df, "reason")
    ordered_reasons = ["duplicate", "null_value", *(rule.reason for rule in RULES)]
    assert [reason_counts[reason] for reason in ordered_reasons] == list(
        EXPECTED_REPORT.values()
    )[1:-1]
    valid_order_ids = to_multiset(lake.processed.read(), "order_id")
    assert to_multiset(quarantined_df, "order_id") + valid_order_ids == to_multiset(
        raw, "order_id"
    )


def test_deduplication_keeps_earliest_loaded_row_across_partitions(
    spark, lake, many_partitions
):
    duplicates = [
        line(loaded_at=moment(n % 50), source_file=f"raw/{n % 3}") for n in range(600)
    ]
    raw_df = make_df(spark, duplicates, schema.RAW_ORDERS).repartition(9)
    quarantined_df = stages.clean_with_quarantine(lake, raw_df)
    earliest_df = raw_df.filter("source_file = 'raw/0'").orderBy("loaded_at").limit(1)
    assert to_multiset(raw_df) - to_multiset(
        quarantined_df.drop("reason")
    ) == to_multiset(earliest_df)
    assert to_multiset(quarantined_df, "reason") == {"duplicate": 599}
