from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import schema
from orderlake.operators.copies import split_copies
from orderlake.plans import incremental
from tests.builders import to_multiset, make_df, line

STORED = [line(1, discount=0.0), line(2)]
NEW = [line(2, quantity=3), line(3), line(4)]


def assert_new_rows_are_appended(spark, lake) -> None:
    lake.processed.replace(make_df(spark, STORED))
    raw_df = make_df(spark, [*NEW, line(1, discount=-0.0), line(4)], schema.RAW_ORDERS)
    assert incremental.append_new_orders(lake, raw_df, "tuesday") == len(NEW)
    assert to_multiset(lake.processed.read(), *schema.SALES_COLUMNS) == to_multiset(
        make_df(spark, STORED + NEW)
    )


def test_only_duplicate_candidates_are_fully_compared(
    spark, incremental_lake, monkeypatch
):
    def spy_split_copies(df, columns):
        candidates_df, unique_df = split_copies(df, columns)
        candidate_counts.update(to_multiset(candidates_df, "order_id"))
        return candidates_df, unique_df

    candidate_counts = {}
    monkeypatch.setattr(incremental, "split_copies", spy_split_copies)
    assert_new_rows_are_appended(spark, incremental_lake)
    assert candidate_counts == {1: 2, 4: 2}


def test_hash_collisions_do_not_drop_rows(
    spark, incremental_lake, monkeypatch, many_keys
):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), 2).cast("long")
    )
    assert_new_rows_are_appended(spark, incremental_lake)
