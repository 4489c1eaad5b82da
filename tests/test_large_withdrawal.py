from __future__ import annotations

from orderlake import schema
from orderlake.plans.rebuild import rebuild
from orderlake.plans.withdrawal import roll_back_loads
from tests.builders import to_multiset, make_df, line
from tests.writes import recorded_writes


def test_rollback_writes_retained_curated_rows_once_without_shuffle(
    spark, incremental_lake, large_files
):
    bad_rows = [line(order_id, source_file="raw/bad") for order_id in (2, 3)]
    raw_df = make_df(spark, [line(1), line(2), *bad_rows], schema.RAW_ORDERS)
    rebuild(incremental_lake, raw_df)
    with recorded_writes() as writes:
        report_df = roll_back_loads(
            incremental_lake, raw_df, raw_df.filter("source_file = 'raw/bad'")
        )
    (curated_write,) = (write for write in writes if "gross_amount" in write.columns)
    assert "gross_amount" not in curated_write.shuffled
    assert to_multiset(report_df, "rows_before", "rows_after", "rows_spared") == {
        (3, 2, 1): 1
    }
