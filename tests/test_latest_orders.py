from __future__ import annotations

from orderlake.sources.feed import RAW_ORDERS
from orderlake.streaming import orders
from tests.builders import append_parquet_file, to_multiset, line, moment
from tests.writes import recorded_writes


def test_batch_writes_fingerprints_once_and_ignores_duplicates(spark, lake, tmp_path):
    first_batch = [line(1), line(1), line(2)]
    second_batch = [line(1), line(1, quantity=3), line(2, loaded_at=moment(1))]
    for batch in (first_batch, second_batch):
        append_parquet_file(tmp_path, RAW_ORDERS, batch)
        with recorded_writes() as writes:
            latest_df = orders.latest_orders(
                lake, RAW_ORDERS.stream(spark, str(tmp_path))
            ).catch_up()
        fingerprint_paths = [write.path for write in writes if "line" in write.columns]
        assert fingerprint_paths == [lake.path("order_history")]
    actual = to_multiset(
        latest_df, "order_id", "versions", "line_count", "total_revenue"
    )
    assert actual == {(1, 1, 2, 36.0): 1, (2, 2, 1, 18.0): 1}
