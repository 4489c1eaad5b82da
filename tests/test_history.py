from __future__ import annotations

from orderlake import schema
from orderlake.operators import history
from orderlake.operators.running import with_running
from tests.builders import to_multiset, make_df, line


def test_only_orders_with_multiple_versions_are_sorted(spark, monkeypatch):
    def with_running_spy(df, *args, **kwargs):
        sorted_order_ids.update(to_multiset(df, "order_id"))
        return with_running(df, *args, **kwargs)

    sorted_order_ids = set()
    monkeypatch.setattr(history, "with_running", with_running_spy)
    raw_rows = [
        line(2, quantity=5),
        line(3),
        line(3),
        line(4),
        line(4, source_file="raw/b.csv"),
    ]
    history_df = history.build_line_history(
        make_df(spark, [line(1), line(2)]), make_df(spark, raw_rows, schema.RAW_ORDERS)
    )
    assert to_multiset(
        history_df, "order_id", "quantity", "opened_by", "closed_by"
    ) == {
        (1, 2, None, None): 1,
        (2, 2, None, "raw/a.csv"): 1,
        (2, 5, "raw/a.csv", None): 1,
        (3, 2, "raw/a.csv", None): 1,
        (4, 2, "raw/a.csv", None): 1,
    }
    assert sorted_order_ids == {2, 4}
