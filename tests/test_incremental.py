from __future__ import annotations

import pytest

from orderlake import schema
from orderlake.operators.enrichment import enrich
from orderlake.operators.summary import summarize
from orderlake.plans import incremental
from orderlake.plans.rebuild import rebuild
from orderlake.sources.zone import IncompleteZoneError
from tests.builders import to_multiset, list_data_files, make_df, line, moment
from tests.stops import stop, stopped_while_swapping

EXISTING_ROWS = [
    line(1),
    line(1, quantity=3),
    line(2, order_date="5/5/2021"),
    line(3, order_date="soon"),
]


def load(spark, *rows: dict):
    return make_df(spark, rows, schema.RAW_ORDERS)


def test_append_preserves_existing_files_and_skips_duplicates(spark, incremental_lake):
    zone = incremental_lake.processed
    zone.replace(make_df(spark, EXISTING_ROWS))
    existing_files = list_data_files(zone.path)
    new_rows = [line(1, quantity=4), line(4)]
    raw_df = load(spark, line(1), *new_rows, *new_rows, line(5, revenue=-1.0))

    appended_counts = [
        incremental.append_new_orders(incremental_lake, raw_df, load_name)
        for load_name in "aab"
    ]
    assert appended_counts == [2, 0, 0]
    assert existing_files < list_data_files(zone.path)
    assert to_multiset(zone.read(), *schema.SALES_COLUMNS) == to_multiset(
        make_df(spark, EXISTING_ROWS + new_rows)
    )


def test_loads_preserve_and_require_extra_zone_columns(spark, incremental_lake):
    def make_df_with_notes(*rows: dict):
        return make_df(
            spark, rows, schema.struct(schema.RAW_ORDERS, note=schema.STRING)
        )

    zone = incremental_lake.processed
    zone.replace(
        make_df_with_notes(line(1, note="a"), line(2, note="a")).drop(
            *schema.LOAD_COLUMNS
        )
    )
    incremental.append_new_orders(
        incremental_lake, make_df_with_notes(line(1, note="b")), "first"
    )
    incremental.merge_corrected_orders(
        incremental_lake, make_df_with_notes(line(2, note="c")), "second"
    )
    assert sorted(to_multiset(zone.read_as_stored(), "note").elements()) == [
        "a",
        "b",
        "c",
    ]
    with pytest.raises(ValueError, match="note"):
        incremental.append_new_orders(incremental_lake, load(spark, line(3)), "third")


def test_latest_valid_load_replaces_entire_order(spark, incremental_lake):
    zone = incremental_lake.processed
    zone.replace(make_df(spark, EXISTING_ROWS))
    raw_df = load(
        spark,
        line(1, quantity=5, loaded_at=moment(1), source_file="raw/z"),
        line(1, quantity=6, loaded_at=moment(2), source_file="raw/B"),
        *[line(1, quantity=7, loaded_at=moment(2), source_file="raw/a")] * 2,
        line(1, quantity=0, loaded_at=moment(3)),
        line(2, quantity=0),
        line(4),
    )
    for _ in range(2):
        incremental.merge_corrected_orders(incremental_lake, raw_df, "tuesday")
        assert to_multiset(zone.read(), "order_id", "quantity", "load_action") == {
            (1, 7, "replaced"): 1,
            (2, 2, None): 1,
            (3, 2, None): 1,
            (4, 2, "inserted"): 1,
        }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_merge_keeps_latest_versions_regardless_of_load_order(
    spark, incremental_lake, order
):
    loads = [
        [line(1, quantity=5), line(2, quantity=5), line(4, quantity=5)],
        [
            line(1, quantity=7, source_file="raw/b"),
            line(4, quantity=7, source_file="raw/b"),
        ],
        [line(1, quantity=9, loaded_at=moment(1))],
    ]
    incremental_lake.processed.replace(make_df(spark, EXISTING_ROWS))
    for load_index in order:
        raw_df = load(spark, *loads[load_index])
        incremental.merge_corrected_orders(incremental_lake, raw_df, str(load_index))
    merged = to_multiset(incremental_lake.processed.read(), "order_id", "quantity")
    assert merged == {(1, 9): 1, (2, 5): 1, (3, 2): 1, (4, 7): 1}


@pytest.mark.parametrize(
    "job", [incremental.refresh_summary, incremental.propagate_corrections]
)
def test_load_prunes_unaffected_months_and_buckets(spark, incremental_lake, job):
    lake = incremental_lake
    rebuild(lake, make_df(spark, EXISTING_ROWS))
    for file in list_data_files(lake.processed.path) | list_data_files(
        lake.curated.path
    ):
        if file.parent.name not in ("month=3", f"{lake.order_buckets.column}=1"):
            # Corrupt the row data but keep the Parquet footer, since schema inference may read any file.
            content = file.read_bytes()
            footer_size = int.from_bytes(content[-8:-4], "little") + 8
            file.write_bytes(
                b"\xff" * (len(content) - footer_size) + content[-footer_size:]
            )
            file.with_name(f".{file.name}.crc").unlink()
    assert job(lake, load(spark, line(5)), "tuesday") == [2022 * 12 + 2]
    assert to_multiset(lake.aggregated.read().filter("month = 3"), "total_orders") == {
        2: 1
    }


@pytest.mark.parametrize(
    "interruption", ["none", "before the summary", "within a month"]
)
def test_refresh_recomputes_only_affected_months(
    spark, incremental_lake, monkeypatch, interruption
):
    lake = incremental_lake
    rebuild(lake, make_df(spark, EXISTING_ROWS))
    unaffected_files = {
        file for file in list_data_files(lake.root) if "year=2021" in str(file)
    }
    new_rows = [
        line(1, quantity=9),
        line(4),
        line(5, order_date="1/1/2024"),
        line(6, order_date="?"),
    ]
    raw_df = load(spark, EXISTING_ROWS[2], *new_rows)

    if interruption == "before the summary":
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(incremental, "summarize", stop)
            incremental.refresh_summary(lake, raw_df, "tuesday")
    if interruption == "within a month":
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(incremental, "with_amounts", stop)
            incremental.refresh_summary(lake, raw_df, "tuesday")
        with pytest.raises(IncompleteZoneError, match="tuesday"):
            lake.curated.read()
        lake.curated.append(enrich(make_df(spark, new_rows[:1])))

    months = incremental.refresh_summary(lake, raw_df, "tuesday")
    assert set(months) == {2022 * 12 + 2, 2024 * 12, None}
    assert incremental.refresh_summary(lake, raw_df, "wednesday") == []
    expected_df = enrich(make_df(spark, EXISTING_ROWS + new_rows))
    assert to_multiset(lake.sql("SELECT * FROM curated_orders")) == to_multiset(
        expected_df
    )
    assert to_multiset(lake.aggregated.read()) == to_multiset(summarize(expected_df))
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(lake.root)


def test_corrections_clear_old_month_partitions(spark, incremental_lake, monkeypatch):
    lake = incremental_lake
    rebuild(lake, make_df(spark, EXISTING_ROWS))
    unaffected_files = {
        file for file in list_data_files(lake.root) if "year=2021" in str(file)
    }
    corrected_rows = [line(1, order_date="1/1/2024"), line(3, order_date="1/2/2024")]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "with_amounts", stop)
        incremental.propagate_corrections(lake, load(spark, *corrected_rows), "tuesday")
    incremental.propagate_corrections(lake, load(spark, *corrected_rows), "tuesday")

    expected_df = enrich(make_df(spark, [EXISTING_ROWS[2], *corrected_rows]))
    assert to_multiset(lake.sql("SELECT * FROM curated_orders")) == to_multiset(
        expected_df
    )
    assert to_multiset(lake.aggregated.read()) == to_multiset(summarize(expected_df))
    assert unaffected_files < list_data_files(lake.root)


def test_interrupted_backfill_can_be_retried_and_does_not_deduplicate(spark, lake):
    order_dates = ["3/14/2022", "03-14-2022", "2022-03-14", "2019-07-04", "soon"]
    rebuild(
        lake,
        make_df(spark, [line(order_date=order_date) for order_date in order_dates]),
    )
    with stopped_while_swapping(lake.curated):
        incremental.backfill_undated(lake)
    with pytest.raises(IncompleteZoneError):
        lake.curated.read()
    incremental.backfill_undated(lake)

    row_counts = to_multiset(
        incremental.backfill_undated(lake), "month", "rows_before", "rows_after"
    )
    assert row_counts == {(3, 3, 3): 1, (7, 1, 1): 1, (None, 1, 1): 1}
    assert to_multiset(lake.sql("SELECT month FROM sales_summary")) == {
        3: 1,
        7: 1,
        None: 1,
    }


def test_backfill_empties_null_partition_and_refresh_cannot_revert_it(
    spark, incremental_lake
):
    lake = incremental_lake
    rebuild(lake, make_df(spark, [line(1), line(2, order_date="03-15-2022")]))
    report_df = incremental.backfill_undated(lake)
    assert to_multiset(report_df) == {
        (2022, 3, 1, 2, 36.0): 1,
        (None, None, 1, 0, 0.0): 1,
    }
    with pytest.raises(ValueError, match="doesn't account for"):
        incremental.refresh_summary(
            lake, load(spark, line(1)), "without the fallback formats"
        )
