from __future__ import annotations

import pytest

from orderlake import cli
from orderlake.schema import SALES_COLUMNS
from orderlake.sources.feed import RAW_ORDERS
from tests.builders import (
    append_parquet_file,
    to_multiset,
    csv_bytes,
    list_data_files,
    line,
    moment,
)


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: object) -> None:
        cli.main([*map(str, args), "--lake", lake.root, "--database", lake.database])

    return run_cli


def test_rebuild_load_correct_and_backfill_end_to_end(spark, lake, run, tmp_path):
    landing_dir = tmp_path / "bucket" / "landing"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_bytes(
        csv_bytes(line(1), line(2, order_date="2022-04-01"))
    )
    run("rebuild", "--order-buckets", 2, 1, "--bucket", landing_dir.parent)

    raw_path = RAW_ORDERS.path(str(tmp_path))
    append_parquet_file(tmp_path, RAW_ORDERS, [line(3)])
    run("load", "--raw", raw_path, "--load-id", "first")
    append_parquet_file(
        tmp_path, RAW_ORDERS, [line(1, revenue=1.0, loaded_at=moment(1))]
    )
    run("correct", "--raw", raw_path, "--load-id", "second")
    run("backfill")

    run("sql", "SELECT month, total_revenue FROM sales_summary", "--store", "out")
    assert to_multiset(spark.read.parquet(lake.path("results", "out"))) == {
        (3, 19.0): 1,
        (4, 18.0): 1,
    }


def test_inferred_types_and_extra_columns_propagate_to_tables(lake, run, tmp_path):
    rows = [
        line(order_id, quantity=0.25, order_date="2022-04-01", channel="web")
        for order_id in "AB"
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(csv_bytes(*rows, columns=["channel", *SALES_COLUMNS]))
    run("rebuild", "--csv", csv_path, "--infer-types", "--date-format", "yyyy-MM-dd")

    curated_df = lake.sql("SELECT order_id, channel, gross_amount FROM curated_orders")
    assert to_multiset(curated_df) == {("A", "web", 2.5): 1, ("B", "web", 2.5): 1}
    summary_df = lake.sql(
        "SELECT month, total_orders, total_quantity_sold FROM sales_summary"
    )
    assert to_multiset(summary_df) == {(4, 2, 0.5): 1}


def test_stream_applies_tax_rate_and_date_format_options(lake, run, tmp_path):
    append_parquet_file(tmp_path, RAW_ORDERS, [line(order_date="1.2.2022")])
    run(
        "stream",
        "curated",
        "--data",
        tmp_path,
        "--tax-rate",
        0.1,
        "--date-format",
        "d.M.yyyy",
    )
    assert to_multiset(lake.curated.read(), "month", "gst") == {(2, 1.8): 1}


def test_stream_ingests_only_csv_files_from_bucket(lake, run, tmp_path):
    landing_dir = tmp_path / "my bucket" / "landing"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a+b é.csv").write_bytes(csv_bytes(line(1)))
    run("stream", "ingest", "--bucket", landing_dir.parent)
    assert to_multiset(lake.raw.read(), "raw_key") == {"raw/a+b é.csv": 1}

    zones = lake.raw, lake.processed, lake.curated, lake.aggregated
    files_before = [list_data_files(zone.path) for zone in zones]
    (landing_dir / "notes.txt").write_text("not an export")
    run("stream", "ingest", "--bucket", landing_dir.parent)
    assert [list_data_files(zone.path) for zone in zones] == files_before
    assert to_multiset(lake.aggregated.read(), "total_revenue") == {18.0: 1}


def test_load_rejects_unbucketed_lake(run):
    with pytest.raises(SystemExit, match="--order-buckets"):
        run("load", "--raw", "anywhere", "--load-id", "first")


def test_query_prints_result(run, data_root, capsys):
    cli.main(["query", "delivery_performance", "--data", str(data_root / "sf0.001")])
    assert "Medium" in capsys.readouterr().out
