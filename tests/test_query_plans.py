"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from orderlake.cli import QUERIES
from orderlake.operators import cleaning
from orderlake.operators.summary import summarize
from orderlake.plans import incremental, stages
from orderlake.queries import read_raw_lines, sales, steps
from orderlake.session import scoped_settings
from orderlake.sources.feed import PROCESSED_ORDERS
from tests.builders import list_data_files


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(sales, name) or hasattr(steps, name)]
)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_by_region", {"order_id", "region", "revenue"}),
        ("delivery_percentiles", {"order_date", "region", "delivery_days"}),
        (
            "gst_by_quarter",
            {"order_date", "region", "quantity", "unit_price", "discount"},
        ),
        ("recover_order_dates", {"order_date"}),
    ],
)
def test_scan_prunes_unused_columns(spark, data_dir, plan_of, name, columns):
    assert get_scanned_columns(plan_of(QUERIES[name](spark, data_dir))) == columns


def test_cleaning_filters_are_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(cleaning.clean(read_raw_lines(spark, data_dir)))
    assert (
        "GreaterThan(quantity,0)" in plan
        and "LessThanOrEqual(customer_rating,5.0)" in plan
    )


def test_quality_report_scans_input_once(spark, data_dir, plan_of):
    assert (
        count_nodes(
            plan_of(cleaning.quality_report(read_raw_lines(spark, data_dir))), "Scan"
        )
        == 1
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir, plan_of):
    customers_plan = plan_of(QUERIES["top_customers_by_region"](spark, data_dir))
    assert count_nodes(customers_plan, "WindowGroupLimit") == 2
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["summary_preview"](spark, data_dir)
    )


def test_summary_refresh_prunes_partitions_and_columns(spark, data_dir, lake, plan_of):
    stages.curate(lake, PROCESSED_ORDERS.read(spark, data_dir))
    affected_df = lake.curated.read().filter(incremental.in_months([2022 * 12, None]))
    plan = plan_of(summarize(affected_df))
    assert re.search(r"PartitionFilters: \[.*year", plan)
    assert not {"customer_id", "order_date", "unit_price"} & get_scanned_columns(plan)


def test_skewed_null_date_partition_is_written_by_multiple_tasks(
    spark, data_root, lake
):
    processed_df = PROCESSED_ORDERS.read(spark, str(data_root / "sf0.01"))
    lake.processed.replace(processed_df.repartition(6))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        stages.curate(lake, lake.processed.read())
    (null_partition_dir,) = Path(lake.curated.path).glob("year=_*")
    assert len(list_data_files(str(null_partition_dir))) > 1
