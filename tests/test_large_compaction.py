from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.enrichment import enrich
from orderlake.plans.compaction import compact_curated
from tests.builders import to_multiset, list_data_files, make_df, line
from tests.writes import recorded_writes


def test_compacts_large_partitions_in_separate_tasks_without_shuffle(spark, lake):
    months_df = enrich(make_df(spark, [line(), line(order_date="soon")])).drop(
        "order_id"
    )
    df = (
        spark.range(150_000)
        .select(F.xxhash64("id").alias("order_id"))
        .crossJoin(months_df)
    )
    lake.curated.replace(df.repartition(3), arranged=True)
    with recorded_writes() as writes:
        report_df = compact_curated(lake)
    assert [write.shuffled for write in writes if "order_id" in write.columns] == [
        set()
    ]
    metrics = to_multiset(
        report_df, "rows_after", "total_orders", "files_before", "files_after"
    )
    assert metrics == {(150_000, 150_000, 3, 1): 2}
    assert len({file.name.split("-")[1] for file in list_data_files(lake.root)}) == 2
