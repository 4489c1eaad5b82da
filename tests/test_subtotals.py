from __future__ import annotations

import random

from orderlake.operators.enrichment import enrich
from orderlake.reports.subtotals import DIMENSIONS, sales_subtotals
from tests.builders import make_df, line
from tests.writes import get_node_input_columns


def test_counts_distinct_orders_per_grouping_set_without_exploding_order_ids(
    spark, many_partitions
):
    rng = random.Random(7)
    choices = {
        "order_id": [None, *range(30)],
        "region": ["North", "South", None],
        "product_category": ["Toys", "Books", "Tools"],
        "order_date": ["3/1/2022", "4/1/2022", "3/1/2021", "soon"],
    }
    rows = [
        line(**{name: rng.choice(choices[name]) for name in choices})
        for _ in range(150)
    ]
    curated_df = enrich(make_df(spark, rows))
    subtotals_df = sales_subtotals(curated_df)
    curated_rows = curated_df.collect()
    assert "order_id" not in get_node_input_columns(subtotals_df, "Generate")
    for group in subtotals_df.collect():
        group_keys = [
            name for flag, names in DIMENSIONS.items() if group[flag] for name in names
        ]
        order_ids = {
            row.order_id
            for row in curated_rows
            if all(row[key] == group[key] for key in group_keys)
        }
        assert group.total_orders == len(order_ids - {None})
