"""Build the history of order lines with their validity intervals (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import union_tables
from orderlake.operators.copies import drop_duplicates
from orderlake.operators.joins import join_lookup, split_by_sparse_keys
from orderlake.operators.running import with_running
from orderlake.schema import LOAD_COLUMNS, SALES_COLUMNS
from orderlake.sources.workspace import materialize


def build_line_history(
    processed: DataFrame, raw: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per order line and run of consecutive order versions containing it.

    An order's ``processed`` rows are its first version, and each load with valid rows for the
    order adds a version. ``valid_from`` and ``opened_by`` identify the load that starts the run
    (null for processed rows). ``valid_to`` and ``closed_by`` identify the load that ends it
    (null for current lines).
    """
    valid = cleaning.drop_invalid(raw.select(*SALES_COLUMNS, *LOAD_COLUMNS), rules)
    all_lines = union_tables(processed.select(*SALES_COLUMNS), valid)
    load = F.struct(*LOAD_COLUMNS)
    orders = all_lines.groupBy("order_id").agg(
        (F.min(load) < F.max(load)).alias("is_resent")
    )
    multi_version, single_version = split_by_sparse_keys(
        all_lines, orders.filter("is_resent"), ["order_id"]
    )
    # All lines of a single-version order are current, so they can skip the sort.
    current = drop_duplicates(single_version).select(*SALES_COLUMNS, *LOAD_COLUMNS)
    return union_tables(
        _collapse_version_runs(materialize(multi_version.distinct())),
        current.toDF(*SALES_COLUMNS, "valid_from", "opened_by"),
    )


def _collapse_version_runs(version_lines: DataFrame) -> DataFrame:
    """Collapse the distinct lines of every version of each order into validity intervals."""
    version_keys = ["order_id", *LOAD_COLUMNS]
    load = F.struct(*LOAD_COLUMNS)
    versions = with_running(
        version_lines.select(*version_keys).distinct(),
        ["order_id"],
        list(map(F.desc, LOAD_COLUMNS)),
        sums={"age": F.lit(1)},
        previous={"successor": load},
    )
    lines = with_running(
        join_lookup(version_lines, versions, version_keys),
        SALES_COLUMNS,
        ["age"],
        sums={"sighting": F.lit(1)},
    )
    # Gaps and islands: the difference between the counters is constant over consecutive versions.
    runs = lines.groupBy(*SALES_COLUMNS, F.col("age") - F.col("sighting")).agg(
        F.max_by(load, "age").alias("opening"),
        F.min_by("successor", "age").alias("closing"),
    )
    return runs.select(*SALES_COLUMNS, "opening.*", "closing.*").toDF(
        *SALES_COLUMNS, "valid_from", "opened_by", "valid_to", "closed_by"
    )
