from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.money import Total, money_sum, rounded_mean, round_to_cents
from tests.builders import INF, evaluate_expression, make_df

AMOUNTS_SCHEMA = schema.struct(group=schema.INT, amount=schema.DOUBLE)


def sum_and_round_to_cents(amounts: list[float], divisor: int = 1) -> float:
    with localcontext(prec=60):
        exact = sum(Decimal(repr(amount)) for amount in amounts) / divisor
        return float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def make_amounts_df(spark, groups: list[list[float]]):
    rows = [
        {"group": n, "amount": amount}
        for n, group in enumerate(groups)
        for amount in group
    ]
    return make_df(spark, rows, AMOUNTS_SCHEMA)


def test_rounding_uses_shortest_decimal_representation(spark):
    values = [1.005, 2.675, -0.125, 1.25 * 0.18]
    rounded = evaluate_expression(
        spark, round_to_cents(F.col("value")), values, schema.DOUBLE
    )
    assert rounded == [1.01, 2.68, -0.13, 0.22]


@pytest.mark.parametrize("partitions", [1, 11])
def test_sums_and_means_match_decimal_arithmetic(spark, partitions):
    rng = random.Random(1)

    def generate_amount() -> float:
        magnitude = 10 ** rng.choice([0, 2, 4, 13])
        return round(rng.uniform(-1, 3) * magnitude, rng.randrange(5))

    groups = [
        [generate_amount() for _ in range(rng.randrange(1, 9))] for _ in range(500)
    ]
    groups += [
        [0.1, 0.2, 0.005],
        [0.004999999999999999],
        [1e15, 0.01, -1e15],
        [-1.0] + [0.0] * 7,
    ]
    totals_df = (
        make_amounts_df(spark, groups)
        .repartition(partitions)
        .groupBy("group")
        .agg(money_sum("amount"), rounded_mean("amount"))
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (n, sum_and_round_to_cents(group), sum_and_round_to_cents(group, len(group)))
        for n, group in enumerate(groups)
    ]


def test_merged_totals_are_rounded_only_once(spark):
    amounts_df = make_amounts_df(spark, [[0.004], [0.004], [1.0]])
    partial_totals_df = amounts_df.groupBy("group").agg(
        Total.of("amount").pack().alias("part")
    )
    assert partial_totals_df.agg(Total.merge("part").rounded()).first()[0] == 1.01


def test_totals_include_amounts_outside_decimal_range(spark):
    groups = [[1.0, INF], [1e300, 1.0], [9e17] * 20, [INF, -INF]]
    totals = dict(
        make_amounts_df(spark, groups)
        .groupBy("group")
        .agg(money_sum("amount"))
        .collect()
    )
    assert math.isnan(totals.pop(3))
    assert totals == {0: INF, 1: 1e300, 2: pytest.approx(1.8e19)}


def test_empty_input_has_zero_sum_and_null_mean(spark):
    totals_df = make_amounts_df(spark, []).agg(
        money_sum("amount"), rounded_mean("amount")
    )
    assert tuple(totals_df.first()) == (0.0, None)
