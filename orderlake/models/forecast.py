"""Forecast monthly revenue per region from company-wide seasonality and growth.

A few mispriced lines can double a region's monthly revenue, whereas the total line count across
regions is stable. The forecast therefore projects that count from prior years and multiplies it by
the region's typical revenue per company-wide line. A region with high volume in the same month
last year is blended towards its own revenue for that month, which preserves regional seasonality.

All history is used, with exponentially decaying weights. Outlier months are damped, not dropped.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import lookup
from orderlake.functions.dates import month_number, year_and_month
from orderlake.functions.money import money_sum, round_to_cents
from orderlake.sources.workspace import materialize

_MONTHS_PER_YEAR = 12

# With this many lines in the same month last year, a region's own revenue gets half the weight.
_CREDIBLE_LINES = 2_000

# Cap on the yearly growth factor, up or down. Larger changes suggest a ramp-up or a data gap.
_MAX_GROWTH = 2.0

# Historical revenue per line is capped at this value to keep forecasts finite.
_MAX_REVENUE = 1e15

# Weight of a month relative to the same month a year later.
_YEARLY_DECAY = 0.2

# Maximum influence of a month on a mean, as a fraction of the recent median.
_MAX_PULL = 0.25


def forecast_revenue(
    curated: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return forecast and actual revenue per known region for ``months`` from ``first_month``."""
    if first_month.day != 1 or not 1 <= months <= _MONTHS_PER_YEAR:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months"
        )
    start = first_month.year * _MONTHS_PER_YEAR + first_month.month - 1
    offset = F.col("offset")
    revenue = F.col("revenue")
    capped_revenue = F.least(revenue, F.lit(_MAX_REVENUE))
    monthly = materialize(
        curated.withColumn("offset", month_number() - start)
        .groupBy("region", "offset")
        .agg(
            F.count("*").alias("lines"),
            money_sum(F.when(offset >= 0, revenue).otherwise(capped_revenue)).alias(
                "revenue"
            ),
        )
    )
    volume = dict(
        sorted(monthly.filter(offset < 0).groupBy("offset").sum("lines").collect())
    )

    def build_month_struct(horizon: int) -> Column:
        year, month = year_and_month(start + horizon)
        return F.struct(
            F.lit(year).alias("year"),
            F.lit(month).alias("month"),
            _sum_for_month("revenue", horizon).alias("actual_revenue"),
            round_to_cents(F.greatest(_forecast(volume, horizon), F.lit(0.0))).alias(
                "forecast_revenue"
            ),
        )

    month_structs = F.array(*map(build_month_struct, range(months)))
    return (
        monthly.groupBy("region")
        .agg(F.min("offset").alias("first_offset"), month_structs.alias("figures"))
        .filter("first_offset < 0")
        .select("region", F.inline("figures"))
    )


def _forecast(volume: Mapping[int, int], horizon: int) -> Column:
    """Build a region's forecast aggregate. ``volume`` maps month offsets to total line counts."""
    recent_volume = {
        offset: count for offset, count in volume.items() if offset >= -_MONTHS_PER_YEAR
    }
    if not recent_volume:
        return F.lit(0.0)
    growth = _yearly_growth_factor(volume)
    projections = {
        month: count * growth ** ((horizon - month) // _MONTHS_PER_YEAR)
        for month, count in volume.items()
        if (horizon - month) % _MONTHS_PER_YEAR == 0 and _decay_weight(month) > 0
    }
    last_year = horizon - _MONTHS_PER_YEAR
    forecast_volume = _exponentially_weighted_mean(
        {last_year: median(recent_volume.values())} | projections
    )
    pooled_forecast = _revenue_per_line(volume, recent_volume) * forecast_volume

    region_volume = _sum_for_month("lines", last_year)
    weight = region_volume / (region_volume + _CREDIBLE_LINES)
    return (
        weight * _sum_for_month("revenue", last_year) * growth
        + (1 - weight) * pooled_forecast
    )


def _yearly_growth_factor(volume: Mapping[int, int]) -> float:
    """Estimate the year-over-year growth factor of the total line count."""
    comparable_months = (
        month for month in volume if month - _MONTHS_PER_YEAR in volume
    )
    ratios = {
        month: volume[month] / volume[month - _MONTHS_PER_YEAR]
        for month in comparable_months
    }
    median_ratio = median(
        [ratio for month, ratio in ratios.items() if month >= -_MONTHS_PER_YEAR]
        or [1.0]
    )
    influences = {
        month: math.tanh((ratio / median_ratio - 1) / _MAX_PULL)
        for month, ratio in ratios.items()
    }
    growth = median_ratio * (
        1 + _MAX_PULL * _exponentially_weighted_mean({-1: 0.0} | influences)
    )
    return min(max(growth, 1 / _MAX_GROWTH), _MAX_GROWTH)


def _revenue_per_line(
    volume: Mapping[int, int], recent_volume: Mapping[int, int]
) -> Column:
    """Aggregate a region's revenue per company-wide line over the months in which it had sales."""
    median_rate = _median(
        [
            _sum_for_month("revenue", offset) / count
            for offset, count in recent_volume.items()
        ]
    )
    weights = {month: _decay_weight(month) * count for month, count in volume.items()}
    history = F.collect_list(F.when(F.col("offset") < 0, F.struct("offset", "revenue")))

    def add_influence(acc: Column, month: Column) -> Column:
        ratio = F.try_divide(
            month["revenue"] / lookup(volume, month["offset"]), median_rate
        )
        return acc + lookup(weights, month["offset"]) * F.tanh((ratio - 1) / _MAX_PULL)

    influence = F.aggregate(F.sort_array(history), F.lit(0.0), add_influence) / sum(
        weights.values()
    )
    return median_rate * (1 + _MAX_PULL * F.coalesce(influence, F.lit(0.0)))


def _decay_weight(month: int) -> float:
    return _YEARLY_DECAY ** (-month / _MONTHS_PER_YEAR)


def _exponentially_weighted_mean(values_by_month: Mapping[int, float]) -> float:
    return fmean(values_by_month.values(), list(map(_decay_weight, values_by_month)))


def _sum_for_month(column: str, offset: int) -> Column:
    return F.sum(F.when(F.col("offset") == offset, F.col(column)).otherwise(0))


def _median(values: list[Column]) -> Column:
    sorted_values = F.sort_array(F.array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2
