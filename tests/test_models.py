"""Test that the models beat simple baselines on held-out rows without data leakage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from orderlake.models import anomalies, forecast, line_models, recommendations, segments
from orderlake.operators.enrichment import enrich
from orderlake.queries.estimates import FORECAST_START, TRAINING_CUTOFF
from orderlake.sources.feed import PROCESSED_ORDERS
from tests import odd_rows
from tests.builders import to_multiset, make_df, line, read_table_rows


@pytest.fixture(scope="module")
def processed(spark, data_root):
    return PROCESSED_ORDERS.read(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def few_rows(data_root) -> list[dict]:
    return read_table_rows(data_root / "sf0.001", PROCESSED_ORDERS) + odd_rows.PROCESSED


def split(processed_df, cutoff=TRAINING_CUTOFF) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = enrich(processed_df).dropna().toArrow().to_pandas()
    return pdf[pdf.order_date < cutoff], pdf[pdf.order_date >= cutoff]


def mean_squared_error(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual) ** 2).mean(skipna=False)


def test_rating_model_beats_delivery_category_baseline(processed):
    train_pdf, test_pdf = split(processed)
    mean_ratings = train_pdf.groupby("delivery_category").customer_rating.mean()
    baseline_mse = mean_squared_error(
        test_pdf.delivery_category.map(mean_ratings), test_pdf.customer_rating
    )
    scored_pdf = line_models.predict_ratings(processed, TRAINING_CUTOFF).toPandas()
    assert (
        len(scored_pdf) == len(test_pdf)
        and scored_pdf.predicted_rating.between(0, 5).all()
    )
    assert (
        mean_squared_error(scored_pdf.predicted_rating, scored_pdf.customer_rating)
        < 0.9 * baseline_mse
    )


def test_slow_delivery_model_beats_region_baseline(processed):
    train_pdf, test_pdf = split(processed)
    is_slow = train_pdf.delivery_days > 5
    region_rates = test_pdf.region.map(is_slow.groupby(train_pdf.region).mean()).fillna(
        is_slow.mean()
    )
    baseline_mse = mean_squared_error(region_rates, test_pdf.delivery_days > 5)
    scored_pdf = line_models.predict_slow_deliveries(
        processed, TRAINING_CUTOFF
    ).toPandas()
    assert (
        len(scored_pdf) == len(test_pdf)
        and scored_pdf.slow_probability.between(0, 1).all()
    )
    assert (
        mean_squared_error(scored_pdf.slow_probability, scored_pdf.is_slow)
        < 0.9 * baseline_mse
    )


@pytest.mark.parametrize(
    ("predict", "column", "outcome"),
    [
        (line_models.predict_ratings, "predicted_rating", {"customer_rating": 0.5}),
        (
            line_models.predict_slow_deliveries,
            "slow_probability",
            {"delivery_days": 20},
        ),
    ],
    ids=["rating", "slow delivery"],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, few_rows, predict, column, outcome
):
    unseen_row = line(
        -1, order_date="7/1/2022", region="Atlantis", product_category="Kites"
    )
    predictions = []
    for holdout_rows in ([unseen_row], [unseen_row | outcome] * 500):
        scored_df = predict(make_df(spark, few_rows + holdout_rows), TRAINING_CUTOFF)
        predictions += list(to_multiset(scored_df.filter("order_id = -1"), column))
    assert predictions == [pytest.approx(predictions[0], abs=1e-9)] * 2


@pytest.mark.parametrize(
    ("history", "rating", "risk"), [([], 2.5, 0.5), ([line()], 4.0, 0.0)]
)
def test_predicts_with_little_or_no_training_data(spark, history, rating, risk):
    df = make_df(spark, [*history, line(order_date="8/1/2022", delivery_days=9)])
    assert (
        line_models.predict_ratings(df, TRAINING_CUTOFF).first().predicted_rating
        == rating
    )
    scored_df = line_models.predict_slow_deliveries(df, TRAINING_CUTOFF)
    assert scored_df.first().slow_probability == risk


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    orders_df = PROCESSED_ORDERS.read(spark, str(data_root / "sf0.1"))
    train_pdf, test_pdf = split(orders_df, FORECAST_START)
    monthly_revenue = (
        pd.concat([train_pdf, test_pdf])
        .groupby(["region", "year", "month"])
        .revenue.sum()
    )
    forecasts = forecast.forecast_revenue(enrich(orders_df), FORECAST_START).collect()

    assert Counter(row[:3] for row in forecasts) == {
        (region, 2022, month): 1
        for region in train_pdf.region.unique()
        for month in (10, 11, 12)
    }
    model_error = baseline_error = 0.0
    for region, year, month, actual, predicted in forecasts:
        assert actual == pytest.approx(
            monthly_revenue.get((region, year, month), 0), abs=0.006
        )
        model_error += abs(predicted - actual)
        baseline_error += abs(
            monthly_revenue.get((region, year - 1, month), 0) - actual
        )
    assert model_error < 0.8 * baseline_error


def test_forecast_ignores_holdout_rows_and_handles_short_history(spark, few_rows):
    history = [
        *few_rows,
        *odd_rows.EXTREME_VALUE_ROWS,
        line(order_date="1/1/1970", region="Long ago"),
    ]
    holdout_rows = [
        line(order_date="10/1/2022", region=name, revenue=9e5)
        for name in ("North", "New")
    ]
    columns = "region", "year", "month", "forecast_revenue"
    forecasts = [
        to_multiset(
            forecast.forecast_revenue(enrich(make_df(spark, rows)), FORECAST_START),
            *columns,
        )
        for rows in (history, history + holdout_rows)
    ]
    assert forecasts[0] == forecasts[1]
    assert ("Long ago", 2022, 12, 0.0) in forecasts[0]
    assert all(0 <= row[-1] < float("inf") for row in forecasts[0])


def test_recommendation_hit_rate_beats_popularity_baseline(processed):
    train_pdf, test_pdf = split(processed)
    train_purchases = train_pdf.groupby("customer_id").product_category.agg(set)
    test_purchases = test_pdf.groupby("customer_id").product_category.agg(set)
    buyer_counts = train_pdf.groupby("product_category").customer_id.nunique()
    popular = sorted(
        buyer_counts.index, key=lambda category: (-buyer_counts[category], category)
    )
    result_pdf = recommendations.recommend_categories(
        enrich(processed), TRAINING_CUTOFF
    ).toPandas()
    recommended = result_pdf.groupby("customer_id").product_category.agg(set)

    model_hits = baseline_hits = 0
    for customer_id, purchased in train_purchases.items():
        assert len(recommended[customer_id] - purchased) == 3
        relevant = test_purchases.get(customer_id, set())
        model_hits += bool(relevant & recommended[customer_id])
        baseline_hits += bool(
            relevant.intersection(
                [name for name in popular if name not in purchased][:3]
            )
        )
    assert len(result_pdf) == 3 * len(train_purchases)
    assert model_hits > baseline_hits


def test_recommends_all_unpurchased_categories_and_ignores_holdout_rows(spark):
    baskets = {1: "abc", 2: "a", 3: "d", 4: "abcd"}
    rows = [
        line(customer_id=n, product_category=name)
        for n in baskets
        for name in baskets[n]
    ]
    rows += [
        line(customer_id=n, product_category="e", order_date="7/1/2022") for n in (2, 5)
    ]
    result_df = recommendations.recommend_categories(
        enrich(make_df(spark, rows)), TRAINING_CUTOFF
    )
    assert to_multiset(result_df, "customer_id", "product_category") == {
        (n, name): 1
        for n, names in baskets.items()
        for name in set("abcd") - set(names)
    }
    assert to_multiset(result_df, "position") == {1: 3, 2: 2, 3: 2}


def test_nearly_all_customers_are_assigned_to_nearest_centroid(processed):
    segments_pdf = (
        segments.segment_customers(processed)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    lines_pdf = processed.toPandas()
    by_customer = lines_pdf.assign(discount=lines_pdf.discount.clip(0, 1)).groupby(
        "customer_id"
    )
    assert np.allclose(
        segments_pdf.log_orders, np.log1p(by_customer.order_id.nunique())
    )
    assert np.allclose(segments_pdf.log_revenue, np.log1p(by_customer.revenue.sum()))
    assert np.allclose(segments_pdf.mean_discount, by_customer.discount.mean())

    features = segments_pdf[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.99


@pytest.mark.parametrize(
    "revenues", [[5.0], [1.0, 2.0, 3.0], [0.0, 0.01, 0.02, 0.03, 1e9]]
)
def test_segment_count_matches_distinct_feature_vectors(spark, revenues):
    revenues_with_duplicates = revenues + revenues[:1] * 50
    rows = [
        line(customer_id=n, revenue=value)
        for n, value in enumerate(revenues_with_duplicates)
    ]
    segments_df = segments.segment_customers(make_df(spark, rows))
    segments_by_revenue = [
        segment
        for _, segment in sorted(to_multiset(segments_df, "log_revenue", "segment"))
    ]
    assert segments_by_revenue == list(range(1, len(revenues) + 1))


def test_injected_anomalies_score_far_above_normal_rows(spark, processed):
    base_values = {
        "region": "Metro",
        "quantity": 2,
        "unit_price": 22.0,
        "discount": 0.15,
        "revenue": 37.4,
    }
    cases = {
        "unit_price": {"unit_price": 2200.0, "revenue": 3740.0},
        "quantity": {"quantity": 900, "revenue": 16830.0},
        "revenue": {"revenue": 374.0},
        "discount": {"discount": 1.0, "revenue": 0.0},
        "delivery_days": {"delivery_days": 120},
        "ordinary": {},
    }
    rows = [
        line(-1, **base_values | overrides, payment_method=name)
        for name, overrides in cases.items()
    ]
    scored_pdf = anomalies.add_anomaly_scores(
        processed.union(make_df(spark, rows))
    ).toPandas()
    injected_pdf = scored_pdf[scored_pdf.order_id == -1].set_index("payment_method")

    assert (
        len(scored_pdf) == processed.count() + len(rows)
        and np.isfinite(scored_pdf.unusual_score).all()
    )
    assert injected_pdf.unusual_score["ordinary"] < scored_pdf.unusual_score.median()
    injected_pdf = injected_pdf.drop("ordinary")
    assert (
        injected_pdf.unusual_score > max(5, scored_pdf.unusual_score.quantile(0.95))
    ).all()
    assert list(injected_pdf.main_signal) == list(injected_pdf.index)


def test_rating_model_learns_high_cardinality_category_effects(spark):
    category_rows = [
        line(product_category=str(n), customer_rating=1.0 + n % 2 * 4)
        for n in range(400)
    ]
    holdout_rows = [row | {"order_date": "8/1/2022"} for row in category_rows]
    scored_df = line_models.predict_ratings(
        make_df(spark, category_rows * 30 + holdout_rows), TRAINING_CUTOFF
    )
    assert all(
        abs(row.predicted_rating - row.customer_rating) < 1
        for row in scored_df.collect()
    )


def test_three_year_old_outlier_has_small_effect_on_forecast(spark):
    order_dates = [
        f"{month}/1/{year}" for month in range(1, 13) for year in range(2019, 2023)
    ]
    baseline_rows = [
        line(order_date=order_date, revenue=1e5) for order_date in order_dates
    ] * 10
    forecasts = [
        forecast.forecast_revenue(
            enrich(make_df(spark, rows)), FORECAST_START, 1
        ).first()[-1]
        for rows in (
            baseline_rows,
            [*baseline_rows, line(order_date="6/1/2019", revenue=1e9)],
        )
    ]
    assert forecasts[0] == 1e6 and 0 < abs(forecasts[1] - 1e6) < 1e3


def test_anomaly_scores_change_smoothly_with_peer_group_size(spark):
    rows = [line(unit_price=10.0 + n % 20) for n in range(2000)]
    for group_size in (28, 29, 30, 31):
        rows += [
            line(product_category=str(group_size), unit_price=500.0, revenue=900.0)
        ] * group_size
    scored_df = anomalies.add_anomaly_scores(make_df(spark, rows)).filter(
        "unit_price = 500"
    )
    scores_by_size = sorted(to_multiset(scored_df, "product_category", "unusual_score"))
    scores = [score for _, score in scores_by_size]
    assert scores[0] > 5 and scores[1:] == pytest.approx(scores[:-1], rel=0.03)


def test_empty_clusters_are_reinitialized_from_farthest_points(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: np.zeros((5, 3)))
    rows = [line(customer_id=n, revenue=float(n**3)) for n in range(40)]
    assert set(
        to_multiset(segments.segment_customers(make_df(spark, rows)), "segment")
    ) == {1, 2, 3, 4, 5}
