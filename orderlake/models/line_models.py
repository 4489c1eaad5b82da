"""Linear models that train on order lines before a cutoff date and score later ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import clamp
from orderlake.functions.dates import parse_date
from orderlake.functions.labels import fold_label
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.joins import join_lookup
from orderlake.schema import LABEL_COLUMNS
from orderlake.sources.workspace import materialize, materialize_scope

# Hash buckets for categorical features, bounding model size. Each used bucket gets a coefficient.
_CELLS = 2**22

_DIGITS = 6

# Delivery times outside this range are data entry errors and don't reflect the actual duration.
_PLAUSIBLE_DAYS = (1, 30)


def predict_ratings(
    processed: DataFrame, cutoff: date, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return lines dated on or after ``cutoff`` with a ridge regression ``predicted_rating``.

    Without training data, the prediction defaults to the midpoint of the rating scale.
    """
    order_date = parse_date("order_date", terms.date_formats)
    delivery_days = F.col("delivery_days")
    is_plausible = delivery_days.between(*_PLAUSIBLE_DAYS)
    model = _LineModel(
        target=_round_to_step(F.col("customer_rating"), 0.1),
        labels={
            "category": fold_label("product_category"),
            "days": F.when(is_plausible, delivery_days.cast("string")).otherwise(
                "implausible"
            ),
        },
        numbers={
            "days": F.when(is_plausible, delivery_days).otherwise(0),
            "discount": _round_to_step(clamp("discount", 0.0, 0.6) * 10, 0.5),
            "price": _log_price(step=0.5),
        },
        # Shrink each categorical coefficient as if about ten more of its rows had shown no effect.
        estimator=lambda row_count: LinearRegression(
            regParam=10 / row_count, standardization=False
        ),
        response=lambda score: clamp(score, 0.0, 5.0),
    )
    train_df = processed.filter(order_date < cutoff)
    test_df = processed.filter(order_date >= cutoff)
    return model.predict(train_df, test_df, "predicted_rating", default=2.5)


def predict_slow_deliveries(
    processed: DataFrame, cutoff: date, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return lines dated on or after ``cutoff`` with ``is_slow`` and ``slow_probability``.

    The logistic regression uses only features known when the order is placed. Without training
    data, the probability defaults to 0.5.
    """
    order_date = parse_date("order_date", terms.date_formats)
    is_slow = F.col("delivery_days") > terms.medium_days
    model = _LineModel(
        target=is_slow,
        labels={"month": F.month(order_date).cast("string")}
        | {name: fold_label(name) for name in LABEL_COLUMNS},
        numbers={"price": _log_price(step=1.0)},
        estimator=lambda row_count: LogisticRegression(
            regParam=1 / row_count, standardization=False, maxIter=30, tol=1e-4
        ),
        response=lambda score: 1 / (1 + F.exp(-score)),
    )
    test_df = processed.filter(order_date >= cutoff).withColumn("is_slow", is_slow)
    return model.predict(
        processed.filter(order_date < cutoff), test_df, "slow_probability", default=0.5
    )


@dataclass(frozen=True)
class _LineModel:
    """Linear model of ``target`` on categorical (``labels``) and numeric (``numbers``) features.

    ``response`` maps the linear predictor to the final prediction.
    """

    target: Column
    labels: Mapping[str, Column]
    numbers: Mapping[str, Column]
    estimator: Callable[[int], LinearRegression | LogisticRegression]
    response: Callable[[Column], Column]

    def predict(
        self, train_df: DataFrame, test_df: DataFrame, output_col: str, default: float
    ) -> DataFrame:
        """Fit the model on ``train_df`` and add its predictions to ``test_df`` as ``output_col``.

        Training rows are first counted by target and feature combination. That is the only pass
        over them; the estimator iterates over the weighted combinations.
        """
        hashes = (F.xxhash64(F.lit(key), value) for key, value in self.labels.items())
        buckets = [F.pmod(value, _CELLS) for value in hashes]
        combinations = train_df.groupBy(
            self.target.cast("double").alias("label"),
            F.array(*buckets).cast("array<string>").alias("cells"),
            *(value.alias(key) for key, value in self.numbers.items()),
        ).count()
        with materialize_scope(train_df.sparkSession):
            examples = materialize(combinations)
            row_count, min_target, max_target = examples.agg(
                F.sum("count"), F.min("label"), F.max("label")
            ).first()
            if min_target == max_target:
                return test_df.withColumn(
                    output_col, F.lit(min_target if row_count else default)
                )
            stages = [
                CountVectorizer(
                    inputCol="cells", outputCol="indicators", vocabSize=_CELLS
                ),
                VectorAssembler(
                    inputCols=[*self.numbers, "indicators"], outputCol="features"
                ),
                self.estimator(row_count).setWeightCol("count"),
            ]
            encoder, _, model = Pipeline(stages=stages).fit(examples).stages

        # Round for reproducibility: the low-order digits depend on task completion order.
        coefficients = model.coefficients.toArray().round(_DIGITS)
        slopes, bucket_coefs = np.split(coefficients, [len(self.numbers)])
        coef_lookup = pa.table(
            {"_cell": list(map(int, encoder.vocabulary)), "_effect": bucket_coefs}
        )
        coef_lookup = test_df.sparkSession.createDataFrame(coef_lookup)
        terms = (
            value * slope
            for value, slope in zip(self.numbers.values(), slopes.tolist())
        )
        scored = test_df.withColumn(
            output_col, round(model.intercept, _DIGITS) + sum(terms)
        )
        for bucket in buckets:
            scored = (
                join_lookup(
                    scored.withColumn("_cell", bucket), coef_lookup, ["_cell"], "left"
                )
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
                )
                .drop("_cell", "_effect")
            )
        return scored.withColumn(output_col, self.response(F.col(output_col)))


def _log_price(step: float) -> Column:
    """Return the rounded log price, clamped so a misplaced decimal point can't skew the fit."""
    return _round_to_step(F.log(clamp("unit_price", 1.0, 10_000.0)), step)


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step
