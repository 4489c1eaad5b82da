"""Tests for the quality and toxicity classifiers. The insults are synthetic test data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import linear, queries, toxicity
from orderlake.llm.linear import SampleSize
from orderlake.llm.weak_labels import LabelModel, classify_quality
from orderlake.schema import LONG, struct
from tests.builders import to_multiset
from tests.llm.builders import (
    DOCUMENTS,
    column,
    documents,
    make_low_quality_texts,
    make_documents,
    prose,
    write_table,
)

INSULTS = ["numbskull", "nitwit", "dunderhead"]


def rude(seed):
    return f"{prose(seed, 40)} You {INSULTS[seed % 3].upper()}! {prose(-seed, 40)}"


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(5)
    tpr = np.array([0.98, 0.9, 0.8, 0.95, 0.7])
    tnr = np.array([0.6, 0.9, 0.8, 0.7, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, tpr, tnr)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(tpr, abs=0.03)
    assert model.on_bad == pytest.approx(tnr, abs=0.03)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean()


def test_quality_classifier_generalises_beyond_training_sample(spark):
    low_quality_texts = [
        text for seed in range(30) for text in make_low_quality_texts(seed)
    ]
    docs = documents(spark, [None, "", *low_quality_texts, *map(prose, range(400))])
    kept = column(classify_quality(docs, size=SampleSize(rows=200)), "kept")
    assert kept == [False] * 122 + [True] * 400


def test_quality_classifier_keeps_entire_clean_corpus(spark):
    docs = documents(spark, [prose(seed, 15 + 5 * seed) for seed in range(100)])
    assert all(column(classify_quality(docs), "kept"))


def test_quality_predictions_match_unseen_manual_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    scored = queries.weak_label_quality(spark, str(data_root / "sf0.01")).join(
        labels, "doc_id"
    )
    keep_rate = dict(scored.groupBy("quality").avg("predicted").collect())
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.05


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [*map(prose, range(200)), *[prose(0)] * 100, prose(1, 9000), None]
    )
    row_limited = to_multiset(
        linear.sample_distinct(docs, "text", SampleSize(rows=50)), "text"
    )
    assert 20 < len(row_limited) <= 50 and set(row_limited.values()) == {1}
    assert row_limited == to_multiset(
        linear.sample_distinct(docs.repartition(5), "text", SampleSize(rows=50)), "text"
    )
    char_limited = linear.sample_distinct(docs, "text", SampleSize(chars=20_000))
    assert 18_000 < char_limited.agg(F.sum(F.length("text"))).first()[0] <= 20_000


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    texts = (["foo bar", "foo foo baz"], ["bar", "baz bar", "foo", "baz"])
    columns = linear.hash_features(["foo", "bar", "baz"], 0)
    positive, unlabelled = (
        toxicity.toxicity_features(pa.array(t)).restricted(columns) for t in texts
    )
    weights = np.array([2.0, -1.0, -0.5, 0.1])

    def risk_terms(w):
        positive_mean, unlabelled_mean = (
            linear.predict_probabilities(x, w).mean() for x in (positive, unlabelled)
        )
        penalty = toxicity.SHRINKAGE * np.abs(w[:-1]).sum()
        return prior * (1 - positive_mean) + penalty, max(
            0, unlabelled_mean - prior * positive_mean
        )

    assert (risk_terms(weights)[1] == 0) == (prior == 0.95)
    expected = [
        (sum(risk_terms(weights + h)) - sum(risk_terms(weights - h))) / 2e-6
        for h in 1e-6 * np.eye(4)
    ]
    gradient = toxicity.risk_gradient(weights, positive, unlabelled, prior)
    assert gradient == pytest.approx(expected, abs=1e-8)


def test_detects_toxic_texts_in_unlabelled_data(spark):
    unlabelled = documents(
        spark, [*map(rude, range(100, 140)), *map(prose, range(158)), "", None]
    )
    model = toxicity.train_toxicity(
        documents(spark, map(rude, range(200, 260))), unlabelled, 0.2
    )
    assert column(model.score(unlabelled), "predicted") == [1] * 40 + [0] * 160


def test_detects_unseen_variants_of_short_insult(spark):
    def make_variant(seed):
        return f"{prose(seed, 40)} You oaf{seed}! {prose(-seed, 40)}"

    unlabelled = documents(
        spark, [*map(make_variant, range(100, 140)), *map(prose, range(160))]
    )
    toxic = documents(spark, map(make_variant, range(200, 980, 13)))
    model = toxicity.train_toxicity(toxic, unlabelled, 0.2)
    scores = column(model.score(unlabelled), "score")
    assert np.median(scores[:40]) > np.quantile(scores[40:], 0.95)


def test_scores_default_to_prior_without_training_examples(spark):
    docs = documents(spark, [rude(1), None])
    for toxic, unlabelled in [(docs.limit(0), docs), (docs, docs.limit(0))]:
        scores = column(
            toxicity.train_toxicity(toxic, unlabelled, 0.1).score(docs), "score"
        )
        assert scores == pytest.approx([0.1, 0.1])


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = [*map(rude, range(60)), *map(prose, range(140))]
    write_table(tmp_path, "documents", make_documents(texts), DOCUMENTS)
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(200)]
    results = []
    for flip in (False, True):
        is_toxic = [(n < 60) ^ (flip and held_out[n]) for n in range(200)]
        labels = [
            {"doc_id": n, "toxic": int(label)} for n, label in enumerate(is_toxic)
        ]
        labels += [{"doc_id": None, "toxic": 1}, {"doc_id": 999, "toxic": None}]
        write_table(tmp_path, "labels", labels, struct(doc_id=LONG, toxic=LONG))
        results.append(sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out


def test_toxicity_is_accurate_on_held_out_sample_documents(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    scored = queries.toxicity_scores(spark, str(data_root / "sf0.1")).filter("held_out")
    flag_rate = dict(
        scored.join(labels, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate[1] > 0.85 and flag_rate[0] < 0.01
