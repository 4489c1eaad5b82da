"""Test operators and stages on nulls, empty and long texts, duplicates, no rows and name conflicts."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import fertility
from orderlake.llm.corpus import URL_RULES
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.mixing import OTHERS, mix_sources
from orderlake.llm.pseudonyms import pseudonymise
from orderlake.llm.segmentation import fit_unigram_model
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.toxicity import train_toxicity
from orderlake.llm.url_filter import classify_urls
from orderlake.llm.vocabularies import load_vocabularies
from orderlake.llm.weak_labels import classify_quality
from orderlake.sources.workspace import materialize
from tests.builders import to_multiset, make_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    BENCHMARK,
    DOCUMENTS,
    make_document,
    items,
    make_documents,
    prose,
    write_table,
)

# Names that the operators use for output or temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"n_words KEPT score labels spans matches fingerprint rule verdict log_odds _address".split(),
    *"slot block count group row rank lane ticket votes word weight bands replaced value".split(),
    *"_salt _right_0 _bands _digest _changed _text_hash text_hash a.b".split(),
    "odd `name",
]


def judge_fertility(docs):
    metrics_df = fertility.measure(docs, load_vocabularies())
    return fertility.apply_quality_rules(
        metrics_df, fertility.fit_quality_bands(metrics_df)
    )


def judge_by_own_words(pages):
    return classify_urls(pages, URL_RULES, fit_unigram_model(pages))


# Each operator, paired with the conflicting columns that its output overwrites.
OPERATORS = {
    "fertility": (judge_fertility, "n_words KEPT"),
    "urls": (judge_by_own_words, "rule verdict log_odds"),
    "main_text": (extract_main_text, ""),
    "weak_labels": (classify_quality, "score KEPT"),
    "licenses": (scan_licenses, "n_words matches labels score"),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.withColumn("item_id", F.col("doc_id"))
        ),
        "n_words spans",
    ),
    "toxicity": (
        lambda docs: train_toxicity(docs.limit(4), docs, 0.3).score(docs),
        "score",
    ),
    "pseudonyms": (
        lambda docs: pseudonymise(docs, b"made up for the test"),
        "replaced",
    ),
    "mixing": (lambda docs: mix_sources(docs, {"web": 3, OTHERS: 1}), "slot block"),
}


@pytest.fixture(scope="module")
def awkward(spark):
    rows = make_documents(
        [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(1, 6))]
    )
    rows += [rows[-1], rows[-1], dict.fromkeys(DOCUMENTS.names)]
    rows += [
        make_document(n, prose(n)) | {name: None}
        for n, name in enumerate(DOCUMENTS.names, 50)
    ]
    invalid_utf8 = F.when(
        F.col("doc_id") == 3, F.unhex(F.lit("6F6EFF65")).cast("string")
    )
    docs = make_df(spark, rows, DOCUMENTS).withColumn(
        "text", F.coalesce(invalid_utf8, "text")
    )
    page_columns = {"html": F.col("text"), "url": F.concat(F.lit("http://"), "text")}
    extra_columns = {
        name: F.create_map(F.lit(1), F.lit(name)) for name in CONFLICTING_COLUMNS
    }
    return materialize(docs.withColumns(page_columns | extra_columns))


def assert_extra_columns_preserved(rows, overwritten):
    for row, name in product(rows, set(CONFLICTING_COLUMNS) - set(overwritten.split())):
        assert row[name] == {1: name}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_extra_columns(awkward, name):
    operator, overwritten = OPERATORS[name]
    result = operator(awkward)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == to_multiset(awkward, "doc_id")
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert_extra_columns_preserved(rows, overwritten)
    assert not any(
        isinstance(rows[0][column.lower()], dict) for column in overwritten.split()
    )

    empty_result = operator(awkward.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


def test_every_row_is_assigned_a_near_duplicate_group(awkward):
    groups = near_duplicate_groups(awkward)
    assert to_multiset(groups, "doc_id") == to_multiset(awkward, "doc_id")
    assert to_multiset(groups.filter("fingerprint = 0"), "component_id") == {0: 5}
    assert near_duplicate_groups(awkward.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("name", "n_kept"),
    {
        "quality_rules": 12,
        "near_dedup": 18,
        "decontamination": 24,
        "pii": 24,
        "mixing": 24,
    }.items(),
)
def test_stage_returns_expected_row_count_and_preserves_columns(
    spark, awkward, tmp_path, private_key, name, n_kept
):
    write_table(tmp_path, "benchmark", items([None, "", prose(1, 12)]), BENCHMARK)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, awkward, str(tmp_path))
    rows = result.collect()
    assert len(rows) == n_kept
    assert name == "mixing" or result.dtypes == awkward.dtypes
    assert_extra_columns_preserved(rows, "slot block" if name == "mixing" else "")

    empty_result = stage(spark, awkward.limit(0), str(tmp_path))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
