from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, queries_sql
from orderlake.llm.decontamination import (
    REDACTION_MARKER,
    SearchConfig,
    decontaminate,
    find_contamination,
)
from orderlake.llm.fm_index import PADDING, FmIndex, build_suffix_array
from orderlake.llm.words import Words
from orderlake.session import scoped_settings
from orderlake.sources import workspace
from tests.builders import make_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    BENCHMARK,
    DOCUMENTS,
    assert_leading_columns_match_sql,
    column,
    documents,
    items,
    make_documents,
    prose,
    read_sample_rows,
    write_table,
)


def make_two_letter_texts(seed, count, max_words):
    """Generate texts from a two-word vocabulary so n-grams overlap, repeat and match many items."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aB", k=rng.randint(7, max_words))) for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 2**40]), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=70), min_size=1),
    st.text("abcd", min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(texts, phrase):
    words = Words.split(pa.array([" ".join(text) for text in texts]))
    ids = [words.ids_of(pa.array([letter]))[0] for letter in phrase]
    index = FmIndex(words)
    (first_row,), (n_matches,) = index.search(np.array([[PADDING, *ids]]))
    assert sorted(index.locate(np.arange(first_row, first_row + n_matches))) == [
        offset + start
        for text, offset in zip(texts, words.offsets)
        for start in range(len(text))
        if text.startswith(phrase, start)
    ]


def test_contamination_matches_sql(spark, data_root, tmp_path):
    texts = [row["text"] for row in read_sample_rows(data_root, "documents")]
    texts += [*EDGE_CASE_TEXTS, *make_two_letter_texts(1, 40, 90)]
    item_rows = items(
        [row["text"] for row in read_sample_rows(data_root, "benchmark")]
        + [
            None,
            "",
            "?!",
            "two words",
            "x " * 15,
            "İstanbul ſ",
            *make_two_letter_texts(2, 12, 14),
        ]
    )
    item_rows += [
        item_rows[-1],
        {"item_id": None, "text": "ONE"},
        {"item_id": 3, "text": "same line"},
    ]
    write_table(tmp_path, "documents", make_documents(texts), DOCUMENTS)
    write_table(tmp_path, "benchmark", item_rows, BENCHMARK)
    result = queries.benchmark_contamination(spark, str(tmp_path))
    assert_leading_columns_match_sql(
        result, queries_sql.BENCHMARK_CONTAMINATION, tmp_path
    )


@pytest.mark.parametrize("blocks_per_pass", [1, 2, 8])
def test_result_is_independent_of_shards_blocks_and_passes(spark, blocks_per_pass):
    docs = documents(spark, [*make_two_letter_texts(3, 15, 60) * 2, None])
    benchmark = make_df(spark, items(make_two_letter_texts(4, 10, 16)), BENCHMARK)
    expected = find_contamination(docs, benchmark)
    config = SearchConfig(
        shard_bytes=200, block_chars=70, blocks_per_pass=blocks_per_pass
    )
    sharded = find_contamination(docs, benchmark, config)
    assert bool(sharded.inputFiles()) == (blocks_per_pass < 8)
    assert sharded.columns == expected.columns
    assert sorted(sharded.collect()) == sorted(expected.collect())


def test_redacts_only_contaminated_passages(spark):
    passage = prose(1, 30)
    prefix = f"Ünï 😀 {prose(2, 40_000)} "
    suffix = f"\n{prose(3)}"
    texts = [prefix + passage.upper() + suffix, prose(4), None, "", passage]
    docs = documents(spark, texts)
    benchmark = make_df(spark, items([passage]), BENCHMARK)
    redacted = f"{prefix}{REDACTION_MARKER}.{suffix}"
    assert column(decontaminate(docs, benchmark), "text") == [redacted, *texts[1:4]]
    spans = column(find_contamination(docs, benchmark), "spans")
    assert spans[0] == [(len(prefix), len(prefix + passage) - 1)]
    assert column(decontaminate(docs, benchmark.limit(0)), "text") == texts


def test_redaction_does_not_create_new_matches(spark):
    benchmark = make_df(spark, items(["a b c d", "x y"]), BENCHMARK)
    cleaned = decontaminate(documents(spark, ["a b x y c d"]), benchmark)
    assert column(find_contamination(cleaned, benchmark), "n_hit") == [0]


def test_benchmark_is_tokenized_only_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_split = Words.split.__func__

    def split_on_executor(cls, *args):
        if os.getpid() == driver_pid:
            raise AssertionError("Words were split outside a task")
        return original_split(cls, *args)

    monkeypatch.setattr(Words, "split", classmethod(split_on_executor))
    benchmark = make_df(
        spark, items([f"a b {n}" for n in range(40)]), BENCHMARK
    ).repartition(20)
    result = find_contamination(documents(spark, ["x a b 7", "a b"]), benchmark)
    assert column(result, "n_hit") == [3, 0]
    # A high partition count must not trigger a second pass, which would materialize the matches.
    assert not result.inputFiles()


@pytest.mark.parametrize("folder", ["{}/it's 100% shared", "viewfs://mounted/shared"])
def test_tasks_read_ngrams_from_any_spark_filesystem(
    spark, tmp_path, monkeypatch, folder
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: folder.format(tmp_path))
    benchmark = make_df(spark, items(["a b c", "x y"]), BENCHMARK)
    docs = documents(spark, ["a b c d x y", "a b"])
    with scoped_settings(
        spark, {"fs.viewfs.mounttable.mounted.link./shared": tmp_path.as_uri()}
    ):
        result = find_contamination(docs, benchmark, SearchConfig(block_chars=1))
        assert column(result, "n_hit") == [5, 0]
    rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert sorted(word for row in rows for word in row["vocabulary"]) == list("abcxy")
