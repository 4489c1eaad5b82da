from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece

from orderlake.llm import fertility, queries, queries_sql
from orderlake.llm.vocabularies import load_vocabularies
from tests.builders import make_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    DOCUMENTS,
    assert_leading_columns_match_sql,
    column,
    make_document,
    documents,
    make_low_quality_texts,
    make_documents,
    prose,
    read_sample_rows,
    write_table,
)


def fit_and_classify_fertility(spark, vocabularies, rows):
    metrics_df = fertility.measure(make_df(spark, rows, DOCUMENTS), vocabularies)
    return fertility.apply_quality_rules(
        metrics_df, fertility.fit_quality_bands(metrics_df)
    )


def test_base_counts_match_sql(spark, data_root, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(60)
    ]
    sample = [row["text"] for row in read_sample_rows(data_root, "documents")]
    write_table(
        tmp_path,
        "documents",
        make_documents([*sample, *EDGE_CASE_TEXTS, *repetitive_texts]),
        DOCUMENTS,
    )
    result = queries.tokenizer_fertility(spark, str(tmp_path))
    assert_leading_columns_match_sql(result, queries_sql.BASE_QUALITY_COUNTS, tmp_path)
    assert result.filter("base_failed AND kept").isEmpty()


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    texts = [prose(1), "ꙮ 𓀀 rare signs fall back to bytes", "word"]
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[0].content)
    for row in fertility.measure(documents(spark, texts), vocabularies[:1]).collect():
        tokens = model.encode(row.text)
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert row.chars_per_token == pytest.approx(
            len(row.text.replace(" ", "")) / len(tokens)
        )
        assert row.fallback_share == pytest.approx(
            sum(model.is_byte(tokens)) / len(tokens)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_word_tokenization_is_context_independent():
    words = ["plain", "\u00a0", "end\u2003", "it's", "𓀀", "<|endoftext|>"]
    for vocabulary in load_vocabularies():
        word_tokens = [vocabulary.encode([word])[0].as_py() for word in words]
        assert vocabulary.encode(words).to_pylist() == word_tokens
        assert (
            vocabulary.is_fallback[word_tokens[4][-1]]
            and not vocabulary.is_fallback[word_tokens[0]].any()
        )


def test_bands_reject_low_quality_text_and_keep_prose_of_any_length(
    spark, vocabularies
):
    clean = [
        prose(seed, size) for seed in range(8) for size in (12, 40, 150, 600, 3000)
    ]
    hieroglyphs = " ".join(f"a{chr(0x13000 + n)}{chr(0x13100 + n)}b" for n in range(80))
    numbers = " ".join(map(str, range(100)))
    rows = make_documents(
        [*make_low_quality_texts(1)[:2], hieroglyphs, numbers, "too short", *clean]
    )
    reasons = column(fit_and_classify_fertility(spark, vocabularies, rows), "reason")
    assert set(reasons[:2]) <= {"chars_per_token", "relative_entropy"}
    assert reasons[2:] == [
        "script_band",
        "no_letters",
        "too_short",
        *[None] * len(clean),
    ]


def test_bands_are_fitted_per_language(spark, vocabularies):
    accented_texts = [
        prose(seed).translate(str.maketrans("aeoun", "ăěőųň")) for seed in range(10)
    ]
    rows = [
        make_document(0, accented_texts[0]),
        *(
            make_document(n, text, lang="xx")
            for n, text in enumerate(accented_texts, 1)
        ),
        *(make_document(n, prose(n)) for n in range(11, 30)),
    ]
    assert (
        column(fit_and_classify_fertility(spark, vocabularies, rows), "kept")
        == [False] + [True] * 29
    )


def test_bands_are_robust_to_heavily_duplicated_low_quality_text(spark, vocabularies):
    rows = make_documents(
        [*[make_low_quality_texts(1)[1]] * 15, *map(prose, range(30))]
    )
    assert (
        column(fit_and_classify_fertility(spark, vocabularies, rows), "kept")
        == [False] * 15 + [True] * 30
    )


def test_detects_dominant_script(spark, vocabularies):
    texts = [
        "plain слово words",
        "слово и word",
        "中文没有空格",
        "ქართული",
        "123 !",
        None,
    ]
    metrics_df = fertility.measure(documents(spark, texts), vocabularies)
    assert column(metrics_df, "script") == [
        "latin",
        "cyrillic",
        "cjk",
        "other",
        None,
        None,
    ]
