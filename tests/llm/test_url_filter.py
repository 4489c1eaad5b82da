"""Tests for URL filtering. All sites are fictional."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from orderlake.llm import queries, queries_sql, segmentation, url_filter, url_words
from orderlake.llm.segmentation import segment, fit_unigram_model, viterbi
from orderlake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.builders import make_df
from tests.llm.builders import (
    PAGES,
    assert_leading_columns_match_sql,
    column,
    read_sample_rows,
    write_table,
)


def pages(urls):
    return [
        {"page_id": n, "url": url, "html": "<p>some words</p>"}
        for n, url in enumerate(urls)
    ]


@pytest.fixture
def unigrams(spark):
    text = "the best cheap free daily lucky therapist county council near me"
    corpus_df = spark.createDataFrame([(text,), (None,)], "text string")
    return fit_unigram_model(
        corpus_df, [*url_words.BLOCKED_WORDS, *url_words.BENIGN_WORDS]
    )


def test_url_rules_match_sql_and_return_expected_verdicts(spark, data_root, tmp_path):
    expected_verdicts = {
        "HTTP://Casino.EXAMPLE.org/de/1": ALLOW,
        "https://a.example.org/en/12?next=http://x.com/fr/": BLOCK,
        "https://example.org/es/": BLOCK,
        "https://notexample.org/es/": ALLOW,
        "x://com/de/#top": BLOCK,
        "https://bestcasino.org": BLOCK,
        "https://example.org:8080/es/": ALLOW,
        "https://İÄ.example.com?/de/": ALLOW,
        "example.com/de/": ALLOW,
        "://": ALLOW,
        "https://example.net/" + "longword" * 5000: ALLOW,
        "": ALLOW,
        None: ALLOW,
    }
    sample_urls = [row["url"] for row in read_sample_rows(data_root, "pages")]
    write_table(tmp_path, "pages", pages([*expected_verdicts, *sample_urls]), PAGES)
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_leading_columns_match_sql(result_df, queries_sql.URL_RULE_MATCHES, tmp_path)
    assert column(result_df, "verdict", "page_id")[: len(expected_verdicts)] == list(
        expected_verdicts.values()
    )


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(2)
    log_probs = {
        "".join(rng.choices("ab", k=n % 4 + 1)): -9 * rng.random() for n in range(16)
    }

    def score(words):
        oov_log_probs = (
            segmentation.UNKNOWN_WORD_LOG_PROB,
            segmentation.UNKNOWN_LETTER_LOG_PROB,
        )
        return sum(
            log_probs.get(word, oov_log_probs[0] + len(word) * oov_log_probs[1])
            for word in words
        )

    for _ in range(40):
        text = "".join(rng.choices("aabbc", k=9))
        candidate_splits = (
            [0, *(n for n in range(1, 9) if mask >> n & 1), 9] for mask in range(512)
        )
        best_score = max(
            score(text[a:b] for a, b in pairwise(boundaries))
            for boundaries in candidate_splits
        )
        assert "".join(viterbi(text, log_probs)) == text
        assert score(viterbi(text, log_probs)) == pytest.approx(best_score)


def test_segments_names_using_corpus_vocabulary(spark, unigrams, large_tables):
    expected = [
        "best cheap pills",
        "essex county council",
        "therapist near me",
        "qzx casino",
    ]
    unsegmented_df = spark.createDataFrame(
        [(words.replace(" ", ""),) for words in expected * 2], "run string"
    )
    actual = [
        " ".join(row.words) for row in segment(unsegmented_df, unigrams).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_classifies_by_url_tokens_when_no_rule_matches(spark, unigrams):
    blocked_urls = ["luckycasino.net/", "freepokerdaily.io/a", "cheap-viagra.biz/shop"]
    allowed_urls = [
        "essexcouncil.net/",
        "alphabetmuseum.io/",
        *(f"daily{n}.biz/a" for n in range(20)),
    ]
    urls = [
        f"https://{url}"
        for url in [*blocked_urls, *allowed_urls, *allowed_urls[:1] * 50]
    ]
    classified_df = classify_urls(make_df(spark, pages(urls), PAGES), [], unigrams)
    assert column(classified_df, "verdict", "page_id") == [BLOCK] * 3 + [ALLOW] * 72


def test_model_learns_new_words_from_labelled_hosts(spark, unigrams):
    host_labels = {
        f"{word}{n}.net": word == "lucky"
        for word in ("lucky", "county")
        for n in range(6)
    }
    training_df = make_df(
        spark, pages(f"http://{host}/" for host in host_labels), PAGES
    )
    site_labels = url_filter.label_by_list(
        spark.createDataFrame(host_labels.items(), ["host", "blocked"])
    )
    model = url_filter.train(
        url_filter.tokenize_urls(training_df, unigrams), site_labels
    )
    rules = [UrlRule(BLOCK, "a.io", "/"), UrlRule(ALLOW, "io", "/xy")]
    unseen_urls = [
        "http://bestlucky.net",
        "http://bestcounty.net",
        "http://b.io/%6Cucky",
        "http://a.io/xy",
    ]
    classified_df = classify_urls(
        make_df(spark, pages(unseen_urls), PAGES), rules, unigrams, model
    )
    assert column(classified_df, "verdict", "page_id") == [BLOCK, ALLOW, BLOCK, BLOCK]
