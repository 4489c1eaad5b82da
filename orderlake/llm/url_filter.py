"""Allow or block pages using URL rules, falling back to a naive Bayes classifier on URL tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import lookup, unique_column_name
from orderlake.llm import url_words
from orderlake.llm.batches import lower_ascii, text_digest, text_or_empty
from orderlake.llm.segmentation import letter_runs, segment
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Mixture weights for each class's word probabilities: class counts, seed words and pooled counts.
OWN_SHARE = 0.8
SEED_SHARE = 0.1
POOLED_SHARE = 0.1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A model of the log odds of blocking: ``prior`` plus the ``weight`` of each URL ``word``."""

    prior: float
    weights: DataFrame


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unigrams: DataFrame,
    model: NaiveBayes | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``log_odds``, ``rule`` and ``verdict`` columns for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is
    blocked when ``log_odds`` is positive. ``unigrams`` is the word segmentation model. By default
    the classifier is trained on ``pages``, labelling hosts that contain a blocked seed word as
    blocked.

    A null URL or one without ``://`` has an empty host and path. A URL without letters has null
    ``log_odds`` and is allowed unless a rule blocks it. Duplicate URLs do not affect other rows.
    """
    tokens = materialize(tokenize_urls(pages, unigrams))
    model = model or train(tokens, label_by_seeds(tokens))
    join_key = unique_column_name(pages, "address")
    parsed = (
        _with_host_and_path(pages)
        .drop("log_odds")
        .withColumn(join_key, _address_digest())
    )
    log_odds = (
        join_lookup(tokens, model.weights, ["word"], "left")
        .groupBy(F.col("address").alias(join_key))
        .agg((model.prior + F.sum(F.coalesce("weight", F.lit(0.0)))).alias("log_odds"))
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matches = [
        F.when(rule.fits(F.col("host"), F.col("path")), rule.name)
        for rule in sorted_rules
    ]
    rule_verdict = lookup(
        {rule.name: rule.verdict for rule in reversed(sorted_rules)}, F.col("rule")
    )
    model_verdict = F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    return (
        join_lookup(parsed, log_odds, [join_key], "left")
        .drop(join_key)
        .withColumn("rule", F.coalesce(*matches, F.lit(None).cast("string")))
        .withColumn("verdict", F.coalesce(rule_verdict, model_verdict))
    )


def tokenize_urls(pages: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return one row per ``word`` of each distinct host and path, with an ``in_host`` flag.

    ``site`` is a digest of the host and ``address`` a digest of the host and path. Using digests
    avoids repeating a long URL on every token row.
    """
    decoded_path = F.coalesce(F.try_url_decode("path"), "path")
    runs = materialize(
        _with_host_and_path(pages)
        .select("host", "path")
        .distinct()
        .withColumns({"site": text_digest("host"), "address": _address_digest()})
        .select(
            "site",
            "address",
            F.posexplode(F.array("host", decoded_path)).alias("part", "text"),
        )
        .select(
            "site",
            "address",
            "part",
            F.explode(letter_runs(F.col("text"))).alias("run"),
        )
    )
    return join_lookup(runs, segment(runs, unigrams), ["run"]).select(
        "site",
        "address",
        (F.col("part") == 0).alias("in_host"),
        F.explode("words").alias("word"),
    )


def label_by_seeds(
    tokens: DataFrame, blocked_words: Sequence[str] = url_words.BLOCKED_WORDS
) -> DataFrame:
    """Label each ``site`` as ``blocked`` if any of its host tokens is in ``blocked_words``."""
    is_blocked_token = F.col("in_host") & F.col("word").isin(list(blocked_words))
    return tokens.groupBy("site").agg(F.bool_or(is_blocked_token).alias("blocked"))


def label_by_list(hosts: DataFrame) -> DataFrame:
    """Label each ``site`` as ``blocked`` if any row for its ``host`` is blocked."""
    site = text_digest("host").alias("site")
    normalized = hosts.withColumn("host", lower_ascii(F.col("host")))
    return normalized.groupBy(site).agg(F.bool_or("blocked").alias("blocked"))


def train(
    tokens: DataFrame,
    sites: DataFrame,
    blocked_words: Sequence[str] = url_words.BLOCKED_WORDS,
    benign_words: Sequence[str] = url_words.BENIGN_WORDS,
) -> NaiveBayes:
    """Fit multinomial naive Bayes on ``tokens``, using the ``blocked`` labels in ``sites``.

    Each word is counted once per host, so large sites do not dominate the model.
    """
    sites = materialize(sites)
    is_blocked = F.col("blocked")
    class_counts = [
        F.count_if(is_blocked).alias(BLOCK),
        F.count_if(~is_blocked).alias(ALLOW),
    ]
    labelled = join_lookup(tokens.select("site", "word").distinct(), sites, ["site"])
    seeds = sites.sparkSession.range(1).select(
        F.explode(F.lit([*blocked_words, *benign_words])), F.lit(None)
    )
    counts = materialize(
        labelled.select("word", "blocked")
        .union(seeds)
        .groupBy("word")
        .agg(*class_counts)
    )
    n_blocked, n_allowed, n_words = counts.agg(
        F.sum(BLOCK), F.sum(ALLOW), F.count("*")
    ).first()
    pooled_prob = (F.col(BLOCK) + F.col(ALLOW) + 1) / (n_blocked + n_allowed + n_words)

    def likelihood(count_col: str, total: int, seed_words: Sequence[str]) -> Column:
        class_prob = F.col(count_col) / total if total else pooled_prob
        seed_prob = F.col("word").isin(list(seed_words)).cast("int") / len(seed_words)
        return (
            OWN_SHARE * class_prob + SEED_SHARE * seed_prob + POOLED_SHARE * pooled_prob
        )

    ratio = likelihood(BLOCK, n_blocked, blocked_words) / likelihood(
        ALLOW, n_allowed, benign_words
    )
    n_sites = sites.agg(*class_counts).first()
    return NaiveBayes(
        prior=math.log((n_sites[BLOCK] + 1) / (n_sites[ALLOW] + 1)),
        weights=counts.select("word", F.log(ratio).alias("weight")),
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``, parsed from ``url`` after ``://`` up to any query or fragment."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _address_digest() -> Column:
    return F.unhex(F.sha2(F.concat("host", "path"), 256))
