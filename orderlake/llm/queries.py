"""Queries that apply each operator to a full corpus table, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import fertility, linear, url_words
from orderlake.llm.corpus import (
    MAX_SOURCE_SHARE,
    URL_RULES,
    get_pseudonym_key,
    read_table,
)
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.license_templates import MENTION
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.mixing import compute_capped_weights, mix_sources
from orderlake.llm.pseudonyms import pseudonymise
from orderlake.llm.segmentation import fit_unigram_model
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.toxicity import train_toxicity
from orderlake.llm.url_filter import classify_urls
from orderlake.llm.vocabularies import load_vocabularies
from orderlake.llm.weak_labels import classify_quality
from orderlake.sources.workspace import materialize

# One in this many documents, selected by a checksum of its id, is held out from training.
FOLDS = 5


def tokenizer_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word counts and tokenizer fertility, and apply the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(fertility.measure(docs, load_vocabularies()).drop("text"))
    return fertility.apply_quality_rules(
        metrics, fertility.fit_quality_bands(metrics)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "script"),
        *("chars_per_token", "fallback_share", "token_entropy"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each page's URL is allowed, segmenting it with a unigram model of the page text."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    unigrams = fit_unigram_model(
        texts, [*url_words.BLOCKED_WORDS, *url_words.BENIGN_WORDS]
    )
    return classify_urls(pages.select("page_id", "url"), URL_RULES, unigrams).select(
        "page_id", "host", "path", "rule", "verdict", "log_odds"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned from weak labels, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs).select("doc_id", "score", "predicted", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, and how often and where it names a license."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter("matches", lambda match: match["kind"] == MENTION)
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training.

    The training split's labels provide the positive examples and the class prior; null labels are
    ignored. This is positive-unlabelled learning, so no text is used as a labelled negative.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    is_toxic = F.col("toxic") == 1
    n_toxic, n_labelled = labels.agg(F.count_if(is_toxic), F.count("toxic")).first()
    # Sample the ids before joining to their texts, to bound the broadcast size.
    toxic_ids = linear.sample_distinct(
        labels.filter(is_toxic), "doc_id", linear.SampleSize()
    )
    model = train_toxicity(
        toxic=docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi"),
        unlabelled=docs.filter(~is_held_out),
        prior=(n_toxic + 0.1) / (n_labelled + 1),
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII replaced."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise(docs, get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced")), ",").alias("kinds"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in training order, capping each source at 10% of the mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_capped_weights(docs, MAX_SOURCE_SHARE))
