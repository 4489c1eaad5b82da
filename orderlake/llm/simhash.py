"""Group near-duplicate documents by SimHash fingerprint and keep one document per group."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import unique_column_name
from orderlake.llm.batches import add_columns
from orderlake.llm.hamming_links import hamming_links
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and repeated shingles count each
    time. A text with too few words forms one shingle, and one with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column computed over the full ``text``."""

    def fingerprint_batch(texts: pa.StringArray) -> dict[str, list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}

    return add_columns(docs, "fingerprint long", fingerprint_batch, "text")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. ``group`` is one of its fingerprints, and ``component_id`` is its smallest
    ``doc_id``, or null if all ids are null. Null and blank texts are grouped as duplicates of each
    other. Other input columns are ignored.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprinted = materialize(add_fingerprints(hashed, shingle_words).drop("text"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    edges = hamming_links(distinct_fingerprints, max_distance)
    components = connected_components(edges).toDF("fingerprint", "group")
    # Most groups are singletons, which can be left out of the lookup tables below.
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("group").isNotNull() | (F.col("n") > 1))
        .withColumn("group", F.coalesce("group", "fingerprint"))
    )
    component_ids = duplicates.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    labels = join_lookup(
        duplicates.select("fingerprint", "group"), component_ids, ["group"]
    )
    return join_lookup(fingerprinted, labels, ["fingerprint"], "left").withColumns(
        {
            "group": F.coalesce("group", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by text hash. If rows tie on both, an arbitrary one is
    kept.
    """
    hash_col = unique_column_name(docs, "text_hash")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "count")
    representatives = materialize(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", "doc_id", "text_hash")
        .count()
        .groupBy("group")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc_id", F.col("first.text_hash").alias(hash_col), "first.count")
    )
    join_keys = ["doc_id", hash_col]
    deduplicated = join_lookup(
        docs.withColumn(hash_col, F.xxhash64("text")),
        representatives.select(*join_keys),
        join_keys,
    )
    if not representatives.filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(join_keys)
    return deduplicated.drop(hash_col)
