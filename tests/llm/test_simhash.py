from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from orderlake.llm import pigeonhole, queries
from orderlake.llm.hamming_links import hamming_links, plan_partitions
from orderlake.llm.simhash import drop_near_duplicates
from tests.builders import to_multiset, make_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    DOCUMENTS,
    make_document,
    make_documents,
    prose,
    read_sample_rows,
    write_table,
)


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(a, b, max_distance):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(seed):
    """Generate fingerprints by random walks of 1-4 bit flips per step from dense and sparse values."""
    rng, fingerprints = random.Random(seed), set()
    for width in [64, 64, 20, 12] * 6:
        fingerprint = rng.getrandbits(width) - 2**63
        for _ in range(20):
            fingerprint ^= pigeonhole.bit_mask(rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


def make_fingerprints_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint long")


def test_simhash_groups_match_brute_force(spark, data_root, tmp_path):
    words = prose(1, 900).split()
    overlapping_texts = [" ".join(words[2 * step :]) for step in range(30)]
    sample_texts = [row["text"] for row in read_sample_rows(data_root, "documents")]
    texts = [*sample_texts, *EDGE_CASE_TEXTS, *overlapping_texts]
    write_table(tmp_path, "documents", make_documents(texts), DOCUMENTS)
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    links = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b], 2)
    ]
    component_ids = find_connected_components(ids, links)
    assert any(
        not is_within_hamming_distance(
            fingerprints[n], fingerprints[component_ids[n]], 2
        )
        for n in ids
    )
    expected = {(n, f"{fingerprints[n]:016x}", component_ids[n]): 1 for n in ids}
    assert to_multiset(queries.simhash_groups(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("max_distance", "partitions", "bucket_limit"),
    [
        (0, 1, None),
        (2, 3, None),
        (2, 2, None),
        (2, 1, None),
        (2, 3, 2),
        (3, 2, 2),
        (5, 4, None),
    ],
)
def test_every_partition_plan_preserves_connected_components(
    spark, monkeypatch, max_distance, partitions, bucket_limit
):
    monkeypatch.setattr(
        "orderlake.llm.hamming_links.partition_count", lambda *_: partitions
    )
    fingerprints = make_clustered_fingerprints(max_distance)
    links = hamming_links(
        make_fingerprints_df(spark, fingerprints), max_distance, bucket_limit
    ).collect()
    brute_force_links = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, max_distance)
    ]
    assert all(is_within_hamming_distance(a, b, max_distance) for a, b in links)
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, brute_force_links
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(3).random((4, 4, 50)).cumsum(axis=1))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=4)
        if sum(allocation) == 4 - 4 + 1
    ]
    for index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs, 4)):
        total_costs = {
            allocation: sum(
                table[threshold + 1, index]
                for table, threshold in zip(costs, allocation)
            )
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_are_grouped_into_an_unprobed_partition(spark):
    rng = random.Random(4)
    correlated_mask = pigeonhole.bit_mask(range(0, 64, 3))
    fingerprints = [
        (rng.getrandbits(63) & ~correlated_mask) | correlated_mask * (n % 2)
        for n in range(6000)
    ]
    partitions = plan_partitions(make_fingerprints_df(spark, fingerprints), 2)
    assert sorted(partitions[0].bits) == list(range(0, 64, 3))
    costs = [partition.costs(np.array(fingerprints)) for partition in partitions]
    thresholds = pigeonhole.allocate_thresholds(costs, 2)
    assert {tuple(row) for row in thresholds.tolist()} <= {(-1, 0, 1), (-1, 1, 0)}


def test_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(n, 2) for n in (0, 10**6, 10**11)] == [3, 3, 2]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, large_tables
):
    texts = [prose(seed, 400) for seed in range(5)]
    rows = [
        *(
            make_document(doc_id, texts[0])
            for doc_id in (9, 3, 3, None, *range(20, 60))
        ),
        make_document(8, texts[0].upper()),
        *(make_document(None, text) for text in (texts[1], texts[1], texts[2])),
        make_document(3, texts[3]),
        make_document(9, texts[4]),
        *(
            make_document(doc_id, text)
            for doc_id, text in ((6, ""), (5, None), (7, " "))
        ),
    ]
    deduplicated = to_multiset(
        drop_near_duplicates(make_df(spark, rows, DOCUMENTS)), "doc_id", "text"
    )
    assert deduplicated == dict.fromkeys(
        [*zip((3, None, None, 3, 9), texts), (5, None)], 1
    )
