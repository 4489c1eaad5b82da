from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.mixing import (
    OTHERS,
    compute_capped_weights,
    mix_sources,
    pfair_cycle,
)
from orderlake.session import scoped_settings
from tests.builders import to_multiset, make_df
from tests.llm.builders import DOCUMENTS, make_document


def make_corpus(spark, sizes):
    sources = Counter(sizes).elements()
    return make_df(
        spark,
        [make_document(n, "", source=name) for n, name in enumerate(sources)],
        DOCUMENTS,
    )


def earliest_deadline_first(weights, n_slots):
    """Return the source index for each slot, using a sequential reference scheduler."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    allocated, schedule = [0] * len(weights), []
    for slot in range(n_slots):
        released = [
            n for n, share in enumerate(shares) if allocated[n] // share <= slot
        ]
        schedule.append(
            min(released, key=lambda n: math.ceil((allocated[n] + 1) / shares[n]))
        )
        allocated[schedule[-1]] += 1
    return schedule


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_lag_is_less_than_one_block(quotas):
    source_by_slot = {
        slot: n for n, slots in enumerate(pfair_cycle(quotas)) for slot in slots
    }
    period, counts = sum(quotas), Counter()
    for slot in range(period):
        counts[source_by_slot[slot]] += 1
        assert all(
            abs(counts[n] * period - q * (slot + 1)) < period
            for n, q in enumerate(quotas)
        )


def test_schedule_matches_sequential_reference(spark):
    docs = make_corpus(spark, {"a": 200, "b": 61, "c": 500})
    rows = mix_sources(docs, {"a": 0.5, "b": 0.3, "c": 0.2}, block_docs=4).collect()
    schedule = earliest_deadline_first([5, 3, 2], 700)
    assert sorted(row.doc_id for row in rows) == list(range(761))
    assert len({row.position for row in rows}) == 761
    # Source b has 16 blocks, so the mix ends at the slot where its 17th would be released.
    end_slot = 16 * 10 // 3
    assert {row.slot for row in rows if row.in_mix} == set(range(end_slot))
    for row in rows:
        assert row.source == "abc"[schedule[row.slot]]
        assert row.block == schedule[: row.slot].count(schedule[row.slot])
        assert row.release <= row.slot < row.deadline and row.position // 4 == row.slot
        assert row.in_mix == (row.slot < end_slot)
    assert Counter(row.source for row in rows if row.in_mix) == {
        "a": 108,
        "b": 61,
        "c": 40,
    }


def test_order_depends_on_seed_but_not_partitioning(spark, large_tables):
    docs = make_corpus(spark, {"hot": 900, "cold": 100})
    weights = {"hot": 2, "cold": 1}
    expected = to_multiset(mix_sources(docs, weights), "doc_id", "position")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert (
            to_multiset(mix_sources(docs.repartition(5), weights), "doc_id", "position")
            == expected
        )
    assert (
        to_multiset(mix_sources(docs, weights, seed=1), "doc_id", "position")
        != expected
    )


def test_unweighted_sources_are_pooled_or_excluded(spark):
    docs = make_corpus(spark, {"a": 4, "b": 2, None: 2, "off": 3})
    pooled = mix_sources(docs, {"a": 1, "off": 0, OTHERS: 1}, block_docs=1)
    assert to_multiset(pooled.filter("in_mix"), "source") == {"a": 4, "b": 2, None: 2}
    excluded = mix_sources(docs, {"a": 1}).filter("NOT in_mix")
    assert to_multiset(excluded, "target_share", "block", "slot", "position") == {
        (None,) * 4: 7
    }
    assert not any(to_multiset(mix_sources(docs, {}), "in_mix"))
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})


def test_only_sources_above_cap_are_downsampled(spark):
    uncapped_sizes = {f"s{n}": 40 + n for n in range(19)} | {None: 1, "rare": 1}
    docs = make_corpus(spark, uncapped_sizes | {"hot": 1000})
    weights = compute_capped_weights(docs, max_share=0.1, block_docs=1)
    counts = to_multiset(
        mix_sources(docs, weights, block_docs=1).filter("in_mix"), "source"
    )
    assert weights[OTHERS] == 2
    assert counts == uncapped_sizes | {"hot": sum(uncapped_sizes.values()) // 9}


def test_single_row_source_does_not_truncate_large_mix(spark):
    source_expr = "CASE WHEN id < 200000 THEN concat('s', id % 20) WHEN id < 300000 THEN 'hot' END"
    docs = spark.range(300_001).selectExpr("id AS doc_id", f"{source_expr} AS source")
    weights = compute_capped_weights(docs, max_share=0.1, block_docs=1)
    mix = (
        mix_sources(docs, weights, block_docs=1)
        .filter("in_mix")
        .toArrow()
        .sort_by("slot")
    )
    assert len(mix) == 222_223
    assert mix["slot"].to_pylist() == list(range(222_223))
    sizes = (
        {"hot": 22_222}
        | dict.fromkeys(sorted(f"s{n}" for n in range(20)), 10_000)
        | {None: 1}
    )
    cycle = zip(sizes, pfair_cycle(list(sizes.values())))
    source_by_slot = {slot: name for name, slots in cycle for slot in slots}
    assert dict(enumerate(mix["source"].to_pylist())) == source_by_slot


def test_fractional_weights_are_not_rounded(spark):
    weights = {"a": 1 / 3, "b": math.pi, "c": 0.011}
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    rows = mix_sources(
        make_corpus(spark, {"a": 30, "b": 200, "c": 2}), weights, block_docs=1
    ).collect()
    schedule = earliest_deadline_first(exact_weights, 700)
    assert len({row.slot for row in rows}) == 232
    for row in rows:
        assert row.source == "abc"[schedule[row.slot]]
        assert row.target_share == float(
            exact_weights[schedule[row.slot]] / sum(exact_weights)
        )


def mix_with_capped_weights(spark, sizes):
    docs = make_corpus(spark, sizes)
    return mix_sources(docs, compute_capped_weights(docs, max_share=0.1)).filter(
        "in_mix"
    )


@pytest.mark.parametrize("n_middling", [0, 20])
def test_preserves_long_tail_and_downsamples_hot_source(spark, n_middling):
    uncapped_sizes = {f"t{n}": 10 for n in range(1000)} | {
        f"m{n}": 500 for n in range(n_middling)
    }
    counts = to_multiset(
        mix_with_capped_weights(spark, uncapped_sizes | {"hot": 10_000}), "source"
    )
    cap = sum(uncapped_sizes.values()) // 9 // 8 * 8
    assert (sum(counts[f"t{n}"] for n in range(1000)), counts["hot"]) == (10_000, cap)
    assert counts == uncapped_sizes | {"hot": cap}


def test_cap_applies_to_null_and_rare_sources(spark):
    tail_sizes = {f"t{n}": 1 for n in range(64)}
    counts = to_multiset(
        mix_with_capped_weights(spark, tail_sizes | {None: 30_000, "rare": 25}),
        "source",
    )
    assert counts == tail_sizes | {None: 8, "rare": 8}


def test_pooled_sources_are_evenly_interleaved(spark, large_tables):
    sizes = (
        {f"s{n}": 100 for n in range(10)}
        | {f"t{n}": 1 for n in range(300)}
        | {None: 50}
    )
    rows = (
        mix_sources(make_corpus(spark, sizes), {OTHERS: 1})
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1350))
    counts = Counter()
    for n_seen, row in enumerate(rows, 1):
        counts[row.source] += 1
        assert all(
            abs(counts[name] - n_seen * size / 1350) < 2 for name, size in sizes.items()
        )
