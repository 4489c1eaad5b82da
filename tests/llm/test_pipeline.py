"""End-to-end test of the corpus pipeline. The card number and email address are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.builders import (
    BENCHMARK,
    DOCUMENTS,
    make_document,
    items,
    make_low_quality_texts,
    prose,
    write_table,
)


def test_pipeline_applies_every_stage(spark, tmp_path, private_key):
    passage = prose(1000, 24)
    pii = "4111111111111111 or jo@example.org"
    clean_rows = [
        make_document(n, prose(n, 300), source=f"s{n % 20}") for n in range(320)
    ]
    dirty_texts = [
        *make_low_quality_texts(1),
        clean_rows[5]["text"],
        clean_rows[6]["text"].replace(" ", "  ").replace("The ", "the "),
        f"{prose(1001, 300)} {passage}",
        f"{prose(1002, 300)} {pii}",
    ]
    rows = [
        *clean_rows,
        *(
            make_document(n, text, source="s0")
            for n, text in enumerate(dirty_texts, 400)
        ),
        *(make_document(n, prose(n, 300), source="hot") for n in range(500, 700)),
    ]
    write_table(tmp_path, "documents", rows, DOCUMENTS)
    write_table(tmp_path, "benchmark", items([passage]), BENCHMARK)

    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {row.doc_id: row.text for row in mix if row.source != "hot"}
    decontaminated = texts.pop(406)
    pseudonymised = texts.pop(407)
    assert texts == {row["doc_id"]: row["text"] for row in clean_rows}
    assert (
        decontaminated.startswith(prose(1001, 300))
        and passage[:60] not in decontaminated
    )
    assert (
        len(pseudonymised) == len(dirty_texts[-1])
        and "1111" not in pseudonymised
        and "example" not in pseudonymised
    )
    assert all(row.n_chars == len(row.text) for row in mix)
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert 0.08 < Counter(row.source for row in mix)["hot"] / len(mix) <= 0.1
