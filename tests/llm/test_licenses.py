from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from orderlake.llm import queries, queries_sql
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.template_automata import Automaton
from orderlake.llm.words import ALPHANUMERIC, Words
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    DOCUMENTS,
    assert_leading_columns_match_sql,
    column,
    documents,
    make_documents,
    prose,
    read_sample_rows,
    write_table,
)

# The copyright holder in this license is fictional.
BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution.
 * - Neither the name of Example Widgets, Inc. nor the names of its contributors may be used to
 *   endorse or promote products derived from this software without specific prior written
 *   permission.
"""


def test_mentions_match_sql(spark, data_root, tmp_path):
    rng = random.Random(6)
    fragments = (
        "CC by-cc MIT_license Apache License. gnu general public licenseé".split()
    )
    random_texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(40)]
    sample = [row["text"] for row in read_sample_rows(data_root, "documents")]
    texts = [
        *sample,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "the MIT",
        "license",
        "GNU General\nPublic License",
    ]
    write_table(tmp_path, "documents", make_documents(texts), DOCUMENTS)
    result = queries.license_scan(spark, str(tmp_path))
    assert_leading_columns_match_sql(result, queries_sql.LICENSE_MENTIONS, tmp_path)
    for row in result.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )


def test_only_mandatory_wording_must_match(spark):
    texts = [
        f"{prose(1, 50_000)} {BSD_LICENSE_TEXT.upper()}",
        BSD_LICENSE_TEXT.replace("may be used", "may not be used"),
        BSD_LICENSE_TEXT.replace("must retain", "may retain"),
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        None,
    ]
    result = scan_licenses(documents(spark, texts))
    assert column(result, "labels") == [
        ["bsd", "bsd-3-clause"],
        ["bsd"],
        [],
        ["gpl", "gpl-3.0"],
        ["all-rights-reserved", "cc-by", "cc-by-nc"],
        [],
    ]
    assert column(result, "score") == [1, 1, 0, 1, 7 / 12, 0]
    assert column(result, "matches")[0][0].first_word == 50_000


def test_automaton_matches_equivalent_regex():
    automaton = Automaton(
        "<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c c<<endOptional>>"
        '<<endOptional>> <<var;name="x";match=".{1,3}">> <<var;match="a b|c">>'
        " <<beginOptional>>b<<endOptional>>"
    )
    pattern = re.compile("c?a(b(cc)?)?.{1,3}(ab|c)b?")
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(400)]
    words = Words.split(pa.array([" ".join(text) for text in texts]), ALPHANUMERIC)

    expected = set()
    for text, offset in zip(texts, words.offsets):
        positions = range(len(text) + 1)
        max_end_by_start = {
            i: j for i in positions for j in positions if pattern.fullmatch(text[i:j])
        }
        min_start_by_end = {
            end: start for start, end in reversed(max_end_by_start.items())
        }
        expected |= {
            (offset + start, offset + end) for end, start in min_start_by_end.items()
        }
    assert len(expected) > 100
    assert {(start, end) for start, end, _ in automaton.find(words)} == expected


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        '<<var;match=".{1,2}">> a',
        'a <<var;match=".+">>',
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)
