"""Builders for small test corpora. All texts, pages and personal data are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.schema import LONG, STRING, struct
from tests.builders import make_arrow_table, make_df
from tests.compare import assert_tables_equal

DOCUMENTS = struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
PAGES = struct(page_id=LONG, url=STRING, html=STRING)
BENCHMARK = struct(item_id=LONG, text=STRING)

_SYLLABLES = (
    "ba con der el fi gan hol im jor ka lu men no pra ri sto tu ver wil zen".split()
)
_LEXICON = [
    *"the of and to in is that with".split(),
    *random.Random(0).sample(
        ["".join(parts) for parts in product(_SYLLABLES, repeat=3)], 4000
    ),
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 2) for rank in range(len(_LEXICON))))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003space and \x1c\x85 controls \x00 too",
    "ÄÖÜ İstanbul ſ 𝔘𝔫𝔦 😀 中文没有空格",
    "same line\nsame line\n\n\n \n \nsame line\r\n# * $ <b> | & %",
    "a b c d e a b c d e f g h i j k l m n o p",
    "x " * 12,
]


def prose(seed: int, n_words: int = 150) -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    words = random.Random(seed).choices(
        _LEXICON, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
    )
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_low_quality_texts(seed: int) -> list[str]:
    """Return one text per common crawl defect: menu text, symbol noise, all caps, repetition."""
    words = prose(seed).split()
    return [
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:2] * 60),
    ]


def make_document(doc_id: int | None, text: str | None, **overrides: object) -> dict:
    n_chars = None if text is None else len(text)
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": n_chars,
    }
    return row | overrides


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, make_documents(texts), DOCUMENTS)


def items(texts: Iterable[str | None]) -> list[dict]:
    return [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order_by``."""
    return [
        row[1]
        for row in sorted(df.select(order_by, name).collect(), key=lambda row: row[0])
    ]


def write_table(
    data_dir: Path, name: str, rows: Iterable[dict], schema: StructType
) -> None:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def read_sample_rows(data_root: Path, name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def assert_leading_columns_match_sql(
    result: DataFrame, sql: str, data_dir: Path
) -> None:
    """Assert that the leading columns of ``result`` match ``sql`` run by DuckDB on ``data_dir``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        expected: pa.Table = connection.sql(sql).to_arrow_table()
    assert_tables_equal(result.toArrow().select(range(expected.num_columns)), expected)
