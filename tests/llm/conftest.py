from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlake.llm.corpus import PSEUDONYM_KEY_CONF
from orderlake.llm.vocabularies import Vocabulary, load_vocabularies
from orderlake.operators import joins
from orderlake.session import scoped_settings


@pytest.fixture(scope="session")
def vocabularies() -> list[Vocabulary]:
    return load_vocabularies()


@pytest.fixture
def private_key(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(
        spark, {PSEUDONYM_KEY_CONF: "a key that is made up for the tests"}
    ):
        yield


@pytest.fixture
def large_tables(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force the join strategies used for tables too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
