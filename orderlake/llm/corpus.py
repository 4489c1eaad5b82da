"""Corpus table access and default settings for the built-in jobs."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.url_filter import ALLOW, BLOCK, UrlRule
from orderlake.sources.files import join

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Maximum fraction of the data mix that can come from a single source.
MAX_SOURCE_SHARE = 0.1

# Spark redacts config values from its logs when the key name contains "secret".
PSEUDONYM_KEY_CONF = "spark.orderlake.pseudonymSecret"
DEMO_KEY = "a public key that is only fit for trials"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        warnings.warn(
            f"Anyone can undo these pseudonyms; set {PSEUDONYM_KEY_CONF}", stacklevel=2
        )
    return (DEMO_KEY if key is None else key).encode()
