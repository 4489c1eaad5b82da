"""Column expressions: money, dates, order amounts, labels and CSV text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier, so dots and spaces in source column names are safe."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df`` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def lookup(mapping: Mapping[str | int, object], key: Column) -> Column:
    """Look up ``key`` in a small static ``mapping``, returning null if it is absent."""
    if not mapping:
        return F.lit(None)
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))[key]


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a SHA-256 row hash over ``fields`` that resists collisions from crafted strings.

    Equal rows get equal digests, with null equal to null, NaN to NaN and -0.0 to 0.0. Strings are
    length-prefixed, so different rows never serialize to the same value.
    """

    def encode_field(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, TimestampType):
            value = F.unix_micros(value)
        elif isinstance(field.dataType, DoubleType | FloatType):
            value += 0.0
        text = value.cast("string")
        if isinstance(field.dataType, StringType):
            text = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        return F.coalesce(text, F.lit(""))

    return F.unhex(F.sha2(F.concat_ws(",", *map(encode_field, fields)), 256))
