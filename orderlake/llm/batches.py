"""Apply vectorized functions to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderlake.functions import quoted

# Intermediate arrays use roughly 30 times the chunk size in memory.
CHUNK_BYTES = 2 * 1024**2


def text_or_empty(col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(col_name)).cast("string")), F.lit("")
    )


def text_digest(col_name: str) -> Column:
    """Return the SHA-256 digest of ``text_or_empty``, for use as a join key."""
    return F.unhex(F.sha2(text_or_empty(col_name), 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def add_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, object]],
    text_col: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, overwriting any existing columns of the same name.

    ``compute`` receives a chunk of ``text_or_empty`` values and of each of ``extra_cols`` as Arrow
    arrays, and returns the new values by column name. No other column leaves the JVM, and there is
    no shuffle.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def process_batch(batch: pa.Array) -> pa.Array:
        results = []
        for chunk in _iter_chunks(batch, chunk_bytes):
            values = compute(*chunk.flatten())
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # The generator blocks predicate pushdown, so filtering on the results can't rerun the UDF.
    computed = F.inline(
        F.array(process_batch(F.struct(text_or_empty(text_col), *extra_cols)))
    )
    return df.select(*map(quoted, df.drop(*output_schema.names).columns), computed)


def _iter_chunks(batch: pa.StructArray, chunk_bytes: int) -> Iterator[pa.StructArray]:
    """Yield consecutive slices of ``batch`` that exceed ``chunk_bytes`` by at most one text."""
    chunk_ids = np.cumsum(pc.binary_length(batch.field(0)).to_numpy()) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
        yield batch[start:stop]


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
