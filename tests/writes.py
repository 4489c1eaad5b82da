"""Helpers for recording a job's Parquet writes and the columns each write shuffles."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class Write(NamedTuple):
    path: str
    columns: list[str]
    shuffled: set[str]


def get_node_input_columns(df: DataFrame, node_name: str) -> set[str]:
    """Return the input columns of all physical plan nodes named ``node_name``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        rf"^\(\d+\) {node_name}\b.*\nInput .*", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record every Parquet write in the ``with`` block, including intermediate tables."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        writes.append(
            Write(
                path, writer._df.columns, get_node_input_columns(writer._df, "Exchange")
            )
        )
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield writes
