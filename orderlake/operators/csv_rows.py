"""Parse the bytes of accepted uploads into typed rows, using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import csv_text
from orderlake.schema import CURATED, LINEAGE_COLUMNS, OPTIONAL_METADATA, SALES

LINES_PER_BLOCK = 2_000

# Uploads up to this size are parsed by the task that reads them.
_SMALL_UPLOAD_BYTES = 256 * 1024

# More distinct extra columns than this suggests corrupt headers and fails the job.
MAX_EXTRA_COLUMNS = 1_000

# An extra column: its name, and the zero-based occurrence of that name within the header.
ExtraColumn = tuple[str, int]


def explode_upload_lines(
    uploads: DataFrame, column_names: Sequence[str] = (), *, with_header: bool = False
) -> DataFrame:
    """Return one row per non-empty line, skipping the header unless ``with_header`` is set.

    The columns are ``upload_id``, ``line_number`` (one-based, counting every line), ``line_text``,
    its ``cells``, the file's ``header``, and the ``positions`` of ``column_names`` in that header.

    Upload sizes vary a thousandfold, so large uploads are split into blocks of lines and
    repartitioned before the expensive cell parsing to avoid skew. Small uploads aren't shuffled.
    """
    text = F.col("content").cast("string")
    is_small = F.length("content") <= _SMALL_UPLOAD_BYTES
    upload_cols = "upload_id", csv_text.first_line(text).alias("header_line")
    block_cols = F.posexplode(csv_text.split_line_blocks(text, LINES_PER_BLOCK)).alias(
        "block", "block_text"
    )
    large_upload_blocks = (
        uploads.filter(~is_small)
        .select(*upload_cols, block_cols)
        .repartition("upload_id", "block")
    )
    blocks = large_upload_blocks.union(
        uploads.filter(is_small).select(*upload_cols, F.lit(0), text)
    )
    line_number = F.col("block").cast("long") * LINES_PER_BLOCK + F.col("offset") + 1
    return (
        locate_columns(blocks, column_names)
        .select(
            "*",
            F.posexplode(csv_text.lines(F.col("block_text"))).alias(
                "offset", "line_text"
            ),
        )
        .select(
            "upload_id",
            line_number.alias("line_number"),
            "line_text",
            "header",
            "positions",
        )
        .filter(
            (F.col("line_text") != "")
            & (F.col("line_number") > (0 if with_header else 1))
        )
        .withColumn("cells", csv_text.cells(F.col("line_text")))
    )


def locate_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split ``header_line`` into ``header`` and add zero-based ``positions`` of ``column_names``.

    A duplicate name resolves to its first occurrence, and a missing name has position -1.
    """
    positions = (F.array_position("header", name) - 1 for name in column_names)
    return files.withColumn("header", csv_text.cells(F.col("header_line"))).withColumn(
        "positions", F.array(*positions).cast("array<int>")
    )


def get_cell(index: int) -> Column:
    """Return the cell at ``positions[index]``, or null if the line is too short."""
    return F.get("cells", F.get("positions", index))


def cast_columns(schema: StructType) -> list[Column]:
    """Cast the located columns to their ``schema`` types; empty or invalid cells become null."""
    return [
        csv_text.try_cast_cell(get_cell(index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def parse_uploads(
    uploads: DataFrame, schema: StructType = SALES, *, keep_extras: bool = False
) -> DataFrame:
    """Parse each data line into a typed row with its ``upload_id``, without dropping or failing.

    Extra columns vary by file, so ``keep_extras`` collects them in a single ``extras`` array,
    as ``name=value`` in header order. An empty or missing extra cell becomes a null element.
    """
    lines = explode_upload_lines(uploads, schema.names)
    extras = [_extra_cells().alias("extras")] if keep_extras else []
    return lines.select("upload_id", *cast_columns(schema), *extras)


def parse_with_extra_columns(
    uploads: DataFrame, schema: StructType = SALES
) -> DataFrame:
    """Parse like ``parse_uploads``, adding a string column for each extra name in any header."""
    header = csv_text.cells(csv_text.first_line(F.col("content").cast("string")))
    extras = find_extra_columns(uploads.select(header.alias("header")), schema)
    lines = explode_upload_lines(uploads, schema.names)
    return lines.select("upload_id", *cast_columns(schema), *extra_columns(extras))


def find_extra_columns(files: DataFrame, schema: StructType) -> list[ExtraColumn]:
    """Return the columns in any file's ``header`` that aren't in ``schema`` or repeat a name."""
    name = F.col("name")
    occurrence = F.size(
        F.filter(F.slice("header", 1, F.col("place")), lambda x: x == name)
    )
    extras = (
        files.select("header")
        .distinct()
        .select("header", F.posexplode("header").alias("place", "name"))
        .select(name, occurrence.alias("repeat"))
        .filter(~name.isin(schema.names) | (F.col("repeat") > 0))
        .distinct()
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extras) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_EXTRA_COLUMNS} different extra columns"
        )
    return sorted(map(tuple, extras))


def extra_columns(extras: Sequence[ExtraColumn]) -> list[Column]:
    """Build a column tagged with ``OPTIONAL_METADATA`` for each extra.

    The value is null for an empty cell, and an empty string if the file lacks the column. Empty or
    colliding names (case-insensitive) are suffixed with underscores until they are unique.
    """
    used_names = {"", *CURATED.names, *LINEAGE_COLUMNS, "_copies", "_reason"}
    columns = []
    for name, occurrence in extras:
        positions = F.transform(
            "header", lambda cell, position: F.when(cell == name, position)
        )
        position = F.get(F.array_compact(positions), occurrence)
        value = F.when(position.isNull(), "").otherwise(
            csv_text.null_if_empty(F.get("cells", position))
        )
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(value.alias(name, metadata=OPTIONAL_METADATA))
    return columns


def _extra_cells() -> Column:
    def format_entry(position: Column) -> Column:
        value = csv_text.null_if_empty(F.get("cells", position))
        return F.concat(F.get("header", position), F.lit("="), value)

    extra_positions = F.array_except(
        F.sequence(F.lit(0), F.size("header") - 1), "positions"
    )
    has_no_extras = (F.size("header") == F.size("positions")) & ~F.array_contains(
        "positions", -1
    )
    return F.when(has_no_extras, F.array()).otherwise(
        F.transform(extra_positions, format_entry)
    )
