"""Readers for CSV files in a directory or object store, as opposed to uploads stored in a table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import csv_text
from orderlake.operators import csv_rows
from orderlake.operators.combine import union_tables
from orderlake.operators.joins import join_lookup
from orderlake.operators.running import with_running
from orderlake.schema import DATE, SALES, STRING, TIMESTAMP, struct
from orderlake.sources.files import Location
from orderlake.sources.landing_folder import LandingFolder
from orderlake.sources.workspace import materialize

# Spark's readers treat these names as marker or checksum files and skip them.
_HIDDEN_CSV = "[_.]*.[cC][sS][vV]"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = SALES,
    *,
    keep_extras: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files of any number and size into typed rows with a ``source_file`` column.

    Spark's CSV reader matches columns across files by position, which silently swaps values when
    sources order them differently. This reader resolves columns from each file's own header (its
    first non-empty line) while still splitting large files across tasks. Every file must have the
    columns in ``schema``; extra columns are kept as strings with ``keep_extras`` and dropped
    otherwise. Every later non-empty line is a row, including a repeated header, and unparseable
    values become null. Files starting with ``_`` or ``.`` are skipped unless they end in ``.csv``.

    With ``multiline``, quoted fields may contain line breaks, and quotes must not appear elsewhere.
    """
    line_id = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    lines = spark.read.text(path, lineSep="\n" if multiline else None).select(
        _decode_uri(F.col("_metadata.file_path")).alias("source_file"),
        line_id.alias("place"),
        F.col("value").alias("line_text"),
    )
    location = Location(spark, path)
    if hidden := location.files_named(_HIDDEN_CSV):
        lines = lines.union(
            _read_hidden_file_lines(
                LandingFolder(spark, location.root()), hidden, multiline
            )
        )
    lines = (_merge_multiline_records(lines) if multiline else lines).filter(
        "line_text != ''"
    )
    headers = materialize(
        csv_rows.locate_columns(_find_headers(lines, schema.names[0]), schema.names)
    )
    if invalid := headers.filter(F.array_contains("positions", -1)).first():
        missing = (
            name
            for name, pos in zip(schema.names, invalid.positions, strict=True)
            if pos < 0
        )
        raise ValueError(
            f"{invalid.source_file} lacks required columns: {', '.join(missing)}"
        )

    joined = join_lookup(lines.drop("place"), headers, ["source_file"])
    repeated_headers = F.explode(
        F.array_repeat("header_line", (F.col("copies") - 1).cast("int"))
    )
    records = union_tables(
        joined.filter("line_text != header_line"),
        headers.withColumn("line_text", repeated_headers),
    ).withColumn("cells", csv_text.cells(F.col("line_text")))
    extras = csv_rows.extra_columns(
        csv_rows.find_extra_columns(headers, schema) if keep_extras else []
    )
    return records.select(*csv_rows.cast_columns(schema), *extras, "source_file")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of CSV files that share a header, inferring the schema in an extra pass.

    Use this for feeds with non-standard types, such as string IDs or fractional quantities.
    """
    if hidden := Location(spark, path).files_named(_HIDDEN_CSV):
        raise ValueError(
            f"Types can't be inferred from {min(hidden)}, whose name hides it"
        )
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    inferred = reader.csv(path, inferSchema=True).schema
    # Keep dates as strings, because only the enrichment step decides which formats are valid.
    overrides = {
        field.name: STRING for field in inferred if field.dataType in (DATE, TIMESTAMP)
    }
    return reader.csv(path, struct(inferred, **overrides))


def _read_hidden_file_lines(
    folder: LandingFolder, sizes: dict[str, int], multiline: bool
) -> DataFrame:
    """Read hidden files under ``folder`` into lines, matching Spark's text source."""
    paths = [name.removeprefix(folder.path) for name in sizes]
    files = pa.table(
        {"source_file": list(sizes), "path": paths, "length": [*sizes.values()]}
    )
    read_error = F.raise_error(F.concat("source_file", F.lit(" can't be read")))
    text = F.coalesce(F.col("content").cast("string"), read_error)
    # Strip the repeated header from later chunks, and any byte-order mark from the first.
    pattern = F.when(F.col("piece") > 0, r"\A[^\n]*\n|\n\z").otherwise(
        r"\A\x{FEFF}|\n\z"
    )
    lines = F.split(
        F.regexp_replace(text, pattern, F.lit("")), r"\n" if multiline else r"\r\n?|\n"
    )
    return (
        folder.pieces(folder.spark.createDataFrame(files))
        .select(
            "source_file", "piece", F.posexplode(lines).alias("number", "line_text")
        )
        .select(
            "source_file", F.struct("piece", F.col("number").cast("long")), "line_text"
        )
    )


def _find_headers(lines: DataFrame, required_column: str) -> DataFrame:
    """Return each file's ``header_line`` and its number of occurrences (``copies``)."""
    text = F.col("line_text")
    return (
        lines.groupBy("source_file", F.when(text.contains(required_column), text))
        .agg(
            F.min(F.struct("place", text)).alias("first"), F.count("*").alias("copies")
        )
        .groupBy("source_file")
        .agg(
            F.min("first")["line_text"].alias("header_line"),
            F.min_by("copies", "first").alias("copies"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field. Only files with multiline records are shuffled."""
    quote_count = F.length("line_text") - F.length(F.replace("line_text", F.lit('"')))
    multiline_files = materialize(
        lines.filter(quote_count % 2 == 1).select("source_file").distinct()
    )
    if not multiline_files.isEmpty():
        window_keys = ["source_file"], ["place"]
        fragments = materialize(
            join_lookup(lines, multiline_files, ["source_file"], "left_semi")
        )
        fragments = with_running(fragments, *window_keys, sums={"quotes": quote_count})
        starts_record = 1 - (F.col("quotes") - quote_count) % 2
        sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))
        merged = (
            with_running(fragments, *window_keys, sums={"record": starts_record})
            .groupBy("source_file", "record")
            .agg(F.min("place"), F.array_join(sorted_lines["line_text"], "\n"))
        )
        lines = join_lookup(lines, multiline_files, ["source_file"], "left_anti")
        lines = lines.union(merged.drop("record"))
    return lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI, preserving ``+``, which does not mean a space in a path."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
