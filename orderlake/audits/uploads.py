"""Diagnostics for uploaded files, detailed enough for senders to fix the errors."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from orderlake.functions import csv_text
from orderlake.functions.dates import ISO_FORMAT, parse_date_strict
from orderlake.functions.labels import fold_label
from orderlake.operators import csv_rows, validation
from orderlake.operators.joins import join_lookup
from orderlake.operators.notices import join_uploads_as_of, deduplicate_notifications
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy
from orderlake.schema import SALES
from orderlake.sources.workspace import materialize

# Candidate types for schema inference, narrowest first. Each numeric type widens the previous one.
_TYPES = ("int", "bigint", "double", "date", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _STRING = range(len(_TYPES))


def infer_schemas(accepted_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty cells, per accepted upload."""
    # Include the header line, ignoring its cells, so files with no data still report their columns.
    lines_df = csv_rows.explode_upload_lines(accepted_df, with_header=True)
    is_data = F.col("line_number") > 1
    cell = F.when(is_data, csv_text.null_if_empty(F.get("cells", F.col("index"))))
    narrowest, widest = F.min("type"), F.max("type")
    mixes_dates_and_numbers = (widest == _DATE) & (narrowest < _DATE)
    type_index = F.when(mixes_dates_and_numbers | widest.isNull(), _STRING).otherwise(
        widest
    )
    return (
        lines_df.select("*", F.posexplode_outer("header").alias("index", "column_name"))
        .withColumn("cell", cell)
        .withColumn("type", _narrowest_type(F.col("cell")))
        .groupBy("upload_id", (F.col("index") + 1).alias("position"), "column_name")
        .agg(
            F.get(F.lit(list(_TYPES)), type_index).alias("inferred_type"),
            F.count_if(is_data & F.isnull("type")).alias("empty_cells"),
        )
    )


def _narrowest_type(cell: Column) -> Column:
    long_value = cell.try_cast("long")
    integer_type = (
        F.when(long_value.between(-(2**31), 2**31 - 1), _INT)
        .when(long_value.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(cell.rlike(csv_text.WHOLE_NUMBER), integer_type)
        .when(cell.rlike(csv_text.DECIMAL_NUMBER), _DOUBLE)
        .when(parse_date_strict(cell, ISO_FORMAT).isNotNull(), _DATE)
        .when(cell.isNotNull(), _STRING)
    )


def find_malformed_lines(
    accepted_df: DataFrame, schema: StructType = SALES
) -> DataFrame:
    """Return lines with an unparseable number or a cell count that differs from the header's."""
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    parse_failures = {
        field.name: _is_unparseable(csv_rows.get_cell(index), field.dataType)
        for index, field in enumerate(numeric_fields)
    }
    bad_columns = F.array(
        *(F.when(is_bad, name) for name, is_bad in parse_failures.items())
    )
    return (
        csv_rows.explode_upload_lines(accepted_df, list(parse_failures))
        .filter(
            reduce(or_, parse_failures.values(), F.size("cells") != F.size("header"))
        )
        .select(
            "upload_id",
            "line_number",
            "line_text",
            F.size("cells").alias("cell_count"),
            F.size("header").alias("header_count"),
            F.array_compact(bad_columns).alias("bad_columns"),
        )
    )


def _is_unparseable(cell: Column, data_type: DataType) -> Column:
    return (cell != "") & csv_text.try_cast_cell(cell, data_type).isNull()


def summarize_header_layouts(
    uploads_df: DataFrame, policy: LandingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each distinct header of readable uploads, its schema drift, and when it was seen."""
    required = F.lit(list(policy.required_columns))
    header = F.col("header_line")
    names = F.col("names")
    return (
        uploads_df.filter(validation.check_file(policy).isNull())
        .groupBy(
            csv_text.first_line(F.col("content").cast("string")).alias("header_line")
        )
        .agg(
            F.count("*").alias("uploads"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
        .withColumn(
            "names", F.when(header == "", F.array()).otherwise(csv_text.cells(header))
        )
        .select(
            header,
            validation.missing_columns(names, policy).alias("missing_columns"),
            F.filter(names, lambda name: ~F.array_contains(required, name)).alias(
                "extra_columns"
            ),
            # array_intersect preserves the order of its first argument.
            (
                F.array_intersect(names, required) != F.array_intersect(required, names)
            ).alias("reordered"),
            "uploads",
            "first_seen",
            "last_seen",
        )
    )


def diagnose_rejections(
    uploads_df: DataFrame, policy: LandingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return uploads rejected for their encoding or header, each with the likely ``cause``.

    An error such as "all twelve columns are missing" doesn't tell the sender that their export
    just used semicolons. Header causes are diagnosed by testing which fix would restore all
    required columns.
    """
    text = F.col("content").cast("string")
    header = csv_text.first_line(text)
    first_nonempty_line = csv_text.first_line(
        F.regexp_replace(text, r"\A(?:\r?\n)++", "")
    )

    def has_required_columns(names: Column) -> Column:
        return F.size(validation.missing_columns(names, policy)) == 0

    repaired_headers = {
        "byte_order_mark": csv_text.cells(F.ltrim(header, F.lit("\ufeff"))),
        "blank_lines_before_header": csv_text.cells(first_nonempty_line),
        "other_delimiter": csv_text.cells(F.translate(header, ";\t|", ",,,")),
        "case_or_spaces_in_names": F.transform(csv_text.cells(header), fold_label),
    }
    is_utf16 = F.hex(F.substring("content", 1, 2)).isin("FFFE", "FEFF")
    has_known_column = F.arrays_overlap(
        csv_text.cells(header), F.lit(list(policy.required_columns))
    )
    error = F.col("fault")
    cause = F.when(
        error == "unreadable", F.when(is_utf16, "utf16").otherwise("other_encoding")
    )
    for cause_name, repaired_header in repaired_headers.items():
        cause = cause.when(has_required_columns(repaired_header), cause_name)
    cause = cause.when(has_known_column, "absent_columns").otherwise("no_header")
    return (
        uploads_df.withColumn("fault", validation.check_file(policy))
        .filter(
            (error == "unreadable")
            | (error.isNull() & ~has_required_columns(csv_text.cells(header)))
        )
        .select("upload_id", "object_key", cause.alias("cause"))
    )


def resent_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return non-empty uploads that duplicate an earlier upload's bytes, each with its original.

    Contents are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    upload = F.struct(
        "uploaded_at", "upload_id", F.struct("bucket", "object_key").alias("place")
    )
    digests_df = materialize(
        uploads_df.select(
            F.unhex(F.sha2("content", 256)).alias("digest"),
            F.octet_length("content").cast("long").alias("length"),
            upload.alias("upload"),
        ).filter("length > 0")
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("upload").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    delay_micros = F.unix_micros("upload.uploaded_at") - F.unix_micros(
        "original.uploaded_at"
    )
    return (
        join_lookup(digests_df, originals_df, ["digest"])
        .filter("upload.upload_id != original.upload_id")
        .select(
            "upload.upload_id",
            F.col("original.upload_id").alias("original_upload_id"),
            "length",
            (F.col("upload.place") == F.col("original.place")).alias("same_place"),
            F.floor(delay_micros / 1_000_000).alias("delay_seconds"),
        )
    )


def unhandled_uploads(uploads_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return uploads for which no notification triggered validation, with the ``cause``.

    The cause is ``superseded`` if the notification resolved to another version of the object,
    ``not_first_record`` if the upload only appeared after a notification's first record, and
    ``no_notice`` otherwise.
    """
    join_keys = ["bucket", "object_key", "uploaded_at"]
    uploads_df = uploads_df.select("upload_id", *join_keys)
    notifications_df = materialize(deduplicate_notifications(events_df))
    handled_df = (
        join_uploads_as_of(notifications_df, uploads_df)
        .select("upload.upload_id")
        .distinct()
    )
    record_positions_df = (
        notifications_df.select(F.posexplode("records").alias("index", "record"))
        .select("index", "record.*", F.col("record.event_time").alias("uploaded_at"))
        .groupBy(*join_keys)
        .agg(F.min("index").alias("index"))
    )
    cause = (
        F.when(F.col("index") == 0, "superseded")
        .when(F.col("index") > 0, "not_first_record")
        .otherwise("no_notice")
    )
    return (
        join_lookup(uploads_df, record_positions_df.dropna(), join_keys, "left")
        .join(handled_df, "upload_id", "left_anti")
        .select("upload_id", *join_keys, cause.alias("cause"))
    )
