from __future__ import annotations

import csv
import gzip
import io
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.audits.uploads import find_malformed_lines
from orderlake.functions import csv_text
from orderlake.operators import cleaning
from orderlake.operators.csv_rows import (
    LINES_PER_BLOCK,
    parse_uploads,
    explode_upload_lines,
)
from orderlake.session import scoped_settings
from orderlake.sources import csv_files
from orderlake.sources.csv_files import read_csv, read_csv_inferred
from orderlake.sources.landing_folder import LandingFolder
from tests.builders import (
    HEADER,
    INF,
    to_multiset,
    csv_bytes,
    evaluate_expression,
    make_df,
    line,
    upload,
)


def test_cells_round_trip_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a,"é \\', k=rng.randrange(5)))
            for _ in range(num_columns)
        ]
        for num_columns in rng.choices(range(2, 7), k=500)
    ] + [['"' * 50_000, "," * 50_000]]
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        lines.append(buffer.getvalue()[:-1])
    assert evaluate_expression(spark, csv_text.cells(F.col("value")), lines) == records


def test_quotes_in_unquoted_cells_are_literal(spark):
    cells = evaluate_expression(
        spark, csv_text.cells(F.col("value")), ['12" disc,a""b,"open']
    )
    assert cells == [['12" disc', 'a""b', '"open']]


def test_only_lf_and_crlf_end_a_line(spark):
    texts = ["a\r\nb\nc", "a\rb\r", "a\r\r\n"]
    assert evaluate_expression(spark, csv_text.lines(F.col("value")), texts) == [
        ["a", "b", "c"],
        ["a\rb\r"],
        ["a\r", ""],
    ]
    assert evaluate_expression(spark, csv_text.first_line(F.col("value")), texts) == [
        "a",
        "a\rb\r",
        "a\r",
    ]


def test_integer_cast_accepts_whole_numbers_in_any_notation(spark):
    expected = {
        " +7 ": 7,
        "7.0": 7,
        "1e2": 100,
        "-1050e-1": -105,
        "7." + "0" * 60: 7,
        "0" * 60 + "7": 7,
        "0e999999999999": 0,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "7." + "0" * 60 + "1": None,
        "6." + "9" * 60: None,
        "10.5": None,
        "1e-999999999": None,
        "1e999999999": None,
        "seven": None,
    }
    actual = evaluate_expression(
        spark, csv_text.try_cast_cell(F.col("value"), schema.LONG), list(expected)
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_double_cast_accepts_only_decimal_numbers(spark):
    texts = [" -1.5e1 ", ".5", "5.", "1e999", "NaN", "Infinity", "1d", "\t1"]
    actual = evaluate_expression(
        spark, csv_text.try_cast_cell(F.col("value"), schema.DOUBLE), texts
    )
    assert actual == [-15.0, 0.5, 5.0, INF, None, None, None, None]


def test_parsing_is_independent_of_column_order_quoting_and_line_endings(spark):
    rows = [
        line(1, product_category='Vinyl 12", used'),
        line(2, region=" null ", discount=None),
    ]
    csv_variants = [
        csv_bytes(*rows),
        csv_bytes(*rows, columns=["note", *reversed(schema.SALES_COLUMNS)]).rstrip(),
        csv_bytes(*rows, quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
    ]
    uploads_df = make_df(
        spark,
        [upload(*id_and_content) for id_and_content in enumerate(csv_variants)],
        schema.UPLOADS,
    )
    assert to_multiset(parse_uploads(uploads_df).drop("upload_id")) == to_multiset(
        make_df(spark, rows * 3)
    )


def test_large_upload_is_split_across_partitions_and_preserves_line_numbers(
    spark, many_partitions
):
    valid_line = csv_bytes(line()).decode().split()[1]
    lines = [HEADER, *([valid_line, ""] * 3 * LINES_PER_BLOCK)]
    malformed_line_numbers = [2, LINES_PER_BLOCK, LINES_PER_BLOCK + 1, len(lines)]
    for number in malformed_line_numbers:
        lines[number - 1] = str(number)
    uploads_df = make_df(spark, [upload(1, "\r\n".join(lines))], schema.UPLOADS)

    actual = to_multiset(find_malformed_lines(uploads_df), "line_number", "line_text")
    assert sorted(actual.elements()) == [
        (number, str(number)) for number in malformed_line_numbers
    ]
    assert (
        len(
            to_multiset(explode_upload_lines(uploads_df).select(F.spark_partition_id()))
        )
        > 2
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    rows = [line(n) for n in range(300)]
    reordered_columns = sorted(schema.SALES_COLUMNS)
    (tmp_path / "a b+%.csv").write_bytes(
        csv_bytes(*rows[:200], columns=reordered_columns)
    )
    (tmp_path / "marked.csv").write_bytes(b"\xef\xbb\xbf" + csv_bytes(*rows[200:210]))
    (tmp_path / "joined.csv").write_bytes(
        csv_bytes(*rows[210:220]) + csv_bytes(*rows[220:230])
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"\n\r\n" + csv_bytes(*rows[230:]))
    )

    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read_csv(spark, str(tmp_path))
        string_columns = ("order_date", *schema.LABEL_COLUMNS)
        repeated_header = dict(zip(string_columns, string_columns))
        assert to_multiset(df.drop("source_file")) == to_multiset(
            make_df(spark, [*rows, repeated_header])
        )
        assert to_multiset(df, "source_file")[f"file:{tmp_path}/a b+%.csv"] == 200


@pytest.mark.parametrize(("glob", "multiline"), [("", False), ("*", True)])
def test_reads_hidden_csv_files(spark, tmp_path, monkeypatch, glob, multiline):
    monkeypatch.setattr(
        csv_files, "LandingFolder", partial(LandingFolder, piece_bytes=1024)
    )
    rows = [line(n, region="a\nb" if multiline else "é") for n in range(90)]
    (tmp_path / "a.csv").write_bytes(csv_bytes(*rows[:10]))
    (tmp_path / "_b +%.csv").write_bytes(b"\xef\xbb\xbf" + csv_bytes(*rows[10:50]))
    (tmp_path / ".c.CSV").write_bytes(csv_bytes(*rows[50:], lineterminator="\r\n"))
    (tmp_path / "_empty.csv").touch()
    (tmp_path / "_SUCCESS").write_text("not data")
    df = read_csv(spark, str(tmp_path / glob), multiline=multiline)
    assert to_multiset(df.drop("source_file")) == to_multiset(make_df(spark, rows))
    assert to_multiset(df, "source_file")[f"file:{tmp_path}/_b +%.csv"] == 40
    with pytest.raises(ValueError, match="whose name hides it"):
        read_csv_inferred(spark, str(tmp_path / glob))


def test_missing_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(csv_bytes(line()))
    (tmp_path / "short.csv").write_bytes(
        csv_bytes(line(), columns=schema.SALES_COLUMNS[:-1])
    )
    with pytest.raises(ValueError, match="short.csv lacks required columns: revenue"):
        read_csv(spark, str(tmp_path))


def test_infers_schema_for_feed_with_different_column_types(spark, tmp_path):
    content = csv_bytes(line("A-1", quantity=0.5, product_category='12"'))
    (tmp_path / "a.csv").write_bytes(content)
    row = read_csv_inferred(spark, str(tmp_path)).first()
    assert (row.order_id, row.quantity, row.product_category) == ("A-1", 0.5, '12"')


def test_extra_columns_distinguish_rows_and_are_null_checked_per_file(spark, tmp_path):
    sku_rows = [line(sku=sku, Region="x") for sku in ("a", "b", "")]
    columns = ["sku", *schema.SALES_COLUMNS, "Region"]
    (tmp_path / "skus.csv").write_bytes(csv_bytes(*sku_rows, columns=columns))
    (tmp_path / "plain.csv").write_bytes(csv_bytes(line()))
    valid_df = cleaning.select_valid_rows(
        cleaning.validate_rows(read_csv(spark, str(tmp_path), keep_extras=True))
    )
    assert to_multiset(valid_df, "sku", "Region_") == {
        ("a", "x"): 1,
        ("b", "x"): 1,
        (None, None): 1,
    }


def test_quoted_cells_can_span_lines_and_input_splits(spark, tmp_path, many_partitions):
    regions = ["a\nb", '"\r\n\r\n"', "plain", "c\rd", "\n"]
    rows = [line(n, region=regions[n % 5]) for n in range(100)]
    (tmp_path / "a.csv").write_bytes(csv_bytes(*rows, lineterminator="\r\n"))
    (tmp_path / "b.csv").write_bytes(csv_bytes(line(100)))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_csv(spark, str(tmp_path), multiline=True)
        assert to_multiset(df.drop("source_file")) == to_multiset(
            make_df(spark, [*rows, line(100)])
        )
