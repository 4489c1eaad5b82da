"""Column expressions that parse CSV text into lines, cells and numbers.

``from_csv`` requires a fixed schema and doesn't expose a line's cell count, but each upload has
its own header. These expressions return variable-length arrays instead. Multiline records are
not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Valid numeric formats. Spark's casts would also accept 'NaN', 'Infinity', '1d' and tab padding.
WHOLE_NUMBER = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_NUMBER = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers avoid a stack
# overflow on long cells.
_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'


def lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first line of ``text`` without its LF or CRLF."""
    return F.substring_index(F.substring_index(text, "\r\n", 1), "\n", 1)


def split_line_blocks(text: Column, lines_per_block: int) -> Column:
    """Split ``text`` into blocks of ``lines_per_block`` lines. The last block may be shorter."""
    block_pattern = rf"(?:[^\n]++\n?|\n){{1,{lines_per_block}}}+"
    return F.regexp_extract_all(text, F.lit(block_pattern), 0)


def count_data_lines(text: Column) -> Column:
    """Count the non-empty lines after the header, which is assumed to be non-empty."""
    return (F.size(F.array_remove(lines(text), "")) - 1).cast("long")


def cells(line: Column) -> Column:
    """Split a line into cells. Quoted cells may contain commas, and escape quotes by doubling."""
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL), 1)
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def null_if_empty(cell: Column) -> Column:
    """Return the cell, or null if it is empty."""
    return F.when(cell != "", cell)


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast the cell to ``data_type``, returning null if it is empty or unparseable."""
    if isinstance(data_type, IntegralType):
        return _parse_integer(cell).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return F.when(cell.rlike(DECIMAL_NUMBER), cell.try_cast(data_type))
    return null_if_empty(cell).try_cast(data_type)


def _parse_integer(cell: Column) -> Column:
    """Parse a 64-bit integer in any decimal notation: '7', '7.0' and '0.7e1', but not '2.5'."""
    # Spark skips codegen for lambdas. Inlining this rare case for every column would make the
    # generated row-casting method too large for the JVM to compile, and three times as slow.
    fallback = F.get(F.transform(F.array(cell), _parse_integral_decimal), 0)
    return F.when(cell.rlike(WHOLE_NUMBER), cell.try_cast("long")).otherwise(fallback)


def _parse_integral_decimal(cell: Column) -> Column:
    """Parse a decimal string as a long, or return null if rounding loses any non-zero digits.

    Comparing digits is exact for input of any length, unlike comparing doubles or decimals.
    """
    rounded = cell.try_cast("decimal(20,0)").try_cast("long")
    digits = _nonzero_digits(cell)
    in_range = F.abs(cell.try_cast("double")).between(1, 1e19)
    return (
        F.when(~cell.rlike(DECIMAL_NUMBER), None)
        .when(digits == "", 0)
        .when(in_range & (digits == _nonzero_digits(rounded.cast("string"))), rounded)
    )


def _nonzero_digits(number: Column) -> Column:
    return F.regexp_replace(number, "[eE].*|[^1-9]", "")
