"""Builders for small test inputs. All orders, customers and files are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from orderlake import schema
from orderlake.sources.feed import FeedTable

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(schema.SALES_COLUMNS)


def moment(days: float = 0, seconds: float = 0) -> datetime:
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def line(order_id: int | None = 1, **changes: object) -> dict:
    """Build a valid raw order line, with ``changes`` overriding the default values."""
    return {
        "order_id": order_id,
        "order_date": "3/14/2022",
        "customer_id": 7,
        "product_category": "Toys",
        "region": "North",
        "quantity": 2,
        "unit_price": 10.0,
        "discount": 0.1,
        "payment_method": "Card",
        "delivery_days": 3,
        "customer_rating": 4.0,
        "revenue": 18.0,
        "source_file": "raw/a.csv",
        "loaded_at": moment(),
    } | changes


def csv_bytes(
    *lines: dict, columns: Sequence[str] = schema.SALES_COLUMNS, **dialect: object
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows([columns, *([row.get(name) for name in columns] for row in lines)])
    return buffer.getvalue().encode()


def upload(
    upload_id: int, content: bytes | str, key: str | None = None, at: float = 0
) -> dict:
    return {
        "upload_id": upload_id,
        "bucket": "intake",
        "object_key": key or f"landing/file{upload_id}.csv",
        "uploaded_at": moment(seconds=at),
        "content": content.encode() if isinstance(content, str) else content,
    }


def make_upload_event(event_id: int, at: float, *uploads: dict) -> dict:
    records = [
        {"event_name": "put", "event_time": row["uploaded_at"], **row}
        for row in uploads
    ]
    return {"event_id": event_id, "received_at": moment(seconds=at), "records": records}


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: StructType = schema.SALES
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def append_parquet_file(data_dir: Path, table: FeedTable, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a feed table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(rows, table.schema), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def read_table_rows(data_dir: Path, table: FeedTable) -> list[dict]:
    return pq.read_table(table.path(str(data_dir))).to_pylist()


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Sequence,
    value_type: DataType = schema.STRING,
) -> list:
    """Evaluate ``expression`` for each item in ``values``, supplied as the column ``value``."""
    df = make_df(
        spark, ({"value": value} for value in values), schema.struct(value=value_type)
    )
    return [result for (result,) in df.select(expression).collect()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))
