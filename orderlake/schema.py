"""Schemas and column constants for every table that the library reads or publishes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampType()


def struct(base: Iterable[StructField] = (), /, **columns: DataType) -> StructType:
    """Build an all-nullable schema from ``base``, adding or overriding fields with ``columns``."""
    types = {field.name: field.dataType for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Columns required from every source. The grain is one row per order line.
SALES = struct(
    order_id=LONG,
    order_date=STRING,
    customer_id=LONG,
    product_category=STRING,
    region=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    discount=DOUBLE,
    payment_method=STRING,
    delivery_days=INT,
    customer_rating=DOUBLE,
    revenue=DOUBLE,
)
SALES_COLUMNS = tuple(SALES.names)
LABEL_COLUMNS = ("region", "product_category", "payment_method")

# A load is a single ingestion of one file. These columns order loads from oldest to newest.
LOAD_COLUMNS = ("loaded_at", "source_file")

# Lineage columns are ignored when comparing order lines.
LINEAGE_COLUMNS = (*LOAD_COLUMNS, "upload_id", "load_id", "load_action")

# Marks a string column that only some sources provide. Rows from other sources hold an empty value
# until cleaning finishes, so missing values are counted only for sources that have the column.
OPTIONAL_METADATA = {"optional": True}

RAW_ORDERS = struct(SALES, source_file=STRING, loaded_at=TIMESTAMP)

MONTH_COLUMNS = ("year", "month")

CURATED = struct(
    SALES,
    order_date=DATE,
    gross_amount=DOUBLE,
    discount_amount=DOUBLE,
    net_amount=DOUBLE,
    gst=DOUBLE,
    final_amount=DOUBLE,
    profit_margin=DOUBLE,
    delivery_category=STRING,
    year=INT,
    month=INT,
)

SUMMARY_KEYS = ("region", "product_category", *MONTH_COLUMNS)
SUMMARY_ORDER = (*MONTH_COLUMNS, "region", "product_category")

SUMMARY = struct(
    region=STRING,
    product_category=STRING,
    year=INT,
    month=INT,
    total_orders=LONG,
    total_quantity_sold=LONG,
    total_revenue=DOUBLE,
    average_customer_rating=DOUBLE,
    average_delivery_days=DOUBLE,
    gross_sales=DOUBLE,
    total_discount=DOUBLE,
    net_sales=DOUBLE,
    total_gst=DOUBLE,
    final_sales=DOUBLE,
    average_profit_margin=DOUBLE,
)

# One row per version of an uploaded object, including its binary content.
UPLOADS = struct(
    upload_id=LONG,
    bucket=STRING,
    object_key=STRING,
    uploaded_at=TIMESTAMP,
    content=BINARY,
)

# One row per delivery of an upload event notification.
UPLOAD_EVENTS = struct(
    event_id=LONG,
    received_at=TIMESTAMP,
    records=ArrayType(
        struct(
            event_name=STRING, event_time=TIMESTAMP, bucket=STRING, object_key=STRING
        )
    ),
)


def require_columns(df: DataFrame, required: Iterable[str] = SALES_COLUMNS) -> None:
    """Raise ``ValueError`` if ``df`` lacks a required column, so jobs fail before writing."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
