"""Explicit schemas for the input tables. The library never infers types from text."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
MONEY = DecimalType(33, 4)
ROUNDED_MONEY = DecimalType(32, 2)
PERCENT = DecimalType(5, 2)

RAW_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date_text", StringType()),
        StructField("price", PRICE),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

# Maps each raw column name to its header in uploaded CSV files.
CSV_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date_text": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

UPLOAD_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *RAW_SCHEMA.fields,
    ]
)

REVISION_SCHEMA = StructType(
    [
        *RAW_SCHEMA.fields,
        StructField("revision_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        StructField("is_void", BooleanType()),
    ]
)
