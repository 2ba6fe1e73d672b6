"""Helpers for building raw invoice line test data."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.schema import RAW_SCHEMA


def line(
    invoice="1",
    code="A",
    name="MUG",
    quantity=1,
    time="1/2/23 9:00",
    price="2.5",
    customer="c1",
    country="UK",
) -> tuple:
    """Build a raw invoice line. The defaults describe a valid sale."""
    unit_price = None if price is None else Decimal(price)
    return invoice, code, name, quantity, time, unit_price, customer, country


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_raw_df(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    return create_df(spark, lines, RAW_SCHEMA)


def write_parquet(path: Path, rows: list[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
