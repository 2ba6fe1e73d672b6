"""Tests for CSV I/O. All malformed lines are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tests import messy_tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.lines import create_df, line
from tests.messy_tables import HEADER
from tillmart.plans import refresh
from tillmart.plans.loading_sql import UPLOAD_QUARANTINE_SQL
from tillmart.schema import CSV_HEADERS, RAW_SCHEMA, UPLOAD_SCHEMA
from tillmart.sources import files, uploads


def test_maps_columns_by_name_and_preserves_text(spark, tmp_path):
    text = (
        "Country,Till,Price,Customer ID,InvoiceDate,Quantity,Description,StockCode,Invoice\r\n"
        'NA,4,0.83335, 007 ,soon,+3,"7"" café, x\\",0010,""\r\n'
    )
    (tmp_path / "upload.csv").write_bytes(text.encode("latin-1"))
    source_df = uploads.ingest_csv(spark, str(tmp_path))
    assert [dict(source_df.dtypes)[header] for header in CSV_HEADERS.values()] == [
        "string"
    ] * 8
    assert source_df.first().other_columns == ["Till=4"]
    raw_df = uploads.conform_schema(source_df).filter("reason IS NULL").drop("reason")
    assert raw_df.schema == RAW_SCHEMA
    assert_rows_equal(
        raw_df, [line(None, "0010", '7" café, x\\', 3, "soon", "0.8334", " 007 ", "NA")]
    )


def test_ingest_csv_preserves_malformed_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, "1,A,MUG,many,,2,c1,UK", "", "1,A"])
    )
    (tmp_path / "b.csv").write_text("Wrong\n1")
    actual = uploads.ingest_csv(spark, str(tmp_path)).select(
        "Quantity", "reason", "line_text"
    )
    assert_rows_equal(
        actual,
        [("many", None, None), (None, "bad_shape", "1,A"), (None, "bad_header", "1")],
    )


def test_conform_schema_selects_columns_by_name_and_validates_numbers(spark):
    columns = ["Till", *reversed(CSV_HEADERS.values())]
    prices = "2.5", "2,5"
    rows = [
        ("4", "UK", "c1", price, "1/2/23 9:00", "1", "MUG", "A", "1")
        for price in prices
    ]
    source_df = create_df(
        spark, rows, ", ".join(f"`{name}` string" for name in columns)
    )
    assert_rows_equal(
        uploads.conform_schema(source_df),
        [(*line(), None), (*line(price=None), "bad_price")],
    )


@pytest.mark.parametrize("ending", ["", "\r\n"])
def test_files_and_archive_parse_bom_and_bare_carriage_return_identically(
    spark, tmp_path, ending
):
    record = '1,A,"M\rUG",1,,2,c1,UK'
    lines_by_file = {
        "marked.csv": [f"\xef\xbb\xbf{HEADER}", record],
        "plain.csv": [HEADER, record],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes(("\r\n".join(lines) + ending).encode("latin-1"))
    rows = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines)
    ]
    archive_df = uploads.parse_lines(create_df(spark, rows, UPLOAD_SCHEMA))
    for parsed_df in (uploads.read_uploads(spark, str(tmp_path)), archive_df):
        accepted_df = uploads.get_accepted_lines(parsed_df).select(
            "file_name", "description"
        )
        assert_rows_equal(accepted_df, [("plain.csv", "M\rUG")])
        assert_rows_equal(
            uploads.get_rejected_lines(parsed_df),
            [("marked.csv", record, "bad_header")],
        )


def test_parses_multiline_records_when_enabled(spark, tmp_path):
    multiline_record = '1,A,"TWO\r\n\n""LINES""",1,,2,c1,"UK"'
    records = [HEADER, multiline_record, '2,A,7" MUG,1,,2,c1,UK', "3,A,,1,,2,,"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(records).encode("latin-1"))
    parsed_df = uploads.read_uploads(spark, str(tmp_path), multi_line=True)
    accepted_df = uploads.get_accepted_lines(parsed_df).select("invoice", "description")
    assert_rows_equal(accepted_df, [("1", 'TWO\r\n\n"LINES"'), ("3", None)])
    assert_rows_equal(
        uploads.get_rejected_lines(parsed_df), [("a.csv", records[2], "bad_shape")]
    )


def test_rejected_lines_get_first_matching_reason(spark, tmp_path):
    reasons = {
        " ": "bad_shape",
        "1,A,MUG,x,,x,c1": "bad_shape",
        '1,A,"MUG,1,,2,c1,UK': "bad_shape",
        '1,A,7" MUG,1,,2,c1,UK': "bad_shape",
        HEADER: "bad_quantity",
        "1,A,MUG,2147483648,,x,c1,UK": "bad_quantity",
        "1,A,MUG,1 ,,2,c1,UK": "bad_quantity",
        "1,A,MUG,1,,1e2,c1,UK": "bad_price",
        "1,A,MUG,1,,99999999.99995,c1,UK": "bad_price",
    }
    valid_lines = ["1,A,MUG,-2147483648,,-.00005,c1,UK", ",,,,,,,"]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *reasons, "", *valid_lines]))
    parsed_df = uploads.read_uploads(spark, str(tmp_path))
    assert_rows_equal(
        uploads.get_rejected_lines(parsed_df).drop("file_name"), reasons.items()
    )
    accepted_df = uploads.get_accepted_lines(parsed_df).select("quantity", "price")
    assert_rows_equal(accepted_df, [(-(2**31), Decimal("-0.0001")), (None, None)])


def test_file_split_across_partitions_skips_only_first_line(spark, tmp_path):
    body = [
        HEADER if n % 100 == 99 else f'{n},A,"CAFÉ, 7""",1,,2,c1,UK'
        for n in range(3000)
    ]
    (tmp_path / "big.csv").write_bytes("\n".join([HEADER, *body]).encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        parsed_df = uploads.read_uploads(spark, str(tmp_path))
        assert parsed_df.rdd.getNumPartitions() > 10
        assert uploads.get_accepted_lines(parsed_df).distinct().count() == 2970
        assert uploads.get_rejected_lines(parsed_df).count() == 30
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER + '\n1,A,"' + 'a"",' * 50_000 + '",1,,2,c1,UK'
    )
    assert (
        uploads.ingest_csv(spark, str(tmp_path)).first().Description == 'a",' * 50_000
    )


def test_load_is_idempotent_and_row_counts_reconcile(spark, messy, tmp_path):
    rows = messy_tables.upload_lines()
    output_dir = f"{tmp_path}/out"
    messy_tables.write_upload_files(tmp_path / "in", rows)
    first_load = (
        refresh.load_uploads(spark, f"{tmp_path}/in", output_dir).lines().collect()
    )
    assert_rows_equal(
        refresh.load_uploads(spark, f"{tmp_path}/in", output_dir).lines(), first_load
    )
    quarantine_df = refresh.quarantine(spark, output_dir).read()
    rejected_count = assert_matches_sql(quarantine_df, UPLOAD_QUARANTINE_SQL, messy)
    header_no = min(line_no for _, line_no, _ in rows)
    assert len(first_load) + rejected_count == sum(
        1 for _, line_no, text in rows if text and line_no != header_no
    )
